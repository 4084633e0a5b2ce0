"""Shards like the source's, labels out of date, stores without channels, registry keys.  All rows are made up for the tests."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tiny_store import array_doc, chunk_rows, image_group, write_tables

from tessera.plans import label_jobs, statistics
from tessera.session import new_work_dir
from tessera.sources import chunks as ch
from tessera.sources.image import Store, image_arrays, label_voxels, open_store

REGISTRY = {"zarr_format": 3, "node_type": "group", "attributes": {"owner": "lab 3", "ome": {"version": "0.5", "labels": ["old"]}}}


@pytest.fixture
def image(tmp_path):
    """A store whose label of made-up content is older than some of the image's chunks."""
    data = np.random.default_rng(8).integers(0, 900, (2, 4, 12, 12)).astype(np.uint16)
    doc, label_doc = array_doc(data.shape, (1, 2, 8, 8)), array_doc((1, 4, 12, 12), (1, 2, 8, 8), "int8")
    old = np.zeros((1, 4, 12, 12))
    old[0, 1, 2, 3:6] = 1
    group = image_group("threshold", ["0"])
    group["attributes"]["ome"]["image-label"] = {"version": "0.5", "source": {"image": "../.."}}
    requests = [{"request_id": 1, "image_id": "a/b", "label_name": "new", "channel": 0, "threshold": 300.0}]
    write_tables(tmp_path, [("a/b", "", image_group("x", ["0"]), 0), ("a/b", "labels", REGISTRY, 0), ("a/b", "labels/threshold", group, 12.5)],
                 [("a/b", "0", doc, 0), ("a/b", "labels/threshold/0", label_doc, 0)],
                 chunk_rows("a/b", "0", data, doc) + chunk_rows("a/b", "labels/threshold/0", old, label_doc), requests)
    return data, str(tmp_path)


def written_mask(spark, out):
    rows = label_voxels(Store.from_folder(spark, out), "threshold", 0).where("value = 1").select("z", "y", "x").collect()
    return {tuple(r) for r in rows}


def test_labels_take_the_shards_of_their_source(spark, image):
    data, folder = image
    sharded, out = new_work_dir(spark, "sharded"), new_work_dir(spark, "labels")
    assert all(r.checksum_equal for r in label_jobs.convert_to_sharded(
        spark, folder, sharded, {"z": 2, "y": 2, "x": 1}, compression="zstd").collect())
    source = Store.from_folder(spark, sharded)
    [row] = label_jobs.label_like_source(
        Store.from_frames(spark, open_store(spark, folder).group_nodes, source.array_nodes, source.chunks), out).collect()
    cut = {r.c: r.threshold for r in statistics.otsu_threshold(spark, folder).collect()}[1]
    mask = data[1] > cut
    assert (row.shape, row.chunks, row.shards) == ([1, 4, 12, 12], [1, 2, 8, 8], [1, 4, 16, 8])
    assert (row.filled_shards, row.foreground) == (2, mask.sum())
    assert written_mask(spark, out) == {tuple(map(int, v)) for v in np.argwhere(mask)}
    stored = json.loads((Path(out.removeprefix("file:")) / "a/b/labels/threshold/0/zarr.json").read_text())
    assert [c["name"] for c in stored["codecs"][0]["configuration"]["codecs"]] == ["bytes", "zstd"]
    registry = json.loads((Path(out.removeprefix("file:")) / "a/b/labels/zarr.json").read_text())
    assert registry["attributes"]["owner"] == "lab 3" and registry["attributes"]["ome"]["labels"] == ["old", "threshold"]


def test_outdated_labels_are_written_once(spark, image):
    data, folder = image
    out = new_work_dir(spark, "refreshed")
    cut = {r.c: r.threshold for r in statistics.otsu_threshold(spark, folder).collect()}[1]
    count = int((data[1] > cut).sum())
    # Chunks 8 to 15 hold channel 1; those after minute 12.5 are newer than the label.
    assert [tuple(r) for r in label_jobs.refresh_outdated_labels(spark, folder, out).collect()] == [("a/b", 0, 3, True, cut, 3, count)]
    assert [tuple(r) for r in label_jobs.refresh_outdated_labels(spark, folder, out).collect()] == [("a/b", 0, 0, False, None, count, count)]


def test_a_store_without_channels_counts_as_one(spark, tmp_path):
    data = np.random.default_rng(4).integers(0, 900, (4, 12, 12)).astype(np.uint16)
    doc = array_doc(data.shape, (2, 8, 8), dims=("z", "y", "x"))
    requests = [{"request_id": i, "image_id": "a", "label_name": f"l{i}", "channel": i, "threshold": 300.0} for i in (0, 1)]
    write_tables(tmp_path, [("a", "", image_group("x", ["0"], ("z", "y", "x"), scale0=(1.0, 0.5, 0.5)), 0)],
                 [("a", "0", doc, 0)], chunk_rows("a", "0", data, doc), requests)
    rows = {r.request_id: (r.status, r.foreground) for r in label_jobs.run_threshold_requests(spark, str(tmp_path)).collect()}
    assert rows == {0: ("done", (data > 300).sum()), 1: ("invalid", None)}


def test_blosc_shards_are_labelled_unless_damaged(spark, image, tmp_path):
    data, folder = image
    packed, out = new_work_dir(spark, "blosc"), new_work_dir(spark, "labels")
    assert all(r.checksum_equal for r in label_jobs.convert_to_sharded(spark, folder, packed, {"z": 2}, compression="blosc").collect())
    source = Store.from_folder(spark, packed)
    store = Store.from_frames(spark, open_store(spark, folder).group_nodes, source.array_nodes, source.chunks)
    cut = {r.c: r.threshold for r in statistics.otsu_threshold(spark, folder).collect()}[1]
    mask = data[1] > cut
    assert [tuple(r) for r in label_jobs.label_sound_stores(store, out).collect()] == [("a/b", 0, 0, cut, mask.sum(), mask.size)]
    assert written_mask(spark, out) == {tuple(map(int, v)) for v in np.argwhere(mask)}
    # The last byte of one chunk of channel 1 is lost.
    hurt = F.when(F.col("chunk_key") == "c/1/0/1/0", F.expr("substring(payload, 1, length(payload) - 1)")).otherwise(F.col("payload"))
    store = Store.from_frames(spark, store.group_nodes, store.array_nodes, ch.with_payload(store.chunks).withColumn("payload", hurt))
    out = new_work_dir(spark, "labels")
    assert label_jobs.label_sound_stores(store, out).collect() == []
    [run] = (Path(out.removeprefix("file:")) / "_runs").iterdir()
    left_out = spark.read.parquet(str(run / "quarantine/chunks")).collect()
    assert [(r.chunk_key, r.reason) for r in left_out] == [("c/1/0/1/0", "undecodable")]
    assert [r.reason for r in spark.read.parquet(str(run / "rejected")).collect()] == ["damaged_chunks"]


def test_only_wanted_parts_of_shards_are_read(spark, image, tmp_path, monkeypatch):
    data, folder = image
    packed, log = new_work_dir(spark, "shards"), str(tmp_path / "log")
    label_jobs.convert_to_sharded(spark, folder, packed, {"z": 2, "y": 2, "x": 2}).collect()

    def read(part: pd.DataFrame) -> pd.Series:
        from tessera.filesystem import read_range
        with open(log, "a") as lines:
            lines.writelines(f"{start} {size}\n" for start, size in zip(part["start"], part["size"]))
        return pd.Series([read_range(*p) for p in zip(part["file"], part["start"], part["size"])])

    monkeypatch.setattr(ch, "_read_part", F.pandas_udf(read, "binary"))
    store = Store.from_folder(spark, packed)
    wanted = (F.col("idx")[0] == 1) & (F.col("idx")[1] == 0)  # the upper half of channel 1
    [top] = (ch.tiles(store.chunks, image_arrays(store, 0), include_unstored=False, cell_filter=wanted)
             .agg(F.sum(F.aggregate("data", F.lit(0.0), lambda a, v: a + v)).alias("n")).collect())
    assert top.n == data[1, :2].sum()
    parts = Path(log).read_text().split("\n")[:-1]
    assert len(parts) == len(set(parts)) == 4 and all(p.endswith(f" {2 * 8 * 8 * 2}") for p in parts)
