"""Writing labels again, reading compressed and unreadable arrays.  All rows are made up for the tests."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tiny_store import array_doc, chunk_rows, image_group, write_tables
from tessera.plans import statistics


def _store(folder, compress: str | None = None, fill=0):
    draw = np.random.default_rng(3)
    data = draw.integers(0, 900, (2, 4, 12, 12)).astype(np.uint16)
    doc = array_doc(data.shape, (1, 2, 8, 8))
    rows = chunk_rows("a/b", "0", data, doc)
    doc["fill_value"] = fill
    if compress:
        doc["codecs"].append({"name": compress, "configuration": {}})
        for row in rows:
            row["payload"] = zstandard.ZstdCompressor().compress(row["payload"])
    folder.mkdir(exist_ok=True)
    write_tables(folder, [("a/b", "", image_group("x", ["0"]), 0)], [("a/b", "0", doc, 0)], rows)
    return data


def test_zstd_chunks_and_boolean_fill_values_are_read(spark, tmp_path):
    data = _store(tmp_path / "s", "zstd", fill=False)
    rows = {r["c"]: r for r in statistics.value_range(spark, str(tmp_path / "s")).collect()}
    assert {c: (r["min"], r["max"]) for c, r in rows.items()} == {c: (data[c].min(), data[c].max()) for c in (0, 1)}


def test_one_method_of_otsu_at_every_size(spark, tmp_path):
    _store(tmp_path / "s")
    exact = {r["t"]: r["threshold"] for r in statistics.otsu_threshold(spark, str(tmp_path / "s")).collect() if r["c"] == 1}
    assert {r["t"]: r["threshold"] for r in statistics.approx_otsu_threshold(spark, str(tmp_path / "s")).collect()} == exact
