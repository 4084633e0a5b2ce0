"""Large images of which few chunks are stored.  All values are made up for the tests."""

from __future__ import annotations

import numpy as np
from tiny_store import array_doc, chunk_rows, image_group, write_tables
from tessera.plans.label_jobs import label_variant_agreement
from tessera.plans.pixels import retile, scan_image
from tessera.plans.statistics import first_level_histograms, value_range
from tessera.sources.image import image_tiles, open_store

SHAPE, CHUNK = (2, 1, 8, 12), (1, 1, 4, 4)


def sparse_store(folder):
    data = np.zeros(SHAPE, np.uint16)
    data[1, 0, :4, :4] = np.arange(1, 17).reshape(4, 4)
    doc = array_doc(SHAPE, CHUNK)
    empty = {(c, 0, y, x) for c in range(2) for y in range(2) for x in range(3)} - {(1, 0, 0, 0)}
    write_tables(folder, [("a", "", image_group("x", ["0"]), 0)], [("a", "0", doc, 0)], chunk_rows("a", "0", data, doc, skip=empty))
    return data


def test_tiles_without_a_chunk_hold_one_value(spark, tmp_path):
    data = sparse_store(tmp_path)
    assert sorted(len(r.data) for r in image_tiles(open_store(spark, str(tmp_path))).collect()) == [1] * 11 + [16]
    got = np.full(SHAPE, -1.0)
    for r in scan_image(spark, str(tmp_path)).collect():
        got[tuple(slice(o, o + n) for o, n in zip(r.origin, r.size, strict=True))] = np.reshape(r.data, r.size)
    assert np.array_equal(got, data)
    assert {r.c: (r.min, r.max) for r in value_range(spark, str(tmp_path)).collect()} == {0: (0, 0), 1: (0, 16)}


def test_empty_planes_are_one_tile(spark, tmp_path):
    data = sparse_store(tmp_path)
    tiles = image_tiles(open_store(spark, str(tmp_path)), packed=True, planes=True).collect()
    assert sorted((r.origin[0], *r.size[2:]) for r in tiles) == [(0, 8, 12)] + [(1, 4, 4)] * 6
    assert sum(np.prod(r.size) for r in tiles) == data.size
    _, histograms = first_level_histograms(open_store(spark, str(tmp_path)), 16)
    assert {r.c: sum(r.counts) for r in histograms.collect()} == {0: 96, 1: 96}


def test_retiling_moves_blocks_not_voxels(spark, tmp_path):
    data = sparse_store(tmp_path)
    tiles = retile(spark, str(tmp_path), {"y": 3, "x": 5})
    assert "_st_y" not in tiles._jdf.queryExecution().optimizedPlan().toString()  # a voxel's stride in its tile
    got = np.full(SHAPE, -1.0)
    for r in tiles.collect():
        assert [o % n for o, n in zip(r.origin, (1, 1, 3, 5), strict=True)] == [0] * 4
        got[tuple(slice(o, o + n) for o, n in zip(r.origin, r.size, strict=True))] = np.reshape(r.data, r.size)
    assert np.array_equal(got, data)


def test_variants_are_compared_by_block(spark, tmp_path):
    sparse_store(tmp_path)
    report = label_variant_agreement(spark, str(tmp_path), cutoff=6.0)
    assert "_st_y" not in report._jdf.queryExecution().optimizedPlan().toString()  # a voxel's stride in its tile
    rows = report.collect()
    assert len(rows) == 4
    assert all((r.level, r.same_shape, r.differing, r.same_scale) == (0, True, 0, True) for r in rows)
