"""Per-tile ranges and histograms equal NumPy over the whole volume, whatever
the chunk grid.  The volume is made up for the test, with -0.0, NaN, infinities
and a constant channel."""

from __future__ import annotations

import itertools

import numpy as np
import pytest


def _tiles(spark, volume: np.ndarray, chunk, dims):
    rows = []
    shape = list(volume.shape)
    grid = [-(-s // c) for s, c in zip(shape, chunk)]
    for idx in itertools.product(*[range(g) for g in grid]):
        origin = [i * c for i, c in zip(idx, chunk)]
        sl = tuple(slice(o, min(o + c, s)) for o, c, s in zip(origin, chunk, shape))
        block = volume[sl]
        rows.append(("img", list(dims), origin, list(block.shape), [float(v) for v in block.ravel()]))
    return spark.createDataFrame(rows, "image_id string, dims array<string>, origin array<bigint>, "
                                       "size array<int>, data array<double>")


@pytest.mark.parametrize("chunk", [(1, 2, 3, 4), (2, 3, 5, 7), (1, 1, 1, 1)])
def test_ranges_and_histograms_match_numpy(spark, chunk):
    from tessera.operators import tile_stats
    rng = np.random.default_rng(5)
    vol = rng.normal(500.0, 200.0, size=(2, 3, 5, 7))          # (t, c, y, x)
    vol[0, 0, 0, :3] = [-0.0, np.nan, np.inf]
    vol[1, 0, 2, 2] = -np.inf
    vol[:, 2] = 42.0                                           # constant channel
    vol[1, 1] = np.nan                                         # no finite values
    tiles = _tiles(spark, vol, chunk, "tcyx")
    ranges = tile_stats.group_ranges(tiles, ["image_id"])
    got = {(r.t, r.c): r for r in ranges.collect()}
    hist = {(r.t, r.c): r for r in tile_stats.histogram_arrays(
        lambda extra: tiles.join(extra, "image_id"), ["image_id"], ranges).collect()}
    for t, c in itertools.product(range(2), range(3)):
        v = vol[t, c].ravel()
        fin = v[np.isfinite(v)]
        r = got[(t, c)]
        assert (r.n_total, r.n_finite) == (v.size, fin.size)
        if not fin.size:
            assert r.min is None and (t, c) not in hist
            continue
        assert (r.min, r.max) == (fin.min(), fin.max())
        assert str(r.min) != "-0.0"
        counts, edges = np.histogram(fin, bins=256)
        h = hist[(t, c)]
        assert (h.lo, h.hi) == (edges[0], edges[-1])
        assert list(h.counts) == counts.tolist()


def test_tiles_are_decoded_where_they_are_counted(spark):
    from conftest import data_dir
    from tessera.plans.statistics import histogram
    plan = histogram(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert "_tile_bins" in plan and "_decode_versions" not in plan
