"""Counts, votes and sharpness reduced per tile equal NumPy over the whole volume, whatever the chunk grid.

All volumes are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_tile_stats import _tiles

CHUNKS = [(1, 2, 3, 4), (2, 3, 5, 7), (1, 1, 1, 1), (1, 3, 2, 5)]


@pytest.mark.parametrize("chunk", CHUNKS)
def test_counts_above_many_cutoffs(spark, chunk):
    from tessera.operators.cutoffs import foreground_counts
    volume = np.random.default_rng(1).integers(0, 9, (2, 3, 5, 7)).astype(float)        # t, z, y, x
    volume[0, 0, 0, :3] = [np.nan, np.inf, -np.inf]
    cutoffs = {0: [4.0, 0.0, -1.0, 99.0], 1: [None]}
    entries = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(c).cast("double").alias("threshold"))
                        for t, wanted in cutoffs.items() for c in wanted])
    tiles = _tiles(spark, volume, chunk, "tzyx").withColumn("cutoffs", entries)
    got = {(r.t, r.z, r.cutoff): (r.foreground, r.total) for r in foreground_counts(tiles, 0, by_plane=True).collect()}
    assert got == {(t, z, c): (0 if c is None else int((volume[t, z] > c).sum()), 35)
                   for t, wanted in cutoffs.items() for z in range(3) for c in wanted}


@pytest.mark.parametrize("chunk", CHUNKS)
@pytest.mark.parametrize("factor", [2, 3])
def test_majority_votes(spark, chunk, factor):
    from tessera.operators.votes import majority
    volume = np.random.default_rng(2).integers(-2, 3, (2, 3, 5, 7))                     # t, z, y, x
    tiles = _tiles(spark, volume, chunk, "tzyx").select(
        "*", F.lit("cells").alias("label_name"), F.array(*map(F.lit, volume.shape)).alias("shape"))
    rows = majority(tiles, factor).collect()
    expected = {}
    for t, z, y, x in np.ndindex(2, 3, -(-5 // factor), -(-7 // factor)):
        votes = Counter(volume[t, z, y * factor:(y + 1) * factor, x * factor:(x + 1) * factor].ravel().tolist())
        expected[t, z, y, x] = min(votes, key=lambda v: (-votes[v], v))
    assert len(rows) == len(expected)
    assert {(r.t, r.z, r.y, r.x): r.value for r in rows} == expected


def test_unstored_planes_are_counted_by_one_value():
    from tessera.operators.tile_stats import _tc_slices
    parts = list(_tc_slices([7.0], ["c", "z", "y", "x"], [1, 5, 0, 0], [2, 1, 256, 256]))
    assert [(t, c, list(values), each) for t, c, values, each in parts] == [(0, 1, [7.0], 65536), (0, 2, [7.0], 65536)]
