"""Majority votes over blocks of a label image.

A tile settles the blocks that lie wholly inside it.  Blocks that a tile's edge cuts leave it as vote
tables, which add up across tiles; only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.tile_axes import five_axes
from tessera.session import materialize


def block_votes(plane: np.ndarray, y0: int, x0: int, factor: int) -> tuple[np.ndarray, ...]:
    """Block row, block column, value and votes of a (c, y, x) plane, each block's winner first.

    The value with most votes wins, the smallest of them on ties.
    """
    rows = (np.arange(plane.shape[1]) + y0) // factor
    columns = (np.arange(plane.shape[2]) + x0) // factor
    y, x = (np.broadcast_to(a, plane.shape).ravel() for a in (rows[:, None], columns))
    values = plane.ravel().astype(np.int64)
    order = np.lexsort((values, x, y))
    votes = np.stack([y[order], x[order], values[order]])
    first = np.flatnonzero(np.r_[True, (votes[:, 1:] != votes[:, :-1]).any(0)])
    (y, x, values), n = votes[:, first], np.diff(np.r_[first, votes.shape[1]])
    order = np.lexsort((values, -n, x, y))
    return y[order], x[order], values[order], n[order]


def majority(tiles: DataFrame, factor: int) -> DataFrame:
    """(image_id, label_name, t, z, y, x, value) of every factor x factor block of y and x."""
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples():
                values, start = five_axes(tile)
                full = {a: int(n) for a, n in zip(tile.dims, tile.shape, strict=True)}

                def inside(axis: str, block: np.ndarray, length: int) -> np.ndarray:
                    end = np.minimum((block + 1) * factor, full.get(axis, 1))
                    return (block * factor >= start[axis]) & (end <= start[axis] + length)

                out = []
                for t, z in np.ndindex(values.shape[0], values.shape[2]):
                    y, x, value, n = block_votes(values[t, :, z], start["y"], start["x"], factor)
                    whole = (inside("y", y, values.shape[3]) & inside("x", x, values.shape[4])
                             & (values.shape[1] == full.get("c", 1)))
                    winner = np.r_[True, (y[1:] != y[:-1]) | (x[1:] != x[:-1])]
                    settled, cut = whole & winner, ~whole
                    # Settled blocks fill a rectangle, so its corner and width place them.
                    corner = (y[settled][0], x[settled][0], np.ptp(x[settled]) + 1) if settled.any() else (0, 0, 1)
                    out.append((tile.image_id, tile.label_name, t + start["t"], z + start["z"], *corner, value[settled],
                                y[cut], x[cut], value[cut], n[cut]))
                yield pd.DataFrame(out, columns=["image_id", "label_name", "t", "z", "y0", "x0", "width", "settled",
                                                 "y", "x", "value", "n"])

    keys = ["image_id", "label_name", "t", "z"]
    # Packed per plane of a tile, and stored so that tiles are decoded once for both branches.
    voted = materialize(tiles.select("image_id", "label_name", "dims", "shape", "origin", "size", "data").mapInPandas(
        vote, "image_id string, label_name string, t int, z long, y0 long, x0 long, width long, settled array<int>, "
              "y array<long>, x array<long>, value array<int>, n array<long>"))
    settled = (voted.select(*keys, "y0", "x0", "width", F.posexplode("settled").alias("place", "value"))
               .select(*keys, F.expr("y0 + place div width").alias("y"), (F.col("x0") + F.col("place") % F.col("width")).alias("x"), "value"))
    summed = (voted.select(*keys, F.inline(F.arrays_zip("y", "x", "value", "n")))
              .groupBy(*keys, "y", "x", "value").agg(F.sum("n").alias("n")))
    best = F.max(F.struct("n", (-F.col("value").cast("long")).alias("low"), "value"))["value"]
    return settled.unionByName(summed.groupBy(*keys, "y", "x").agg(best.alias("value")))
