"""Voxels above any number of cutoffs, counted where a tile is decoded.

Every voxel is ranked among the sorted cutoffs of its time point, so one look at a tile serves all
of them, and what leaves the task is one number per cutoff, however many distinct values there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.tile_axes import five_axes


def same_cutoffs(values) -> Column:
    """The ``cutoffs`` column of tiles whose time points all have the same ones."""
    return F.array(*[F.struct(F.lit(None).cast("int").alias("t"), F.lit(float(v)).alias("threshold")) for v in values])


def counts_above(values: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """How many values lie above each of the sorted cutoffs (NaN: none; no NaN value counts)."""
    passed = np.searchsorted(cutoffs, values[~np.isnan(values)])
    return np.bincount(passed, minlength=len(cutoffs) + 1)[::-1].cumsum()[::-1][1:]


def foreground_counts(tiles: DataFrame, channel: int, by_plane: bool = False) -> DataFrame:
    """(image_id, t, cutoff, foreground, total), also by z with ``by_plane``, of one channel.

    ``tiles`` carry ``cutoffs``: (t, threshold) entries, where a null t stands for every time point and
    a null threshold has no foreground.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tile in batch.itertuples():
                values, start = five_axes(tile)
                for t, volume in enumerate(values[:, channel - start["c"]], start["t"]):
                    wanted = [e["threshold"] for e in tile.cutoffs if e["t"] is None or e["t"] == t]
                    cutoffs = np.sort(np.array(wanted, dtype=np.float64))
                    for z, part in enumerate(volume if by_plane else [volume], start["z"]):
                        above = counts_above(part, cutoffs)
                        rows += [(tile.image_id, t, z, c, n, part.size) for c, n in zip(cutoffs, above, strict=True)]
            yield pd.DataFrame(rows, columns=["image_id", "t", "z", "cutoff", "foreground", "total"])

    counted = (tiles.select("image_id", "dims", "origin", "size", "data", "cutoffs")
               .mapInPandas(count, "image_id string, t int, z long, cutoff double, foreground long, total long"))
    return (counted.groupBy("image_id", "t", *["z"] * by_plane, "cutoff")
            .agg(F.sum("foreground").alias("foreground"), F.sum("total").alias("total")))
