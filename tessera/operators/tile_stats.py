"""Exact range and histogram statistics from per-tile reductions.

Statistics over images of any data type are built in two passes over the
decoded tiles, each reduced inside the stage that decodes the tile:

1. per tile and (t, c): finite minimum and maximum, finite and total voxel
   counts; combined per group into a table of one row per group;
2. per tile and (t, c): ``numpy.histogram`` over the group's [lo, hi] range
   (the range table is attached to the array metadata as one short list per
   array, before the chunks are read, so it travels with each chunk), so
   only the non-empty bins leave the task.

Nothing that grows with the number of distinct values is shuffled, so float
images with all-distinct values cost the same as 8-bit ones, and the binning
is NumPy's own: identical per value whether computed per tile or per volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from tessera.operators import stats
from tessera.operators.tile_axes import tile_values
from tessera.session import materialize

_RANGE = StructType([StructField("t", ArrayType(IntegerType())), StructField("c", ArrayType(IntegerType())),
                     StructField("min", ArrayType(DoubleType())), StructField("max", ArrayType(DoubleType())),
                     StructField("n_finite", ArrayType(LongType())), StructField("n_total", ArrayType(LongType()))])
_BINS = StructType([StructField("t", ArrayType(IntegerType())), StructField("c", ArrayType(IntegerType())),
                    StructField("bin", ArrayType(IntegerType())), StructField("n", ArrayType(LongType()))])


def _tc_slices(d, dims, origin, size):
    """Yield (t, c, flat values, voxels per value) for every time point and channel in a tile.

    A tile that holds one value throughout, as where nothing is stored, yields it once.
    """
    names = list(dims)
    arr, n = tile_values(d, size), 1
    if arr.size and not any(arr.strides):
        inner = tuple(slice(None) if a in "tc" else slice(1) for a in names)
        n, arr = arr.size, arr[inner]
        n //= arr.size
    arr = arr + 0.0   # folds -0.0 into 0.0
    order = list(names)
    for i, a in enumerate("tc"):
        if a not in order:
            arr = np.expand_dims(arr, i)
            order.insert(i, a)
    rest = [i for i, a in enumerate(order) if a not in "tc"]
    arr = np.transpose(arr, [order.index("t"), order.index("c"), *rest])
    arr = arr.reshape(arr.shape[0], arr.shape[1], -1)
    t0 = int(origin[names.index("t")]) if "t" in names else 0
    c0 = int(origin[names.index("c")]) if "c" in names else 0
    for ti in range(arr.shape[0]):
        for ci in range(arr.shape[1]):
            yield t0 + ti, c0 + ci, arr[ti, ci], n


@pandas_udf(_RANGE)
def _tile_range(data: pd.Series, dims: pd.Series, origin: pd.Series, size: pd.Series) -> pd.DataFrame:
    out = {k: [] for k in ("t", "c", "min", "max", "n_finite", "n_total")}
    for d, dm, o, sz in zip(data, dims, origin, size):
        row = {k: [] for k in out}
        for t, c, v, each in _tc_slices(d, dm, o, sz):
            fin = v[np.isfinite(v)]
            row["t"].append(t)
            row["c"].append(c)
            row["min"].append(float(fin.min()) if fin.size else None)
            row["max"].append(float(fin.max()) if fin.size else None)
            row["n_finite"].append(int(fin.size) * each)
            row["n_total"].append(int(v.size) * each)
        for k in out:
            out[k].append(row[k])
    return pd.DataFrame(out)


@pandas_udf(_BINS)
def _tile_bins(data: pd.Series, dims: pd.Series, origin: pd.Series, size: pd.Series, bounds: pd.Series,
               nbins: pd.Series) -> pd.DataFrame:
    out = {k: [] for k in ("t", "c", "bin", "n")}
    for d, dm, o, sz, bd, nb in zip(data, dims, origin, size, bounds, nbins):
        rng = {(int(b["t"]), int(b["c"])): (float(b["lo"]), float(b["hi"])) for b in (bd if bd is not None else [])}
        parts = {k: [] for k in out}
        for t, c, v, each in _tc_slices(d, dm, o, sz):
            if (t, c) not in rng:
                continue
            fin = v[np.isfinite(v)]
            if not fin.size:
                continue
            counts, _ = np.histogram(fin, bins=int(nb), range=rng[(t, c)])
            nz = np.flatnonzero(counts)
            parts["t"].append(np.full(nz.size, t, dtype=np.int32))
            parts["c"].append(np.full(nz.size, c, dtype=np.int32))
            parts["bin"].append(nz.astype(np.int32))
            parts["n"].append(counts[nz].astype(np.int64) * each)
        for k, dt in (("t", np.int32), ("c", np.int32), ("bin", np.int32), ("n", np.int64)):
            out[k].append(np.concatenate(parts[k]).astype(dt) if parts[k] else np.array([], dtype=dt))
    return pd.DataFrame(out)


def group_ranges(tiles: DataFrame, keep: list[str]) -> DataFrame:
    """(keep, t, c, min, max, n_finite, n_total) per group (min/max over finite
    values, null when there are none); checkpointed, as it is small and read
    by every later pass."""
    r = tiles.select(*keep, _tile_range(F.col("data"), F.col("dims"), F.col("origin"), F.col("size")).alias("r"))
    cols = ["t", "c", "min", "max", "n_finite", "n_total"]
    e = r.select(*keep, F.explode(F.arrays_zip(*[F.col(f"r.{k}") for k in cols])).alias("e")) \
        .select(*keep, *[F.col(f"e.{k}").alias(k) for k in cols])
    g = e.groupBy(*keep, "t", "c").agg(F.min("min").alias("min"), F.max("max").alias("max"),
                                       F.sum("n_finite").cast("bigint").alias("n_finite"),
                                       F.sum("n_total").cast("bigint").alias("n_total"))
    return materialize(g)


def histogram_bounds(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, lo, hi) of groups with finite values; a constant v becomes v±0.5."""
    r = ranges.where(F.col("n_finite") > 0)
    same = F.col("min") == F.col("max")
    return r.select(*keys, F.when(same, F.col("min") - 0.5).otherwise(F.col("min")).alias("lo"),
                    F.when(same, F.col("max") + 0.5).otherwise(F.col("max")).alias("hi"))


def histogram_arrays(make_tiles, keep: list[str], ranges: DataFrame,
                     nbins: int = stats.NBINS) -> DataFrame:
    """(keep, t, c, lo, hi, counts) per group with finite values, as
    ``stats.histogram_arrays`` gives from value counts.

    ``make_tiles(extra)`` returns the tiles with the per-array columns of
    ``extra`` (keyed by ``keep``) attached before decoding, so each tile
    arrives with its groups' bounds and decoded tiles are never shuffled."""
    keys = [*keep, "t", "c"]
    bnd = histogram_bounds(ranges, keys)
    per_array = bnd.groupBy(*keep).agg(F.collect_list(F.struct("t", "c", "lo", "hi")).alias("bounds"))
    t = make_tiles(per_array)
    r = t.select(*keep, _tile_bins(F.col("data"), F.col("dims"), F.col("origin"), F.col("size"),
                                   F.col("bounds"), F.lit(int(nbins))).alias("r"))
    cols = ["t", "c", "bin", "n"]
    e = r.select(*keep, F.explode(F.arrays_zip(*[F.col(f"r.{k}") for k in cols])).alias("e")) \
        .select(*keep, *[F.col(f"e.{k}").alias(k) for k in cols])
    return stats.dense_histograms(e, bnd, keys, nbins)


_LEVELS = StructType([StructField("t", ArrayType(IntegerType())), StructField("level", ArrayType(IntegerType())),
                      StructField("foreground", ArrayType(LongType())), StructField("total", ArrayType(LongType()))])


@pandas_udf(_LEVELS)
def _tile_level_counts(data: pd.Series, dims: pd.Series, origin: pd.Series, size: pd.Series, channel: pd.Series,
                       n_levels: pd.Series, cutoffs: pd.Series) -> pd.DataFrame:
    out = {k: [] for k in ("t", "level", "foreground", "total")}
    for d, dm, o, sz, chn, nl, cuts in zip(data, dims, origin, size, channel, n_levels, cutoffs):
        names = list(dm)
        cut = {int(e["t"]): e["threshold"] for e in (cuts if cuts is not None else [])}
        arr = tile_values(d, sz)
        order = list(names)
        for i, a in enumerate("tczyx"):
            if a not in order:
                arr = np.expand_dims(arr, i)
                order.insert(i, a)
        arr = np.transpose(arr, [order.index(a) for a in "tczyx"])

        def at(a):
            return int(o[names.index(a)]) if a in names else 0
        ci = int(chn) - at("c")
        parts = {k: [] for k in out}
        if 0 <= ci < arr.shape[1]:
            y = np.arange(arr.shape[3]) + at("y")
            x = np.arange(arr.shape[4]) + at("x")
            for ti in range(arr.shape[0]):
                t = at("t") + ti
                v = arr[ti, ci]
                thr = cut.get(t)
                with np.errstate(invalid="ignore"):
                    fg = (np.nan_to_num(v, nan=-np.inf) > float(thr)) if thr is not None else np.zeros(v.shape, bool)
                for level in range(max(int(nl), 1)):
                    step = 1 << level
                    ky, kx = (y % step) == 0, (x % step) == 0
                    keep = ky[:, None] & kx[None, :]
                    parts["t"].append(t)
                    parts["level"].append(level)
                    parts["foreground"].append(int((fg & keep[None, :, :]).sum()))
                    parts["total"].append(int(keep.sum()) * v.shape[0])
        for k in out:
            out[k].append(parts[k])
    return pd.DataFrame(out)


def pyramid_level_counts(tiles: DataFrame, channel: int) -> DataFrame:
    """(image_id, t, level, foreground, total) of the mask ``value > cutoff`` at
    every nearest-neighbour pyramid level (level i keeps every 2^i-th y and x).

    ``tiles`` carry ``n_src`` (levels to count) and ``cutoffs`` (a list of
    (t, threshold) for their store; a null threshold masks nothing).  Every
    tile reduces to a few counts inside the stage that decodes it.
    """
    r = tiles.select("image_id", _tile_level_counts(F.col("data"), F.col("dims"), F.col("origin"), F.col("size"),
                                                    F.lit(int(channel)), F.col("n_src"), F.col("cutoffs")).alias("r"))
    cols = ["t", "level", "foreground", "total"]
    e = r.select("image_id", F.explode(F.arrays_zip(*[F.col(f"r.{k}") for k in cols])).alias("e")) \
        .select("image_id", *[F.col(f"e.{k}").alias(k) for k in cols])
    return e.groupBy("image_id", "t", "level").agg(F.sum("foreground").cast("bigint").alias("foreground"),
                                                   F.sum("total").cast("bigint").alias("total"))
