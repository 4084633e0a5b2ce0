"""Label pyramid geometry: shapes, scales, chunk grids and shard assignment.

All operators here work on metadata tables (one row per store, level or
array), so they are cheap joins and array expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default shard factors per axis name; an axis without a factor uses 1.
DEFAULT_SHARD_FACTORS = {"t": 1, "c": 1, "z": 4, "y": 4, "x": 4}


def ceil_div(a: Column, b: Column) -> Column:
    return F.floor((a + b - F.lit(1)) / b).cast("bigint")


def pow2(level: Column) -> Column:
    """2^level as a bigint (level below 63)."""
    return F.pow(F.lit(2.0), level).cast("bigint")


def label_shape(base_shape: Column, dims: Column, level: Column) -> Column:
    """Base shape with c set to 1 and y, x divided by 2^level rounding up."""
    f = pow2(level)
    return F.transform(F.arrays_zip(base_shape.alias("s"), dims.alias("d")),
                       lambda e: F.when(e["d"] == "c", F.lit(1).cast("bigint"))
                       .when(e["d"].isin("y", "x"), F.floor((e["s"] + f - 1) / f).cast("bigint"))
                       .otherwise(e["s"]))


def label_scale(base_scale: Column, dims: Column, level: Column) -> Column:
    """Base scale with y and x multiplied by 2^level (never a ratio of shapes)."""
    f = pow2(level).cast("double")
    return F.transform(F.arrays_zip(base_scale.alias("s"), dims.alias("d")),
                       lambda e: F.when(e["d"].isin("y", "x"), e["s"] * f).otherwise(e["s"]))


def grid_cells_count(shape: Column, chunks: Column) -> Column:
    g = F.zip_with(shape, chunks, lambda s, c: F.floor((s + c - 1) / c).cast("bigint"))
    return F.aggregate(g, F.lit(1).cast("bigint"), lambda acc, x: acc * x)


def factors_for(dims: Column, factors: dict[str, int] | None) -> Column:
    """Per-axis shard factors in the array's axis order (1 for unnamed axes)."""
    factors = DEFAULT_SHARD_FACTORS if factors is None else factors
    m = F.create_map(*[x for k, v in factors.items() for x in (F.lit(k), F.lit(int(v)).cast("bigint"))]) \
        if factors else F.create_map().cast("map<string,bigint>")
    return F.transform(dims, lambda d: F.coalesce(F.try_element_at(m, d), F.lit(1).cast("bigint")))
