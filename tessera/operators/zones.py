"""A zone map: the range of values in every stored chunk, kept to skip chunks later.

For a fixed cutoff most chunks of a microscopy image are all background, and some all
foreground.  Their mask is known from the zone map, so they are neither read nor decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources import chunks as ch
from tessera.sources import metadata as md
from tessera.sources.image import Store, channel_arrays

CHUNK = ["image_id", "array_path", "chunk_key"]


def zone_map(store: Store) -> DataFrame:
    """Per current chunk of every array: its cell, when it was written, and its smallest and largest value (``low``, ``high``).

    ``complete`` says that no voxel is NaN.  Without any number, ``low`` and ``high`` are null.
    """
    arrays = md.usable_arrays(store.layouts).select("image_id", "array_path", *ch.LAYOUT_COLS)
    tiles = ch.tiles(store.chunks, arrays, include_unstored=False)
    numbers = F.filter("data", lambda v: ~F.isnan(v))
    return tiles.select(*CHUNK, "idx", "written_at", F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"),
                        (~F.exists("data", F.isnan)).alias("complete"))


def settled_chunks(store: Store, zones: DataFrame, cutoff: float) -> DataFrame:
    """Chunks that lie on one side of the cutoff: their cell and a ``value`` on that side.

    Entries with a later upload are out of date and left out.  Of the chunk table, only names and times are read.
    """
    newest = store.chunks.groupBy(*CHUNK).agg(F.max("written_at").alias("written_at"))
    value = (F.when(F.coalesce(F.col("high") <= cutoff, F.lit(True)), F.coalesce("high", F.lit(float("nan"))))
             .when((F.col("low") > cutoff) & F.col("complete"), F.col("low")))
    return zones.join(newest, [*CHUNK, "written_at"], "left_semi").select(*CHUNK, "idx", value.alias("value")).where("value is not null")


def masked_tiles(store: Store, channel: int, cutoff: float, zones: DataFrame) -> DataFrame:
    """Tiles of a channel that are right for a mask at the cutoff: settled chunks hold one value throughout."""
    wanted = ch.axis_cell_filter("c", channel)
    arrays = channel_arrays(store, channel, 0)
    settled = settled_chunks(store, zones, cutoff)
    known = ch.origin_size(arrays.join(settled.drop("chunk_key"), ["image_id", "array_path"]).where(wanted))
    voxels = F.aggregate("size", F.lit(1), lambda n, m: n * m)
    columns = [*arrays.columns, "idx", "origin", "size", "data"]
    known = known.withColumn("data", F.array_repeat("value", voxels)).select(*columns)
    return ch.tiles(store.chunks, arrays, cell_filter=wanted, without=settled).select(*columns).unionByName(known)
