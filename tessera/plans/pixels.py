"""Pixel jobs: reading levels and channels, masks, pyramids and their counts.

Voxel-level outputs are generated from decoded tiles inside one stage.  Counts
(foreground per store, per plane, per pyramid level) never shuffle voxels:
cutoffs travel with the tiles, which are counted where they are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import stats, tile_stats
from tessera.operators.components import connected_components as label_components
from tessera.operators.cutoffs import foreground_counts, same_cutoffs
from tessera.operators.regrid import regridded
from tessera.operators.votes import majority
from tessera.operators.zones import masked_tiles
from tessera.plans.chunk_audit import chunk_quarantine
from tessera.session import write_aside
from tessera.sources import chunks as ch
from tessera.sources import metadata as md
from tessera.sources import tables
from tessera.sources.image import (open_store, Store, channel_arrays, channel_tiles, channel_voxels,
                                   image_arrays, image_tiles, image_voxels, label_tiles, label_voxels, rejected_channel_stores)

DEFAULT_CUTOFF = 300.0


def scan_image(spark: SparkSession, root: str) -> DataFrame:
    """Every image level read into tiles (stored or not): origin, size and data.

    Chunk rows that can't be used are listed in the work folder.
    """
    write_aside(chunk_quarantine(spark, root), "unusable-chunks")
    t = image_tiles(open_store(spark, root), level=None)
    return t.select("image_id", F.col("level").cast("int").alias("level"), "origin", "size", ch.whole_data().alias("data"))


def scan_label(spark: SparkSession, root: str, label_name: str = "threshold") -> DataFrame:
    """All levels of one named label image, read through its own dataset paths."""
    v = label_voxels(open_store(spark, root), label_name)
    return v.select("image_id", F.col("level").cast("int").alias("level"), "t", "z", "y", "x",
                    F.col("value").cast("int").alias("value"))


def tiles_to_voxels(spark: SparkSession, root: str) -> DataFrame:
    """One row per voxel of every image level."""
    v = image_voxels(open_store(spark, root), None)
    return v.select("image_id", F.col("level").cast("int").alias("level"), "t", "c", "z", "y", "x", "value")


def select_channel(spark: SparkSession, root: str, channel: int = 1) -> DataFrame:
    """Voxels of one channel (by the axis named c) of each store's first level.

    Stores that lack it are listed in the work folder, with the reason.
    """
    write_aside(rejected_channel_stores(open_store(spark, root), channel, 0), "stores-without-channel")
    v = channel_voxels(open_store(spark, root), channel, 0)
    return v.select("image_id", "t", "c", "z", "y", "x", "value")


def select_level(spark: SparkSession, root: str, path: str = "0") -> DataFrame:
    """Voxels of the level whose dataset path equals ``path`` exactly.

    Stores without such a level are listed in the work folder.
    """
    write_aside(stores_lacking_path(spark, root, path), "stores-without-level")
    store = open_store(spark, root)
    a = image_arrays(store, None).where(F.col("path") == path).drop("axis_names")
    v = ch.to_voxels(ch.tiles(store.chunks, a), ["image_id"])
    return v.select("image_id", "t", "c", "z", "y", "x", "value")


def stores_lacking_path(spark: SparkSession, root: str, path: str = "0") -> DataFrame:
    """Stores whose first multiscales has no dataset with the given path."""
    store = open_store(spark, root)
    lv = md.levels(store.docs)
    have = lv.where(F.col("path") == path).select("image_id")
    return lv.select("image_id").distinct().join(have, "image_id", "left_anti")


def mask_value(value: Column, cutoff: Column) -> Column:
    """1 where value > cutoff (strict), else 0; NaN and a null cutoff give 0."""
    return F.coalesce((~F.isnan(value) & (value > cutoff)).cast("tinyint"), F.lit(0).cast("tinyint"))


def threshold_mask(spark: SparkSession, root: str, cutoff: float = DEFAULT_CUTOFF, channel: int = 1,
                   zones: DataFrame | None = None) -> DataFrame:
    """Binary mask of one channel at a fixed cutoff, on output channel 0.

    With ``zones``, a stored zone map (``zones.zone_map``), chunks on one side of the cutoff are not read.
    """
    store = open_store(spark, root)
    if zones is None:
        v = channel_voxels(store, channel, 0)
    else:
        v = ch.to_voxels(masked_tiles(store, channel, cutoff, zones), ["image_id"]).where(F.col("c") == channel)
    return v.select("image_id", "t", F.lit(0).alias("c"), "z", "y", "x",
                    mask_value(F.col("value"), F.lit(float(cutoff))).alias("value"))


def downsample(mask: DataFrame, factor: int = 2) -> DataFrame:
    """Keep every ``factor``-th y and x from index 0 (values copied, never averaged)."""
    f = int(factor)
    return (mask.where((F.col("y") % f == 0) & (F.col("x") % f == 0))
            .withColumn("y", F.expr(f"y div {f}")).withColumn("x", F.expr(f"x div {f}")))


def downsample_nearest(spark: SparkSession, root: str, factor: int = 2) -> DataFrame:
    """The cutoff-300 mask halved on y and x by nearest-neighbour striding."""
    return downsample(threshold_mask(spark, root), factor)


def _ctz(v: Column) -> Column:
    """Trailing zero bits of a non-negative integer (62 for zero)."""
    low = v.bitwiseAND(-v)
    return F.when(v == 0, F.lit(62)).otherwise(F.round(F.log2(low)).cast("int"))


def pyramid_class(y: Column, x: Column, n_levels: Column) -> Column:
    """Deepest pyramid level (below ``n_levels``) that keeps voxel (y, x)."""
    return F.least(n_levels - 1, _ctz(y), _ctz(x))


def source_level_counts(store: Store) -> DataFrame:
    return md.levels(store.docs).groupBy("image_id").agg(F.count(F.lit(1)).cast("int").alias("n_src"))


def _channel_voxels_with_depth(store: Store, channel: int, depth: int | None) -> DataFrame:
    arrays = channel_arrays(store, channel, 0)
    n = source_level_counts(store)
    arrays = arrays.join(n, "image_id")
    if depth is not None:
        arrays = arrays.withColumn("n_src", F.lit(int(depth)))
    t = ch.tiles(store.chunks, arrays, cell_filter=ch.axis_cell_filter("c", channel))
    v = ch.to_voxels(t, ["image_id", "n_src"])
    return v.where(F.col("c") == channel)


def build_pyramid(spark: SparkSession, root: str, cutoff: float = DEFAULT_CUTOFF,
                  depth: int | None = None) -> DataFrame:
    """The cutoff-300 mask and all its coarser nearest-neighbour levels in one
    table, derived in one scan: each voxel is emitted once per level that
    keeps it."""
    store = open_store(spark, root)
    v = _channel_voxels_with_depth(store, 1, depth)
    v = v.withColumn("m", pyramid_class(F.col("y"), F.col("x"), F.greatest(F.col("n_src"), F.lit(1))))
    e = v.select("image_id", "t", "z", "y", "x", "value", F.explode(F.sequence(F.lit(0), F.col("m"))).alias("level"))
    return e.select("image_id", F.col("level").cast("int").alias("level"), "t", "z",
                    F.expr("shiftright(y, level)").alias("y"), F.expr("shiftright(x, level)").alias("x"),
                    mask_value(F.col("value"), F.lit(float(cutoff))).alias("value"))


def foreground_stats(spark: SparkSession, root: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Foreground and total voxels of the cutoff-300 mask per store and time point."""
    tiles = channel_tiles(open_store(spark, root), 1, 0, packed=True).withColumn("cutoffs", same_cutoffs([cutoff]))
    return foreground_counts(tiles, 1).select("image_id", "t", "foreground", "total",
                                              (F.col("foreground") / F.col("total")).alias("fraction"))


def plane_foreground(spark: SparkSession, root: str) -> DataFrame:
    """Foreground voxels of the channel-1 Otsu mask per z plane."""
    from tessera.plans.statistics import channel_otsu
    store = open_store(spark, root)
    cutoffs = (channel_otsu(store, 1, 0).groupBy("image_id")
               .agg(F.collect_list(F.struct("t", "threshold")).alias("cutoffs")))
    return (foreground_counts(channel_tiles(store, 1, 0, cutoffs, packed=True), 1, by_plane=True)
            .select("image_id", "t", "z", "foreground", "total", (F.col("foreground") / F.col("total")).alias("fraction")))


def otsu_pyramid_counts(store: Store, channel: int = 1, depth: int | None = None,
                        fixed: DataFrame | None = None) -> DataFrame:
    """(image_id, t, level, threshold, method, foreground, total) of the Otsu (or
    fixed) mask at every nearest-neighbour pyramid level.

    Three passes over the channel's tiles, each reduced per tile: ranges, the
    histogram (Otsu cutoff), then per-level counts with the cutoffs attached
    to the array metadata; only small per-tile summaries are shuffled."""
    from tessera.plans.statistics import channel_otsu
    keys = ["image_id", "t"]
    cut = channel_otsu(store, channel, 0).select(*keys, F.col("threshold").alias("otsu"))
    if fixed is not None:
        cut = cut.join(fixed.select("image_id", F.col("threshold").alias("fixed")), "image_id", "left")
    else:
        cut = cut.withColumn("fixed", F.lit(None).cast("double"))
    cut = cut.select(*keys, F.coalesce("fixed", "otsu").alias("threshold"),
                     F.when(F.col("fixed").isNotNull(), "fixed").otherwise("otsu").alias("method"))
    per_store = cut.groupBy("image_id").agg(F.collect_list(F.struct("t", "threshold")).alias("cutoffs"))
    n = source_level_counts(store)
    if depth is not None:
        n = n.withColumn("n_src", F.lit(int(depth)))
    extra = n.join(per_store, "image_id")
    counts = tile_stats.pyramid_level_counts(channel_tiles(store, channel, 0, extra, packed=True, planes=True), channel)
    return counts.join(cut, keys).select("image_id", "t", F.col("level").cast("int").alias("level"),
                                         "threshold", "method", "foreground", "total")


def collection_otsu_report(spark: SparkSession, root: str) -> DataFrame:
    """Per store and time point: channel-1 Otsu cutoff and foreground counts at
    each label level of a pyramid as deep as the source's."""
    r = otsu_pyramid_counts(open_store(spark, root))
    return r.select("image_id", "t", "level", "threshold", "foreground", "total")


def latest_fixed_cutoffs(requests: DataFrame) -> DataFrame:
    """(image_id, threshold): the store's latest request with a finite cutoff."""
    fin = stats.is_finite(F.col("threshold"))
    r = requests.where(fin).groupBy("image_id").agg(
        F.max(F.struct("requested_at", "request_id", "threshold")).alias("r"))
    return r.select("image_id", F.col("r.threshold").alias("threshold"))


def apply_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Mask each (store, time point) of channel 1 with the store's fixed cutoff
    when its request log gives one, else with its Otsu cutoff; counts."""
    fixed = latest_fixed_cutoffs(tables.run_requests(spark, root))
    return (otsu_pyramid_counts(open_store(spark, root), depth=1, fixed=fixed)
            .select("image_id", "t", "threshold", "method", "foreground", "total"))


def downsample_label_aware(spark: SparkSession, root: str, factor: int = 2) -> DataFrame:
    """Majority vote over factor x factor blocks of every label's level 0 (ties
    to the smallest value; partial edge blocks kept)."""
    return majority(label_tiles(open_store(spark, root), None, 0, packed=True), int(factor))


def _tile_shape_array(dims: Column, tile: dict[str, int]) -> Column:
    m = F.create_map(*[x for k, v in tile.items() for x in (F.lit(k), F.lit(int(v)).cast("bigint"))])
    return F.transform(dims, lambda d: F.coalesce(F.try_element_at(m, d), F.lit(1).cast("bigint")))


def retile(spark: SparkSession, root: str, tile: dict[str, int] | None = None) -> DataFrame:
    """Regroup each store's first level onto a new chunk grid (default 1 along
    t, c, z and 64 along y, x); each cell's values in C order."""
    tile = tile or {"t": 1, "c": 1, "z": 1, "y": 64, "x": 64}
    store = open_store(spark, root)
    arrays = image_arrays(store, 0).withColumn("grid", _tile_shape_array(F.col("dims"), tile))
    return regridded(store.chunks, arrays)


def connected_components(spark: SparkSession, root: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """6-connected foreground regions of each store's channel-1 mask (value >
    cutoff) on the first level, per time point; a component's id is the
    smallest linear index z*Y*X + y*X + x of its voxels."""
    return label_components(channel_tiles(open_store(spark, root), 1, 0, packed=True), 1, cutoff)


def small_component_removal(spark: SparkSession, root: str, min_voxels: int = 27,
                            cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Components of at least ``min_voxels`` voxels, with their size and
    bounding-box extents; smaller ones are removed from the mask."""
    cc = connected_components(spark, root, cutoff)
    g = cc.groupBy("image_id", "t", "component").agg(
        F.count(F.lit(1)).cast("bigint").alias("voxels"),
        (F.max("z") - F.min("z") + 1).alias("dz"), (F.max("y") - F.min("y") + 1).alias("dy"),
        (F.max("x") - F.min("x") + 1).alias("dx"))
    return g.where(F.col("voxels") >= int(min_voxels))
