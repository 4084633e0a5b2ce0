"""Statistics jobs over a store collection: ranges, histograms, Otsu cutoffs.

Each function takes a session and the folder holding the store tables and
returns a lazy DataFrame.  Voxels are the decoded current chunks cropped to
each array's shape, with unstored cells reading the fill value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import stats, tile_stats
from tessera.operators.cutoffs import foreground_counts, same_cutoffs
from tessera.sources.image import Store, channel_tiles, image_tiles, image_voxels, open_store

GROUP = ["image_id", "t", "c"]
CUTOFFS = (100.0, 200.0, 300.0, 500.0, 1000.0, 2000.0, 5000.0)
QUANTILES = (0.01, 0.5, 0.99)


def first_level_histograms(store: Store, nbins: int = stats.NBINS) -> tuple[DataFrame, DataFrame]:
    """(ranges, histogram arrays) per channel of each store's first level, in
    two passes over the tiles (see ``operators.tile_stats``)."""
    rng = tile_stats.group_ranges(image_tiles(store, 0, packed=True, planes=True), ["image_id"])
    return rng, tile_stats.histogram_arrays(lambda extra: image_tiles(store, 0, extra=extra, packed=True, planes=True), ["image_id"],
                                            rng, nbins)


def channel_histograms(store: Store, channel: int = 1, level: int | None = 0,
                       nbins: int = stats.NBINS) -> tuple[DataFrame, DataFrame]:
    """(ranges, histogram arrays) of one channel per (image_id, level, t)."""
    keep = ["image_id", "level"]
    rng = tile_stats.group_ranges(channel_tiles(store, channel, level, packed=True, planes=True), keep).where(F.col("c") == channel)
    h = tile_stats.histogram_arrays(lambda extra: channel_tiles(store, channel, level, extra, packed=True, planes=True), keep, rng, nbins)
    return rng.drop("c"), h.drop("c")


def channel_otsu(store: Store, channel: int = 1, level: int = 0) -> DataFrame:
    """(image_id, t, threshold, n_finite, n_total): Otsu cutoff of one channel."""
    keys = ["image_id", "level", "t"]
    rng, h = channel_histograms(store, channel, level)
    return stats.otsu_with_range(rng, h, keys).drop("level")


def value_range(spark: SparkSession, root: str) -> DataFrame:
    """Min and max of finite values, finite and total voxel counts, for every
    channel of every level of every store."""
    store = open_store(spark, root)
    rng = tile_stats.group_ranges(image_tiles(store, None, packed=True, planes=True), ["image_id", "level"])
    return rng.select("image_id", F.col("level").cast("int").alias("level"), "t", "c", "min", "max",
                      "n_finite", "n_total")


def histogram(spark: SparkSession, root: str, nbins: int = stats.NBINS) -> DataFrame:
    """256-bin equal-width histogram per channel of each store's first level."""
    _, h = first_level_histograms(open_store(spark, root), nbins)
    return stats.histogram_table(h, GROUP, nbins)


def split_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weights, means and between-class score of every split of each histogram."""
    _, h = first_level_histograms(open_store(spark, root))
    return stats.split_scores(h, GROUP).drop("center")


def otsu_from_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Best split bin, its centre (the cutoff) and its score per histogram."""
    _, h = first_level_histograms(open_store(spark, root))
    return stats.otsu_from_histogram(h, GROUP)


def first_level_otsu(store: Store) -> DataFrame:
    """(image_id, t, c, threshold, n_finite, n_total) per channel of the first level."""
    rng, h = first_level_histograms(store)
    return stats.otsu_with_range(rng, h, GROUP)


def otsu_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Otsu cutoff per channel of each store's first level (null without finite values)."""
    return first_level_otsu(open_store(spark, root)).select(*GROUP, "threshold")


def cutoff_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Otsu cutoff of channel 1 at every resolution level, with its difference
    from the level-0 cutoff of the same store and time point."""
    store = open_store(spark, root)
    keys = ["image_id", "level", "t"]
    rng, h = channel_histograms(store, 1, None)
    cut = stats.otsu_with_range(rng, h, keys)
    base = cut.where(F.col("level") == 0).select("image_id", "t", F.col("threshold").alias("t0"))
    return (cut.join(base, ["image_id", "t"], "left")
            .select("image_id", F.col("level").cast("int").alias("level"), "t", "threshold",
                    F.col("n_finite").alias("n"), (F.col("threshold") - F.col("t0")).alias("delta")))


def time_point_cutoff_spread(spark: SparkSession, root: str) -> DataFrame:
    """How much each channel's Otsu cutoff varies across time points."""
    cut = first_level_otsu(open_store(spark, root))
    return (cut.groupBy("image_id", "c").agg(
        F.count("threshold").cast("int").alias("n_t"),
        F.min("threshold").alias("min_cutoff"),
        F.max("threshold").alias("max_cutoff"))
        .withColumn("spread", F.col("max_cutoff") - F.col("min_cutoff")))


def cutoff_sweep(spark: SparkSession, root: str, cutoffs=CUTOFFS) -> DataFrame:
    """Foreground voxels of channel 1 at each of several fixed cutoffs."""
    tiles = channel_tiles(open_store(spark, root), 1, 0, packed=True).withColumn("cutoffs", same_cutoffs(cutoffs))
    return foreground_counts(tiles, 1)


def approx_value_quantiles(spark: SparkSession, root: str, probs=QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of finite values per channel of the first level.

    Uses Spark's mergeable quantile sketch (partial aggregation per task), so
    no task sees a whole volume; ranks are within n/accuracy of exact.
    """
    store = open_store(spark, root)
    v = image_voxels(store, 0)
    fin = v.where(stats.is_finite(F.col("value")))
    q = fin.groupBy(*GROUP).agg(
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("qs"))
    groups = v.select(*GROUP).distinct()
    j = groups.join(q, GROUP, "left")
    out = j.select(*GROUP, F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("i", "p"), "qs")
    return out.select(*GROUP, "p", F.col("qs").getItem(F.col("i")).cast("double").alias("value"))


def approx_distinct_values(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct values per channel of the first level (HyperLogLog++,
    mergeable per task); NaN counts as one value."""
    store = open_store(spark, root)
    v = image_voxels(store, 0).withColumn("value", F.col("value") + F.lit(0.0))
    return v.groupBy(*GROUP).agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct"))


def approx_otsu_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Otsu cutoff of channel 1 per store and time point for very large volumes.

    Each tile is reduced to its range and then to 256 counts where it is decoded, so the
    work per group stays bounded for images of any size and data type, and the cutoff is exact.
    """
    return channel_otsu(open_store(spark, root)).select("image_id", "t", "threshold")
