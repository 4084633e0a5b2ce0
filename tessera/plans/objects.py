"""Object jobs: measuring the objects of a channel, scoring them against instance labels, unusual wells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import objects as ob
from tessera.plans.labels import instance_labels
from tessera.plans.pixels import otsu_pyramid_counts
from tessera.plans.statistics import channel_otsu
from tessera.session import materialize
from tessera.sources import chunks as ch
from tessera.sources.image import Store, channel_arrays, channel_tiles, label_arrays, open_store

MIN_VOXELS = 27


def _found(store: Store, channel: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of the channel's Otsu foreground, and the object of each piece in them."""
    cutoffs = (channel_otsu(store, channel, 0).groupBy("image_id")
               .agg(F.collect_list(F.struct("t", "threshold")).alias("cutoffs")))
    blocks = materialize(ob.object_blocks(channel_tiles(store, channel, 0, cutoffs, packed=True), channel))
    return blocks, ob.object_of_piece(blocks)


def measure_objects(spark: SparkSession, root: str, channel: int = 1, min_voxels: int = MIN_VOXELS) -> DataFrame:
    """Size of every object of the channel's Otsu mask on the first level, and its mean, least and
    largest finite value in each channel.

    An object's voxels are linked by steps of 1 along z, y or x; its id is their smallest
    linear index.  Objects below ``min_voxels`` are dropped.
    """
    store = open_store(spark, root)
    blocks, objects = _found(store, channel)
    arrays = channel_arrays(store, channel, 0)
    measures = ob.object_measures(blocks, ch.tiles(store.chunks, arrays, beside=(ob.grid_cell(), blocks), packed=True), objects)

    def step(axis: str):
        place = F.array_position("dims", axis).cast("int")
        return F.when(place > 0, F.element_at("scale", F.greatest(place, F.lit(1)))).otherwise(1.0)

    sizes = arrays.select("image_id", (step("z") * step("y") * step("x")).alias("voxel_volume"))
    return (measures.where(F.col("voxels") >= min_voxels).join(sizes, "image_id")
            .select("image_id", "t", "object", "c", "voxels", (F.col("voxels") * F.col("voxel_volume")).alias("volume"),
                    "mean_value", "min_value", "max_value"))


def score_object_detection(spark: SparkSession, root: str, channel: int = 1, min_voxels: int = MIN_VOXELS) -> DataFrame:
    """How well the objects of ``measure_objects`` match the instances that existing labels mark.

    An object and an instance match if they share more than half of their union.  Labels whose
    first level has other sizes than the image are left out.
    """
    store = open_store(spark, root)
    blocks, objects = _found(store, channel)
    image = channel_arrays(store, channel, 0).select(
        "image_id", F.array(*[ob.along(a, "shape", 1) for a in ob.CELL_AXES]).alias("extent"),
        F.array(*[ob.along(a, "chunks", 1) for a in ob.CELL_AXES]).alias("grid"))
    labels = (label_arrays(store, None, 0).join(instance_labels(store), ["image_id", "label_name"], "left_semi")
              .withColumn("extent", F.array(*[ob.along(a, "shape", 1) for a in ob.CELL_AXES]))
              .join(image, ["image_id", "extent"]))
    labels = materialize(labels)
    tiles = ch.tiles(store.chunks, labels, packed=True)
    keys = ["image_id", "label_name", "t"]
    instances = (ch.tile_value_counts(tiles, ["image_id", "label_name"]).where("value <> 0")
                 .groupBy(*keys, F.col("value").cast("bigint").alias("instance")).agg(F.sum("n").alias("marked")))
    instances = materialize(instances)
    found = materialize(ob.object_sizes(blocks, objects).where(F.col("voxels") >= min_voxels))
    union = F.col("voxels") + F.col("marked") - F.col("shared")
    matches = (ob.instance_overlaps(blocks, tiles, objects).join(found, ["image_id", "t", "object"])
               .join(instances, [*keys, "instance"]).where(2 * F.col("shared") > union)
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("matched"), F.avg(F.col("shared") / union).alias("mean_overlap")))
    times = labels.select("image_id", "label_name",
                          F.explode(F.sequence(F.lit(0), F.get("extent", F.lit(0)).cast("int") - 1)).alias("t"))
    counts = (times.join(found.groupBy("image_id", "t").agg(F.count(F.lit(1)).alias("found")), ["image_id", "t"], "left")
              .join(instances.groupBy(*keys).agg(F.count(F.lit(1)).alias("instances")), keys, "left")
              .join(matches, keys, "left").fillna(0, ["found", "instances", "matched"]))
    return counts.select(*keys, "found", "instances", "matched", F.try_divide("matched", "found").alias("precision"),
                         F.try_divide("matched", "instances").alias("recall"), "mean_overlap")


def plate_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the foreground share of each well lies from the median of its plate, in median deviations.

    The plate is the part of the store's path before the first slash.
    """
    counts = otsu_pyramid_counts(open_store(spark, root), depth=1)
    wells = materialize(counts.groupBy("image_id").agg((F.sum("foreground") / F.sum("total")).alias("share"))
                        .withColumn("plate", F.substring_index("image_id", "/", 1)))
    off = F.abs(F.col("share") - F.col("plate_median"))
    judged = wells.join(wells.groupBy("plate").agg(F.median("share").alias("plate_median")), "plate")
    spread = judged.groupBy("plate").agg(F.median(off).alias("plate_spread"))
    score = F.when(F.col("plate_spread") != 0, (F.col("share") - F.col("plate_median")) / F.col("plate_spread"))
    return judged.join(spread, "plate").select("image_id", "plate", "share", "plate_median", "plate_spread", score.alias("score"))
