"""Mixing sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import WORD
from tessera.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
STRATUM_ROWS = 1000


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: float = MOST_REPEATS) -> DataFrame:
    """source, source_size, source_rows and target of each source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the size of the whole corpus by them.  No target passes ``most`` times its
    source's size; what a source can't take is shared again by weight.  The
    result of all these rounds has a closed form: with sources sorted by size
    per weight, those up to some point are full and all others get the same
    amount per unit of weight.  The windows see one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    room = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    whole = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The first source that the level of all those after it doesn't fill sets the level of all.
    first_open = F.when(F.col("level") * F.col("weight") <= room, F.col("level"))
    return (weighed.withColumn("level", left / weight_left)
            .withColumn("level", F.first(first_open, ignorenulls=True).over(whole))
            .select("source", "source_size", "source_rows", F.least(F.col("level") * F.col("weight"), room).alias("target")))


def mix_copies(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
               most: float = MOST_REPEATS) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and text_hash for every document.

    The repetition rate of a source is its target over its size.  Every document
    is taken floor(rate) times, plus one copy with a probability of the rate's
    fraction.  These draws are seeded by hashes and made in strata of about
    ``STRATUM_ROWS`` documents of one source: sorted by size, document number i of a
    stratum with seed u gets the copy if a whole number lies between
    u + (i - 1) * fraction and u + i * fraction.  Each document's chance is the fraction, and
    a source's total stays near its target even with few or very uneven
    documents.  Reruns agree.

    Null texts have size 0, a null source is a source of its own, and repeated rows
    are drawn one by one.  A source without words has the target 0 and no copies.
    """
    sizes = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                         F.xxhash64("text").alias("text_hash")))
    targets = source_targets(sizes, weights, most)
    rated = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("d.*", "source_size", "source_rows", "target")
             .withColumn("rate", F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)))
             .withColumn("stratum", F.pmod(F.xxhash64(F.lit("stratum"), "doc_id"), F.ceil(F.col("source_rows") / STRATUM_ROWS))))
    order = Window.partitionBy("source", "stratum").orderBy("size", "doc_id")
    seed = F.pmod(F.xxhash64(F.lit("seed"), "source", "stratum"), F.lit(1 << 30)) / float(1 << 30)
    part, place = F.col("rate") - F.floor("rate"), F.row_number().over(order)
    drawn = F.floor(seed + place * part) - F.floor(seed + (place - 1) * part)
    return rated.select("doc_id", "source", "size", "source_size", "target",
                        (F.floor("rate") + drawn).cast("int").alias("copies"), "text_hash")


def mixed(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """The documents, each as often as the mix takes it, with all their columns."""
    copies = mix_copies(documents, weights, most).where("copies > 0")
    copies = copies.groupBy("doc_id", "source", "text_hash").agg(F.max("copies").alias("copies"))
    d, c = documents.alias("d"), copies.alias("c")
    same = (F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & F.col("d.source").eqNullSafe(F.col("c.source"))
            & (F.xxhash64("d.text") == F.col("c.text_hash")))
    return d.join(c, same).select("d.*", F.explode(F.sequence(F.lit(1), F.col("c.copies")))).select("d.*")
