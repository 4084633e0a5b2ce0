"""Value statistics per group: range, 256-bin histogram, Otsu's cutoff.

Everything starts from ``value_counts``: one row per (group, distinct value)
with its voxel count.  It is built by a map-side-combined aggregate straight
after the voxels are generated, so the only shuffle carries at most one row
per distinct value per group per task (a few thousand rows for 8/16-bit
images, whatever the volume size).  The range, histogram and cutoff are then
joins and aggregates over that small table; the per-group split search runs on
one array of at most ``nbins`` counts per group.

Otsu's method follows N. Otsu, "A Threshold Selection Method from Gray-Level
Histograms", IEEE Trans. SMC 9(1), 1979:
  * bins span the group's finite [min, max]; a constant v is widened to v±0.5;
    edge k is k*step + lo, the last edge is hi; bins are half-open except the
    last, which includes hi;
  * split k (0..nbins-2) has w1 = counts of bins 0..k, w2 = the rest,
    mean1/mean2 the count-weighted bin centres, score w1*w2*(mean1-mean2)^2,
    or -1 when a class is empty;
  * the best split wins, the lowest k on ties; the cutoff is bin k's centre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NBINS = 256


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def value_counts(voxels: DataFrame, keys: list[str], value: str = "value", keep: bool = True) -> DataFrame:
    """(keys, value, n): voxel count per distinct value per group, from voxel
    rows or from rows that already carry a count ``n``.

    -0.0 is folded into 0.0 and every NaN into one NaN.  The table is small
    (bounded by the distinct values per group) and feeds several branches
    (range, histogram, foreground counts), so by default it is computed once
    and checkpointed.
    """
    v = F.col(value) + F.lit(0.0)
    # Rows may already be counts (``sources.chunks.tile_value_counts``).
    n = F.sum("n") if "n" in voxels.columns else F.count(F.lit(1))
    vc = voxels.groupBy(*keys, v.alias("value")).agg(n.cast("bigint").alias("n"))
    if keep:
        from tessera.session import materialize
        vc = materialize(vc)
    return vc


def value_range(vc: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, min, max, n_finite, n_total) from value counts; NaN skipped."""
    fin = is_finite(F.col("value"))
    return vc.groupBy(*keys).agg(
        F.min(F.when(fin, F.col("value"))).alias("min"),
        F.max(F.when(fin, F.col("value"))).alias("max"),
        F.coalesce(F.sum(F.when(fin, F.col("n"))), F.lit(0)).cast("bigint").alias("n_finite"),
        F.sum("n").cast("bigint").alias("n_total"),
    )


def _bin_bounds(lo: Column, hi: Column, nbins: int):
    step = (hi - lo) / F.lit(float(nbins))

    def edge(k: Column) -> Column:
        return F.when(k >= nbins, hi).otherwise(k.cast("double") * step + lo)
    return step, edge


def histogram_ranges(vc: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, lo, hi) over finite values, with a constant v widened to v±0.5."""
    r = (vc.where(is_finite(F.col("value")))
         .groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    same = F.col("lo") == F.col("hi")
    return r.select(*keys,
                    F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                    F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))


def bin_index(value: Column, lo: Column, hi: Column, nbins: int = NBINS) -> Column:
    """Bin of a finite value in [lo, hi]: NumPy's equal-width rule, on doubles."""
    _, edge = _bin_bounds(lo, hi, nbins)
    b0 = F.least(((value - lo) / (hi - lo) * F.lit(float(nbins))).cast("bigint"), F.lit(nbins - 1))
    b1 = F.when(value < edge(b0), b0 - 1).otherwise(b0)
    b2 = F.when((value >= edge(b1 + 1)) & (b1 != nbins - 1), b1 + 1).otherwise(b1)
    return b2.cast("int")


def histogram_arrays(vc: DataFrame, keys: list[str], nbins: int = NBINS,
                     ranges: DataFrame | None = None) -> DataFrame:
    """(keys, lo, hi, counts): each group's histogram as one array of ``nbins``
    counts (empty bins included).  Groups without a finite value give no row.

    A group's histogram is bounded by ``nbins`` entries, so gathering it into
    one row is cheap and lets the split search run without window stages.
    """
    rng = ranges if ranges is not None else histogram_ranges(vc, keys)
    fin = vc.where(is_finite(F.col("value")))
    binned = (fin.join(rng, keys)
              .select(*keys, bin_index(F.col("value"), F.col("lo"), F.col("hi"), nbins).alias("bin"), "n"))
    return dense_histograms(binned, rng, keys, nbins)


def dense_histograms(binned: DataFrame, ranges: DataFrame, keys: list[str], nbins: int = NBINS) -> DataFrame:
    """(keys, lo, hi, counts) from partial (keys, bin, n) rows: counts summed
    per bin (map-side first), then one dense array of ``nbins`` per group."""
    binned = binned.groupBy(*keys, "bin").agg(F.sum("n").cast("bigint").alias("n"))
    per = binned.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(nbins - 1)),
                        lambda b: F.coalesce(F.element_at(F.col("m"), b), F.lit(0).cast("bigint")))
    return ranges.join(per, keys, "left").select(*keys, "lo", "hi", dense.alias("counts"))


def _edges(lo: Column, hi: Column, nbins: int) -> Column:
    """The nbins + 1 bin edges: k*step + lo, and hi for the last."""
    _, edge = _bin_bounds(lo, hi, nbins)
    return F.transform(F.sequence(F.lit(0), F.lit(nbins)), lambda k: edge(k))


def histogram(vc: DataFrame, keys: list[str], nbins: int = NBINS, ranges: DataFrame | None = None) -> DataFrame:
    """(keys, bin, left_edge, right_edge, center, n) with every bin present.

    Groups without a finite value give no rows.  ``ranges`` (keys, lo, hi)
    overrides the range taken from the values.
    """
    return histogram_table(histogram_arrays(vc, keys, nbins, ranges), keys, nbins)


def histogram_table(h: DataFrame, keys: list[str], nbins: int = NBINS) -> DataFrame:
    """One row per bin of each histogram array: edges, centre and count."""
    h = h.select(*keys, "counts", _edges(F.col("lo"), F.col("hi"), nbins).alias("edges"))
    e = h.select(*keys, "counts", "edges", F.explode(F.sequence(F.lit(0), F.lit(nbins - 1))).alias("bin"))
    left = F.element_at("edges", F.col("bin") + 1)
    right = F.element_at("edges", F.col("bin") + 2)
    return e.select(*keys, "bin", left.alias("left_edge"), right.alias("right_edge"),
                    ((left + right) / 2.0).alias("center"),
                    F.element_at("counts", F.col("bin") + 1).alias("n"))


def _split_rows(h: DataFrame, keys: list[str], nbins: int) -> DataFrame:
    """(keys, k, w1, w2, mean1, mean2, score, center) for every split.

    Each group's bins come from one grouped row, so the data is already
    partitioned by group: the running-sum windows (class 1 from bin 0
    upwards, class 2 from the last bin downwards, the order of cumulative
    sums) and the later argmax add no shuffle.
    """
    e = h.select(*keys, F.posexplode(F.arrays_zip(F.col("counts").alias("n"), F.col("centers").alias("c")))
                 .alias("bin", "z"))
    n = F.col("z.n").cast("double")
    e = e.select(*keys, "bin", F.col("z.c").alias("center"), n.alias("cnt"), (n * F.col("z.c")).alias("mass"))
    up = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*keys).orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    nxt = Window.partitionBy(*keys).orderBy("bin")
    e = (e.withColumn("w1", F.sum("cnt").over(up)).withColumn("m1", F.sum("mass").over(up))
         .withColumn("w2h", F.sum("cnt").over(down)).withColumn("m2h", F.sum("mass").over(down)))
    e = (e.withColumn("w2", F.lead("w2h", 1).over(nxt)).withColumn("m2", F.lead("m2h", 1).over(nxt))
         .where(F.col("bin") <= nbins - 2))
    mean1 = F.when(F.col("w1") > 0, F.col("m1") / F.col("w1"))
    mean2 = F.when(F.col("w2") > 0, F.col("m2") / F.col("w2"))
    d = mean1 - mean2
    score = F.when((F.col("w1") > 0) & (F.col("w2") > 0), F.col("w1") * F.col("w2") * (d * d)).otherwise(-1.0)
    return e.select(*keys, F.col("bin").cast("int").alias("k"), "w1", "w2", mean1.alias("mean1"),
                    mean2.alias("mean2"), score.alias("score"), "center")


def _with_centers(h: DataFrame, keys: list[str], nbins: int) -> DataFrame:
    edges = _edges(F.col("lo"), F.col("hi"), nbins)
    h = h.select(*keys, "counts", edges.alias("edges"))
    centers = F.transform(F.sequence(F.lit(1), F.lit(nbins)),
                          lambda i: (F.element_at("edges", i) + F.element_at("edges", i + 1)) / 2.0)
    return h.select(*keys, "counts", centers.alias("centers"))


def split_scores(hist_arrays: DataFrame, keys: list[str], nbins: int = NBINS) -> DataFrame:
    """(keys, k, w1, w2, mean1, mean2, score, center) for every split k of each
    histogram (from ``histogram_arrays``)."""
    return _split_rows(_with_centers(hist_arrays, keys, nbins), keys, nbins)


def otsu_from_histogram(hist_arrays: DataFrame, keys: list[str], nbins: int = NBINS) -> DataFrame:
    """(keys, best_bin, threshold, score): best split, lowest bin on ties."""
    s = split_scores(hist_arrays, keys, nbins)
    best = s.groupBy(*keys).agg(F.max(F.struct(F.col("score"), (-F.col("k")).alias("negk"),
                                               F.col("center"))).alias("b"))
    return best.select(*keys, (-F.col("b.negk")).cast("int").alias("best_bin"),
                       F.col("b.center").alias("threshold"), F.col("b.score").alias("score"))


def otsu_threshold(vc: DataFrame, keys: list[str], nbins: int = NBINS) -> DataFrame:
    """(keys, threshold, n_finite, n_total): Otsu cutoff per group; null without finite values."""
    return otsu_with_range(value_range(vc, keys), histogram_arrays(vc, keys, nbins), keys, nbins)


def otsu_with_range(vr: DataFrame, hist_arrays: DataFrame, keys: list[str], nbins: int = NBINS) -> DataFrame:
    """(keys, threshold, n_finite, n_total) from a range table and histogram arrays."""
    cut = otsu_from_histogram(hist_arrays, keys, nbins).select(*keys, "threshold")
    return vr.join(cut, keys, "left").select(*keys, "threshold", "n_finite", "n_total")
