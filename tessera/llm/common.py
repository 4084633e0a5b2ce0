"""Helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir, ship_package

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, with this package on the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later uses then read compressed columns instead of repeating the work, also
    after the loss of an executor.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column) -> Column:
    """One of five folds of a document, by the CRC-32 of its id as text; fold 0 is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def hash_share(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def in_blocks(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``limit``, one item at least."""
    start = total = 0
    end = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= limit:
            yield slice(start, end)
            start, total = end, 0
    if end > start:
        yield slice(start, end)


def release_memory() -> None:
    """Give freed memory back to the system; a Python worker would keep it for its next tasks."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that links ``a[i] - b[i]`` reach."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while True:
            nearer = label[label]
            if (nearer == label).all():
                break
            label = nearer
        open_links = label[a] != label[b]
        a, b = a[open_links], b[open_links]
    return label


def tiled(rows: DataFrame, key: str, node: str, size: int) -> DataFrame:
    """Deal the rows of each group so that any two of them meet in one task.

    Adds ``tile`` and ``chunk``.  A group of up to ``size`` rows is one tile.  A
    larger one is cut into chunks of about ``size`` rows by a hash of ``node``,
    and every pair of chunks, also of a chunk with itself, is a tile: no task has
    to hold more than two chunks, however large the group is.  Within a tile
    (``tile`` = i * 2^20 + j) rows are compared across chunks i and j only.
    Groups of a single row are left out.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / size).cast("long")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    return (rows.join(counts, key).withColumn("_parts", parts).drop("_n")
            .withColumn("chunk", F.pmod(F.xxhash64(F.lit("chunk"), node), F.col("_parts")))
            .withColumn("_other", other).drop("_parts")
            .withColumn("tile", F.least("chunk", "_other") * (1 << 20) + F.greatest("chunk", "_other"))
            .drop("_other"))


def whole_groups(batches: Iterator, keys: list[str], limit: int) -> Iterator:
    """Regroup sorted pandas batches so that no group is cut; about ``limit`` rows each."""
    import pandas as pd

    held, rows = [], 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows += len(batch)
        last = tuple(batch[k].iloc[-1] for k in keys)
        if rows < limit or tuple(held[0][k].iloc[0] for k in keys) == last:
            continue
        whole = pd.concat(held, ignore_index=True)
        tail = np.logical_and.reduce([whole[k].to_numpy() == v for k, v in zip(keys, last, strict=True)])
        yield whole[~tail]
        held, rows = [whole[tail]], int(tail.sum())
    if rows:
        yield pd.concat(held, ignore_index=True)
