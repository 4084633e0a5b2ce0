"""Exact top-k inner-product search over an impact-ordered index.

Vectors are small integers.  The index of a block of vectors splits every posting
(dimension, vector, impact) into segments by the magnitude of its impact.  A
search processes the segments score at a time, largest impacts first.  What a
vector can still gain is bounded by the length of its unread postings, so a vector
drops out only once it is proven to stay below the k best; the rest are rescored
exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
VECTOR_BLOCK = 16384


@dataclass
class ImpactIndex:
    """Posting segments of one block of vectors, sorted by id so that ties go to the smaller one."""

    ids: np.ndarray
    vectors: np.ndarray
    segments: list[np.ndarray]  # in each, postings of one impact band; zero elsewhere
    unread: list[np.ndarray]    # length of each vector's postings after that segment
    unit: float                 # size of the largest component, in which segments and lengths are given

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, bands: int = 3) -> ImpactIndex:
        order = np.argsort(ids, kind="stable")
        exact = vectors[order]
        # Bounds are computed in units of the largest component, so that no sum overflows.
        unit = max(1.0, np.abs(exact.astype(np.float64)).max(initial=0))
        vectors = exact / unit
        size = np.abs(vectors)
        rounding = 2.0 ** -22 * (vectors.shape[1] + 2)  # of 32-bit sums over all dimensions, relative to both lengths
        cuts = np.unique(np.quantile(size, np.linspace(0, 1, bands + 1)[1:-1])) if size.size else np.array([])
        band = np.searchsorted(cuts, size, side="left")
        segments, unread, length = [], [], np.sqrt((vectors ** 2).sum(1))
        for b in range(len(cuts), -1, -1):
            segments.append(np.where(band == b, vectors, 0).astype(np.float32))
            unread.append(np.sqrt((np.where(band < b, vectors, 0) ** 2).sum(1)) + rounding * length)
        return cls(ids[order], exact, segments, unread, unit)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, vector id, score) of the k best of this block for each query, itself excluded."""
        n, found = len(self.ids), []
        unit = max(1.0, np.abs(queries.astype(np.float64)).max(initial=0))
        scaled, most = queries / unit, 2.0 ** 63 / unit / self.unit
        length = np.sqrt((scaled ** 2).sum(1))
        for first in range(0, len(queries), 64):
            part = slice(first, first + 64)
            exact, rough, norm = queries[part], scaled[part].astype(np.float32), length[part]
            score = np.zeros((len(exact), n))
            for segment, unread in zip(self.segments, self.unread, strict=True):
                score += rough @ segment.T
                slack = norm[:, None] * unread[None]
                # k + 1, as the query itself may be among the best.
                sure = np.partition(score - slack, n - k - 1, axis=1)[:, n - k - 1] if n > k + 1 else np.full(len(exact), -np.inf)
                sure = np.where(sure < -most, -np.inf, np.minimum(sure, most))  # scores beyond a long are ties
                member = score + slack >= sure[:, None]
                if member.sum() <= 4 * (k + 1) * len(exact):
                    break
            row, col = np.nonzero(member & (query_ids[part][:, None] != self.ids[None]))
            value = inner(exact[row], self.vectors[col])
            order = np.lexsort((col, -value, row))
            row, col, value = row[order], col[order], value[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            best = rank < k
            found.append((row[best] + first, self.ids[col[best]], value[best]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices; those beyond 64 bits become the nearest long."""
    bound = np.abs(a.astype(np.float64)).max(initial=0) * np.abs(b.astype(np.float64)).max(initial=0) * a.shape[1]
    if bound < 2 ** 53:
        return np.einsum("ij,ij->i", a.astype(np.float64), b.astype(np.float64)).astype(np.int64)
    if bound < 2 ** 62:
        return np.einsum("ij,ij->i", a.astype(np.int64), b.astype(np.int64))
    least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    sums = (sum(x * y for x, y in zip(p, q, strict=True)) for p, q in zip(a.tolist(), b.tolist(), strict=True))
    return np.fromiter((min(max(s, least), most) for s in sums), np.int64, len(a))


def quantised(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component, as longs (the nearest one if it is out of their range)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best vectors.

    Both tables have ``vec_id`` and ``vector``, an array of integers.  Queries meet
    the vectors in blocks of fixed size; each pair of blocks is one task that returns
    at most k rows per query.  Ties go to the smaller vec_id.  A query is not its own
    result, and a repeated vec_id counts once, with its smallest vector.  Vectors of different lengths are never compared.
    """
    vectors, queries = (t.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
                        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
                        .withColumn("width", F.size("vector")) for t in (vectors, queries))
    across, down = (max(1, -(-t.count() // size)) for t, size in ((vectors, VECTOR_BLOCK), (queries, QUERY_BLOCK)))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        index = ImpactIndex.build(left["vec_id"].to_numpy(), _matrix(left["vector"]))
        ids = right["vec_id"].to_numpy()
        row, vec, score = index.search(ids, _matrix(right["vector"]), k)
        return pa.table({"query_id": ids[row], "vec_id": vec, "score": score})

    keys = ["width", "across", "down"]
    found = (dealt(vectors, "across", across, "down", down).groupBy(*keys)
             .cogroup(dealt(queries, "down", down, "across", across).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
