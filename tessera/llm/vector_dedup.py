"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms; its hash is the axis
that then lies nearest.  Each table combines two such hashes, and a vector also probes
the next-nearest buckets.  Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import roots, stored, tiled, whole_groups
from tessera.llm.vector_search import finite
from tessera.operators.components import star_roots

TABLES = 6
PROBES = 3
TILE_VECTORS = 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, width) / np.sqrt(width)


def polytope_buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """(vectors, tables, probes) bucket numbers, the likeliest first."""
    width = 1 << max(1, int(np.ceil(np.log2(max(2, vectors.shape[1])))))
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    draw, out = np.random.default_rng(width), []
    for _ in range(tables):
        nearest, size = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * draw.choice([-1.0, 1.0], width))
            axis = np.argsort(-np.abs(turned), axis=1)[:, :2]
            value = np.take_along_axis(turned, axis, 1)
            nearest.append(2 * axis + (value < 0))
            size.append(np.abs(value))
        # The home bucket, then those in which one of both hashes takes its second choice, the closer call first.
        first = nearest[0][:, [0, 1, 0, 1]] * 2 * width + nearest[1][:, [0, 0, 1, 1]]
        loss = np.stack([np.full(len(padded), -1.0), size[0][:, 0] - size[0][:, 1], size[1][:, 0] - size[1][:, 1]], 1)
        loss = np.c_[loss, loss[:, 1] + loss[:, 2]]
        out.append(np.take_along_axis(first, np.argsort(loss, axis=1, kind="stable")[:, :probes], 1))
    return np.stack(out, axis=1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        width = batch["vector"].map(len)
        for _, part in batch.groupby(width):
            codes = polytope_buckets(_matrix(part["vector"]))
            numbers = codes + np.arange(TABLES)[None, :, None] * (1 << 40)
            yield pd.DataFrame({"node": part["node"], "buckets": list(numbers.reshape(len(part), -1))})


def _linked(batches: Iterator[pd.DataFrame], key: str, cosine: float) -> Iterator[pd.DataFrame]:
    """For every tile: each vector's links within it, counted with copies, and a forest of the links."""
    for rows in whole_groups(batches, [key, "tile"], 5000):
        out = []
        group = rows.groupby([key, "tile"], sort=False).ngroup().to_numpy()
        unit = _matrix(rows["vector"])
        # Scaled first: squares of tiny or huge components would leave the range of doubles.
        unit /= np.abs(unit).max(1, keepdims=True)
        unit /= np.sqrt((unit ** 2).sum(1, keepdims=True))
        node, copies, chunk = (rows[c].to_numpy() for c in ("node", "copies", "chunk"))
        tile = rows["tile"].to_numpy()
        edge = np.flatnonzero(np.r_[True, np.diff(group) != 0, True])
        for start, end in zip(edge[:-1], edge[1:], strict=True):
            part = slice(start, end)
            match = unit[part] @ unit[part].T >= cosine
            np.fill_diagonal(match, False)
            if tile[start] >> 20 != tile[start] & (1 << 20) - 1:
                match &= chunk[part][:, None] != chunk[part][None]
            a, b = np.nonzero(match)
            if len(a):
                root = roots(end - start, a, b)
                out.append(pd.DataFrame({"node": node[part], "root": node[part][root], "n": match @ copies[part]}))
        if out:
            yield pd.concat(out)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vec_id``, ``embedding`` and ``label``.

    Vectors of one label are linked if their cosine is at least ``cosine``.  n_links counts all other
    rows linked directly, component_id is the smallest vec_id that links reach, and that row is kept.

    Equal vectors of a label are hashed and compared once.  Buckets only have to bring each
    vector together with one of its near ones: links are counted within the whole
    component afterwards, tile by tile.  Null labels and vectors that are null, zero or not
    finite link with nothing; so do vectors of different lengths.
    """
    usable = F.col("label").isNotNull() & finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = stored(vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"), "label")
                  .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", F.size("vector"), "vector"))),
                  "vectors")
    nodes = stored(rows.where("node is not null").groupBy("node")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"),
                        F.max("label").alias("label"), F.max("vector").alias("vector")), "vectors")
    labels = nodes.select("node", "label", F.size("vector").alias("width"))
    hashed = (nodes.select("node", "vector").mapInPandas(_hashed, "node long, buckets array<long>")
              .select("node", F.explode("buckets").alias("number")).join(labels, "node")
              .select("node", F.xxhash64("label", "width", "number").alias("bucket")))
    content = nodes.select("node", "copies", "vector")
    schema = "node long, root long, n long"

    def compare(groups: DataFrame, key: str) -> DataFrame:
        return (tiled(groups, key, "node", TILE_VECTORS).join(content, "node")
                .repartition(key, "tile").sortWithinPartitions(key, "tile")
                .mapInPandas(lambda b: _linked(b, key, cosine), schema))

    found = compare(hashed, "bucket").where("node != root").select(
        F.greatest("node", "root").alias("a"), F.least("node", "root").alias("b"))
    stars = star_roots(found, [])
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("cluster")).union(stars.select("b", "b")).distinct()
    links = compare(members, "cluster").groupBy("node").agg(F.sum("n").alias("n"))
    named = (nodes.select("node", "copies", "first").join(members, "node", "left").join(links, "node", "left")
             .withColumn("cluster", F.coalesce("cluster", "node")))
    smallest = named.groupBy("cluster").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "cluster").select(
        "node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id", "node").join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")))
