"""Near-duplicate documents by SetSketch registers and exact verification.

A document is its set of word shingles.  A SetSketch register holds, on an
exponentially spaced scale, the truncated minimum of exponentially distributed
hashes of the set.  Equal bands of registers suggest candidates, the joint
likelihood of two sketches estimates their similarity, and full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import in_blocks, roots, stored, tiled, whole_groups
from tessera.operators.components import star_roots

SHINGLE_WORDS = 5
BANDS, BAND_REGISTERS = 30, 5
REGISTERS = BANDS * BAND_REGISTERS
BASE, RATE, TOP = 1.1, 20.0, 255
BLOCK_BYTES = 1 << 20
TILE_DOCUMENTS = 2048
MARGIN = 0.2

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(5)
_BYTE_KEYS = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_KEYS = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEEDS = _random.integers(1, 1 << 63, (2, REGISTERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words: a polynomial over their bytes, all words at once."""
    data = np.frombuffer(b"".join(words), np.uint8)
    length = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(length) - length
    place = np.arange(len(data)) - np.repeat(start, length)
    powers = np.cumprod(np.full(int(length.max()) + 1, _STEP))
    return _mixed(np.add.reduceat(_BYTE_KEYS[data] * powers[place], start) + length.astype(np.uint64))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles.

    A-Z count as lower case and ASCII white space parts the words.  A text with fewer than
    five words is one shingle, one without words or null is the empty set.
    """
    out = []
    raw = [b"" if t is None else t.encode("utf-8", "replace").translate(_LOWER) for t in texts]
    for part in in_blocks(map(len, raw), BLOCK_BYTES):
        split = [r.split() for r in raw[part]]
        words = [w for s in split for w in s]
        hashes = _word_hashes(words) if words else np.array([], np.uint64)
        at = 0
        for s in split:
            own = hashes[at:at + len(s)]
            at += len(s)
            n = max(1, len(own) - SHINGLE_WORDS + 1) if len(own) else 0
            total = np.full(n, min(len(own), SHINGLE_WORDS), np.uint64)
            for k in range(min(len(own), SHINGLE_WORDS)):
                total += own[k:k + n] * _PLACE_KEYS[k]
            out.append(np.unique(_mixed(total)))
    return out


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set; the sketch of a union is the larger of each register."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for part in range(0, len(shingles), 512):
        drawn = shingles[None, part:part + 512] * _SEEDS[0][:, None] + _SEEDS[1][:, None]
        np.minimum(least, (drawn ^ (drawn >> np.uint64(29))).min(1), out=least)
    # The smallest of uniform draws becomes the smallest of exponential ones.
    smallest = -np.log1p(-np.minimum(least / 2.0 ** 64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(smallest, 1e-300)) / np.log(BASE)), 0, TOP).astype(np.uint8)


def estimate_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sketches, given the sizes of both sets.

    The counts of registers that are larger in one, in the other and equal have a joint
    likelihood that depends on the similarity alone; it is evaluated on a grid.
    """
    more, less = (left > right).sum(1), (left < right).sum(1)
    u = n_left / (n_left + n_right)
    grid = np.linspace(0, 1, 51)[:, None] * np.minimum(u / (1 - u), (1 - u) / u)

    def above(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (1 - 1 / BASE)) / np.log(BASE)

    up, down = above(u - (1 - u) * grid), above(1 - u - u * grid)
    with np.errstate(divide="ignore", invalid="ignore"):
        likelihood = (np.where(more > 0, more * np.log(up), 0) + np.where(less > 0, less * np.log(down), 0)
                      + (left.shape[1] - more - less) * np.log(np.maximum(1 - up - down, 1e-12)))
    return np.take_along_axis(grid, np.nan_to_num(likelihood, nan=-np.inf).argmax(0)[None], 0)[0]


def _described(documents: DataFrame) -> DataFrame:
    """doc_id, number of shingles, key of the set, its sketch and a hash of the text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                sets = shingle_sets([None if t is None else t for t in part["text"]])
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").to_numpy(), "n_shingles": [len(s) for s in sets],
                    "node": [set_key(s) for s in sets], "sketch": [sketch(s).tobytes() if len(s) else None for s in sets],
                    "text_hash": part["text_hash"].to_numpy()})

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        run, "doc_id long, n_shingles long, node long, sketch binary, text_hash long")


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set; equal sets have equal keys."""
    return int(_mixed(_mixed(shingles + _STEP).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def _pairs_apart(group: np.ndarray, chunk: np.ndarray, crossing: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same group, for sorted groups, one distance at a time."""
    left = np.arange(len(group))
    distance = 1
    while len(left):
        left = left[left + distance < len(group)]
        left = left[group[left] == group[left + distance]]
        right = left + distance
        wanted = ~crossing[left] | (chunk[left] != chunk[right])
        yield left[wanted], right[wanted]
        distance += 1


def _suggested(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Links within buckets whose sketches make the similarity likely; a forest of them per batch."""
    for rows in whole_groups(batches, ["bucket", "tile"], 20_000):
        group = np.cumsum(np.r_[False, (np.diff(rows["bucket"]) != 0) | (np.diff(rows["tile"]) != 0)])
        registers = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), REGISTERS)
        size, node, tile = rows["n_shingles"].to_numpy(float), rows["node"].to_numpy(), rows["tile"].to_numpy()
        near: list[tuple[np.ndarray, np.ndarray]] = []
        for a, b in _pairs_apart(group, rows["chunk"].to_numpy(), tile >> 20 != tile & (1 << 20) - 1):
            sized = np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b])
            a, b = a[sized], b[sized]
            if len(a):
                likely = estimate_similarity(registers[a], registers[b], size[a], size[b]) >= similarity - MARGIN
                near.append((a[likely], b[likely]))
        a, b = (np.concatenate(x) if near else np.array([], int) for x in (zip(*near, strict=True) if near else ((), ())))
        root = roots(len(rows), a, b)
        linked = root != np.arange(len(rows))
        yield pd.DataFrame({"a": node[linked], "b": node[root[linked]]}).drop_duplicates()


def _confirmed(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Links between documents of a tile that their full sets confirm; a forest of them per tile."""
    for rows in whole_groups(batches, ["cluster", "tile"], 1000):
        for (_, tile), part in rows.groupby(["cluster", "tile"], sort=False):
            node, chunk = part["node"].to_numpy(), part["chunk"].to_numpy()
            sets = shingle_sets(list(part["text"]))
            # An id may have other texts too; only the one that was sketched counts.
            real = np.array([set_key(s) == n for s, n in zip(sets, node, strict=True)])
            node, chunk, sets = node[real], chunk[real], [s for s, r in zip(sets, real, strict=True) if r]
            if not sets:
                continue
            crossing = tile >> 20 != tile & (1 << 20) - 1
            size = np.array([len(s) for s in sets])
            order = np.argsort(size, kind="stable")
            flat, number = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
            start, end = np.cumsum(size[order]) - size[order], np.cumsum(size[order])
            root, mark = np.arange(len(sets)), np.zeros(len(flat), bool)
            for i in range(len(sets)):
                # Sorted by size: only sets up to size / similarity can match, and they follow.
                far = np.searchsorted(size[order], size[order[i]] / similarity + 1e-9, "right")
                if far <= i + 1 or not (open_ := (root[i + 1:far] != root[i])).any():
                    continue
                mine = number[start[i]:end[i]]
                mark[mine] = True
                shared = np.add.reduceat(mark[number[start[i + 1]:end[far - 1]]], start[i + 1:far] - start[i + 1], dtype=np.int64)
                mark[mine] = False
                union = size[order[i]] + size[order[i + 1:far]] - shared
                match = open_ & (100 * shared >= round(100 * similarity) * union)
                if crossing:
                    match &= chunk[order[i + 1:far]] != chunk[order[i]]
                met = np.append(root[i + 1:far][match], root[i])
                root[np.isin(root, met)] = met.min()
            linked = root != np.arange(len(sets))
            yield pd.DataFrame({"a": node[order[linked]], "b": node[order[root[linked]]]})


def _links(rows: DataFrame) -> DataFrame:
    return rows.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def near_duplicates(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_hash for every document.

    Documents whose sets reach the Jaccard ``similarity`` are linked; component_id is the
    smallest doc_id that links reach, and that document is kept.  Documents with equal sets
    count as one until the end, so copies are never compared.  Groups of any size are compared in tiles.

    A document without words is linked with nothing.  Rows that share an id share a result
    only if their texts are linked; a row without an id is kept, unless the same text has an id.
    """
    described = stored(_described(documents), "sketches")
    nodes = (described.where("n_shingles > 1 and doc_id is not null").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch")))
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    registers = F.substring(F.col("sketch"), F.col("band") * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS))
    buckets = nodes.select("node", "sketch", band.alias("band")).select("node", F.xxhash64("band", registers).alias("bucket"))
    shared = tiled(buckets, "bucket", "node", TILE_DOCUMENTS)
    suggested = (shared.join(nodes.select("node", "n_shingles", "sketch"), "node")
                 .repartition("bucket", "tile").sortWithinPartitions("bucket", "tile")
                 .mapInPandas(lambda b: _suggested(b, similarity), "a long, b long"))
    likely = star_roots(_links(suggested), [])
    members = (likely.select(F.col("a").alias("node"), F.col("b").alias("cluster"))
               .union(likely.select("b", "b")).distinct())
    placed = tiled(members.join(nodes.select("node", "doc_id"), "node"), "cluster", "node", TILE_DOCUMENTS)
    confirmed = (placed.join(documents.select("doc_id", "text"), "doc_id")
                 .select("cluster", "tile", "chunk", "node", "text")
                 .repartition("cluster", "tile").sortWithinPartitions("cluster", "tile")
                 .mapInPandas(lambda b: _confirmed(b, similarity), "a long, b long"))
    found = star_roots(_links(confirmed), []).select(F.col("a").alias("node"), F.col("b").alias("root"))
    # Roots by node, then the smallest id of every root: one row per distinct set, not per document.
    rooted = (described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
              .join(found, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("node", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (described.select("doc_id", "n_shingles", "node", "text_hash").join(named, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept"), "text_hash"))


def without_near_duplicates(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """The documents with one of each group of near-duplicates, with all their columns."""
    kept = stored(near_duplicates(documents, similarity).where("kept").groupBy("doc_id", "text_hash")
                  .agg(F.count(F.lit(1)).alias("rows")), "kept")

    def rows(of: DataFrame) -> DataFrame:
        same = documents["doc_id"].eqNullSafe(of["doc_id"]) & (F.xxhash64(documents["text"]) == of["text_hash"])
        return documents.join(of, same, "left_semi")

    repeated = kept.where("rows > 1")
    if repeated.isEmpty():
        return rows(kept)
    return rows(kept.where("rows = 1")).unionByName(rows(repeated).dropDuplicates(["doc_id", "text"]))
