"""URL filtering with a sorted digest array of rules.

A rule is a host and a path prefix, such as ``example.com/en/``.  Its 64-bit xxHash
keys sorted arrays that every executor maps into memory.  A URL is looked up by all
the rules that could fit it; the stored rule text confirms each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import new_work_dir

SHARD_RULES = 1_000_000
HASH_SEED = 42  # that of Spark's xxhash64
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def digests(texts: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t, HASH_SEED) for t in texts), np.uint64, len(texts))


class DigestArray:
    """Sorted keys, and the text and verdict of each rule, mapped from one file.

    Layout: the shard; the number n of rules; n keys; n + 1 ends of texts; n verdicts (1 allows);
    the distinct path lengths behind their number; the texts.
    """

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        words = data[:len(data) // 8 * 8].view("<u8")
        self.shard, n = int(words[0]), int(words[1])
        self.keys, self.ends = words[2:n + 2], words[n + 2:2 * n + 3]
        self.allows, lengths = words[2 * n + 3:3 * n + 3], int(words[3 * n + 3])
        self.path_lengths = words[3 * n + 4:3 * n + 4 + lengths].astype(int).tolist()
        self.texts = data[8 * (3 * n + 4 + lengths):]

    @staticmethod
    def pack(shard: int, rules: list[str], allows: np.ndarray) -> bytes:
        raw = [r.encode() for r in rules]
        keys = digests(raw)
        order = keys.argsort()
        texts = [raw[i] for i in order]
        lengths = sorted({len(r.partition("/")[2]) + 1 for r in rules})
        words = [[shard, len(raw)], keys[order], np.cumsum([0, *map(len, texts)]), allows[order], [len(lengths), *lengths]]
        return b"".join([*(np.asarray(w).astype("<u8").tobytes() for w in words), *texts])

    def find(self, raw: list[bytes], keys: np.ndarray) -> np.ndarray:
        """Position of each candidate's rule, or -1."""
        place, end = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        found = np.full(len(raw), -1)
        for i in np.nonzero(place < end)[0]:
            for p in range(place[i], end[i]):  # several only if two rules share a key
                if self.texts[self.ends[p]:self.ends[p + 1]].tobytes() == raw[i]:
                    found[i] = p
        return found


def candidates(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """All rules that could fit: the host or a domain above it, and a prefix of the path."""
    starts = [0] + [m.end() for m in re.finditer(r"\.", host)]
    for length in lengths:
        if length <= len(path):
            yield from (host[s:] + path[:length] for s in starts if path.startswith("/"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every page.

    ``rules`` has ``rule`` (host and path prefix) and ``verdict`` (allow or block).  A host
    alone, such as ``ads.example``, stands for ``ads.example/``; empty rules fit nothing.  The
    longest fitting rule wins, the longer host on ties; without one the verdict is
    ``otherwise`` and the rule null.  Null and odd URLs have an empty host and path, which no
    rule fits.  Rules are dealt by their digest to files of about ``SHARD_RULES`` each, which tasks
    sort and write, so no process holds a whole list in memory.  A rule given twice is blocked if any of its rows says so.
    """
    spark = pages.sparkSession
    whole = F.when(F.col("rule").contains("/"), F.col("rule")).otherwise(F.concat("rule", F.lit("/")))
    rules = rules.where("rule != ''").withColumn("rule", whole).groupBy("rule").agg(F.min(F.col("verdict") == "allow").alias("allows"))
    shards = max(1, -(-rules.count() // SHARD_RULES))
    folder = new_work_dir(spark, "url-rules") + "/digests"

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"digests": [DigestArray.pack(int(part["shard"].iloc[0]), list(part["rule"]), part["allows"].to_numpy(bool))]})

    # As text, bytes are written as they are; the line end behind the last rule is never read.
    (rules.withColumn("shard", F.pmod(F.xxhash64("rule"), F.lit(shards))).groupBy("shard").applyInPandas(packed, "digests binary")
     .select(F.col("digests").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none")
     .option("mapreduce.output.basename", "url-rules").text(folder))
    files = [r["path"] for r in spark.read.format("binaryFile").load(folder).where("length > 0").select("path").collect()]
    names = [f.rpartition("/")[2] for f in files]
    for file in files:
        spark.sparkContext.addFile(file)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        arrays = {a.shard: a for a in (DigestArray(SparkFiles.get(n)) for n in names)}
        lengths = sorted({n for a in arrays.values() for n in a.path_lengths})
        for hosts, paths in batches:
            best: list[tuple] = [(0, 0, None, otherwise)] * len(hosts)
            tried = [(i, c) for i, (h, p) in enumerate(zip(hosts, paths, strict=True)) for c in candidates(h, p, lengths)]
            raw = [c.encode("utf-8", "replace") for _, c in tried]
            keys = digests(raw)
            home = keys.view(np.int64) % shards
            for shard in arrays.keys() & set(home.tolist()):
                own = np.flatnonzero(home == shard)
                hit = arrays[shard].find([raw[k] for k in own], keys[own])
                for k, place in zip(own[hit >= 0], hit[hit >= 0], strict=True):
                    i, rule = tried[k]
                    verdict = "allow" if arrays[shard].allows[place] else "block"
                    best[i] = max(best[i], (len(rule), rule.index("/"), rule, verdict), key=lambda b: b[:2])
            yield pd.DataFrame([b[2:] for b in best], columns=["rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .select("page_id", "host", "path", judge("host", "path").alias("found"))
            .select("page_id", "host", "path", "found.rule", "found.verdict"))
