"""Read a folder of Zarr v3 stores back into the store tables.

A written collection (see ``tessera.sinks.zarr_store``) is scanned with
Spark's ``binaryFile`` source and turned into the same three tables the rest
of the library reads: group documents, array documents and chunk objects.
Of chunk files only the names are listed, and of shards the index at their end is read:
a chunk row names its ``part`` of a file (file, start, size), which is read only if a job
needs that chunk.

Store roots are folders holding a group document with ``multiscales`` or a
``labels`` folder; a file belongs to the deepest root above it.  Staging
folders, moved-aside labels and job logs are skipped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tessera.filesystem import read_range
from tessera.session import materialize
from tessera.sinks.zarr_store import read_shard_index
from tessera.sources import metadata as md


def _files(spark: SparkSession, folder: str, names: str, *columns: str) -> DataFrame:
    """Path, time and other ``columns`` of all files below a folder whose name fits the pattern ``names``."""
    f = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", names).load(folder)
         .select("path", F.col("modificationTime").alias("mtime"), *columns))
    base = folder.rstrip("/")
    rel = F.regexp_replace(F.regexp_replace("path", r"^file:", ""), "^" + _regex_escape(_strip(base)) + "/", "")
    f = f.withColumn("rel", rel)
    skip = (F.col("rel").contains("/.stage-") | F.col("rel").contains("/.replaced-")
            | F.col("rel").startswith("_runs/") | F.col("rel").contains(".tmp-"))
    return f.where(~skip)


def _listed(files: DataFrame) -> DataFrame:
    """The rows of small files, or their names, read once.  Spark counts megabytes for opening a file, so it would
    start a task for every few of them."""
    conf, key = files.sparkSession.conf, "spark.sql.files.openCostInBytes"
    usual = conf.get(key)
    conf.set(key, "4096")
    try:
        return materialize(files)
    finally:
        conf.set(key, usual)


def _strip(p: str) -> str:
    return p[len("file:"):] if p.startswith("file:") else p


def _regex_escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def read_collection(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(group_nodes, array_nodes, chunks) of every store under ``folder``."""
    docs = _files(spark, folder, "zarr.json", "content").select(
        F.regexp_replace("rel", r"/?zarr\.json$", "").alias("dir"), "mtime",
        F.decode("content", "UTF-8").alias("text"))
    docs = _listed(docs)  # small, and every table below needs them
    kind = F.get_json_object("text", "$.node_type")
    has_ms = F.get_json_object("text", "$.attributes.ome.multiscales").isNotNull()
    # Roots: image groups outside any labels folder, and parents of labels folders.
    parts = F.split("dir", "/")
    in_labels = F.array_contains(parts, "labels")
    roots_a = docs.where((kind == "group") & has_ms & ~in_labels).select(F.col("dir").alias("root"))
    roots_b = docs.select(F.regexp_extract("dir", r"^(.*?)/?labels(/.*)?$", 1).alias("root"),
                          in_labels.alias("il")).where("il").select("root")
    roots = materialize(roots_a.unionByName(roots_b).distinct())

    def attach(df: DataFrame, path_col: str) -> DataFrame:
        """The store of each row: the longest root that leads its path.  File contents take no part in the search."""
        segs = F.split(F.col(path_col), "/")
        pref = F.transform(F.sequence(F.lit(0), F.size(segs)),
                           lambda k: F.array_join(F.slice(segs, 1, k), "/"))
        paths = df.select(path_col).distinct().withColumn("root", F.explode(pref)).join(roots, "root")
        agg = df.join(paths.groupBy(path_col).agg(F.max(F.struct(F.length("root"), "root")).alias("_r")), path_col)
        rel = F.when(F.col("_r.root") == "", F.col(path_col)).otherwise(
            F.expr(f"substring({path_col}, length(_r.root) + 2)"))
        return agg.withColumn("image_id", F.col("_r.root")).withColumn("_relpath", rel).drop("_r")

    d = attach(docs, "dir")
    modified = F.timestamp_micros(F.unix_micros(F.col("mtime")))
    group_nodes = d.where(kind == "group").select(
        "image_id", F.col("_relpath").alias("node_path"), F.col("text").alias("attrs_json"),
        modified.alias("modified_at"))
    array_nodes = d.where(kind == "array").select(
        "image_id", F.col("_relpath").alias("array_path"), F.col("text").alias("node_json"),
        modified.alias("modified_at"))

    part = F.struct(F.col("path").alias("file"), F.lit(0).cast("long").alias("start"), F.col("length").alias("size"))
    objs = _listed(_files(spark, folder, "*", "length").where(~F.col("rel").endswith("zarr.json")).select("rel", "mtime", part.alias("part")))
    objs = objs.withColumn("_arr", F.regexp_extract("rel", r"^(.*?)/c([/.].*)?$", 1)) \
               .withColumn("_key", F.regexp_extract("rel", r"^.*?/(c([/.].*)?)$", 1))
    o = attach(objs, "_arr")
    raw = o.select("image_id", F.col("_relpath").alias("array_path"), F.col("_key").alias("chunk_key"),
                   "part", modified.alias("written_at"))
    # Shard files are listed chunk by chunk.
    layouts = md.array_docs(array_nodes).select("image_id", "array_path", "shards", "chunks", "key_separator")
    j = raw.join(layouts, ["image_id", "array_path"], "left")
    per_shard = F.zip_with("shards", "chunks", lambda s, c: (s / c).cast("long"))
    inner = (j.where(F.col("shards").isNotNull()).select("*", F.explode(chunks_in_shard("chunk_key", "part", per_shard)).alias("_c"))
             .select("image_id", "array_path",
                     F.call_function("concat_ws", F.coalesce("key_separator", F.lit("/")), F.lit("c"), F.col("_c.idx")).alias("chunk_key"),
                     F.struct("part.file", "_c.start", "_c.size").alias("part"), "written_at"))
    return group_nodes, array_nodes, j.where(F.col("shards").isNull()).select(*raw.columns).unionByName(inner)


@F.pandas_udf(ArrayType(StructType().add("idx", ArrayType(StringType())).add("start", LongType()).add("size", LongType())))
def chunks_in_shard(keys: pd.Series, parts: pd.DataFrame, per_shard: pd.Series) -> pd.Series:
    """The chunks that a shard holds, with their place in it; none if its index is damaged."""
    out = []
    for key, file, per in zip(keys, parts["file"], per_shard, strict=True):
        per, shard = [int(p) for p in per], [int(i) for i in key.replace(".", "/").split("/")[1:]]
        slots = int(np.prod(per))
        try:
            index = read_shard_index(read_range(file, -(16 * slots + 4), 16 * slots + 4), slots)
        except ValueError:
            out.append([])
            continue
        held = np.flatnonzero(index[:, 0] != np.iinfo(np.uint64).max)
        places = np.stack(np.unravel_index(held, per), axis=1) + np.array(shard) * per
        # A place that no file can have is left to fail when the chunk is read.
        out.append([{"idx": [str(i) for i in at], "start": int(min(start, 1 << 62)), "size": int(min(size, 1 << 62))}
                    for at, (start, size) in zip(places.tolist(), index[held].tolist(), strict=True)])
    return pd.Series(out)
