"""Labelling jobs that write label images, and their reports.

Every job writes under a fresh folder in the shared work area (see
``tessera.session.new_work_dir``) unless an output folder is given, and
returns a small DataFrame describing what was written.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.codecs import COMPRESSIONS, numpy_dtype, pack
from tessera.operators import geometry as geo
from tessera.operators import labelling as lab
from tessera.operators.regrid import differing_voxels
from tessera.plans.export import publish
from tessera.plans.labels import validated_requests
from tessera.session import materialize, new_work_dir
from tessera.sinks import zarr_store as zs
from tessera.sinks.object_files import write_files
from tessera.sources import chunks as ch
from tessera.sources import metadata as md
from tessera.sources.image import Store, channel_arrays, label_counts, open_store

SHARD_FACTORS = dict(geo.DEFAULT_SHARD_FACTORS)
REPORT_COLS = ["image_id", "label_name", "level", "t", "threshold", "foreground", "total"]


def label_store(spark: SparkSession, root: str, out: str | None = None, label_name: str = "threshold",
                channel: int = 1, threshold: float | None = None, scale_path: str | None = None,
                depth: int | None = None, factors: dict[str, int] | None = None, method: str = "nearest",
                layout: str = "num", compression: str = "none", run_id: str | None = None, no_shard: bool = False) -> dict:
    """Threshold ``channel`` of every store and write a registered label pyramid.

    Returns the job's output paths plus ``out`` (the written collection).
    """
    if not label_name or label_name in (".", "..") or "/" in label_name or label_name.strip() != label_name:
        raise ValueError(f"invalid label name {label_name!r}")
    store = open_store(spark, root)
    out = out or new_work_dir(spark, "labels")
    plan = lab.default_plan(store, label_name, channel, threshold, scale_path, depth, factors, method, layout, no_shard)
    res = lab.run_labelling(store, plan, out, compression=compression, need_otsu=threshold is None, run_id=run_id)
    res["out"] = out
    return res


def _report(spark: SparkSession, res: dict) -> DataFrame:
    return lab.report(spark, res["manifest"]).select(*REPORT_COLS)


def threshold_to_labels(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: Otsu-threshold channel 1 of every store's first level and
    write a registered binary label pyramid named threshold, with the chunks
    and shards of the source levels.  One report row per store, level and t."""
    return _report(spark, label_store(spark, root))


def threshold_to_labels_sharded(spark: SparkSession, root: str) -> DataFrame:
    """As threshold_to_labels, writing shards of chunk x (t1, c1, z4, y4, x4)."""
    return _report(spark, label_store(spark, root, factors=SHARD_FACTORS))


def threshold_to_labels_unsharded(spark: SparkSession, root: str) -> DataFrame:
    """As threshold_to_labels, writing one object per label chunk."""
    return _report(spark, label_store(spark, root, no_shard=True))


def threshold_to_labels_label_aware(spark: SparkSession, root: str) -> DataFrame:
    """As threshold_to_labels, with coarser levels voted per 2^i block and
    paths scale<i>/<name>."""
    return _report(spark, label_store(spark, root, method="label_aware", layout="dirs"))


def resume_labelling(spark: SparkSession, root: str, out: str, **options) -> DataFrame:
    """Restart a labelling run into ``out`` after an interruption.

    Every run stages its label in a folder of its own and swaps it in only
    when complete, so restarting is running the job again: objects of a
    stopped attempt stay in that attempt's staging folder, never in the label.
    """
    return _report(spark, label_store(spark, root, out=out, **options))


def write_unsharded(spark: SparkSession, root: str) -> DataFrame:
    """Write the label levels as one object per chunk; manifest per object."""
    res = label_store(spark, root, no_shard=True)
    m = spark.read.parquet(res["manifest"])
    return m.select("image_id", F.col("level").cast("int").alias("level"), F.col("idx").alias("chunk"), "key")


def write_sharded(spark: SparkSession, root: str, factors: dict[str, int] | None = None) -> DataFrame:
    """Write the label levels as sharded int8 arrays; manifest per shard file."""
    res = label_store(spark, root, factors=factors or SHARD_FACTORS)
    m = spark.read.parquet(res["manifest"])
    return m.select("image_id", F.col("level").cast("int").alias("level"), F.col("idx").alias("shard"),
                    F.col("n_chunks").cast("int").alias("n_chunks"))


def written_levels(spark: SparkSession, out: str, label_name: str) -> DataFrame:
    """(image_id, level, path, shape, scale) of a label as written under ``out``."""
    st = Store.from_folder(spark, out)
    ll = md.label_levels(st.docs).where(F.col("label_name") == label_name)
    arr = md.array_docs(st.layouts).select("image_id", "array_path", "shape")
    return ll.join(arr, ["image_id", "array_path"], "left").select(
        "image_id", "level", "path", "shape", "scale")


def write_label_pyramid(spark: SparkSession, root: str, layout: str = "num") -> DataFrame:
    """Save all levels of the threshold label under a path layout (num: 0,1,..;
    s: s0,..; dirs: scale<i>/<name>) and return the written levels, read back."""
    res = label_store(spark, root, layout=layout)
    return written_levels(spark, res["out"], "threshold")


def replace_label(spark: SparkSession, root: str, label_name: str = "threshold",
                  depth: int | None = None, out: str | None = None) -> DataFrame:
    """Replace one named label with a new pyramid; other labels are kept.

    The stores' documents and labels are first published in ``out``, where the new label takes the
    place of the old one.  Returns all label levels read back from there: those of labels that this
    run wrote are new, the others kept.
    """
    out = out or new_work_dir(spark, "labels")
    publish(open_store(spark, root), out, chunks_of=F.col("array_path").startswith("labels/"))
    res = label_store(spark, root, out=out, label_name=label_name, depth=depth)
    new = spark.read.parquet(res["manifest"]).select("image_id", "label_name", F.lit("new").alias("origin")).distinct()
    levels = md.label_levels(Store.from_folder(spark, out).docs).select("image_id", "label_name", "level")
    return levels.join(new, ["image_id", "label_name"], "left").select(
        "image_id", "label_name", "level", F.coalesce("origin", F.lit("kept")).alias("origin"))


def label_like_source(store: Store, out: str | None = None) -> DataFrame:
    """Otsu-threshold channel 1 and write labels with the chunks and shards of their source, zstd-compressed.

    One row per store and label level: its shapes, shards with foreground and foreground voxels.
    """
    out = out or new_work_dir(store.spark, "labels")
    plan = lab.default_plan(store)
    res = lab.run_labelling(store, plan, out, compression="zstd")
    accepted, _ = lab.resolve_plan(store, plan)
    levels = lab.job_documents(store, accepted, out, res["run_id"]).select("image_id", F.inline("levels"))
    marked = F.aggregate("fgs", F.lit(0).cast("bigint"), lambda total, n: total + n)
    written = (store.spark.read.parquet(res["manifest"]).select("image_id", "level", marked.alias("marked"))
               .groupBy("image_id", "level").agg(F.count_if(F.col("marked") > 0).alias("filled_shards"),
                                                 F.sum("marked").alias("foreground")))
    return (levels.join(written, ["image_id", "level"], "left").fillna(0, ["filled_shards", "foreground"])
            .select("image_id", "level", F.col("lshape").alias("shape"), F.col("lchunks").alias("chunks"),
                    F.col("lshards").alias("shards"), "filled_shards", "foreground"))


def label_sound_stores(store: Store, out: str | None = None) -> DataFrame:
    """Otsu-threshold channel 1 of stores whose chunks can all be read, and write a registered label.

    A store with a damaged chunk is rejected, as its voxels are unknown and not zero; the chunk is
    listed with the run.  One row per store, label level and time point.
    """
    res = lab.run_labelling(store, lab.default_plan(store), out or new_work_dir(store.spark, "labels"), reject_damaged=True)
    return _report(store.spark, res).drop("label_name")


def refresh_outdated_labels(spark: SparkSession, root: str, out: str | None = None,
                            label_name: str = "threshold") -> DataFrame:
    """Write those labels anew whose source pixels in channel 1 changed after the label was written.

    Labels that an earlier run wrote to ``out`` count as the current ones, so a second run
    changes nothing.  One row per store and time point, with the foreground before and after.
    """
    store = open_store(spark, root)
    if out is not None:
        written = Store.from_folder(spark, out)
        store = Store.from_frames(spark, *(ours.select(theirs.columns).unionByName(theirs) for ours, theirs in (
            (store.group_nodes, written.group_nodes), (store.array_nodes, written.array_nodes),
            (store.chunks, ch.with_payload(written.chunks)))), root)
    labelled = md.group_docs(store.docs).where(F.col("node_path") == f"labels/{label_name}").select(
        "image_id", F.col("modified_at").alias("labelled_at"))
    arrays = materialize(channel_arrays(store, 1, 0).join(labelled, "image_id"))
    # Only uploads after the label are decoded: if one is good, the current chunk is newer than the label.
    newer = ch.axis_cell_filter("c", 1) & (F.col("written_at") > F.col("labelled_at"))
    changed = materialize(ch.current_chunks(store.chunks, arrays, newer).groupBy("image_id")
                          .agg(F.count(F.lit(1)).alias("changed_chunks")))
    plan = lab.default_plan(store, label_name).join(changed, "image_id", "left_semi")
    res = lab.run_labelling(store, plan, out or new_work_dir(spark, "labels"))
    keys = ["image_id", "t"]
    after = lab.report(spark, res["manifest"]).where("level = 0").select(*keys, "threshold", F.col("foreground").alias("after"))
    before = (label_counts(store, label_name, 0).where("value <> 0").groupBy(*keys).agg(F.sum("n").alias("before")))
    t = F.array_position("dims", "t").cast("int")
    n_t = F.when(t > 0, F.element_at("shape", F.greatest(t, F.lit(1)))).otherwise(1).cast("int")
    rows = (arrays.select("image_id", F.explode(F.sequence(F.lit(0), n_t - 1)).alias("t")).join(changed, "image_id", "left")
            .join(before, keys, "left").join(after, keys, "left").fillna(0, ["changed_chunks", "before"]))
    refreshed = F.col("changed_chunks") > 0
    return rows.select(*keys, "changed_chunks", refreshed.alias("refreshed"), "threshold",
                       F.col("before").alias("foreground_before"),
                       F.when(refreshed, F.col("after")).otherwise(F.col("before")).alias("foreground_after"))


def request_plan(store: Store) -> tuple[DataFrame, DataFrame]:
    """(plan, requests): a labelling plan with one row per current valid request."""
    v = validated_requests(store)
    done = v.where(F.col("status") == "done")
    sh = F.col("shards")
    factors = F.when(F.col("no_shard") | sh.isNull(), F.lit(None).cast("map<string,bigint>")).otherwise(
        F.create_map(*[x for a in "tczyx" for x in
                       (F.lit(a), F.coalesce(sh.getField(a), F.lit(1)).cast("bigint"))]))
    method = F.when(F.col("method") == "label_aware", "label_aware").otherwise("nearest")
    layout = F.when(F.col("layout").isin("num", "s", "dirs"), F.col("layout")).otherwise("num")
    plan = done.select("image_id", "label_name", F.col("channel").cast("int").alias("channel"),
                       F.col("threshold").cast("double").alias("fixed"), "scale_path",
                       F.col("levels").cast("int").alias("depth"), factors.alias("factors"), "no_shard",
                       method.alias("method"), layout.alias("layout"), "request_id")
    return plan, v


def run_threshold_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the request log, run the latest valid request per store and
    label name as one labelling job, and report each request's fate."""
    store = open_store(spark, root)
    out = out or new_work_dir(spark, "requests")
    plan, v = request_plan(store)
    res = lab.run_labelling(store, plan, out)
    return request_outcomes(spark, v, res)


def request_outcomes(spark: SparkSession, requests: DataFrame, res: dict, keep: list[str] | None = None) -> DataFrame:
    """Each validated request's fate after a labelling run: status, reason,
    and for the request that ran, the t=0 cutoff and level-0 foreground."""
    rep = lab.report(spark, res["manifest"]).where(F.col("level") == 0)
    per_job = rep.groupBy("image_id", "label_name").agg(
        F.first(F.when(F.col("t") == 0, F.col("threshold")), ignorenulls=True).alias("thr"),
        F.sum("foreground").cast("bigint").alias("fg"))
    rejected = spark.read.parquet(res["rejected"]).select("request_id", F.col("reason").alias("late_reason"))
    j = (requests.join(per_job, ["image_id", "label_name"], "left")
         .join(rejected, "request_id", "left"))
    status = F.when(F.col("late_reason").isNotNull(), "invalid").otherwise(F.col("status"))
    reason = F.coalesce(F.col("reason"), F.col("late_reason"))
    done = status == "done"
    return j.select("request_id", *(keep or []), status.alias("status"), reason.alias("reason"),
                    F.when(done, F.col("thr")).alias("threshold"), F.when(done, F.col("fg")).alias("foreground"))


# --------------------------------------------------------------------------- conversion

CONVERT_SCHEMA = "image_id string, level int, n_chunks int, path string, data binary"


def convert_to_sharded(spark: SparkSession, root: str, out: str | None = None,
                       factors: dict[str, int] | None = None, compression: str | None = None,
                       packer: Callable[[bytes, int], bytes] | None = None) -> DataFrame:
    """Rewrite every image level as a sharded array with unchanged pixels.

    Stored chunk bytes are moved into shard files as they are, or packed anew if a ``compression`` is named
    (by ``packer``, from the bytes and the size of a value, if one is given),
    grouped per shard on executors; new array documents and the image group
    are written beside them.  The input is left untouched.  Pixels are then
    read back from the new files and compared by a per-level checksum.
    """
    store = open_store(spark, root)
    out = out or new_work_dir(spark, "sharded")
    lv = md.levels(store.docs).select("image_id", "level", F.col("path").alias("array_path"))
    docs = md.current_rows(store.array_nodes.select("image_id", "array_path", "node_json", "modified_at"),
                           ["image_id", "array_path"], "modified_at", "node_json")
    arr = (md.usable_arrays(store.layouts).where(F.col("shards").isNull())
           .select("image_id", "array_path", *ch.LAYOUT_COLS)
           .join(lv, ["image_id", "array_path"]).join(docs.select("image_id", "array_path", "node_json"),
                                                       ["image_id", "array_path"]))
    fac = geo.factors_for(F.col("dims"), factors or SHARD_FACTORS)
    cur = ch.current_chunks(store.chunks, arr)
    cur = cur.withColumn("per_shard", fac).withColumn(
        "shard", F.zip_with("idx", "per_shard", lambda i, f: F.floor(i / f).cast("bigint")))
    g = cur.groupBy("image_id", "level", "array_path", "shard").agg(
        F.first("per_shard").alias("per_shard"), F.first("node_json").alias("node_json"),
        F.first("compression").alias("packed"), F.first("data_type").alias("data_type"), F.collect_list(F.struct("idx", "payload")).alias("parts"))
    base = out.rstrip("/")

    def repacked(payload: bytes, packed: str, data_type: str) -> bytes:
        if compression in (None, packed):
            return bytes(payload)
        raw, size = COMPRESSIONS[packed](bytes(payload)), numpy_dtype(data_type).itemsize
        return packer(raw, size) if packer else pack(raw, compression, size=size)

    def write(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                per = [int(p) for p in r.per_shard]
                shard = [int(s) for s in r.shard]
                pieces = {tuple(int(i) - s * p for i, s, p in zip(part["idx"], shard, per)): repacked(part["payload"], r.packed, r.data_type)
                          for part in r.parts}
                rows.append((r.image_id, int(r.level), len(pieces), f"{r.image_id}/{r.array_path}/{zs.chunk_key(shard)}",
                             zs.shard_bytes(pieces, per)))
            yield pd.DataFrame(rows, columns=["image_id", "level", "n_chunks", "path", "data"])
    manifest_path = f"{base}/_runs/convert/manifest"
    g.mapInPandas(write, CONVERT_SCHEMA).write.mode("overwrite").parquet(manifest_path)
    write_files(spark.read.parquet(manifest_path), base)

    # Documents last: array documents with the sharding codec, then the group.
    adocs = arr.select("image_id", "array_path", "node_json", "chunks", fac.alias("per_shard"))
    gdocs = md.current_rows(store.group_nodes.select("image_id", "node_path", "attrs_json", "modified_at"),
                            ["image_id", "node_path"], "modified_at", "attrs_json").where(F.col("node_path") == "")

    @F.pandas_udf("string")
    def sharded_doc(node_json: pd.Series, chunks: pd.Series, per_shard: pd.Series) -> pd.Series:
        out = []
        for text, own, per in zip(node_json, chunks, per_shard, strict=True):
            d = json.loads(text)
            inner = d.get("codecs", [])
            if compression is not None:
                inner = [c for c in inner if c["name"] not in COMPRESSIONS] + zs.compressor(compression, numpy_dtype(d["data_type"]).itemsize)
            d["chunk_grid"] = {"name": "regular", "configuration": {"chunk_shape": [int(c) * int(f) for c, f in zip(own, per, strict=True)]}}
            d["codecs"] = [{"name": "sharding_indexed", "configuration": {
                "chunk_shape": [int(c) for c in own], "codecs": inner,
                "index_codecs": [{"name": "bytes", "configuration": {"endian": "little"}}, {"name": "crc32c"}],
                "index_location": "end"}}]
            out.append(json.dumps(d, indent=2))
        return pd.Series(out)

    def documents(rows: DataFrame, text: Column, *folders: str) -> DataFrame:
        return rows.select(F.concat_ws("/", *folders, F.lit("zarr.json")).alias("path"), text.cast("binary").alias("data"))

    write_files(documents(adocs, sharded_doc("node_json", "chunks", "per_shard"), "image_id", "array_path"), base)
    write_files(documents(gdocs, F.col("attrs_json"), "image_id"), base)

    def checksums(st: Store) -> DataFrame:
        a = (md.levels(st.docs).select("image_id", "level", F.col("path").alias("array_path"))
             .join(md.usable_arrays(st.layouts).select("image_id", "array_path", *ch.LAYOUT_COLS),
                   ["image_id", "array_path"]))
        t = ch.tiles(st.chunks, a, include_unstored=False)
        h = F.xxhash64(F.col("idx"), F.col("data")).cast("decimal(38,0)")
        return t.groupBy("image_id", "level").agg(F.sum(h).alias("h"), F.count(F.lit(1)).alias("k"))
    before = checksums(store)
    after = checksums(Store.from_folder(spark, base)).withColumnRenamed("h", "h2").withColumnRenamed("k", "k2")
    m = spark.read.parquet(manifest_path).groupBy("image_id", "level").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_shards"), F.sum("n_chunks").cast("bigint").alias("n_chunks"))
    j = (arr.select("image_id", "level").join(m, ["image_id", "level"], "left").fillna(0, ["n_shards", "n_chunks"])
         .join(before, ["image_id", "level"], "left").join(after, ["image_id", "level"], "left"))
    # A level without stored chunks has no checksum on either side.
    eq = F.col("h").eqNullSafe(F.col("h2")) & F.col("k").eqNullSafe(F.col("k2"))
    return j.select("image_id", F.col("level").cast("int").alias("level"), "n_shards", "n_chunks",
                    eq.alias("checksum_equal"))


# --------------------------------------------------------------------------- agreement

VARIANTS = {
    "threshold_to_labels": {},
    "threshold_to_labels_sharded": {"factors": SHARD_FACTORS},
    "threshold_to_labels_unsharded": {"no_shard": True},
    "threshold_to_labels_label_aware": {"method": "label_aware", "layout": "dirs"},
}


def label_variant_agreement(spark: SparkSession, root: str, cutoff: float = 300.0) -> DataFrame:
    """Run the four job variants at one cutoff, read each written label back and
    compare it level by level with the plain job: shape, voxels and scale."""
    keys, plain = ["image_id", "level"], "threshold_to_labels"
    tiles, arrays = [], []
    for name, opts in VARIANTS.items():
        st = Store.from_folder(spark, label_store(spark, root, threshold=cutoff, **opts)["out"])
        la = (md.label_levels(st.docs).where(F.col("label_name") == "threshold")
              .join(md.usable_arrays(st.layouts).select("image_id", "array_path", *ch.LAYOUT_COLS),
                    ["image_id", "array_path"]))
        la = materialize(la.select(*keys, "array_path", "scale", *ch.LAYOUT_COLS, F.lit(name).alias("variant")))
        arrays.append(la)
        tiles.append((st, la))
    levels = functools.reduce(DataFrame.unionByName, arrays)
    frames = materialize(levels.groupBy(*keys).agg(
        F.coalesce(F.max(F.when(F.col("variant") == plain, F.col("chunks"))), F.max("chunks")).alias("grid"),
        F.collect_list(F.struct("variant", "shape")).alias("shapes")))
    columns = [*keys, "variant", "grid", "fill_value", "origin", "size", "data"]
    # Chunks of background only are in no variant's way, so stored ones suffice.
    cut = functools.reduce(DataFrame.unionByName, [
        ch.tiles(st.chunks, la.join(frames.select(*keys, "grid"), keys), include_unstored=False, packed=True).select(columns)
        for st, la in tiles])
    differing = differing_voxels(cut, frames, plain)
    base = levels.where(F.col("variant") == plain).select(*keys, F.col("shape").alias("bshape"), F.col("scale").alias("bscale"))
    names = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in VARIANTS])).alias("variant"))
    rows = (frames.select(*keys).crossJoin(names).join(levels.select(*keys, "variant", "shape", "scale"), [*keys, "variant"], "left")
            .join(base, keys, "left").where("shape is not null or bshape is not null").join(differing, [*keys, "variant"], "left"))

    def voxels(shape: Column) -> Column:
        return F.coalesce(F.aggregate(shape, F.lit(1).cast("bigint"), lambda n, m: n * m), F.lit(0).cast("bigint"))

    # Voxels that only one of the two images has differ, too.
    shared = F.zip_with("shape", "bshape", lambda a, b: F.least(a, b))
    alone = voxels(F.col("shape")) + voxels(F.col("bshape")) - 2 * voxels(F.when(F.col("shape").isNotNull() & F.col("bshape").isNotNull(), shared))
    return rows.select("image_id", "variant", F.col("level").cast("int").alias("level"),
                       F.coalesce(F.col("shape") == F.col("bshape"), F.lit(False)).alias("same_shape"),
                       (F.coalesce("n", F.lit(0)) + alone).cast("bigint").alias("differing"),
                       F.coalesce(F.col("scale") == F.col("bscale"), F.lit(False)).alias("same_scale"))
