"""Catalog jobs: typed views of store metadata, label registries and geometry.

These jobs read only the group and array documents (and, for coverage and
inventory, chunk rows), so they plan and run without touching pixels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import geometry as geo
from tessera.session import new_work_dir
from tessera.sources import metadata as md
from tessera.sources import tables
from tessera.sources.image import Store, open_store


def scan_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each store's resolution levels: position, dataset path and scale vector."""
    return md.levels(tables.group_nodes(spark, root)).select("image_id", "level", "path", "scale")


def scan_axes(spark: SparkSession, root: str) -> DataFrame:
    """Each store's axes: position, name, type and unit (null when absent)."""
    return md.axes(tables.group_nodes(spark, root))


def scan_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Shape, data type, chunk and shard shape, fill value and codecs of every array."""
    a = md.array_docs(tables.array_nodes(spark, root))
    return a.select("image_id", "array_path", "shape", "data_type", "chunks", "shards",
                    "fill_value", "codecs", "key_separator")


def first_registry_positions(group_nodes: DataFrame) -> DataFrame:
    """(image_id, label_name, pos): first registry position of each listed name."""
    return (md.registry_entries(group_nodes)
            .groupBy("image_id", "label_name").agg(F.min("pos").alias("pos")))


def scan_label_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Registered and written label images per store, with version and source."""
    g = tables.group_nodes(spark, root)
    reg = first_registry_positions(g)
    lg = md.label_groups(g).select("image_id", "label_name", F.lit(True).alias("has_group"),
                                   F.col("label_version").alias("version"),
                                   F.col("source_image").alias("source"))
    j = reg.join(lg, ["image_id", "label_name"], "full")
    return j.select("image_id", "label_name", "pos",
                    F.coalesce("has_group", F.lit(False)).alias("has_group"), "version", "source")


def list_labels(spark: SparkSession, root: str, order: str = "registered") -> DataFrame:
    """Label names per store ranked by registry position or by name (code points)."""
    if order not in ("registered", "name"):
        raise ValueError("order must be 'registered' or 'name'")
    reg = first_registry_positions(tables.group_nodes(spark, root))
    # Byte order of UTF-8 equals code-point order, and is case-sensitive.
    key = F.col("pos") if order == "registered" else F.encode(F.col("label_name"), "UTF-8")
    w = Window.partitionBy("image_id").orderBy(key)
    return reg.select("image_id", "label_name", F.row_number().over(w).cast("int").alias("rank"))


def list_labels_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Label names per store ranked by name."""
    return list_labels(spark, root, "name")


def verify_registration(spark: SparkSession, root: str) -> DataFrame:
    """Label groups that exist but are missing from their store's registry."""
    g = tables.group_nodes(spark, root)
    lg = md.label_groups(g).select("image_id", "label_name")
    reg = md.registry_entries(g).select("image_id", "label_name")
    return lg.join(reg, ["image_id", "label_name"], "left_anti")


def stale_labels(spark: SparkSession, root: str) -> DataFrame:
    """Registry entries without groups, groups without registration, groups
    whose datasets have no array document, and names listed twice."""
    store = open_store(spark, root)
    g = store.group_nodes
    entries = md.registry_entries(g)
    reg = entries.select("image_id", "label_name").distinct()
    lg = md.label_groups(g).select("image_id", "label_name")
    unwritten = reg.join(lg, ["image_id", "label_name"], "left_anti").withColumn("problem", F.lit("unwritten"))
    unregistered = lg.join(reg, ["image_id", "label_name"], "left_anti").withColumn("problem", F.lit("unregistered"))
    arrays = md.array_docs(store.layouts).select("image_id", "array_path")
    ll = md.label_levels(g).select("image_id", "label_name", "array_path")
    with_arrays = ll.join(arrays, ["image_id", "array_path"], "left_semi").select("image_id", "label_name").distinct()
    no_arrays = lg.join(with_arrays, ["image_id", "label_name"], "left_anti").withColumn("problem", F.lit("no_arrays"))
    dup = (entries.groupBy("image_id", "label_name").count().where(F.col("count") > 1)
           .select("image_id", "label_name", F.lit("duplicate").alias("problem")))
    return unwritten.unionByName(unregistered).unionByName(no_arrays).unionByName(dup)


def verify_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Checks of every label group document: version 0.5, image-label present,
    source ../.., at least one dataset.  Groups with no parsable row fail all."""
    g = tables.group_nodes(spark, root)
    seen = (g.where(F.col("node_path").startswith("labels/"))
            .select("image_id", F.regexp_replace("node_path", "^labels/", "").alias("label_name")).distinct())
    lg = md.label_groups(g)
    j = seen.join(lg, ["image_id", "label_name"], "left")
    checks = F.array(
        F.struct(F.lit("version").alias("check"), F.coalesce(F.col("ome_version") == "0.5", F.lit(False)).alias("passed")),
        F.struct(F.lit("image_label").alias("check"), F.col("image_label").isNotNull().alias("passed")),
        F.struct(F.lit("source").alias("check"), F.coalesce(F.col("source_image") == "../..", F.lit(False)).alias("passed")),
        F.struct(F.lit("datasets").alias("check"), F.coalesce(F.size("datasets") >= 1, F.lit(False)).alias("passed")),
    )
    return j.select("image_id", "label_name", F.inline(checks))


def metadata_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Metadata rows that cannot be parsed, are of the wrong node type, or lack
    the fields their kind needs; repeats are each listed."""
    return md.unusable_documents(tables.group_nodes(spark, root), tables.array_nodes(spark, root))


def ingest_store_metadata(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed catalog tables and return one row for the current version of every node."""
    return spark.read.parquet(write_store_catalog(spark, root, out or new_work_dir(spark, "catalog"))["nodes"])


def store_catalog(g: DataFrame, a: DataFrame) -> DataFrame:
    """Typed catalog rows from raw group and array document rows."""
    gd = md.group_docs(g)
    ms = F.get(F.col("ome.multiscales"), 0)
    kind = F.when(F.col("kind") == "group_other", F.lit("group")).otherwise(F.col("kind"))
    g_valid = (F.when(F.col("kind") == "group_image",
                      (F.coalesce(F.size(ms.getField("axes")), F.lit(0)) > 0)
                      & (F.coalesce(F.size(ms.getField("datasets")), F.lit(0)) > 0))
               .when(F.col("kind") == "registry", F.col("ome.labels").isNotNull())
               .when(F.col("kind") == "label_group",
                     (F.coalesce(F.size(ms.getField("datasets")), F.lit(0)) > 0)
                     & F.col("ome").getField("image-label").isNotNull())
               .otherwise(F.lit(False)))
    groups = gd.select(
        "image_id", F.col("node_path").alias("path"), kind.alias("kind"),
        F.coalesce(F.col("ome.version"), ms.getField("version")).alias("ome_version"),
        F.when(F.col("kind").isin("group_image", "label_group"), F.size(ms.getField("datasets")).cast("int"))
        .alias("n_levels"),
        F.lit(None).cast("string").alias("data_type"),
        F.lit(None).cast("array<bigint>").alias("shape"),
        F.lit(None).cast("array<bigint>").alias("chunk_shape"),
        (g_valid & (F.col("node_type") == "group")).alias("valid"))
    arrays = md.array_docs(a).select(
        "image_id", F.col("array_path").alias("path"), F.lit("array").alias("kind"),
        F.lit(None).cast("string").alias("ome_version"), F.lit(None).cast("int").alias("n_levels"),
        "data_type", "shape", F.col("chunks").alias("chunk_shape"), "valid")
    return groups.unionByName(arrays).withColumn("valid", F.coalesce("valid", F.lit(False)))


def write_store_catalog(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the typed catalog tables (levels, axes, layouts, registry, nodes and
    quarantine) as Parquet under ``out``; returns the table paths."""
    g = tables.group_nodes(spark, root)
    a = tables.array_nodes(spark, root)
    outs = {
        "levels": md.levels(g).drop("axis_names"),
        "axes": md.axes(g),
        "layouts": scan_layouts(spark, root),
        "registry": md.registry_entries(g),
        "nodes": store_catalog(g, a),
        "quarantine": metadata_quarantine(spark, root),
    }
    paths = {}
    for name, df in outs.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def pyramid_geometry(spark: SparkSession, root: str, scale_path: str | None = None,
                     depth: int | None = None) -> DataFrame:
    """Shape and physical scale of each label level, from the level that was read."""
    store = open_store(spark, root)
    base = base_levels(store, scale_path)
    n = F.lit(depth) if depth is not None else F.col("n_src")
    lv = base.withColumn("level", F.explode(F.sequence(F.lit(0), n - 1)))
    return lv.select("image_id", F.col("level").cast("int").alias("level"),
                     geo.label_shape(F.col("shape"), F.col("dims"), F.col("level")).alias("shape"),
                     geo.label_scale(F.col("scale"), F.col("dims"), F.col("level")).alias("scale"))


def base_levels(store: Store, scale_path: str | None = None) -> DataFrame:
    """Per store: the level read (first dataset by default) with its layout and
    scale, plus the source level count ``n_src``."""
    lv = md.levels(store.docs)
    n_src = lv.groupBy("image_id").agg(F.count(F.lit(1)).cast("int").alias("n_src"))
    pick = lv.where(F.col("level") == 0) if scale_path is None else lv.where(F.col("path") == scale_path)
    arr = md.usable_arrays(store.layouts)
    return (pick.join(arr.select("image_id", F.col("array_path").alias("path"), "shape", "chunks", "dims",
                                 "data_type"), ["image_id", "path"])
            .join(n_src, "image_id"))


def mirror_layout(spark: SparkSession, root: str, clamp: bool = False, depth: int | None = None) -> DataFrame:
    """Chunk grid of every label level: the declared chunk shape of source level
    min(i, n_src - 1); optionally capped by the label shape."""
    store = open_store(spark, root)
    base = base_levels(store)
    n = F.lit(depth) if depth is not None else F.col("n_src")
    lv = (base.select("image_id", "shape", "dims", "n_src", F.explode(F.sequence(F.lit(0), n - 1)).alias("level"))
          .withColumn("source_level", F.least(F.col("level"), F.col("n_src") - 1)))
    src = md.levels(store.docs).join(
        md.usable_arrays(store.layouts).select("image_id", F.col("array_path").alias("path"),
                                                   F.col("chunks").alias("src_chunks")), ["image_id", "path"])
    j = lv.join(src.select("image_id", F.col("level").alias("source_level"), "src_chunks"),
                ["image_id", "source_level"])
    shape = geo.label_shape(F.col("shape"), F.col("dims"), F.col("level"))
    j = j.withColumn("lshape", shape)
    chunks = F.zip_with("src_chunks", "lshape", lambda c, s: F.least(c, s)) if clamp else F.col("src_chunks")
    j = j.withColumn("lchunks", chunks)
    return j.select("image_id", F.col("level").cast("int").alias("level"),
                    F.col("source_level").cast("int").alias("source_level"),
                    F.col("lshape").alias("shape"), F.col("lchunks").alias("chunks"),
                    geo.grid_cells_count(F.col("lshape"), F.col("lchunks")).alias("n_chunks"))


def label_geometry_check(spark: SparkSession, root: str) -> DataFrame:
    """Existing label level shapes against source level shapes and the expected
    round-up pyramid."""
    store = open_store(spark, root)
    arr = md.usable_arrays(store.layouts).select("image_id", "array_path", "shape", "dims")
    ll = md.label_levels(store.docs).join(arr, ["image_id", "array_path"])
    l0 = ll.where(F.col("level") == 0).select("image_id", "label_name", F.col("shape").alias("shape0"),
                                               F.col("dims").alias("dims0"))
    src = (md.levels(store.docs)
           .join(arr.withColumnRenamed("array_path", "path"), ["image_id", "path"])
           .select("image_id", "level", F.col("shape").alias("source_shape"), F.col("dims").alias("sdims")))
    j = ll.join(l0, ["image_id", "label_name"], "left").join(src, ["image_id", "level"], "left")

    def axis(shape_col, dims_col, name):
        return F.element_at(F.col(shape_col), F.array_position(F.col(dims_col), name).cast("int"))
    f = geo.pow2(F.col("level"))
    ly, lx = axis("shape", "dims", "y"), axis("shape", "dims", "x")
    y0, x0 = axis("shape0", "dims0", "y"), axis("shape0", "dims0", "x")
    cy, cx = geo.ceil_div(y0, f), geo.ceil_div(x0, f)
    fy, fx = F.floor(y0 / f).cast("bigint"), F.floor(x0 / f).cast("bigint")
    rounding = (F.when((ly == cy) & (lx == cx), "up").when((ly == fy) & (lx == fx), "down").otherwise("neither"))
    sy, sx = axis("source_shape", "sdims", "y"), axis("source_shape", "sdims", "x")
    same = F.coalesce((ly == sy) & (lx == sx), F.lit(False))
    return j.select("image_id", "label_name", F.col("level").cast("int").alias("level"),
                    F.col("shape").alias("label_shape"), "source_shape", rounding.alias("rounding"),
                    same.alias("same"))


def label_metadata_docs(store: Store, label_name: str = "threshold", depth: int | None = None,
                        layout: str = "num") -> DataFrame:
    """(image_id, doc): the group document of a new binary label per store."""
    from tessera.sinks.zarr_store import label_group_doc, level_path_expr
    base = base_levels(store)
    ax = md.image_groups(store.docs).select("image_id", "axes")
    n = F.lit(depth) if depth is not None else F.col("n_src")
    lv = (base.join(ax, "image_id")
          .select("image_id", "axes", "scale", "dims", F.explode(F.sequence(F.lit(0), n - 1)).alias("level")))
    lv = lv.select("image_id", "axes", "level",
                   level_path_expr(F.col("level"), layout, label_name).alias("path"),
                   geo.label_scale(F.col("scale"), F.col("dims"), F.col("level")).alias("lscale"))
    ds = (lv.groupBy("image_id").agg(
        F.first("axes").alias("axes"),
        F.array_sort(F.collect_list(F.struct("level", "path", "lscale"))).alias("levels")))
    return ds.select("image_id", label_group_doc(F.col("axes"), F.col("levels"), label_name).alias("doc"))


def label_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Group document of a new binary label named threshold for every store."""
    return label_metadata_docs(open_store(spark, root))


def assign_shards(spark: SparkSession, root: str, factors: dict[str, int] | None = None) -> DataFrame:
    """Shard index of every current stored chunk: chunk index div factor per axis."""
    from tessera.sources import chunks as ch
    store = open_store(spark, root)
    arr = md.usable_arrays(store.layouts).select("image_id", "array_path", *ch.LAYOUT_COLS)
    cur = ch.current_chunks(store.chunks, arr)
    f = geo.factors_for(F.col("dims"), factors)
    return cur.select("image_id", "array_path", F.col("idx").alias("chunk"),
                      F.zip_with("idx", f, lambda i, k: F.floor(i / k).cast("bigint")).alias("shard"))
