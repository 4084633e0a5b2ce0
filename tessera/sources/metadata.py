"""Typed catalog of store metadata.

Group and array documents arrive as JSON text with a modification time.  A
node may have several rows: exact repeats, torn writes (unparsable text) and
rewrites.  The current version of a node is its latest row whose text parses
as JSON.  Documents are parsed with explicit schemas (never inferred), so the
scan of a large collection stays a single pass with no schema sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Schema of a group document (image group, label registry or label image).
GROUP_DOC_SCHEMA = (
    "zarr_format INT, node_type STRING, attributes STRUCT<ome: STRUCT<"
    "version: STRING, "
    "multiscales: ARRAY<STRUCT<name: STRING, version: STRING, "
    "axes: ARRAY<STRUCT<name: STRING, type: STRING, unit: STRING>>, "
    "datasets: ARRAY<STRUCT<path: STRING, coordinateTransformations: ARRAY<STRUCT<"
    "type: STRING, scale: ARRAY<DOUBLE>, translation: ARRAY<DOUBLE>>>>>>>, "
    "labels: ARRAY<STRING>, "
    "`image-label`: STRUCT<version: STRING, source: STRUCT<image: STRING>, "
    "colors: ARRAY<STRUCT<`label-value`: BIGINT, rgba: ARRAY<INT>>>>>>"
)

_CODEC = ("STRUCT<name: STRING, configuration: STRUCT<endian: STRING, level: INT, "
          "chunk_shape: ARRAY<BIGINT>, index_location: STRING, "
          "codecs: ARRAY<STRUCT<name: STRING, configuration: STRUCT<endian: STRING, level: INT>>>>>")

# Schema of an array document.  fill_value is read as text so that "NaN" and
# numbers both survive, then cast to double.
ARRAY_DOC_SCHEMA = (
    "zarr_format INT, node_type STRING, shape ARRAY<BIGINT>, data_type STRING, "
    "chunk_grid STRUCT<name: STRING, configuration: STRUCT<chunk_shape: ARRAY<BIGINT>>>, "
    "chunk_key_encoding STRUCT<name: STRING, configuration: STRUCT<separator: STRING>>, "
    f"fill_value STRING, codecs ARRAY<{_CODEC}>, dimension_names ARRAY<STRING>"
)

# Default dimension names by rank, used only when an array document and its
# group both lack axis names.
DEFAULT_DIMS = {3: ["z", "y", "x"], 4: ["c", "z", "y", "x"], 5: ["t", "c", "z", "y", "x"]}


def parses(text: Column) -> Column:
    """True when the text is valid JSON."""
    return F.try_parse_json(text).isNotNull()


def current_rows(df: DataFrame, keys: list[str], time_col: str, text_col: str) -> DataFrame:
    """Latest parsable row per key; exact repeats collapse.

    A keyed aggregate (``max`` of a struct led by the timestamp) keeps one row
    per node with partial aggregation, instead of sorting every version.
    """
    latest = (df.where(parses(F.col(text_col)))
              .groupBy(*keys)
              .agg(F.max(F.struct(F.col(time_col).alias("ts"), F.col(text_col).alias("txt"))).alias("cur")))
    return latest.select(*keys, F.col("cur.ts").alias(time_col), F.col("cur.txt").alias(text_col))


# --------------------------------------------------------------------------- groups

def group_docs(group_nodes: DataFrame) -> DataFrame:
    """Current group documents with their parsed ``ome`` attributes and kind.

    Accepts raw group rows, or rows already parsed by this function.
    """
    if "ome" in group_nodes.columns:
        return group_nodes
    cur = current_rows(group_nodes.select("image_id", "node_path", "attrs_json", "modified_at"),
                       ["image_id", "node_path"], "modified_at", "attrs_json")
    doc = F.from_json("attrs_json", GROUP_DOC_SCHEMA)
    kind = (F.when(F.col("node_path") == "", "group_image")
            .when(F.col("node_path") == "labels", "registry")
            .when(F.col("node_path").startswith("labels/"), "label_group")
            .otherwise("group_other"))
    return (cur.withColumn("doc", doc)
            .select("image_id", "node_path", "modified_at", kind.alias("kind"),
                    F.col("doc.node_type").alias("node_type"),
                    F.col("doc.attributes.ome").alias("ome"),
                    F.when(F.col("node_path") == "labels", F.col("attrs_json")).alias("registry_json")))


def _first_multiscale(ome: Column) -> Column:
    return F.get(ome.getField("multiscales"), 0)


def image_groups(group_nodes: DataFrame) -> DataFrame:
    """One row per store with a usable image group: version, axes, datasets."""
    g = group_docs(group_nodes).where(F.col("kind") == "group_image")
    ms = _first_multiscale(F.col("ome"))
    return (g.select("image_id", "modified_at",
                     F.coalesce(F.col("ome.version"), ms.getField("version")).alias("ome_version"),
                     ms.getField("axes").alias("axes"),
                     ms.getField("datasets").alias("datasets"))
            .where(F.col("axes").isNotNull() & (F.size("axes") > 0)
                   & F.col("datasets").isNotNull() & (F.size("datasets") > 0))
            .withColumn("axis_names", F.transform("axes", lambda a: a.getField("name"))))


def scale_of(transforms: Column) -> Column:
    """The vector of the first transform whose type is ``scale``."""
    return F.get(F.filter(transforms, lambda t: t.getField("type") == "scale"), 0).getField("scale")


def levels(group_nodes: DataFrame) -> DataFrame:
    """(image_id, level, path, scale) for every dataset of the first multiscales."""
    g = image_groups(group_nodes)
    return (g.select("image_id", "axis_names", F.posexplode("datasets").alias("level", "ds"))
            .select("image_id", F.col("level").cast("int").alias("level"),
                    F.col("ds.path").alias("path"),
                    scale_of(F.col("ds.coordinateTransformations")).alias("scale"),
                    "axis_names"))


def axes(group_nodes: DataFrame) -> DataFrame:
    """(image_id, pos, name, type, unit) of the first multiscales."""
    g = image_groups(group_nodes)
    return (g.select("image_id", F.posexplode("axes").alias("pos", "ax"))
            .select("image_id", F.col("pos").cast("int").alias("pos"),
                    F.col("ax.name").alias("name"), F.col("ax.type").alias("type"),
                    F.col("ax.unit").alias("unit")))


def registries(group_nodes: DataFrame) -> DataFrame:
    """Current registry documents: (image_id, labels array, ome attributes)."""
    return (group_docs(group_nodes).where(F.col("kind") == "registry")
            .select("image_id", F.col("ome.labels").alias("labels"), "ome"))


def registry_entries(group_nodes: DataFrame) -> DataFrame:
    """(image_id, label_name, pos, first_pos) for every registry entry, repeats kept."""
    r = registries(group_nodes)
    e = r.select("image_id", F.posexplode("labels").alias("pos", "label_name"))
    return e.select("image_id", "label_name", F.col("pos").cast("int").alias("pos"))


def label_groups(group_nodes: DataFrame) -> DataFrame:
    """Current label image groups with version, source, colours and datasets."""
    g = group_docs(group_nodes).where(F.col("kind") == "label_group")
    ms = _first_multiscale(F.col("ome"))
    il = F.col("ome").getField("image-label")
    return g.select(
        "image_id", "node_path",
        F.regexp_replace("node_path", "^labels/", "").alias("label_name"),
        F.col("ome.version").alias("ome_version"),
        il.alias("image_label"),
        il.getField("version").alias("label_version"),
        il.getField("source").getField("image").alias("source_image"),
        ms.getField("axes").alias("axes"),
        ms.getField("datasets").alias("datasets"),
    )


def label_levels(group_nodes: DataFrame) -> DataFrame:
    """(image_id, label_name, level, path, array_path, scale) of every label group."""
    lg = label_groups(group_nodes)
    return (lg.select("image_id", "label_name", F.posexplode("datasets").alias("level", "ds"))
            .select("image_id", "label_name", F.col("level").cast("int").alias("level"),
                    F.col("ds.path").alias("path"),
                    F.concat(F.lit("labels/"), F.col("label_name"), F.lit("/"), F.col("ds.path")).alias("array_path"),
                    scale_of(F.col("ds.coordinateTransformations")).alias("scale")))


# --------------------------------------------------------------------------- arrays

def _codec_names(codecs: Column) -> Column:
    return F.transform(codecs, lambda c: c.getField("name"))


def array_docs(array_nodes: DataFrame) -> DataFrame:
    """Current array documents as typed layouts.

    Columns: image_id, array_path, modified_at, node_type, shape, data_type,
    chunks (inner chunk shape), shards (grid shape when sharded), fill_value,
    codecs (names), key_separator, dimension_names, dims, compression, endian, valid.
    An array whose chunks are packed in a way that can't be read here is not valid.
    Accepts raw array rows, or rows already parsed by this function.
    """
    if "valid" in array_nodes.columns:
        return array_nodes
    cur = current_rows(array_nodes.select("image_id", "array_path", "node_json", "modified_at"),
                       ["image_id", "array_path"], "modified_at", "node_json")
    d = F.from_json("node_json", ARRAY_DOC_SCHEMA)
    cur = cur.withColumn("d", d)
    codecs = F.col("d.codecs")
    shard_codec = F.get(F.filter(codecs, lambda c: c.getField("name") == "sharding_indexed"), 0)
    grid_shape = F.col("d.chunk_grid.configuration.chunk_shape")
    inner = F.when(shard_codec.isNotNull(), shard_codec.getField("configuration").getField("chunk_shape")) \
        .otherwise(grid_shape)
    plain = F.transform(codecs, lambda c: F.struct(
        c.getField("name").alias("name"),
        F.struct(c.getField("configuration").getField("endian").alias("endian"),
                 c.getField("configuration").getField("level").alias("level")).alias("configuration")))
    inner_codecs = F.when(shard_codec.isNotNull(),
                          shard_codec.getField("configuration").getField("codecs")).otherwise(plain)
    enc = F.col("d.chunk_key_encoding")
    sep = F.coalesce(enc.getField("configuration").getField("separator"),
                     F.when(enc.getField("name") == "v2", F.lit(".")).otherwise(F.lit("/")))
    bytes_codec = F.get(F.filter(inner_codecs, lambda c: c.getField("name") == "bytes"), 0)
    packed = F.filter(_codec_names(inner_codecs), lambda name: name != "bytes")
    out = cur.select(
        "image_id", "array_path", "modified_at",
        F.col("d.node_type").alias("node_type"),
        F.col("d.shape").alias("shape"),
        F.col("d.data_type").alias("data_type"),
        inner.alias("chunks"),
        F.when(shard_codec.isNotNull(), grid_shape).alias("shards"),
        F.when(F.col("d.fill_value") == "true", 1.0).when(F.col("d.fill_value") == "false", 0.0)
         .otherwise(F.col("d.fill_value").try_cast("double")).alias("fill_value"),
        _codec_names(codecs).alias("codecs"),
        sep.alias("key_separator"),
        F.col("d.dimension_names").alias("dimension_names"),
        F.when(F.size(packed) == 0, "none")
         .when((F.size(packed) == 1) & F.get(packed, 0).isin("gzip", "zstd", "blosc"), F.get(packed, 0)).alias("compression"),
        F.coalesce(bytes_codec.getField("configuration").getField("endian"), F.lit("little")).alias("endian"),
    )
    valid = ((F.col("node_type") == "array") & F.col("shape").isNotNull() & F.col("data_type").isNotNull()
             & F.col("chunks").isNotNull() & F.col("codecs").isNotNull() & F.col("compression").isNotNull()
             & (F.size("chunks") == F.size("shape")))
    dims = F.coalesce(
        F.col("dimension_names"),
        F.when(F.size("shape") == 3, F.array(*[F.lit(x) for x in DEFAULT_DIMS[3]]))
         .when(F.size("shape") == 4, F.array(*[F.lit(x) for x in DEFAULT_DIMS[4]]))
         .when(F.size("shape") == 5, F.array(*[F.lit(x) for x in DEFAULT_DIMS[5]])))
    return out.select("*", F.coalesce(valid, F.lit(False)).alias("valid"), dims.alias("dims"))


def usable_arrays(array_nodes: DataFrame) -> DataFrame:
    """Current, valid array layouts with resolved axis names."""
    return array_docs(array_nodes).where(F.col("valid"))


# --------------------------------------------------------------------------- unusable

def unusable_documents(group_nodes: DataFrame, array_nodes: DataFrame) -> DataFrame:
    """Rows of both tables that cannot be parsed, are of the wrong node type, or lack fields that
    their kind needs, with the reason; ``superseded`` if a later document of the node parses."""
    gd = F.from_json("attrs_json", GROUP_DOC_SCHEMA)
    ms = F.get(gd.getField("attributes").getField("ome").getField("multiscales"), 0)
    g_reason = (F.when(~parses(F.col("attrs_json")), "unparsable")
                .when(F.coalesce(gd.getField("node_type"), F.lit("")) != "group", "wrong_kind")
                .when((F.col("node_path") == "")
                      & (ms.isNull() | (F.coalesce(F.size(ms.getField("axes")), F.lit(0)) < 1)
                         | (F.coalesce(F.size(ms.getField("datasets")), F.lit(0)) < 1)), "missing_fields"))
    gq = group_nodes.select(F.lit("group_nodes").alias("table"), "image_id", F.col("node_path").alias("path"),
                  "modified_at", g_reason.alias("reason"), parses(F.col("attrs_json")).alias("ok_json"))
    ad = F.from_json("node_json", ARRAY_DOC_SCHEMA)
    a_reason = (F.when(~parses(F.col("node_json")), "unparsable")
                .when(F.coalesce(ad.getField("node_type"), F.lit("")) != "array", "wrong_kind")
                .when(ad.getField("shape").isNull() | ad.getField("data_type").isNull()
                      | ad.getField("chunk_grid").isNull() | ad.getField("codecs").isNull(), "missing_fields"))
    aq = array_nodes.select(F.lit("array_nodes").alias("table"), "image_id", F.col("array_path").alias("path"),
                  "modified_at", a_reason.alias("reason"), parses(F.col("node_json")).alias("ok_json"))
    rows = gq.unionByName(aq)
    latest_ok = (rows.where("ok_json").groupBy("table", "image_id", "path")
                 .agg(F.max("modified_at").alias("latest_ok")))
    bad = rows.where(F.col("reason").isNotNull()).join(latest_ok, ["table", "image_id", "path"], "left")
    return bad.select("table", "image_id", "path", "modified_at", "reason",
                      F.coalesce(F.col("latest_ok") > F.col("modified_at"), F.lit(False)).alias("superseded"))
