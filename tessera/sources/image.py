"""Image and label arrays of a store collection, as tiles or voxels.

``image_arrays`` resolves every dataset of each store's first multiscales to its
array layout; ``label_arrays`` does the same for each label group's own
dataset paths (whatever the folder layout).  ``image_tiles`` / ``label_tiles``
then decode them; ``*_voxels`` flatten to one row per voxel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import chunks as ch
from tessera.sources import metadata as md
from tessera.session import materialize, ship_package
from tessera.sources import tables


class Store:
    """The four raw tables of a collection, read lazily from one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        ship_package(spark)
        self.group_nodes = tables.group_nodes(spark, root)
        self.array_nodes = tables.array_nodes(spark, root)
        self.chunks = tables.chunks(spark, root)
        self._docs = self._layouts = self._requests = None

    @property
    def docs(self) -> DataFrame:
        """Current group documents, parsed once and checkpointed (see
        ``metadata.group_docs``); every catalog helper accepts them."""
        if self._docs is None:
            self._docs = materialize(md.group_docs(self.group_nodes))
        return self._docs

    @property
    def layouts(self) -> DataFrame:
        """Current array documents, parsed once and checkpointed (see
        ``metadata.array_docs``)."""
        if self._layouts is None:
            self._layouts = materialize(md.array_docs(self.array_nodes))
        return self._layouts

    @property
    def run_requests(self) -> DataFrame:
        if self._requests is not None:
            return self._requests
        return tables.run_requests(self.spark, self.root)

    @classmethod
    def from_frames(cls, spark: SparkSession, group_nodes: DataFrame, array_nodes: DataFrame,
                    chunks: DataFrame, root: str | None = None,
                    run_requests: DataFrame | None = None) -> "Store":
        """A store collection from DataFrames with the raw table columns
        (``run_requests`` defaults to the request table in ``root``)."""
        obj = cls.__new__(cls)
        obj.spark, obj.root = spark, root
        ship_package(spark)
        obj.group_nodes, obj.array_nodes, obj.chunks = group_nodes, array_nodes, chunks
        obj._docs = obj._layouts = None
        obj._requests = run_requests
        return obj

    def as_of(self, moments: DataFrame, run_requests: DataFrame | None = None) -> "Store":
        """The collection as it stood per store: ``moments`` holds
        (image_id, as_of); only those stores, with the documents and chunk
        uploads written by their time, are kept.  ``moments`` is one row per
        store, joined (broadcast when AQE measures it small) to each table."""
        def cut(df: DataFrame, time_col: str) -> DataFrame:
            return df.join(moments, "image_id").where(F.col(time_col) <= F.col("as_of")).drop("as_of")
        return Store.from_frames(self.spark, cut(self.group_nodes, "modified_at"), cut(self.array_nodes, "modified_at"),
                                 cut(self.chunks, "written_at"), self.root, run_requests)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Store":
        """A store collection read from a folder of Zarr v3 stores."""
        from tessera.sources.zarr_files import read_collection
        g, a, c = read_collection(spark, folder)
        return cls.from_frames(spark, g, a, c)


_OPEN: dict[tuple, Store] = {}


def _signature(root: str):
    """Sizes and modification times of the table files, or None when the
    folder is not on a local or mounted file system."""
    import os
    from tessera.filesystem import local_path
    base = local_path(root)
    if "://" in base or not os.path.isdir(base):
        return None
    sig = []
    for name in (tables.GROUP_NODES, tables.ARRAY_NODES, tables.CHUNKS, tables.RUN_REQUESTS):
        path = os.path.join(base, f"{name}.parquet")
        if os.path.isdir(path):
            for dirpath, _, files in os.walk(path):
                for f in sorted(files):
                    st = os.stat(os.path.join(dirpath, f))
                    sig.append((f, st.st_size, st.st_mtime_ns))
        elif os.path.exists(path):
            st = os.stat(path)
            sig.append((name, st.st_size, st.st_mtime_ns))
    return tuple(sig)


def open_store(spark: SparkSession, root: str) -> Store:
    """The collection in ``root``, reusing its parsed metadata within one Spark
    application as long as the table files are unchanged."""
    sig = _signature(root)
    key = (spark.sparkContext.applicationId, root, sig)
    if sig is not None and key in _OPEN:
        return _OPEN[key]
    store = Store(spark, root)
    if sig is not None:
        _OPEN[key] = store
    return store


def _layout(arrays: DataFrame) -> list[str]:
    return ["image_id", "array_path", *ch.LAYOUT_COLS]


def image_arrays(store: Store, level: int | None = None) -> DataFrame:
    """(image_id, level, path, scale, axis_names, array_path, layout...) per image level."""
    lv = md.levels(store.docs)
    if level is not None:
        lv = lv.where(F.col("level") == level)
    arr = md.usable_arrays(store.layouts).select(*_layout(None))
    return (lv.withColumnRenamed("path", "array_path")
            .join(arr, ["image_id", "array_path"], "inner")
            .withColumn("path", F.col("array_path")))


def label_arrays(store: Store, label_name: str | None = None, level: int | None = None) -> DataFrame:
    """(image_id, label_name, level, path, array_path, scale, layout...) per label level."""
    ll = md.label_levels(store.docs)
    if label_name is not None:
        ll = ll.where(F.col("label_name") == label_name)
    if level is not None:
        ll = ll.where(F.col("level") == level)
    arr = md.usable_arrays(store.layouts).select(*_layout(None))
    return ll.join(arr, ["image_id", "array_path"], "inner")


def _with_extra(arrays: DataFrame, extra: DataFrame | None) -> DataFrame:
    """Attach per-array columns (keyed by image_id, and level when present)
    to the array table, so they travel with each chunk's row instead of being
    joined to decoded tiles later."""
    if extra is None:
        return arrays
    keys = [k for k in ("image_id", "level") if k in extra.columns]
    return arrays.join(extra, keys)


def image_tiles(store: Store, level: int | None = 0, include_unstored: bool = True,
                extra: DataFrame | None = None, packed: bool = False, planes: bool = False) -> DataFrame:
    a = _with_extra(image_arrays(store, level).drop("axis_names"), extra)
    return ch.tiles(store.chunks, a, include_unstored, packed=packed, planes=planes)


def label_tiles(store: Store, label_name: str | None = None, level: int | None = None, packed: bool = False) -> DataFrame:
    return ch.tiles(store.chunks, label_arrays(store, label_name, level), packed=packed)


def image_voxels(store: Store, level: int | None = 0) -> DataFrame:
    """(image_id, level, t, c, z, y, x, value) for the chosen image level(s)."""
    return ch.to_voxels(image_tiles(store, level), ["image_id", "level"])


def label_voxels(store: Store, label_name: str | None = None, level: int | None = None) -> DataFrame:
    """(image_id, label_name, level, t, c, z, y, x, value) for label levels."""
    return ch.to_voxels(label_tiles(store, label_name, level), ["image_id", "label_name", "level"])


def channel_arrays(store: Store, channel: int = 1, level: int | None = 0) -> DataFrame:
    """Image levels that have an axis named c with more than ``channel`` entries."""
    if channel < 0:
        raise ValueError("channel must be non-negative")
    a = image_arrays(store, level).drop("axis_names")
    pos = F.array_position(F.col("dims"), "c").cast("int")
    return a.where((pos > 0) & (F.element_at("shape", pos) > channel))


def channel_tiles(store: Store, channel: int = 1, level: int | None = 0,
                  extra: DataFrame | None = None, packed: bool = False, planes: bool = False) -> DataFrame:
    """Tiles holding one channel; chunk rows of other channels are never decoded."""
    return ch.tiles(store.chunks, _with_extra(channel_arrays(store, channel, level), extra),
                    cell_filter=ch.axis_cell_filter("c", channel), packed=packed, planes=planes)


def channel_voxels(store: Store, channel: int = 1, level: int | None = 0,
                   keep: list[str] | None = None) -> DataFrame:
    """Voxels of one channel (selected by the axis named c) of one level.

    Stores without a c axis, or with too few channels, give no rows.
    """
    v = ch.to_voxels(channel_tiles(store, channel, level), keep or ["image_id", "level"])
    return v.where(F.col("c") == channel)


def rejected_channel_stores(store: Store, channel: int = 1, level: int = 0) -> DataFrame:
    """(image_id, reason) of stores that cannot supply the channel."""
    a = image_arrays(store, level).drop("axis_names")
    pos = F.array_position(F.col("dims"), "c").cast("int")
    ok = a.where((pos > 0) & (F.element_at("shape", F.greatest(pos, F.lit(1))) > channel)).select("image_id")
    reason = F.when(pos == 0, F.lit("no_channel_axis")).otherwise(F.lit("channel_out_of_range"))
    stores = md.image_groups(store.docs).select("image_id")
    j = (stores.join(a.select("image_id", reason.alias("reason")), "image_id", "left")
         .join(ok, "image_id", "left_anti"))
    return j.select("image_id", F.coalesce("reason", F.lit("level_unreadable")).alias("reason"))


def image_counts(store: Store, level: int | None = 0) -> DataFrame:
    """(image_id, level, t, c, value, n): value counts of image levels, counted
    per tile (see ``chunks.tile_value_counts``)."""
    return ch.tile_value_counts(image_tiles(store, level, packed=True), ["image_id", "level"])


def label_counts(store: Store, label_name: str | None = None, level: int | None = None) -> DataFrame:
    """(image_id, label_name, level, t, c, value, n) of label levels, counted per tile."""
    return ch.tile_value_counts(label_tiles(store, label_name, level, packed=True), ["image_id", "label_name", "level"])
