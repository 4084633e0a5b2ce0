"""Chunk objects: checks, current versions, grid cells and decoded tiles.

A chunk row is usable when its array has a current document, its key names a
cell of the array's chunk grid, and its payload decodes to exactly one full
chunk.  Among usable rows the latest ``written_at`` per cell is current.  Cells
with no current chunk read as the array's fill value.

Scale notes:
* current versions are chosen by a keyed aggregate on (store, array, cell),
  which shuffles the still-compressed payloads once; a hot store spreads over
  its many cells, so no task holds a whole volume;
* grid cells are generated in two steps (blocks of cells, then cells) with a
  repartition in between, so one huge array does not expand inside one task;
* decoding is an Arrow UDF over NumPy, which passes tiles on in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from tessera.filesystem import read_range
from tessera.functions.codecs import decode_chunk
from tessera.operators.tile_axes import five_axes, newest_values

LAYOUT_COLS = ["shape", "chunks", "data_type", "endian", "compression", "fill_value", "key_separator", "dims"]

# Cells generated per block before the shuffle that spreads the blocks.
CELL_BLOCK = 4096


@pandas_udf(BinaryType())
def _read_part(part: pd.DataFrame) -> pd.Series:
    return pd.Series([read_range(*p) if p[2] > 0 else b"" for p in zip(part["file"], part["start"], part["size"], strict=True)], dtype=object)


def with_payload(rows: DataFrame) -> DataFrame:
    """Chunk rows with their bytes.  Rows of stores in a folder only name a ``part`` of a file until then:
    filter first, and nothing else is read."""
    return rows if "payload" in rows.columns else rows.select("*", _read_part("part").alias("payload")).drop("part")


# Decoded values that leave a task's Python worker at once (8 MB): tiles can be far larger than the
# compressed chunks that a batch brings.
BLOCK_VALUES = 1 << 20

_VALUES = pa.list_(pa.field("element", pa.float64()))


@arrow_udf(BooleanType())
def _decodes(payload: pa.Array, compression: pa.Array, data_type: pa.Array, endian: pa.Array,
             n_voxels: pa.Array, check: pa.Array) -> pa.Array:
    rows = zip(payload, *(c.to_pylist() for c in (compression, data_type, endian, n_voxels, check)), strict=True)
    return pa.array([decode_chunk(p.as_buffer(), g, dt, en, n) is not None if ck else None for p, g, dt, en, n, ck in rows], pa.bool_())


_DECODED = StructType([StructField("k", IntegerType()), StructField("data", ArrayType(DoubleType()))])


@arrow_udf(_DECODED)
def _decode_versions(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Per cell: the index of the newest version that decodes to a full chunk
    (-1 if none) and its cropped values; otherwise the fill value, once."""
    def block(tiles: list[tuple[int, np.ndarray]]) -> pa.Array:
        ends = np.cumsum([0, *(len(values) for _, values in tiles)], dtype=np.int32)
        data = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([values for _, values in tiles])), type=_VALUES)
        return pa.StructArray.from_arrays([pa.array([k for k, _ in tiles], pa.int32()), data], ["k", "data"])

    for versions, *layout in batches:
        payloads, ends = versions.values.field("payload"), versions.offsets.to_pylist()
        tiles, held = [], 0
        for start, end, stored, *row in zip(ends, ends[1:], versions.is_valid().to_pylist(), *(c.to_pylist() for c in layout), strict=False):
            tiles.append(newest_values((payloads[i].as_buffer() for i in range(start, end if stored else start)), *row))
            held += len(tiles[-1][1])
            if held >= BLOCK_VALUES:
                yield block(tiles)
                tiles, held = [], 0
        if tiles or not len(versions):
            yield block(tiles) if tiles else pa.array([], pa.struct([("k", pa.int32()), ("data", _VALUES)]))


def _grid(shape: Column, chunks: Column) -> Column:
    return F.zip_with(shape, chunks, lambda s, c: F.floor((s + c - 1) / c).cast("bigint"))


def _product(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(1).cast("bigint"), lambda acc, x: acc * x.cast("bigint"))


def check_chunk_rows(chunks: DataFrame, arrays: DataFrame, how: str = "left",
                     cell_filter: Column | None = None) -> DataFrame:
    """Chunk rows with their array layout, parsed cell index ``idx`` and a
    ``pre_reason`` from checks that need no decoding (no_array, bad_key,
    out_of_grid; null when they pass).  Runs entirely in the JVM."""
    extra = [c for c in arrays.columns if c not in ("image_id", "array_path")]
    a = arrays.select("image_id", "array_path", *extra, F.lit(True).alias("_has_array"))
    c = chunks.select("image_id", "array_path", "chunk_key", "payload" if "payload" in chunks.columns else "part", "written_at")
    j = c.join(a, ["image_id", "array_path"], how)
    key = F.col("chunk_key")
    sep = F.col("key_separator")
    shaped = (F.when(sep == "/", key.rlike(r"^c(/[0-9]{1,18})*$"))
              .when(sep == ".", key.rlike(r"^c(\.[0-9]{1,18})*$"))
              .otherwise(F.lit(False)))
    parts = F.when(F.length(key) > 1,
                   F.slice(F.split(F.translate(key, ".", "/"), "/"), 2, F.length(key))) \
        .otherwise(F.array().cast("array<string>"))
    idx = F.transform(parts, lambda p: p.cast("bigint"))
    j = j.select("*", F.when(shaped, idx).alias("idx"))
    if cell_filter is not None:
        j = j.where(cell_filter)
    j = with_payload(j)
    bad_key = ~F.coalesce(shaped & (F.size("idx") == F.size("shape")), F.lit(False))
    grid = _grid(F.col("shape"), F.col("chunks"))
    out_of_grid = F.exists(F.zip_with(F.col("idx"), grid, lambda i, g: i >= g), lambda b: b)
    pre = (F.when(F.col("_has_array").isNull(), F.lit("no_array"))
           .when(bad_key, F.lit("bad_key"))
           .when(out_of_grid, F.lit("out_of_grid")))
    base = [c for c in j.columns if c != "_has_array"]
    return j.select(*base, pre.alias("pre_reason"))


def annotate_chunk_rows(chunks: DataFrame, arrays: DataFrame, how: str = "left",
                        cell_filter: Column | None = None) -> DataFrame:
    """Every chunk row with its array layout, parsed cell index and a ``reason``
    (null for usable rows, else no_array, bad_key, out_of_grid or undecodable).

    ``arrays`` holds current array layouts (see ``metadata.usable_arrays``) plus
    any extra columns to carry; ``how="inner"`` restricts to those arrays.
    ``cell_filter`` (over ``idx`` and the array columns) drops rows before
    they are decoded.
    """
    j = check_chunk_rows(chunks, arrays, how, cell_filter)
    base = [c for c in j.columns if c != "pre_reason"]
    ok = _decodes(F.col("payload"), F.col("compression"), F.col("data_type"), F.col("endian"),
                  _product(F.col("chunks")), F.col("pre_reason").isNull())
    reason = F.coalesce(F.col("pre_reason"), F.when(~ok, F.lit("undecodable")))
    return j.select(*base, reason.alias("reason"))


def current_chunks(chunks: DataFrame, arrays: DataFrame, cell_filter: Column | None = None,
                   group_keys: list[str] | None = None) -> DataFrame:
    """One row per (image_id, array_path, idx) holding the current payload.

    Only chunks of the given arrays are considered.  Columns: image_id,
    array_path, idx, chunk_key, written_at, payload, plus the array columns.
    ``group_keys`` are further array columns that tell apart several readers
    of the same array (for example two label jobs on one level).
    """
    rows = annotate_chunk_rows(chunks, arrays, "inner", cell_filter).where(F.col("reason").isNull())
    gk = list(group_keys or [])
    extra = [c for c in arrays.columns if c not in ("image_id", "array_path", *gk)]
    cur = (rows.groupBy("image_id", "array_path", *gk, "idx")
           .agg(F.max(F.struct("written_at", "payload", "chunk_key")).alias("cur"),
                F.first(F.struct(*extra)).alias("lay")))
    return cur.select("image_id", "array_path", *gk, "idx",
                      F.col("cur.chunk_key").alias("chunk_key"),
                      F.col("cur.written_at").alias("written_at"),
                      F.col("cur.payload").alias("payload"),
                      *[F.col(f"lay.{c}").alias(c) for c in extra])


def grid_cells(arrays: DataFrame) -> DataFrame:
    """Every chunk-grid cell of the given arrays: the array columns plus ``idx``."""
    grid = _grid(F.col("shape"), F.col("chunks"))
    a = arrays.select("*", grid.alias("_grid")).select("*", _product(F.col("_grid")).alias("_n"))
    blocks = a.where(F.col("_n") > 0).select("*", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / CELL_BLOCK).cast("bigint"))).alias("_blk"))
    blocks = blocks.repartition("image_id", "array_path", "_blk")
    cells = blocks.select("*", F.explode(F.sequence(
        F.col("_blk") * CELL_BLOCK, F.least(F.col("_n"), (F.col("_blk") + 1) * CELL_BLOCK) - 1)).alias("_cell"))
    ndim = F.size("_grid")
    # C-order unravel of the linear cell number over the grid.
    idx = F.transform(F.sequence(F.lit(0), ndim - 1),
                      lambda k: (F.col("_cell") / _product(F.slice(F.col("_grid"), k + 2, 64))).cast("bigint")
                      % F.get(F.col("_grid"), k))
    idx = F.when(ndim > 0, idx).otherwise(F.array().cast("array<bigint>"))
    return cells.select(*arrays.columns, idx.alias("idx"))


# Voxels of the largest plane that is passed on as one tile where nothing is stored (2 MB as doubles).
PLANE_VALUES = 1 << 18


def plane_cells(arrays: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The grid cells of arrays, with all those of an empty plane as one.

    A plane lies along the last two axes.  ``stored`` has the cells with uploads (``keys`` and ``idx``).
    A plane without any is one row, whose ``chunks`` has the plane's extent, as long as it isn't too large.
    """
    n = F.size("chunks")
    plane = F.transform("chunks", lambda c, k: F.when(k >= n - 2, F.greatest(c, F.element_at("shape", k + 1))).otherwise(c))
    own = [c for c in arrays.columns if c != "chunks"]
    planes = (arrays.select(*own, F.col("chunks").alias("_own"), plane.alias("_plane"))
              .withColumn("_whole", (F.size("_own") >= 2) & (_product(F.col("_plane")) <= PLANE_VALUES))
              .withColumn("chunks", F.when(F.col("_whole"), F.col("_plane")).otherwise(F.col("_own"))).drop("_plane"))
    corner = F.transform("idx", lambda i, k: F.when(k >= F.size("idx") - 2, F.lit(0).cast("bigint")).otherwise(i))
    filled = stored.select(*keys, corner.alias("idx"), F.lit(True).alias("_filled")).distinct()
    grid = _grid(F.col("shape"), F.col("_own"))

    def places(axis: int) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.element_at(grid, axis) - 1)

    cells = F.flatten(F.transform(places(-2), lambda y: F.transform(places(-1), lambda x: F.concat(
        F.slice("idx", 1, F.size("idx") - 2), F.array(y, x)))))
    split = F.col("_whole") & F.col("_filled").isNotNull()
    return (grid_cells(planes).join(filled, [*keys, "idx"], "left")
            .withColumn("idx", F.explode(F.when(split, cells).otherwise(F.array("idx"))))
            .withColumn("chunks", F.when(split, F.col("_own")).otherwise(F.col("chunks"))).select(*arrays.columns, "idx"))


def origin_size(df: DataFrame) -> DataFrame:
    """Add the voxel origin and the cropped extent of each cell ``idx``."""
    origin = F.zip_with(F.col("idx"), F.col("chunks"), lambda i, c: i * c)
    size = F.zip_with(F.zip_with(F.col("shape"), origin, lambda s, o: s - o),
                      F.col("chunks"), lambda r, c: F.least(r, c).cast("int"))
    return df.select("*", origin.alias("origin"), size.alias("size"))


def chunk_versions(chunks: DataFrame, arrays: DataFrame, cell_filter: Column | None = None,
                   group_keys: list[str] | None = None) -> DataFrame:
    """One row per stored cell: every upload of it that passes the cheap checks,
    newest first (``versions``), plus the array columns.  A cell's uploads are
    few, so the list is small; payloads are still compressed."""
    rows = check_chunk_rows(chunks, arrays, "inner", cell_filter).where(F.col("pre_reason").isNull())
    gk = list(group_keys or [])
    extra = [c for c in arrays.columns if c not in ("image_id", "array_path", *gk)]
    v = (rows.groupBy("image_id", "array_path", *gk, "idx")
         .agg(F.sort_array(F.collect_list(F.struct("written_at", "payload", "chunk_key")), asc=False)
              .alias("versions"),
              F.first(F.struct(*extra)).alias("lay")))
    return v.select("image_id", "array_path", *gk, "idx", "versions", *[F.col(f"lay.{c}").alias(c) for c in extra])


def tiles(chunks: DataFrame, arrays: DataFrame, include_unstored: bool = True,
          cell_filter: Column | None = None, group_keys: list[str] | None = None,
          beside: tuple[Column, DataFrame] | None = None, without: DataFrame | None = None, packed: bool = False,
          planes: bool = False, by_array: bool = False) -> DataFrame:
    """Decoded tiles of the given arrays.

    One row per grid cell (or per stored cell with ``include_unstored=False``):
    the array columns, ``idx``, ``origin`` (voxel origin per axis), ``size``
    (cropped extent per axis), ``stored``, ``chunk_key`` and ``written_at`` of
    the version used, and ``data`` (cropped values in C order, as doubles;
    unstored cells hold the fill value a single time, see ``whole_data``).  Each
    cell is decoded once: its newest upload that decodes to a full chunk is used.

    ``beside`` is a cell's key and a table by (image_id, cell): its columns are
    added before the decoding, and cells that it lacks are not decoded.
    ``without`` lists chunks (image_id, array_path, chunk_key, idx) to leave out, unread.

    With ``packed``, ``data`` holds the uploads as they are stored and ``tile_axes.tile_values`` decodes them
    where they are used, so only compressed bytes pass between Spark and Python; ``stored``, ``chunk_key``
    and ``written_at`` are then missing, and cells whose uploads are all damaged read as the fill value.

    With ``planes``, the cells of a plane in which nothing is stored are one tile (see ``plane_cells``), so
    the number of tiles follows what is stored rather than the declared shape.

    With ``by_array``, the chunks of an array come together in few tasks, as a table partitioned by array needs;
    they move while still compressed, and a large array is spread over several tasks.
    """
    gk = list(group_keys or [])
    if without is not None:
        chunks = chunks.join(without, ["image_id", "array_path", "chunk_key"], "left_anti")
    vers = chunk_versions(chunks, arrays, cell_filter, gk)
    if include_unstored:
        keys = ["image_id", "array_path", *gk]
        cells = plane_cells(arrays, vers.select(*keys, "idx"), keys) if planes else grid_cells(arrays)
        if cell_filter is not None:
            cells = cells.where(cell_filter)
        if without is not None:
            cells = cells.join(without, ["image_id", "array_path", "idx"], "left_anti")
        t = cells.join(vers.select("image_id", "array_path", *gk, "idx", "versions"),
                       ["image_id", "array_path", *gk, "idx"], "left")
    else:
        t = vers
    if beside is not None:
        t = t.withColumn("cell", beside[0]).join(beside[1], ["image_id", "cell"])
    if by_array:
        t = t.repartitionByRange("image_id", "array_path", "idx")
    t = origin_size(t)
    if packed:
        how = [F.col(c) for c in ("compression", "data_type", "endian", "chunks", "fill_value")]
        uploads = F.coalesce(F.col("versions.payload"), F.array().cast("array<binary>"))
        return t.select(*[c for c in t.columns if c != "versions"], F.array(F.struct(uploads.alias("uploads"), *how)).alias("data"))
    dec = _decode_versions(F.col("versions"), F.col("compression"), F.col("data_type"), F.col("endian"),
                           F.col("chunks"), F.col("size"), F.col("fill_value"))
    keep = [c for c in t.columns if c != "versions"]
    t = t.select(*keep, F.col("versions"), dec.alias("_d"))
    pick = F.col("_d.k")
    chosen = F.when(pick >= 0, F.element_at("versions", pick + 1))
    out = t.select(*keep, (pick >= 0).alias("stored"), chosen.getField("chunk_key").alias("chunk_key"),
                   chosen.getField("written_at").alias("written_at"), F.col("_d.data").alias("data"))
    if not include_unstored:
        out = out.where(F.col("stored"))
    return out


def whole_data() -> Column:
    """A tile's value for each of its voxels, also where the tile holds the fill value just once."""
    n = _product(F.col("size"))
    return F.when((F.size("data") == 1) & (n > 1), F.array_repeat(F.get("data", F.lit(0)), n.cast("int"))).otherwise(F.col("data"))


def decode_rows(rows: DataFrame) -> DataFrame:
    """Decode rows holding ``idx``, ``payload`` (null for an unstored cell) and
    the array layout into tiles with ``origin``, ``size``, ``stored`` and ``data``."""
    t = origin_size(rows)
    versions = F.when(F.col("payload").isNotNull(), F.array(F.struct("payload")))
    decoded = _decode_versions(versions, "compression", "data_type", "endian", "chunks", "size", "fill_value")
    keep = [c for c in t.columns if c != "payload"]
    return t.select(*keep, F.col("payload").isNotNull().alias("stored"), decoded.getField("data").alias("data"))


AXES = ("t", "c", "z", "y", "x")


def axis_cell_filter(axis: str, index) -> Column:
    """Cells whose extent along the named axis contains ``index`` (an int or a
    per-row column); an array without that axis has index 0 only."""
    pos = F.array_position(F.col("dims"), axis).cast("int")
    ix = index if isinstance(index, Column) else F.lit(int(index))
    inside = F.element_at("idx", F.greatest(pos, F.lit(1))) == F.floor(ix / F.element_at("chunks", F.greatest(pos, F.lit(1))))
    return F.when(pos > 0, inside).otherwise(ix == 0)


def with_axis_frames(tiles_df: DataFrame) -> DataFrame:
    """Per named axis a (t, c, z, y, x): origin ``_o_a``, extent ``_s_a`` and
    flat stride ``_st_a`` of the tile; absent axes get 0, 1, 1."""
    ndim = F.size("size")
    df = tiles_df.select("*", F.transform(
        F.sequence(F.lit(0), F.greatest(ndim - 1, F.lit(0))),
        lambda k: _product(F.slice(F.col("size"), k + 2, 64))).alias("_strides"))
    cols = []
    for a in AXES:
        pos = F.array_position(F.col("dims"), a).cast("int")
        cols += [F.when(pos > 0, F.element_at("origin", pos)).otherwise(F.lit(0).cast("bigint")).alias(f"_o_{a}"),
                 F.when(pos > 0, F.element_at("size", pos).cast("bigint")).otherwise(F.lit(1).cast("bigint"))
                 .alias(f"_s_{a}"),
                 F.when(pos > 0, F.element_at("_strides", pos)).otherwise(F.lit(1).cast("bigint")).alias(f"_st_{a}")]
    return df.select(*[c for c in tiles_df.columns], *cols)


def to_voxels(tiles_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten tiles into one row per voxel with named coordinates.

    Output: ``keep`` columns, t (int), c (int), z, y, x (bigint) and value.
    Axes an array lacks read 0.  Runs as a generator inside the stage, so a
    following aggregate combines map-side before any shuffle.
    """
    keep = keep or ["image_id", "array_path"]
    df = with_axis_frames(tiles_df)
    frame_cols = [f"_{p}_{a}" for a in AXES for p in ("o", "s", "st")]
    # The outer form adds no inferred "size(data) > 0" filter, which would be
    # pushed below the decoding UDF and decode every tile twice; tiles always
    # hold at least one voxel, so the rows are the same.
    df = df.select(*keep, *frame_cols, F.posexplode_outer(whole_data()).alias("_p", "value"))
    coords = []
    for a in AXES:
        expr = F.col(f"_o_{a}") + F.expr(f"(_p div _st_{a}) % _s_{a}")
        coords.append(expr.cast("int" if a in ("t", "c") else "bigint").alias(a))
    return df.select(*keep, *coords, "value")


_COUNTS = StructType([StructField("t", ArrayType(IntegerType())), StructField("c", ArrayType(IntegerType())),
                      StructField("value", ArrayType(DoubleType())), StructField("n", ArrayType(LongType()))])


@pandas_udf(_COUNTS)
def _tile_counts(tiles: pd.DataFrame) -> pd.DataFrame:
    out = []
    for tile in tiles.itertuples():
        volumes, start = five_axes(tile)
        volumes = volumes + 0.0                                     # folds -0.0 into 0.0
        parts = []
        for t, c in np.ndindex(volumes.shape[:2]):
            values, n = np.unique(volumes[t, c], return_counts=True, equal_nan=True)
            parts.append((np.full(n.size, start["t"] + t), np.full(n.size, start["c"] + c), values, n))
        out.append([np.concatenate(column) for column in zip(*parts, strict=True)])
    return pd.DataFrame(out, columns=["t", "c", "value", "n"])


def tile_value_counts(tiles_df: DataFrame, keep: list[str]) -> DataFrame:
    """(keep, t, c, value, n): distinct values of each tile with their
    voxel counts, per time point and channel.

    Counting happens in the stage that decodes the tile, so for 8/16-bit images
    only a few distinct values per tile leave it instead of every voxel; a
    following ``stats.value_counts`` sums ``n`` with a map-side partial
    aggregate.  NaNs count as one value, -0.0 as 0.0.
    """
    r = tiles_df.select(*keep, _tile_counts(F.struct("data", "dims", "origin", "size")).alias("r"))
    cols = ["t", "c", "value", "n"]
    e = r.select(*keep, F.explode(F.arrays_zip(*[F.col(f"r.{k}") for k in cols])).alias("e"))
    return e.select(*keep, *[F.col(f"e.{k}").alias(k) for k in cols])
