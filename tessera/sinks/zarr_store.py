"""Write label images as Zarr v3 arrays and OME-Zarr group documents.

Output layout under a collection folder ``out``::

    out/<image_id>/labels/zarr.json                      registry (ome.labels)
    out/<image_id>/labels/<name>/zarr.json               label group document
    out/<image_id>/labels/<name>/<level path>/zarr.json  array document
    out/<image_id>/labels/<name>/<level path>/c/i/j/...  chunk or shard objects

Tasks encode chunks and put shards together; the files are then written all or none
(see ``object_files``).  Documents are written last, and a label is staged in a
folder of its run and swapped in only when complete.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.codecs import crc32c
from tessera.filesystem import read_file, write_file

LABEL_COLOR = [255, 0, 0, 128]   # RGBA of label value 1 in a binary label
OME_VERSION = "0.5"


def level_path_expr(level: Column, layout: str, name: str) -> Column:
    """Dataset path of a label level: num -> "i", s -> "si", dirs -> "scalei/<name>"."""
    if layout == "num":
        return level.cast("string")
    if layout == "s":
        return F.concat(F.lit("s"), level.cast("string"))
    if layout == "dirs":
        return F.concat(F.lit("scale"), level.cast("string"), F.lit("/" + name))
    raise ValueError(f"unknown layout {layout!r}")


def label_group_doc(axes: Column, levels: Column, name: str) -> Column:
    """JSON text of a binary label group; ``levels`` is an array of
    struct(level, path, lscale) sorted by level.  Absent units are omitted."""
    datasets = F.transform(levels, lambda lv: F.struct(
        lv["path"].alias("path"),
        F.array(F.struct(F.lit("scale").alias("type"), lv["lscale"].alias("scale"))).alias("coordinateTransformations")))
    clean_axes = F.transform(axes, lambda a: F.struct(a["name"].alias("name"), a["type"].alias("type"),
                                                      a["unit"].alias("unit")))
    ome = F.struct(
        F.lit(OME_VERSION).alias("version"),
        F.array(F.struct(F.lit(name).alias("name"), clean_axes.alias("axes"), datasets.alias("datasets")))
        .alias("multiscales"),
        F.struct(F.lit(OME_VERSION).alias("version"), F.struct(F.lit("../..").alias("image")).alias("source"),
                 F.array(F.struct(F.lit(1).alias("label-value"),
                                  F.array(*[F.lit(v) for v in LABEL_COLOR]).alias("rgba"))).alias("colors"))
        .alias("image-label"))
    return F.to_json(F.struct(F.lit(3).alias("zarr_format"), F.lit("group").alias("node_type"),
                              F.struct(ome.alias("ome")).alias("attributes")))


def compressor(compression: str, size: int = 1) -> list[dict]:
    """The codec entry of a compression for values of ``size`` bytes; none for uncompressed chunks."""
    if compression == "blosc":
        shuffle = "shuffle" if size > 1 else "bitshuffle"
        return [{"name": "blosc", "configuration": {"cname": "zstd", "clevel": 5, "shuffle": shuffle, "typesize": size, "blocksize": 0}}]
    options = {"level": 1} | ({"checksum": False} if compression == "zstd" else {})
    return [] if compression == "none" else [{"name": compression, "configuration": options}]


def array_doc(shape, chunks, dims, shards=None, data_type="int8", compression="none") -> dict:
    """Zarr v3 array document for an int8 label level (fill 0)."""
    inner = [{"name": "bytes", "configuration": {"endian": "little"}}, *compressor(compression)]
    doc = {"zarr_format": 3, "node_type": "array", "shape": [int(s) for s in shape], "data_type": data_type,
           "chunk_key_encoding": {"name": "default", "configuration": {"separator": "/"}},
           "fill_value": 0, "attributes": {}, "dimension_names": list(dims)}
    if shards is None:
        doc["chunk_grid"] = {"name": "regular", "configuration": {"chunk_shape": [int(c) for c in chunks]}}
        doc["codecs"] = inner
    else:
        doc["chunk_grid"] = {"name": "regular", "configuration": {"chunk_shape": [int(s) for s in shards]}}
        doc["codecs"] = [{"name": "sharding_indexed", "configuration": {
            "chunk_shape": [int(c) for c in chunks], "codecs": inner,
            "index_codecs": [{"name": "bytes", "configuration": {"endian": "little"}}, {"name": "crc32c"}],
            "index_location": "end"}}]
    return doc


def write_json(path: str, doc: dict) -> None:
    write_file(path, json.dumps(doc, indent=2).encode("utf-8"))


def with_labels(registry: dict | str | None, names: list[str]) -> dict:
    """A store's label registry with the names appended that it lacks; its other keys stay."""
    doc = json.loads(registry) if isinstance(registry, str) else registry or {"zarr_format": 3, "node_type": "group"}
    ome = doc.setdefault("attributes", {}).setdefault("ome", {})
    known = [n for n in ome.get("labels") or [] if n is not None]
    ome["labels"] = known + [n for n in names if n not in known]
    ome.setdefault("version", OME_VERSION)
    return doc


def read_json(path: str) -> dict | None:
    """A JSON document; None if it is missing or torn."""
    try:
        return json.loads(read_file(path) or b"")
    except ValueError:
        return None


def chunk_key(idx) -> str:
    return "c/" + "/".join(str(int(i)) for i in idx) if len(idx) else "c"


def shard_bytes(chunks_in_shard: dict[tuple, bytes], n_per_shard: list[int]) -> bytes:
    """Assemble a shard: chunk bytes back to back, then the index (offset and
    length per slot, C order, all ones for an absent chunk) and its CRC32C."""
    n_slots = int(np.prod(n_per_shard))
    index = np.full((n_slots, 2), np.iinfo(np.uint64).max, dtype="<u8")
    body = bytearray()
    for slot in range(n_slots):
        local = np.unravel_index(slot, n_per_shard)
        data = chunks_in_shard.get(tuple(int(x) for x in local))
        if data is None:
            continue
        index[slot] = (len(body), len(data))
        body.extend(data)
    idx_bytes = index.tobytes()
    return bytes(body) + idx_bytes + crc32c(idx_bytes).to_bytes(4, "little")


def read_shard_index(blob: bytes, n_slots: int) -> np.ndarray:
    """(n_slots, 2) offsets and lengths from a shard, after checking the CRC32C."""
    tail = blob[-(n_slots * 16 + 4):]
    idx_bytes, crc = tail[:-4], int.from_bytes(tail[-4:], "little")
    if crc32c(idx_bytes) != crc:
        raise ValueError("shard index checksum mismatch")
    return np.frombuffer(idx_bytes, dtype="<u8").reshape(n_slots, 2)
