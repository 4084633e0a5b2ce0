"""Build tiny store collections as Parquet tables for tests.

All stores, documents and uploads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip as gz
import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def image_group(name: str, paths: list[str], axes=("c", "z", "y", "x"), version="0.5", scale0=(1.0, 1.0, 0.5, 0.5)):
    ax = [{"name": a, "type": "channel" if a == "c" else ("time" if a == "t" else "space")} for a in axes]
    for a in ax:
        if a["name"] in ("y", "x"):
            a["unit"] = "micrometer"
    datasets = []
    for i, p in enumerate(paths):
        sc = [s * (2 ** i if axes[k] in ("y", "x") else 1) for k, s in enumerate(scale0)]
        datasets.append({"path": p, "coordinateTransformations": [{"type": "scale", "scale": sc}]})
    return {"zarr_format": 3, "node_type": "group",
            "attributes": {"ome": {"version": version, "multiscales": [{"name": name, "axes": ax,
                                                                         "datasets": datasets}]}}}


def array_doc(shape, chunks, dtype="uint16", gzip=False, dims=("c", "z", "y", "x"), sep="/"):
    codecs = [{"name": "bytes", "configuration": {"endian": "little"}}]
    if gzip:
        codecs.append({"name": "gzip", "configuration": {"level": 1}})
    return {"zarr_format": 3, "node_type": "array", "shape": list(shape), "data_type": dtype,
            "chunk_grid": {"name": "regular", "configuration": {"chunk_shape": list(chunks)}},
            "chunk_key_encoding": {"name": "default", "configuration": {"separator": sep}},
            "fill_value": 0, "codecs": codecs, "attributes": {}, "dimension_names": list(dims)}


def encode(block: np.ndarray, dtype: str, gzip: bool) -> bytes:
    raw = np.ascontiguousarray(block, dtype=np.dtype("<" + np.dtype(dtype).str[1:])).tobytes()
    return gz.compress(raw, compresslevel=1) if gzip else raw


def chunk_rows(image_id: str, path: str, data: np.ndarray, doc: dict, minutes: float = 0.0, skip=()):
    """Upload rows of every chunk of ``data`` (full chunks, edges padded with junk)."""
    chunks = doc["chunk_grid"]["configuration"]["chunk_shape"]
    sep = doc["chunk_key_encoding"]["configuration"]["separator"]
    gzip = any(c["name"] == "gzip" for c in doc["codecs"])
    grid = [math.ceil(s / c) for s, c in zip(data.shape, chunks)]
    rows = []
    for k, idx in enumerate(np.ndindex(*grid)):
        if idx in skip:
            continue
        block = np.full(chunks, 7777, dtype=np.float64)   # junk beyond the shape
        sl = tuple(slice(i * c, min((i + 1) * c, s)) for i, c, s in zip(idx, chunks, data.shape))
        block[tuple(slice(0, x.stop - x.start) for x in sl)] = data[sl]
        rows.append({"image_id": image_id, "array_path": path,
                     "chunk_key": sep.join(["c", *[str(i) for i in idx]]),
                     "payload": encode(block.astype(doc["data_type"]), doc["data_type"], gzip),
                     "written_at": ts(minutes + k)})
    return rows


def write_tables(folder, groups, arrays, chunks, requests=None, request_parts=None):
    """groups: (image_id, node_path, doc-or-text, minutes); arrays likewise.
    ``request_parts`` (lists of requests) writes the request table as a folder
    with one file per part, in order, as a stream of submissions would."""
    def text(d):
        return d if isinstance(d, str) else json.dumps(d)
    g = pa.table({"image_id": [r[0] for r in groups], "node_path": [r[1] for r in groups],
                  "attrs_json": [text(r[2]) for r in groups],
                  "modified_at": pa.array([ts(r[3]) for r in groups], pa.timestamp("us", tz="UTC"))})
    a = pa.table({"image_id": [r[0] for r in arrays], "array_path": [r[1] for r in arrays],
                  "node_json": [text(r[2]) for r in arrays],
                  "modified_at": pa.array([ts(r[3]) for r in arrays], pa.timestamp("us", tz="UTC"))})
    c = pa.table({"image_id": [r["image_id"] for r in chunks], "array_path": [r["array_path"] for r in chunks],
                  "chunk_key": [r["chunk_key"] for r in chunks],
                  "payload": pa.array([r["payload"] for r in chunks], pa.binary()),
                  "written_at": pa.array([r["written_at"] for r in chunks], pa.timestamp("us", tz="UTC"))})
    pq.write_table(g, f"{folder}/group_nodes.parquet")
    pq.write_table(a, f"{folder}/array_nodes.parquet")
    pq.write_table(c, f"{folder}/chunks.parquet")
    if request_parts is not None:
        import os
        os.makedirs(f"{folder}/run_requests.parquet")
        for i, part in enumerate(request_parts):
            file = f"{folder}/run_requests.parquet/part-{i:03d}.parquet"
            pq.write_table(request_table(part), file)
            # A file stream takes files by their time, which may be equal for files written at once.
            os.utime(file, (1e9 + i, 1e9 + i))
    else:
        pq.write_table(request_table(requests or []), f"{folder}/run_requests.parquet")


def request_table(requests) -> pa.Table:
    req_type = pa.struct([("t", pa.int32()), ("c", pa.int32()), ("z", pa.int32()), ("y", pa.int32()),
                          ("x", pa.int32())])
    cols = {
        "request_id": pa.array([r.get("request_id") for r in requests], pa.int64()),
        "image_id": pa.array([r.get("image_id") for r in requests], pa.string()),
        "channel": pa.array([r.get("channel") for r in requests], pa.int32()),
        "threshold": pa.array([r.get("threshold") for r in requests], pa.float64()),
        "label_name": pa.array([r.get("label_name") for r in requests], pa.string()),
        "scale_path": pa.array([r.get("scale_path") for r in requests], pa.string()),
        "levels": pa.array([r.get("levels") for r in requests], pa.int32()),
        "shards": pa.array([r.get("shards") for r in requests], req_type),
        "no_shard": pa.array([r.get("no_shard") for r in requests], pa.bool_()),
        "method": pa.array([r.get("method") for r in requests], pa.string()),
        "layout": pa.array([r.get("layout") for r in requests], pa.string()),
        "requested_at": pa.array([ts(r.get("minutes", 0)) for r in requests], pa.timestamp("us", tz="UTC")),
    }
    return pa.table(cols)
