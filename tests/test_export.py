"""Stores published as folders, and labels replaced in them.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import numpy as np
import pytest
from tiny_store import array_doc, chunk_rows, image_group, write_tables

from tessera.plans import label_jobs
from tessera.session import new_work_dir


def files_below(folder: str) -> dict[str, bytes]:
    root = Path(folder.removeprefix("file:"))
    return {str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*")
            if p.is_file() and p.relative_to(root).parts[0] != "_runs"}


@pytest.fixture
def stores(tmp_path):
    """One store with two labels, of which one is to be replaced, and two that can't be exported."""
    data = np.random.default_rng(1).integers(0, 900, (2, 2, 8, 8)).astype(np.uint16)
    doc, label_doc = array_doc(data.shape, (1, 2, 4, 8)), array_doc((1, 2, 8, 8), (1, 2, 8, 8), "int8")
    group = image_group("threshold", ["0", "1", "2"])
    registry = {"zarr_format": 3, "node_type": "group", "attributes": {"ome": {"version": "0.5", "labels": ["cells", "threshold"]}}}
    groups = [("p/a", "", image_group("x", ["0"]), 0), ("p/a", "labels", registry, 0), ("p/a", "labels/cells", image_group("cells", ["0"]), 0),
              ("p/a", "labels/threshold", group, 0), ("p/a", "", '{"torn', 9), ("p/b", "", image_group("x", ["0"]), 0), ("p/b", "../c", group, 0),
              ("p/d", "labels", registry, 0)]
    arrays = [("p/a", "0", doc, 0)] + [("p/a", f"labels/{n}", label_doc, 0) for n in ("cells/0", "threshold/0", "threshold/1", "threshold/2")]
    chunks = chunk_rows("p/a", "0", data, doc) + chunk_rows("p/a", "labels/cells/0", np.ones((1, 2, 8, 8)), label_doc)
    chunks += chunk_rows("p/a", "labels/threshold/2", np.ones((1, 2, 8, 8)), label_doc)
    good = {f"{c['array_path']}/{c['chunk_key']}": c["payload"] for c in chunks}
    last = dict(chunks[0], payload=chunks[0]["payload"][:-1], written_at=chunks[-1]["written_at"])
    old = dict(chunks[1], payload=bytes(128), written_at=chunks[0]["written_at"])
    write_tables(tmp_path, groups, arrays, [*chunks, last, old, dict(chunks[0], chunk_key="c/9/0/0/0"), dict(chunks[0], array_path="gone")])
    documents = {f"{p}/zarr.json".lstrip("/"): json.dumps(d).encode() for i, p, d, m in groups[:4] + arrays if i == "p/a"}
    return str(tmp_path), good | documents


def test_a_label_is_replaced_with_no_stale_level(spark, stores):
    out = new_work_dir(spark, "replaced")
    got = {tuple(r) for r in label_jobs.replace_label(spark, stores[0], out=out).collect()}
    assert got == {("p/a", "cells", 0, "kept"), ("p/a", "threshold", 0, "new")}
    below = files_below(out)
    assert below["p/a/labels/cells/0/c/0/0/0/0"] == stores[1]["labels/cells/0/c/0/0/0/0"]
    assert not any(p.startswith(("p/a/labels/threshold/1", "p/a/labels/threshold/2")) for p in below)
    assert json.loads(below["p/a/labels/zarr.json"])["attributes"]["ome"]["labels"] == ["cells", "threshold"]
