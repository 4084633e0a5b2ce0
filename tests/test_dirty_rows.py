"""Dirty rows built by hand: torn documents, retried, truncated, rewritten and
misplaced uploads, and invalid requests.  All rows are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tiny_store import array_doc, chunk_rows, encode, image_group, write_tables

STORE = "plate/A01/0"
SHAPE0 = (2, 1, 5, 7)


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    folder = tmp_path_factory.mktemp("dirty")
    rng = np.random.default_rng(7)
    data0 = rng.integers(0, 1000, size=SHAPE0).astype(np.float64)
    data1 = data0[..., ::2, ::2]
    d0 = array_doc(SHAPE0, (1, 1, 4, 4), gzip=True)
    d1 = array_doc(data1.shape, (1, 1, 4, 4))
    group = image_group("A01", ["0", "1"])
    torn = '{"zarr_format": 3, "node_type": "group", "attributes": {"ome": {"vers'
    groups = [(STORE, "", torn, 1), (STORE, "", group, 2), (STORE, "", torn, 9),
              ("plate/A02/0", "", {"zarr_format": 3, "node_type": "group", "attributes": {"ome": {"version": "0.5"}}}, 1)]
    arrays = [(STORE, "0", d0, 2), (STORE, "0", d0, 2), (STORE, "1", d1, 2),
              (STORE, "2", {"zarr_format": 3, "node_type": "group"}, 3)]
    rows = chunk_rows(STORE, "0", data0, d0, 10, skip={(1, 0, 1, 1)})
    rows += chunk_rows(STORE, "1", data1, d1, 10)
    by_key = {r["chunk_key"]: r for r in rows if r["array_path"] == "0"}
    extra = []
    good = by_key["c/1/0/0/0"]
    extra.append(dict(good, payload=good["payload"][:-5], written_at=good["written_at"].replace(minute=0)))
    late = by_key["c/0/0/1/1"]
    extra.append(dict(late, payload=late["payload"][:-3], written_at=late["written_at"].replace(hour=5)))
    old = by_key["c/0/0/0/1"]
    extra.append(dict(old, payload=encode(np.zeros((1, 1, 4, 4)), "uint16", True),
                      written_at=old["written_at"].replace(day=1)))
    extra.append(dict(by_key["c/0/0/0/0"]))                                   # exact repeat
    extra.append(dict(good, chunk_key="c/0/0/9/0"))                           # beyond the grid
    extra.append(dict(good, chunk_key="c/0/0/x"))                             # malformed key
    extra.append(dict(good, array_path="labels/tmp/0"))                       # no array document
    requests = [
        {"request_id": 1, "image_id": STORE, "minutes": 1},
        {"request_id": 2, "image_id": STORE, "minutes": 5},                   # supersedes 1
        {"request_id": 3, "image_id": STORE, "label_name": "", "minutes": 1},
        {"request_id": 4, "image_id": STORE, "label_name": "..", "minutes": 1},
        {"request_id": 5, "image_id": STORE, "label_name": "a/b", "minutes": 1},
        {"request_id": 6, "image_id": STORE, "label_name": " pad", "minutes": 1},
        {"request_id": 7, "image_id": STORE, "label_name": "Threshold", "threshold": 0.0, "minutes": 1},
        {"request_id": 8, "image_id": STORE, "label_name": "m", "channel": -1, "minutes": 1},
        {"request_id": 9, "image_id": STORE, "label_name": "m", "channel": 2, "minutes": 1},
        {"request_id": 10, "image_id": STORE, "label_name": "m", "scale_path": "9", "minutes": 1},
        {"request_id": 11, "image_id": STORE, "label_name": "m", "levels": 0, "minutes": 1},
        {"request_id": 12, "image_id": STORE, "label_name": "m", "threshold": float("nan"), "minutes": 1},
        {"request_id": 13, "image_id": "nowhere/0", "minutes": 1},
    ]
    write_tables(folder, groups, arrays, rows + extra, requests)
    full0 = data0.copy()
    full0[1, 0, 4:, 4:] = 0                                                   # the unstored cell
    return str(folder), full0, data1


def test_current_versions_win(spark, dirty):
    from tessera.plans.statistics import value_range
    root, full0, data1 = dirty
    got = {(r.level, r.c): r for r in value_range(spark, root).collect()}
    for c in range(2):
        assert got[(0, c)].min == full0[c].min() and got[(0, c)].max == full0[c].max()
        assert got[(0, c)].n_total == full0[c].size
        assert got[(1, c)].max == data1[c].max()


def test_metadata_quarantine(spark, dirty):
    from tessera.plans.catalog import metadata_quarantine, scan_levels
    root, _, _ = dirty
    got = sorted((r.table, r.image_id, r.path, r.reason, r.superseded)
                 for r in metadata_quarantine(spark, root).collect())
    assert got == [("array_nodes", STORE, "2", "wrong_kind", False),
                   ("group_nodes", STORE, "", "unparsable", False),
                   ("group_nodes", STORE, "", "unparsable", True),
                   ("group_nodes", "plate/A02/0", "", "missing_fields", False)]
    levels = sorted((r.image_id, r.level, r.path) for r in scan_levels(spark, root).collect())
    assert levels == [(STORE, 0, "0"), (STORE, 1, "1")]


def test_run_requests_report(spark, dirty):
    from tessera.plans.label_jobs import run_threshold_requests
    root, full0, _ = dirty
    got = {r.request_id: r for r in run_threshold_requests(spark, root).collect()}
    # A cutoff of 0 is a real cutoff: foreground = channel-1 voxels above 0.
    assert got[7].status == "done" and got[7].threshold == 0.0
    assert got[7].foreground == int((full0[1] > 0).sum())
    assert got[1].status == "superseded" and got[1].foreground is None
    assert got[3].reason == "invalid_name"


def test_shard_index_round_trip():
    from tessera.functions.codecs import crc32c
    from tessera.sinks.zarr_store import read_shard_index, shard_bytes
    # CRC32C check value of the ASCII digits 1..9 (a standard test vector).
    assert crc32c(b"123456789") == 0xE3069283
    pieces = {(0, 0): b"ab", (1, 1): b"cde"}
    blob = shard_bytes(pieces, [2, 2])
    idx = read_shard_index(blob, 4)
    assert idx[0].tolist() == [0, 2] and idx[3].tolist() == [2, 3]
    assert idx[1].tolist() == [2 ** 64 - 1, 2 ** 64 - 1]
    assert blob[:5] == b"abcde" and math.isclose(len(blob), 5 + 4 * 16 + 4)
