"""Vector and page operators against brute force and exact round trips, on small rows made here."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from tessera.llm import url_filter, vector_dedup, vector_search, warc
from tessera.session import new_work_dir


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((20, 24))
    vectors = [(i, (centres[i % 20] + 0.1 * draw.standard_normal(24)).tolist(), i % 3) for i in range(240)]
    vectors += [(300 + i, vectors[0][1], 0) for i in range(5)]
    odd = [(400, None, 1), (401, [0.0] * 24, 1), (402, [float("nan")] + [1.0] * 23, 1), (403, vectors[1][1], None),
           (404, [None] + [1.0] * 23, 1), (405, [1.0, 2.0], 1), (406, [1e-200] * 24, 1), (407, [1e200] * 24, 1)]
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")).collect()}
    ids, label = [v[0] for v in vectors], np.array([v[2] for v in vectors])
    unit = np.array([v[1] for v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    least = np.array(ids)
    for _ in ids:
        least = np.minimum(least, np.where(near, least[None], 10_000).min(1))
    want = {i: (int(n), int(c), i == c) for i, n, c in zip(ids, near.sum(1), least, strict=True)}
    assert near.sum() > 200
    assert {i: (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) for i in ids} == want
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in (400, 401, 402, 403, 404, 405))
    assert got[406]["n_links"] == 1


@pytest.mark.parametrize("block", [16384, 50])
def test_top_k_is_exact_with_ties(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
    draw = np.random.default_rng(2)
    values = draw.integers(-3, 4, (400, 8))
    values[100:200] = values[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<int>")
    got: dict = {}
    for r in vector_search.top_k(rows, rows.where("vec_id % 20 = 0"), 20).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 400, 20):
        score = values @ values[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:20]
        assert got[q] == [(i, score[i]) for i in best]
    assert vector_search.top_k(rows.limit(0), rows.limit(0)).collect() == []


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")],
                                  "rule string, verdict string")
    urls = {"http://Example.COM/en/1?a#b": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"),
            "http://badexample.com/en/1": ("com/", "allow"), "x://a.net/es/?q": ("net/es/", "block"), "x://a.net/esp": (None, "allow"),
            "http://example.com": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert list(got[i] for i in range(len(urls))) == list(urls.values())


def test_a_host_alone_is_a_rule_for_all_its_paths(spark):
    rules = spark.createDataFrame([("ads.example", "block"), ("ads.example/", "allow"), ("", "block"), (None, "block")], "rule string, verdict string")
    urls = ["http://ads.example/", "http://x.ads.example/a", "http://ads.example.com/", "file:///a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {0: ("ads.example/", "block"), 1: ("ads.example/", "block"), 2: (None, "allow"), 3: (None, "allow")}


def test_url_rules_are_packed_in_tasks(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SHARD_RULES", 100)
    rules = spark.range(1000).selectExpr("concat('h', id, '.example/') rule", "if(id % 3 = 0, 'block', 'allow') verdict")
    pages = spark.range(1100).selectExpr("id page_id", "concat('http://www.h', id, '.example/a') url")

    def refused(*_):
        raise AssertionError("rules were brought to the driver")

    with monkeypatch.context() as patch:
        patch.setattr(type(rules), "toLocalIterator", refused)
        judged = url_filter.judge_urls(pages, rules, "none")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judged.collect()}
    assert got == {i: (f"h{i}.example/", "allow" if i % 3 else "block") if i < 1000 else (None, "none") for i in range(1100)}
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0), "none").collect()} == {"none"}


def test_archives_round_trip(spark):
    html = [None, "", "<p>one</p>", "<p>two</p>", "<p>one</p>", "ü\r\n\r\n" * 3000, "<p>one</p>"] + [f"<b>{i}</b>" * 9 for i in range(200)]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y" if i % 2 else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = new_work_dir(spark, "archive-test") + "/warc"
    warc.write_archives(pages, path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        raw, r = (h or "").encode(), got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert r["refers_to"] == (None if last[h or ""] == i else last[h or ""])
        assert r["payload"] == (raw if r["record_type"] == "response" else None)


def test_broken_archives_are_refused():
    good = warc.packer(b"").compress(warc.record(1, "u", b"x", 1, warc.digest(b"x"), None))
    assert [warc.parse(f)[2] for f in warc.frames(good)] == [b"x"]
    for bad in (good[:-3], good + b"abc", b"12345678" + good):
        with pytest.raises(warc.ArchiveError):
            list(warc.frames(bad))
    for raw in (b"GET /", warc.record(1, "u", b"x", 2, warc.digest(b"x"), None), warc.record(1, "u", b"x", 1, "AAAA", None)):
        with pytest.raises(warc.ArchiveError):
            warc.parse(raw)


def test_top_k_is_exact_for_very_large_components(spark):
    draw = np.random.default_rng(3)
    vectors = [[int(x) for x in row] for row in draw.integers(-10 ** 9, 10 ** 9, (60, 8)) * 64]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    got = {}
    for r in vector_search.top_k(table, table.where("vec_id < 5"), 4).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(5):
        scores = {i: sum(a * b for a, b in zip(vectors[q], v)) for i, v in enumerate(vectors) if i != q}
        longs = {i: max(-2 ** 63, min(2 ** 63 - 1, s)) for i, s in scores.items()}
        assert got[q] == sorted(longs.items(), key=lambda x: (-x[1], x[0]))[:4]
