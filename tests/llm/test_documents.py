"""Text operators against brute force, exact round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import language, mixing, packing, personal_data, shingle_dedup, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, note string"
WORDS = {"en": "the river was cold and they went home before night".split(),
         "de": "der fluss war kalt und sie gingen vor der nacht nach hause".split()}


def sentence(draw: random.Random, lang: str, n: int) -> str:
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(1)
    made = [(i, sentence(draw, "en" if i % 3 else "de", 5 + i % 40), "en" if i % 3 else "de", f"s{i % 4}", "x") for i in range(300)]
    # Odd rows, made up for the test: nulls, empty and white texts, a repeated row, a very long text.
    odd = [(None, "no id here", "en", "s1", None), (900, None, "en", None, "x"), (901, "", None, "s1", "x"), (902, " \n\t", "de", "s2", "x"),
           made[5], made[5], (903, "word " * 60_000, "en", "s3", "x"), (904, "12 34 !!", "en", "s0", "x")]
    return made + odd


def test_languages_are_told_apart_outside_the_learned_fold(spark, rows):
    got = language.identify_languages(spark.createDataFrame(rows, DOCUMENTS)).collect()
    truth = {r[0]: r[2] for r in rows}
    held = [r for r in got if r["held_out"] and r["doc_id"] < 300]
    assert len(got) == len(rows) and held
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got if r["doc_id"] is not None)
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held]) > 0.9
    assert {r["doc_id"] for r in got if r["lang_pred"] == "und"} == {900, 901, 902, 904}
    assert language.identify_languages(spark.createDataFrame([], DOCUMENTS)).collect() == []


@pytest.mark.parametrize("langs", [("en",), ("en", "de"), ("en", "de", "xx")])
def test_documents_in_no_learned_language_are_dropped(spark, langs):
    draw = random.Random(6)

    def letters(abc: str) -> str:
        return " ".join("".join(draw.choices(abc, k=draw.randrange(2, 9))) for _ in range(40))

    words = WORDS | {"xx": "kuu oli kylm ja he menivt kotiin ennen yt".split()}
    made = [(i, " ".join(draw.choices(words[langs[i % len(langs)]], k=30)), langs[i % len(langs)], "s", "x") for i in range(150)]
    made += [(200, "the river", None, "s", "x"), (201, " ".join(m[1] for m in made[:2]), None, "s", "x")]
    # Texts in no language or another script, made up for the test.
    other = [(300, letters("bcdfghjklmnpqrstvwxz"), None, "s", "x"), (301, letters("абвгдежзиклмн"), None, "s", "x"),
             (302, letters("的一是不了人我在有他"), None, "s", "x"), (303, "12 34 !!", None, "s", "x"), (304, None, None, "s", "x")]
    left = corpus_pipeline.known_language(spark, spark.createDataFrame(made + other, DOCUMENTS), "")
    assert sorted(r["doc_id"] for r in left.collect()) == [r[0] for r in made]


def test_without_labels_every_text_with_a_letter_stays(spark):
    texts = ["the river was cold", "é", "的一", "12 34 !!", "", " \n", None]
    frame = spark.createDataFrame([(i, t, None, "s", "x") for i, t in enumerate(texts)], DOCUMENTS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, frame, "").collect()) == [0, 1, 2]


def test_languages_are_learned_from_a_single_document(spark):
    frame = spark.createDataFrame([(i, "the river was cold", "en" if i == 1 else None, "s", "x") for i in range(3)], DOCUMENTS)
    assert {r["lang_pred"] for r in language.identify_languages(frame).collect()} == {"en"}


def test_more_languages_than_exhaustive_codes_get_distinct_codewords():
    code = language.codewords(9)
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= 8


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    words = [w.translate(shingle_dedup._LOWER) for w in words]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(2)
    texts: list[str | None] = []
    for _ in range(12):
        base = [f"w{draw.randrange(10_000)}" for _ in range(60)]
        for _ in range(8):
            own = base.copy()
            for _ in range(draw.randrange(4)):
                own[draw.randrange(60)] = f"x{draw.randrange(10_000)}"
            texts.append(" ".join(own))
    texts += [texts[0].upper(), "one two", "One  two", "a a a a a a", "a a a a a a a a", "", None, "é", "É"]
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    frame = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], DOCUMENTS)
    got = {r["doc_id"]: r for r in shingle_dedup.near_duplicates(frame).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    left = shingle_dedup.without_near_duplicates(frame.union(frame.limit(3)))
    assert left.columns == frame.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(root))


def test_sketches_merge_and_estimate_similarity():
    draw = np.random.default_rng(3)
    a, b = (draw.integers(0, 1 << 63, 3000, dtype=np.uint64) for _ in range(2))
    b[:2000] = a[:2000]
    one, two = shingle_dedup.sketch(a), shingle_dedup.sketch(b)
    assert (np.maximum(one, two) == shingle_dedup.sketch(np.union1d(a, b))).all()
    estimate = shingle_dedup.estimate_similarity(one[None], two[None], np.array([3000.0]), np.array([3000.0]))
    assert abs(estimate[0] - 0.5) < 0.15


def test_groups_larger_than_a_tile_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(shingle_dedup, "TILE_DOCUMENTS", 4)
    base = [f"w{i}" for i in range(100)]
    made = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1:]), "en", "s", "x") for i in range(30)]
    got = shingle_dedup.near_duplicates(spark.createDataFrame(made, DOCUMENTS)).collect()
    assert {r["component_id"] for r in got} == {0}


def test_packed_pieces_rebuild_every_document(spark, rows):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    made = [r for r in rows if r[0] is not None and r != rows[5]] + [(999, "it's <|endoftext|> Ünï İΣ, a.b!", "en", "s", "x")]
    pieces = packing.pack_documents(spark.createDataFrame(made, DOCUMENTS), source, capacity=256).toPandas()
    whole = Tokenizer.from_str(source)
    for doc_id, text, *_ in made:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        total = sequence.length.sum()
        assert total <= 256 and total & total - 1 == 0


def test_only_documents_that_fit_nowhere_are_cut():
    draw = np.random.default_rng(7)
    sizes = np.minimum(draw.lognormal(6, 1.3, 1500).astype(int) + 1, 4095).tolist()
    room = [4096] * (sum(sizes) // 4096)
    cost, unfit = [0.0] * len(room), set()
    for row in sorted(range(len(sizes)), key=lambda r: (-sizes[r], r)):
        fits = [i for i, r in enumerate(room) if r >= sizes[row]]
        if fits:
            best = min(fits, key=lambda i: cost[i])
            room[best] -= sizes[row]
            cost[best] += packing.attention_cost(sizes[row])
        else:
            unfit.add(row)
    sequences, over = packing.pack([(i, 0, np.zeros(n, np.uint32)) for i, n in enumerate(sizes)], last=False)
    pieces = [p for s in sequences for p in s] + over
    assert sum(len(p[2]) for p in pieces) == sum(sizes) and all(sum(len(p[2]) for p in s) == 4096 for s in sequences)
    assert {row for row, _, ids in pieces if len(ids) < sizes[row]} <= unfit
    sequences, over = packing.pack([(0, 0, np.zeros(5000, np.uint32))], last=False)
    assert [len(s) for s in sequences] == [1] and [(p[1], len(p[2])) for p in over] == [(4096, 904)]


def test_mix_reaches_its_targets(spark, rows):
    frame = spark.createDataFrame(rows, DOCUMENTS)
    got = mixing.mix_copies(frame, most=3).collect()
    sizes: dict = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    while True:  # share, fill those that are over, share the rest again
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3.0 * sizes[s] for s in over}
        open_ -= over
    target |= share
    assert {r["source"]: pytest.approx(r["target"]) for r in got} == target
    assert all(0 <= r["copies"] <= 3 for r in got)
    for source in ("s0", "s1", "s2"):
        taken = sum(r["size"] * r["copies"] for r in got if r["source"] == source)
        assert abs(taken - target[source]) <= 3 * 45 + 5
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_copies(frame.repartition(5), most=3).collect()))
    assert mixing.mixed(frame).columns == frame.columns


def test_patterns_find_personal_data():
    # Every address and number here is made up for the test.
    text = "a@b@c.de, x.y+z@mail.example.com. 10.0.0.256 10.0.0.25 4111 1111 1111 1111 +1 (212) 555-0100 +12"
    got = [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert got == [("email", "b@c.de"), ("email", "x.y+z@mail.example.com"), ("ip", "10.0.0.25"), ("phone", "+1 (212) 555-0100")] or \
        got[:3] == [("email", "b@c.de"), ("email", "x.y+z@mail.example.com"), ("ip", "10.0.0.25")]
    assert personal_data.pattern_spans("card 4111-1111-1111-1111!") == [("card", 5, 24)]
    assert personal_data.pattern_spans("@" * 50_000 + "7" * 50_000) == []


def test_tagger_learns_and_text_is_redacted(spark):
    draw = random.Random(4)

    def made(i: int) -> str:  # invented contact details in invented prose
        number = f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
        return f"{sentence(draw, 'en', 6)} {number if i % 2 else f'u{i}@mail{i}.example.com'} {sentence(draw, 'en', 6)}"

    texts = [made(i) for i in range(300)]
    frame = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate([*texts, "", None])], DOCUMENTS)
    tagger = personal_data.fit(frame)
    fresh = [made(i) for i in range(310, 370)]
    tags = tagger.decode(personal_data._inputs(fresh))
    want = np.stack([personal_data._tagged(personal_data.pattern_spans(t), 0, personal_data.WINDOW) for t in fresh])
    assert (tags == want)[want > 0].mean() > 0.9
    clean = [r["t"] for r in frame.select(personal_data.redacted(tagger, frame["text"]).alias("t")).collect()]
    assert all("555-" not in t and "@" not in t for t in clean if t) and clean[-2:] == ["", None]


def test_toxic_documents_are_found(spark):
    draw = random.Random(5)
    made, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        text = sentence(draw, "en", 30) + (". you are such a blorgface and a snarkwit" if toxic else "")  # invented insults
        made.append((i, text, "en", "s", "x"))
        labels.append((i, 1, int(toxic)))
    made += [(600, None, "en", "s", "x"), (601, "", None, None, None)]
    labels += [(None, 1, 1), (3, 0, None)]
    frame, marks = spark.createDataFrame(made, DOCUMENTS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(frame, marks).collect()}
    held = [r for i, r in got.items() if r["held_out"] and i < 600]
    assert np.mean([r["predicted"] == (r["doc_id"] % 5 == 0) for r in held]) > 0.95
    assert got[600]["score"] == got[601]["score"] < 0.5
    assert {r["score"] for r in toxicity.score_toxicity(frame, marks.limit(0)).collect()} == {0.0}


@pytest.mark.parametrize("n", [3, 12, 40])
def test_few_labelled_rows_make_nothing_toxic(spark, n):
    made = [(i, "you fool" if i % 2 else None if i % 3 else "", "en", "s", "x") for i in range(n)]
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(n)], "doc_id long, quality int, toxic int")
    got = toxicity.score_toxicity(spark.createDataFrame(made, DOCUMENTS), labels).collect()
    assert len(got) == n and {r["predicted"] for r in got} == {0}


@pytest.mark.parametrize("text, found", [
    ("I will kill you", {3}), ("ich werde dich töten", {3}), ("te voy a matar", {3}), ("je vais te tuer.", {3}),
    ("they kill time", set()), ("we will. kill you", set()), ("I will never hurt you", {7}), ("he said I will hurt you", {11}),
    ("a blorgface, you are", {2}), ("you are a blorgface", {2}), ("what a blorgface", {0}), ("you. what a blorgface", {0}),
    ("you are not a blorgface", {6}), ("", set()), (None, set())])
def test_clauses_are_matched_with_their_circumstances(text, found):
    # The insult is invented.  Bits: threat 1, aimed 2, negated 4, reported 8.
    model = toxicity.ToxicityModel({"blorgface$": 2.0}, np.zeros(6))
    assert set(np.flatnonzero(model.matches(text))) == found
