"""Page texts, spelling variants and tokenizer alignment against brute force, on small rows made here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import page_text, queries, spelling, token_alignment

PAGES = "page_id long, url string, html string, text string, host string"


def phrase(draw: random.Random) -> str:
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(draw.randrange(3, 12))).capitalize() + "."


def tagged_page(draw: random.Random, body: list[str]) -> str:
    """An invented page with an article element and all kinds of parts around and in it."""
    items = "".join(f"<li><a href=/{i}>{phrase(draw)}</a>" for i in range(3))
    return f"""<!DOCTYPE html><html><head><title>{phrase(draw)}</title><style>p{{}}</style><script>var t = "</p><p>no";</script></head>
        <body class="has-sidebar"><header><p>{phrase(draw)}</p></header><nav><ul>{items}</ul></nav><!-- <p>hidden</p> -->
        <div class="cookie-notice"><p>{phrase(draw)}</div><article><header><h1>{body[0]}</h1></header>
        {"".join(f"<p>{b}" for b in body[1:])}<form><p>Write<input> to us <select><option>{phrase(draw)}</select></form>
        <section id="comments"><h2>Comments</h2><p>{phrase(draw)}</p></section></article><aside>{phrase(draw)}</aside>
        <div class="topAd"><p>{phrase(draw)}</p></div><footer>&copy; {phrase(draw)}</footer></body></html>"""


def plain_page(draw: random.Random, body: list[str]) -> str:
    """An invented page whose parts have no telling names: only the other pages of its host show what is template."""
    return (f"<div><div>Best paper in town</div><div><b>Read on</b> and on</div></div><div><h2>{body[0]}</h2><p>Share this story</p>"
            + "".join(f"<p>{b}</p>" for b in body[1:]) + "<p>All rights reserved</p></div>")


def test_main_text_of_different_layouts(spark):
    draw, made, truth = random.Random(1), [], {}
    for i in range(60):
        body = [phrase(draw) for _ in range(draw.randrange(2, 9))]
        layout = (tagged_page, plain_page)[i % 2]
        made.append((i, f"http://h{i % 2}.example/{i}", layout(draw, body), "x", "y"))
        truth[i] = "\n".join(body)
    odd = [(100, None, None, ""), (101, "", "", ""), (102, "http://one.example/", "<p>a <b>b</b>\n\tc&amp;d &lt;p&gt;<br>e<p>f<table><tr><td>g<td>h</table>", "a b c&d <p> e\nf\ng\nh"),
           (103, "http://two.example/", "<div>" * 3000 + "deep" + "</div>" * 3000, "deep"), (104, "http://two.example/", "x < y <!-- open <p>z", "x < y"),
           (105, "http://three.example/", "<h2>a</h2><p>b</p>" * 3000, "\n".join("ab" * 3000)), (106, "http://three.example/", "<script>no end <p>a", "")]
    made += [(i, u, h, None, None) for i, u, h, _ in odd] + [made[4]]
    truth |= {i: t for i, _, _, t in odd}
    got = page_text.extract_text(spark.createDataFrame(made, PAGES).repartition(7)).collect()
    assert len(got) == len(made)
    assert {r["page_id"]: r["text"] for r in got} == truth
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert page_text.extract_text(spark.createDataFrame([], PAGES)).collect() == []


def test_equal_pages_are_no_template(spark):
    page = "<div>A story</div><div><p>told twice</p></div>"
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", page, "", "") for i in range(20)], PAGES)
    assert {r["text"] for r in page_text.extract_text(rows).collect()} == {"A story\ntold twice"}


def edits(word: str, letters: str) -> set[str]:
    cut = {word[:i] + word[i + 1:] for i in range(len(word))}
    changed = {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}
    grown = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (cut | changed | grown) - {word}


@pytest.mark.parametrize("group_rows", [4096, 20])
def test_spelling_variants_match_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(spelling, "GROUP_ROWS", group_rows)
    draw = random.Random(2)
    made = {"".join(draw.choices("abé", k=draw.randrange(1, 9))): draw.choice([1, 2, 15, 200, 3000]) for _ in range(900)}
    made |= {"x" * 5000: 3, "x" * 4999: 40, "x" * 4998 + "yx": 500}
    rows = spark.createDataFrame([*made.items(), (None, 5)], "word string, n long").selectExpr("*", "'z' form", "1 key")
    got = {r["word"]: r for r in spelling.spelling_variants(rows).collect()}
    near = {w: [x for x in edits(w, "abéxy") if x in made] for w in made if len(w) < 100}
    near |= {w: [x for x in made if x != w and abs(len(x) - len(w)) <= 1 and len(x) > 100] for w in made if len(w) > 100}
    best = {w: min(near[w], key=lambda x: (-made[x], x), default=None) for w in made}
    form = {w: b if b and made[b] >= 10 * made[w] else None for w, b in best.items()}
    assert got.keys() == made.keys()
    for word, r in got.items():
        root = word
        while form[root]:
            root = form[root]
        assert (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) == (
            made[word], len(near[word]), form[word], made.get(form[word]), root)
    assert spelling.spelling_variants(rows.limit(0)).collect() == []


def test_words_lose_a_letter_by_their_checksum(spark):
    texts = ["Gardening GARDENS, gardeners über-straße garden's\nwithout×end", "", None, "short words only", "Gardening " * 300]
    texts += [f"{w}ing" for w in ("garden", "wonder", "answer", "listen")] * 40
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{i}:{run}".encode())
            cut = code % len(run)
            wanted[run[:cut] + run[cut + 1:] if code % 31 == 0 else run] += 1
    got = {r["word"]: r["n"] for r in spelling.vocabulary(rows, every=31).collect()}
    assert got == {w: n for w, n in wanted.items() if len(w) >= 7 and n >= 2}


def test_token_alignment_matches_brute_force(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_alignment, "ALIGNED_LETTERS", 300)
    draw = random.Random(3)
    texts = [" ".join(phrase(draw) for _ in range(3)) for _ in range(40)]
    # Odd texts, made up for the test: white space of all kinds, special tokens as text, other scripts, control characters.
    texts += ["", None, " a  b\n  c \n\n d  ", "<|endoftext|> <s> </s> <unk>", "▁a b", "a\x1c b \xa0 c　 d", "naïve 日本語 🎉👩‍👧", "  ", "\n",
              "\t\t a\r\n  b", "\x00 a\x00b", "I'm 's 're ﬁ ①", "word " * 5000, texts[0], texts[0]]
    draw.shuffle(texts)
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, block string, pairs int").repartition(3)
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.tokenizer_agreement(spark, str(tmp_path)).collect()}

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    alphabet = token_alignment.byte_alphabet()

    links, shown = {}, {}
    for i, text in enumerate(texts):
        links[i], shown[i] = [], (0, 0, 0, "")
        if not text:
            continue
        code_a, code_b = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        raw_a = [bytes(alphabet[c] for c in t) for t in code_a.tokens]
        pieces = [b.id_to_piece(k) for k in code_b]
        raw_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            continue
        end_a, end_b = list(accumulate(map(len, raw_a))), list(accumulate(map(len, raw_b)))
        both = sorted(set(end_a) & set(end_b))
        at_a, at_b = dict(zip(end_a, code_a.ids)), dict(zip(end_b, code_b))
        links[i] = [(at_a[e], at_b[e]) for e in both]
        groups = defaultdict(lambda: ([], []))
        for side, (ids, stops) in enumerate(((code_a.ids, end_a), (code_b, end_b))):
            for k, e in zip(ids, stops):
                groups[bisect_left(both, e)][side].append(str(k))
        written = ";".join("|".join(map(",".join, groups[g])) for g in range(len(both)))
        shown[i] = (len(code_a.ids), len(code_b), len(both), hashlib.sha256(written.encode()).hexdigest())
    count = Counter(link for found in links.values() for link in found)
    most = defaultdict(int)
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    assert len(got) == len(texts) and sum(1 for s in shown.values() if s[0]) > 45
    for i, r in got.items():
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups_sha256"]) == shown[i], texts[i]
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (
            len(links[i]), sum(count[x] == most[x[1]] for x in links[i]), sum(count[x] for x in links[i]))
