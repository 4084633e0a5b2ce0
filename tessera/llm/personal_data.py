"""Personal data in texts: exact patterns, and a character tagger that adds what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import in_blocks
from tessera.llm.tagger import PAD, Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 128, 64
EXAMPLE = 64
BLOCK_LETTERS = 1 << 20

# Every kind holds a digit or an @; text without either needs no closer look.
EVIDENCE = re.compile(r"[0-9@]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number never starts inside a run of digits: the run's start has been tried before.
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a text can be of a kind by its numbers."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", text))
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of local part, @ and domain, found from each @ in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start."""
    if not EVIDENCE.search(text):
        return []
    found = list(_emails(text))
    for kind, pattern in _PATTERNS.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def _windows(text: str) -> Iterator[int]:
    """Starts of the overlapping windows that hold a digit or an @."""
    last = -1
    for m in EVIDENCE.finditer(text):
        if m.start() < last * STRIDE + STRIDE:
            continue  # in the last part that was looked at
        part = m.start() // STRIDE
        for k in (part - 1, part):
            if k > last - 1 and k >= 0 and (k > last or k == part):
                yield k * STRIDE
        last = part


def _tagged(spans: list[Span], start: int, length: int) -> np.ndarray:
    """Tags of a window: 0 outside, 1 + 2 * kind at a span's start, one more inside."""
    tags = np.zeros(length, int)
    for kind, a, b in spans:
        a, b, tag = a - start, b - start, 1 + 2 * KINDS.index(kind)
        if b > 0 and a < length:
            tags[max(a, 0):b] = tag + 1
            if a >= 0:
                tags[a] = tag
    return tags


def _examples(text: str) -> Iterator[int]:
    """Starts of the shorter stretches to learn from, each with a digit or an @ somewhere in it.

    The place varies, or the tagger would learn the place instead of the text.
    """
    end = 0
    for m in EVIDENCE.finditer(text):
        if m.start() >= end:
            start = max(0, m.start() - m.start() * 7919 % (EXAMPLE - 8))
            yield start
            end = start + EXAMPLE


def _inputs(windows: list[str], width: int = WINDOW) -> np.ndarray:
    out = np.full((len(windows), width), PAD)
    for i, w in enumerate(windows):
        out[i, :len(w)] = symbols(w)
    return out


def fit(documents: DataFrame, max_windows: int = 800) -> Tagger | None:
    """Train on at most ``max_windows`` distinct windows of text, chosen by a hash.

    The patterns label the spans.  A copy of each window in which phone numbers lack the plus
    sign teaches the tagger to go by context and shape.  None if no text has a digit or an @.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = pattern_spans(text)
                for start in _examples(text):
                    tags = _tagged(spans, start, len(text[start:start + EXAMPLE]))
                    rows.append((text[start:start + EXAMPLE], bytes(tags.astype(np.uint8).tolist())))
            yield pd.DataFrame(rows, columns=["window", "tags"])

    rows = (documents.select("text").where(F.col("text").rlike("[0-9@]")).mapInPandas(cut, "window string, tags binary")
            .groupBy("window").agg(F.min("tags").alias("tags"))
            .orderBy(F.xxhash64("window"), "window").limit(max_windows).collect())
    if not rows:
        return None
    examples = [(r["window"], np.frombuffer(bytes(r["tags"]), np.uint8)) for r in rows]
    for window, tags in examples[:len(examples)]:
        keep = np.array([not (c == "+" and t == 1 + 2 * KINDS.index("phone")) for c, t in zip(window, tags, strict=True)])
        if not keep.all():
            shorter = tags[keep].copy()
            begin = np.flatnonzero(~keep) - np.arange((~keep).sum())
            shorter[begin[begin < len(shorter)]] -= 1
            examples.append(("".join(c for c, k in zip(window, keep, strict=True) if k), shorter))
    y = np.zeros((len(examples), EXAMPLE), int)
    for i, (_, tags) in enumerate(examples):
        y[i, :len(tags)] = tags
    return Tagger.fresh(1 + 2 * len(KINDS), hidden=20).train(_inputs([w for w, _ in examples], EXAMPLE), y)


def find_spans(texts: list[str], tagger: Tagger | None) -> list[list[Span]]:
    """All spans of each text, by kind and start: those of the patterns, and what the tagger adds.

    Each character takes its tag from the window that has it nearest to the middle.  A tagged
    stretch is added if its numbers suit its kind and no span is there yet.
    """
    return [spans for part in in_blocks(map(len, texts), BLOCK_LETTERS) for spans in _block_spans(texts[part], tagger)]


def _block_spans(texts: list[str], tagger: Tagger | None) -> list[list[Span]]:
    found = [pattern_spans(t) for t in texts]
    places = [(i, s) for i, t in enumerate(texts) for s in _windows(t)] if tagger else []
    tags: dict[int, dict[int, np.ndarray]] = {}
    for first in range(0, len(places), 512):
        part = places[first:first + 512]
        for (i, start), row in zip(part, tagger.decode(_inputs([texts[i][s:s + WINDOW] for i, s in part])), strict=True):
            tags.setdefault(i, {})[start] = row
    for i, windows in tags.items():
        text, taken = texts[i], [(a, b) for _, a, b in found[i]]
        stretches: list[list] = []
        edge = WINDOW - STRIDE >> 1
        for start in sorted(windows):
            low = edge if start else 0
            high = WINDOW - edge if start + WINDOW < len(text) else len(text) - start
            for p in range(low, min(high, len(text) - start)):
                tag = windows[start][p]
                if not tag:
                    continue
                kind, at = KINDS[(tag - 1) // 2], start + p
                if tag % 2 == 0 and stretches and stretches[-1][0] == kind and stretches[-1][2] == at:
                    stretches[-1][2] = at + 1
                else:
                    stretches.append([kind, at, at + 1])
        for kind, a, b in stretches:
            if valid(kind, text[a:b]) and all(b <= x or a >= y for x, y in taken):
                found[i].append((kind, a, b))
                taken.append((a, b))
        found[i].sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return found


SPANS = "array<struct<kind: string, start: int, end: int, exact: boolean>>"


def spans_of(tagger: Tagger | None, text: Column) -> Column:
    """Spans of a text column, in code points; ``exact`` marks those of the patterns.  Null has none."""
    shared = SparkSession.active().sparkContext.broadcast(tagger)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("")
        out = pd.Series([[]] * len(texts), index=texts.index, dtype=object)
        some = [i for i, t in enumerate(texts) if EVIDENCE.search(t)]
        for i, spans in zip(some, find_spans([texts.iloc[i] for i in some], shared.value), strict=True):
            exact = set(pattern_spans(texts.iloc[i]))
            out.iloc[i] = [(k, a, b, (k, a, b) in exact) for k, a, b in spans]
        return out

    return find(text)


def redacted(tagger: Tagger | None, text: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    shared = SparkSession.active().sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        some = [i for i, t in enumerate(texts) if t is not None and EVIDENCE.search(t)]
        out = texts.copy()
        for i, spans in zip(some, find_spans([texts.iloc[i] for i in some], shared.value), strict=True):
            text, parts, end = texts.iloc[i], [], 0
            for kind, a, b in sorted(spans, key=lambda s: s[1:]):
                if a >= end:
                    parts += [text[end:a], f"[{kind.upper()}]"]
                end = max(end, b)
            out.iloc[i] = "".join([*parts, text[end:]])
        return out

    return redact(text)


def find_personal_data(documents: DataFrame, max_windows: int = 800) -> DataFrame:
    """doc_id and spans of every document.  Repeated rows are searched one by one."""
    return documents.select("doc_id", spans_of(fit(documents, max_windows), F.col("text")).alias("spans"))
