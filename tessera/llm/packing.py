"""Packing tokenised documents into training sequences of balanced attention cost."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import release_memory

END_ID = 2
CAPACITY = 4096
POOL_TOKENS = 1 << 20
CACHED_BYTES = 64 << 20
MARKS = ".,;:!?|()"

# A piece: document row, start in it, its ids.
Piece = tuple[int, int, np.ndarray]


def attention_cost(tokens: int) -> float:
    """Estimated cost of a piece: linear layers plus attention among its own tokens."""
    return tokens + tokens * tokens / 2048


class WordEncoder:
    """Encodes texts word by word, remembering the ids of the words it has met.

    For tokenizers that drop white space and never join words across it, this gives
    the ids of the whole text at a fraction of the work.  New words of letters only are
    encoded many at a time and parted at the tokens that end a word.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.room = CACHED_BYTES

    def forget(self) -> None:
        self.known, self.room = {}, CACHED_BYTES

    def _learn(self, words: list[str]) -> None:
        """Words are letters in lower case and the marks after them, which the tokenizer parts anyway."""
        parts = {}
        for word in words:
            letters = word.rstrip(MARKS)
            lower = letters.lower()
            if lower.isalpha() and "\u03a3" not in letters:  # capital sigma has two lower cases
                parts[word] = lower, word[len(letters):]
        wanted = {p for both in parts.values() for p in both}.difference(self.known)
        letters = [p for p in wanted if p.isalpha()]
        other = [p for p in wanted if not p.isalpha()] + [w for w in words if w not in parts]
        for i in range(0, len(letters), 200):
            part = letters[i:i + 200]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, np.uint32)
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            if len(ends) != len(part):
                other += part  # composition has cut one of these words
                continue
            raw, start = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self.known[word] = raw[start:end]
                start = end
        for word, code in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False), strict=True):
            self.known[word] = np.array(code.ids, np.uint32).tobytes()
        for word, (lower, marks) in parts.items():
            self.known[word] = self.known[lower] + self.known[marks]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        met = set().union(*words)
        new = list(met.difference(self.known))
        size = sum(map(len, new)) + 160 * len(new)  # a word, its ids and their place in the table
        if size > self.room:
            self.forget()
            new = list(met)
        self.room -= size
        self._learn(new)
        get, end = self.known.__getitem__, np.array([END_ID], np.uint32).tobytes()
        return [np.frombuffer(b"".join(map(get, w)) + end, np.uint32) for w in words]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """A worker keeps its encoder, and up to ``CACHED_BYTES`` of words, from task to task."""
    return WordEncoder(tokenizer_json)


def pack(pieces: list[Piece], capacity: int = CAPACITY, last: bool = True) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of pieces, and the pieces left over unless this is the ``last`` pool.

    Documents over the capacity fill sequences of their own first.  The rest go, the
    costliest first, to the sequence of the lowest cost that still has room for them;
    one that fits nowhere is cut and fills up the emptiest.  All sequences are full.
    In the last pool the remainder makes sequences of power-of-two lengths.
    """
    full, rest = [], []
    for row, start, ids in pieces:
        whole = len(ids) - len(ids) % capacity
        full += [[(row, start + i, ids[i:i + capacity])] for i in range(0, whole, capacity)]
        if whole < len(ids):
            rest.append((row, start + whole, ids[whole:]))
    total = sum(len(p[2]) for p in rest)
    rooms = [capacity] * (total // capacity)
    left = total % capacity
    if last:
        rooms += [1 << b for b in range(capacity.bit_length(), -1, -1) if left >> b & 1]
        left = 0
    sequences: list[list[Piece]] = [[] for _ in rooms]
    room, cost = np.array(rooms, int), np.zeros(len(rooms))
    waiting = []
    for piece in sorted(rest, key=lambda p: (-len(p[2]), p[0], p[1])):
        size = len(piece[2])
        fits = np.flatnonzero(room >= size)
        if len(fits):
            i = fits[cost[fits].argmin()]
            sequences[i].append(piece)
            room[i] -= size
            cost[i] += attention_cost(size)
        else:
            waiting.append(piece)
    room = room.tolist()
    gaps = sorted((i for i, r in enumerate(room) if r), key=lambda i: -room[i])
    over = []
    for row, start, ids in waiting:
        while len(ids) and gaps:
            i = gaps[0]
            sequences[i].append((row, start, ids[:room[i]]))
            start, ids, room[i] = start + len(ids[:room[i]]), ids[room[i]:], room[i] - min(room[i], len(ids))
            if not room[i]:
                gaps.pop(0)
        if len(ids):
            over.append((row, start, ids))
    return full + sequences, over


PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY,
                   columns: Callable[[pd.DataFrame], pd.DataFrame] | None = None, schema: str = PIECES) -> DataFrame:
    """One row per piece: its document, place there, token ids (little-endian 32-bit), sequence and offset.

    Every task packs its own part of the table in pools of about ``POOL_TOKENS``
    tokens and hands what is left to its next pool, so nothing is shuffled and memory
    is bounded.  All sequences are full but for a task's last few, which have
    power-of-two lengths and need no padding either.  ``columns`` may replace the ids by
    other columns, named in ``schema``, before rows leave the task.

    A null or empty text is the end token alone.  Repeated rows are packed one by one.
    """
    source = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def rows(sequences: list[list[Piece]], docs: dict[int, tuple], number: int) -> pd.DataFrame:
        out = []
        for k, sequence in enumerate(sequences, number):
            offset = 0
            for row, start, ids in sequence:
                doc_id, tokens = docs[row]
                out.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), tokens, k, offset))
                offset += len(ids)
        frame = pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})
        return columns(frame) if columns else frame

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(source.value)
        number = TaskContext.get().partitionId() << 40
        pool, docs, held, seen = [], {}, 0, 0
        for batch in batches:
            ids, texts = batch["doc_id"].astype("Int64"), batch["text"].fillna("")
            for i in range(0, len(batch), 256):
                for doc_id, code in zip(ids[i:i + 256], encoder.encode(list(texts[i:i + 256])), strict=True):
                    docs[seen] = (doc_id, len(code))
                    pool.append((seen, 0, code))
                    seen, held = seen + 1, held + len(code)
                if held >= POOL_TOKENS:
                    sequences, pool = pack(pool, capacity, last=False)
                    yield rows(sequences, docs, number)
                    number += len(sequences)
                    docs, held = {p[0]: docs[p[0]] for p in pool}, sum(len(p[2]) for p in pool)
        sequences, _ = pack(pool, capacity)
        yield rows(sequences, docs, number)
        release_memory()

    return documents.select("doc_id", "text").mapInPandas(run, schema)
