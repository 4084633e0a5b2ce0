"""How two tokenizers cut the same texts, and which of their tokens usually end together.

Texts are cut into words first, and each distinct word of a batch is encoded once.  All
else works on whole Arrow arrays: lists of token ids are flattened with their parent
documents, running sums of token lengths give each token's end within its document, and
a hash join on document and end links the tokens of both tokenizers.  Counts of linked
ids are grouped per block and merged by Spark.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import in_blocks, release_memory, stored

ENCODED_LETTERS = 4 << 20
ALIGNED_LETTERS = 1 << 19

# Neither tokenizer joins a space to a word before it, so texts may be parted at the spaces
# after words.  Most texts have no other spaces.
WORD_START = re.compile(r"(?<=\S) ")
WHITE = r"(?:^|[\s\v\x1c-\x1f\x{85}\p{Z}]) "
SPACE = "▁"

# How the byte-level tokenizer parts a text before it merges bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

COUNTS = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level tokenizer (a) and a piece tokenizer with byte fallback (b) that puts a space before a text."""

    def __init__(self, a_json: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in self._merged(a_json)}
        # Ids follow the order of merges, so they rank them as well.
        self.a, self.b = Encoding("a", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={}), SentencePieceProcessor(model_proto=b_model)
        raw_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            raw_a[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        raw_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(SPACE, " ").encode() for p in pieces]
        self.raw = raw_a, raw_b
        self.sizes = tuple(pa.array([len(t) for t in raw], pa.int64()) for raw in self.raw)
        # How an id is written: first or last in its group, by tokenizer a, then b.
        self.written = pa.array([f"{i}{mark}" for raw, marks in zip(self.raw, (",|", ",;"), strict=True)
                                 for i in range(len(raw)) for mark in marks], pa.large_string())

    @staticmethod
    def _merged(a_json: str) -> list[tuple[str, int]]:
        """Tokens and ids, special tokens aside: their strings in a text are plain text."""
        described = json.loads(a_json)
        special = {t["content"] for t in described["added_tokens"]}
        return [(token, i) for token, i in described["model"]["vocab"].items() if token not in special]

    def encode(self, words: pa.StringArray) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
        """Ids by both tokenizers of words with a space before each, and whether the second gives back their bytes."""
        listed, length = words.to_pylist(), pc.binary_length(words).to_numpy() + 1
        ends = np.append(0, np.cumsum(length))
        a = []
        for part in in_blocks(length, 1 << 16):
            a.append(np.array(self.a.encode_ordinary(" " + " ".join(listed[part])), np.int32))
        a = pa.array(np.concatenate(a) if a else np.array([], np.int32))
        # Words end where tokens end, so the ids of joined words can be parted again.
        a = pa.ListArray.from_arrays(np.searchsorted(np.append(0, np.cumsum(self.sizes[0].take(a))), ends).astype(np.int32), a)
        lists, raw = self.b.encode(listed, num_threads=1), self.raw[1]
        if "" in listed:  # a space at the end of a text; an empty text would not get its space
            lists[listed.index("")] = [self.b.piece_to_id(SPACE)]
        flat = list(chain.from_iterable(lists))
        b = pa.ListArray.from_arrays(np.append(0, np.cumsum(list(map(len, lists)))).astype(np.int32), np.array(flat, np.int32))
        if listed and b"".join([raw[t] for t in flat]) == (" " + " ".join(listed)).encode():
            right = np.diff(np.append(0, np.cumsum(self.sizes[1].take(b.values)))[b.offsets]) == length
        else:
            right = np.array([b"".join([raw[t] for t in ids]) == b" " + w.encode() for ids, w in zip(lists, listed, strict=True)], bool)
        return a, b, right


@lru_cache(maxsize=1)
def tokenizer_pair(a_json: str, b_model: bytes) -> TokenizerPair:
    return TokenizerPair(a_json, b_model)


def _words(texts: list[str | None]) -> pa.ListArray:
    """The words of each text, without the one space before each; none for null and empty texts."""
    column = pa.array([t or None for t in texts], pa.string())
    wide = pc.fill_null(pc.match_substring_regex(column, WHITE), False).to_numpy(zero_copy_only=False)
    split = pc.split_pattern(column.filter(pa.array(~wide)), " ")
    other = pa.array([WORD_START.split(texts[i]) for i in np.flatnonzero(wide)], pa.list_(pa.string()))
    place = np.argsort(np.append(np.flatnonzero(~wide), np.flatnonzero(wide)))
    return pa.concat_arrays([split, other]).take(pa.array(place))


def _tokens(encoded: pa.ListArray, words: pa.Array, document: pa.Array, sizes: pa.Array) -> pa.Table:
    """id, document, place and key (document and end within it, in bytes) of each token, in order."""
    lists = encoded.take(words)
    ids, document = pc.list_flatten(lists), document.take(pc.list_parent_indices(lists))
    ends = pc.cumulative_sum(sizes.take(ids)).to_numpy()
    number = document.to_numpy()
    first = np.flatnonzero(np.diff(number, prepend=-1))
    before = np.append(0, ends)[first]
    ends = ends - np.repeat(before, np.diff(np.append(first, len(number))))
    return pa.table({"id": ids, "document": document, "key": number.astype(np.int64) << 40 | ends, "at": np.arange(len(ids))})


def _written(a: pa.Table, b: pa.Table, last_a: np.ndarray, last_b: np.ndarray, pair: TokenizerPair, n: int) -> list[str]:
    """SHA-256 per document of its groups, written as ``a1,a2|b1;a3|b2,b3``."""
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    groups = int(last_a.sum())
    size_a, size_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    # Where each token is written: after its own kind, and the other kind's tokens of earlier groups.
    place_a = np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]
    place_b = np.arange(len(b)) + np.cumsum(size_a)[group_b]
    order = np.empty(len(a) + len(b), np.int64)
    order[place_a], order[place_b] = np.arange(len(a)), len(a) + np.arange(len(b))
    codes = np.append(a["id"].to_numpy() * 2 + last_a, (b["id"].to_numpy() + len(pair.raw[0])) * 2 + last_b)
    text = pair.written.take(pa.array(codes[order]))
    ends = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1]
    data = memoryview(text.buffers()[2])
    tokens = np.bincount(np.append(a["document"].to_numpy(), b["document"].to_numpy()), minlength=n)
    stops = ends[np.cumsum(tokens)]
    starts = np.append(0, stops[:-1])
    return [hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(starts.tolist(), stops.tolist(), strict=True)]


def align(texts: list[str | None], pair: TokenizerPair) -> Iterator[tuple[slice, pa.Table, pa.ListArray]]:
    """For some texts at a time: n_a, n_b, n_groups and groups_sha256; and the ids (a * 2^32 + b) of linked tokens.

    Null and empty texts, and those whose bytes a tokenizer does not give back, have no tokens.
    """
    parted = _words(texts)
    flat = parted.flatten().dictionary_encode()
    ids_a, ids_b, right = pair.encode(flat.dictionary)
    sizes = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(parted), 0))).astype(np.int32)
    parted = pa.ListArray.from_arrays(sizes, flat.indices)
    for part in in_blocks((len(t or "") for t in texts), ALIGNED_LETTERS):
        own = parted[part]
        words, document, n = own.flatten(), pc.list_parent_indices(own), len(own)
        wrong = np.zeros(n, bool)
        wrong[document.to_numpy()[~right[words.to_numpy()]]] = True
        kept = pa.array(~wrong[document.to_numpy()])
        words, document = words.filter(kept), document.filter(kept)
        a, b = (_tokens(ids, words, document, sizes) for ids, sizes in zip((ids_a, ids_b), pair.sizes, strict=True))
        links = a.select(["key", "at"]).join(b.select(["key", "at"]), "key", join_type="inner", right_suffix="_b", use_threads=False)
        last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
        last_a[links["at"].to_numpy()] = last_b[links["at_b"].to_numpy()] = 1
        # Ends grow, so the linked tokens of both sides are in the same order.
        linked_a, linked_b = (t.filter(pa.array(last > 0)) for t, last in ((a, last_a), (b, last_b)))
        n_a, n_b, n_links = (np.bincount(t["document"].to_numpy(), minlength=n) for t in (a, b, linked_a))
        table = pa.table({"n_a": n_a, "n_b": n_b, "n_groups": n_links, "groups_sha256": _written(a, b, last_a, last_b, pair, n)})
        linked = linked_a["id"].to_numpy().astype(np.int64) << 32 | linked_b["id"].to_numpy()
        yield part, table, pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_links)), pa.int32()), pa.array(linked))


def align_tokenizers(documents: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 for every document.

    A pair of ids counts how often its tokens end together in all documents.  ``count_sum``
    adds this over a document's links; ``n_best`` are those whose count is the highest of
    their b id.  Repeated rows are aligned, and count, one by one.  An empty table gives an
    empty one.
    """
    source = documents.sparkSession.sparkContext.broadcast((a_json, b_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = tokenizer_pair(*source.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].to_pylist()
            held = in_blocks((len(t or "") for t in texts), ENCODED_LETTERS)
            for first, part, table, links in ((h.start, *found) for h in held for found in align(texts[h], pair)):
                ids = links.flatten().dictionary_encode()
                counts = pa.table({"id": ids.indices}).group_by("id").aggregate([("id", "count")]).sort_by("id")
                # The first document of a block carries the block's distinct pairs.
                none = [None] * (len(table) - 1)
                columns = {"doc_id": batch["doc_id"][first + part.start:first + part.stop], **{c: table[c] for c in table.column_names},
                           "links": pa.ListArray.from_arrays(links.offsets, ids.indices), "block": [block] * len(table),
                           "pairs": pa.array([ids.dictionary.to_pylist(), *none], pa.list_(pa.int64())),
                           "pairs_n": pa.array([counts["id_count"].to_pylist(), *none], pa.list_(pa.int64()))}
                yield from pa.table(columns).combine_chunks().to_batches()
                block += 1
        release_memory()

    schema = f"{COUNTS}, links array<int>, block long, pairs array<long>, pairs_n array<long>"
    aligned = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema), "alignment")
    met = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "pairs_n")).alias("at", "p")).select(
        "block", "at", F.col("p.pairs").alias("pair"), F.col("p.pairs_n").alias("n"))
    counts = stored(met.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1)), "token-pairs")
    counts = counts.join(counts.groupBy("b").agg(F.max("count").alias("most")), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    known = met.drop("n").join(counts, "pair").select(F.col("block").alias("known_block"), "at", "count", "best")

    def total(rows: pa.Table, known: pa.Table) -> pa.Table:
        count, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        at = known["at"].to_numpy()
        count[at], best[at] = known["count"].to_numpy(), known["best"].to_numpy()
        links = rows["links"].combine_chunks()
        codes, document = links.flatten().to_numpy(), pc.list_parent_indices(links).to_numpy()
        summed = np.zeros((2, len(rows)), np.int64)
        np.add.at(summed[0], document, best[codes])
        np.add.at(summed[1], document, count[codes])
        own = {c: rows[c] for c in ("doc_id", "n_a", "n_b", "n_groups")}
        return pa.table({**own, "n_links": rows["n_groups"], "n_best": summed[0], "count_sum": summed[1], "groups_sha256": rows["groups_sha256"]})

    return (aligned.drop("pairs", "pairs_n").groupBy("block").cogroup(known.groupBy("known_block"))
            .applyInArrow(total, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
