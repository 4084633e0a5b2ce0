"""Spelling variants: words one edit apart, each led back to the form that is far more common.

Two words one edit apart share the first or the second half of the shorter one.  Words
with a common half are brought together and sorted by the other half.  That list is then
scanned for many words at once: neighbours in it share the edit-matrix rows of their
common prefix, of which only the three cells near the diagonal can stay at one edit, and
a range of the list is skipped as soon as its shared prefix is two edits away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import in_blocks, stored, tiled, whole_groups

LETTERS = "A-Za-zÀ-ÿ"
GROUP_ROWS = 4096
SCANNED_ROWS = 20_000
LIVE_RANGES = 1 << 18
FAR = 9


def words_of(doc_id: Column, text: Column, least: int = 7, every: int = 31) -> Column:
    """The words of a text: its runs of letters in lower case (A-Z only), of at least ``least`` letters.

    In one of ``every`` runs, chosen by the CRC-32 of ``<doc_id>:<run>``, a letter is left out:
    test errors whose right form is known.  0 leaves the words as they are.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))

    def changed(run: Column) -> Column:
        word = F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        if not every:
            return word
        code = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
        at = (code % F.length(word)).cast("int")
        cut = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
        return F.when(code % every == 0, cut).otherwise(word)

    return F.filter(F.transform(runs, changed), lambda w: F.length(w) >= least)


def vocabulary(documents: DataFrame, least: int = 7, at_least: int = 2, every: int = 0) -> DataFrame:
    """word and n: how often each word occurs in all documents, if ``at_least`` times."""
    words = documents.select(F.explode(words_of(F.col("doc_id"), F.col("text"), least, every)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= at_least)


class SortedWords:
    """Rests of words, sorted within groups, with the length of the prefix each shares with the one before."""

    def __init__(self, group: np.ndarray, rests: list[str]):
        self.length = np.fromiter(map(len, rests), np.int64, len(rests))
        self.start = np.cumsum(self.length) - self.length
        # Two zeros at the end, so that a look past the last word stays inside.
        self.letters = np.frombuffer(("".join(rests) + "\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        first = np.append(True, group[1:] != group[:-1]) if len(rests) else np.array([], bool)
        self.shared = np.where(first, -1, 0)
        open_rows, depth = np.flatnonzero(~first), 0
        while len(open_rows):
            both = np.minimum(self.length[open_rows], self.length[open_rows - 1]) > depth
            open_rows = open_rows[both]
            open_rows = open_rows[self.letter(open_rows, depth) == self.letter(open_rows - 1, depth)]
            depth += 1
            self.shared[open_rows] = depth
        self.opens = np.flatnonzero(first)

    def letter(self, row: np.ndarray, at: int) -> np.ndarray:
        """Letter number ``at`` of each row; 0 beyond its end."""
        inside = (at >= 0) & (at < self.length[row])
        return np.where(inside, self.letters[np.where(inside, self.start[row] + at, 0)], 0)

    def one_edit_apart(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query row, other row) for all rows of a query's group that differ from it by exactly one edit."""
        at = np.searchsorted(self.opens, queries, side="right")
        query, low, high = queries, self.opens[at - 1], np.append(self.opens, len(self.length))[at]
        # Edits between the first `depth` letters of a range and the query's first depth-1, depth and depth+1.
        size = self.length[query]
        before, same, after = np.full(len(query), FAR), np.zeros(len(query), int), np.where(size > 0, 1, FAR)
        found, depth = [], 0
        while len(query):
            # Cut each range where the next letter changes.
            cuts = np.flatnonzero(self.shared <= depth)
            first, last = np.searchsorted(cuts, low), np.searchsorted(cuts, high)
            parts = last - first
            parent = np.repeat(np.arange(len(query)), parts)
            nth = first[parent] + np.arange(len(parent)) - np.repeat(np.cumsum(parts) - parts, parts)
            low, high, query = cuts[nth], np.append(cuts, len(self.length))[nth + 1], query[parent]
            before, same, after = before[parent], same[parent], after[parent]
            size = self.length[query]
            ends = self.length[low] == depth
            edits = np.select([size == depth - 1, size == depth, size == depth + 1], [before, same, after], FAR)
            hit = ends & (edits == 1)
            found.append((query[hit], low[hit]))
            go = ~ends & ~((low == query) & (high == low + 1))
            low, high, query, size = low[go], high[go], query[go], size[go]
            before, same, after = before[go], same[go], after[go]
            letter = self.letter(low, depth)
            next_before = np.minimum(before + (letter != self.letter(query, depth - 1)), same + 1)
            next_same = np.minimum(np.minimum(same + (letter != self.letter(query, depth)), after + 1), next_before + 1)
            next_after = np.minimum(after + (letter != self.letter(query, depth + 1)), next_same + 1)
            depth += 1
            before = np.where(size >= depth - 1, next_before, FAR)
            same = np.where(size >= depth, next_same, FAR)
            after = np.where(size >= depth + 1, next_after, FAR)
            near = np.minimum(np.minimum(before, same), after) <= 1
            low, high, query = low[near], high[near], query[near]
            before, same, after = before[near], same[near], after[near]
        return tuple(np.concatenate(x) if found else np.array([], int) for x in zip(*found, strict=True)) if found else (queries, queries)


def _halves(words: DataFrame, least: int) -> DataFrame:
    """Each word under the halves that a word as long as itself, or one letter shorter, would share with it."""
    size, word = F.length("word"), F.col("word")

    def row(shorter: int, front: bool) -> Column:
        half = F.floor((size - shorter) / 2).cast("int")
        head, tail = F.substring(word, F.lit(1), half + (0 if front else shorter)), F.substring(word, half + 1 + (0 if front else shorter), size)
        common, rest = (head, tail) if front else (tail, F.reverse(head))
        key = F.concat_ws("|", (size - shorter).cast("string"), F.lit("a" if front else "b"), common)
        return F.struct(key.alias("key"), rest.alias("rest"), F.lit(shorter == 0).alias("own"))

    rows = F.array(*[row(shorter, front) for shorter in (0, 1) for front in (True, False)])
    wanted = F.filter(rows, lambda r: r["own"] | (size > least))
    return words.select("word", "n", F.explode(wanted).alias("r")).select("word", "n", "r.*")


def near_words(words: DataFrame, least: int = 1) -> DataFrame:
    """word, n_near and the best of its near words (``form``, ``form_n``), for each word that has any.

    ``words`` has distinct ``word`` and ``n``; all of at least ``least`` letters.  The best has
    the largest n, ties go to the first in code-point order.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["key", "tile"], SCANNED_ROWS):
            rows = rows.reset_index(drop=True)
            new = (rows["key"] != rows["key"].shift()) | (rows["tile"] != rows["tile"].shift())
            group = new.cumsum().to_numpy()
            listed = SortedWords(group, list(rows["rest"]))
            own, chunk, tile = rows["own"].to_numpy(bool), rows["chunk"].to_numpy(), rows["tile"].to_numpy()
            word, n = rows["word"].to_numpy(object), rows["n"].to_numpy()
            half = np.array([len(k.rpartition("|")[2]) for k in rows["key"]])
            front = rows["key"].str.contains("|a|", regex=False).to_numpy(bool)
            queries = np.flatnonzero(own)
            at = np.bincount(group)[group[queries]]
            for part in in_blocks(np.minimum(at, 200), LIVE_RANGES):
                a, b = listed.one_edit_apart(queries[part])
                # Across two chunks only pairs of both count; the others meet in their own tile.
                keep = (chunk[a] != chunk[b]) | (tile[a] >> 20 == tile[a] & (1 << 20) - 1)
                # Pairs that share both halves are already found by the first.
                keep &= front[a] | np.array([word[i][:len(word[i]) - half[i]] != word[j][:len(word[i]) - half[i]] for i, j in zip(a, b)], bool)
                a, b = a[keep], b[keep]
                back = ~own[b]
                a, b = np.append(a, b[back]), np.append(b, a[back])
                if not len(a):
                    continue
                links = pd.DataFrame({"word": word[a], "form_n": n[b], "form": word[b]})
                links = links.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
                best = links.drop_duplicates("word").set_index("word")
                yield best.assign(n_near=links.groupby("word").size()).reset_index()[["word", "n_near", "form", "form_n"]]

    dealt = tiled(_halves(words, least), "key", F.col("word"), GROUP_ROWS)
    found = (dealt.repartition("key", "tile").sortWithinPartitions("key", "tile", "rest")
             .mapInPandas(scan, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def spelling_variants(words: DataFrame, times: int = 10, least: int = 1) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of a vocabulary (``word``, ``n``).

    A word's form is its best near word if that occurs at least ``times`` as often, else
    null; its root is the last form that forms lead to, or the word itself.  An empty
    vocabulary gives an empty table; null words are left out.
    """
    words = stored(words.where("word is not null").select("word", "n"), "vocabulary")
    near = near_words(words, least)
    is_form = F.col("form_n") >= F.col("n") * times
    listed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "variants")
    # Each step doubles the number of forms followed.
    roots = listed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "variant-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return listed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
