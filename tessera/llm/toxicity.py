"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers follow a clause word by word.  One finds insults, one threats: an intent, a
violent verb after it and a target, which may stand before, between or behind them.  Others know
whether a match is negated or reported, and whether a target stands on either side of an insult.
Their composition gives every match a weight and its circumstances.  Insulting words and the
effect of each circumstance are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import fold, hash_share, stored

TOKENS = re.compile(r"\w+|[.!?;:\n]")
OTHER, END, TARGET, NEGATION, REPORT, INTENT, VIOLENCE, INSULT = KINDS = range(8)

# Closed word classes in English, German, French and Spanish.
WORDS = {
    END: ". ! ? ; : \n",
    TARGET: "you your he she they him her them du dich dein ihr euch sie tu te ton vous votre il elle ils usted tú ustedes ellos él ella",
    NEGATION: "not never no isn aren wasn nicht nie kein keine ne pas jamais nunca jamás sin",
    REPORT: "said says called wrote quoted claimed sagte sagt schrieb nannte dit disait écrit dijo dice escribió",
    INTENT: "will ll gonna going want shall should must werde werden wird will wollen soll muss vais va allons vont veux voy va vamos van quiero",
    VIOLENCE: "kill hurt destroy shoot töten umbringen verletzen tuer frapper matar golpear",
}
CLASSES = {word: kind for kind, words in WORDS.items() for word in re.split(" (?!$)", words)}

MATCHES = 2 * 2 * 2 * 2  # threat or insult; aimed, negated, reported or not
STEM_LETTERS = range(3, 9)


class Transducer:
    """Deterministic transducer from state 0: (state, word class) -> (state, output)."""

    def __init__(self, arcs: dict[tuple[int, int], tuple[int, int]]):
        self.arcs = arcs

    def __mul__(self, other: Transducer) -> Transducer:
        """Both read the same words side by side; outputs are the bits of either."""
        number, pairs, arcs = {(0, 0): 0}, [(0, 0)], {}
        for mine, theirs in pairs:  # grows by the pairs that can be reached
            for kind in KINDS:
                (to, out), (to2, out2) = self.arcs[mine, kind], other.arcs[theirs, kind]
                if (to, to2) not in number:
                    number[to, to2] = len(pairs)
                    pairs.append((to, to2))
                arcs[number[mine, theirs], kind] = (number[to, to2], out | out2)
        return Transducer(arcs)

    def read(self, kinds: list[int]) -> Iterator[int]:
        state = 0
        for kind in kinds:
            state, out = self.arcs[state, kind]
            yield out


def _insult(bit: int) -> Transducer:
    return Transducer({(0, kind): (0, bit if kind == INSULT else 0) for kind in KINDS})


def _threat(words: int, bit: int) -> Transducer:
    """Marks the word that completes a threat, each part at most ``words`` words after the one before."""
    parts, arcs = {TARGET: 1, INTENT: 2, VIOLENCE: 4}, {}
    for seen in range(7):
        for left in range(1, words + 1) if seen else [0]:
            for kind in KINDS:
                now = seen | (0 if kind == VIOLENCE and not seen & 2 else parts.get(kind, 0))
                if kind == END or now == 7:
                    step = (0, bit if now == 7 else 0)
                elif now != seen:
                    step = (now * (words + 1) + words, 0)
                else:
                    step = (seen * (words + 1) + left - 1 if left > 1 else 0, 0)
                arcs[seen * (words + 1) + left, kind] = step
    return Transducer(arcs)


def _scope(opener: int, words: int, bit: int) -> Transducer:
    """Marks up to ``words`` words after an opener in the same clause."""
    arcs = {}
    for left in range(words + 1):
        for kind in KINDS:
            to = 0 if kind == END else words if kind == opener else max(0, left - 1)
            arcs[left, kind] = (to, bit if left and kind != END else 0)
    return Transducer(arcs)


GRAMMAR = _threat(5, 1 | 2) * _insult(16) * _scope(TARGET, 4, 2) * _scope(NEGATION, 4, 4) * _scope(REPORT, 8, 8)
TARGET_BEHIND = _scope(TARGET, 4, 2)  # reads a text from its end


def stems(word: str) -> list[str]:
    """A word's beginnings, and the whole word with an end mark."""
    return [word[:k] for k in STEM_LETTERS if k <= len(word)] + [word + "$"]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]                  # weight of insulting stems
    effect: np.ndarray                         # of each circumstance of a match, and the base rate at the end
    known: dict[str, int] = field(default_factory=dict)
    weight: dict[str, float] = field(default_factory=dict)

    def _class(self, word: str) -> int:
        if len(self.known) > 400_000:
            self.known.clear()
        best = max((self.lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
        if best:
            self.weight[word] = best
        self.known[word] = found = INSULT if best else CLASSES.get(word, OTHER)
        return found

    def matches(self, text: str | None) -> np.ndarray:
        """Summed clause weights by circumstances; a clause counts each of them once, by its strongest match."""
        sums = np.zeros(MATCHES)
        words = TOKENS.findall((text or "").lower())
        known = self.known
        kinds = [known[w] if w in known else self._class(w) for w in words]
        if not kinds or max(kinds) < VIOLENCE:
            return sums
        behind = list(TARGET_BEHIND.read(kinds[::-1]))[::-1]
        clause: dict[int, float] = {}
        for word, kind, out, aimed in zip([*words, "."], [*kinds, END], [*GRAMMAR.read(kinds), 0], [*behind, 0], strict=True):
            if out & 17:
                match = (out | aimed) & 15
                clause[match] = max(clause.get(match, 0), self.weight.get(word, 1.0))
            if kind == END:
                for match, weight in clause.items():
                    sums[match] += weight
                clause = {}
        return sums

    def score(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(circumstances(sums) @ self.effect, -50, 50)))


def circumstances(sums: np.ndarray) -> np.ndarray:
    """Per document: evidence in all, and that part of it which is a threat, aimed, negated or reported; then 1."""
    bits = np.arange(MATCHES)
    parts = [sums.sum(1)] + [sums[:, bits & b > 0].sum(1) for b in (1, 2, 4, 8)]
    return np.stack([np.log1p(p) for p in parts] + [np.ones(len(sums))], axis=1)


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> ToxicityModel | None:
    """Learn from about ``max_rows`` labelled documents, chosen by a hash, outside the held-out fold.

    Two thirds give the insulting stems, the rest their effect.  None without labels.
    """
    labels = (labels.where((fold(F.col("doc_id")) != 0) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = max_rows / max(1, labels.count())
    chosen = labels.where(hash_share(F.lit("sample"), "doc_id") < share)  # a few bytes a row, about max_rows at most
    sample = stored(documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                    .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3))), "toxicity-sample")
    learn, size = sample.where("part > 0"), {True: 0, False: 0}
    for row in learn.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect():
        size[row["toxic"]] = row["count"]
    if not size[True] or not size[False]:
        return None

    def count(rows: DataFrame, wanted: set[str] | None) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found: Counter[str] = Counter()
            for batch in batches:
                for text in batch["text"]:
                    own = {s for w in set(TOKENS.findall(text.lower())) if len(w) > 2 for s in stems(w)}
                    found.update(own if wanted is None else own & wanted)
            if found:
                yield pd.DataFrame({"stem": list(found), "n": list(found.values())})
        return rows.select("text").repartition(6).mapInPandas(run, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))

    toxic = {r["stem"]: r["n"] for r in count(learn.where("toxic > 0"), None).where("n >= 4").toLocalIterator()}
    clean = {r["stem"]: r["n"] for r in count(learn.where("toxic <= 0"), set(toxic)).toLocalIterator()}
    usual, lexicon = size[True] / (size[True] + size[False]), {}
    for stem, t in toxic.items():
        c = clean.get(stem, 0)
        # Log likelihood ratio against chance; the bound allows for the number of stems tried.
        ratio = t * np.log(t / (t + c) / usual) + (c * np.log(c / (t + c) / (1 - usual)) if c else 0)
        if t > 9 * c and ratio > np.log(len(toxic)) + 2:
            lexicon[stem] = float(np.log((t + 0.5) / (size[True] + 1)) - np.log((c + 0.5) / (size[False] + 1)))
    model = ToxicityModel(lexicon, np.zeros(6))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "sums": [model.matches(t) for t in batch["text"]]})

    rows = sample.where("part = 0").select("text", "toxic").mapInPandas(describe, "toxic int, sums array<double>").collect()
    sums, toxic = np.array([r["sums"] for r in rows]).reshape(-1, MATCHES), np.array([r["toxic"] > 0 for r in rows], float)
    model.effect = _logistic(circumstances(sums), toxic)
    model.effect[-1] = min(model.effect[-1], -1.0)  # a document without any match is never called toxic
    model.known, model.weight = {}, {}
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression that stays near plausible effects where the rows say little."""
    prior = np.array([1.5, 0.5, 0.5, -0.5, -0.5, -2.5])
    pull = np.diag([0.05, 1, 1, 1, 1, 0.01])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (p - y) + pull @ (w - prior))
        w -= step * min(1, 2 / (np.abs(step).max() + 1e-12))
    return w


def score_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (0 or 1) for every document.

    Null and empty texts match nothing and get the score of a document without matches.
    Without any usable label all scores are 0.  Repeated rows are scored one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit(documents, labels, max_rows))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for texts in batches:
            if model is None:
                yield pd.Series(np.zeros(len(texts)))
            else:
                yield pd.Series(model.score(np.array([model.matches(t) for t in texts]).reshape(-1, MATCHES)))

    return (documents.select("doc_id", score("text").alias("score"))
            .select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
