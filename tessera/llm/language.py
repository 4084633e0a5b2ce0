"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier over hashed byte
trigrams predicts each bit, and the language whose codeword loses least against
all predictions wins; each bit counts by how clearly it tells that language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import fold, hash_share, in_blocks

BUCKETS = 1 << 16
BLOCK_BYTES = 1 << 16
UNKNOWN = "und"
LEAST_AGREEMENT = 0.2

# Lower-cases A-Z and turns every other ASCII byte that is no letter into a space.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32
                    for b in range(256)], dtype=np.uint32)


def _blocks(texts: list[bytes]):
    """(trigram buckets, owner of each run, start of each run) for about 64 KB at a time.

    Long texts are cut into runs that overlap by two bytes, so no trigram is lost.
    """
    runs = [(i, t[k:k + BLOCK_BYTES + 2]) for i, t in enumerate(texts) for k in range(0, len(t), BLOCK_BYTES)]
    for part in in_blocks((len(r) for _, r in runs), BLOCK_BYTES):
        joined = b"  ".join(r for _, r in runs[part]) + b"  "
        code = _FOLDED[np.frombuffer(joined, np.uint8)]
        mixed = code[:-2] * np.uint32(2654435761) + code[1:-1] * np.uint32(40503 * 65537) + code[2:] * np.uint32(2246822519)
        starts = np.cumsum([0] + [len(r) + 2 for _, r in runs[part]][:-1])
        yield (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2654435761) >> np.uint32(16), [i for i, _ in runs[part]], starts


def codewords(n: int) -> np.ndarray:
    """An (n, bits) matrix of -1 and 1: all splits of up to five classes, else the
    random code with the widest smallest distance out of 50."""
    if n <= 5:
        splits = range(1, max(2, 1 << (n - 1)))
        return np.array([[1 if i == 0 or not s >> (i - 1) & 1 else -1 for s in splits] for i in range(n)])
    bits = int(np.ceil(10 * np.log2(n)))
    draws = (np.random.default_rng(seed).choice([-1, 1], (n, bits)) for seed in range(50))
    return max(draws, key=lambda c: bits - (c @ c.T - 2 * bits * np.eye(n)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray       # (languages, bits) of -1 and 1
    weights: np.ndarray    # (buckets, bits): evidence of a trigram for each bit
    typical: np.ndarray    # (languages, bits): mean evidence over that language's own text

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, score (0 to 1) and ambiguity of each text, and whether it is in a learned language.

        A text in none of them shows little of the evidence that is typical of the best, under
        ``LEAST_AGREEMENT``.  One that mixes two of them is ambiguous but shows more.
        """
        known = [t is not None and any(map(str.isalpha, t)) for t in texts]
        raw = [t.encode("utf-8", "replace") if k else b"" for t, k in zip(texts, known, strict=True)]
        sums = np.zeros((len(texts), self.code.shape[1]))
        for buckets, owners, starts in _blocks(raw):
            np.add.at(sums, owners, np.add.reduceat(self.weights[buckets], starts, axis=0))
        evidence = sums / np.maximum(1, [len(r) for r in raw])[:, None]
        # Each bit is scaled by what the language usually shows there: 1 is typical, -1 the opposite.
        clarity = np.abs(self.typical) + 1e-9
        agreement = evidence[:, None, :] * self.code[None] / clarity[None]
        loss = (np.log1p(np.exp(-4 * np.clip(agreement, -5, 5))) * clarity).sum(2) / clarity.sum(1)
        share = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
        share /= share.sum(1, keepdims=True)
        best = loss.argmin(1)
        score = np.where(known, share[np.arange(len(texts)), best], 0.0)
        shown = ((np.clip(agreement, -5, 5) * clarity).sum(2) / clarity.sum(1))[np.arange(len(texts)), best]
        lang = [self.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]
        return lang, score, score < 0.5, (shown >= LEAST_AGREEMENT) & [x != UNKNOWN for x in lang]


def fit(documents: DataFrame, rows_per_language: int = 2000) -> LanguageModel | None:
    """Fit on about ``rows_per_language`` whole texts of each language, chosen by a
    hash, outside the held-out fold.  None if no text has a language."""
    labelled = documents.select("doc_id", "text", "lang").where(
        (fold(F.col("doc_id")) != 0) & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, rows_per_language / counts[k])])
    sample = labelled.where(hash_share("doc_id") < share[F.col("lang")]).select("lang", "text")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = totals.setdefault(lang, np.zeros(BUCKETS))
                for buckets, _, _ in _blocks([t.encode("utf-8", "replace") for t in texts]):
                    total += np.bincount(buckets, minlength=BUCKETS)
        if totals:
            yield pd.DataFrame({"lang": list(totals), "grams": [t.astype(np.float32).tobytes() for t in totals.values()]})

    grams = np.zeros((len(languages), BUCKETS))
    for row in sample.repartition(6).mapInPandas(count, "lang string, grams binary").toLocalIterator():
        grams[languages.index(row["lang"])] += np.frombuffer(row["grams"], np.float32)
    likely = (grams + 0.5) / (grams.sum(1, keepdims=True) + 0.5 * BUCKETS)
    code = codewords(len(languages))
    # A single language is told from text in which all trigrams are equally likely.
    sides = [np.log(likely[bit == 1].mean(0)) - np.log(likely[bit == -1].mean(0) if (bit == -1).any() else 1 / BUCKETS)
             for bit in code.T]
    weights = np.stack(sides, axis=1).astype(np.float32)
    return LanguageModel(languages, code, weights, likely @ weights)


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """struct(lang, score, ambiguous, learned) of a text column.

    Null texts and texts without a letter are ``und`` with score 0, ambiguous and in no
    learned language, as is everything without a model.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean, learned boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "ambiguous": True, "learned": False})
        lang, score, unsure, learned = shared.value.classify(list(texts))
        return pd.DataFrame({"lang": lang, "score": score, "ambiguous": unsure, "learned": learned})

    return classify(text)


def identify_languages(documents: DataFrame, rows_per_language: int = 2000) -> DataFrame:
    """doc_id, held_out, lang_pred, score and ambiguous for every document.

    Languages are learned from ``lang`` outside the held-out fold; a prediction
    reads the text alone.  Rows without an id are never learned from.  Repeated
    rows give repeated results, an empty table an empty one.
    """
    found = language_of(fit(documents, rows_per_language), F.col("text"))
    return (documents.select("doc_id", found.alias("found"))
            .select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
                    F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                    F.col("found.ambiguous").alias("ambiguous")))
