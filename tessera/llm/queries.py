"""The training-data operators applied to whole tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    language,
    mixing,
    packing,
    page_text,
    personal_data,
    shingle_dedup,
    spelling,
    token_alignment,
    toxicity,
    url_filter,
    vector_dedup,
    vector_search,
    warc,
)
from tessera.llm.common import table
from tessera.session import new_work_dir

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level BPE tokenizer of ``folder``, or of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from ``labels``."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate vectors with equal labels."""
    return vector_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed sequences, with a checksum in place of its ids."""
    def summed(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces["ids"] = [zlib.crc32(i) for i in pieces["ids"]]
        return pieces.rename(columns={"ids": "ids_crc32"})

    return packing.pack_documents(table(spark, folder, "documents"), word_tokenizer(), columns=summed,
                                  schema=packing.PIECES.replace("ids binary", "ids_crc32 long"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share three quarters of their shingles."""
    return shingle_dedup.near_duplicates(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language.identify_languages(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = new_work_dir(spark, "archives") + "/warc"
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return mixing.mix_copies(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every vector whose id divides by 20."""
    vectors = table(spark, folder, "embeddings").where(vector_search.finite(F.col("embedding"))).select(
        "vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: exact matches counted and hashed by kind, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages"))


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every longer word of all documents, with one letter in 31 words left out beforehand."""
    return spelling.spelling_variants(spelling.vocabulary(table(spark, folder, "documents"), every=31), least=7)


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far a byte-level and a piece tokenizer cut every document alike."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as b:
        return token_alignment.align_tokenizers(table(spark, folder, "documents"), a.read(), b.read())
