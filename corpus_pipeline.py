"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, mixing, packing, personal_data, queries, shingle_dedup
from tessera.llm.common import stored, table
from tessera.session import ship_package


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language learned from the others, null texts and texts without letters.

    If no language can be learned, every text with a letter stays.
    """
    ship_package(spark)
    model = language.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(model, F.col("text"))["learned"])


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ship_package(spark)
    return shingle_dedup.without_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    ship_package(spark)
    text = personal_data.redacted(personal_data.fit(docs), F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin the documents of each source to its share of the mix."""
    ship_package(spark)
    return mixing.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    ship_package(spark)
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("mixing", weighted_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return STAGES[-1][1](spark, docs, folder)
