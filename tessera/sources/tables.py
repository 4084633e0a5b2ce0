"""Raw store tables: group documents, array documents, chunk objects, requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GROUP_NODES = "group_nodes"
ARRAY_NODES = "array_nodes"
CHUNKS = "chunks"
RUN_REQUESTS = "run_requests"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the store tables from ``root`` (a folder of Parquet tables)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def group_nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GROUP_NODES)


def array_nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARRAY_NODES)


def chunks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHUNKS)


def run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUN_REQUESTS)
