"""Schemas and readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.files import get_size_bytes
from wattloom.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MIN_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that expensive transforms use every core."""
    documents = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    if (
        get_size_bytes(spark, get_table_path(data_dir, "documents"))
        < num_cores * _MIN_BYTES_PER_CORE
    ):
        return documents.repartition(num_cores, "doc_id")
    return documents
