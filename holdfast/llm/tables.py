"""Readers for the corpus tables: ``documents``, ``embeddings``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.joins import estimate_size_bytes
from holdfast.sources.namespaces import open_namespace

_MIN_BYTES_PER_TASK = 1 << 20
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a directory of Parquet tables or a catalog schema."""
    return open_namespace(spark, data_dir).read(name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus. Text processing is expensive, so repartition inputs too small to split across all cores."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = estimate_size_bytes(docs)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        docs.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * _MIN_SPLIT_BYTES
        else docs
    )
