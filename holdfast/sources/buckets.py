"""Read and write Parquet folders bucketed and sorted by a key, so that joins on that key avoid shuffling them.

Spark stores bucketing metadata only in its catalog, so a folder is temporarily registered as an external table
while it is written or opened. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import SUCCESS_MARKER_OPTIONS, SharedPath


def write_buckets(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Overwrite the folder at ``path`` with one sorted file per non-empty bucket."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(buckets, key)
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .options(**SUCCESS_MARKER_OPTIONS)
    )
    with _temporary_catalog_table(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=SharedPath(spark, path).qualified()
        )


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read a folder written by ``write_buckets``. ``key`` and ``buckets`` must match the values used to write it."""
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION {{path}}",
            path=SharedPath(spark, path).qualified(),
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"holdfast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
