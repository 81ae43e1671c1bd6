"""Build DataFrames and array literals from driver-side values, such as the parameters of a fitted model."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``. Using Arrow avoids Python workers and gives Spark accurate size statistics."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def literal_array(values: Sequence, element_type: str) -> Column:
    """Create an array literal of any length, avoiding the JVM call per element that ``lit`` would make."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
