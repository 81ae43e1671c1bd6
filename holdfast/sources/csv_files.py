"""Read and write interoperable (RFC 4180) CSV that round-trips every value losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.functions.dates import EXACT_TIMESTAMPS
from holdfast.sources.files import SUCCESS_MARKER_OPTIONS

# Spark's defaults would trim surrounding whitespace, escape quotes with a backslash and normalize line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at ``path``. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.options(
        **_CSV_OPTIONS, **EXACT_TIMESTAMPS, **SUCCESS_MARKER_OPTIONS, lineSep="\n"
    ).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with headers. Columns are matched to ``schema`` by name; undeclared columns are read as strings."""
    # Spark reads any field equal to nullValue as null. A random sentinel keeps "" distinct from null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", nullValue=uuid.uuid4().hex
    )
    header = reader.csv(path).columns
    if header and header[-1].endswith("\r"):
        header = reader.option("lineSep", "\r\n").csv(path).columns
    declared_types = {field.name: field.dataType for field in schema or []}
    fields = [
        StructField(name, declared_types.get(name.lower(), StringType()))
        for name in header or declared_types
    ]
    return reader.schema(StructType(fields)).csv(
        path, enforceSchema=False, mode="FAILFAST"
    )
