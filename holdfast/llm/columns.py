"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of ``df`` whose lowercased names are not in ``excluded``."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column.

    The struct is expanded with a generator so that a downstream filter on its fields does not evaluate it twice.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, *field_names), F.inline(F.array(struct_col)))


def fold_number(num_folds: int) -> Column:
    """Hash ``doc_id`` to a deterministic fold from 0 to ``num_folds - 1``. A null id is hashed as an empty string."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds
