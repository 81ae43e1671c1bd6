"""Aggregation helpers shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import percent
from holdfast.operators.joins import join_null_safe

# Number of salt buckets that each group's rows are spread across before being joined to the group total.
SALT_BUCKETS = 4096


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the DataFrames by name, prepending a ``source_col`` column that identifies each row's source."""
    labelled_dfs = (
        df.select(F.lit(label).alias(source_col), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def count_with_percentages(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    percent_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Count rows by ``within`` and ``keys``, with each count's percentage of its ``within`` group or the table.

    Free-text keys can produce as many groups as rows. To avoid skew, the groups are salted, the window sums only
    the per-salt subtotals, and the total is joined back on the salted key.
    """
    counts = df.groupBy(*within, *keys).agg(F.count("*").alias(count_col))
    if within:
        counts = counts.withColumn(
            "_lane", F.pmod(F.xxhash64(*keys), F.lit(SALT_BUCKETS))
        )
        total = (
            F.sum(F.sum(count_col)).over(Window.partitionBy(*within)).alias("_total")
        )
        counts = join_null_safe(
            counts, counts.groupBy(*within, "_lane").agg(total), [*within, "_lane"]
        )
    else:
        counts = counts.withColumn("_total", counts.agg(F.sum(count_col)).scalar())
    return counts.select(
        *within,
        *keys,
        count_col,
        percent(F.col(count_col), F.col("_total")).alias(percent_col),
    )


def to_struct_array(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array with one struct per row, for ``inline``. Each row maps column names to literals or columns."""
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def build_fixed_report(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Aggregate ``df`` in a single pass, returning one row of literals and aggregates per entry in ``row_specs``.

    Unlike ``groupBy``, this also returns rows for groups with no matching input.
    """
    return df.agg(to_struct_array(row_specs).alias("lines")).select(F.inline("lines"))
