"""Order each customer's statements chronologically and aggregate the most recent ones.

"Months" here count statements: calendar gaps are skipped, and two statements in one month count as two.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start
from holdfast.operators.joins import (
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    find_hot_keys,
    isin_null_safe,
    hot_key_sample_fraction,
)
from holdfast.operators.ranking import first_n_per_key
from holdfast.sources.scratch import materialize

TASK_STATEMENTS = 500_000


class Measure(NamedTuple):
    """An aggregate of a column or SQL expression over statements ranked ``first`` to ``last`` (1 is the latest)."""

    aggregate: Callable[[Column], Column]
    column: str
    first: int
    last: int


def depth(measures: Mapping[str, Measure]) -> int:
    """Return the lookback the measures require, in statements per customer."""
    return max(measure.last for measure in measures.values())


def statement_order_columns(activity: DataFrame) -> list[str]:
    """Return the columns that sort statements oldest first. Statements with a null date sort as the oldest."""
    return [
        column
        for column in ("activity_month", "statement_id")
        if column in activity.columns
    ]


def _descending_statement_order(activity: DataFrame) -> list[Column]:
    return [F.desc(column) for column in statement_order_columns(activity)]


def get_latest_statements(activity: DataFrame, n: int = 6) -> DataFrame:
    """Return each customer's latest ``n`` statements, ranked latest first in ``month_rank``."""
    return first_n_per_key(
        activity,
        ["customer_id"],
        _descending_statement_order(activity),
        n,
        "month_rank",
    )


def repartition_by_customer(
    activity: DataFrame, n: int, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Repartition a large table for efficient ranking, keeping at least each customer's latest ``n`` statements.

    Ranking alone sorts every statement twice in order to prune hot keys before the shuffle. This prunes them with
    a filter instead, falling back to a pre-shuffle sort in a second scan only for keys the filter cannot handle.
    The final sort by ID is a radix sort, which gives the ranking nearly sorted input. This costs a count and a
    sample, so ``activity`` should be stored in a columnar format. Small tables are returned unchanged.
    """
    num_partitions = math.ceil(activity.count() / TASK_STATEMENTS)
    if num_partitions <= 2:
        return activity
    fraction = hot_key_sample_fraction(hot_key_rows)
    sample = materialize(
        activity.select("customer_id", *statement_order_columns(activity)).sample(
            fraction, seed=0
        )
    )
    hot_keys = find_hot_keys(sample, "customer_id", hot_key_rows * fraction)
    if len(hot_keys) == MAX_HOT_KEYS:
        # The hot key list may be truncated, so fall back to plain ranking, which prunes every key.
        return activity
    if hot_keys:
        activity, pruned_keys = _prune_older_statements(
            activity, sample.filter(isin_null_safe("customer_id", hot_keys)), n
        )
        hot_keys = [key for key in hot_keys if key not in pruned_keys]
    if hot_keys:
        is_hot_key = isin_null_safe("customer_id", hot_keys)
        latest_df = first_n_per_key(
            activity.filter(is_hot_key),
            ["customer_id"],
            _descending_statement_order(activity),
            n,
        )
        activity = activity.filter(~is_hot_key).unionByName(latest_df)
    num_partitions = max(
        num_partitions, activity.sparkSession.sparkContext.defaultParallelism
    )
    return activity.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )


def _prune_older_statements(
    activity: DataFrame, sample: DataFrame, n: int
) -> tuple[DataFrame, set]:
    """Drop statements with ``n`` newer ones in ``sample``; return the remaining rows and the pruned customer IDs.

    Each customer's latest ``n`` statements are kept regardless of the sample. Customers whose sample has a tie at
    the cutoff are not pruned, since any number of statements may share that sort key.
    """
    sort_key = F.struct(*statement_order_columns(activity))
    nth_key, next_key = (
        F.max(F.when(F.col("month_rank") == rank, sort_key)) for rank in (n, n + 1)
    )
    cutoffs = (
        get_latest_statements(sample, n + 1)
        .groupBy("customer_id")
        .agg(F.when(nth_key > next_key, nth_key).alias("_cut"))
    )
    cutoff_table = cutoffs.dropna().toArrow()
    joined_df = activity.join(
        F.broadcast(activity.sparkSession.createDataFrame(cutoff_table)),
        "customer_id",
        "left",
    )
    pruned_df = joined_df.filter(F.isnull("_cut") | (sort_key >= F.col("_cut")))
    return pruned_df.select(*activity.columns), set(
        cutoff_table["customer_id"].to_pylist()
    )


def aggregate_latest_measures(
    activity: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per customer with the measures as of their latest statement, using a single shuffle."""
    rank = F.col("month_rank")
    measure_cols = [
        aggregate(F.when(rank.between(first, last), F.expr(column))).alias(name)
        for name, (aggregate, column, first, last) in measures.items()
    ]
    return (
        get_latest_statements(activity, depth(measures))
        .groupBy("customer_id")
        .agg(*measure_cols)
    )


def aggregate_month_end_measures(
    activity: DataFrame,
    measures: Mapping[str, Measure],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute the measures as of the end of each ``month`` in which a customer has a dated statement.

    Values are valid until ``next_month``, the customer's next month with a statement. A single sliding window
    computes all months. Hot keys are first pruned to the statements within the lookback of each month end.
    """
    dated_df = activity.filter(F.isnotnull("activity_month")).withColumn(
        "month", month_start("activity_month")
    )
    hot_keys = find_hot_keys(dated_df, "customer_id", hot_key_rows)
    if hot_keys:
        is_hot_key = isin_null_safe("customer_id", hot_keys)
        latest_per_month = first_n_per_key(
            dated_df.filter(is_hot_key),
            ["customer_id", "month"],
            _descending_statement_order(activity),
            depth(measures),
        )
        dated_df = dated_df.filter(~is_hot_key).unionByName(latest_per_month)

    window = Window.partitionBy("customer_id").orderBy(
        *statement_order_columns(activity)
    )
    measure_cols = [
        aggregate(F.expr(column))
        .over(window.rowsBetween(1 - last, 1 - first))
        .alias(name)
        for name, (aggregate, column, first, last) in measures.items()
    ]
    rolling_df = dated_df.select(
        "customer_id",
        "month",
        F.lead("month").over(window).alias("next_month"),
        *measure_cols,
    )
    return rolling_df.filter(~F.col("month").eqNullSafe(F.col("next_month")))
