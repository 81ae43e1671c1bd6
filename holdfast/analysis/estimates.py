"""Approximate portfolio metrics computed with mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start
from holdfast.operators.joins import find_hot_keys, isin_null_safe, join_dimension
from holdfast.operators.summaries import union_with_source

PERIOD_KINDS = ("month", "quarter", "year")

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15
# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# Each input partition produces one sketch per group. Pre-merge in buckets so no single task merges them all.
_MERGE_BUCKETS = 256


def _group_by_month_and_bucket(
    activity: DataFrame, customers: DataFrame
) -> GroupedData:
    dated_activity = activity.filter(F.isnotnull("activity_month"))
    enriched = join_dimension(
        dated_activity,
        customers.select("customer_id", "card_type"),
        "customer_id",
        "left",
    )
    bucketed = enriched.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
    return bucketed.groupBy(
        "card_type", month_start("activity_month").alias("month"), "lane"
    )


def spend_quantiles(
    activity: DataFrame,
    customers: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate spend percentiles per card type and month. Results are observed values, not interpolated."""
    cents = (F.col("total_spend") * 100).cast("long")
    partial_sketches = _group_by_month_and_bucket(
        activity.filter(F.isnotnull("total_spend")), customers
    ).agg(
        F.count("*").alias("statements"),
        F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)

    def estimate_percentile(percentile: int) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint(
            merged_sketch, F.lit(percentile / 100)
        ).cast("decimal(18,0)")
        return (quantile_cents / 100).cast("decimal(18,2)").alias(f"p{percentile}")

    groups = partial_sketches.groupBy("card_type", "month")
    return groups.agg(
        F.sum("statements").alias("statements"), *map(estimate_percentile, percentiles)
    )


def active_customers(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the distinct count of customers with a transaction, per card type and month, quarter or year.

    Statements are scanned once to build monthly sketches, which are merged for longer periods.
    """
    monthly_sketches = _group_by_month_and_bucket(
        activity.filter(F.col("transaction_count") > 0), customers
    ).agg(
        F.count("*").alias("statements"),
        F.hll_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    periods = [
        F.struct(
            F.lit(grain).alias("period_kind"),
            F.trunc("month", grain).alias("period_start"),
        )
        for grain in PERIOD_KINDS
    ]
    return (
        monthly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("card_type", "period_kind", "period_start")
        .agg(
            F.sum("statements").alias("statements"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
        )
    )


def find_heavy_hitters(
    tables: Mapping[str, DataFrame], min_share: float = 0.002
) -> DataFrame:
    """Find customer IDs that account for at least ``min_share`` of a table's rows with a non-null ID.

    Sampling selects candidate IDs above half that share. Only their rows are counted, which avoids shuffling counts
    for the long tail of customers. ``min_share`` also bounds the number of candidates.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")

    def find_in_table(df: DataFrame) -> DataFrame:
        non_null_rows = df.filter(F.isnotnull("customer_id"))
        total = non_null_rows.count()
        candidate_ids = find_hot_keys(
            non_null_rows,
            "customer_id",
            total * min_share / 2,
            math.ceil(4 / min_share),
        )
        return (
            non_null_rows.filter(isin_null_safe("customer_id", candidate_ids))
            .groupBy("customer_id")
            .agg(
                F.count("*").alias("estimated_rows"),
                F.lit(total).cast("long").alias("total_rows"),
            )
            .filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )

    return union_with_source(
        {name: find_in_table(df) for name, df in tables.items()}, "table_name"
    )
