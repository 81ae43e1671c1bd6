"""Time-based analysis: monthly portfolio trends and customer behaviour in the months before churn."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.analysis.churn import filter_known_outcomes
from holdfast.analysis.spend import with_decline_flag
from holdfast.functions.arithmetic import percent, quotient
from holdfast.functions.dates import calendar_months, month_start
from holdfast.operators.history import statement_order_columns
from holdfast.operators.joins import find_hot_keys, isin_null_safe, join_dimension
from holdfast.operators.summaries import count_with_percentages
from holdfast.sources.scratch import materialize

# Approximate cap on statements per task, since exact customer counts hold one entry per customer and month.
_ROWS_PER_TASK = 500_000

_SIGNALS = {
    "avg_spend": "total_spend",
    "avg_transactions": "transaction_count",
    "reward_rate": "rewards_redeemed_flag",
    "avg_support_calls": "customer_support_calls",
    "late_payment_rate": "late_payment_flag",
}


def _filter_churned(labels: DataFrame) -> DataFrame:
    return filter_known_outcomes(
        labels.filter((F.col("is_churned") == 1) & F.isnotnull("churn_month"))
    )


def monthly_portfolio_trend(
    activity: DataFrame, labels: DataFrame, rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Return customer count, spend and month-over-month spend change per calendar month and churn label.

    Data is repartitioned by customer into about ``rows_per_task`` statements per task, and the label join and
    aggregation share that partitioning. Hot keys use a broadcast join and map-side aggregation to avoid skew.
    """
    dated = activity.filter(F.isnotnull("activity_month")).withColumn(
        "month", month_start("activity_month")
    )
    is_hot_key = isin_null_safe("customer_id", find_hot_keys(dated, "customer_id"))
    num_tasks = max(
        activity.sparkSession.sparkContext.defaultParallelism,
        math.ceil(activity.count() / rows_per_task),
    )
    total = F.sum("total_spend")

    def repartition_regular_keys(df: DataFrame) -> DataFrame:
        return df.filter(~is_hot_key).repartition(num_tasks, "customer_id")

    def sum_monthly_spend(statements: DataFrame, outcomes: DataFrame) -> DataFrame:
        labelled = statements.join(outcomes, "customer_id")
        return labelled.groupBy("customer_id", "is_churned", "month").agg(
            total.alias("total_spend")
        )

    regular = sum_monthly_spend(
        repartition_regular_keys(dated), repartition_regular_keys(labels)
    )
    skewed = sum_monthly_spend(
        dated.filter(is_hot_key), F.broadcast(labels.filter(is_hot_key))
    )
    monthly = (
        regular.unionByName(skewed)
        .groupBy("is_churned", "month")
        .agg(
            F.count("*").alias("customers"),
            total.cast(regular.schema["total_spend"].dataType).alias("total_spend"),
        )
    )
    month_window = Window.partitionBy("is_churned").orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    spend = F.col("total_spend")
    previous_spend = F.when(is_consecutive, F.lag("total_spend").over(month_window))
    return monthly.withColumns(
        {
            "spend_per_customer": quotient(spend, F.col("customers")),
            "mom_pct_change": percent(spend - previous_spend, previous_spend),
        }
    )


def pre_churn_signals(
    activity: DataFrame, labels: DataFrame, months: int = 6
) -> DataFrame:
    """Average each measure for churned customers by calendar months before churn (0 is the churn month)."""
    means = [
        quotient(F.sum(column), F.count(column)).alias(name)
        for name, column in _SIGNALS.items()
    ]
    return (
        join_dimension(activity, _filter_churned(labels), "customer_id")
        .withColumn("months_before_churn", calendar_months("activity_month", "left_in"))
        .filter(F.col("months_before_churn").between(0, months - 1))
        .groupBy("months_before_churn")
        .agg(
            F.count("*").alias("statements"),
            F.count_distinct("customer_id").alias("customers"),
            *means,
        )
    )


def decline_warning_lead_time(activity: DataFrame, labels: DataFrame) -> DataFrame:
    """Count churned customers by months from first decline flag to churn; null if not flagged by the churn month."""
    amounts = activity.select(
        "customer_id", *statement_order_columns(activity), "total_spend"
    )
    churned_activity = materialize(
        join_dimension(amounts, _filter_churned(labels), "customer_id", "left_semi")
    )
    first_warnings = (
        with_decline_flag(churned_activity)
        .filter(F.col("declining_3_months_flag") == 1)
        .groupBy("customer_id")
        .agg(F.min("activity_month").alias("warned_on"))
    )
    lead_months = calendar_months("warned_on", "left_in")
    churned = _filter_churned(labels).join(first_warnings, "customer_id", "left")
    lead_times = churned.select(
        F.when(lead_months >= 0, lead_months).alias("lead_months")
    )
    return count_with_percentages(lead_times, ["lead_months"], "customers", "pct")
