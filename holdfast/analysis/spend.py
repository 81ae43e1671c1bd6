"""Spend trends across statements and customer rankings by spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import percent, rounded_quotient
from holdfast.functions.dates import calendar_months, month_start
from holdfast.functions.risk import is_strictly_decreasing
from holdfast.operators.history import get_latest_statements, statement_order_columns
from holdfast.operators.ranking import rows_with_nth_largest
from holdfast.operators.sequences import falling_runs, with_previous
from holdfast.operators.slices import Sliced, slice_by_order


def slice_statements(activity: DataFrame) -> Sliced:
    """Range-partition statements with a two-row overlap for lags, so reports can share one count and sample."""
    return slice_by_order(
        activity, ["customer_id", *statement_order_columns(activity)], overlap=2
    )


def with_lagged_spend(activity: DataFrame | Sliced, *lag_cols: str) -> DataFrame:
    """Add spend lagged by 1, 2, ... statements as ``lag_cols``, ordered by customer and month."""
    order_cols = statement_order_columns(
        activity.rows if isinstance(activity, Sliced) else activity
    )
    return with_previous(activity, "customer_id", order_cols, "total_spend", lag_cols)


def mom_spend_change(activity: DataFrame | Sliced) -> DataFrame:
    """Compute the change in spend from each customer's previous statement, ordered by customer and month."""
    prev_spend = F.col("prev_month_spend")
    change = F.col("total_spend") - prev_spend
    return with_lagged_spend(activity, "prev_month_spend").select(
        "customer_id",
        "activity_month",
        "total_spend",
        prev_spend,
        change.alias("mom_change"),
        percent(change, prev_spend).alias("mom_pct_change"),
    )


def with_decline_flag(activity: DataFrame | Sliced) -> DataFrame:
    """Add two lagged spend columns and a flag that is 1 if spend strictly decreases across the three statements."""
    is_declining = is_strictly_decreasing(
        F.col("spend_2_months_ago"), F.col("spend_1_month_ago"), F.col("total_spend")
    )
    return (
        with_lagged_spend(activity, "spend_1_month_ago", "spend_2_months_ago")
        .withColumn("declining_3_months_flag", is_declining.cast("int"))
        .withColumnRenamed("total_spend", "spend_this_month")
    )


def declining_spend(activity: DataFrame | Sliced) -> DataFrame:
    """Return the decline flag for statements with sufficient history, ordered by customer and month."""
    eligible_statements = with_decline_flag(activity).filter(
        F.isnotnull("spend_2_months_ago")
    )
    return eligible_statements.select(
        "customer_id",
        "activity_month",
        "spend_2_months_ago",
        "spend_1_month_ago",
        "spend_this_month",
        "declining_3_months_flag",
    )


def spend_decline_streaks(activity: DataFrame, min_statements: int = 3) -> DataFrame:
    """Find the start and end of each streak of strictly decreasing spend. An equal or null amount ends a streak."""
    streaks = falling_runs(
        activity,
        "customer_id",
        statement_order_columns(activity),
        "total_spend",
        min_statements,
    )
    return streaks.select(
        "customer_id",
        F.col("first.statement_id").alias("first_statement_id"),
        F.col("first.activity_month").alias("start_month"),
        F.col("last.activity_month").alias("end_month"),
        F.col("length").alias("streak_rows"),
        F.col("first.total_spend").alias("start_spend"),
        F.col("last.total_spend").alias("end_spend"),
    )


def spend_trajectory(activity: DataFrame, labels: DataFrame, n: int = 6) -> DataFrame:
    """Compute average spend by churn status at each of the latest ``n`` statements. Rank 1 is the most recent."""
    return (
        get_latest_statements(activity, n)
        .join(labels, "customer_id")
        .groupBy("is_churned", F.col("month_rank").alias("months_before_end"))
        .agg(
            rounded_quotient(F.sum("total_spend"), F.count("total_spend"), 2).alias(
                "avg_spend"
            )
        )
        .orderBy("is_churned", "months_before_end")
    )


def lifetime_spend(activity: DataFrame) -> DataFrame:
    """Compute each customer's exact total spend."""
    return activity.groupBy("customer_id").agg(
        F.sum("total_spend").alias("lifetime_spend")
    )


def nth_top_spender(
    customers: DataFrame,
    activity: DataFrame,
    n: int = 3,
    segment_col: str = "card_type",
) -> DataFrame:
    """Return all customers with the ``n``-th highest distinct lifetime spend in their segment."""
    totals = customers.select("customer_id", segment_col).join(
        lifetime_spend(activity), "customer_id"
    )
    return rows_with_nth_largest(totals, [segment_col], "lifetime_spend", n).orderBy(
        segment_col, "customer_id"
    )


def activity_gaps(activity: DataFrame) -> DataFrame:
    """Find ranges of missing calendar months within each customer's history. The trend reports skip these gaps."""
    # The collected set is bounded by the number of calendar months, regardless of the customer's statement count.
    months = activity.groupBy("customer_id").agg(
        F.collect_set(month_start("activity_month")).alias("months")
    )
    prev_month = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    return (
        months.select("customer_id", F.explode("months").alias("month"))
        .withColumn("previous", prev_month)
        .select(
            "customer_id",
            F.add_months("previous", 1).alias("gap_start"),
            F.add_months("month", -1).alias("gap_end"),
            (calendar_months("previous", "month") - 1).alias("months_missing"),
        )
        .filter(F.col("months_missing") > 0)
    )
