"""Point-in-time feature snapshots at each month end, labelled with subsequent churn.

The feature table uses each customer's final statements, so a model trained on it detects churn after the
fact. Snapshots use no data dated after their month, which avoids leakage when predicting future churn.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.analysis.churn import filter_known_outcomes
from holdfast.features.activity import activity_measures, select_features
from holdfast.functions.dates import calendar_months
from holdfast.operators.history import aggregate_month_end_measures
from holdfast.sources.files import SharedPath

# Later months of the year are excluded because their three-month label horizon is not fully observed.
DEFAULT_MONTHS = tuple(date(2025, month, 1) for month in range(1, 10))
HORIZON_MONTHS = 3


def feature_snapshots(
    activity: DataFrame, labels: DataFrame, months: Sequence[date] = DEFAULT_MONTHS
) -> DataFrame:
    """Build one row per snapshot month and customer who had a statement by then and had not yet churned."""
    month_starts = sorted({month.replace(day=1) for month in months})
    activity_to_date = activity.filter(
        F.col("activity_month") <= F.last_day(F.lit(month_starts[-1]))
    )
    # Month-end values are forward-filled until the customer's next statement or churn month.
    valid_to = F.coalesce(F.least("next_month", "left_in"), F.lit(date.max))
    aggregated = (
        aggregate_month_end_measures(activity_to_date, activity_measures())
        .join(filter_known_outcomes(labels), "customer_id")
        .withColumn("snapshot_month", F.explode(F.lit(month_starts)))
        .filter(
            (F.col("month") <= F.col("snapshot_month"))
            & (F.col("snapshot_month") < valid_to)
        )
    )
    churns_within_horizon = (
        calendar_months("snapshot_month", "left_in") <= HORIZON_MONTHS
    )
    return (
        select_features(aggregated, "snapshot_month", "customer_id", "left_in")
        .withColumn("leaves_in_3m", churns_within_horizon.eqNullSafe(True).cast("int"))
        .drop("left_in")
    )


def store_snapshots(
    activity: DataFrame,
    labels: DataFrame,
    path: str,
    months: Sequence[date] = DEFAULT_MONTHS,
) -> DataFrame:
    """Write or overwrite only the partitions for ``months`` in the table at ``path``, and return the full table."""
    spark = activity.sparkSession
    snapshots = feature_snapshots(activity, labels, months)

    def read_snapshots() -> DataFrame:
        return spark.read.schema(snapshots.schema).parquet(path)

    def get_first_file_per_month() -> set:
        target_rows = read_snapshots().filter(
            F.col("snapshot_month").isin([month.replace(day=1) for month in months])
        )
        return set(
            target_rows.groupBy("snapshot_month")
            .agg(F.min("_metadata.file_name"))
            .collect()
        )

    previous_files = (
        get_first_file_per_month() if SharedPath(spark, path).exists() else set()
    )
    writer = snapshots.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "snapshot_month"
    )
    writer.parquet(path, mode="overwrite")

    # Dynamic partition overwrite skips months that now have no rows, so clear their stale files explicitly.
    for month, _ in previous_files and previous_files & get_first_file_per_month():
        snapshots.drop("snapshot_month").limit(0).write.parquet(
            f"{path}/snapshot_month={month}", mode="overwrite"
        )
    return read_snapshots().select(*snapshots.columns)
