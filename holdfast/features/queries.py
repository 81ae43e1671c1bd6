"""Feature queries and sanity checks over a folder of Parquet tables, using default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.features import activity, checks, snapshots, table
from holdfast.sources.namespaces import load_table, load_tables
from holdfast.sources.scratch import create_scratch_folder


def trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and sums over each customer's last six statements."""
    return activity.trailing_features(load_table(spark, data_dir, "monthly_activity"))


def period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean spend and transactions over the last three statements and the prior three."""
    return activity.period_averages(load_table(spark, data_dir, "monthly_activity"))


def trend_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend ratios of the last three statements to the prior three, without null filling or capping."""
    return activity.trend_ratios(load_table(spark, data_dir, "monthly_activity"))


def filled_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend features with nulls replaced by neutral defaults."""
    trends = trend_ratios(spark, data_dir).select("customer_id", *activity.FILL_VALUES)
    return trends.fillna(activity.FILL_VALUES)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table without storing it."""
    return table.feature_table(*load_tables(spark, data_dir, *table.FEATURE_SOURCES))


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the feature table, ordered by customer id."""
    return feature_table(spark, data_dir).orderBy("customer_id").limit(10)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's train/test assignment and label."""
    statements, labels = load_tables(
        spark, data_dir, "monthly_activity", "churn_labels"
    )
    return table.with_label(table.customer_splits(statements), labels)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per dataset split."""
    return checks.split_sizes(
        table.customer_splits(load_table(spark, data_dir, "monthly_activity"))
    )


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per dataset split and label."""
    return checks.split_label_counts(train_test_split(spark, data_dir))


def split_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, label counts and churn rate of each dataset split."""
    return checks.split_churn_rate(train_test_split(spark, data_dir))


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the main churn indicators for churned and retained customers."""
    return checks.feature_profile_by_label(feature_table(spark, data_dir))


def feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end features with three-month churn labels, partitioned by month, and read them back."""
    tables = load_tables(spark, data_dir, "monthly_activity", "churn_labels")
    return snapshots.store_snapshots(*tables, create_scratch_folder(spark, "snapshots"))
