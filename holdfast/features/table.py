"""The feature table: activity features, demographics, churn label and train/test assignment for each customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features.activity import activity_features, prepare_activity
from holdfast.functions.draws import DEFAULT_SEED, seeded_uniform
from holdfast.sources.scratch import materialize

FEATURE_TABLE_NAME = "churn_features"
FEATURE_SOURCES = ("monthly_activity", "customers", "churn_labels")
TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.8


def with_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    rand_col: Column | None = None,
) -> DataFrame:
    """Add ``dataset_split``, derived from the customer id so that assignments stay stable when data is added.

    Pass ``rand_col`` to split on another value from 0 to 1, such as ``rand(seed)`` (which varies with partitioning).
    """
    rand_col = (
        seeded_uniform(F.col("customer_id"), seed) if rand_col is None else rand_col
    )
    return df.withColumn(
        "dataset_split", F.when(rand_col <= train_fraction, TRAIN).otherwise(TEST)
    )


def with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_churned`` to a table with one row per customer; null for a customer without a label."""
    return df.join(labels.select("customer_id", "is_churned"), "customer_id", "left")


def customer_features(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the model inputs for each customer with activity. Unmatched customers get null demographics."""
    demographics = customers.select("customer_id", "age", "card_type", "home_state")
    return activity_features(activity).join(demographics, "customer_id", "left")


def feature_table(
    activity: DataFrame,
    customers: DataFrame,
    labels: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build one row per customer with activity. Statements are shuffled once, and both joins reuse the partitioning."""
    return with_split(
        with_label(customer_features(activity, customers), labels), train_fraction, seed
    )


def materialized_features(
    activity: DataFrame, customers: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the feature table from stored tables and materialize it for repeated reads."""
    return materialize(feature_table(prepare_activity(activity), customers, labels))


def open_accounts(features: DataFrame) -> DataFrame:
    """Filter to customers who are retained or unlabelled."""
    return features.filter(F.isnull("is_churned") | (F.col("is_churned") == 0))


def customer_splits(activity: DataFrame) -> DataFrame:
    """Return the train/test assignment of each customer with activity, without the cost of computing features."""
    return with_split(activity.select("customer_id").distinct())
