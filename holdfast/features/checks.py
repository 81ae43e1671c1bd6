"""Sanity checks on the feature table: train/test balance and separation of churned from retained customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import percent, rounded_quotient

_PROFILED_RATIOS = ("spend_trend_ratio", "txn_trend_ratio")
_PROFILED_COUNTS = {
    "avg_support_calls": "total_support_calls_last_6m",
    "avg_rewards_redemptions": "rewards_redemptions_last_6m",
    "avg_late_payments": "late_payments_last_6m",
}


def split_sizes(features: DataFrame) -> DataFrame:
    """Count customers per dataset split."""
    return features.groupBy("dataset_split").count()


def split_label_counts(features: DataFrame) -> DataFrame:
    """Count customers per dataset split and label."""
    return features.groupBy("dataset_split", "is_churned").count()


def label_counts(condition: Column) -> list[Column]:
    """Build count and churn rate aggregates for rows matching ``condition``. The rate excludes unlabelled rows."""
    churned, retained = (
        F.count_if(condition & (F.col("is_churned") == label)) for label in (1, 0)
    )
    return [
        F.count_if(condition).alias("customers"),
        churned.alias("churned"),
        retained.alias("retained"),
        (F.count_if(condition) - churned - retained).alias("unlabelled"),
        percent(churned, churned + retained).alias("churn_rate_pct"),
    ]


def split_churn_rate(features: DataFrame) -> DataFrame:
    """Return the size, label counts and churn rate of each dataset split."""
    return features.groupBy("dataset_split").agg(*label_counts(F.lit(True)))


def feature_profile_by_label(features: DataFrame) -> DataFrame:
    """Average the main churn indicators per label."""
    ratios = [
        F.round(F.avg(column), 3).alias(f"avg_{column}") for column in _PROFILED_RATIOS
    ]
    counts = [
        rounded_quotient(F.sum(column), F.count(column), 2).alias(name)
        for name, column in _PROFILED_COUNTS.items()
    ]
    return features.groupBy("is_churned").agg(*ratios, *counts)
