"""Pre-training feature diagnostics: correlation, univariate ranking power and drift."""

from __future__ import annotations

from datetime import date
from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features.snapshots import feature_snapshots
from holdfast.functions.arithmetic import quotient
from holdfast.models.curves import compute_ranking_metrics
from holdfast.models.dataset import LABEL
from holdfast.models.encoding import (
    ACTIVITY_FEATURES,
    NUMERIC_FEATURES,
    Encoding,
    numeric_feature_column,
)
from holdfast.operators.ranking import cumulative_counts


def feature_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric features and label; null if either column is constant."""
    columns = [*NUMERIC_FEATURES, LABEL]

    def build_correlation_struct(a: str, b: str) -> Column:
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        pearson = f"IF({both_vary}, try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})), NULL)"
        return F.expr(
            f"('{a}' AS feature_a, '{b}' AS feature_b, count(*) AS customers, {pearson} AS correlation)"
        )

    numeric_df = df.select(
        *(numeric_feature_column(name).alias(name) for name in columns)
    )
    return numeric_df.agg(
        F.array(*starmap(build_correlation_struct, combinations(columns, 2))).alias(
            "lines"
        )
    ).select(F.inline("lines"))


def _unpivot_rounded_features(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Unpivot the features, rounding to nine decimal places so that floating-point error does not break ties."""
    return encoding.unpivot(df).withColumn("value", F.round("value", 9))


def feature_ranking_power(df: DataFrame) -> DataFrame:
    """Compute the ROC AUC and Kolmogorov-Smirnov statistic of each numeric feature, per dataset split."""
    return compute_ranking_metrics(
        _unpivot_rounded_features(df, Encoding()),
        ["dataset_split", "feature"],
        "value",
        LABEL,
    )


def feature_drift(
    activity: DataFrame,
    labels: DataFrame,
    earlier_month: date = date(2025, 6, 1),
    later_month: date = date(2025, 9, 1),
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) of each activity feature between two snapshots.

    PSI can flag a stale model before any outcomes are known: below 0.1 is commonly considered stable and
    above 0.25 a reason to retrain. Bins are exact quantiles of the earlier month, with tied values kept in the
    same bin. A bin that is empty in one month is smoothed to a count of 0.5.
    """
    snapshots = feature_snapshots(activity, labels, [earlier_month, later_month])
    values_df = _unpivot_rounded_features(
        snapshots, Encoding(ACTIVITY_FEATURES)
    ).filter(F.isnotnull("value"))
    is_earlier = F.col("snapshot_month") == earlier_month.replace(day=1)
    counts_df = cumulative_counts(
        values_df, ["feature"], "value", {"earlier": is_earlier, "later": ~is_earlier}
    )

    bin_index = F.expr(
        f"least((earlier_so_far - earlier) * {num_bins} div greatest(earlier_total, 1), {num_bins - 1})"
    )
    total_cols = [
        F.col(f"{period}_total").alias(f"{period}_customers")
        for period in ("earlier", "later")
    ]
    expected, actual = (
        quotient(F.greatest(F.sum(period), F.lit(0.5)), F.col(f"{period}_total"))
        for period in ("earlier", "later")
    )
    bin_psi_df = counts_df.groupBy("feature", *total_cols, bin_index).agg(
        ((actual - expected) * F.ln(actual / expected)).alias("psi")
    )
    return bin_psi_df.groupBy("feature", "earlier_customers", "later_customers").agg(
        F.sum("psi").alias("psi")
    )
