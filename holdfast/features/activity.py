"""Activity features over each customer's last six statements: aggregates, and trends of the last three vs. the prior."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import ratio_or_default
from holdfast.operators.history import (
    Measure,
    depth,
    repartition_by_customer,
    aggregate_latest_measures,
)

PERIOD = 3

# Null trend ratios default to 1 (no change), and null recent spend to 0.
FILL_VALUES = {
    "spend_trend_ratio": 1.0,
    "txn_trend_ratio": 1.0,
    "avg_spend_recent_3m": 0.0,
}

# Both are summed as integer hundredths, which is exact in any order and much faster than summing decimals.
_AVERAGED_EXPRESSIONS = {
    "spend": "CAST(total_spend * 100 AS BIGINT)",
    "txn": "transaction_count * 100L",
}
_COUNT_AGGREGATES = {
    "total_support_calls_last_6m": (F.sum, "customer_support_calls"),
    "rewards_redemptions_last_6m": (F.sum, "rewards_redeemed_flag"),
    "late_payments_last_6m": (F.sum, "late_payment_flag"),
    "months_of_data_available": (F.count, "activity_month"),
}


def activity_measures(period: int = PERIOD) -> dict[str, Measure]:
    """Return the sums and counts that all activity features derive from. Spark prunes the unused ones."""
    measures = {
        name: Measure(*agg_spec, 1, 2 * period)
        for name, agg_spec in _COUNT_AGGREGATES.items()
    }
    for subject, scaled_expr in _AVERAGED_EXPRESSIONS.items():
        for period_name, ranks in {
            "recent": (1, period),
            "prior": (period + 1, 2 * period),
        }.items():
            measures[f"{subject}_sum_{period_name}"] = Measure(
                F.sum, scaled_expr, *ranks
            )
            measures[f"{subject}_count_{period_name}"] = Measure(
                F.count, scaled_expr, *ranks
            )
    return measures


def _sum_and_count(subject: str, period_name: str) -> tuple[Column, Column]:
    """Return the sum (hundredths) and non-null count of ``spend`` or ``txn`` for ``recent``, ``prior`` or ``both``."""
    if period_name != "both":
        return F.col(f"{subject}_sum_{period_name}").cast("double"), F.col(
            f"{subject}_count_{period_name}"
        )
    recent_sum = F.col(f"{subject}_sum_recent")
    prior_sum = F.col(f"{subject}_sum_prior")
    count = F.col(f"{subject}_count_recent") + F.col(f"{subject}_count_prior")
    return (
        F.coalesce(recent_sum + prior_sum, recent_sum, prior_sum).cast("double"),
        count,
    )


def _mean(subject: str, period_name: str) -> Column:
    scaled_sum, count = _sum_and_count(subject, period_name)
    return F.try_divide(scaled_sum, count * 100)


def trend_ratio(subject: str) -> Column:
    """Return the recent mean of ``spend`` or ``txn`` divided by the prior mean; 1 unless the prior mean is positive.

    Cross-multiplying leaves a single division of whole numbers, so equal means give exactly 1.
    """
    recent_sum, recent_count = _sum_and_count(subject, "recent")
    prior_sum, prior_count = _sum_and_count(subject, "prior")
    # With no recent values, the sign of the prior sum must still determine whether the result is null or 1.
    divisor = prior_sum * F.greatest(recent_count, F.lit(1))
    return ratio_or_default(recent_sum * prior_count, divisor).alias(
        f"{subject}_trend_ratio"
    )


def _trailing_columns() -> list[Column | str]:
    cents, _ = _sum_and_count("spend", "both")
    return [
        _mean("spend", "both").alias("avg_spend_last_6m"),
        (cents / 100).alias("total_spend_last_6m"),
        _mean("txn", "both").alias("avg_txn_count_last_6m"),
        *_COUNT_AGGREGATES,
    ]


def _period_mean(subject: str, period_name: str) -> Column:
    return _mean(subject, period_name).alias(f"avg_{subject}_{period_name}_3m")


def _period_means() -> list[Column]:
    return [
        _period_mean(subject, name)
        for name in ("recent", "prior")
        for subject in _AVERAGED_EXPRESSIONS
    ]


def select_features(aggregated: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Select the ``passthrough`` columns, then the ten activity features, from aggregated ``activity_measures``."""
    trends = [*map(trend_ratio, _AVERAGED_EXPRESSIONS), _period_mean("spend", "recent")]
    return aggregated.select(*passthrough, *_trailing_columns(), *trends).fillna(
        FILL_VALUES
    )


def prepare_activity(activity: DataFrame, period: int = PERIOD) -> DataFrame:
    """Repartition a stored statement table for computing features for all customers. Triggers Spark jobs."""
    return repartition_by_customer(activity, depth(activity_measures(period)))


def activity_features(activity: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute the ten activity features for each customer as of their latest statement."""
    return select_features(
        aggregate_latest_measures(activity, activity_measures(period)), "customer_id"
    )


def trailing_features(activity: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute means and sums over the recent and prior periods combined."""
    return aggregate_latest_measures(activity, activity_measures(period)).select(
        "customer_id", *_trailing_columns()
    )


def period_averages(activity: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute mean spend and transactions for the recent and prior periods; null for a period without values."""
    return aggregate_latest_measures(activity, activity_measures(period)).select(
        "customer_id", *_period_means()
    )


def trend_ratios(activity: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute the period means and their ratios, without null filling or capping."""
    aggregated = aggregate_latest_measures(activity, activity_measures(period))
    return aggregated.select(
        "customer_id", *_period_means(), *map(trend_ratio, _AVERAGED_EXPRESSIONS)
    )
