"""Map churn probabilities to risk tiers and compare them with the rule-based segments."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.analysis.segments import rule_measures, with_risk_segment
from holdfast.features.activity import activity_measures, trend_ratio
from holdfast.functions.risk import (
    HIGH_RISK,
    LOW_RISK,
    SEGMENTS,
    TIERS,
    is_strictly_decreasing,
    risk_tier,
)
from holdfast.models.dataset import LABEL
from holdfast.models.metrics import outcome_aggregates, with_metrics
from holdfast.models.model import ChurnModel
from holdfast.operators.history import Measure, aggregate_latest_measures
from holdfast.operators.summaries import build_fixed_report


def predict(model: ChurnModel, df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each labelled customer's actual label, churn probability and predicted label."""
    actual = F.col(label).alias("actual_churned")
    return model.score(df).select(
        "customer_id", actual, "churn_probability", "predicted_churned"
    )


def risk_predictions(predictions: DataFrame, *thresholds: float) -> DataFrame:
    """Assign each prediction a risk tier (its retention action), passing ``thresholds`` to ``risk_tier``."""
    tier = risk_tier(F.col("churn_probability"), *thresholds).alias("risk_tier")
    return predictions.select(
        "customer_id", "actual_churned", "churn_probability", tier
    )


def risk_tier_churn_rate(tiered_predictions: DataFrame) -> DataFrame:
    """Return the customer count and actual churn rate per tier, largest tier first."""
    customers = F.count("*")
    churned = F.count_if(F.col("actual_churned") == 1)
    rates = tiered_predictions.groupBy("risk_tier").agg(
        customers.alias("customers"),
        churned.alias("churned"),
        (churned / customers).alias("actual_churn_rate"),
    )
    return rates.orderBy(F.desc("customers"), "risk_tier")


def rule_vs_model_tiers(
    tiered_predictions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Count total and churned customers for all nine combinations of rule-based segment and model-based tier."""
    report_rows = []
    for segment, tier in product(SEGMENTS, TIERS):
        in_group = (F.col("risk_segment") == segment) & (F.col("risk_tier") == tier)
        counts = {
            "customers": F.count_if(in_group),
            "churned": F.count_if(in_group & (F.col("actual_churned") == 1)),
        }
        report_rows.append({"risk_segment": segment, "risk_tier": tier, **counts})
    segment_window = Window.partitionBy("risk_segment")
    totals = {
        f"segment_{name}": F.sum(name).over(segment_window)
        for name in ("customers", "churned")
    }
    return build_fixed_report(
        tiered_predictions.join(segments, "customer_id"), report_rows
    ).withColumns(totals)


def rule_baseline_metrics(activity: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate the four warning rules as classifiers to provide a baseline for trained models."""
    recent_spend = {
        f"spend_{rank}": Measure(F.max, "total_spend", rank, rank) for rank in (3, 2, 1)
    }
    features = with_risk_segment(
        aggregate_latest_measures(
            activity, {**rule_measures(), **activity_measures(), **recent_spend}
        )
    )
    rules = {
        "high_risk": F.col("risk_segment") == HIGH_RISK,
        "any_risk": F.col("risk_segment") != LOW_RISK,
        "falling_spend": is_strictly_decreasing(*map(F.col, recent_spend)),
        "trend_below_1": (trend_ratio("spend") < 1).eqNullSafe(True),
    }
    predictions = features.withColumns(rules).join(
        labels.filter(F.col(LABEL).isin(0, 1)), "customer_id"
    )
    report_rows = [
        {"rule_name": name, **outcome_aggregates(F.col(LABEL) == 1, F.col(name))}
        for name in rules
    ]
    return with_metrics(build_fixed_report(predictions, report_rows))
