"""Calibrate model scores into churn probabilities and estimate the spend at risk.

The models use balanced class weights, which imply a 50% churn rate, so their probabilities rank well but
overestimate churn. Multiplying the predicted odds by the training set's churn odds corrects this (King and Zeng,
"Logistic regression in rare events data", 2001).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import risk_tier
from holdfast.models.dataset import class_counts


def churn_odds(train: DataFrame) -> float:
    """Return the ratio of churned to retained customers in the training set."""
    counts = class_counts(train)
    return counts[1] / counts[0]


def calibrated_probability(probability: Column, odds: float) -> Column:
    """Apply prior correction to a class-weighted probability, given the portfolio's churn ``odds``."""
    return probability * odds / (probability * odds + (1 - probability))


def calibration_table(
    predictions: DataFrame, odds: float, n_bins: int = 10
) -> DataFrame:
    """Compare mean raw and calibrated probabilities with the actual churn rate, per model and calibrated bin."""
    raw = F.col("churn_probability")
    actual = F.col("actual_churned")
    calibrated = calibrated_probability(raw, odds)
    bin_col = (
        F.least(F.floor(calibrated * n_bins) + 1, F.lit(n_bins))
        .cast("int")
        .alias("band")
    )
    return predictions.groupBy("model", bin_col).agg(
        F.count("*").alias("customers"),
        F.avg(raw).alias("mean_probability"),
        F.avg(calibrated).alias("mean_corrected_probability"),
        F.avg(actual).alias("actual_churn_rate"),
    )


def spend_at_risk(scored: DataFrame, odds: float) -> DataFrame:
    """Estimate the expected number of churners and lost yearly spend per card type and risk tier.

    Yearly spend is 12 times the average monthly spend. Customers who could not be scored have a null risk tier.
    """
    probability = calibrated_probability(F.col("churn_probability"), odds)
    yearly_spend = F.col("avg_spend_last_6m") * 12
    return scored.groupBy(
        "card_type", risk_tier(F.col("churn_probability")).alias("risk_tier")
    ).agg(
        F.count("*").alias("customers"),
        F.sum(probability).alias("expected_leavers"),
        F.sum(yearly_spend).alias("yearly_spend"),
        F.sum(probability * yearly_spend).alias("expected_lost_spend"),
    )
