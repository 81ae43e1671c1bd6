"""Recency, frequency and monetary value (RFM) scoring and customer segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import quotient
from holdfast.functions.dates import whole_months
from holdfast.operators.ranking import descending_sort_key
from holdfast.operators.summaries import count_with_percentages
from holdfast.operators.tiles import with_tiles
from holdfast.sources.scratch import materialize

DEFAULT_AS_OF = date(2025, 12, 1)
DIMENSIONS = ("recency", "frequency", "monetary")
SCORES = tuple(f"{dimension}_score" for dimension in DIMENSIONS)


def rfm_values(activity: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute whole months from the latest statement to ``as_of``, total transactions and total spend per customer."""
    return activity.groupBy("customer_id").agg(
        whole_months(F.max("activity_month"), F.lit(as_of)).alias("recency_months"),
        F.sum("transaction_count").alias("frequency"),
        F.sum("total_spend").alias("monetary"),
    )


def rfm_scores(
    activity: DataFrame, as_of: date = DEFAULT_AS_OF, num_tiles: int = 4
) -> DataFrame:
    """Return RFM values with equal-frequency (ntile) scores from 1 to ``num_tiles``, where higher is better.

    Ties are broken by customer ID to keep the scores deterministic.
    """
    sort_keys = (
        descending_sort_key(F.col("recency_months")),
        F.col("frequency"),
        F.col("monetary"),
    )
    values = materialize(rfm_values(activity, as_of))
    return with_tiles(values, dict(zip(SCORES, sort_keys)), "customer_id", num_tiles)


def rfm_report(activity: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Return RFM quartile scores sorted by monetary value in descending order."""
    return rfm_scores(activity, as_of).orderBy(F.desc("monetary"), "customer_id")


def rfm_scores_approx(
    activity: DataFrame, as_of: date = DEFAULT_AS_OF, num_tiles: int = 4
) -> DataFrame:
    """Score RFM values by approximate quantile. Ties share a score, so tiles may be uneven; nulls stay null."""
    values = materialize(rfm_values(activity, as_of))
    metrics = dict(
        zip(SCORES, (-F.col("recency_months"), F.col("frequency"), F.col("monetary")))
    )
    probabilities = [tile / num_tiles for tile in range(1, num_tiles)]
    quantiles = (
        F.percentile_approx(metrics[name].cast("double"), probabilities, 2000).alias(
            name
        )
        for name in SCORES
    )
    thresholds = values.agg(*quantiles).first()

    def compute_score(name: str) -> Column:
        indicators = (
            (metrics[name].cast("double") > threshold).cast("int")
            for threshold in thresholds[name] or []
        )
        return F.when(metrics[name].isNotNull(), sum(indicators, F.lit(1)))

    return values.withColumns({name: compute_score(name) for name in SCORES})


def rfm_segment_distribution(scores: DataFrame) -> DataFrame:
    """Count customers for each combination of RFM scores."""
    return count_with_percentages(scores, SCORES, "customers", "pct")


def rfm_churn_rates(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the churn rate and churned customers' spend for each RFM dimension and score."""
    is_churned = F.col("is_churned") == 1
    labelled_count = F.count_if(F.col("is_churned").isin(0, 1))
    score_cols = [
        F.col(score).alias(dimension) for score, dimension in zip(SCORES, DIMENSIONS)
    ]
    return (
        scores.join(labels, "customer_id", "left")
        .select("is_churned", F.col("monetary").alias("spend"), *score_cols)
        .unpivot(["is_churned", "spend"], list(DIMENSIONS), "dimension", "score")
        .groupBy("dimension", "score")
        .agg(
            F.count("*").alias("customers"),
            labelled_count.alias("labelled"),
            F.count_if(is_churned).alias("churned"),
            quotient(F.count_if(is_churned), labelled_count).alias("churn_rate"),
            F.coalesce(F.sum(F.when(is_churned, F.col("spend"))), F.lit(0)).alias(
                "churned_spend"
            ),
        )
    )
