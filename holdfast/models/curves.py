"""Evaluate predicted scores rather than labels: ranking metrics, threshold sweeps and cumulative gains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import quotient, ratio_or_default
from holdfast.operators.ranking import cumulative_counts
from holdfast.operators.summaries import union_with_source
from holdfast.operators.tiles import with_tiles
from holdfast.sources.literal import literal_frame
from holdfast.sources.scratch import materialize


def compute_ranking_metrics(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str = "churn_probability",
    label_col: str = "actual_churned",
) -> DataFrame:
    """Compute ``churned`` and ``retained`` counts and the exact ``roc_auc`` and ``ks``, grouped by ``keys``.

    Cumulative counts over the distinct scores avoid a pairwise join: each churner outranks the retained customers
    with lower scores and ties with those at the same score. Both metrics are null if a group lacks either class.
    """
    counts = cumulative_counts(
        df,
        keys,
        score_col,
        {"leavers": F.col(label_col) == 1, "stayers": F.col(label_col) == 0},
    )
    churned = F.col("leavers_total")
    retained = F.col("stayers_total")
    concordant = F.col("leavers") * (F.col("stayers_so_far") - F.col("stayers") / 2)
    cdf_diff = quotient(F.col("leavers_so_far"), churned) - quotient(
        F.col("stayers_so_far"), retained
    )
    return counts.groupBy(
        *keys, churned.alias("churned"), retained.alias("retained")
    ).agg(
        quotient(F.sum(concordant), churned.cast("double") * retained).alias("roc_auc"),
        F.max(F.abs(cdf_diff)).alias("ks"),
    )


def threshold_sweep(
    predictions: Mapping[str, DataFrame], step_pct: int = 5
) -> DataFrame:
    """Compute each model's precision and recall at thresholds from 0% to 100%, in steps of ``step_pct``."""
    combined = union_with_source(predictions, "model")
    thresholds = list(range(0, 101, step_pct))
    grid = [(model, pct) for model in predictions for pct in thresholds]
    probability = F.col("churn_probability")
    churned = F.count_if(F.col("actual_churned") == 1)
    max_threshold_met = F.coalesce(
        *(F.when(probability >= pct / 100, pct) for pct in reversed(thresholds))
    )
    model_window = Window.partitionBy("model")
    cumulative_window = model_window.orderBy(F.desc("threshold_pct"))
    threshold_counts = (
        combined.withColumn("threshold_pct", max_threshold_met)
        # Placeholder rows keep thresholds with no customers in the report without affecting the counts.
        .unionByName(
            literal_frame(
                combined.sparkSession, grid, "model string, threshold_pct int"
            ),
            True,
        )
        .groupBy("model", "threshold_pct")
        .agg(
            F.sum(F.count(probability)).over(cumulative_window).alias("flagged"),
            F.sum(churned).over(cumulative_window).alias("true_positives"),
            F.sum(churned).over(model_window).alias("churners"),
        )
        .filter(F.isnotnull("threshold_pct"))
    )
    return threshold_counts.withColumns(
        {
            "precision": ratio_or_default(
                F.col("true_positives"), F.col("flagged"), 0.0
            ),
            "recall": ratio_or_default(F.col("true_positives"), F.col("churners"), 0.0),
        }
    )


def gains_by_decile(predictions: DataFrame) -> DataFrame:
    """Compute cumulative gains and lift per decile of churn probability, where decile 1 is the highest risk."""
    probability = F.col("churn_probability")
    ranked = with_tiles(
        materialize(predictions), {"decile": -probability}, "customer_id", 10
    )
    # Clamp the mean to its decile's range so floating-point error cannot push it above an earlier decile's mean.
    clamped_mean = F.least(
        F.greatest(F.avg(probability), F.min(probability)), F.max(probability)
    )
    deciles = ranked.groupBy("decile").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("actual_churned") == 1).alias("churned"),
        clamped_mean.alias("mean_probability"),
    )
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_churned = F.sum("churned").over(full_window)
    total_customers = F.sum("customers").over(full_window)
    return deciles.withColumns(
        {
            "captured_share": quotient(
                F.sum("churned").over(cumulative_window), total_churned
            ),
            "lift": quotient(
                F.col("churned") / F.col("customers"), total_churned / total_customers
            ),
        }
    )
