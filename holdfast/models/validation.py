"""Validate the random forest beyond a single holdout, with cross-validation over depths and out-of-time testing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import chain, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from holdfast.features.snapshots import HORIZON_MONTHS, feature_snapshots
from holdfast.models.curves import compute_ranking_metrics
from holdfast.models.dataset import LABEL
from holdfast.models.encoding import ACTIVITY_FEATURES, Encoding
from holdfast.models.metrics import model_comparison, outcome_counts
from holdfast.models.tiers import predict
from holdfast.models.training import FOREST, fit_forest
from holdfast.models.votes import (
    MAX_BATCHED_DEPTH,
    forest_probability,
    extract_forest_trees,
    truncate_tree,
)
from holdfast.operators.summaries import union_with_source
from holdfast.reporting import report
from holdfast.session import map_concurrently
from holdfast.sources.literal import literal_frame
from holdfast.sources.namespaces import Namespace
from holdfast.sources.scratch import materialize


def cross_validate_depth(
    train: DataFrame,
    encoding: Encoding,
    depths: Sequence[int] = (4, 6, 8),
    num_folds: int = 3,
    trees: int = 200,
) -> DataFrame:
    """Return the cross-validation ROC AUC for each depth and fold; ``is_best`` flags the best depth.

    Trees grow level by level from the same random draws, so each fold fits one forest for the depths up to
    ``MAX_BATCHED_DEPTH`` and truncates it to get the shallower ones.
    """
    spark = train.sparkSession
    has_string_ids = train.schema["customer_id"].dataType == StringType()
    fold_col = F.pmod(
        F.xxhash64("customer_id") if has_string_ids else F.col("customer_id"),
        F.lit(num_folds),
    )

    def score_fold(fold: int) -> list[DataFrame]:
        fit = partial(fit_forest, train.filter(fold_col != fold), encoding, trees=trees)
        validation_df, fitted_trees, fold_predictions = (
            train.filter(fold_col == fold),
            [],
            [],
        )
        encoded = validation_df.withColumn(
            "_values", F.when(encoding.is_complete(), encoding.values())
        )
        for depth in sorted(depths, reverse=True):
            if depth > MAX_BATCHED_DEPTH:
                scored = fit(max_depth=depth).score(validation_df)
            else:
                fitted_trees = fitted_trees or extract_forest_trees(
                    spark, fit(max_depth=depth).classifier
                )
                forest = [truncate_tree(tree, depth) for tree in fitted_trees]
                scored = encoded.withColumn(
                    "churn_probability", forest_probability(forest, "_values")
                )
            predictions = materialize(
                scored.select(F.col(LABEL).alias("actual_churned"), "churn_probability")
            )
            fold_predictions.append(
                predictions.withColumns(
                    {"max_depth": F.lit(depth), "fold": F.lit(fold)}
                )
            )
        return fold_predictions

    predictions_by_fold = map_concurrently(spark, score_fold, range(num_folds))
    scored = reduce(DataFrame.unionByName, chain.from_iterable(predictions_by_fold))
    results = (
        literal_frame(
            spark, product(depths, range(num_folds)), "max_depth int, fold int"
        )
        .join(
            compute_ranking_metrics(scored, ["max_depth", "fold"]),
            ["max_depth", "fold"],
            "left",
        )
        .fillna(0, ["churned", "retained"])
        .withColumn("mean_auc", F.avg("roc_auc").over(Window.partitionBy("max_depth")))
    )
    # The unpartitioned window is safe because only one row per depth and fold remains.
    best_depth = F.first("max_depth").over(
        Window.orderBy(F.desc("mean_auc"), "max_depth")
    )
    return results.select(
        "max_depth",
        "fold",
        (F.col("churned") + F.col("retained")).alias("validation_rows"),
        F.col("churned").alias("validation_churned"),
        "roc_auc",
        (F.col("max_depth") == best_depth).cast("int").alias("is_best"),
    ).orderBy("max_depth", "fold")


def validate_out_of_time(
    activity: DataFrame,
    labels: DataFrame,
    train_month: date = date(2025, 6, 1),
    test_month: date = date(2025, 9, 1),
    trees: int = 200,
    checks: Namespace | None = None,
) -> DataFrame:
    """Train a churn model on one month's snapshot, score a later one, and report ``out_of_time_metrics``."""
    months_apart = (
        (test_month.year - train_month.year) * 12 + test_month.month - train_month.month
    )
    if months_apart < HORIZON_MONTHS:
        raise ValueError(
            f"Training outcomes are not known until {HORIZON_MONTHS} months after {train_month}"
        )
    encoding = Encoding(ACTIVITY_FEATURES)
    snapshots = materialize(
        feature_snapshots(activity, labels, [train_month, test_month]).filter(
            encoding.is_complete()
        )
    )
    is_train = F.col("snapshot_month") <= train_month
    forest = fit_forest(snapshots.filter(is_train), encoding, "leaves_in_3m", trees)

    predictions = {
        FOREST: materialize(
            predict(forest, snapshots.filter(~is_train), "leaves_in_3m")
        )
    }
    ranking_metrics = compute_ranking_metrics(
        union_with_source(predictions, "model"), ["model"]
    )
    metrics = model_comparison(outcome_counts(predictions)).join(
        ranking_metrics, "model", "left"
    )
    report({"out_of_time_metrics": metrics}, checks)
    outcome = F.col("actual_churned").alias("leaves_in_3m")
    return predictions[FOREST].select("customer_id", outcome, "churn_probability")
