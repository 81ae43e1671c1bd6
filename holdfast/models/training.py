"""Fit the classifiers on the full training set with balanced class weights."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import truncate_for_exact_sum
from holdfast.functions.draws import DEFAULT_SEED
from holdfast.models.dataset import LABEL, ModelData, balanced_weight, class_counts
from holdfast.models.encoding import Encoding
from holdfast.models.growth import grow_forest
from holdfast.models.model import ChurnModel
from holdfast.models.votes import MAX_BATCHED_DEPTH
from holdfast.session import map_concurrently
from holdfast.sources.scratch import create_scratch_folder, get_shared_folder

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient-Boosted Trees"
FOREST_TREES, FOREST_DEPTH = 200, 6
SMALL_FIT_TASKS = 8

# A forest stores one bootstrap count per row and tree, so this many rows take about 250 MB, or 30 MB in blocks.
_MAX_PARTITION_ROWS = 250_000
# Minimum rows to justify a task. Forests are expensive per row, while the other models make many cheap passes.
_FOREST_TASK_ROWS = 2_000
_LIGHT_TASK_ROWS = 12_000
# Histograms for this many (node, feature) pairs take about 64 MB. Spark's built-in learner batches wider levels.
_MAX_LEVEL_CANDIDATES = 2**17

# Declaring the label binary saves the estimators a pass to infer the number of classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Convergence tolerance for the per-row gradient. The objective is then within about 1e-6 of its minimum.
_MAX_FINAL_GRADIENT = 1e-4


class ConvergenceError(RuntimeError):
    """Raised when an optimiser stops before converging."""


class _ForestModel(RandomForestClassificationModel):
    """Forest model that creates its Python tree wrappers lazily, which saves seconds after every fit."""

    @property
    def trees(self):
        return super().trees


class _Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


class _BlockForest(_Forest):
    """Block-based estimator that fits the same model several times faster for settings ``_suits_blocks`` accepts."""

    def _fit_java(self, examples: DataFrame):
        spark = examples.sparkSession
        path = f"{create_scratch_folder(spark, 'grown')}/forest"
        if not grow_forest(examples, self, path):
            return super()._fit_java(examples)
        return spark._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel.load(
            path
        )


def fit_logistic(
    train: DataFrame,
    encoding: Encoding,
    label: str = LABEL,
    max_iter: int = 1000,
    penalty: float = 1.0,
    counts: dict[int, int] | None = None,
    tasks: int = SMALL_FIT_TASKS,
) -> ChurnModel:
    """Fit an L2-regularised logistic regression on standardised features.

    The objective is the weighted sum of log losses plus ``penalty`` times half the squared coefficients. Spark
    averages the loss instead of summing it, so the penalty is divided by the row count. Raises
    ``ConvergenceError`` if the fit does not converge. Pass the class counts as ``counts`` if already known.
    """
    counts = _require_both_classes(train, label, counts)
    encoding = encoding.standardized_on(train)
    estimator = LogisticRegression(
        maxIter=max_iter,
        regParam=penalty / sum(counts.values()),
        standardization=False,
        tol=1e-6,
        weightCol="weight",
    )
    with _prepare_training_examples(
        train, encoding.kept_sparse(), label, counts, tasks
    ) as examples:
        model = drop_training_summary(estimator.fit(examples))
        gradient = _max_abs_gradient(model, examples, penalty) / sum(counts.values())
    if not gradient <= _MAX_FINAL_GRADIENT:
        raise ConvergenceError(
            f"The logistic regression has not converged in {max_iter} steps: its slope is {gradient:.2g}"
        )
    return ChurnModel(
        encoding,
        (
            _adjust_intercept_for_centring(model, encoding)
            if encoding.is_sparse
            else model
        ),
    )


def fit_forest(
    train: DataFrame,
    encoding: Encoding,
    label: str = LABEL,
    trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    seed: int = DEFAULT_SEED,
    counts: dict[int, int] | None = None,
    tasks: int = SMALL_FIT_TASKS,
) -> ChurnModel:
    """Fit a random forest on unscaled features. Each split considers ``floor(sqrt(num_features))`` features."""
    estimator_cls = (
        _BlockForest if _suits_blocks(encoding, trees, max_depth) else _Forest
    )
    estimator = estimator_cls(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy=str(math.isqrt(len(encoding.names))),
        cacheNodeIds=True,
        seed=seed,
        weightCol="weight",
    )
    with _prepare_training_examples(
        train,
        encoding,
        label,
        _require_both_classes(train, label, counts),
        tasks,
        _FOREST_TASK_ROWS,
    ) as examples:
        return ChurnModel(encoding, drop_training_summary(estimator.fit(examples)))


def fit_boosted_trees(
    train: DataFrame,
    encoding: Encoding,
    label: str = LABEL,
    trees: int = 20,
    max_depth: int = 4,
    learning_rate: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> ChurnModel:
    """Fit gradient-boosted trees on unscaled features.

    Each level of each tree takes a pass over the data, so the defaults use few trees and a high learning rate.
    """
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        seed=seed,
        weightCol="weight",
    )
    with _prepare_training_examples(
        train,
        encoding,
        label,
        _require_both_classes(train, label, None),
        SMALL_FIT_TASKS,
    ) as examples:
        return ChurnModel(encoding, estimator.fit(examples))


def make_classifier_trainers(
    data: ModelData,
    trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    tasks: int = SMALL_FIT_TASKS,
) -> dict[str, Callable[[], ChurnModel]]:
    """Return callables that fit the logistic regression and the random forest, keyed by model name."""
    common_kwargs = {
        "train": data.train,
        "encoding": data.encoding,
        "counts": data.train_counts,
        "tasks": tasks,
    }
    forest_trainer = partial(
        fit_forest, trees=trees, max_depth=max_depth, **common_kwargs
    )
    return {LOGISTIC: partial(fit_logistic, **common_kwargs), FOREST: forest_trainer}


def fit_classifiers(data: ModelData) -> dict[str, ChurnModel]:
    """Fit both classifiers concurrently with their default settings."""
    trainers = make_classifier_trainers(data)
    return dict(
        zip(
            trainers,
            map_concurrently(
                data.rows.sparkSession, lambda fit: fit(), trainers.values()
            ),
        )
    )


@contextmanager
def laid_out(
    rows: DataFrame,
    row_count: int,
    encoding: Encoding,
    *columns: Column,
    tasks: int = SMALL_FIT_TASKS,
    task_rows: int = _LIGHT_TASK_ROWS,
) -> Iterator[DataFrame]:
    """Yield the ``features`` vector and ``columns`` of ``rows``, cached for the duration of a model fit.

    Spark's random sampling depends on partitioning and row order. Both are derived from the data alone, so the
    same rows produce the same model regardless of file layout or cluster size. Uses at most ``tasks`` partitions,
    unless more are needed to fit in memory.
    """
    # Tree learners only truncate their growing lineage if the session has a checkpoint directory.
    get_shared_folder(rows.sparkSession)
    num_partitions = max(
        min(tasks, math.ceil(row_count / task_rows)),
        math.ceil(row_count / _MAX_PARTITION_ROWS),
    )
    sorted_df = rows.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    examples = encoding.vectors(sorted_df, *columns).persist()
    try:
        yield examples
    finally:
        examples.unpersist()


def drop_training_summary(model: Model) -> Model:
    """Remove the unused training summary from the model.

    The summary references the session and would be serialised with the model for every scoring task. In Spark 4.1
    that fails once anything in the session has used an ``Observation``.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def _suits_blocks(encoding: Encoding, trees: int, max_depth: int) -> bool:
    """Return whether block-based training supports these settings.

    Blocks store dense rows and one-byte leaf indices, and each tree level is aggregated all at once.
    """
    peak_candidates = trees * 2 ** (max_depth - 1) * math.isqrt(len(encoding.names))
    return (
        not encoding.is_sparse
        and 0 < max_depth <= MAX_BATCHED_DEPTH
        and peak_candidates <= _MAX_LEVEL_CANDIDATES
    )


def _require_both_classes(
    train: DataFrame, label: str, known_counts: dict[int, int] | None
) -> dict[int, int]:
    counts = class_counts(train, label) if known_counts is None else known_counts
    if len(counts) < 2:
        raise ValueError(
            f"Training needs rows with {label} 0 and 1, but the train rows per label are {counts}"
        )
    return counts


def _prepare_training_examples(
    train: DataFrame,
    encoding: Encoding,
    label: str,
    counts: dict[int, int],
    tasks: int,
    task_rows: int = _LIGHT_TASK_ROWS,
) -> AbstractContextManager[DataFrame]:
    target = F.col(label).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    row_count = sum(counts.values())
    weight = truncate_for_exact_sum(
        balanced_weight(counts, label), total=row_count
    ).alias("weight")
    return laid_out(
        train, row_count, encoding, target, weight, tasks=tasks, task_rows=task_rows
    )


def _adjust_intercept_for_centring(
    model: LogisticRegressionModel, encoding: Encoding
) -> LogisticRegressionModel:
    """Convert a model fitted on scaled, uncentred dummy variables to accept z-scores. Only the intercept changes."""
    offsets = model.coefficients.toArray() * encoding.means / encoding.deviations
    intercept = model.intercept + float(offsets[len(encoding.numeric) :].sum())
    java_model_cls = (
        SparkSession.active()._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    )
    return LogisticRegressionModel(
        java_model_cls(model.uid, model._java_obj.coefficients(), intercept)
    )


def _max_abs_gradient(
    model: LogisticRegressionModel, examples: DataFrame, penalty: float
) -> float:
    """Return the objective's largest absolute gradient component at the fitted coefficients and intercept."""
    residual = F.col("weight") * F.abs(
        vector_to_array(F.col("probability"))[1] - F.col("label")
    )
    sums = (
        model.transform(examples)
        .groupBy("label")
        .agg(Summarizer.sum(F.col("features"), residual), F.sum(residual))
    )
    gradient = np.append(penalty * model.coefficients.toArray(), 0.0)
    for label, feature_sums, residual_sum in sums.collect():
        gradient += np.append(feature_sums.toArray(), residual_sum) * (
            -1 if label else 1
        )
    return float(np.abs(gradient).max())
