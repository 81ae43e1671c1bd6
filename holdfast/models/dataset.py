"""Prepare training and test data from the feature table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features.checks import label_counts
from holdfast.features.table import TEST, TRAIN
from holdfast.models.encoding import CATEGORICAL_FEATURES, Encoding
from holdfast.reporting import log
from holdfast.sources.literal import literal_frame

LABEL = "is_churned"

# Each level becomes a dummy variable. Higher cardinality suggests that the column holds free text or IDs.
HIGH_CARDINALITY_THRESHOLD = 1_000


@dataclass(frozen=True)
class ModelData:
    """Rows with a valid label and all numeric features, plus statistics from one pass over the feature table.

    ``encoding`` and ``train_counts`` (row counts per label) come from the training split. For each split, ``splits``
    holds the count and churn rate of the usable rows, and ``set_aside`` holds the number of excluded rows.
    """

    rows: DataFrame
    encoding: Encoding
    train_counts: dict[int, int]
    splits: DataFrame
    set_aside: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("dataset_split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("dataset_split") == TEST)


def _is_usable() -> Column:
    return F.isnotnull(LABEL) & F.col(LABEL).isin(0, 1) & Encoding().is_complete()


def model_rows(features: DataFrame) -> DataFrame:
    """Return the rows that have a label of 0 or 1 and no missing numeric features."""
    return features.filter(_is_usable())


def prepare_model_data(
    features: DataFrame, categorical_cols: Sequence[str] = CATEGORICAL_FEATURES
) -> ModelData:
    """Exclude incomplete rows rather than imputing values, and learn the levels of ``categorical_cols``.

    Fitting and scoring read ``features`` many times, so it should be a materialized table.
    """
    is_usable = F.col("usable")
    levels = _collect_train_levels(categorical_cols, is_usable).alias("levels")
    by_split = features.withColumn("usable", _is_usable()).groupBy("dataset_split")
    summary = by_split.agg(
        *label_counts(is_usable), F.count_if(~is_usable).alias("set_aside"), levels
    )
    summary_rows = summary.collect()
    log.info(
        "Set aside %d rows that lack a label or a numeric feature",
        sum(row.set_aside for row in summary_rows),
    )

    train = next((row for row in summary_rows if row.dataset_split == TRAIN), None)
    counts = literal_frame(
        features.sparkSession, summary_rows, summary.drop("levels").schema
    )
    return ModelData(
        model_rows(features),
        Encoding(
            levels=_drop_baseline_levels(
                categorical_cols, train.levels if train else []
            )
        ),
        {
            label: count
            for label, count in enumerate(
                (train.retained, train.churned) if train else ()
            )
            if count
        },
        counts.drop("set_aside"),
        counts.select("dataset_split", F.col("set_aside").alias("customers")),
    )


def get_dummy_levels(
    df: DataFrame, categorical_cols: Sequence[str] = CATEGORICAL_FEATURES
) -> dict[str, list[str]]:
    """Return each column's levels in the training split in code point order, dropping the first as the baseline."""
    return _drop_baseline_levels(
        categorical_cols,
        df.agg(_collect_train_levels(categorical_cols, F.lit(True))).first()[0],
    )


def _collect_train_levels(categorical_cols: Sequence[str], condition: Column) -> Column:
    in_train = condition & (F.col("dataset_split") == TRAIN)
    return F.array(
        *(
            F.collect_set(F.when(in_train, F.col(name).cast("string")))
            for name in categorical_cols
        )
    )


def _drop_baseline_levels(
    categorical_cols: Sequence[str], observed_levels: Sequence[list[str]]
) -> dict[str, list[str]]:
    for name, levels in zip(categorical_cols, observed_levels):
        if len(levels) > HIGH_CARDINALITY_THRESHOLD:
            log.warning(
                "Column %s has %d levels, and each of them becomes a model input",
                name,
                len(levels),
            )
    return {
        name: sorted(levels)[1:]
        for name, levels in zip(categorical_cols, observed_levels)
    }


def class_counts(train: DataFrame, label_col: str = LABEL) -> dict[int, int]:
    """Return the row counts for labels 0 and 1, omitting any label with no rows."""
    counts = train.agg(
        F.count_if(F.col(label_col) == 0), F.count_if(F.col(label_col) == 1)
    ).first()
    return {label: count for label, count in enumerate(counts) if count}


def balanced_weight(counts: dict[int, int], label_col: str = LABEL) -> Column:
    """Return sample weights that give each class equal total weight and sum to the number of rows."""
    weight = F.lit(None).cast("double")
    for label, count in counts.items():
        weight = F.when(
            F.col(label_col) == label, sum(counts.values()) / (len(counts) * count)
        ).otherwise(weight)
    return weight
