"""Encode feature rows as numeric arrays and vectors for the models."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import capped
from holdfast.sources.literal import literal_array

# Numeric features, in feature vector order.
ACTIVITY_FEATURES = (
    "avg_spend_last_6m",
    "total_spend_last_6m",
    "avg_txn_count_last_6m",
    "total_support_calls_last_6m",
    "rewards_redemptions_last_6m",
    "late_payments_last_6m",
    "spend_trend_ratio",
    "txn_trend_ratio",
    "avg_spend_recent_3m",
)
NUMERIC_FEATURES = (*ACTIVITY_FEATURES, "age")
CATEGORICAL_FEATURES = ("card_type",)

# A near-zero prior period produces an outlier ratio that would dominate the scaling statistics.
RATIO_CAPS = {"spend_trend_ratio": 5.0, "txn_trend_ratio": 5.0}

# Above this many dummy variables, a sparse representation is more efficient.
_MAX_DENSE_DUMMIES = 32


def numeric_feature_column(name: str) -> Column:
    """Cast a numeric feature to double, capping it if it is a ratio."""
    value = F.col(name).cast("double")
    return capped(value, RATIO_CAPS[name]) if name in RATIO_CAPS else value


@dataclass(frozen=True)
class Encoding:
    """Encodes numeric features followed by each column's one-hot ``levels``, with optional standardisation.

    Values are stored in a single array because levels can differ only by case, making them unsafe as column names.
    """

    numeric: Sequence[str] = NUMERIC_FEATURES
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    means: Sequence[float] = ()
    deviations: Sequence[float] = ()

    @property
    def names(self) -> list[str]:
        return [
            *self.numeric,
            *(
                f"{column}_{level}"
                for column, levels in self.levels.items()
                for level in levels
            ),
        ]

    @property
    def is_sparse(self) -> bool:
        return sum(map(len, self.levels.values())) > _MAX_DENSE_DUMMIES

    def is_complete(self) -> Column:
        """Return whether all numeric features are non-null. A missing category is allowed: its dummies are all 0."""
        return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in self.numeric))

    def values(self) -> Column:
        """Return the encoded row as an array of doubles, in the order of ``names``."""
        numeric_cols = [
            self._scaled(numeric_feature_column(name), index)
            for index, name in enumerate(self.numeric)
        ]
        arrays = [F.array(*numeric_cols).cast("array<double>")]
        offset = len(numeric_cols)
        for column, levels in self.levels.items():
            if levels:
                arrays.append(
                    self._dummies(column, range(offset, offset + len(levels)))
                )
                offset += len(levels)
        return F.concat(*arrays)

    def vectors(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Encode each row as a ``features`` vector and select it along with ``extra_cols``.

        High-cardinality encodings use sparse vectors, so row size does not grow with the number of levels.
        Centring the dummies forces dense vectors.
        """
        if not self.is_sparse or any(self.means[len(self.numeric) :]):
            return df.select(
                array_to_vector(self.values()).alias("features"), *extra_cols
            )
        numeric_cols = {
            f"_{name}": self._scaled(numeric_feature_column(name), index)
            for index, name in enumerate(self.numeric)
        }
        df = df.withColumns(numeric_cols)
        input_cols = list(numeric_cols)
        for column, levels in self.levels.items():
            if levels:
                # OneHotEncoder drops the last category, which is reserved here for null and unknown values.
                position = self._position(column)
                level_metadata = {
                    "ml_attr": {"type": "nominal", "num_vals": len(levels) + 1}
                }
                df = df.select(
                    "*",
                    F.when(position > 0, position - 1)
                    .otherwise(len(levels))
                    .alias("_level", metadata=level_metadata),
                )
                df = (
                    OneHotEncoder(inputCol="_level", outputCol=f"_{column}")
                    .fit(df)
                    .transform(df)
                    .drop("_level")
                )
                input_cols.append(f"_{column}")
        df = VectorAssembler(
            inputCols=input_cols, outputCol="_assembled", handleInvalid="keep"
        ).transform(df)
        scales = [
            1.0 if index < len(numeric_cols) else self._scaled(1.0, index)
            for index in range(len(self.names))
        ]
        df = ElementwiseProduct(
            scalingVec=scales, inputCol="_assembled", outputCol="_vector"
        ).transform(df)
        vector_metadata = {"ml_attr": {"num_attrs": len(scales)}}
        return df.select(
            F.col("_vector").alias("features", metadata=vector_metadata), *extra_cols
        )

    def kept_sparse(self) -> Encoding:
        """Return this encoding, disabling centring of the dummies if it is sparse so that zeros are preserved."""
        if not self.is_sparse:
            return self
        return replace(
            self,
            means=[
                mean if index < len(self.numeric) else 0.0
                for index, mean in enumerate(self.means)
            ],
        )

    def standardized_on(self, train_df: DataFrame) -> Encoding:
        """Return a copy that produces z-scores, using the means and population standard deviations of ``train_df``.

        Constant features are centred and divided by 1. They are detected by comparing min and max, because their
        computed variance may not be exactly 0. Dummy statistics are derived from level counts without encoding any rows.
        """
        agg_funcs = F.avg, F.stddev_pop, F.min, F.max
        agg_exprs = (
            F.array(*(agg_func(numeric_feature_column(name)) for agg_func in agg_funcs))
            for name in self.numeric
        )
        row_count, *feature_stats = train_df.agg(F.count("*"), *agg_exprs).first()
        if not row_count:
            raise ValueError("Cannot standardise the features: there are no train rows")
        means, stddevs = [], []
        for mean, stddev, min_value, max_value in feature_stats:
            means.append(min_value if min_value == max_value else mean)
            stddevs.append(1.0 if min_value == max_value else stddev)
        for column, levels in self.levels.items():
            counts = (
                dict(train_df.groupBy(self._position(column)).count().collect())
                if levels
                else {}
            )
            proportions = [
                counts.get(position, 0) / row_count
                for position in range(1, len(levels) + 1)
            ]
            means += proportions
            stddevs += [math.sqrt(p * (1 - p)) or 1.0 for p in proportions]
        return replace(self, means=means, deviations=stddevs)

    def unpivot(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per feature, adding ``feature``, ``feature_index`` (1-based) and ``value``."""
        names = literal_array(self.names, "string")
        return (
            df.select("*", F.posexplode(self.values()).alias("position", "value"))
            .withColumns(
                {
                    "feature": names[F.col("position")],
                    "feature_index": F.col("position") + 1,
                }
            )
            .drop("position")
        )

    def _scaled(self, value: Column | float, index: int) -> Column | float:
        return (
            (value - self.means[index]) / self.deviations[index]
            if self.means
            else value
        )

    def _position(self, column: str) -> Column:
        return F.array_position(
            literal_array(self.levels[column], "string"), F.col(column).cast("string")
        ).cast("int")

    def _dummies(self, column: str, indexes: range) -> Column:
        """One-hot encode ``column`` as a single array. One expression per dummy would exceed JVM codegen limits."""
        off_values, on_values = (
            [self._scaled(flag, index) for index in indexes] for flag in (0.0, 1.0)
        )
        position = self._position(column)
        if len(indexes) <= _MAX_DENSE_DUMMIES:
            lookup = [
                off_values,
                *(
                    [*off_values[:i], value, *off_values[i + 1 :]]
                    for i, value in enumerate(on_values)
                ),
            ]
            return F.get(
                literal_array(lookup, "array<double>"), F.coalesce(position, F.lit(0))
            )
        off_values, on_values = literal_array(off_values, "double"), literal_array(
            on_values, "double"
        )
        one_hot = F.concat(
            F.slice(off_values, 1, position - 1),
            F.slice(on_values, position, 1),
            F.slice(off_values, position + 1, len(indexes)),
        )
        return F.when(position > 0, one_hot).otherwise(off_values)
