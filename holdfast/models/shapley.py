"""Exact Shapley values for a random forest's predicted probability (Lundberg et al., "From local explanations
to global understanding with explainable AI for trees", 2020; the path-dependent variant).

Given a subset of a customer's features, the probability of reaching a leaf is a product over its conditions:
1 or 0 for a known feature, and the condition's training fraction for an unknown one. The Shapley value of this
product is the integral from 0 to 1 of a low-degree polynomial (Owen, 1972), which Gauss-Legendre quadrature
evaluates exactly with a few points. Summing over leaves avoids enumerating feature subsets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.models.forest import Leaf, extract_forest_leaves
from holdfast.models.model import ChurnModel
from holdfast.session import choose_task_count

_MIN_ROWS_PER_TASK = 1_000


def shapley_explanations(forest: ChurnModel, df: DataFrame) -> DataFrame:
    """Return Shapley values with one row per customer and feature.

    ``base_value`` plus a customer's contributions equals their churn probability. The base value is the forest's
    mean prediction over its class-weighted training rows, so it is close to 0.5.
    """
    spark = df.sparkSession
    leaves = extract_forest_leaves(spark, forest)
    num_trees = len({leaf.tree for leaf in leaves})
    leaf_weights = [
        np.prod([condition.share for condition in leaf.conditions.values()])
        for leaf in leaves
    ]
    base_value = (
        float(np.dot(leaf_weights, [leaf.probability for leaf in leaves])) / num_trees
    )

    # Explaining a row costs far more than shuffling it, so repartition across the cluster first.
    num_partitions = choose_task_count(spark, df.count(), _MIN_ROWS_PER_TASK)
    encoded = df.select(
        "customer_id", forest.encoding.values().alias("value")
    ).repartition(num_partitions)
    explained = forest.score_values(encoded, F.col("value")).withColumns(
        {
            "feature": F.lit(forest.encoding.names),
            "contribution": _make_shapley_udf(leaves, num_trees)("value"),
        }
    )
    return explained.select(
        "customer_id",
        F.inline(F.arrays_zip("feature", "value", "contribution")),
        F.lit(base_value).alias("base_value"),
        "churn_probability",
    )


def _make_shapley_udf(leaves: Sequence[Leaf], trees: int) -> Callable[[str], Column]:
    """Build a vectorised UDF that maps encoded rows to contributions. It needs only NumPy on the executors."""
    leaf_rules = [
        (
            leaf.probability / trees,
            list(leaf.conditions),
            np.array(list(leaf.conditions.values())),
        )
        for leaf in leaves
        if leaf.conditions and leaf.probability
    ]
    points, weights = np.polynomial.legendre.leggauss(
        max(leaf.depth for leaf in leaves) // 2 + 1
    )
    points, weights = (points[:, None, None] + 1) / 2, weights[:, None, None] / 2

    def build_lookup_table(leaf_value: float, conditions: np.ndarray) -> np.ndarray:
        """Precompute a leaf's contributions per bitmask of conditions met, as rows with the same mask share them."""
        is_met = (
            np.arange(2 ** len(conditions)) >> np.arange(len(conditions))[:, None]
        ) & 1
        share = conditions[:, 2:]
        factors = share + points * (is_met - share)
        return (
            leaf_value
            * (is_met - share)
            * (weights * factors.prod(axis=1, keepdims=True) / factors).sum(axis=0)
        )

    @F.pandas_udf("array<double>")
    def compute_contributions(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lookup_tables = [
            build_lookup_table(leaf_value, conditions)
            for leaf_value, _, conditions in leaf_rules
        ]
        for batch in batches:
            values = np.ascontiguousarray(np.stack(batch.to_numpy()).T)
            totals = np.zeros_like(values)
            for (_, feature_indices, conditions), lookup_table in zip(
                leaf_rules, lookup_tables
            ):
                bitmask = np.zeros(values.shape[1], dtype=np.intp)
                for index, (lower_bound, upper_bound, _) in zip(
                    feature_indices[::-1], conditions[::-1]
                ):
                    bitmask <<= 1
                    bitmask += (values[index] > lower_bound) & (
                        values[index] <= upper_bound
                    )
                for index, contributions in zip(feature_indices, lookup_table):
                    totals[index] += contributions.take(bitmask)
            yield pd.Series(list(totals.T))

    return compute_contributions
