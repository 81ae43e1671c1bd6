"""Large-table optimizations reduce work without changing results. All test data is synthetic."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.features.table import FEATURE_SOURCES, feature_table
from holdfast.models import growth, training
from holdfast.models.encoding import Encoding
from holdfast.operators import history
from tests.comparison import assert_same_rows, get_query_plan


def test_repartition_prunes_only_hot_keys_and_keeps_latest_statements(
    spark, monkeypatch
):
    month = "add_months(DATE '2025-01-01', int(nullif(id % 13, 12))) AS activity_month"
    activity = spark.range(600).selectExpr(
        "least(id DIV 10, 20) AS customer_id", month, "id AS statement_id"
    )
    monkeypatch.setattr(history, "TASK_STATEMENTS", 100)
    repartitioned = history.repartition_by_customer(activity, 6, hot_key_rows=50)
    assert dict(repartitioned.groupBy("customer_id").count().collect()) == {
        **dict.fromkeys(range(20), 10),
        20: 6,
    }
    assert_same_rows(
        history.get_latest_statements(repartitioned),
        history.get_latest_statements(activity),
    )
    monkeypatch.setattr(history, "MAX_HOT_KEYS", 1)
    assert history.repartition_by_customer(activity, 6, hot_key_rows=50) is activity


@pytest.mark.parametrize(
    "month", ["nullif(id % 13, 12)", "IF(id % 1500 = 700, 3, NULL)"]
)
@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_hot_keys_are_pruned_without_sort_or_second_scan(
    spark, monkeypatch, month, key_type
):
    activity = spark.range(6_000).selectExpr(
        f"{key_type}(IF(id < 200, id DIV 10, 20 + id % 2)) AS customer_id",
        f"add_months(DATE '2025-01-01', int({month})) AS activity_month",
        "id * 7919 % 6000 AS statement_id",
    )
    monkeypatch.setattr(history, "TASK_STATEMENTS", 1_000)
    repartitioned = history.repartition_by_customer(activity, 6, hot_key_rows=1_000)
    assert "Window" not in get_query_plan(
        repartitioned
    ) and "Union" not in get_query_plan(repartitioned)
    assert repartitioned.count() < 400
    assert_same_rows(
        history.get_latest_statements(repartitioned),
        history.get_latest_statements(activity),
    )


def test_hot_key_pruning_handles_duplicates_and_null_keys(spark, monkeypatch):
    activity = spark.range(6_000).selectExpr(
        "nullif(id % 2, 0) AS customer_id",
        "DATE '2025-01-01' AS activity_month",
        "IF(id % 2 = 0, id, 1) statement_id",
    )
    monkeypatch.setattr(history, "TASK_STATEMENTS", 1_000)
    repartitioned = history.repartition_by_customer(activity, 6, hot_key_rows=1_000)
    assert_same_rows(
        repartitioned, history.get_latest_statements(activity).drop("month_rank")
    )


def test_bootstrap_counts_are_packed_losslessly_two_trees_per_byte(spark):
    draws = "array(id % 3, IF(id = 7, 40, id % 16), IF(id < 2, 16, 1)) AS draws"
    df = spark.range(0, 100, 1, 1).selectExpr(
        "array(int(id % 4)) AS bins", "int(id % 5 = 0) AS label", draws
    )
    expected = np.zeros((3, 8), np.int64)
    for row in df.collect():
        expected[:, 2 * row.bins[0] + row.label] += row.draws

    [(size, *packed)] = growth._pack_blocks(df).collect()
    cells, draws = (
        np.frombuffer(buffer, np.uint8).reshape(-1, size) for buffer in packed
    )
    histograms = growth._make_histogram_builder(4)(
        cells, draws, dict.fromkeys(range(3), ([], np.array([[0]])))
    )
    np.testing.assert_array_equal(
        [histogram[0, 0] for _, histogram in histograms], expected
    )
    assert draws.shape == (2, 104)


def test_forest_training_caches_one_copy_of_the_data(spark, monkeypatch):
    df = spark.range(500).selectExpr(
        "id AS customer_id", "id % 50 AS spend", "int(id % 7 = 0) AS is_churned"
    )

    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_cached_rdd_ids()
    cached_counts = []
    original_tallies = growth._tallies

    def tallies_spy(*args):
        result = original_tallies(*args)
        cached_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))
        return result

    monkeypatch.setattr(growth, "_tallies", tallies_spy)
    training.fit_forest(df, Encoding(["spend"]), trees=3, max_depth=2)
    assert cached_counts == [1, 1]


def test_sparse_feature_histograms_are_exact_without_full_scan(spark, monkeypatch):
    bins = F.expr("array(int(id % 32), int(id % 100 = 3), int(id = 8), 0)").alias(
        "bins"
    )
    df = spark.range(0, 1_001, 1, 1).select(
        bins, F.expr("int(id % 3 = 0) AS label"), F.expr("array(id % 5) draws")
    )
    splits = [(0, 0, threshold) for threshold in (27, 20, 13, 9, 4)]
    feature_indices = np.array(
        [[(slot + node) % 4 for node in range(6)] for slot in range(3)]
    )
    expected = np.zeros((3, 6, 64), np.int64)
    for row in df.collect():
        node = next(
            (
                child
                for child, (_, _, threshold) in enumerate(splits, 1)
                if row.bins[0] > threshold
            ),
            0,
        )
        for slot, index in enumerate(feature_indices[:, node]):
            expected[slot, node, 2 * row.bins[index] + row.label] += row.draws[0]

    blocks = growth._pack_blocks(df).collect()
    scan_sizes = []
    bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda cells, *args: scan_sizes.append(len(cells)) or bincount(cells, *args),
    )
    actual = 0
    for size, *packed in blocks:
        cells, draws = (
            np.frombuffer(buffer, np.uint8).reshape(-1, size) for buffer in packed
        )
        actual += dict(
            growth._make_histogram_builder(32)(
                cells, draws, {0: (splits, feature_indices)}
            )
        )[0]
    np.testing.assert_array_equal(actual, expected)
    n_sampled, n_rare = 800, 11
    assert [block.size for block in blocks] == [1_001 - n_rare, n_rare] and sum(
        scan_sizes
    ) <= n_sampled + 2 * n_rare
