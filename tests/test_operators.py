"""Test that skew-safe operators match plain windows and joins, and distribute hot keys across tasks."""

import math
import random
from collections import Counter
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.features.activity import activity_measures
from holdfast.operators.history import aggregate_month_end_measures
from holdfast.operators.joins import fits_broadcast, find_hot_keys, join_dimension
from holdfast.operators.ranking import (
    descending_sort_key,
    rows_with_nth_largest,
    with_dense_rank,
    with_row_number,
    with_running_totals,
)
from holdfast.operators.slices import SLICE, slice_by_order, with_range_index
from holdfast.operators.summaries import count_with_percentages
from holdfast.sources.literal import literal_frame
from holdfast.sources.namespaces import load_table
from tests.comparison import assert_same_rows, collect_rows

SERIES_SCHEMA = "key int, step int, value int"


def nulls_first(row):
    return [(value is not None, value) for value in row]


def make_skewed_rows(copies: int = 0) -> list[tuple]:
    """Generate skewed series: key 7 has about half the rows, plus ``copies`` duplicates of one of them."""
    rng = random.Random(copies)
    keys = [7] * 300 + rng.choices([None, *range(40)], k=300)
    rows = [
        (key, step, rng.choice([None, *range(12)])) for step, key in enumerate(keys)
    ]
    rows += [(7, None, 3), *rows[100:110], *[rows[150]] * copies]
    return rng.sample(rows, len(rows))


def partition_sizes(df):
    return Counter(row[0] for row in df.select(F.spark_partition_id()).collect())


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 9])
def test_range_index_counts_bounds_at_or_below_value(spark, count):
    bounds = [f'{{"id": {2 * bound}}}' for bound in range(count)]
    indexed = with_range_index(spark.range(-1, 20), F.struct("id"), bounds, "index")
    assert collect_rows(indexed) == [
        (value, min(count, value // 2 + 1)) for value in range(-1, 20)
    ]


@pytest.mark.parametrize("copies", [0, 400])
def test_slices_are_ordered_and_balanced(spark, copies):
    rows = make_skewed_rows(copies)
    sliced = slice_by_order(
        literal_frame(spark, rows, SERIES_SCHEMA), ["key", "step"], slices=8
    )
    slice_ids = [
        row[-1]
        for row in sorted(
            collect_rows(sliced.rows, "key", "step", SLICE), key=nulls_first
        )
    ]
    assert slice_ids == sorted(slice_ids) and len(slice_ids) == len(rows)
    assert max(partition_sizes(sliced.distributed()).values()) < 1.25 * len(rows) / 8


def test_sampled_bounds_produce_balanced_slices(spark):
    df = spark.range(300_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id"))
    )
    sizes = slice_by_order(df, ["key", "id"], slices=16).rows.groupBy(SLICE).count()
    assert sizes.agg(F.max("count")).first()[0] < 1.5 * 300_000 / 16


@pytest.mark.parametrize(
    "keys, slices, copies",
    [(["key"], 1, 0), (["key"], 40, 0), (["key"], 9, 400), ([], 7, 0)],
)
def test_running_totals_match_window_sums(spark, keys, slices, copies):
    df = literal_frame(spark, make_skewed_rows(copies), SERIES_SCHEMA)
    amounts = {"number": F.lit(1), "total": F.zeroifnull("value")}
    key_window = Window.partitionBy(*keys)
    frames = {
        "so_far": key_window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0),
        "total": key_window,
    }
    sums = {
        f"{name}_{suffix}": F.sum(amounts[name]).over(frames[suffix])
        for name in amounts
        for suffix in frames
    }
    expected = df.withColumns(sums)
    assert_same_rows(with_running_totals(df, keys, ["step"], amounts, slices), expected)


def test_ranks_with_a_third_of_the_rows_tied(spark):
    value = F.when(F.col("id") % 3 == 0, 500).when(
        F.col("id") % 50 != 1, F.pmod(F.hash("id"), F.lit(1000))
    )
    df = spark.range(60_000).select(
        (F.col("id") % 10 == 0).alias("key"), value.alias("value")
    )
    sort_key = descending_sort_key(F.col("value"))
    window = Window.partitionBy("key").orderBy(F.desc("value"))
    for ranked, rank_expr in [
        (with_dense_rank(df, "key", sort_key, "place"), F.dense_rank()),
        (with_row_number(df, ["key"], sort_key, "place"), F.row_number()),
    ]:
        assert_same_rows(
            ranked, df.withColumn("place", rank_expr.over(window).cast("long"))
        )
        assert max(partition_sizes(ranked).values()) < 12_000


def test_count_with_percentages_avoids_partition_skew(spark, setting, nothing_is_small):
    df = spark.range(40_000).select(
        F.when(F.col("id") % 10 == 0, 1).alias("label"), F.col("id").alias("note")
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        percentages = count_with_percentages(
            df, ["note"], "rows", "pct", within=["label"]
        )
        assert max(partition_sizes(percentages).values()) < 6_000
    assert set(collect_rows(percentages, "label", "pct")) == {(None, 0.0), (1, 0.03)}


@pytest.mark.parametrize("n", [1, 3, 13])
def test_nth_largest_matches_dense_rank(spark, n):
    df = literal_frame(spark, make_skewed_rows(50), SERIES_SCHEMA)
    rank = F.dense_rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    expected = df.withColumn("place", rank).filter(F.col("place") == n).drop("place")
    assert_same_rows(rows_with_nth_largest(df, ["key"], "value", n), expected)


def test_hot_keys_are_detected_by_sampling(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 10 != 1, F.col("id"))
    assert find_hot_keys(
        spark.range(500_000).select(key.alias("key")), "key", 10_000
    ) == [-1, None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key_rows", [2, 100])
def test_join_dimension_matches_plain_join(spark, nothing_is_small, how, hot_key_rows):
    facts = literal_frame(spark, make_skewed_rows(), SERIES_SCHEMA)
    dimension = literal_frame(
        spark, [(key, f"name {key}") for key in range(5, 30)], "key int, name string"
    )
    assert not fits_broadcast(dimension)
    assert_same_rows(
        join_dimension(facts, dimension, "key", how, hot_key_rows),
        facts.join(dimension, "key", how),
    )


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**10))
    assert not fits_broadcast(spark.range(10**15).join(spark.range(10**15), "id"))


def test_hot_key_pruning_preserves_month_end_measures(spark, awkward_dir):
    activity = load_table(spark, awkward_dir, "monthly_activity")
    pruned = aggregate_month_end_measures(
        activity, activity_measures(), hot_key_rows=13
    )
    assert_same_rows(
        pruned, aggregate_month_end_measures(activity, activity_measures())
    )
