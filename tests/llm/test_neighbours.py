"""Test that HNSW nearest-neighbour search has high recall and returns exact distances."""

import math

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.hnsw import HnswGraph
from holdfast.llm.neighbours import (
    IndexSettings,
    build_index,
    measure_recall,
    search_brute_force,
    search_index,
)
from holdfast.sources.literal import literal_frame
from tests.comparison import collect_rows
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns


def vectors(spark, rows):
    return literal_frame(spark, rows, "vec_id bigint, embedding array<float>")


def brute_force_neighbours(rows, query_ids, k):
    points = dict(rows)
    for query_id in query_ids:
        nearest = sorted(
            (math.dist(points[query_id], point), vec_id)
            for vec_id, point in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, pytest.approx(dist))
            for rank, (dist, vec_id) in enumerate(nearest[:k], 1)
        )


@pytest.mark.parametrize("spread", [0, 30])
def test_hnsw_recall_on_unclustered_and_clustered_data(spread):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(2100, 24))
        + spread * rng.normal(size=(20, 24))[rng.integers(20, size=2100)]
    )
    graph = HnswGraph.build(points[100:], degree=12, beam=48)
    assert [layer.shape for layer in graph.layers] == [
        (2000, 24),
        (166, 12),
        (13, 12),
        (1, 12),
    ]
    ground_truth = np.argsort(
        np.linalg.norm(points[:100, None] - points[100:], axis=2)
    )[:, :10]
    neighbours = graph.search(points[:100], beam=48)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, neighbours)
            ]
        )
        > 0.95
    )


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    valid_rows = [
        (1, [1, 1]),
        (2, [1, 1]),
        (9, [2, 1]),
        (3, [1, 2]),
        (4, [1, 0]),
        (5, [2.0**100, 0]),
    ]
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [math.nan, 1]),
        (15, [1, -math.inf]),
    ]
    rows = [
        *valid_rows,
        *invalid_rows,
        (None, [1, 1]),
        (2, [1, 1]),
        (3, [7, 7]),
        (20, [1, 1, 1]),
        (21, [1, 1, 3]),
    ]
    vectors_df = with_conflicting_columns(vectors(spark, rows))
    index = build_index(vectors_df)
    expected = [
        *brute_force_neighbours(valid_rows, [1, 2, 3, 4, 5, 9], 10),
        (20, 1, 21, 2),
        (21, 1, 20, 2),
    ]
    assert sorted(collect_rows(search_index(index, vectors_df))) == expected
    assert sorted(collect_rows(search_brute_force(index, vectors_df, k=2))) == [
        row for row in expected if row[1] <= 2
    ]


def test_handles_heavily_duplicated_vector(spark):
    points = np.random.default_rng(1).normal(size=(900, 8)).astype(np.float32).tolist()
    rows = [(i, points[i if i % 3 else 0]) for i in range(900)]
    settings = IndexSettings(shard_rows=200, block_queries=4)
    vectors_df = vectors(spark, rows)
    index = build_index(vectors_df, settings)
    queries_df = vectors_df.filter("vec_id < 10")
    assert sorted(collect_rows(search_index(index, queries_df, 5, settings))) == list(
        brute_force_neighbours(rows, range(10), 5)
    )
    assert measure_recall(index, queries_df, 5, settings) == 1


def test_empty_tables(spark):
    empty_df = vectors(spark, [])
    one_row_df = vectors(spark, [(1, [1.0])])
    assert (
        search_index(build_index(empty_df), one_row_df).collect()
        == search_index(build_index(one_row_df), empty_df).collect()
        == []
    )
    assert measure_recall(build_index(one_row_df), one_row_df) is None


def test_recall_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    rows = read_parquet_rows(data_dir, "embeddings", "vec_id", "embedding")
    expected = list(
        brute_force_neighbours(
            rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0], 10
        )
    )
    actual = collect_rows(queries.nearest_embeddings(spark, data_dir))
    assert len(actual) == len(expected) and sum(
        row in expected for row in actual
    ) >= 0.95 * len(expected)
