"""Approximate nearest neighbour search by Euclidean distance over tables of ``vec_id`` and ``embedding``.

Rows are hash-partitioned by id into bounded-size shards, so duplicate vectors do not cause skew. Each shard has its
own HNSW graph. Every query block is run against every shard, and the per-shard results are merged.

Rows are dropped if the id is null or the vector is null, empty, all zeros or contains null or non-finite values.
Only vectors of the same dimension are compared. Repeated ids are deduplicated, keeping the smallest vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import as_lists, lengths_to_offsets
from holdfast.llm.hnsw import HnswGraph
from holdfast.sources.scratch import materialize

_INDEX_SCHEMA = "dimensions int, shard int, node int, height int, ids array<bigint>, vector array<double>, links array<int>"
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BATCH = 128


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters. Larger shards speed up search but slow the build; a wider ``search_beam`` improves recall."""

    shard_rows: int = 10_000
    min_shards: int = 4
    block_queries: int = 20_000
    degree: int = 16
    build_beam: int = 64
    search_beam: int = 200


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build the index as a regular, storable DataFrame with one row per distinct vector in each shard.

    ``ids`` lists the input rows that share the vector. ``links`` is a flat array of the node's neighbour slots in
    every layer, from the bottom layer up to its ``height``.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        ids, unique_vectors, vector_indices = _deduplicate_vectors(shard)
        insert_order = np.random.default_rng(0).permutation(np.unique(vector_indices))
        vector_to_node = np.zeros(len(unique_vectors), np.int64)
        vector_to_node[insert_order] = np.arange(len(insert_order))
        nodes = vector_to_node[vector_indices]
        graph = HnswGraph.build(
            unique_vectors[insert_order], settings.degree, settings.build_beam
        )
        node_links = [
            [layer[node] for layer in graph.layers if node < len(layer)]
            for node in range(len(insert_order))
        ]
        return pa.table(
            {
                **{
                    name: shard[name][: len(insert_order)]
                    for name in ("dimensions", "shard")
                },
                "node": np.arange(len(insert_order), dtype=np.int32),
                "height": pa.array(
                    [len(layers) - 1 for layers in node_links], pa.int32()
                ),
                "ids": as_lists(
                    ids[np.argsort(nodes, kind="stable")],
                    lengths_to_offsets(np.bincount(nodes)),
                ),
                "vector": pa.array(list(graph.vectors)),
                "links": pa.array([np.concatenate(layers) for layers in node_links]),
            }
        )

    num_shards = max(
        settings.min_shards, math.ceil(vectors.count() / settings.shard_rows)
    )
    sharded = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", _hash_bucket(num_shards))
        .repartition(_num_partitions(num_shards), "dimensions", "shard")
    )
    return materialize(
        sharded.groupBy("dimensions", "shard").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query, excluding the query's own id.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact distance in double precision.
    Ties are broken by ascending id.
    """
    beam = max(settings.search_beam, k + 1)
    return _search_top_k(
        index,
        queries,
        k,
        settings,
        lambda graph, query_vectors: graph.search(query_vectors, beam),
    )


def search_brute_force(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return exact nearest neighbours by scanning every row, in the same format as ``search_index``."""

    def scan(graph: HnswGraph, query_vectors: np.ndarray) -> np.ndarray:
        distances = np.stack(
            [np.square(graph.vectors - query).sum(axis=1) for query in query_vectors]
        )
        order = np.argsort(distances, axis=1)
        cutoff = np.take_along_axis(distances, order[:, : k + 1], axis=1)[:, -1:]
        return order[:, : (distances <= cutoff * (1 + 1e-9)).sum(axis=1).max()]

    return _search_top_k(index, queries, k, settings, scan)


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> float | None:
    """Return recall@k of ``search_index`` against brute-force search, or None if the queries have no neighbours."""
    approximate = search_index(index, queries, k, settings).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    joined = search_brute_force(index, queries, k, settings).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.agg(F.try_divide(F.count("found"), F.count("*"))).first()[0]


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings,
    find_candidates: Callable,
) -> DataFrame:
    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _MATCHES_SCHEMA.empty_table()
        shard = shard.sort_by("node")
        graph = _load_graph(shard)
        # Keep k + 1 ids because one may be a self-match.
        ids = pc.list_slice(
            shard["ids"], 0, k + 1, return_fixed_size_list=False
        ).combine_chunks()
        first_ids = pc.list_element(ids, 0).to_numpy()
        query_ids, unique_vectors, vector_indices = _deduplicate_vectors(query_block)
        batches = []
        for start in range(0, len(query_ids), _QUERIES_PER_BATCH):
            query_vectors = unique_vectors[
                vector_indices[start : start + _QUERIES_PER_BATCH]
            ]
            nodes = find_candidates(graph, query_vectors)
            scores = np.sqrt(graph.squared_distances(query_vectors, nodes, nodes >= 0))
            ranks = np.lexsort((first_ids[nodes], scores)).argsort(axis=1)
            rows, columns = np.nonzero((ranks <= k) & (nodes >= 0))
            matched_ids = ids.take(nodes[rows, columns])
            parent_indices = pc.list_parent_indices(matched_ids).to_numpy()
            matches = [
                query_ids[start + rows[parent_indices]],
                matched_ids.flatten(),
                scores[rows, columns][parent_indices],
            ]
            batches.append(pa.table(matches, schema=_MATCHES_SCHEMA))
        return pa.concat_tables(batches)

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, math.ceil(queries.count() / settings.block_queries))
    group_keys = ["dimensions", "shard", "block"]
    graphs = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    query_blocks = _filter_valid_vectors(queries).withColumn(
        "block", _hash_bucket(num_blocks)
    )
    query_blocks = query_blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    graphs, query_blocks = (
        df.repartition(_num_partitions(num_shards * num_blocks), *group_keys).groupBy(
            *group_keys
        )
        for df in (graphs, query_blocks)
    )
    matches = graphs.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.filter(F.col("vec_id") != F.col("query_id")).withColumn(
        "rank", rank
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = typed_vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_vectors.withColumn("dimensions", F.size("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _num_partitions(num_groups: int) -> int:
    """Return twice as many partitions as groups, so that groups rarely share a task.

    Groups are small but compute-heavy, so Spark must not coalesce their partitions by size.
    """
    return 2 * num_groups


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique ids, the unique vectors, and the index of each id's vector."""
    unique_vectors, vector_indices = np.unique(
        _to_matrix(table["vector"]), axis=0, return_inverse=True
    )
    order = np.argsort(vector_indices.ravel(), kind="stable")
    ids, first_indices = np.unique(table["vec_id"].to_numpy()[order], return_index=True)
    return ids, unique_vectors, vector_indices.ravel()[order[first_indices]]


def _load_graph(shard: pa.Table) -> HnswGraph:
    heights = shard["height"].to_numpy()
    links = pc.list_flatten(shard["links"]).to_numpy()
    # The bottom layer has twice as many slots per node as the upper layers.
    offsets = lengths_to_offsets(heights + 2)
    slots = links.reshape(offsets[-1], -1)
    upper_layers = [
        slots[offsets[:-1][heights >= height] + 1 + height]
        for height in range(1, heights[0] + 1)
    ]
    return HnswGraph(
        _to_matrix(shard["vector"]),
        [np.hstack((slots[offsets[:-1]], slots[offsets[:-1] + 1])), *upper_layers],
    )
