"""Train a shallow random forest from per-block histograms, with one Spark job per tree level.

Produces the same forest as ``RandomForestClassifier``, which iterates over every tree for each row and stores eight
bytes per row per tree. Here each task processes a block of rows one tree at a time and stores only four bits.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from holdfast.models.bagging import (
    build_bagged_rows,
    sample_feature_subsets,
    get_tree_split_order,
)
from holdfast.session import map_concurrently

# Large enough to amortise NumPy call overhead, and small enough to fit in the CPU cache.
BLOCK_ROWS = 130_000
# The bin index and the label bit are packed into one byte.
MAX_BLOCK_BINS = 128
# A feature is rare if less than this fraction of a block's rows lie above its first bin, as with most dummies.
_RARE_FRACTION = 0.02
# Above this many leaves, sorting a block's rows once is cheaper than scanning for each leaf's rows.
_MAX_SEARCHED_LEAVES = 4
# A row's bootstrap draw counts are packed two trees per byte, four bits each.
_MAX_DRAWS = 15

_NODE_TABLE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class _Node:
    """A tree node. ``place`` is its index among the tree's current leaves, and ``weights`` are totals per label."""

    tree: int
    place: int = 0
    weights: Sequence[float] = ()
    draws: int = 0
    impurity: float = 0.0
    gain: float = -1.0
    split: tuple[int, float] | None = None
    children: list[_Node] = field(default_factory=list)

    @property
    def prediction(self) -> float:
        return float(self.weights[1] > self.weights[0])


def grow_forest(train_df: DataFrame, forest: RandomForestClassifier, path: str) -> bool:
    """Fit ``forest`` and save the model at ``path``. Each row's weight must depend only on its 0/1 label.

    Heavily weighted rows in Spark's sample can give a feature more than ``maxBins`` bins. If the bin count exceeds
    ``MAX_BLOCK_BINS``, return False without fitting. Otherwise cache the packed blocks and unpersist ``train_df``.
    """
    bagged_df, thresholds = build_bagged_rows(train_df, forest)
    bins = max(map(len, thresholds)) + 1
    if bins > MAX_BLOCK_BINS:
        return False
    class_weights = np.array(
        [
            weight
            for _, weight in sorted(
                train_df.select("label", "weight").distinct().collect()
            )
        ]
    )
    blocks = _pack_blocks(bagged_df).persist()
    try:
        blocks.count()
        train_df.unpersist()
        roots = _grow_trees(blocks, forest, class_weights, thresholds, bins)
    finally:
        blocks.unpersist()
    _save_forest(train_df.sparkSession, roots, forest, len(thresholds), path)
    return True


def _pack_blocks(rows: DataFrame) -> DataFrame:
    """Pack rows into columnar binary blocks.

    ``cells`` holds one byte array per feature (``2 * bin + label``), and ``draws`` holds one per pair of trees.
    A row whose draw count overflows four bits is repeated to carry the remainder. Rows with a non-zero bin in a rare
    feature go into separate blocks, so the other blocks can skip scanning that feature.
    """

    def to_uint8_matrix(list_array: pa.Array) -> np.ndarray:
        return (
            list_array.flatten()
            .to_numpy()
            .astype(np.uint8)
            .reshape(len(list_array), -1)
        )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cells = (
            to_uint8_matrix(batch["bins"]) * 2
            + batch["label"].to_numpy().astype(np.uint8)[:, None]
        )
        draws = to_uint8_matrix(batch["draws"])
        draws = np.pad(draws, [(0, 0), (0, draws.shape[1] % 2)])
        while len(draws):
            clipped = draws.clip(0, _MAX_DRAWS)
            overflow_mask = draws.max(axis=1) > _MAX_DRAWS
            yield cells.T.copy(), (clipped[:, ::2] + 16 * clipped[:, 1::2]).T.copy()
            cells = cells[overflow_mask]
            draws = draws[overflow_mask] - clipped[overflow_mask]

    def build_blocks(
        chunks: list[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        cells, draws = map(np.hstack, zip(*chunks))
        above_first_bin = cells > 1
        has_rare_feature = above_first_bin[
            above_first_bin.mean(axis=1) < _RARE_FRACTION
        ].any(axis=0)
        for row_indexes in (
            np.flatnonzero(~has_rare_feature),
            np.flatnonzero(has_rare_feature),
        ):
            if len(row_indexes):
                packed = (
                    [matrix.take(row_indexes, axis=1).tobytes()]
                    for matrix in (cells, draws)
                )
                yield pa.record_batch(
                    [[len(row_indexes)], *packed], ["size", "cells", "draws"]
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, row_count = [], 0
        for batch in batches:
            chunks += encode_batch(batch)
            row_count += len(batch)
            if row_count >= BLOCK_ROWS:
                yield from build_blocks(chunks)
                chunks, row_count = [], 0
        if chunks:
            yield from build_blocks(chunks)

    return rows.mapInArrow(pack_partition, "size bigint, cells binary, draws binary")


def _make_histogram_builder(
    bins: int,
) -> Callable[[np.ndarray, np.ndarray, Mapping], Iterator[tuple[int, np.ndarray]]]:
    """Return a function that builds one block's histograms for ``_tallies``. It needs only NumPy on the executors.

    Leaf membership is tracked in bitmaps, one bit per row. Features whose values all lie in the first bin skip the
    row-by-row scan.
    """

    def group_rows_by_leaf(
        cells: np.ndarray, draws: np.ndarray, route: list, split_masks: dict
    ) -> list[np.ndarray]:
        leaf_masks = [np.packbits(draws > 0)]
        for parent_index, feature_index, split_bin in route:
            if (feature_index, split_bin) not in split_masks:
                split_masks[feature_index, split_bin] = np.packbits(
                    cells[feature_index] > 2 * split_bin + 1
                )
            leaf_masks.append(
                leaf_masks[parent_index] & split_masks[feature_index, split_bin]
            )
            leaf_masks[parent_index] ^= leaf_masks[-1]
        if len(leaf_masks) <= _MAX_SEARCHED_LEAVES:
            return [np.unpackbits(mask).view(bool).nonzero()[0] for mask in leaf_masks]
        # Leaf IDs start at 1; out-of-bag rows keep ID 0.
        leaf_masks, leaf_ids, row_leaf_ids = (
            np.array(leaf_masks),
            np.arange(1, len(leaf_masks) + 1, dtype=np.uint8),
            np.zeros_like(draws),
        )
        for bit in reversed(range(len(leaf_masks).bit_length())):
            row_leaf_ids += row_leaf_ids + np.unpackbits(
                np.bitwise_or.reduce(leaf_masks[leaf_ids >> bit & 1 > 0]),
                count=len(row_leaf_ids),
            )
        sort_order = row_leaf_ids.argsort(kind="stable")
        return np.split(
            sort_order, row_leaf_ids.searchsorted(leaf_ids, sorter=sort_order)
        )[1:]

    def build_block_histograms(
        cells: np.ndarray, draws: np.ndarray, plans: Mapping
    ) -> Iterator[tuple[int, np.ndarray]]:
        has_nonzero_bin = cells.max(axis=1) > 1
        split_masks = {}
        for tree_id, (route, candidates) in plans.items():
            histogram = np.zeros((*candidates.shape, 2 * bins), np.int64)
            is_constant = ~has_nonzero_bin[candidates]
            # Always scan one candidate per leaf, because constant features copy their label totals from it.
            scan_mask = ~is_constant
            reference_indexes = (
                is_constant.argmin(axis=0),
                np.arange(candidates.shape[1]),
            )
            scan_mask[reference_indexes] = True
            tree_draws = (
                draws[tree_id // 2] // 16
                if tree_id % 2
                else draws[tree_id // 2] & _MAX_DRAWS
            )
            for leaf_index, row_indexes in enumerate(
                group_rows_by_leaf(cells, tree_draws, route, split_masks)
            ):
                leaf_draws = tree_draws.take(row_indexes).astype(float)
                for candidate in scan_mask[:, leaf_index].nonzero()[0]:
                    histogram[candidate, leaf_index] = np.bincount(
                        cells[candidates[candidate, leaf_index]].take(row_indexes),
                        leaf_draws,
                        2 * bins,
                    )
            histogram[..., :2] = np.where(
                is_constant[..., None],
                histogram[reference_indexes].reshape(-1, bins, 2).sum(axis=1),
                histogram[..., :2],
            )
            yield tree_id, histogram

    return build_block_histograms


def _tallies(
    blocks: DataFrame,
    routes: Sequence[list],
    candidates: Mapping[int, np.ndarray],
    bins: int,
) -> dict[int, np.ndarray]:
    """For each tree in ``candidates``, build a histogram of draw counts by candidate feature, leaf, bin and label.

    A route is a tree's sequence of splits: split ``n`` moves a leaf's rows above the split bin to the new leaf ``n``.
    The size of the collected result depends on tree count and depth, not on the number of rows.
    """
    broadcast_plans = blocks.sparkSession.sparkContext.broadcast(
        {tree_id: (routes[tree_id], candidates[tree_id]) for tree_id in candidates}
    )
    build_block_histograms = _make_histogram_builder(bins)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for row_count, *packed in zip(*batch.columns):
                cells, draws = (
                    np.frombuffer(blob.as_buffer(), np.uint8).reshape(
                        -1, row_count.as_py()
                    )
                    for blob in packed
                )
                for tree_id, histogram in build_block_histograms(
                    cells, draws, broadcast_plans.value
                ):
                    totals[tree_id] = totals.get(tree_id, 0) + histogram
        if totals:
            yield pa.record_batch(
                {
                    "tree": list(totals),
                    "tally": [total.tobytes() for total in totals.values()],
                }
            )

    def merge_histograms(partials):
        total = sum(
            np.frombuffer(blob.as_buffer(), np.int64) for blob in partials["tally"]
        )
        return pa.table({"tree": partials["tree"][:1], "tally": [total.tobytes()]})

    schema = "tree bigint, tally binary"
    try:
        histogram_rows = (
            blocks.mapInArrow(aggregate_partition, schema)
            .groupBy("tree")
            .applyInArrow(merge_histograms, schema)
            .collect()
        )
    finally:
        broadcast_plans.destroy()
    return {
        tree_id: np.frombuffer(total, np.int64).reshape(
            *candidates[tree_id].shape, bins, 2
        )
        for tree_id, total in histogram_rows
    }


def _grow_trees(
    blocks: DataFrame,
    forest: RandomForestClassifier,
    weights: np.ndarray,
    thresholds: list[list[float]],
    bins: int,
) -> list[_Node]:
    subset_size = int(forest.getFeatureSubsetStrategy())
    remaining_depth = forest.getMaxDepth()
    feature_subsets = sample_feature_subsets(
        len(thresholds), subset_size, forest.getSeed()
    )
    roots = [_Node(tree_id) for tree_id in range(forest.getNumTrees())]
    frontier, routes = roots, [[] for _ in roots]
    while frontier and remaining_depth:
        nodes_by_tree = {node.tree: [] for node in frontier}
        candidates = {
            tree_id: np.zeros((subset_size, len(routes[tree_id]) + 1), np.intp)
            for tree_id in nodes_by_tree
        }
        for node in reversed(frontier):
            nodes_by_tree[node.tree].append(node)
            candidates[node.tree][:, node.place] = next(feature_subsets)
        histograms = _tallies(blocks, routes, candidates, bins)

        frontier, remaining_depth = [], remaining_depth - 1
        for tree_id in get_tree_split_order(blocks.sparkSession, nodes_by_tree):
            best_splits = _find_best_splits(histograms[tree_id], weights)
            for node in nodes_by_tree[tree_id]:
                gain, candidate, split_bin, *node_stats = best_splits[node.place]
                (node.weights, node.draws, node.impurity), left_stats, right_stats = (
                    zip(*node_stats)
                )
                if gain > 0:
                    feature_index = int(candidates[tree_id][candidate, node.place])
                    routes[tree_id].append((node.place, feature_index, split_bin))
                    node.gain, node.split = gain, (
                        feature_index,
                        thresholds[feature_index][split_bin],
                    )
                    node.children = [
                        _Node(tree_id, node.place, *left_stats),
                        _Node(tree_id, len(routes[tree_id]), *right_stats),
                    ]
                    frontier += [child for child in node.children if child.impurity]
    return roots


def _find_best_splits(tally: np.ndarray, class_weights: np.ndarray) -> list[tuple]:
    """Return each leaf's best split as (gain, candidate index, split bin, weights, draw counts, Gini impurities).

    The last three each hold values for the parent, left child and right child. Ties resolve to the first split.
    """
    left_counts = tally.swapaxes(0, 1).cumsum(axis=2)
    parent_counts = np.broadcast_to(left_counts[:, :, -1:], left_counts.shape)
    draws = np.stack([parent_counts, left_counts, parent_counts - left_counts]).reshape(
        3, len(left_counts), -1, 2
    )
    weights = draws * class_weights
    totals = weights[..., 0] + weights[..., 1]
    with np.errstate(invalid="ignore"):
        impurity = np.where(
            totals > 0,
            1 - (weights[..., 0] / totals) ** 2 - (weights[..., 1] / totals) ** 2,
            0.0,
        )
        weighted_impurity = totals[1:] / (totals[1] + totals[2]) * impurity[1:]
    gain = np.where(
        totals.all(axis=0),
        impurity[0] - weighted_impurity[0] - weighted_impurity[1],
        -1.0,
    )
    leaf_indexes = np.arange(len(left_counts))
    best_indexes = gain.argmax(axis=1)
    node_stats = (
        weights[:, leaf_indexes, best_indexes],
        draws[:, leaf_indexes, best_indexes].sum(axis=-1),
        impurity[:, leaf_indexes, best_indexes],
    )
    split_stats = (
        gain[leaf_indexes, best_indexes],
        *np.divmod(best_indexes, tally.shape[2]),
        *(stat.swapaxes(0, 1) for stat in node_stats),
    )
    return list(zip(*(stat.tolist() for stat in split_stats)))


def _flatten_subtree(node: _Node, number: int = 0) -> list[dict]:
    """Flatten the subtree in pre-order, with IDs starting at ``number``. Merge sibling leaves of the same class."""
    row = {
        "id": number,
        "prediction": node.prediction,
        "impurity": node.impurity,
        "impurityStats": node.weights,
    }
    row |= {"rawCount": node.draws, "gain": -1.0, "leftChild": -1, "rightChild": -1}
    row["split"] = {
        "featureIndex": -1,
        "leftCategoriesOrThreshold": [],
        "numCategories": -1,
    }
    if not node.children:
        return [row]
    left = _flatten_subtree(node.children[0], number + 1)
    right = _flatten_subtree(node.children[1], number + 1 + len(left))
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [row]
    row |= {"gain": node.gain, "leftChild": left[0]["id"], "rightChild": right[0]["id"]}
    row["split"] |= {
        "featureIndex": node.split[0],
        "leftCategoriesOrThreshold": [node.split[1]],
    }
    return [row, *left, *right]


def _save_forest(
    spark: SparkSession,
    roots: list[_Node],
    forest: RandomForestClassifier,
    inputs: int,
    path: str,
) -> None:
    """Write the three tables that ``RandomForestClassificationModel.load`` reads."""
    forest_params = {
        param.name: value for param, value in forest.extractParamMap().items()
    }
    tree_params = {
        name: forest_params[name] for name in ("maxDepth", "seed", "weightCol")
    }
    common_metadata = {
        "uid": forest.uid,
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
    }
    common_metadata |= {
        "defaultParamMap": {},
        "numFeatures": inputs,
        "numClasses": 2,
        "numTrees": len(roots),
    }

    def build_metadata(model_type: str, params: dict) -> str:
        class_name = (
            f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        )
        return json.dumps({"class": class_name, "paramMap": params, **common_metadata})

    def make_writer(rows: list[dict], schema: str):
        return (
            spark.createDataFrame(pa.Table.from_pylist(rows), schema).coalesce(1).write
        )

    node_rows = [
        {"treeID": root.tree, "nodeData": row}
        for root in roots
        for row in _flatten_subtree(root)
    ]
    tree_rows = [
        {
            "treeID": root.tree,
            "metadata": build_metadata("DecisionTree", tree_params),
            "weights": 1.0,
        }
        for root in roots
    ]
    write_tasks = [
        lambda: make_writer(node_rows, _NODE_TABLE_SCHEMA).parquet(f"{path}/data"),
        lambda: make_writer(
            tree_rows, "treeID int, metadata string, weights double"
        ).parquet(f"{path}/treesMetadata"),
        lambda: make_writer(
            [{"value": build_metadata("RandomForest", forest_params)}], "value string"
        ).text(f"{path}/metadata"),
    ]
    map_concurrently(spark, lambda write: write(), write_tasks)
