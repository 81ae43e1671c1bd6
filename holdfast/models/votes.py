"""Vectorised batch scoring for random forests, several times faster than row-by-row scoring."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.scratch import create_scratch_folder

# Batch scoring only suits shallow trees: it evaluates every split on every row and uses one-byte leaf indices.
MAX_BATCHED_DEPTH = 8

# A leaf is (retained weight, churned weight). An internal node appends its feature index, threshold and two subtrees.
Tree = tuple


def extract_forest_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[Tree]:
    """Return the trees as nested tuples. Their size depends on tree count and depth, not on data volume."""
    path = f"{create_scratch_folder(spark, 'trees')}/forest"
    forest.save(path)
    table = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toArrow()
    nodes = {(node["treeID"], node["id"]): node for node in table.to_pylist()}

    def build_tree(tree_id: int, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return tuple(node["impurityStats"])
        split = (
            node["split"]["featureIndex"],
            node["split"]["leftCategoriesOrThreshold"][0],
        )
        return (
            *node["impurityStats"],
            *split,
            build_tree(tree_id, node["leftChild"]),
            build_tree(tree_id, node["rightChild"]),
        )

    return [
        build_tree(tree_id, node_id)
        for tree_id, node_id in sorted(nodes)
        if node_id == 0
    ]


def truncate_tree(tree: Tree, depth: int) -> Tree:
    """Truncate ``tree`` to match the same fit stopped at ``depth``, merging same-class sibling leaves as Spark does."""
    if len(tree) == 2 or depth == 0:
        return tree[:2]
    left, right = (truncate_tree(subtree, depth - 1) for subtree in tree[4:])
    if len(left) == len(right) == 2 and (left[1] > left[0]) == (right[1] > right[0]):
        return tree[:2]
    return *tree[:4], left, right


def forest_probability(trees: Sequence[Tree], features_col: str) -> Column:
    """Return the predicted probability for the array column ``features_col``, or null for a null array.

    The result is bit-identical to Spark's own model. Executors need only NumPy and Arrow, and receive only the
    features used in splits.
    """
    split_features = sorted({0}.union(*map(_get_split_features, trees)))
    leaf_probs_by_tree = [np.array(_get_leaf_probabilities(tree)) for tree in trees]

    def get_leaf_indices(
        tree: Tree, features: dict, split_cache: dict
    ) -> tuple[np.ndarray | np.uint8, int]:
        """Return each row's leaf index, numbered left to right, and the tree's leaf count."""
        if len(tree) == 2:
            return np.uint8(0), 1
        _, _, index, threshold, left, right = tree
        if (index, threshold) not in split_cache:
            goes_left = features[index] <= threshold
            split_cache[index, threshold] = goes_left.view(np.uint8), (~goes_left).view(
                np.uint8
            )
        left_mask, right_mask = split_cache[index, threshold]
        left_indices, left_leaf_count = get_leaf_indices(left, features, split_cache)
        right_indices, right_leaf_count = get_leaf_indices(right, features, split_cache)
        leaf_indices = (right_indices + left_leaf_count) * right_mask
        if left_leaf_count > 1:
            leaf_indices += left_indices * left_mask
        return leaf_indices, left_leaf_count + right_leaf_count

    @F.arrow_udf("double")
    def probability(batch: pa.Array) -> pa.Array:
        rows = (
            batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(split_features))
        )
        features = dict(zip(split_features, np.ascontiguousarray(rows.T)))
        split_cache = {}
        votes = np.zeros((len(rows), 2))
        for tree, leaf_probs in zip(trees, leaf_probs_by_tree):
            votes += leaf_probs.take(
                get_leaf_indices(tree, features, split_cache)[0], axis=0
            )
        null_mask = batch.is_null().to_numpy(zero_copy_only=False)
        probabilities = np.zeros(len(batch))
        probabilities[~null_mask] = votes[:, 1] / votes.sum(axis=1)
        return pa.array(probabilities, mask=null_mask)

    elements = ", ".join(f"{features_col}[{index}]" for index in split_features)
    return probability(F.when(F.isnotnull(features_col), F.expr(f"array({elements})")))


def _get_split_features(tree: Tree) -> set[int]:
    return set(tree[2:3]).union(*map(_get_split_features, tree[4:]))


def _get_leaf_probabilities(tree: Tree) -> list[list[float]]:
    if len(tree) == 2:
        return [[weight / (sum(tree) or 1) for weight in tree]]
    return [
        leaf_probs
        for subtree in tree[4:]
        for leaf_probs in _get_leaf_probabilities(subtree)
    ]
