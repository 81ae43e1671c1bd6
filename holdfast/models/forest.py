"""Inspect a fitted random forest: tree summaries and the decision path to each leaf."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from holdfast.models.model import ChurnModel
from holdfast.sources.literal import literal_frame
from holdfast.sources.scratch import create_scratch_folder


class Condition(NamedTuple):
    """The interval ``above < value <= up_to`` for a feature, and the fraction of training weight passing its splits."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf with one condition per feature on its decision path, ordered by each feature's first split."""

    tree: int
    depth: int
    probability: float
    conditions: dict[int, Condition]


def extract_forest_leaves(
    spark: SparkSession, forest: ChurnModel, path: str | None = None
) -> list[Leaf]:
    """Save the forest to ``path`` or a scratch folder, and read its leaves from the saved node table.

    The number of nodes collected to the driver is bounded by tree count and depth, regardless of data size.
    """
    classifier_path = forest.save(path or create_scratch_folder(spark, "forest"))
    nodes_df = spark.read.parquet(f"{classifier_path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.impurityStats[1] AS churned_weight",
        "nodeData.impurityStats[0] + nodeData.impurityStats[1] AS weight",
    )
    nodes = {(row.tree, row.node): row for row in nodes_df.collect()}
    roots = (nodes[key] for key in sorted(nodes) if key[1] == 0)
    return [leaf for root in roots for leaf in _iter_leaves(root, nodes, 0, {})]


def _iter_leaves(
    node: Row,
    nodes: Mapping[tuple[int, int], Row],
    depth: int,
    conditions: dict[int, Condition],
) -> Iterator[Leaf]:
    if node.left < 0:
        yield Leaf(
            node.tree,
            depth,
            node.churned_weight / node.weight if node.weight else 0.0,
            conditions,
        )
        return
    lower, upper, weight_fraction = conditions.get(node.feature, Condition())
    child_bounds = {
        node.left: (lower, min(upper, node.threshold)),
        node.right: (max(lower, node.threshold), upper),
    }
    for child_id, bounds in child_bounds.items():
        child = nodes[node.tree, child_id]
        child_condition = Condition(
            *bounds, weight_fraction * child.weight / node.weight
        )
        yield from _iter_leaves(
            child, nodes, depth + 1, {**conditions, node.feature: child_condition}
        )


def summarize_trees(
    spark: SparkSession, forest: ChurnModel, path: str | None = None
) -> DataFrame:
    """Return each tree's depth, leaf count and root split feature. Also saves the forest for later scoring."""
    leaves = extract_forest_leaves(spark, forest, path)
    leaf_counts = Counter(leaf.tree for leaf in leaves)
    deepest_leaves = {
        leaf.tree: leaf
        for leaf in sorted(leaves, key=lambda leaf: (leaf.tree, leaf.depth))
    }
    feature_names = forest.encoding.names
    rows = [
        (
            tree_id + 1,
            leaf.depth,
            leaf_counts[tree_id],
            next((feature_names[index] for index in leaf.conditions), None),
        )
        for tree_id, leaf in deepest_leaves.items()
    ]
    return literal_frame(
        spark, rows, "tree_index int, depth int, leaves int, root_feature string"
    )
