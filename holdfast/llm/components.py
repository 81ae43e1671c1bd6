"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` is a two-column edge list. In each iteration, a node picks its smallest neighbour as its parent,
    reassigns its other edges to that parent and points to its grandparent, so the iteration count is logarithmic
    in the longest path. Parents are computed by partial aggregation and attached by plain joins of materialized
    tables, which Spark can split when a high-degree node causes skew. No task ever collects a whole component.
    """
    edges = materialize(
        pairs.select(*_orient_edge(*pairs.columns))
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )
    while True:
        parents = materialize(
            edges.groupBy("node").agg(
                F.min("root").alias("parent"), F.count("*").alias("links")
            )
        )
        grandparents = parents.select(
            F.col("node").alias("root"), F.col("parent").alias("onward")
        )
        if (
            parents.filter(F.col("links") > 1).isEmpty()
            and edges.join(grandparents, "root", "left_semi").isEmpty()
        ):
            return edges
        joined = edges.join(parents, "node").join(grandparents, "root", "left")
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        updated_edges = joined.select(*_orient_edge(src, F.coalesce("onward", "root")))
        edges = materialize(
            updated_edges.filter(F.col("node") != F.col("root")).distinct()
        )


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]
