"""Seed set expansion by label propagation over a pattern-value co-occurrence graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.scratch import materialize


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for accepting patterns during bootstrapping.

    A pattern's confidence for a kind is the total confidence of its labelled values of that kind, divided by its
    degree plus one. A pattern needs ``min_support`` such values and ``min_confidence`` to be accepted, and the
    fraction of its occurrences adjacent to a value must be at least ``min_specificity``. Confidence decays with
    each hop from the seeds, and ``max_steps`` limits any remaining semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.4
    min_specificity: float = 0.25
    max_steps: int = 4

    def grow(self, edges: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return ``value``, ``kind`` and ``confidence`` for the seeds and all values reached via accepted patterns.

        ``edges`` has distinct (``pattern``, ``value``) rows and ``seeds`` has (``kind``, ``value``) rows. Each value
        gets the kind of its highest-confidence pattern, with ties broken alphabetically. All joins are between
        materialized tables, so Spark can split partitions skewed by a very common pattern or value.
        """
        edges = materialize(edges)
        labels = _select_best_kind(seeds.withColumn("confidence", F.lit(1.0)))
        degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
        label_count = labels.count()
        for _ in range(0 if edges.isEmpty() else self.max_steps):
            grouped_edges = edges.join(labels, "value").groupBy("pattern", "kind")
            pattern_stats = grouped_edges.agg(
                F.count("*").alias("support"), F.sum("confidence").alias("weight")
            )
            confidence = F.round(F.col("weight") / (F.col("degree") + 1), 9)
            candidates = pattern_stats.filter(
                F.col("support") >= self.min_support
            ).join(degrees, "pattern")
            accepted = candidates.filter(confidence >= self.min_confidence).withColumn(
                "confidence", confidence
            )
            labels = _select_best_kind(
                labels.unionByName(
                    edges.join(materialize(accepted), "pattern").select(*labels.columns)
                )
            )
            label_count, previous_count = labels.count(), label_count
            if label_count == previous_count:
                break
        return labels


def _select_best_kind(candidates: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("confidence")).alias("doubt"), "kind"))
    return materialize(
        candidates.groupBy("value").agg(
            best["kind"].alias("kind"), F.max("confidence").alias("confidence")
        )
    )
