"""Streaming merge of feed corrections into the statements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.feed.merge import merge_feed, open_statement_table, get_latest_versions
from holdfast.feed.validation import validate
from holdfast.operators.joins import join_dimension
from holdfast.sources.literal import literal_frame
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.scratch import materialize
from holdfast.sources.versioned import InsertOnlyTable, KeyedTable
from holdfast.streaming.job import StreamJob


class FeedMergeStream(StreamJob):
    """Merges incoming feed rows into ``statements``, which is initialised from ``activity``.

    Valid rows are stored in ``versions`` and invalid rows in ``quarantine``. A version is applied only if it is newer
    than the statement's entry in ``winners``, so a stale version that arrives late cannot undo a correction or void.
    """

    source = "activity_feed"

    def __init__(self, spark: SparkSession, folder: str, activity: DataFrame):
        super().__init__(spark, folder)
        empty_result = validate(literal_frame(spark, [], SCHEMAS[self.source]))
        self.versions = InsertOnlyTable(
            spark, f"{folder}/versions", empty_result.accepted.schema, "feed_id"
        )
        self.quarantine = InsertOnlyTable(
            spark, f"{folder}/quarantine", empty_result.rejected.schema, "feed_id"
        )
        self.winners = KeyedTable(
            spark, f"{folder}/winners", empty_result.accepted.schema, ["statement_id"]
        )
        self.original_ids = activity.select("statement_id")
        self.statements = open_statement_table(activity, f"{folder}/statements")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        accepted_df, rejected_df = validate(batch_df)
        self.quarantine.insert_new(rejected_df, label)
        new_df = self.versions.insert_new(accepted_df, label)
        latest_df = self.winners.upsert(
            get_latest_versions(new_df.unionByName(self.winners.matching(new_df))),
            label,
        )
        merge_feed(self.statements, latest_df, label)

    def result(self) -> DataFrame:
        """Return the merge outcome and current values for each statement in the feed."""
        counts_df = materialize(
            self.versions.read()
            .groupBy("statement_id")
            .agg(F.count("*").alias("versions"))
        )
        latest_df = self.winners.read().selectExpr(
            "statement_id", "feed_id AS winning_feed_id", "voided_flag"
        )
        voided = F.col("voided_flag") == 1
        existed = F.col("existed")
        outcome = (
            F.when(voided & existed, "removed")
            .when(voided, "ignored")
            .when(existed, "replaced")
            .otherwise("inserted")
        )
        value_columns = ("customer_id", "activity_month", "total_spend")
        preexisting_ids = join_dimension(
            self.original_ids, counts_df, "statement_id", "left_semi"
        ).distinct()
        return (
            counts_df.join(latest_df, "statement_id")
            .join(
                preexisting_ids.withColumn("existed", F.lit(True)),
                "statement_id",
                "left",
            )
            .join(self.statements.matching(counts_df), "statement_id", "left")
            .select(
                "statement_id",
                "versions",
                "winning_feed_id",
                outcome.alias("outcome"),
                *value_columns,
            )
        )
