"""Feed jobs over a folder of Parquet tables. Each job works on copies in a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features.table import FEATURE_SOURCES, FEATURE_TABLE_NAME
from holdfast.feed.history import open_history, append_versions
from holdfast.feed.merge import apply_delivery, open_statement_table
from holdfast.feed.refresh import refresh_features
from holdfast.feed.validation import store_delivery, validation_report
from holdfast.sources.namespaces import Folder, load_table, load_tables
from holdfast.sources.scratch import create_scratch_folder


def activity_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed feed rows, with a reject reason for those that were quarantined."""
    outputs = Folder(spark, create_scratch_folder(spark, "delivery"))
    return validation_report(
        store_delivery(load_table(spark, data_dir, "activity_feed"), outputs)
    )


def activity_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the statements and return the result."""
    activity, feed = load_tables(spark, data_dir, "monthly_activity", "activity_feed")
    folder = create_scratch_folder(spark, "merge")
    statements = open_statement_table(activity, f"{folder}/statements")
    apply_delivery(statements, feed, Folder(spark, folder))
    return statements.read()


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, merge the feed, then refresh the features of the affected customers."""
    activity, customers, labels, feed = load_tables(
        spark, data_dir, *FEATURE_SOURCES, "activity_feed"
    )
    folder = create_scratch_folder(spark, "refresh")
    statements = open_statement_table(activity, f"{folder}/statements")
    refresh_features(statements, customers, labels, f"{folder}/{FEATURE_TABLE_NAME}")
    apply_delivery(statements, feed, Folder(spark, folder))
    return refresh_features(
        statements, customers, labels, f"{folder}/{FEATURE_TABLE_NAME}"
    ).read()


def statement_history_job(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Ingest the feed in batches with overlapping time ranges and return the full statement version history."""
    activity, feed = load_tables(spark, data_dir, "monthly_activity", "activity_feed")
    folder = create_scratch_folder(spark, "history")
    history = open_history(activity, f"{folder}/history")
    for batch_id in range(deliveries):
        batch = feed.filter(F.pmod("feed_id", F.lit(deliveries)) == batch_id)
        append_versions(
            history,
            store_delivery(
                batch, Folder(spark, f"{folder}/deliveries/{batch_id}")
            ).accepted,
        )
    return history.read()
