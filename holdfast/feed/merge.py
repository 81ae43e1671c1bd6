"""Merge feed deliveries into the statement table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.feed.validation import Delivery, store_delivery
from holdfast.operators.ranking import first_n_per_key
from holdfast.sources.namespaces import Namespace
from holdfast.sources.versioned import KeyedTable, choose_bucket_count


def open_statement_table(activity: DataFrame, path: str) -> KeyedTable:
    """Open the mutable statement table at ``path``. The first call loads ``activity``, deduplicated by statement id."""
    table = KeyedTable(activity.sparkSession, path, activity.schema, ["statement_id"])
    if not table.version():
        table.buckets = choose_bucket_count(table.spark, activity.count())
        table.upsert_one_per_key(activity, "initial")
    return table


def get_latest_versions(accepted: DataFrame) -> DataFrame:
    """Return the latest version of each statement by ``sent_at``, breaking ties by highest ``feed_id``."""
    return first_n_per_key(
        accepted, ["statement_id"], [F.desc("sent_at"), F.desc("feed_id")], 1
    )


def merge_feed(statements: KeyedTable, accepted: DataFrame, label: str = "") -> None:
    """Upsert the statements in ``accepted`` and delete the voided ones in one atomic commit.

    Each feed row is a complete statement, so existing rows are never read: the cost depends only on the
    size of the feed, and the merge is idempotent.
    """
    latest = get_latest_versions(accepted).withColumnRenamed("sent_at", "posted_at")
    statements.upsert(latest, label, delete_when=F.col("voided_flag") == 1)


def apply_delivery(
    statements: KeyedTable, feed: DataFrame, outputs: Namespace
) -> Delivery:
    """Validate a raw delivery, store its accepted and rejected rows in ``outputs``, and merge the accepted rows."""
    delivery = store_delivery(feed, outputs)
    merge_feed(statements, delivery.accepted)
    return delivery
