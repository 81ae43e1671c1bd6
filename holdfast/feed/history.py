"""Statement version history (SCD Type 2), for auditing corrections and reproducing earlier figures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.ranking import first_n_per_key
from holdfast.sources.versioned import KeyedTable

_VALUES = (
    "customer_id",
    "activity_month",
    "total_spend",
    "transaction_count",
    "rewards_redeemed_flag",
    "customer_support_calls",
    "late_payment_flag",
)


def open_history(activity: DataFrame, path: str) -> KeyedTable:
    """Open the history table at ``path``. The first call loads each statement in ``activity`` as version 1."""
    initial_versions = activity.dropDuplicates(["statement_id"]).select(
        "statement_id",
        F.lit(1).alias("version"),
        F.lit(None).cast("long").alias("feed_id"),
        *_VALUES,
        F.lit(0).alias("is_void"),
        F.col("posted_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    history = KeyedTable(
        activity.sparkSession, path, initial_versions.schema, ["statement_id"]
    )
    if not history.version():
        history.upsert(initial_versions, "initial")
    return history


def append_versions(history: KeyedTable, accepted: DataFrame) -> None:
    """Add the accepted rows of a delivery to the history in one atomic commit.

    A late-arriving version can fall between existing ones, so version numbers and validity ranges are recomputed
    for the delivered statements only. The operation is idempotent and independent of delivery order.
    """
    existing = history.matching(accepted).drop("version", "valid_to")
    is_void = F.col("voided_flag").eqNullSafe(1).cast("int")
    incoming = accepted.withColumns(
        {"is_void": is_void, "valid_from": F.col("sent_at")}
    ).select(*existing.columns)
    versions = existing.unionByName(incoming).dropDuplicates(
        ["statement_id", "feed_id"]
    )
    window = Window.partitionBy("statement_id").orderBy(
        F.isnotnull("feed_id"), "valid_from", "feed_id"
    )
    version_columns = {
        "version": F.row_number().over(window),
        "valid_to": F.lead("valid_from").over(window),
    }
    history.upsert(versions.withColumns(version_columns))


def statements_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest version of each statement at ``as_of``, omitting statements where that version is void."""
    latest = first_n_per_key(
        history.filter(F.col("valid_from") <= as_of),
        ["statement_id"],
        [F.desc("version")],
        1,
    )
    return latest.filter(F.col("is_void") == 0).select(
        "statement_id", *_VALUES, F.col("valid_from").alias("posted_at")
    )
