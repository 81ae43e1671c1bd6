"""Parse a raw delivery into typed rows and quarantine the invalid ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.parsing import parse_amount, parse_date
from holdfast.session import map_concurrently
from holdfast.sources.namespaces import Namespace

ACCEPTED_TABLE = "feed_accepted"
QUARANTINE_TABLE = "feed_quarantine"

_FLAGS = ("rewards_redeemed_flag", "late_payment_flag", "voided_flag")
_COUNTS = ("transaction_count", "customer_support_calls")


class Delivery(NamedTuple):
    """A validated delivery: fully typed accepted rows, and rejected rows with their raw text and ``reject_reason``."""

    accepted: DataFrame
    rejected: DataFrame


def validate(feed: DataFrame) -> Delivery:
    """Parse month and amount, and reject invalid rows with their first failed check. Malformed text never raises."""
    parsed = feed.withColumns(
        {
            "activity_month": parse_date("activity_month"),
            "total_spend": parse_amount("total_spend"),
            "raw_activity_month": F.col("activity_month"),
            "raw_total_spend": F.col("total_spend"),
        }
    )
    reason = (
        F.when(F.isnull("statement_id") | F.isnull("customer_id"), "missing_id")
        .when(F.isnull("activity_month"), "bad_month")
        .when(F.isnull("total_spend") & F.isnotnull("raw_total_spend"), "bad_spend")
        .when(F.least(*_COUNTS) < 0, "bad_count")
        .when((F.least(*_FLAGS) < 0) | (F.greatest(*_FLAGS) > 1), "bad_flag")
    )
    validated = parsed.withColumn("reject_reason", reason)
    is_valid = F.isnull("reject_reason")
    return Delivery(
        validated.filter(is_valid).select(*feed.columns), validated.filter(~is_valid)
    )


def store_delivery(feed: DataFrame, outputs: Namespace) -> Delivery:
    """Validate ``feed``, write the deduplicated accepted and rejected rows to ``outputs``, and read them back."""

    def store_table(named_df: tuple[str, DataFrame]) -> DataFrame:
        name, df = named_df
        outputs.write(df.distinct(), name)
        return outputs.read(name, df.schema)

    return Delivery(
        *map_concurrently(
            outputs.spark,
            store_table,
            zip((ACCEPTED_TABLE, QUARANTINE_TABLE), validate(feed)),
        )
    )


def validation_report(delivery: Delivery) -> DataFrame:
    """Return each row's ids, parsed month and amount, and reject reason (null if accepted)."""
    rows = delivery.accepted.unionByName(delivery.rejected, allowMissingColumns=True)
    return rows.select(
        "feed_id",
        "statement_id",
        "customer_id",
        "activity_month",
        "total_spend",
        "reject_reason",
    )
