"""Weekly ticket counts by card type and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import utc_date
from holdfast.operators.joins import join_null_safe, make_key_filter, join_dimension
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.versioned import InsertOnlyTable, KeyedTable
from holdfast.streaming.job import StreamJob

_GROUP_KEYS = ["week_start", "card_type", "reason"]
_COUNTS_SCHEMA = "week_start date, card_type string, reason string, ticket_count bigint, unresolved_count bigint"


class TicketMixStream(StreamJob):
    """Counts each ticket exactly once in ``weekly``, under the UTC week it was opened, however late it arrives."""

    source = "support_tickets"

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame):
        super().__init__(spark, folder)
        self.card_types = customers.select("customer_id", "card_type")
        self.tickets = InsertOnlyTable(
            spark, f"{folder}/tickets", SCHEMAS[self.source], "ticket_id"
        )
        self.weekly = KeyedTable(spark, f"{folder}/weekly", _COUNTS_SCHEMA, _GROUP_KEYS)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_df = self.tickets.insert_new(
            batch_df.filter(F.isnotnull("opened_at")), label
        )
        counts_df = (
            join_dimension(
                new_df,
                make_key_filter(new_df, "customer_id")(self.card_types),
                "customer_id",
                "left",
            )
            .withColumn("week_start", F.trunc(utc_date("opened_at"), "week"))
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.count("*").alias("opened"),
                F.count_if(F.col("resolved_flag") == 0).alias("unresolved"),
            )
        )
        increments_df = self.hold("added", counts_df)
        totals = {
            "ticket_count": F.col("opened") + F.zeroifnull("ticket_count"),
            "unresolved_count": F.col("unresolved") + F.zeroifnull("unresolved_count"),
        }
        joined_df = join_null_safe(
            increments_df, self.weekly.matching(increments_df), _GROUP_KEYS, "left"
        )
        self.weekly.upsert(joined_df.withColumns(totals), label)

    def result(self) -> DataFrame:
        return self.weekly.read()
