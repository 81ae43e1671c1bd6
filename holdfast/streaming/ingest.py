"""Exactly-once ingestion of statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import calendar_months, month_start, utc_date
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.versioned import InsertOnlyTable
from holdfast.streaming.job import StreamJob

# A statement is normally posted in the month after the one that it covers.
LATE_AFTER_MONTHS = 2


class ActivityIngest(StreamJob):
    """Ingests rows into ``statements``, deduplicating by statement id however late or often they arrive."""

    source = "monthly_activity"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.statements = InsertOnlyTable(
            spark, f"{folder}/statements", SCHEMAS[self.source], "statement_id"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.statements.insert_new(batch_df, label)

    def result(self) -> DataFrame:
        """Return the statement count, total spend and late count per month, for reconciliation with the source."""
        delay_months = calendar_months("activity_month", utc_date("posted_at"))
        by_month = self.statements.read().groupBy(
            month_start("activity_month").alias("month")
        )
        return by_month.agg(
            F.count("*").alias("statements"),
            F.sum("total_spend").alias("total_spend"),
            F.count_if(delay_months >= LATE_AFTER_MONTHS).alias("late_statements"),
        )
