"""Alerts on two consecutive spend declines, re-evaluated when late statements arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.analysis.spend import with_decline_flag
from holdfast.functions.risk import is_strictly_decreasing
from holdfast.operators.joins import HOT_KEY_ROWS, find_hot_keys, isin_null_safe
from holdfast.operators.ranking import first_n_per_key
from holdfast.sources.versioned import InsertOnlyTable, KeyedTable
from holdfast.streaming.job import StreamJob

_KEY_SCHEMA = "statement_id bigint, customer_id bigint, activity_month date"
_STATEMENT_SCHEMA = f"{_KEY_SCHEMA}, total_spend decimal(18,2)"
_AMOUNT_COLUMNS = ("spend_2_months_ago", "spend_1_month_ago", "spend_this_month")
_ALERT_SCHEMA = ", ".join(
    [_KEY_SCHEMA, *(f"{name} decimal(18,2)" for name in _AMOUNT_COLUMNS)]
)


class DeclineAlertStream(StreamJob):
    """Maintains one row in ``alerts`` per statement that ends two consecutive spend declines, in date order.

    A late statement can fall anywhere in the sequence, so every dated amount is retained in ``history``, bucketed
    by customer. A customer with ``pooled_rows`` rows in one batch is a hot key that would skew those buckets, so
    their rows go to ``pooled``, bucketed by statement. Hot keys are re-evaluated in slices, and only from their
    earliest date in the batch. All other customers in the batch are evaluated in a single shuffle.
    """

    source = "monthly_activity"

    def __init__(
        self, spark: SparkSession, folder: str, pooled_rows: int = HOT_KEY_ROWS
    ):
        super().__init__(spark, folder)
        self.pooled_rows = pooled_rows
        self.history = InsertOnlyTable(
            spark, f"{folder}/history", _STATEMENT_SCHEMA, "customer_id"
        )
        self.pooled = InsertOnlyTable(
            spark, f"{folder}/pooled", _STATEMENT_SCHEMA, "statement_id"
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, ["statement_id"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        dated_df = batch_df.filter(F.isnotnull("activity_month")).select(
            *self.history.schema.names
        )
        hot_keys = find_hot_keys(
            dated_df.unionByName(self.pooled.read()), "customer_id", self.pooled_rows
        )
        is_hot_key = isin_null_safe("customer_id", hot_keys)
        affected_df = self.hold("assessed", self._affected_by(dated_df, ~is_hot_key))
        new_df = affected_df.filter("is_new").withColumnRenamed(
            "spend_this_month", "total_spend"
        )
        self.history.append(new_df, label)
        if hot_keys:
            hot_df = self.hold("reopened", self._reopened_by(dated_df, is_hot_key))
            self.pooled.append(hot_df.filter("is_new"), label)
            affected_df = affected_df.unionByName(
                with_decline_flag(hot_df)
                .filter("reopened")
                .select(*affected_df.columns)
            )

        # A new statement has no existing alert to retract.
        is_declining = is_strictly_decreasing(*map(F.col, _AMOUNT_COLUMNS)).eqNullSafe(
            True
        )
        candidates_df = affected_df.filter(is_declining | ~F.col("is_new"))
        if hot_keys:
            candidates_df = self.hold("candidates", candidates_df)
        prior_df = self.alerts.matching(candidates_df).select(
            "statement_id", F.struct(*_AMOUNT_COLUMNS).alias("before")
        )
        joined_df = candidates_df.join(prior_df, "statement_id", "left")
        changed_df = joined_df.filter(
            ~F.when(is_declining, F.struct(*_AMOUNT_COLUMNS)).eqNullSafe(
                F.col("before")
            )
        )
        self.alerts.upsert(changed_df, label, delete_when=~is_declining)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _affected_by(self, dated_df: DataFrame, predicate: Column) -> DataFrame:
        """Return each incoming statement matching ``predicate`` and the next two, with their three spend amounts."""
        dated_df = dated_df.filter(predicate)
        stored_df = self.history.matching(dated_df).unionByName(
            self.pooled.read().filter(predicate)
        )
        union_df = stored_df.withColumn("is_new", F.lit(False)).unionByName(
            dated_df.withColumn("is_new", F.lit(True))
        )
        dedup_keys = ("activity_month", "statement_id", "total_spend")
        window = Window.partitionBy("customer_id").orderBy(*dedup_keys, "is_new")

        def has_duplicate(offset: int) -> Column:
            same_month, same_id, same_spend = (
                F.lag(c, offset).over(window).eqNullSafe(F.col(c)) for c in dedup_keys
            )
            return same_month & same_id & same_spend

        # The stored row sorts first among duplicates, so it is the one kept.
        flagged_df = union_df.withColumns(
            {
                "is_copy": has_duplicate(1),
                "arrived": F.col("is_new") | has_duplicate(-1),
            }
        )
        amounts = [
            F.lag("total_spend", 2).over(window),
            F.lag("total_spend").over(window),
            F.col("total_spend"),
        ]
        is_affected = (
            F.col("arrived")
            | F.lag("arrived").over(window)
            | F.lag("arrived", 2).over(window)
        )
        return (
            flagged_df.filter(~F.col("is_copy"))
            .withColumns(
                {**dict(zip(_AMOUNT_COLUMNS, amounts)), "affected": is_affected}
            )
            .filter("affected")
            .select(*self.alerts.schema.names, "is_new")
        )

    def _reopened_by(self, dated_df: DataFrame, predicate: Column) -> DataFrame:
        """Return the statements to re-evaluate (flagged ``reopened``) and the two preceding them per customer.

        ``predicate`` should select only a few customers.
        """
        dated_df = dated_df.filter(predicate)
        cutoffs_df = F.broadcast(
            dated_df.groupBy("customer_id").agg(F.min("activity_month").alias("since"))
        )
        stored_df = (
            self.history.read()
            .unionByName(self.pooled.read())
            .filter(predicate)
            .join(cutoffs_df, "customer_id")
        )
        stored_df = stored_df.withColumns(
            {
                "reopened": F.col("activity_month") >= F.col("since"),
                "is_new": F.lit(False),
            }
        )
        # Each statement to re-evaluate gets its own group, so the top-2 limit applies only to earlier statements.
        grouped_df = stored_df.withColumn(
            "own_group", F.when(F.col("reopened"), F.col("statement_id"))
        )
        newest_first = [F.desc("activity_month"), F.desc("statement_id")]
        pruned_df = first_n_per_key(
            grouped_df, ["customer_id", "own_group"], newest_first, 2
        ).drop("since", "own_group")
        union_df = pruned_df.unionByName(
            dated_df.withColumns({"reopened": F.lit(True), "is_new": F.lit(True)})
        )
        return union_df.groupBy(*dated_df.columns, "reopened").agg(
            F.bool_and("is_new").alias("is_new")
        )
