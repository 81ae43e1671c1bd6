"""Streaming jobs that maintain each customer's rule-based risk segment or churn score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.analysis.segments import risk_segments, rule_measures
from holdfast.features.activity import activity_measures
from holdfast.features.table import customer_features
from holdfast.functions.risk import DEFAULT_RULE, RiskRule
from holdfast.models.model import ChurnModel
from holdfast.operators.history import depth, get_latest_statements
from holdfast.operators.joins import make_key_filter
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.versioned import KeyedTable
from holdfast.streaming.job import StreamJob

_STATEMENT_SCHEMA = StructType(
    [field for field in SCHEMAS["monthly_activity"] if field.name != "posted_at"]
)
_SEGMENT_SCHEMA = (
    "customer_id bigint, spend_last_3_months decimal(28,2), rewards_redeemed_last_3_months bigint, "
    "support_calls_last_3_months bigint, risk_segment string"
)
_SCORE_SCHEMA = (
    "customer_id bigint, spend_trend_ratio double, scored int, churn_probability double"
)


class RecentStatements:
    """Stores the latest ``keep`` statements per customer by date, regardless of arrival order.

    An evicted statement can never qualify again, so no other state is needed, even for a pooled account.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int):
        self.table = KeyedTable(spark, path, _STATEMENT_SCHEMA, ["customer_id"])
        self.keep = keep

    def advance(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Merge a batch into the state and return the latest statements for the customers in that batch."""
        candidates_df = self.table.matching(batch_df).unionByName(
            batch_df.select(*_STATEMENT_SCHEMA.names)
        )
        return self.table.upsert(get_latest_statements(candidates_df, self.keep), label)


class RiskSegmentStream(StreamJob):
    """Keeps ``segments`` equal to the batch report over all statements received so far."""

    source = "monthly_activity"

    def __init__(self, spark: SparkSession, folder: str, rule: RiskRule = DEFAULT_RULE):
        super().__init__(spark, folder)
        self.rule = rule
        self.recent = RecentStatements(
            spark, f"{folder}/recent", depth(rule_measures(rule))
        )
        self.segments = KeyedTable(
            spark, f"{folder}/segments", _SEGMENT_SCHEMA, ["customer_id"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.segments.upsert(
            risk_segments(self.recent.advance(batch_df, label), self.rule), label
        )

    def result(self) -> DataFrame:
        return self.segments.read()


class ChurnScoreStream(StreamJob):
    """Rescores a customer in ``scores`` whenever one of their statements arrives.

    The first run saves ``model`` in the job's folder and every run scores with that copy, so the table never
    mixes scores from different models.
    """

    source = "monthly_activity"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        model: ChurnModel | None = None,
    ):
        super().__init__(spark, folder)
        model_path = f"{folder}/model"
        if model and not ChurnModel.is_saved(spark, model_path):
            model.save(model_path)
        self.model = ChurnModel.load(spark, model_path)
        self.customers = customers
        self.recent = RecentStatements(
            spark, f"{folder}/recent", depth(activity_measures())
        )
        self.scores = KeyedTable(
            spark, f"{folder}/scores", _SCORE_SCHEMA, ["customer_id"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        recent = self.recent.advance(batch_df, label)
        scored = self.model.score(
            customer_features(
                recent, make_key_filter(recent, "customer_id")(self.customers)
            )
        )
        self.scores.upsert(
            scored.withColumn("scored", F.isnotnull("churn_probability").cast("int")),
            label,
        )

    def result(self) -> DataFrame:
        return self.scores.read()
