"""Entry points that backfill each streaming job in a scratch folder from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.features.table import FEATURE_SOURCES, materialized_features
from holdfast.models.dataset import prepare_model_data
from holdfast.models.training import fit_logistic
from holdfast.sources.namespaces import load_table, load_tables
from holdfast.sources.scratch import create_scratch_folder
from holdfast.streaming.alerts import DeclineAlertStream
from holdfast.streaming.customers import ChurnScoreStream, RiskSegmentStream
from holdfast.streaming.feed import FeedMergeStream
from holdfast.streaming.ingest import ActivityIngest
from holdfast.streaming.replay import backfill
from holdfast.streaming.tickets import TicketMixStream


def stream_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every statement exactly once and return a monthly summary of the table."""
    job = ActivityIngest(spark, create_scratch_folder(spark, "ingest"))
    return backfill(job, load_table(spark, data_dir, job.source))


def stream_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's risk segment after processing all statements."""
    job = RiskSegmentStream(spark, create_scratch_folder(spark, "segments"))
    return backfill(job, load_table(spark, data_dir, job.source))


def stream_decline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declining-spend alerts that remain active after processing all statements."""
    job = DeclineAlertStream(spark, create_scratch_folder(spark, "alerts"))
    return backfill(job, load_table(spark, data_dir, job.source), arrival="posted_at")


def stream_ticket_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly ticket counts by card type and reason after processing all tickets."""
    tickets, customers = load_tables(spark, data_dir, "support_tickets", "customers")
    return backfill(
        TicketMixStream(spark, create_scratch_folder(spark, "tickets"), customers),
        tickets,
    )


def stream_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge outcome for each statement in the feed after processing all its versions."""
    feed, activity = load_tables(spark, data_dir, "activity_feed", "monthly_activity")
    return backfill(
        FeedMergeStream(spark, create_scratch_folder(spark, "feed"), activity), feed
    )


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression model, then return each customer's score after processing all statements."""
    activity, customers, labels = load_tables(spark, data_dir, *FEATURE_SOURCES)
    data = prepare_model_data(materialized_features(activity, customers, labels))
    model = fit_logistic(data.train, data.encoding)
    return backfill(
        ChurnScoreStream(
            spark, create_scratch_folder(spark, "scoring"), customers, model
        ),
        activity,
    )
