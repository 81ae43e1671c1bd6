"""Entry points that run each report with default settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.analysis import churn, estimates, quality, rfm, spend, timeline
from holdfast.operators.history import get_latest_statements
from holdfast.sources.namespaces import load_table, load_tables, open_namespace
from holdfast.sources.schemas import INPUT_TABLES


def preview_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary statements as a preview."""
    return open_namespace(spark, data_dir).read("monthly_activity").limit(5)


def latest_n_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest six statements, the only ones used to build features."""
    return get_latest_statements(
        load_table(spark, data_dir, "monthly_activity")
    ).select(
        "customer_id",
        "month_rank",
        "statement_id",
        "activity_month",
        "total_spend",
        "transaction_count",
        "rewards_redeemed_flag",
        "customer_support_calls",
        "late_payment_flag",
    )


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input tables for nulls, duplicates, multiple statements per month and unmatched customers."""
    return quality.input_quality_audit(
        open_namespace(spark, data_dir).load_all(INPUT_TABLES)
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose churn flag in the customers table does not match their label."""
    return quality.label_agreement(
        *load_tables(spark, data_dir, "customers", "churn_labels")
    )


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned and retained customers."""
    return churn.churn_distribution(load_table(spark, data_dir, "customers"))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each card type."""
    return churn.churn_rate_by_segment(load_table(spark, data_dir, "customers"))


def churn_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag states whose churn rate differs significantly from the portfolio rate."""
    return churn.churn_rate_intervals(load_table(spark, data_dir, "customers"))


def churn_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by card type, state and age band, with all subtotals."""
    return churn.churn_rate_cube(load_table(spark, data_dir, "customers"))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly survival estimates for each signup-year cohort."""
    return churn.signup_cohort_retention(
        *load_tables(spark, data_dir, "customers", "churn_labels")
    )


def mom_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's change in spend from the previous statement."""
    return spend.mom_spend_change(load_table(spark, data_dir, "monthly_activity"))


def declining_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statements where spend has decreased twice in a row."""
    return spend.declining_spend(load_table(spark, data_dir, "monthly_activity"))


def spend_decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of decreasing spend, with their length and start and end amounts."""
    return spend.spend_decline_streaks(load_table(spark, data_dir, "monthly_activity"))


def spend_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average spend at each of the latest six statements for churned and retained customers."""
    return spend.spend_trajectory(
        *load_tables(spark, data_dir, "monthly_activity", "churn_labels")
    )


def nth_top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers ranked third by lifetime spend within their card type."""
    return spend.nth_top_spender(
        *load_tables(spark, data_dir, "customers", "monthly_activity")
    )


def activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing calendar months within each customer's history."""
    return spend.activity_gaps(load_table(spark, data_dir, "monthly_activity"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartile scores for recency, frequency and monetary value."""
    return rfm.rfm_report(load_table(spark, data_dir, "monthly_activity"))


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quartiles, giving tied values the same score."""
    return rfm.rfm_scores_approx(load_table(spark, data_dir, "monthly_activity"))


def rfm_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers for each combination of RFM scores."""
    return rfm.rfm_segment_distribution(
        rfm.rfm_scores(load_table(spark, data_dir, "monthly_activity"))
    )


def rfm_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate and churned customers' spend for each RFM dimension and score."""
    activity, labels = load_tables(spark, data_dir, "monthly_activity", "churn_labels")
    return rfm.rfm_churn_rates(rfm.rfm_scores(activity), labels)


def monthly_portfolio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer counts and spend by calendar month for churned and retained customers."""
    return timeline.monthly_portfolio_trend(
        *load_tables(spark, data_dir, "monthly_activity", "churn_labels")
    )


def pre_churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer behaviour over the six months leading up to churn."""
    return timeline.pre_churn_signals(
        *load_tables(spark, data_dir, "monthly_activity", "churn_labels")
    )


def decline_warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lead time of the declining-spend flag and count the churned customers it misses."""
    return timeline.decline_warning_lead_time(
        *load_tables(spark, data_dir, "monthly_activity", "churn_labels")
    )


def spend_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend percentiles per card type and month."""
    return estimates.spend_quantiles(
        *load_tables(spark, data_dir, "monthly_activity", "customers")
    )


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customer counts per card type and month, quarter or year."""
    return estimates.active_customers(
        *load_tables(spark, data_dir, "monthly_activity", "customers")
    )


def pooled_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs with a disproportionate share of statements or tickets (heavy hitters)."""
    return estimates.find_heavy_hitters(
        open_namespace(spark, data_dir).load_all(
            ["monthly_activity", "support_tickets"]
        )
    )
