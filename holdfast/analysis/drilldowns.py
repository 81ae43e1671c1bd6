"""Drill-down queries for the rows, totals and ranks underlying the reports.

Each query reads a directory of Parquet tables and is short enough to use as a template for ad hoc analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.analysis.rfm import DEFAULT_AS_OF
from holdfast.analysis.spend import lifetime_spend, with_lagged_spend
from holdfast.analysis.tickets import ticket_summary
from holdfast.functions.arithmetic import quotient, ratio_or_default, rounded_quotient
from holdfast.functions.dates import month_start, utc_date, whole_months
from holdfast.functions.draws import seeded_uniform
from holdfast.functions.parsing import parse_date
from holdfast.functions.risk import DEFAULT_RULE
from holdfast.operators.joins import join_dimension
from holdfast.operators.ranking import (
    descending_sort_key,
    with_dense_rank,
    with_row_number,
)
from holdfast.operators.summaries import (
    SALT_BUCKETS,
    count_with_percentages,
    union_with_source,
)
from holdfast.operators.tiles import with_tiles
from holdfast.sources.namespaces import load_table, load_tables, open_namespace
from holdfast.sources.scratch import materialize

# Salt the join key to avoid skew: a single card type accounts for half of all customers.
_ABOVE_AVERAGE_SPENDERS = f"""
    WITH spenders AS (
        SELECT customer_id, card_type, lifetime_spend, pmod(xxhash64(customer_id), {SALT_BUCKETS}) AS lane
        FROM (SELECT customer_id, sum(total_spend) AS lifetime_spend FROM monthly_activity GROUP BY ALL)
        JOIN customers USING (customer_id)
        WHERE lifetime_spend IS NOT NULL
    ), lanes AS (
        SELECT card_type, lane, sum(sum(lifetime_spend)) OVER peers AS spend, sum(count(*)) OVER peers AS members
        FROM spenders GROUP BY card_type, lane
        WINDOW peers AS (PARTITION BY card_type)
    )
    SELECT customer_id, spenders.card_type, lifetime_spend
    FROM spenders JOIN lanes ON spenders.card_type <=> lanes.card_type AND spenders.lane = lanes.lane
    WHERE lifetime_spend * members > spend
"""


def _load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "monthly_activity")


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the schema-validated customers table used by the reports."""
    return load_table(spark, data_dir, "customers")


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with their churn month, lifetime spend and ticket summary, or nulls where missing."""
    table_names = ("customers", "churn_labels", "monthly_activity", "support_tickets")
    customers, labels, activity, tickets = load_tables(spark, data_dir, *table_names)
    return (
        customers.select("customer_id", "card_type")
        .join(labels.select("customer_id", "churn_month"), "customer_id", "left")
        .join(lifetime_spend(activity), "customer_id", "left")
        .join(ticket_summary(tickets), "customer_id", "left")
    )


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tenure in whole months from signup to the RFM as-of date."""
    tenure = whole_months(F.col("signup_date"), F.lit(DEFAULT_AS_OF))
    return customer_records(spark, data_dir).select(
        "customer_id", "signup_date", tenure.alias("tenure_months")
    )


def customer_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's seeded random value for the train/test split, also usable for control groups."""
    return customer_records(spark, data_dir).select(
        "customer_id", seeded_uniform(F.col("customer_id")).alias("draw")
    )


def customers_by_card_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by card type and churn flag, including null flags."""
    return (
        customer_records(spark, data_dir)
        .groupBy("card_type", "is_churned")
        .agg(F.count("*").alias("customers"))
    )


def card_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card type's share of the portfolio."""
    return count_with_percentages(
        customer_records(spark, data_dir), ["card_type"], "customers", "pct"
    )


def card_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card type's share of customers within each state."""
    return count_with_percentages(
        customer_records(spark, data_dir),
        ["card_type"],
        "customers",
        "pct",
        ["home_state"],
    )


def statement_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements, including duplicates."""
    return _load_activity(spark, data_dir).agg(F.count("*").alias("row_count"))


def spend_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's spend as a ledger entry."""
    return _load_activity(spark, data_dir).select(
        F.col("statement_id").alias("entry_id"),
        "customer_id",
        F.col("activity_month").alias("period"),
        F.lit("card_spend").alias("account"),
        F.col("total_spend").alias("amount"),
    )


def statement_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate statement dates to the start of the month and replace the posting timestamp with its UTC date."""
    date_cols = {
        "activity_month": month_start("activity_month"),
        "posted_on": utc_date("posted_at"),
    }
    return _load_activity(spark, data_dir).withColumns(date_cols).drop("posted_at")


def distressed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statements with all three risk signals: a late payment, a support call and low spend."""
    is_low_spend = F.col("total_spend") <= DEFAULT_RULE.high_risk_spend
    is_late_with_calls = (F.col("late_payment_flag") == 1) & (
        F.col("customer_support_calls") > 0
    )
    return (
        _load_activity(spark, data_dir)
        .filter(is_late_with_calls & is_low_spend)
        .drop("posted_at")
    )


def statement_spend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each statement a band by net spend: refund, idle, light, regular or unknown."""
    spend = F.col("total_spend")
    band = (
        F.when(spend < 0, "refund")
        .when(spend == 0, "idle")
        .when(spend < DEFAULT_RULE.high_risk_spend, "light")
        .when(spend >= DEFAULT_RULE.high_risk_spend, "regular")
        .otherwise("unknown")
    )
    return _load_activity(spark, data_dir).select(
        "statement_id", "customer_id", spend, band.alias("spend_band")
    )


def statements_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements sorted by spend in descending order."""
    statements = _load_activity(spark, data_dir).select(
        "statement_id", "customer_id", "activity_month", "total_spend"
    )
    return statements.orderBy(F.desc("total_spend"), "statement_id")


def spend_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's average transaction amount, or null if it has no transactions."""
    avg_amount = quotient(F.col("total_spend"), F.col("transaction_count")).alias(
        "spend_per_transaction"
    )
    return _load_activity(spark, data_dir).select(
        "statement_id", "customer_id", avg_amount
    )


def spend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement with the spend from the customer's previous two statements."""
    lag_cols = ("spend_1_month_ago", "spend_2_months_ago")
    history = with_lagged_spend(_load_activity(spark, data_dir), *lag_cols)
    return history.select(
        "customer_id", "statement_id", "activity_month", "total_spend", *lag_cols
    )


def statement_recency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each customer's statements, latest first."""
    statements = _load_activity(spark, data_dir).select(
        "customer_id", "statement_id", "activity_month"
    )
    sort_key = F.struct(
        descending_sort_key(F.unix_date("activity_month")),
        F.bitwise_not("statement_id"),
    )
    return with_row_number(statements, ["customer_id"], sort_key, "month_rank")


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly average spend, redemption rate and late payment rate, rounded to 2, 3 and 4 decimals."""
    scales = {"total_spend": 2, "rewards_redeemed_flag": 3, "late_payment_flag": 4}
    means = [
        rounded_quotient(F.sum(name), F.count(name), scales[name]).alias(f"avg_{name}")
        for name in scales
    ]
    return (
        _load_activity(spark, data_dir)
        .groupBy(month_start("activity_month").alias("month"))
        .agg(*means)
    )


def history_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's statements, non-null dates and non-null spend values."""
    count_cols = {
        "statements": "*",
        "dated": "activity_month",
        "with_spend": "total_spend",
    }
    by_customer = _load_activity(spark, data_dir).groupBy("customer_id")
    return by_customer.agg(
        *(F.count(column).alias(name) for name, column in count_cols.items())
    )


def last_active_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each customer's latest statement."""
    return (
        _load_activity(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.max("activity_month").alias("last_active_month"))
    )


def lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each customer's spend, transactions and support calls over their full history."""
    sum_cols = {
        "spend": "total_spend",
        "transactions": "transaction_count",
        "support_calls": "customer_support_calls",
    }
    by_customer = _load_activity(spark, data_dir).groupBy("customer_id")
    return by_customer.agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )


def lifetime_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's average spend and transactions per statement, and their late payment rate."""
    by_customer = _load_activity(spark, data_dir).groupBy("customer_id")
    return by_customer.agg(
        quotient(F.sum("total_spend"), F.count("total_spend")).alias("avg_spend"),
        F.avg("transaction_count").alias("avg_transactions"),
        F.avg("late_payment_flag").alias("late_payment_rate"),
    )


def flagged_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each customer's spend separately for statements paid late and statements with rewards redeemed."""
    flags = {
        "spend_paid_late": "late_payment_flag",
        "spend_with_rewards": "rewards_redeemed_flag",
    }
    amounts = {
        name: F.when(F.col(flag) == 1, F.col("total_spend")).otherwise(0)
        for name, flag in flags.items()
    }
    by_customer = _load_activity(spark, data_dir).groupBy("customer_id")
    return by_customer.agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )


def spend_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend range (max minus min) and annualized spend."""
    by_customer = _load_activity(spark, data_dir).groupBy("customer_id")
    return by_customer.agg(
        (F.max("total_spend") - F.min("total_spend")).alias("spend_swing"),
        quotient(F.sum("total_spend") * 12, F.count("total_spend")).alias(
            "annual_run_rate"
        ),
    )


def support_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support calls per transaction for each customer, or 0 if they have no transactions."""
    call_rate = ratio_or_default(
        F.sum("customer_support_calls"), F.sum("transaction_count"), default=0.0
    )
    return (
        _load_activity(spark, data_dir)
        .groupBy("customer_id")
        .agg(call_rate.alias("calls_per_transaction"))
    )


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by lifetime spend."""
    return (
        lifetime_spend(_load_activity(spark, data_dir))
        .orderBy(F.desc("lifetime_spend"), "customer_id")
        .limit(10)
    )


def spender_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's dense rank by descending lifetime spend within their card type."""
    customers, activity = load_tables(spark, data_dir, "customers", "monthly_activity")
    totals = customers.select("customer_id", "card_type").join(
        lifetime_spend(activity), "customer_id"
    )
    return with_dense_rank(
        materialize(totals),
        "card_type",
        descending_sort_key(F.col("lifetime_spend")),
        "spend_rank",
    )


def spend_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a lifetime spend quartile, where 4 is the highest spend."""
    totals = materialize(lifetime_spend(_load_activity(spark, data_dir)))
    return with_tiles(
        totals, {"spend_quartile": F.col("lifetime_spend")}, "customer_id", 4
    )


def above_average_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose lifetime spend exceeds the average for their card type, using Spark SQL."""
    return open_namespace(spark, data_dir).sql(_ABOVE_AVERAGE_SPENDERS)


def identified_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with a non-null customer ID."""
    return (
        load_table(spark, data_dir, "support_tickets")
        .filter(F.isnotnull("customer_id"))
        .drop("opened_at")
    )


def labelled_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tickets to churn labels, returning the rows underlying the ticket reason breakdown."""
    tickets, labels = load_tables(spark, data_dir, "support_tickets", "churn_labels")
    return join_dimension(tickets, labels, "customer_id").select(
        "ticket_id", "customer_id", "reason", "is_churned"
    )


def support_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union support calls from statements with support tickets, including the month of each contact."""
    activity, tickets = load_tables(
        spark, data_dir, "monthly_activity", "support_tickets"
    )
    calls = activity.select(
        "customer_id", month_start("activity_month"), "customer_support_calls"
    )
    ticket_rows = tickets.select(
        "customer_id", month_start(utc_date("opened_at")), F.lit(1)
    )
    columns = ("customer_id", "month", "contacts")
    contacts = union_with_source(
        {"call": calls.toDF(*columns), "ticket": ticket_rows.toDF(*columns)}, "channel"
    )
    return contacts.filter(F.col("contacts") > 0)


def delivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw month string and parsed date for each feed row."""
    feed = load_table(spark, data_dir, "activity_feed").withColumnRenamed(
        "activity_month", "month_text"
    )
    return feed.select(
        "feed_id", "month_text", parse_date("month_text").alias("activity_month")
    )
