"""Churn rates by segment and by cohort."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import percent, quotient, ratio_or_default
from holdfast.functions.dates import month_start, months_from
from holdfast.operators.summaries import count_with_percentages


def filter_known_outcomes(labels: DataFrame) -> DataFrame:
    """Return retained customers (``left_in`` is null) and churned customers with a known churn month."""
    outcomes = labels.withColumn(
        "left_in", F.when(F.col("is_churned") == 1, month_start("churn_month"))
    )
    return outcomes.filter((F.col("is_churned") == 0) | F.isnotnull("left_in")).select(
        "customer_id", "left_in"
    )


def churn_distribution(customers: DataFrame) -> DataFrame:
    """Count customers by their churn flag in the customers table, including null flags."""
    return count_with_percentages(customers, ["is_churned"], "cnt", "pct")


def churn_rate_by_segment(
    customers: DataFrame, segment_col: str = "card_type"
) -> DataFrame:
    """Compute the churn rate per segment, highest first. The denominator includes customers with a null flag."""
    total, churned = F.count("*"), F.sum("is_churned")
    rates = customers.groupBy(segment_col).agg(
        total.alias("total_customers"),
        churned.alias("churned_customers"),
        percent(churned, total).alias("churn_rate_pct"),
    )
    return rates.orderBy(F.desc("churn_rate_pct"), segment_col)


def churn_rate_intervals(
    customers: DataFrame, segment_col: str = "home_state", z: float = 1.96
) -> DataFrame:
    """Compute each segment's churn rate and Wilson interval, and compare the interval with the portfolio rate.

    Sampling noise pushes small segments to both ends of a ranking by rate; the interval shows which differences
    are statistically significant.
    """
    segments = (
        customers.filter(F.col("is_churned").isin(0, 1))
        .groupBy(segment_col)
        .agg(F.count("*").alias("customers"), F.sum("is_churned").alias("churned"))
    )
    total = F.col("customers")
    churned = F.col("churned")
    overall_rate = segments.agg(quotient(F.sum(churned), F.sum(total))).scalar()
    centre = (churned + z * z / 2) / (total + z * z)
    margin = z * F.sqrt(churned * (1 - churned / total) + z * z / 4) / (total + z * z)
    lower = F.greatest(centre - margin, F.lit(0.0))
    upper = F.least(centre + margin, F.lit(1.0))
    comparison = (
        F.when(lower > overall_rate, "above")
        .when(upper < overall_rate, "below")
        .otherwise("in line")
    )
    return segments.withColumns(
        {
            "churn_rate": churned / total,
            "lower_bound": lower,
            "upper_bound": upper,
            "versus_portfolio": comparison,
        }
    )


def churn_rate_cube(customers: DataFrame, band_years: int = 10) -> DataFrame:
    """Compute churn rates for every combination of card type, state and age band, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (4 = card type, 2 = state, 1 = age band), which distinguishes subtotals
    from null values. Counts are pre-aggregated so the cube's 8x row expansion applies to groups, not customers.
    """
    age_band = (F.col("age") - F.pmod("age", F.lit(band_years))).alias("age_band")
    base_counts = customers.groupBy("card_type", "home_state", age_band).agg(
        F.count("*").alias("members"),
        F.count_if(F.col("is_churned") == 1).alias("leavers"),
    )
    total = F.sum("members")
    churned = F.sum("leavers")
    cube = base_counts.cube("card_type", "home_state", "age_band").agg(
        total.alias("total_customers"),
        churned.alias("churned_customers"),
        percent(churned, total).alias("churn_rate_pct"),
        F.grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def signup_cohort_retention(
    customers: DataFrame, labels: DataFrame, year: int = 2025
) -> DataFrame:
    """Compute monthly Kaplan-Meier survival estimates for each signup-year cohort during ``year``."""
    month = F.col("month")
    churn_month = F.col("left_in")
    is_at_risk = (F.col("joined_in") <= month) & (
        churn_month.isNull() | (churn_month >= month)
    )
    calendar = months_from(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 1)))
    retention_rate = 1 - ratio_or_default(F.col("churned"), F.col("at_risk"), 0.0)
    return (
        customers.filter(F.isnotnull("signup_date"))
        .join(filter_known_outcomes(labels), "customer_id")
        .groupBy(month_start("signup_date").alias("joined_in"), "left_in")
        .count()
        .withColumn("month", F.explode(calendar))
        .groupBy(F.year("joined_in").alias("signup_year"), "month")
        .agg(
            F.sum(F.when(is_at_risk, F.col("count")).otherwise(0)).alias("at_risk"),
            F.sum(
                F.when(is_at_risk & (churn_month == month), F.col("count")).otherwise(0)
            ).alias("churned"),
        )
        .withColumn(
            "survival",
            F.product(retention_rate).over(
                Window.partitionBy("signup_year").orderBy("month")
            ),
        )
    )
