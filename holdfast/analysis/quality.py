"""Data quality checks for the input tables. Violations are reported and never fail the job."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start
from holdfast.operators.summaries import build_fixed_report, union_with_source


def input_quality_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return failing and total row counts for each check on the four input tables."""
    activity_checks = {"mid_month": F.dayofmonth("activity_month") != 1}
    row_checks = [
        _run_row_checks(name, df, activity_checks if name == "monthly_activity" else {})
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, [*row_checks, _run_cross_table_checks(tables)])


def _audit_columns(
    table_name: str, check_name: str, failure_count: Column, total_count: Column
) -> dict[str, object]:
    return {
        "table_name": table_name,
        "check_name": check_name,
        "failing_rows": F.coalesce(F.sum(failure_count), F.lit(0)),
        "total_rows": F.coalesce(F.sum(total_count), F.lit(0)),
    }


def _run_row_checks(
    table_name: str, df: DataFrame, extra_checks: Mapping[str, Column]
) -> DataFrame:
    """Count nulls, duplicates and ``extra_checks`` violations in a single pass over the distinct rows."""
    row_count = F.col("count")
    conditions = {
        **{f"null:{column}": F.isnull(column) for column in df.columns},
        **extra_checks,
    }
    failure_counts = {
        check: F.when(condition, row_count) for check, condition in conditions.items()
    }
    failure_counts["repeated_row"] = row_count - 1
    report_rows = [
        _audit_columns(table_name, check, count, row_count)
        for check, count in failure_counts.items()
    ]
    return build_fixed_report(df.groupBy(*df.columns).count(), report_rows)


def _run_cross_table_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run cross-table checks with one per-customer aggregation over all four tables instead of five joins."""
    has_multiple_statements = F.min("statement_id") != F.max("statement_id")
    counts = {
        name: df.select("customer_id", F.lit(1).alias("rows"), F.lit(0).alias("shared"))
        for name, df in tables.items()
    }
    counts["monthly_activity"] = (
        tables["monthly_activity"]
        .withColumn("month", month_start("activity_month"))
        .groupBy("customer_id", "month")
        .agg(
            F.count("*").alias("rows"),
            F.when(has_multiple_statements, F.count("month")).alias("shared"),
        )
        .drop("month")
    )
    totals = [
        F.sum(F.when(F.col("table") == name, F.col("rows"))).alias(name)
        for name in tables
    ]
    per_customer = (
        union_with_source(counts, "table")
        .groupBy("customer_id")
        .agg(*totals, F.sum("shared").alias("shared"))
    )

    def check_unmatched(
        table_name: str, check_name: str, reference_table: str
    ) -> dict[str, object]:
        is_unmatched = F.isnotnull("customer_id") & F.isnull(reference_table)
        return _audit_columns(
            table_name,
            check_name,
            F.when(is_unmatched, F.col(table_name)),
            F.col(table_name),
        )

    report_rows = [
        *(
            check_unmatched(name, "unknown_customer", "customers")
            for name in tables
            if name != "customers"
        ),
        check_unmatched("customers", "no_activity", "monthly_activity"),
        check_unmatched("customers", "no_label", "churn_labels"),
        _audit_columns(
            "monthly_activity",
            "shared_month",
            F.col("shared"),
            F.col("monthly_activity"),
        ),
    ]
    return build_fixed_report(per_customer, report_rows)


def label_agreement(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Reconcile the customers and labels tables, returning the first issue found for each inconsistent customer.

    Some reports read the churn flag from the customers table while the models read it from the labels table, so
    these customers explain any discrepancy between them.
    """
    customer_flags = customers.select(
        "customer_id",
        F.col("is_churned").alias("customer_flag"),
        F.lit(1).alias("filed"),
    )
    label_flags = labels.select(
        "customer_id",
        F.col("is_churned").alias("label_flag"),
        "churn_month",
        F.lit(1).alias("labelled"),
    )
    flag = F.col("customer_flag")
    label = F.col("label_flag")
    issue = (
        F.when(F.isnull("filed"), "no_customer")
        .when(F.isnull("labelled"), "no_label")
        .when(flag.isNull() | label.isNull(), "null_flag")
        .when(flag != label, "flags_differ")
        .when((label == 1) & F.isnull("churn_month"), "month_missing")
        .when((label == 0) & F.isnotnull("churn_month"), "month_unexpected")
    )
    joined = customer_flags.join(label_flags, "customer_id", "full")
    return joined.select(
        "customer_id", flag, label, "churn_month", issue.alias("issue")
    ).filter(F.isnotnull("issue"))
