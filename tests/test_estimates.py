"""Approximate results stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdfast.analysis import queries
from holdfast.analysis.estimates import find_heavy_hitters, spend_quantiles
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_rows,
    run_sql,
)
from tests.portfolio import make_df, make_statement


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_spend_quantiles(spark, data_dir):
    sql = """
        SELECT card_type, date_trunc('month', activity_month)::DATE, list(total_spend ORDER BY total_spend)
        FROM monthly_activity LEFT JOIN customers USING (customer_id)
        WHERE activity_month IS NOT NULL AND total_spend IS NOT NULL GROUP BY ALL
    """
    groups = {
        (card, month): amounts
        for card, month, amounts in map(dict.values, run_sql(data_dir, sql).to_pylist())
    }
    estimates = collect_rows(queries.spend_quantiles_approx(spark, data_dir))
    assert len(estimates) == len(groups)
    for card_type, month, statement_count, *quantiles in estimates:
        amounts = groups[card_type, month]
        assert statement_count == len(amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip([0.1, 0.5, 0.9, 0.99], quantiles):
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) / statement_count <= probability + 0.002
            )
            assert (
                bisect_right(amounts, estimate) / statement_count >= probability - 0.002
            )


def test_quantiles_preserve_decimal_values_beyond_double_precision(spark):
    amounts = [
        Decimal("-9999999999999999.99"),
        Decimal("1234567890123456.78"),
        Decimal("9999999999999999.99"),
    ]
    activity_df = make_df(
        spark,
        "monthly_activity",
        [make_statement(1, 1, 1, amount) for amount in amounts],
    )
    assert collect_rows(
        spend_quantiles(activity_df, make_df(spark, "customers", [])),
        "p10",
        "p50",
        "p90",
    ) == [tuple(amounts)]


def test_approximate_active_customers(spark, data_dir):
    sql = """
        SELECT card_type, kind, date_trunc(kind, activity_month)::DATE, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS kind FROM monthly_activity)
        LEFT JOIN customers USING (customer_id)
        WHERE activity_month IS NOT NULL AND transaction_count > 0 GROUP BY ALL
    """
    exact = {
        tuple(row.values())[:4]: tuple(row.values())[4]
        for row in run_sql(data_dir, sql).to_pylist()
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(queries.active_customers_approx(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.03, abs=1)


def test_approximate_rfm_scores(spark, data_dir):
    result = queries.rfm_scores_approx(spark, data_dir)
    assert_same_rows(
        result.select(result.columns[:4]), run_reference_query(data_dir, "rfm_values")
    )
    for column, score_column, direction in zip(
        result.columns[1:4], result.columns[4:], (-1, 1, 1)
    ):
        pairs = collect_rows(result, column, score_column)
        assert all((value is None) == (score is None) for value, score in pairs)
        non_null_pairs = sorted(
            (direction * value, score) for value, score in pairs if value is not None
        )
        sort_keys = [sort_key for sort_key, _ in non_null_pairs]
        scores = [score for _, score in non_null_pairs]
        assert scores == sorted(scores) and len(set(non_null_pairs)) == len(
            set(sort_keys)
        )
        for sort_key, score in non_null_pairs:
            fraction_below = bisect_left(sort_keys, sort_key) / len(sort_keys)
            assert (
                1 + int(4 * max(fraction_below - 0.01, 0))
                <= score
                <= min(1 + int(4 * (fraction_below + 0.01)), 4)
            )


def test_finds_all_heavy_hitters_at_low_min_share(spark):
    customer_id = F.when(F.col("id") < 300_000, F.col("id") % 1_500).otherwise(
        F.col("id")
    )
    df = spark.range(400_000).select(customer_id.alias("customer_id"))
    heavy_hitters_df = find_heavy_hitters({"rows": df}, min_share=0.0005)
    assert sorted(collect_rows(heavy_hitters_df, "customer_id", "estimated_rows")) == [
        (i, 200) for i in range(1_500)
    ]
