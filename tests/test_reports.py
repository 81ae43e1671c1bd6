"""Test reports and features against hand-computed results for seven synthetic customers, and check sort order."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.analysis import churn, rfm, spend
from holdfast.features.activity import activity_features
from holdfast.features.snapshots import feature_snapshots, store_snapshots
from holdfast.features.table import feature_table, with_split
from holdfast.registry import named_queries
from holdfast.sources.namespaces import Folder, load_tables
from holdfast.sources.schemas import SCHEMAS
from tests.comparison import assert_same_rows, collect_by_key, collect_rows, run_sql
from tests.portfolio import make_df, make_statement

# Customer ID -> (card type, label, statements). Each statement is (month, spend, transactions, rewards, calls).
PORTFOLIO = {
    1: (
        "Gold",
        1,
        zip(
            range(3, 10),
            [900, 600, 500, 400, 200, 150, 100],
            "9654221",
            "1100000",
            "0000011",
        ),
    ),
    2: ("Gold", 0, zip([10, 11, 12], [200, 200, 100], "221", "000", "001")),
    3: ("Gold", 0, zip([6, 12], [0, 500], "05", "01", "00")),
    4: ("Gold", 0, zip([12], [1000], [10], "0", "0")),
    5: ("Green", 0, zip(range(9, 13), [10, 100, 100, 100], "1666", "0000", "0000")),
    6: ("Green", 0, zip(range(9, 13), [0, 30, 20, 10], "0321", "0001", "0000")),
    7: ("Platinum", 1, []),
}
COUNT_COLUMNS = ("transaction_count", "rewards_redeemed_flag", "customer_support_calls")
STATEMENTS = [
    make_statement(
        100 * customer + month,
        customer,
        month,
        amount,
        **dict(zip(COUNT_COLUMNS, map(int, counts))),
    )
    for customer, (_, _, history) in PORTFOLIO.items()
    for month, amount, *counts in history
]
CUSTOMERS = [
    {
        "customer_id": customer,
        "age": 30 + customer,
        "card_type": card_type,
        "is_churned": label,
    }
    for customer, (card_type, label, _) in PORTFOLIO.items()
]


@pytest.fixture
def activity(spark):
    return make_df(spark, "monthly_activity", STATEMENTS)


@pytest.fixture
def customers(spark):
    return make_df(spark, "customers", CUSTOMERS)


@pytest.fixture
def labels(spark):
    return make_df(spark, "churn_labels", CUSTOMERS)


def test_churn_rates(customers):
    assert collect_by_key(
        churn.churn_distribution(customers), "is_churned", "cnt", "pct"
    ) == {0: (5, 71.43), 1: (2, 28.57)}
    rates = collect_rows(
        churn.churn_rate_by_segment(customers), "card_type", "churn_rate_pct"
    )
    assert rates == [("Platinum", 100), ("Gold", 25), ("Green", 0)]


def test_mom_change_after_missing_months_and_zero_spend(activity):
    changes = spend.mom_spend_change(activity).filter("customer_id = 3")
    assert collect_rows(
        changes, "prev_month_spend", "mom_change", "mom_pct_change"
    ) == [(None,) * 3, (0, 500, None)]


def test_mom_change_does_not_overflow_at_decimal_limits(spark):
    max_amount = Decimal("9999999999999999.99")
    rows = [
        make_statement(month, 1, month, amount)
        for month, amount in enumerate(["0.01", max_amount, -max_amount], 1)
    ]
    changes = spend.mom_spend_change(make_df(spark, "monthly_activity", rows))
    assert collect_rows(changes, "mom_change", "mom_pct_change")[1:] == [
        (max_amount - Decimal("0.01"), 1e20),
        (-2 * max_amount, -200),
    ]


def test_decline_flags(activity):
    flags = collect_rows(
        spend.declining_spend(activity), "customer_id", "declining_3_months_flag"
    )
    assert flags == [*[(1, 1)] * 5, (2, 0), (5, 0), (5, 0), (6, 0), (6, 1)]


def test_rfm_scores(activity):
    scores = collect_by_key(rfm.rfm_scores(activity), "customer_id", *rfm.SCORES)
    assert scores == {
        1: (1, 4, 4),
        2: (1, 1, 2),
        3: (2, 1, 2),
        4: (2, 2, 3),
        5: (3, 3, 1),
        6: (4, 2, 1),
    }
    assert (
        collect_by_key(
            rfm.rfm_values(activity, date(2026, 3, 1)), "customer_id", "recency_months"
        )[1]
        == 6
    )


def test_spend_trajectory_and_nth_top_spender(activity, customers, labels):
    latest = spend.spend_trajectory(activity, labels).filter("months_before_end = 1")
    assert collect_by_key(latest, "is_churned", "avg_spend") == {0: 342, 1: 100}
    assert sorted(collect_rows(spend.nth_top_spender(customers, activity))) == [
        (2, "Gold", 500),
        (3, "Gold", 500),
    ]


def test_feature_table(activity, customers, labels):
    features = feature_table(activity, customers, labels)
    assert features.schema.toNullable() == SCHEMAS["churn_features"]
    columns = (
        "total_spend_last_6m",
        "months_of_data_available",
        "spend_trend_ratio",
        "txn_trend_ratio",
    )
    assert collect_by_key(features, "customer_id", *columns) == {
        1: (1950, 6, 3 / 10, 1 / 3),
        2: (500, 3, 1, 1),
        3: (500, 2, 1, 1),
        4: (1000, 1, 1, 1),
        5: (310, 4, 10, 6),
        6: (60, 4, 1, 1),
    }


def test_trend_ratio_is_exactly_one_for_equal_means(spark):
    rows = [
        make_statement(month, cents, month, Decimal(cents) / 100)
        for cents in range(1, 400)
        for month in range(1, 6)
    ]
    features = activity_features(make_df(spark, "monthly_activity", rows))
    assert set(collect_rows(features, "spend_trend_ratio")) == {(1.0,)}


def test_train_test_split_depends_only_on_customer_id(spark):
    df = spark.range(20_000).toDF("customer_id")
    splits = collect_by_key(with_split(df), "customer_id", "dataset_split")
    subset_splits = collect_by_key(
        with_split(df.filter("customer_id > 15000").repartition(3)),
        "customer_id",
        "dataset_split",
    )
    assert subset_splits.items() <= splits.items()
    assert Counter(splits.values())["train"] == pytest.approx(16_000, abs=200)


def test_rebuilding_snapshots_overwrites_only_requested_months(
    spark, awkward_dir, tmp_path
):
    activity_df, labels_df = load_tables(
        spark, awkward_dir, "monthly_activity", "churn_labels"
    )
    march, april, may = (date(2025, month, 1) for month in (3, 4, 5))
    store_snapshots(activity_df, labels_df, str(tmp_path), [march, april, may])
    from_april = activity_df.filter(F.col("activity_month") >= april)
    stored = store_snapshots(from_april, labels_df, str(tmp_path), [march, april])
    unchanged = feature_snapshots(activity_df, labels_df, [may])
    rebuilt = feature_snapshots(from_april, labels_df, [april])
    assert_same_rows(stored, unchanged.unionByName(rebuilt))


@pytest.mark.parametrize(
    "name, order",
    [
        ("mom_spend_change", "customer_id, activity_month NULLS FIRST"),
        ("declining_spend", "customer_id, activity_month NULLS FIRST"),
        ("rfm_scores", "monetary DESC NULLS LAST"),
        ("spend_trajectory", "is_churned NULLS FIRST, months_before_end"),
        ("churn_rate_by_segment", "churn_rate_pct DESC NULLS LAST"),
        ("nth_top_spender", "card_type NULLS FIRST"),
        ("statements_by_spend", "total_spend DESC NULLS LAST, statement_id"),
    ],
)
def test_reports_have_expected_sort_order(spark, sample_dir, name, order):
    columns = [term.split()[0] for term in order.split(",")]
    result = named_queries()[name](spark, sample_dir).toArrow().select(columns)
    assert (
        result.to_pylist()
        == run_sql(
            sample_dir, f"FROM result ORDER BY {order}", result=result
        ).to_pylist()
    )


def test_range_partitioned_report_preserves_sort_order_on_write(
    spark, sample_dir, tmp_path
):
    Folder(spark, str(tmp_path)).write(
        named_queries()["mom_spend_change"](spark, sample_dir), "report"
    )
    part_files = sorted((tmp_path / "report.parquet").glob("part-*"))
    stored = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    keys = [(row["customer_id"], row["activity_month"] or date.min) for row in stored]
    assert len(part_files) > 1 and keys == sorted(keys)


def test_preview_returns_five_source_rows(spark, awkward_dir):
    preview = named_queries()["preview_activity"](spark, awkward_dir).toArrow()
    assert preview.num_rows == 5
    assert (
        run_sql(
            awkward_dir, "FROM shown EXCEPT ALL FROM monthly_activity", shown=preview
        ).num_rows
        == 0
    )
