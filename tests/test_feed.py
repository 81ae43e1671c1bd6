"""Tests for feed validation, merging and incremental feature refresh."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from holdfast.features.table import feature_table
from holdfast.feed.history import open_history, append_versions, statements_as_of
from holdfast.feed.merge import apply_delivery, merge_feed, open_statement_table
from holdfast.feed.refresh import refresh_features
from holdfast.feed.validation import store_delivery, validate
from holdfast.sources import versioned
from holdfast.sources.namespaces import Folder
from tests.comparison import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    collect_rows,
    shuffled_folders,
)
from tests.portfolio import FEED_DAY, make_feed_row, make_df, make_statement

STORED_STATEMENTS = [
    make_statement(statement_id, customer_id, 6, 100)
    for statement_id, customer_id in enumerate([1, 1, 2, 3, 4], start=1)
]


@pytest.fixture
def statements(spark, tmp_path):
    return open_statement_table(
        make_df(spark, "monthly_activity", STORED_STATEMENTS * 2),
        str(tmp_path / "statements"),
    )


@pytest.fixture
def accepted(spark):
    return lambda *rows: validate(make_df(spark, "activity_feed", rows)).accepted


def test_quarantine_keeps_raw_text_and_first_reject_reason(spark, tmp_path):
    # Synthetic rows with deliberately invalid values.
    rows = [
        make_feed_row(1, 1, None, "?"),
        make_feed_row(2, 1, 1, "?", activity_month="2025-02-30"),
        make_feed_row(3, 1, 1, "", transaction_count=-1),
        make_feed_row(4, 1, 1, " 5 ", customer_support_calls=-1, voided_flag=9),
        make_feed_row(5, 1, 1, None, rewards_redeemed_flag=None, voided_flag=9),
        make_feed_row(6, 1, 1, None, transaction_count=None, voided_flag=None),
    ]
    delivery = store_delivery(
        make_df(spark, "activity_feed", rows * 2), Folder(spark, str(tmp_path))
    )
    assert collect_rows(delivery.accepted, "feed_id") == [(6,)]
    assert collect_by_key(
        delivery.rejected, "feed_id", "reject_reason", "raw_total_spend"
    ) == {
        1: ("missing_id", "?"),
        2: ("bad_month", "?"),
        3: ("bad_spend", ""),
        4: ("bad_count", " 5 "),
        5: ("bad_flag", None),
    }


def test_merge_applies_latest_version_and_is_idempotent(statements, accepted):
    feed_df = accepted(
        make_feed_row(9, 1, 1, "11", minute=0),
        make_feed_row(8, 1, 7, None, minute=1),
        make_feed_row(20, 2, 1, "22", voided_flag=1),
        make_feed_row(21, 2, 1, "23", voided_flag=None),
        make_feed_row(30, 3, 2, voided_flag=1),
        make_feed_row(40, 60, 9, "66"),
        make_feed_row(50, 70, 9, voided_flag=1),
        make_feed_row(60, 4, 3, "not a number", voided_flag=1),
    )
    for _ in range(2):
        merge_feed(statements, feed_df)
        assert collect_by_key(
            statements.read(), "statement_id", "customer_id", "total_spend"
        ) == {
            1: (7, None),
            2: (1, 23),
            4: (3, 100),
            5: (4, 100),
            60: (9, 66),
        }


def test_deliveries_do_not_rewrite_or_shuffle_base_table(
    spark, tmp_path, statements, setting, nothing_is_small
):
    with setting("spark.sql.shuffle.partitions", "13"):
        for row in (make_feed_row(1, 1, 1, voided_flag=1), make_feed_row(2, 2, 7)):
            apply_delivery(
                statements,
                make_df(spark, "activity_feed", [row]),
                Folder(spark, str(tmp_path)),
            )
            assert statements.commits()[0].folder not in shuffled_folders(
                statements.read()
            )
        assert statements.commits()[0].folder in shuffled_folders(
            statements.read().repartition("customer_id")
        )
        assert collect_by_key(statements.read(), "statement_id", "customer_id") == {
            2: 7,
            3: 2,
            4: 3,
            5: 4,
        }
    commit_dirs = sorted((tmp_path / "statements").iterdir())
    assert [pq.read_table(path).num_rows for path in commit_dirs] == [5, 1, 1]


def test_initial_load_shuffles_once_and_scales_buckets_with_row_count(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = versioned.write_buckets
    monkeypatch.setattr(
        versioned,
        "write_buckets",
        lambda df, *args: plans.append(get_query_plan(df)) or original_write(df, *args),
    )
    monkeypatch.setattr(versioned, "BUCKET_ROWS", 2, raising=False)
    table = open_statement_table(
        make_df(spark, "monthly_activity", STORED_STATEMENTS * 4), str(tmp_path)
    )
    assert [plan.count("Exchange") for plan in plans] == [1] and table.buckets == 10
    assert sorted(collect_rows(table.read(), "statement_id")) == [
        (statement_id,) for statement_id in range(1, 6)
    ]


def test_refresh_recomputes_only_affected_customers_and_catches_up_missed_runs(
    spark, tmp_path, statements, accepted
):
    static_dfs = (
        make_df(spark, "customers", [{"customer_id": 1, "age": 40}]),
        make_df(spark, "churn_labels", []),
    )

    def refresh():
        return refresh_features(statements, *static_dfs, str(tmp_path / "features"))

    refresh()
    merge_feed(statements, accepted(make_feed_row(1, 1, 8)))
    merge_feed(
        statements,
        accepted(
            make_feed_row(2, 3, 99, voided_flag=1),
            make_feed_row(3, 77, 4, voided_flag=1),
        ),
    )
    features = refresh()

    assert sorted(collect_rows(features.changed_keys(1, 2))) == [(1,), (2,), (8,)]
    assert sorted(collect_rows(features.read(), "customer_id")) == [
        (1,),
        (3,),
        (4,),
        (8,),
    ]
    assert_same_rows(features.read(), feature_table(statements.read(), *static_dfs))
    assert refresh().version() == 2


def test_late_arriving_version_is_inserted_into_history_in_order(
    spark, tmp_path, accepted
):
    history = open_history(
        make_df(spark, "monthly_activity", STORED_STATEMENTS[:2] * 2), str(tmp_path)
    )
    append_versions(
        history,
        accepted(
            make_feed_row(4, 1, 1, "44", minute=9, voided_flag=1),
            make_feed_row(2, 1, 1, "22"),
        ),
    )
    late_df = accepted(
        make_feed_row(3, 1, 1, "33", minute=9),
        make_feed_row(2, 1, 1, "22"),
        make_feed_row(5, 60, 1, voided_flag=None),
    )
    for _ in range(2):
        append_versions(history, late_df)
        minutes_expr = "timestampdiff(MINUTE, TIMESTAMP '2026-02-01 00:00:00Z', valid_to) AS minutes"
        assert sorted(
            collect_rows(
                history.read().selectExpr(
                    "statement_id", "version", "feed_id", "is_void", minutes_expr
                )
            )
        ) == [
            (1, 1, None, 0, 0),
            (1, 2, 2, 0, 9),
            (1, 3, 3, 0, 9),
            (1, 4, 4, 1, None),
            (2, 1, None, 0, None),
            (60, 1, 5, 0, None),
        ]
    for minute, expected in {
        -1: {1: 100, 2: 100},
        0: {1: 22, 2: 100, 60: 10},
        9: {2: 100, 60: 10},
    }.items():
        snapshot_df = statements_as_of(
            history.read(), FEED_DAY + timedelta(minutes=minute)
        )
        assert collect_by_key(snapshot_df, "statement_id", "total_spend") == expected
