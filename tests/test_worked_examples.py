"""Tests for reports on small synthetic inputs with hand-computed results, covering nulls, ties and boundaries."""

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from holdfast.analysis import churn, drilldowns, quality, rfm, spend, timeline
from holdfast.features import checks
from holdfast.functions.risk import TIERS
from holdfast.models import diagnostics, tiers
from holdfast.models.encoding import NUMERIC_FEATURES
from holdfast.plans import campaign
from holdfast.sources.literal import literal_frame
from holdfast.sources.schemas import SCHEMAS
from tests.comparison import collect_by_key, collect_rows
from tests.portfolio import NEW_YEAR, make_df, make_statement, write_portfolio


def make_date(month, day_of_month=1):
    return date(2025, month, day_of_month)


def to_records(name, rows):
    return [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[name].names, row))
        for row in rows
    ]


@pytest.fixture
def table(spark):
    """Return a DataFrame factory. Tuple rows fill the table's leading columns; the rest are null."""
    return lambda name, *rows: make_df(spark, name, to_records(name, rows))


@pytest.fixture
def activity(table):
    """Return a factory for statements with sequential IDs from (customer, month, spend[, support calls]) tuples."""

    def build(*rows):
        statements = (
            make_statement(n, *row[:3], customer_support_calls=sum(row[3:]))
            for n, row in enumerate(rows)
        )
        return table("monthly_activity", *statements)

    return build


def test_input_quality_audit(table):
    duplicate = make_statement(1, 1, 1, 5)
    statements = [
        duplicate,
        duplicate,
        make_statement(2, 2, 1, 5),
        make_statement(3, 2, make_date(1, 15), None),
        make_statement(4, 9, None, 5),
    ]
    tables = {
        "customers": table("customers", (1, 30, ""), (2, None, "Gold"), (3, 40, None)),
        "monthly_activity": table(
            "monthly_activity", *statements, make_statement(5, 9, None, 5)
        ),
        "churn_labels": table("churn_labels", (1, 0), (8, 1)),
        "support_tickets": table("support_tickets", (1, None), (1, None), (2, 7)),
    }
    actual = {
        f"{name} {check}": tuple(counts)
        for name, check, *counts in collect_rows(quality.input_quality_audit(tables))
    }
    expected = {
        "customers null:card_type": (1, 3),
        "customers no_activity": (1, 3),
        "customers no_label": (2, 3),
        "monthly_activity repeated_row": (1, 6),
        "monthly_activity null:activity_month": (2, 6),
        "monthly_activity mid_month": (1, 6),
        "monthly_activity shared_month": (2, 6),
        "monthly_activity unknown_customer": (2, 6),
        "churn_labels unknown_customer": (1, 2),
        "churn_labels repeated_row": (0, 2),
        "support_tickets repeated_row": (1, 3),
        "support_tickets unknown_customer": (1, 3),
    }
    assert len(actual) == 34 and {key: actual[key] for key in expected} == expected


def test_label_agreement(table):
    flags = {2: 1, 3: None, 4: 0, 5: 1, 6: 0, 7: 1, 8: 0}
    customers = table(
        "customers",
        *({"customer_id": key, "is_churned": flag} for key, flag in flags.items()),
    )
    labels = table(
        "churn_labels",
        (1, None),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 0, make_date(2)),
        (7, 1, make_date(2)),
        (8, 0),
    )
    assert sorted(collect_rows(quality.label_agreement(customers, labels))) == [
        (1, None, None, None, "no_customer"),
        (2, 1, None, None, "no_label"),
        (3, None, 1, None, "null_flag"),
        (4, 0, 1, None, "flags_differ"),
        (5, 1, 1, None, "month_missing"),
        (6, 0, 0, make_date(2), "month_unexpected"),
    ]


def test_churn_rate_cube(table):
    customers = table(
        "customers",
        (1, -1, "Gold", None, 1),
        (2, 29, "Gold", None, None),
        (3, 20, None, None, 0),
    )
    actual = collect_rows(churn.churn_rate_cube(customers))
    assert len(actual) == 16 and {row for row in actual if row[0] in (0, 3, 6, 7)} == {
        (0, "Gold", None, -10, 1, 1, 100),
        (0, "Gold", None, 20, 1, 0, 0),
        (0, None, None, 20, 1, 0, 0),
        (3, "Gold", None, None, 2, 1, 50),
        (3, None, None, None, 1, 0, 0),
        (6, None, None, -10, 1, 1, 100),
        (6, None, None, 20, 2, 0, 0),
        (7, None, None, None, 3, 1, 33.33),
    }


def test_churn_rate_intervals(table):
    rows = (
        [("A", 1)] * 10 + [("B", 0)] * 10 + [(None, 0), (None, 1)] * 5 + [("C", None)]
    )
    customers = table(
        "customers", *((n, None, None, *row) for n, row in enumerate(rows))
    )
    actual = churn.churn_rate_intervals(customers)
    assert collect_by_key(
        actual, "home_state", "lower_bound", "upper_bound", "versus_portfolio"
    ) == {
        "A": (approx(0.7225, abs=1e-4), approx(1), "above"),
        "B": (approx(0), approx(0.2775, abs=1e-4), "below"),
        None: (approx(0.2366, abs=1e-4), approx(0.7634, abs=1e-4), "in line"),
    }


def test_signup_cohort_retention(table):
    signups = {
        1: make_date(2, 28),
        2: make_date(2),
        3: make_date(3),
        4: make_date(3),
        5: make_date(2),
        6: None,
    }
    customers = table(
        "customers",
        *(
            {"customer_id": key, "signup_date": signup_date}
            for key, signup_date in signups.items()
        ),
    )
    labels = table(
        "churn_labels",
        (1, 1, make_date(2)),
        (2, 0, make_date(3)),
        (3, 1, make_date(4, 30)),
        (4, 0),
        (5, 1),
        (6, 0),
    )
    actual = sorted(collect_rows(churn.signup_cohort_retention(customers, labels)))
    assert [row[:2] for row in actual] == [
        (2025, make_date(month)) for month in range(1, 13)
    ]
    one_third = approx(1 / 3)
    assert [row[2:] for row in actual] == [
        (0, 0, 1),
        (2, 1, 0.5),
        (3, 0, 0.5),
        (3, 1, one_third),
    ] + [(2, 0, one_third)] * 8


def test_activity_gaps(activity):
    activity_df = activity(
        *(
            (1, month, None)
            for month in (date(2024, 11, 30), 2, make_date(2, 9), None, 3, 5)
        ),
        (2, 9, 1),
    )
    assert sorted(collect_rows(spend.activity_gaps(activity_df))) == [
        (1, date(2024, 12, 1), make_date(1), 2),
        (1, make_date(4), make_date(4), 1),
    ]


def test_decline_warning_lead_time(table, activity):
    amounts = {
        1: (4, 3, 2, 1),
        2: (3, 2, 1),
        3: (3, 2, 1),
        4: (3, 2, 2, None, 1),
        6: (3, 2, 1),
        7: (3, 2, 1),
    }
    activity_df = activity(
        *(
            (key, make_date(m, 28), amount)
            for key in amounts
            for m, amount in enumerate(amounts[key], 1)
        )
    )
    churn_months = {
        1: make_date(5),
        2: make_date(3),
        3: make_date(2),
        4: make_date(9),
        5: make_date(9),
        7: None,
        8: make_date(1),
    }
    labels = table(
        "churn_labels",
        (6, 0, make_date(9)),
        *((key, 1, month) for key, month in churn_months.items()),
    )
    actual = timeline.decline_warning_lead_time(activity_df, labels)
    assert set(collect_rows(actual)) == {(2, 1, 16.67), (0, 1, 16.67), (None, 4, 66.67)}


def test_pre_churn_signals(table, activity):
    excluded_rows = [(1, 1, 9), (1, 8, 9), (1, None, 9), (3, 7, 9)]
    activity_df = activity(
        (1, make_date(7, 31), 10, 3),
        (1, 7, None),
        (2, 2, 5),
        (1, 2, None),
        *excluded_rows,
    )
    labels = table(
        "churn_labels", (1, 1, make_date(7)), (2, 1, make_date(2)), (3, 0, make_date(7))
    )
    actual = sorted(collect_rows(timeline.pre_churn_signals(activity_df, labels)))
    assert actual == [(0, 3, 2, 7.5, 1, 0, 1, 0), (5, 1, 1, None, 1, 0, 0, 0)]


def test_monthly_portfolio_trend(table, activity):
    rows = [
        (1, 1, 100),
        (1, make_date(1, 9), 60),
        (2, 1, 40),
        (1, 2, 199.99),
        (1, 4, 0),
        (1, 5, 7),
        (3, 5, None),
        (9, 5, 1),
    ]
    labels = table("churn_labels", (1, 0), (2, 0), (3, None))
    trend = timeline.monthly_portfolio_trend(activity(*rows, (1, None, 1)), labels)
    assert set(collect_rows(trend.drop("total_spend"))) == {
        (0, make_date(1), 2, 100, None),
        (0, make_date(2), 1, 199.99, -0.01),
        (0, make_date(4), 1, 0, None),
        (0, make_date(5), 1, 7, None),
        (None, make_date(5), 1, None, None),
    }


def test_rfm_segment_distribution_and_churn_rates(table, activity):
    scores = rfm.rfm_scores(
        activity(
            (1, 1, None), (2, 1, 5), (3, 1, 5), (4, None, 9), (5, 12, 7), (6, 12, 8)
        )
    )
    assert sorted(collect_rows(rfm.rfm_segment_distribution(scores))) == [
        (1, 1, 1, 2, 33.33),
        (2, 2, 2, 1, 16.67),
        (2, 3, 2, 1, 16.67),
        (3, 4, 3, 1, 16.67),
        (4, 2, 4, 1, 16.67),
    ]
    rates = rfm.rfm_churn_rates(
        scores, table("churn_labels", (1, 1), (2, 0), (3, 1), (5, 1), (6, None))
    )
    assert sorted(
        collect_rows(rates.filter("dimension = 'monetary'").drop("dimension"))
    ) == [
        (1, 2, 2, 1, 0.5, 0),
        (2, 2, 2, 2, 1, 12),
        (3, 1, 0, 0, None, 0),
        (4, 1, 0, 0, None, 0),
    ]


def test_feature_correlations(table):
    varying_values = [(20, 9.0, 0), (30, 5.0, 0), (40, 2.0, 1)]
    defaults = dict.fromkeys(NUMERIC_FEATURES, 1)
    rows = [
        defaults | dict(zip(("age", "spend_trend_ratio", "is_churned"), row))
        for row in varying_values
    ]
    actual = collect_rows(
        diagnostics.feature_correlations(table("churn_features", *rows))
    )
    assert len(actual) == 55 and {row[2] for row in actual} == {3}
    assert {row[:2]: row[3] for row in actual if row[3] is not None} == {
        ("spend_trend_ratio", "age"): approx(-math.sqrt(3) / 2),
        ("spend_trend_ratio", "is_churned"): approx(-1),
        ("age", "is_churned"): approx(math.sqrt(3) / 2),
    }


def test_feature_drift(table, activity):
    activity_df = activity(
        *((key, 6, 10, key // 3) for key in range(1, 5)), (2, 9, 10, 1), (1, 10, 999, 9)
    )
    drift = diagnostics.feature_drift(
        activity_df, table("churn_labels", *((key, 0) for key in range(1, 5)))
    )
    drifted_features = {
        name: psi
        for name, psi in collect_by_key(drift, "feature", "psi").items()
        if psi
    }
    assert drifted_features == {
        "total_support_calls_last_6m": approx(
            0.25 * math.log(2) + 0.25 * math.log(1.5)
        ),
        "total_spend_last_6m": approx(0.25 * math.log(4 / 3) + 0.125 * math.log(2)),
    }


def test_rule_baseline_metrics(table, activity):
    amounts = {
        1: (3, 2, 1),
        2: (300, 300, 300, 300),
        3: (900, 800, None, 700),
        4: (2000,),
        5: (1,),
    }
    activity_df = activity(
        *(
            (key, m, amount, 1)
            for key in amounts
            for m, amount in enumerate(amounts[key], 1)
        )
    )
    labels = table("churn_labels", (1, 1), (2, 0), (3, 0), (4, 1), (5, None))
    assert collect_rows(tiers.rule_baseline_metrics(activity_df, labels)) == [
        ("high_risk", 1, 0, 1, 2, 0.75, 1, 0.5, 0.6667),
        ("any_risk", 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5),
        ("falling_spend", 1, 0, 1, 2, 0.75, 1, 0.5, 0.6667),
        ("trend_below_1", 0, 1, 2, 1, 0.25, 0, 0, 0),
    ]


def test_split_churn_rate_and_feature_profile(table):
    columns = (
        "dataset_split",
        "is_churned",
        "spend_trend_ratio",
        "total_support_calls_last_6m",
    )
    rows = (
        [("train", 1, 9.0, 1)]
        + [("train", 1, 1.5, 0)] * 7
        + [("train", 0, 1.0, None)] * 248
    )
    rows.append(("test", None, 2.0, 3))
    features = table("churn_features", *(dict(zip(columns, row)) for row in rows))
    split_rates = sorted(collect_rows(checks.split_churn_rate(features)))
    assert split_rates == [("test", 1, 0, 0, 1, None), ("train", 256, 8, 248, 0, 3.13)]
    means = checks.feature_profile_by_label(features)
    profile = collect_by_key(
        means, "is_churned", "avg_spend_trend_ratio", "avg_support_calls"
    )
    assert profile == {1: (2.438, 0.13), 0: (1, None), None: (2, 3)}


def test_trial_members(table):
    june = NEW_YEAR.replace(month=6)
    offers = [
        (5, 1, june, "", 0),
        (4, 1, june, "", 1),
        (3, 1, NEW_YEAR, "", 9),
        (2, 1, None, "", 0),
    ]
    offers += [
        (6, 2, june - timedelta(microseconds=1), "", 0),
        *((10 + key, key, june, "", 0) for key in (3, 4, 5)),
    ]
    labels = table(
        "churn_labels",
        (1, 0, make_date(2)),
        (2, 1, make_date(5)),
        (3, 1, make_date(5, 31)),
        (4, 1),
    )
    members = campaign.get_trial_members(table("retention_offers", *offers * 2), labels)
    assert sorted(collect_rows(members)) == [
        (1, make_date(6), 1, False),
        (2, make_date(5), 0, True),
    ]


def test_uplift_by_tier(spark):
    rows = [(TIERS[0], 0, n == 0) for n in range(4)] + [
        (TIERS[0], 1, n == 0) for n in range(2)
    ]
    members = literal_frame(
        spark,
        [*rows, ("UNSCORED", 0, True)],
        "risk_tier string, is_control int, churned boolean",
    )
    actual = collect_rows(campaign.uplift_by_tier(members))
    assert {row[-2] for row in actual} == {7} and [row[-1] for row in actual] == approx(
        [0.1] * 4
    )
    assert [row[:-2] for row in actual] == [
        (TIERS[0], 4, 1, 2, 1, 0.25, approx(math.sqrt(3 / 64 + 1 / 8))),
        (TIERS[1], 0, 0, 0, 0, None, None),
        (TIERS[2], 0, 0, 0, 0, None, None),
        ("UNSCORED", 1, 1, 0, 0, None, None),
    ]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    statements = [
        make_statement(
            1,
            1,
            1,
            500,
            late_payment_flag=1,
            customer_support_calls=2,
            transaction_count=4,
        ),
        make_statement(2, 1, make_date(2, 15), -20, transaction_count=0),
        make_statement(3, 2, None, 0, transaction_count=0, rewards_redeemed_flag=1),
        make_statement(4, 3, 2, 480),
        make_statement(5, 4, 2, None, transaction_count=None),
    ]
    customers = [
        (1, 30, None, "A", 0, make_date(10, 15)),
        (2, 30, None, "A"),
        (3, 30, "Gold", "A"),
        (4, 30, "Gold"),
    ]
    tickets = [
        (1, 1, "fees", 0, NEW_YEAR),
        (2, None, "fees", 1, NEW_YEAR),
        (3, 2, "late", None),
        (4, 9, "", 1),
    ]
    tables = {
        "customers": to_records("customers", customers),
        "monthly_activity": statements,
        "churn_labels": to_records("churn_labels", [(1, 1, make_date(3)), (2, None)]),
        "support_tickets": to_records("support_tickets", tickets),
        "activity_feed": to_records(
            "activity_feed",
            [(1, 1, 1, " 2025-02-28T23:00-05:00"), (2, 1, 1, "2025-02-29")],
        ),
    }
    return write_portfolio(tmp_path_factory.mktemp("small"), **tables)


@pytest.mark.parametrize(
    "view, first_to_last_column",
    [
        (drilldowns.above_average_spenders, {1: 480}),
        (drilldowns.customer_tenure, {1: 1, 2: None, 3: None, 4: None}),
        (drilldowns.card_type_shares, {None: 50, "Gold": 50}),
        (drilldowns.distressed_statements, {1: 1}),
        (
            drilldowns.statement_spend_bands,
            {1: "regular", 2: "refund", 3: "idle", 4: "light", 5: "unknown"},
        ),
        (drilldowns.spend_per_transaction, {1: 125, 2: None, 3: None, 4: 480, 5: None}),
        (
            drilldowns.last_active_month,
            {1: make_date(2, 15), 2: None, 3: make_date(2), 4: make_date(2)},
        ),
        (drilldowns.support_intensity, {1: 0.5, 2: 0, 3: 0, 4: 0}),
        (drilldowns.spender_ranks, {1: 1, 2: 2, 3: 1, 4: 2}),
        (drilldowns.spend_quartiles, {4: 1, 2: 2, 1: 3, 3: 4}),
        (
            drilldowns.customer_records,
            {1: make_date(10, 15), 2: None, 3: None, 4: None},
        ),
        (drilldowns.customer_overview, {1: "fees", 2: "late", 3: None, 4: None}),
        (drilldowns.statement_count, {5: 5}),
        (drilldowns.spend_ledger, {1: 500, 2: -20, 3: 0, 4: 480, 5: None}),
        (drilldowns.statement_calendar, dict.fromkeys(range(1, 6), make_date(1))),
        (drilldowns.monthly_means, {make_date(1): 1, make_date(2): 0, None: 0}),
        (drilldowns.history_completeness, {1: 2, 2: 1, 3: 1, 4: 0}),
        (drilldowns.lifetime_totals, {1: 2, 2: 0, 3: 0, 4: 0}),
        (drilldowns.lifetime_means, {1: 0.5, 2: 0, 3: 0, 4: 0}),
        (drilldowns.spend_run_rate, {1: 2880, 2: 0, 3: 5760, 4: None}),
        (drilldowns.identified_tickets, {1: 0, 3: None, 4: 1}),
        (drilldowns.labelled_tickets, {1: 1, 3: None}),
        (drilldowns.delivered_months, {1: make_date(2, 28), 2: None}),
    ],
)
def test_drilldowns(spark, small_dir, view, first_to_last_column):
    assert {
        row[0]: row[-1] for row in view(spark, small_dir).collect()
    } == first_to_last_column


@pytest.mark.parametrize(
    "view, columns, expected",
    [
        (
            drilldowns.customers_by_card_and_flag,
            [],
            {(None, 0, 1), (None, None, 1), ("Gold", None, 2)},
        ),
        (
            drilldowns.card_mix_by_state,
            [],
            {("A", None, 2, 66.67), ("A", "Gold", 1, 33.33), (None, "Gold", 1, 100)},
        ),
        (drilldowns.flagged_spend, [], {(1, 500, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0)}),
        (
            drilldowns.spend_history,
            ["spend_1_month_ago", "spend_2_months_ago"],
            {(None, None), (500, None)},
        ),
        (
            drilldowns.statement_recency_ranks,
            ["statement_id", "month_rank"],
            {(1, 2), (2, 1), (3, 1), (4, 1), (5, 1)},
        ),
        (
            drilldowns.support_contacts,
            ["month", "contacts"],
            {(make_date(1), 2), (make_date(1), 1), (None, 1)},
        ),
    ],
)
def test_drilldowns_with_multiple_rows_per_key(
    spark, small_dir, view, columns, expected
):
    assert set(collect_rows(view(spark, small_dir), *columns)) == expected


def test_sorted_drilldowns_break_ties_by_id_and_put_nulls_last(spark, small_dir):
    assert [
        row[0] for row in drilldowns.statements_by_spend(spark, small_dir).collect()
    ] == [1, 4, 3, 2, 5]
    assert [row[0] for row in drilldowns.top_spenders(spark, small_dir).collect()] == [
        1,
        3,
        2,
        4,
    ]
