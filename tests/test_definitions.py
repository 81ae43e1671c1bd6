"""Every query that can be expressed in SQL returns the same rows as its SQL definition."""

import pytest

from holdfast.definitions import list_definitions, build_sql_definition
from holdfast.registry import named_queries
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    run_queries_concurrently,
)

QUERIES = named_queries()
DEFINITION_BY_QUERY = {
    **{name: name for name in list_definitions() if name in QUERIES},
    "catalog_feature_table": "feature_table",
}
SLICED_OR_SAMPLED_QUERIES = [
    "mom_spend_change",
    "declining_spend",
    "spend_decline_streaks",
    "statement_recency_ranks",
    "rfm_scores",
    "feature_ranking_power",
    "pooled_accounts_approx",
]
FIXED_OR_EAGER_QUERIES = [
    "input_quality_audit",
    "rule_baseline_metrics",
    "feature_snapshots",
    "feature_table_refresh",
    "dashboard_extract_export",
    "one_hot_encode",
    "feature_correlations",
    "balanced_class_weights",
    "pooled_accounts_approx",
    "stream_risk_segments",
    "stream_feed_merge",
    "statement_history_job",
]
LARGE_JOIN_QUERIES = [
    "feature_table_refresh",
    "monthly_portfolio_trend",
    "above_average_spenders",
]


def assert_matches_definition(spark, data_dir, query_name):
    assert_same_rows(
        QUERIES[query_name](spark, data_dir),
        run_reference_query(data_dir, DEFINITION_BY_QUERY[query_name]),
    )


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir, request):
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return run_queries_concurrently(
        spark, awkward_dir, [item.callspec.params["name"] for item in selected_tests]
    )


def test_definition_names_are_unique():
    assert len(set(list_definitions())) == len(list_definitions())


def test_unknown_definition_raises_key_error_with_name():
    with pytest.raises(KeyError, match="no_such_report"):
        build_sql_definition("no_such_report")
