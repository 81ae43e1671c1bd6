"""Test evaluation metrics on synthetic predictions against reference calculations."""

import random

import numpy as np
import pytest

from holdfast.functions.risk import SEGMENTS, TIERS
from holdfast.models import curves, tiers
from holdfast.sources.literal import literal_frame
from tests.comparison import pairwise_auc, collect_rows


@pytest.fixture
def predictions(spark):
    def make_predictions(labels, probabilities):
        rows = [
            (i, label, p, int(p > 0.5))
            for i, (label, p) in enumerate(zip(labels, probabilities))
        ]
        schema = "customer_id bigint, actual_churned int, churn_probability double, predicted_churned int"
        return literal_frame(spark, rows, schema)

    return make_predictions


@pytest.fixture(scope="module")
def noisy():
    """Return labels and probabilities with many ties, some exactly on a threshold."""
    rng = random.Random(1)
    probabilities = np.array(
        [rng.choice([0, 0.15, 0.3, 0.35, 0.6, 1, rng.random()]) for _ in range(403)]
    )
    return np.array([int(rng.random() < p) for p in probabilities]), probabilities


def test_ranking_metrics_match_brute_force(predictions, noisy):
    labels, scores = noisy
    cdf_diffs = [
        np.mean(scores[labels == 1] <= cutoff) - np.mean(scores[labels == 0] <= cutoff)
        for cutoff in scores
    ]
    metrics = curves.compute_ranking_metrics(
        predictions(labels, scores).selectExpr("*", "NULL::int AS part"), ["part"]
    ).first()
    assert (metrics.churned, metrics.retained) == (labels.sum(), (1 - labels).sum())
    assert (metrics.roc_auc, metrics.ks) == pytest.approx(
        (pairwise_auc(labels, scores), np.abs(cdf_diffs).max())
    )


def test_ranking_metrics_are_null_for_single_class(predictions):
    metrics = curves.compute_ranking_metrics(
        predictions([0, 0], [0.1, 0.2]), ["predicted_churned"]
    )
    assert collect_rows(metrics, "churned", "retained", "roc_auc", "ks") == [
        (0, 2, None, None)
    ]


def test_threshold_sweep(predictions, noisy):
    labels, scores = noisy
    sweep = curves.threshold_sweep(
        {"m": predictions(labels, scores), "unused": predictions([], [])}
    )
    expected = []
    for pct in range(0, 101, 5):
        flagged = labels[scores >= pct / 100]
        tp = flagged.sum()
        expected.append(
            (
                "m",
                pct,
                len(flagged),
                tp,
                labels.sum(),
                tp / len(flagged),
                tp / labels.sum(),
            )
        )
        expected.append(("unused", pct, 0, 0, 0, 0, 0))
    assert sorted(collect_rows(sweep)) == sorted(expected)


def test_gains_by_decile(predictions, noisy):
    labels, scores = noisy
    expected, captured = [], 0
    for decile, indices in enumerate(
        np.array_split(np.argsort(-scores, kind="stable"), 10), start=1
    ):
        churned = labels[indices].sum()
        captured += churned
        lift = labels[indices].mean() / labels.mean()
        expected.append(
            (
                decile,
                len(indices),
                churned,
                scores[indices].mean(),
                captured / labels.sum(),
                lift,
            )
        )
    np.testing.assert_allclose(
        sorted(collect_rows(curves.gains_by_decile(predictions(labels, scores)))),
        expected,
    )


def test_gains_with_few_rows_and_no_churners(predictions):
    gains = curves.gains_by_decile(predictions([0, 0], [0.1, 0.1]))
    assert sorted(collect_rows(gains)) == [
        (1, 1, 0, 0.1, None, None),
        (2, 1, 0, 0.1, None, None),
    ]


def test_tier_reports(spark, predictions):
    high, _, low = TIERS
    tiered = tiers.risk_predictions(
        predictions([1, 0, 1, 0, 0], [0.9, 0.6, 0.1, 0.1, 0.2])
    )
    assert collect_rows(tiers.risk_tier_churn_rate(tiered)) == [
        (low, 3, 1, 1 / 3),
        (high, 2, 1, 0.5),
    ]

    segment_rows = enumerate(
        ["HIGH_RISK", "LOW_RISK", "LOW_RISK", "LOW_RISK", "HIGH_RISK", "MEDIUM_RISK"]
    )
    segments = literal_frame(
        spark, segment_rows, "customer_id bigint, risk_segment string"
    )
    crosstab = tiers.rule_vs_model_tiers(tiered, segments)
    cells = {row[:2]: row[2:] for row in collect_rows(crosstab)}
    assert cells.keys() == {(segment, tier) for segment in SEGMENTS for tier in TIERS}
    assert cells["LOW_RISK", low] == (2, 1, 3, 1) and cells["LOW_RISK", high] == (
        1,
        0,
        3,
        1,
    )
    assert cells["HIGH_RISK", high] == (1, 1, 2, 1) and cells["MEDIUM_RISK", low] == (
        0,
        0,
        0,
        0,
    )
