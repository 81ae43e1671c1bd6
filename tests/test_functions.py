"""Test column expressions against exact arithmetic and the standard library."""

import hashlib
import math
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from operator import add

import pytest
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import (
    capped,
    truncate_for_exact_sum,
    percent,
    ratio_or_default,
    rounded_quotient,
)
from holdfast.functions.dates import calendar_months, utc_date, whole_months
from holdfast.functions.draws import seeded_uniform
from holdfast.functions.parsing import parse_amount, parse_date
from holdfast.functions.risk import TIERS, RiskRule, risk_tier
from holdfast.sources.literal import literal_frame
from tests.portfolio import BAD_AMOUNTS, BAD_MONTHS


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to input rows of the given SQL types."""

    def apply(function, types, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        df = literal_frame(
            spark,
            rows,
            ", ".join(f"c{index} {sql_type}" for index, sql_type in enumerate(types)),
        )
        return [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]

    return apply


def round_half_away_from_zero(value: Fraction, scale: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**scale + Fraction(1, 2)), value)
        / 10**scale
    )


def test_quotient_rounding_matches_exact_arithmetic(evaluate):
    pairs = [
        (n, d)
        for n in (*range(-45, 46), 201, 10**17 + 5)
        for d in (-8, 3, 32, 200, 800, 20_000)
    ]
    exact = [Fraction(n, d) for n, d in pairs]
    types = ["bigint", "bigint"]
    assert evaluate(
        lambda n, d: rounded_quotient(n, d, 2), types, pairs
    ) == pytest.approx(
        [round_half_away_from_zero(value, 2) for value in exact], rel=1e-15
    )
    assert evaluate(percent, types, pairs) == pytest.approx(
        [round_half_away_from_zero(100 * value, 2) for value in exact], rel=1e-15
    )
    assert evaluate(
        lambda n, d: rounded_quotient(n, d, 4, half_even=True), types, pairs
    ) == [float(round(value, 4)) for value in exact]


def test_zero_null_and_negative_divisors(evaluate):
    pairs = [(6, 0), (6, None), (6, -2), (None, 2), (6, 4)]
    assert evaluate(percent, ["int", "int"], pairs) == [None, None, -300, None, 150]
    assert evaluate(ratio_or_default, ["int", "int"], pairs) == [1, 1, 1, None, 1.5]


def test_capped_preserves_nulls_and_has_no_lower_bound(evaluate):
    assert evaluate(lambda value: capped(value, 5), ["double"], [10, 5, -9, None]) == [
        5,
        5,
        -9,
        None,
    ]


def test_truncated_weights_sum_exactly_with_negligible_precision_loss(evaluate):
    weights = [1000 / (2 * 179), 1000 / (2 * 821)]
    minority_weight, majority_weight = evaluate(
        lambda weight: truncate_for_exact_sum(weight, 1000), ["double"], weights
    )
    assert [minority_weight, majority_weight] == pytest.approx(weights, rel=1e-12)
    row_weights = [minority_weight] * 179 + [majority_weight] * 821
    assert (
        reduce(add, row_weights)
        == reduce(add, reversed(row_weights))
        == sum(map(Fraction, row_weights))
    )


def test_month_differences(evaluate):
    start_dates = [
        date(2025, 10, 15),
        date(2025, 10, 1),
        date(2025, 12, 28),
        date(2026, 1, 1),
        None,
    ]
    pairs = [(start, date(2025, 12, 1)) for start in start_dates]
    assert evaluate(whole_months, ["date", "date"], pairs) == [1, 2, 0, -1, None]
    assert evaluate(calendar_months, ["date", "date"], pairs) == [2, 2, 0, -1, None]


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        datetime(2025, 3, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc),
        datetime(2025, 4, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc),
    ]
    assert evaluate(utc_date, ["timestamp"], timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_date_parsing(evaluate):
    valid = [
        "2024-02-29",
        "  2024-02-29 ",
        "2024-02-29T23:30:00-05:00",
        "2024-02-29 any\nthing",
        "2024-02-29T",
    ]
    invalid = [*BAD_MONTHS, "0000-01-01", "2025-13-01", "2025-1-01", "\uff12025-01-01"]
    assert evaluate(parse_date, ["string"], valid + invalid) == [
        date(2024, 2, 29)
    ] * len(valid) + [None] * len(invalid)


def test_amount_parsing(evaluate):
    valid = ["0", " -12.5 ", "007.10", "9999999999999999.99"]
    parsed = evaluate(parse_amount, ["string"], [*valid, *BAD_AMOUNTS, None])
    assert parsed == [*map(Decimal, valid), *[None] * (len(BAD_AMOUNTS) + 1)]


def test_seeded_uniform_is_reproducible_outside_spark(evaluate):
    keys = [0, -7, 700_000_000_000]
    expected = [
        int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    ]
    assert evaluate(lambda key: seeded_uniform(key, 7), ["bigint"], keys) == expected


def test_tier_thresholds_are_inclusive(evaluate):
    high, medium, low = TIERS
    probabilities = [1, 0.6, 0.5999, 0.3, 0.2999, 0, None]
    assert evaluate(risk_tier, ["double"], probabilities) == [
        high,
        high,
        medium,
        medium,
        low,
        low,
        None,
    ]


def test_segment_thresholds_are_exclusive_and_configurable(evaluate):
    totals = [
        (49, 0, 1),
        (50, 0, 1),
        (49, 0, None),
        (100, 0, 1),
        (0, 1, 5),
        (None, 0, 1),
        (0, None, 1),
    ]
    segments = evaluate(
        RiskRule(high_risk_spend=50, medium_risk_spend=100).segment, ["int"] * 3, totals
    )
    assert segments == ["HIGH_RISK", "MEDIUM_RISK", "MEDIUM_RISK", *["LOW_RISK"] * 4]
