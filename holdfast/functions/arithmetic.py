"""Arithmetic helpers that are safe against division by zero and independent of row order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any count or monetary sum, while letting Spark keep a scale of 16 when dividing two of them.
_OPERAND = "decimal(22,2)"


def _decimal_quotient(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast(_OPERAND), denominator.cast(_OPERAND))


def rounded_quotient(
    numerator: Column, denominator: Column, scale: int, half_even: bool = False
) -> Column:
    """Divide counts or amounts, rounding half away from zero or half to even. Return null for a zero denominator.

    Uses decimal division because floating-point error can push an exact tie to either side of the rounding boundary.
    """
    round_fn = F.bround if half_even else F.round
    return round_fn(_decimal_quotient(numerator, denominator), scale).cast("double")


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimal places, or null if ``whole`` is zero."""
    return (F.round(_decimal_quotient(part, whole), 4) * 100).cast("double")


def quotient(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null for a zero denominator.

    Monetary averages are computed as an exact sum divided by a count, because averaging a decimal column
    keeps only six decimal places and averaging a double column depends on row order.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_default(
    numerator: Column, denominator: Column, default: float = 1.0
) -> Column:
    """Return the quotient, or ``default`` if the denominator is zero, negative or null."""
    return F.when(denominator > 0, quotient(numerator, denominator)).otherwise(default)


def capped(value: Column, upper: float) -> Column:
    """Cap ``value`` at ``upper``. Unlike ``least``, this preserves nulls."""
    return F.when(value > upper, upper).otherwise(value)


def truncate_for_exact_sum(value: Column, total: int) -> Column:
    """Round off the low-order bits of ``value`` so that sums up to twice ``total`` are order-independent.

    Spark merges partial sums in arrival order. In a decision tree, the resulting floating-point noise would
    break ties between equally good splits, making training on the same data nondeterministic.
    """
    step = math.ulp(2.0 * total)
    return F.rint(value / step) * step
