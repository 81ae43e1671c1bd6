"""Retention business rules: risk segments from recent behaviour and risk tiers from predicted churn probability."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for rule-based segments and model-based tiers, in descending order of risk.
SEGMENTS = ("HIGH_RISK", "MEDIUM_RISK", "LOW_RISK")
TIERS = (
    "HIGH_RISK - Immediate retention offer",
    "MEDIUM_RISK - Monitor + light engagement",
    "LOW_RISK - No action needed",
)
HIGH_RISK, MEDIUM_RISK, LOW_RISK = SEGMENTS
HIGH_TIER_FROM, MEDIUM_TIER_FROM = 0.6, 0.3


@dataclass(frozen=True)
class RiskRule:
    """Segmentation rule: with no rewards, low spend is medium risk; very low spend plus a support call is high risk."""

    statements: int = 3
    high_risk_spend: float = 500
    medium_risk_spend: float = 1000

    def segment(self, spend: Column, rewards: Column, calls: Column) -> Column:
        """Assign a risk segment from totals over the latest ``statements``. A null total matches no condition."""
        has_no_rewards = rewards == 0
        return (
            F.when(
                has_no_rewards & (spend < self.high_risk_spend) & (calls >= 1),
                HIGH_RISK,
            )
            .when(has_no_rewards & (spend < self.medium_risk_spend), MEDIUM_RISK)
            .otherwise(LOW_RISK)
        )


DEFAULT_RULE = RiskRule()


def risk_tier(
    probability: Column, high: float = HIGH_TIER_FROM, medium: float = MEDIUM_TIER_FROM
) -> Column:
    """Map a churn probability to its risk tier and recommended action. Return null for a null probability."""
    high_tier, medium_tier, low_tier = TIERS
    return (
        F.when(probability >= high, high_tier)
        .when(probability >= medium, medium_tier)
        .when(probability >= 0, low_tier)
    )


def is_strictly_decreasing(oldest: Column, middle: Column, latest: Column) -> Column:
    """Check whether three values are strictly decreasing. Return false for ties or nulls."""
    return F.coalesce((oldest > middle) & (middle > latest), F.lit(False))
