"""Model time to churn using Cox proportional hazards with time-varying monthly covariates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.analysis.churn import filter_known_outcomes
from holdfast.features.snapshots import DEFAULT_MONTHS, feature_snapshots
from holdfast.models.encoding import ACTIVITY_FEATURES, Encoding
from holdfast.models.training import ConvergenceError
from holdfast.sources.literal import literal_array, literal_frame
from holdfast.sources.scratch import materialize

_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 1e-5


class _Likelihood(NamedTuple):
    """The penalised log partial likelihood at given coefficients, its gradient, and its negative Hessian."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def churn_hazard_model(
    activity: DataFrame,
    labels: DataFrame,
    months: Sequence[date] = DEFAULT_MONTHS,
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Estimate each activity feature's hazard ratio for next-month churn, per one standard deviation increase.

    Each monthly snapshot is a risk set, and tied events in the same month are handled with Breslow's method.
    ``l2_penalty`` times half the sum of squared coefficients is subtracted from the log partial likelihood.
    """
    encoding = Encoding(ACTIVITY_FEATURES)
    at_risk_df = feature_snapshots(activity, labels, months).filter(
        encoding.is_complete()
    )
    churns_next_month = F.col("left_in").eqNullSafe(F.add_months("snapshot_month", 1))
    survival_df = materialize(
        at_risk_df.join(filter_known_outcomes(labels), "customer_id").withColumn(
            "event", churns_next_month
        )
    )
    customer_months, event_count = survival_df.agg(
        F.count("*"), F.count_if("event")
    ).first()
    if not event_count:
        raise ValueError(
            "Cannot fit a hazard model: nobody leaves in the month after a snapshot"
        )
    scaled_df = survival_df.select(
        "snapshot_month",
        "event",
        encoding.standardized_on(survival_df).values().alias("values"),
    )
    coefficients = fit_cox(
        materialize(scaled_df), "snapshot_month", len(encoding.names), l2_penalty
    )
    rows = [
        (name, value, np.exp(value), customer_months, event_count)
        for name, value in zip(encoding.names, coefficients)
    ]
    schema = "feature string, coefficient double, hazard_ratio double, customer_months bigint, events bigint"
    return literal_frame(activity.sparkSession, rows, schema)


def fit_cox(
    df: DataFrame, risk_set_col: str, num_features: int, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit a Cox model using Newton's method and return its coefficients.

    ``df`` must have an ``event`` flag and a ``values`` array of length ``num_features``. Each iteration runs one
    aggregation that collects a few sums per risk set. A step that overshoots is halved.
    """
    coefficients = np.zeros(num_features)
    current = _compute_likelihood(df, risk_set_col, coefficients, l2_penalty)
    step = np.linalg.solve(current.curvature, current.gradient)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step
        candidate = _compute_likelihood(
            df, risk_set_col, coefficients + step, l2_penalty
        )
        if np.isfinite(candidate.curvature).all() and candidate.value >= current.value:
            coefficients = coefficients + step
            current = candidate
            step = np.linalg.solve(current.curvature, current.gradient)
        else:
            step /= 2
    raise ConvergenceError(
        f"The hazard model has not converged in {_MAX_ITERATIONS} passes"
    )


def _compute_likelihood(
    df: DataFrame, risk_set_col: str, coefficients: np.ndarray, l2_penalty: float
) -> _Likelihood:
    num_features = len(coefficients)
    # Append a constant 1 to the features so that one matrix of sums holds their zeroth, first and second moments.
    terms = [*(f"values[{index}]" for index in range(num_features)), "1D"]
    upper_triangle = np.triu_indices(num_features + 1)
    risk_df = df.withColumn(
        "weights", literal_array(coefficients.tolist(), "double")
    ).withColumn(
        "risk",
        F.exp(
            F.expr(
                " + ".join(
                    f"values[{index}] * weights[{index}]"
                    for index in range(num_features)
                )
            )
        ),
    )
    event_sums_sql = ", ".join(f"sum(IF(event, {term}, 0))" for term in terms)
    moment_sums_sql = ", ".join(
        f"sum(risk * {terms[i]} * {terms[j]})" for i, j in zip(*upper_triangle)
    )
    risk_set_sums = (
        risk_df.groupBy(risk_set_col)
        .agg(F.expr(f"array({event_sums_sql})"), F.expr(f"array({moment_sums_sql})"))
        .collect()
    )

    gradient = -l2_penalty * coefficients
    neg_hessian = l2_penalty * np.eye(num_features)
    log_likelihood = gradient @ coefficients / 2
    for _, (*event_feature_sums, event_count), moment_sums in risk_set_sums:
        moments = np.zeros((num_features + 1, num_features + 1))
        moments[upper_triangle] = moments.T[upper_triangle] = moment_sums
        with np.errstate(all="ignore"):
            total_risk = moments[num_features, num_features]
            mean = moments[num_features, :num_features] / total_risk
            log_likelihood += coefficients @ event_feature_sums - event_count * np.log(
                total_risk
            )
            gradient += event_feature_sums - event_count * mean
            neg_hessian += event_count * (
                moments[:num_features, :num_features] / total_risk
                - np.outer(mean, mean)
            )
    return _Likelihood(log_likelihood, gradient, neg_hessian)
