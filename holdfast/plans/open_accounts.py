"""Batch scoring of open accounts with a previously trained and saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.features.table import open_accounts
from holdfast.functions.risk import risk_tier
from holdfast.models.model import ChurnModel
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.namespaces import Namespace

SCORE_TABLE = "open_account_scores"


def score_open_accounts(
    features: DataFrame,
    model_path: str,
    outputs: Namespace,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the score table with one row per customer not known to have churned, and return it.

    Customers missing a numeric feature are included with ``scored`` set to 0 rather than silently dropped.
    """
    model = ChurnModel.load(outputs.spark, model_path)
    probability = F.col("churn_probability")
    scores = model.score(open_accounts(features)).select(
        "customer_id",
        probability.isNotNull().cast("int").alias("scored"),
        probability,
        risk_tier(probability, *settings.tier_cut_offs).alias("risk_tier"),
    )
    outputs.write(scores, SCORE_TABLE)
    return outputs.read(SCORE_TABLE, scores.schema)
