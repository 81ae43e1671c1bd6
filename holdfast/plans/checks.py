"""Load the check results written by the feature and model jobs, for comparison across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.summaries import union_with_source
from holdfast.sources.namespaces import Namespace

# Each job's check tables, mapped to their key columns.
_FEATURE_CHECK_KEYS = {
    "split_churn_rate": ["dataset_split"],
    "feature_profile_by_label": ["is_churned"],
}
_MODEL_CHECK_KEYS = {
    "set_aside": ["dataset_split"],
    "confusion_matrix": ["model", "actual", "predicted"],
    "classification_report": ["model", "report_line"],
    "risk_tier_churn_rate": ["risk_tier"],
}


def build_checks_table(feature_checks: Namespace, model_checks: Namespace) -> DataFrame:
    """Combine the check tables in long format: ``check_name``, ``item`` (the row key), ``measure`` and ``value``."""

    def unpivot_check(df: DataFrame, keys: list[str]) -> DataFrame:
        row_key = F.concat_ws(
            "|", *(F.coalesce(F.col(key).cast("string"), F.lit("null")) for key in keys)
        )
        measures = [
            F.col(name).cast("double") for name in df.columns if name not in keys
        ]
        return df.select(row_key.alias("item"), *measures).unpivot(
            "item", None, "measure", "value"
        )

    sources = ((feature_checks, _FEATURE_CHECK_KEYS), (model_checks, _MODEL_CHECK_KEYS))
    tables = {
        name: unpivot_check(namespace.read_output(name), keys)
        for namespace, checks in sources
        for name, keys in checks.items()
    }
    return union_with_source(tables, "check_name")
