"""Incremental refresh of the feature table from the statement table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.features.table import feature_table
from holdfast.operators.joins import join_dimension
from holdfast.sources.scratch import materialize
from holdfast.sources.versioned import KeyedTable

_LABEL_PREFIX = "statements-"


def refresh_features(
    statements: KeyedTable, customers: DataFrame, labels: DataFrame, path: str
) -> KeyedTable:
    """Incrementally refresh the feature table at ``path``. The first call builds it in full.

    Later calls recompute only the customers whose statements changed since the last refresh. Each commit is
    labelled with the statement table version it was computed from, so the next refresh catches up after a
    missed or interrupted one. Nothing is written if the table is already up to date.
    """
    version = statements.version()
    commit_label = f"{_LABEL_PREFIX}{version}"
    activity = statements.read(version)
    all_features = feature_table(activity, customers, labels)
    features = KeyedTable(statements.spark, path, all_features.schema, ["customer_id"])

    commits = features.commits()
    if not commits:
        features.upsert(all_features, commit_label)
    elif commits[-1].label != commit_label:
        last_processed_version = int(commits[-1].label.removeprefix(_LABEL_PREFIX))
        changed_ids = materialize(
            get_changed_customers(statements, last_processed_version, version)
        )
        recomputed = feature_table(
            join_dimension(activity, changed_ids, "customer_id", "left_semi"),
            customers,
            labels,
        )
        has_no_statements = F.isnull("dataset_split")
        features.upsert(
            changed_ids.join(recomputed, "customer_id", "left"),
            commit_label,
            has_no_statements,
        )
    return features


def get_changed_customers(
    statements: KeyedTable, from_version: int, to_version: int
) -> DataFrame:
    """Return the ids of customers with changed statements, including the old and new owner of a reassigned one."""
    old_rows = statements.matching(
        statements.changed_keys(from_version, to_version), from_version
    )
    return (
        old_rows.unionByName(statements.written_rows(from_version, to_version))
        .select("customer_id")
        .distinct()
    )
