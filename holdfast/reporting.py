"""Log the small check tables that jobs produce, and persist them so they remain available after the logs expire."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.session import map_concurrently

if TYPE_CHECKING:
    from holdfast.sources.namespaces import Namespace

log = logging.getLogger("holdfast")
log.setLevel(logging.INFO)
# Log to stderr until the application configures its own logging.
_fallback_handler = logging.StreamHandler()
_fallback_handler.addFilter(lambda record: not logging.getLogger().handlers)
log.addHandler(_fallback_handler)


def log_table(title: str, df: DataFrame, max_rows: int = 20) -> None:
    """Log the first ``max_rows`` rows of ``df`` as an aligned table."""
    _log_rows(title, df.limit(max_rows).toArrow())


def report(
    checks: Mapping[str, DataFrame], outputs: Namespace | None
) -> dict[str, pa.Table]:
    """Collect each small check table once, write it to ``outputs`` if given, log it, and return the results by name."""

    def collect_and_write(name: str) -> pa.Table:
        table = checks[name].toArrow()
        if outputs:
            outputs.write(
                outputs.spark.createDataFrame(table, checks[name].schema).coalesce(1),
                name,
            )
        return table

    spark = next(iter(checks.values())).sparkSession
    results = dict(
        zip(checks, map_concurrently(spark, collect_and_write, checks, len(checks)))
    )
    for name, table in results.items():
        _log_rows(name, table)
    return results


def _log_rows(title: str, table: pa.Table) -> None:
    lines = [
        table.column_names,
        *([str(value) for value in row.values()] for row in table.to_pylist()),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    log.info(
        "%s\n%s",
        title,
        "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines),
    )
