"""Helpers for comparing Spark results with DuckDB SQL results on the same files."""

from __future__ import annotations

import io
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from holdfast.definitions import build_sql_definition
from holdfast.registry import named_queries
from holdfast.sources.schemas import INPUT_TABLES


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB, with the tables in ``data_dir`` and any ``extra_tables`` registered as views."""
    with duckdb.connect() as connection:
        for name in (*INPUT_TABLES, "activity_feed"):
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, build_sql_definition(name))


def _sort_canonically(table: pa.Table) -> pa.Table:
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns)
    }
    exact_columns = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    }
    rounded_columns = {
        name: pc.round(column, 6)
        for name, column in columns.items()
        if name not in exact_columns
    }
    sort_keys = pa.table({**exact_columns, **rounded_columns})
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a small floating-point tolerance."""
    tables = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    left, right = map(_sort_canonically, tables)
    left_schema, right_schema = (
        [(field.name, field.type) for field in table.schema] for table in (left, right)
    )
    assert left_schema == right_schema, f"{left_schema} != {right_schema}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert (
                left[name].is_null().equals(right[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left[name], right[name], rtol=1e-10, atol=1e-11, err_msg=name
            )
        elif not left[name].equals(right[name]):
            row_pairs = zip(left.to_pylist(), right.to_pylist())
            raise AssertionError(
                next(f"{a} != {b}" for a, b in row_pairs if a[name] != b[name])
            )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping ``key``, which must be unique, to a column value or a tuple of several."""
    rows = collect_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run the named queries concurrently and return their futures. Run serially, they mostly wait on tiny jobs."""
    queries = named_queries()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def shuffled_folders(df: DataFrame) -> set[str]:
    """Return the names of the source directories scanned upstream of any exchange in the physical plan of ``df``."""

    def walk(node, is_shuffled: bool) -> set[str]:
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            return (
                {node.relation().location().rootPaths().head().getName()}
                if is_shuffled
                else set()
            )
        children = (node.children().apply(i) for i in range(node.children().size()))
        return set().union(
            *(
                walk(child, is_shuffled or "Exchange" in node.nodeName())
                for child in children
            )
        )

    root = df._jdf.queryExecution().executedPlan()
    return walk(
        root.executedPlan() if root.nodeName() == "AdaptiveSparkPlan" else root, False
    )


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )
