"""Compute exact ranks and running totals without shuffling an entire group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import join_null_safe
from holdfast.operators.sequences import with_previous
from holdfast.operators.slices import SLICE, slice_by_order
from holdfast.sources.scratch import materialize


def first_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col`` if given.

    Spark also applies a simple ``row_number`` limit before the shuffle, so a hot key shuffles at most ``n`` rows
    per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_n_df = df.withColumn("_rank", row_number).filter(F.col("_rank") <= n)
    return (
        top_n_df.withColumnRenamed("_rank", rank_col)
        if rank_col
        else top_n_df.drop("_rank")
    )


def rows_with_nth_largest(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return all rows with the ``n``-th largest distinct ``value_col`` per key, treating null as the smallest.

    Distinct values are ranked instead of rows, since any number of rows may tie for the top ranks.
    """
    ranked_values = first_n_per_key(
        df.select(*keys, value_col).distinct(), keys, [F.desc(value_col)], n, "_place"
    )
    return join_null_safe(
        df, ranked_values.filter(F.col("_place") == n), [*keys, value_col], "left_semi"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
    num_slices: int | None = None,
) -> DataFrame:
    """Add a per-key running total (``<name>_so_far``) and overall total (``<name>_total``) for each amount.

    Sums are computed within each slice, then combined with the other slices' subtotals for keys that span
    multiple slices. The amounts must not be null.
    """
    sliced = slice_by_order(df, [*keys, *order], num_slices)
    key_window = Window.partitionBy(*keys)
    preceding_slices_window = key_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_window = Window.partitionBy(*keys, SLICE)
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )

    cross_slice_cols, output_cols = [], []
    for name, amount in amounts.items():
        subtotal = F.sum(amount)
        offset_col = f"_{name}_before"
        total_col = f"_{name}_overall"
        cross_slice_cols.append(
            F.sum(subtotal).over(preceding_slices_window).alias(offset_col)
        )
        cross_slice_cols.append(F.sum(subtotal).over(key_window).alias(total_col))
        output_cols.append(
            (subtotal.over(running_window) + F.zeroifnull(offset_col)).alias(
                f"{name}_so_far"
            )
        )
        output_cols.append(
            F.coalesce(total_col, subtotal.over(slice_window)).alias(f"{name}_total")
        )

    # Safe to broadcast: there are at most two rows per slice and at most MAX_SLICES slices.
    offsets = F.broadcast(
        sliced.rows.filter(sliced.is_cut(keys))
        .groupBy(*keys, SLICE)
        .agg(*cross_slice_cols)
    )
    return join_null_safe(sliced.distributed(), offsets, [*keys, SLICE], "left").select(
        *df.columns, *output_cols
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Column, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order`` ascending."""
    numbered_df = with_running_totals(
        df.withColumn("_order", order), keys, ["_order"], {"_rows": F.lit(1)}
    )
    return numbered_df.select(*df.columns, F.col("_rows_so_far").alias(output_col))


def with_dense_rank(
    df: DataFrame, key: str, order: Column, output_col: str
) -> DataFrame:
    """Add a dense rank per key, sorted by ``order`` ascending. Ties share a rank, and there are no gaps."""
    lagged_df = with_previous(
        df.withColumn("_order", F.struct(order)),
        key,
        ["_order"],
        "_order",
        ["_previous"],
    )
    lagged_df = materialize(
        lagged_df.withColumn(
            "_is_tie", F.col("_order").eqNullSafe(F.col("_previous"))
        ).drop("_previous")
    )
    ranked_df = with_running_totals(
        lagged_df,
        [key],
        ["_order", "_is_tie"],
        {"_values": (~F.col("_is_tie")).cast("int")},
    )
    return ranked_df.select(*df.columns, F.col("_values_so_far").alias(output_col))


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact distribution of ``value_col`` per key for the rows matching each named condition.

    Returns one row per key and distinct value. For each condition, it has the row count at that value (``<name>``),
    the cumulative count at or below it (``<name>_so_far``) and the total for the key (``<name>_total``).
    """
    counts = df.groupBy(*keys, value_col).agg(
        *(F.count_if(conditions[name]).alias(name) for name in conditions)
    )
    return with_running_totals(
        materialize(counts),
        keys,
        [value_col],
        {name: F.col(name) for name in conditions},
    )


def descending_sort_key(numeric_col: Column) -> Column:
    """Return an ascending sort key equivalent to sorting ``numeric_col`` descending with nulls last."""
    return F.struct(
        numeric_col.isNull().alias("missing"), (-numeric_col).alias("negated")
    )
