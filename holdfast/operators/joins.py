"""Skew-resistant and null-safe joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
_EXPECTED_SAMPLES_PER_KEY = 200
_MAX_FILTER_KEYS = 100


def hot_key_sample_fraction(min_rows: float) -> float:
    """Return the sampling fraction needed to detect keys with at least ``min_rows`` rows."""
    return min(1.0, _EXPECTED_SAMPLES_PER_KEY / max(min_rows, 1))


def find_hot_keys(
    df: DataFrame, key: str, min_rows: float = HOT_KEY_ROWS, limit: int = MAX_HOT_KEYS
) -> list:
    """Return up to ``limit`` keys estimated by sampling to have at least ``min_rows`` rows, most frequent first.

    A key with twice that many rows is ten standard deviations above the threshold. A key excluded by ``limit``
    accounts for at most about ``1 / limit`` of the rows.
    """
    fraction = hot_key_sample_fraction(min_rows)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = sample_counts.filter(
        F.col("count") >= min_rows * fraction
    ).orderBy(F.desc("count"))
    return [row[0] for row in hot_key_counts.limit(limit).collect()]


def isin_null_safe(key: str, values: Sequence) -> Column:
    """Build an ``isin`` predicate that never evaluates to null. ``None`` in ``values`` matches null keys."""
    in_values = F.col(key).isin([value for value in values if value is not None])
    return (
        in_values | F.col(key).isNull()
        if None in values
        else in_values & F.col(key).isNotNull()
    )


def make_key_filter(
    df: DataFrame,
    key: str,
    repartition_keys: Callable[[DataFrame], DataFrame] = lambda keys_df: keys_df,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the non-null keys in ``df``.

    Small key sets use an ``isin`` filter, which enables bucket pruning and page skipping. Larger sets use a range
    filter and a semi-join, for which ``repartition_keys`` can co-partition the keys with the table.
    """
    keys_df = df.select(key).filter(F.isnotnull(key))
    key_values = [row[0] for row in keys_df.take(_MAX_FILTER_KEYS + 1)]
    if len(key_values) <= _MAX_FILTER_KEYS:
        return lambda table: table.filter(F.col(key).isin(key_values))
    in_range = F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    return lambda table: table.filter(in_range).join(
        repartition_keys(keys_df.distinct()), key, "left_semi"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` without running a job. For a stored table, this is its file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per key. ``how`` must be inner or a left join type.

    A small dimension is broadcast in full. For a large one, only the hot key rows (at most ``MAX_HOT_KEYS``) are
    broadcast, so only the facts with other keys are shuffled. Spark's built-in skew join handling is not relied
    on because it does not apply when either side is the output of an aggregation.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    hot_keys = find_hot_keys(facts, key, hot_key_rows)
    if not hot_keys:
        return facts.join(dimension, key, how)
    is_hot_key = isin_null_safe(key, hot_keys)
    hot_joined_df = facts.filter(is_hot_key).join(
        F.broadcast(dimension.filter(is_hot_key)), key, how
    )
    return (
        facts.filter(~is_hot_key).join(dimension, key, how).unionByName(hot_joined_df)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the join key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
