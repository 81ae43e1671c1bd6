"""Range-partition a DataFrame into slices of similar size, so that no window has to run in a single task.

A window partitioned by customer sends all rows of a pooled account to one task, and an unpartitioned window
sends the whole table to one task. Adding the slice to the partition key distributes both cases; the operators
built on this module then handle the few results that span a slice boundary.

Boundaries are chosen by sampling, which affects partition balance but never the result. They are literals in the
query plan, so a row is always assigned to the same slice when it is recomputed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from holdfast.functions.dates import EXACT_TIMESTAMPS
from holdfast.session import choose_task_count
from holdfast.sources.scratch import materialize

SLICE, BORROWED = "_slice", "_borrowed"

MIN_SLICE_ROWS = 8_000
MAX_SLICE_ROWS = 20_000_000
MAX_SLICES = 32_768
_SAMPLE_ROWS_PER_SLICE = 128
_MAX_SAMPLE_ROWS = 1_000_000


@dataclass(frozen=True)
class Sliced:
    """Rows with a ``SLICE`` column from 0 to ``count - 1`` that is non-decreasing in sort order."""

    rows: DataFrame
    count: int
    cuts: Column

    def is_cut(self, keys: Sequence[str]) -> Column:
        """Return whether a boundary of the row's slice falls in its group, defined by leading sort columns ``keys``.

        This is true for at most two groups per slice, regardless of table size.
        """
        boundary_matches = []
        for boundary in (
            F.get(self.cuts, F.col(SLICE) - 1),
            F.get(self.cuts, F.col(SLICE)),
        ):
            keys_match = boundary.isNotNull()
            for key in keys:
                keys_match &= boundary[key].eqNullSafe(F.col(key))
            boundary_matches.append(keys_match)
        return F.lit(self.count > 1) & (boundary_matches[0] | boundary_matches[1])

    def distributed(self) -> DataFrame:
        """Repartition to one partition per slice, in slice order. Hash partitioning would cause collisions."""
        return self.rows.repartitionById(self.count, SLICE)


class _SliceBoundaries(NamedTuple):
    """Encoded sample keys marking the start of each slice after the first, and the start of its overlap."""

    starts: list[str]
    overlap_starts: list[str]
    crowded_by_ties: bool


def slice_by_order(
    df: DataFrame, order: Sequence[str], slices: int | None = None, *, overlap: int = 0
) -> Sliced:
    """Split ``df`` into slices by ``order``, ascending with nulls first. ``df`` is scanned more than once.

    If ``overlap`` is set, each slice also includes copies of at least that many immediately preceding rows,
    with ``BORROWED`` set to 1.
    """
    row_count = df.count()
    slices = min(slices or choose_slice_count(df, row_count), row_count, MAX_SLICES)
    boundaries = _sample_slice_boundaries(df, order, slices, overlap, row_count)
    if boundaries.crowded_by_ties:
        # The row ID must be materialized to break ties consistently across retries.
        df = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
        order = [*order, "_serial"]
        boundaries = _sample_slice_boundaries(df, order, slices, overlap, row_count)

    key = F.struct(*order)
    key_type = df.select(*order).schema
    primary_slice = F.col("_home")
    slice_ids = F.array(primary_slice)
    if overlap:
        in_next_overlap = (
            F.get(_decode_key_array(boundaries.overlap_starts, key_type), primary_slice)
            <= key
        )
        slice_ids = F.when(
            in_next_overlap, F.array(primary_slice, primary_slice + 1)
        ).otherwise(slice_ids)
    # The generator also prevents Spark from inlining the binary search into downstream filters on the slice.
    sliced_df = with_range_index(df, key, boundaries.starts, "_home").select(
        "*", F.posexplode(slice_ids).alias(BORROWED, SLICE)
    )
    return Sliced(
        sliced_df.drop("_home", "_serial"),
        len(boundaries.starts) + 1,
        _decode_key_array(boundaries.starts, key_type),
    )


def choose_slice_count(df: DataFrame, row_count: int) -> int:
    """Choose one slice per cluster task, adjusted so slices are neither too small nor too large to sort."""
    return max(
        choose_task_count(df.sparkSession, row_count, MIN_SLICE_ROWS),
        math.ceil(row_count / MAX_SLICE_ROWS),
    )


def encode_key(key: Column) -> Column:
    """Serialize a struct key to the JSON format that ``with_range_index`` expects."""
    return F.to_json(key, EXACT_TIMESTAMPS)


def with_range_index(
    df: DataFrame, key: Column, bounds: Sequence[str], output_col: str
) -> DataFrame:
    """Add a column counting the ``bounds`` (encoded keys in ascending order) less than or equal to ``key``.

    This is a binary search with one projection per step. A higher-order function would be shorter, but Spark
    runs those in interpreted mode, which makes struct comparisons about twenty times slower.
    """
    key_type = df.select(key).schema.toNullable()[0].dataType
    range_index = F.col(output_col)
    indexed_df = df.withColumns({"_key": key.cast(key_type), output_col: F.lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        step = 1 << bit
        midpoint = F.get(
            _decode_key_array(bounds[step - 1 :: 2 * step], key_type), range_index
        )
        indexed_df = indexed_df.withColumn(
            output_col,
            range_index * 2 + F.when(midpoint <= F.col("_key"), 1).otherwise(0),
        )
    return indexed_df.drop("_key")


def _decode_key_array(encoded_keys: Sequence[str], key_type: DataType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(encoded_keys)}]"),
        ArrayType(key_type),
        {**EXACT_TIMESTAMPS, "mode": "FAILFAST"},
    )


def _sample_slice_boundaries(
    df: DataFrame, order: Sequence[str], slices: int, overlap: int, row_count: int
) -> _SliceBoundaries:
    """Pick evenly spaced keys from a bounded sample. ``overlap`` sampled keys span at least that many input rows."""
    if slices <= 1:
        return _SliceBoundaries([], [], False)
    fraction = min(
        1.0, min(slices * _SAMPLE_ROWS_PER_SLICE, _MAX_SAMPLE_ROWS) / row_count
    )
    sample_df = (
        df.select(*order)
        .sample(fraction, seed=0)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("drawn"))
        .withColumn(
            "keys",
            F.filter("drawn", lambda key, i: ~key.eqNullSafe(F.get("drawn", i - 1))),
        )
    )
    spacing = F.greatest(F.size("keys") / slices, F.lit(overlap + 1))

    def get_keys_before_boundaries(offset: int) -> Column:
        def get_key(boundary_index: Column) -> Column:
            position = (boundary_index * spacing).cast("int")
            return F.when(
                position < F.size("keys"), encode_key(F.get("keys", position - offset))
            )

        return F.array_compact(
            F.transform(F.sequence(F.lit(1), F.lit(slices - 1)), get_key)
        )

    has_excess_ties = F.size("drawn") - F.size("keys") > F.size("drawn") / slices
    return _SliceBoundaries(
        *sample_df.select(
            get_keys_before_boundaries(0),
            get_keys_before_boundaries(overlap),
            has_excess_ties,
        ).first()
    )
