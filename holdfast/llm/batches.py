"""Helpers for running NumPy and tokenizer code over texts in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

BatchFunction = Callable[[pa.Array], pa.Array]
Source = TypeVar("Source")
Built = TypeVar("Built")


def slice_bounds(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts or id lists into slices of at most ``max_bytes`` plus one row. Rows are never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    byte_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] * (
        4 if is_list else 1
    )
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // max_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(values)]))


def apply_in_slices(
    column: Column | str,
    make_batch_fn: Callable[[], BatchFunction],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a batch function to slices of ``column`` in an Arrow UDF, calling ``make_batch_fn`` once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for row_slice in slice_bounds(batch, max_bytes):
                yield batch_fn(batch[row_slice])

    return F.arrow_udf(apply, result_type)(column)


def cache_per_worker(
    factory: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Return a getter that lazily computes ``factory(source)`` and caches it across a Python worker's tasks.

    ``source`` is broadcast, so its size must not grow with the data. The result is cached inside the broadcast
    value, which a worker retains until it runs a task that does not reference it.
    """
    broadcast = SparkSession.active().sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``starts[i] .. starts[i] + lengths[i] - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array. This is the zero-copy inverse of ``concat_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Malformed UTF-8, which Spark allows, becomes the replacement character."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
