"""Benchmark decontamination: detect and remove passages that a corpus shares with a benchmark.

Each task splits its documents into shards of a few megabytes, builds a word-level FM-index for each shard and
searches it for every benchmark phrase. The corpus is read once and never shuffled.

Words are runs of digits, letters and non-ASCII characters, compared with A-Z lowercased. An item's phrases are its
word n-grams of length ``window``, or the whole item if it is shorter. An item with no words has no phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    SLICE_BYTES,
    apply_in_slices,
    as_lists,
    as_strings,
    as_structs,
    lengths_to_offsets,
    split_bytes,
    expand_ranges,
    concat_bytes,
    slice_bounds,
)
from holdfast.llm.columns import unique_column_name, with_fields
from holdfast.llm.fm_index import FmIndex
from holdfast.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from holdfast.sources.files import SharedPath
from holdfast.sources.scratch import create_scratch_folder

WINDOW = 10
MAX_BROADCAST_BYTES = 8 << 20

_ITEMS_PER_READ = 4096
_CONTAMINATION_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class PhraseBlock:
    """Phrases of a batch of items. Phrase ``i`` is ``lengths[i]`` words from ``starts[i]``, in item ``items[i]``."""

    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.RecordBatch, window: int) -> PhraseBlock:
        words = split_words(items["text"], ASCII_NON_ALPHANUMERIC)
        word_counts = np.diff(words.bounds)
        phrase_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        return cls(
            words.values.dictionary_encode(),
            expand_ranges(words.bounds[:-1], phrase_counts),
            np.repeat(np.minimum(word_counts, window), phrase_counts),
            np.repeat(items["item_id"].to_numpy(zero_copy_only=False), phrase_counts),
        )


class SearchedShard:
    """An indexed shard of texts and its matches against all benchmark phrases."""

    def __init__(self, texts: pa.Array, blocks: Iterable[PhraseBlock]):
        self._data, self._text_bounds = concat_bytes(texts)
        self._words = words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        # Terminate each text with a unique sentinel so that phrases cannot match across text boundaries.
        sentinels = np.arange(len(texts))
        self._index = FmIndex(
            np.insert(
                encoded.indices.to_numpy(),
                words.bounds[1:],
                len(self._vocabulary) + sentinels,
            )
        )
        self._closer_positions = words.bounds[1:] + sentinels
        self._depth_changes = np.zeros(len(encoded) + len(texts), np.int32)
        self._item_ids: list[set] = [set() for _ in sentinels]
        for phrases in blocks:
            self._search(phrases)

        # Merge overlapping or adjacent matches into spans, each identified by its text and its first and last word.
        boundaries = np.flatnonzero(
            np.diff(np.cumsum(self._depth_changes) > 0, prepend=False)
        )
        self._span_texts = np.searchsorted(self._closer_positions, boundaries[::2])
        self._firsts, self._lasts = (
            boundaries[::2] - self._span_texts,
            boundaries[1::2] - self._span_texts - 1,
        )
        self._span_bounds = np.searchsorted(self._span_texts, np.arange(len(texts) + 1))
        self.n_words = np.diff(words.bounds)
        self.n_hit = np.diff(
            lengths_to_offsets(self._lasts - self._firsts + 1)[self._span_bounds]
        )

    def findings(self) -> pa.StructArray:
        continuation_positions = np.flatnonzero(self._data & 0xC0 == 0x80)
        byte_offsets = [
            self._text_bounds[self._span_texts],
            self._words.starts[self._firsts],
            self._words.ends[self._lasts],
        ]
        text_starts, starts, ends = (
            pos - np.searchsorted(continuation_positions, pos) for pos in byte_offsets
        )
        item_ids = pa.array(
            [sorted(ids - {None}) for ids in self._item_ids], pa.list_(pa.string())
        )
        spans = as_lists(
            as_structs(start=starts - text_starts, end=ends - text_starts),
            self._span_bounds,
        )
        return as_structs(
            n_words=self.n_words, n_hit=self.n_hit, item_ids=item_ids, spans=spans
        )

    def without_spans(self) -> pa.Array:
        starts = self._words.starts[self._firsts]
        lengths = self._words.ends[self._lasts] - starts
        clean_bytes = np.delete(self._data, expand_ranges(starts, lengths))
        return split_bytes(
            clean_bytes,
            self._text_bounds - lengths_to_offsets(lengths)[self._span_bounds],
        ).view(pa.large_string())

    def _search(self, phrases: PhraseBlock) -> None:
        vocab_ids = pc.index_in(phrases.words.dictionary, self._vocabulary).fill_null(
            -1
        )
        symbols = vocab_ids.take(phrases.words.indices).to_numpy()
        first_rows, counts = self._index.search(
            symbols, phrases.starts, phrases.lengths
        )
        # Identical phrases map to the same index rows. Deduplicate them across items so each is located only once.
        items_by_match: dict[tuple, set] = {}
        for i in np.flatnonzero(counts):
            items_by_match.setdefault(
                (first_rows[i], counts[i], phrases.lengths[i]), set()
            ).add(phrases.items[i])
        if not items_by_match:
            return
        first_rows, counts, lengths = np.array(list(items_by_match)).T
        positions = self._index.locate(expand_ranges(first_rows, counts))
        match_indices = np.repeat(np.arange(len(counts)), counts)
        np.add.at(self._depth_changes, positions, 1)
        np.add.at(self._depth_changes, positions + lengths[match_indices], -1)
        item_sets = list(items_by_match.values())
        text_indices = np.searchsorted(self._closer_positions, positions)
        for text_idx, match_idx in zip(
            *np.divmod(
                np.unique(text_indices * len(counts) + match_indices), len(counts)
            )
        ):
            self._item_ids[text_idx] |= item_sets[match_idx]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SLICE_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with their overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    ``n_words`` is the document's word count and ``n_hit`` the number of words covered by a phrase match. ``spans``
    holds the merged matches as code point offsets, end exclusive. ``item_ids`` lists the distinct matching items,
    sorted as strings; an item with a null id produces hits but is not listed. Null text has no words.
    """
    iter_blocks = _phrase_blocks(benchmark, window, max_broadcast_bytes)

    def make_batch_fn():
        return lambda texts: SearchedShard(texts, iter_blocks()).findings()

    return with_fields(
        docs, apply_in_slices("text", make_batch_fn, _CONTAMINATION_SCHEMA, shard_bytes)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SLICE_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` and drop documents that lose all their words.

    If removing a span creates a new match from the surrounding text, that match is removed too. Uncontaminated
    texts, including nulls, are unchanged.
    """
    iter_blocks = _phrase_blocks(benchmark, window, max_broadcast_bytes)
    clean_col = unique_column_name(docs, "rest")

    def remove_spans(texts):
        """Return each cleaned text: null if it was uncontaminated, or an empty string if no words remain."""
        cleaned = np.full(len(texts), None, object)
        rows = np.arange(len(texts))
        while len(rows):
            shard = SearchedShard(texts, iter_blocks())
            has_hit = shard.n_hit > 0
            rows = rows[has_hit]
            texts = shard.without_spans().filter(has_hit)
            cleaned[rows] = np.where(
                shard.n_hit[has_hit] < shard.n_words[has_hit],
                np.array(as_strings(texts), object),
                "",
            )
        return as_structs(**{clean_col: pa.array(cleaned, pa.string())})

    result = with_fields(
        docs,
        apply_in_slices(
            "text", lambda: remove_spans, f"struct<{clean_col}: string>", shard_bytes
        ),
    )
    return (
        result.filter(~F.col(clean_col).eqNullSafe(""))
        .withColumn("text", F.coalesce(clean_col, "text"))
        .drop(clean_col)
    )


def _phrase_blocks(
    benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> Callable[[], Iterable[PhraseBlock]]:
    """Return a function that tasks call to iterate over all benchmark phrases in size-bounded blocks.

    The benchmark is broadcast if it fits in ``max_broadcast_bytes``, and streamed from shared storage otherwise.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text") != ""
    )
    size_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws("", "item_id", "text")) + 8)
        ).first()[0]
        or 0
    )
    if size_bytes <= max_broadcast_bytes:
        broadcast, uri = (
            spark.sparkContext.broadcast(items.toArrow().combine_chunks().to_batches()),
            None,
        )
    else:
        staging_path = (
            SharedPath(spark, create_scratch_folder(spark, "benchmark")) / "items"
        )
        items.write.parquet(staging_path.location)
        broadcast, uri = None, staging_path.uri()

    def iter_blocks():
        batches = (
            broadcast.value
            if broadcast
            else dataset.dataset(uri).to_batches(batch_size=_ITEMS_PER_READ)
        )
        return (
            PhraseBlock.of(batch[rows], window)
            for batch in batches
            for rows in slice_bounds(batch["text"])
        )

    return iter_blocks
