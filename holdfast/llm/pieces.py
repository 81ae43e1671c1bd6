"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

This module implements merging and decoding. The sentencepiece library loads the model, normalises the text and
validates the results of each Arrow batch, so an unsupported model (unigram, or one with user-defined symbols) fails
the job instead of producing ids that differ from those used in training. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from holdfast.llm.batches import (
    apply_in_slices,
    as_strings,
    as_structs,
    lengths_to_offsets,
    concat_bytes,
    cache_per_worker,
)
from holdfast.llm.columns import with_fields
from holdfast.llm.token_ids import WordCache, ids_column, ids_type

SPACE = "\u2581"

_SLICE_BYTES = 2 << 20
_SPANS_WORDS = re.compile(f"[^{SPACE}]{SPACE}")
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")
# Neither byte occurs in valid UTF-8. The first marks a control piece, which emits no text but ends a byte-piece run.
_CONTROL, _NEVER_VALID = b"\xff", b"\xfe"


class VocabularyMismatch(RuntimeError):
    """Raised when a result differs from the sentencepiece library's output for the same model."""


def merge_symbols(word: str, ranks: Mapping[str, int]) -> list[str]:
    """Split ``word`` into BPE pieces. ``ranks`` orders pieces by descending score, with ties sharing a rank.

    A min-heap holds the mergeable adjacent pairs, ordered by rank and then position. Each step pops and merges a
    pair, then pushes the new pairs on either side; stale entries are skipped. Symbols and pairs are indexed by start
    position, and each heap entry packs the rank and position into one integer.
    """
    size, get_rank = len(word), ranks.get
    symbols = list(word)
    prev_starts = list(range(-1, size))
    pair_ranks = [*map(get_rank, map(add, word, word[1:])), None]
    heap = [
        rank * size + start for start, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, start = divmod(heappop(heap), size)
        if pair_ranks[start] != rank:
            continue
        middle = start + len(symbols[start])
        symbols[start] = merged = symbols[start] + symbols[middle]
        end = start + len(merged)
        symbols[middle], pair_ranks[middle], prev_starts[end] = "", None, start
        pair_ranks[start] = rank = (
            get_rank(merged + symbols[end]) if end < size else None
        )
        if rank is not None:
            heappush(heap, rank * size + start)
        if start:
            prev_start = prev_starts[start]
            pair_ranks[prev_start] = rank = get_rank(symbols[prev_start] + merged)
            if rank is not None:
                heappush(heap, rank * size + prev_start)
    return list(filter(None, symbols))


def build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of safe split points: byte pairs at a character boundary that occur in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split


class PieceEncoder:
    """Encodes texts as token ids, adding the model's BOS and EOS ids to each sequence."""

    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        all_ids = range(processor.get_piece_size())
        self._ids = {
            processor.id_to_piece(i): i
            for i in all_ids
            if not any(is_special(i) for is_special in special_checks)
        }
        _, ranks = np.unique(
            [-processor.get_score(i) for i in self._ids.values()], return_inverse=True
        )
        self._ranks = dict(zip(self._ids, ranks.tolist()))
        self._byte_ids = {
            int(processor.id_to_piece(i)[1:-1], 16): i
            for i in all_ids
            if processor.is_byte(i)
        }
        self._has_words = not any(map(_SPANS_WORDS.search, self._ids))
        # Without byte fallback, a run of unknown characters maps to a single id, so it must not be split.
        self._seams = build_split_table(self._ids) & bool(self._byte_ids)
        self._memo = WordCache(lambda words: map(self._encode_word, words))

    def encode(
        self, texts: list[str], check: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each sequence."""
        data, text_offsets = concat_bytes(
            pa.array(map(self._library.normalize, texts), pa.large_string())
        )
        ids, offsets = self._memo.encode(data, text_offsets, self._word_starts(data))
        if check:
            for text, (start, end) in zip(texts, pairwise(offsets)):
                if ids[start:end].tolist() != self._library.encode(text):
                    raise VocabularyMismatch(
                        "The library encodes a text differently; is this a plain BPE model?"
                    )
        if self._library.bos_id() >= 0:
            ids = np.insert(ids, offsets[:-1], self._library.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if self._library.eos_id() >= 0:
            ids = np.insert(ids, offsets[1:], self._library.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of boundaries that no piece crosses: starts of space-symbol runs and split-table matches.

        Splitting there does not affect merges, and lets a word be cached separately from surrounding punctuation.
        """
        first, second, third = SPACE.encode()
        starts = np.zeros(len(data), bool)
        starts[:-2] = (
            (data[:-2] == first)
            & (data[1:-1] == second)
            & (data[2:] == third)
            & self._has_words
        )
        starts[3:] &= ~starts[:-3]
        starts[1:] |= self._seams[data[:-1], data[1:]]
        return starts

    def _encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in merge_symbols(word, self._ranks):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids


class PieceDecoder:
    """Decodes token ids back into text."""

    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._size = processor.get_piece_size()
        self._is_control = np.array(
            [processor.is_control(i) for i in range(self._size)]
        )
        dummy_prefix = SPACE if processor.normalize("a").startswith(SPACE) else ""
        # Store two surface forms per piece: the regular form, then the start-of-text form without the dummy prefix.
        self._surfaces = pa.array(
            [
                self._surface(i, prefix)
                for prefix in ("", dummy_prefix)
                for i in range(self._size)
            ]
        )

    def decode(
        self, ids: np.ndarray, offsets: np.ndarray, check: bool = True
    ) -> list[str]:
        """Decode each sequence in ``ids``, as delimited by ``offsets``."""
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._library.unk_id())
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        surface_indices = ids.copy()
        surface_indices[first_positions[first_positions < offsets[1:]]] += self._size
        data, piece_offsets = concat_bytes(self._surfaces.take(surface_indices))
        texts = [
            self._text(data[start:end].tobytes())
            for start, end in pairwise(piece_offsets[offsets])
        ]
        if check:
            for text, (start, end) in zip(texts, pairwise(offsets)):
                if start < end and text != self._library.decode(
                    ids[start:end].tolist()
                ):
                    raise VocabularyMismatch(
                        "The library decodes a sequence differently"
                    )
        return texts

    def _surface(self, piece_id: int, prefix_to_strip: str) -> bytes:
        piece = self._library.id_to_piece(piece_id)
        if self._is_control[piece_id]:
            return _CONTROL
        if self._library.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)]).replace(_CONTROL, _NEVER_VALID)
        if self._library.is_unknown(piece_id):
            return self._library.decode([piece_id]).encode()
        return piece.removeprefix(prefix_to_strip).replace(SPACE, " ").encode()

    @staticmethod
    def _text(data: bytes) -> str:
        runs = (run.decode(errors="surrogateescape") for run in data.split(_CONTROL))
        return _UNDECODED_BYTE.sub("\ufffd", "".join(runs))


def encode_pieces(
    docs: DataFrame,
    model_path: str | Path,
    packed: bool = False,
    round_trip: bool = False,
    check: bool = True,
) -> DataFrame:
    """Tokenise each text in ``docs``, adding ``ids`` and ``n_tokens`` columns.

    Null or empty text produces only the BOS and EOS ids. Pairs with equal scores are merged leftmost first.
    ``round_trip`` also decodes the ids into a ``decoded`` column in the same pass. ``packed`` stores the ids as
    little-endian 32-bit integers in one binary value. For an already validated model, ``check=False`` skips the
    comparison with the sentencepiece library, which accounts for over half of the runtime.
    """
    model = Path(model_path).read_bytes()
    get_encoder = cache_per_worker(PieceEncoder, model)
    get_decoder = cache_per_worker(PieceDecoder, model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(as_strings(texts), check)
        decoded = (
            {"decoded": pa.array(get_decoder().decode(ids, offsets, check))}
            if round_trip
            else {}
        )
        return as_structs(
            ids=ids_column(ids, offsets, packed), n_tokens=np.diff(offsets), **decoded
        )

    fields = f"ids: {ids_type(packed)}, n_tokens: bigint" + (
        ", decoded: string" if round_trip else ""
    )
    return with_fields(
        docs,
        apply_in_slices(
            "text", lambda: encode_batch, f"struct<{fields}>", _SLICE_BYTES
        ),
    )


def decode_pieces(
    sequences: DataFrame, model_path: str | Path, check: bool = True
) -> DataFrame:
    """Decode the ``ids`` array column of ``sequences`` into a ``decoded`` text column.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown piece, and
    each byte piece that is not part of a valid UTF-8 sequence decodes as the replacement character.
    """
    get_decoder = cache_per_worker(PieceDecoder, Path(model_path).read_bytes())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return as_structs(
            decoded=pa.array(
                get_decoder().decode(
                    id_lists.flatten().fill_null(-1).to_numpy(), offsets, check
                )
            )
        )

    return with_fields(
        sequences,
        apply_in_slices("ids", lambda: decode_batch, "struct<decoded: string>"),
    )
