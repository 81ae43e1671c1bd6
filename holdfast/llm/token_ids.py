"""What the tokenizers share: finding their files, encoding each distinct word once, and the two forms of ids."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import (
    as_bytes,
    as_lists,
    as_strings,
    split_bytes,
    concat_bytes,
)

WORD_CACHE_BYTES = 80 << 20


def tokenizer_file(name: str) -> Path:
    """The file ``name`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def ids_type(packed: bool) -> str:
    """Ids come as an array, or packed into little-endian unsigned 32-bit integers, which a trainer can map."""
    return "binary" if packed else "array<int>"


def ids_column(ids: np.ndarray, bounds: np.ndarray, packed: bool) -> pa.Array:
    """The sequences that ``bounds`` marks in ``ids``, in the form of ``ids_type``."""
    if packed:
        return split_bytes(ids.astype("<u4").view(np.uint8), 4 * bounds)
    return as_lists(ids.astype(np.int32, copy=False), bounds)


class WordCache:
    """Encodes texts by words that no token can span, remembering a bounded number of them.

    Words and their ids lie in flat arrays in the order first seen, which takes half the memory of a dictionary.
    They are found through their sorted hashes and then compared, so a collision only costs a second encoding.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = WORD_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.zeros(1, np.int64)
        self._places = np.zeros(1, np.int32)

    def encode(
        self, data: np.ndarray, bounds: np.ndarray, opens_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in ``data``, and their bounds. ``opens_word`` flags the bytes to cut before."""
        cuts = np.zeros(len(data) + 1, bool)
        cuts[: len(opens_word)] = opens_word
        cuts[bounds] = True
        word_bounds = np.flatnonzero(cuts)
        words = split_bytes(data, word_bounds).dictionary_encode()
        places = self._remember(words.dictionary)
        ids, id_bounds = concat_bytes(self._ids.take(places).take(words.indices))
        return ids.view(np.int32), id_bounds[np.searchsorted(word_bounds, bounds)] // 4

    def _remember(self, words: pa.Array) -> np.ndarray:
        """The place of each of these distinct words, after adding those that are new."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent words turn up early, so the older half is the one worth keeping.
            kept = np.arange(len(self._words) // 2 + 1)
            self._words, self._ids = self._words.take(kept), self._ids.take(kept)
            self._hashes, self._places = (
                part[self._places < len(kept)] for part in (self._hashes, self._places)
            )
        hashes = np.fromiter(map(hash, as_bytes(words)), np.int64, len(words))
        by_hash = np.argsort(hashes)
        slots = np.empty(len(words), np.int64)
        slots[by_hash] = np.searchsorted(self._hashes, hashes[by_hash])
        places = self._places.take(slots, mode="clip")
        is_new = pc.not_equal(self._words.take(places), words).to_numpy(
            zero_copy_only=False
        )
        new = by_hash[is_new[by_hash]]
        places[new] = len(self._words) + np.arange(len(new))
        encoded = [
            array("i", ids).tobytes()
            for ids in self._encode_words(as_strings(words.take(new)))
        ]
        self._words = pa.concat_arrays([self._words, words.take(new)])
        self._ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.large_binary())])
        self._hashes = np.insert(self._hashes, slots[new], hashes[new])
        self._places = np.insert(self._places, slots[new], places[new])
        return places
