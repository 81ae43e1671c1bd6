"""Vectorized word splitting for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import lengths_to_offsets, split_bytes, concat_bytes

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Words:
    """A flat array of words from multiple texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into non-empty words on any byte in ``separators``, lowercasing ASCII letters."""
    data, text_offsets = concat_bytes(texts)
    lowered = data.tobytes().lower()
    in_word = np.frombuffer(
        lowered.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(lowered.translate(None, separators), np.uint8)
    return Words(
        split_bytes(word_bytes, lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )
