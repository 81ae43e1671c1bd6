"""Byte-pair encoding (BPE) using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from holdfast.llm.batches import (
    BatchFunction,
    as_lists,
    as_strings,
    lengths_to_offsets,
    concat_bytes,
    cache_per_worker,
)
from holdfast.llm.token_ids import WordCache

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_TEXTS_PER_CALL = 1024


class BytePairEncoder:
    """Encoder that produces the same ids as ``tokenizers``, cached per word for plain byte-level vocabularies."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._has_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not any(token.rstrip or " " in token.content for token in added_tokens)
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        self._memo = WordCache(self._ask_library)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._has_words:
            sequences = list(self._ask_library(as_strings(texts)))
            return np.fromiter(
                chain.from_iterable(sequences), np.int32
            ), lengths_to_offsets([len(ids) for ids in sequences])
        data, offsets = concat_bytes(texts)
        # The byte-level pre-tokenizer always starts a new token at a space followed by a non-whitespace character.
        can_start_word = np.append(self._opens_word[data], False)
        can_start_word[offsets] = False
        return self._memo.encode(data, offsets, (data == ord(" ")) & can_start_word[1:])

    def _ask_library(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


def byte_pair_tokenizer(
    tokenizer_path: str | Path, end_id: int | None = None
) -> BatchFunction:
    """Return a batch function for ``write_records`` or ``apply_in_slices`` that tokenizes texts without truncation.

    Appends ``end_id`` if provided, but adds no other special tokens. Null text is treated as empty.
    """
    get_encoder = cache_per_worker(
        BytePairEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        if end_id is None:
            return as_lists(ids, offsets)
        return as_lists(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return encode
