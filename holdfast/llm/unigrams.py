"""A word unigram model with additive smoothing, used as a baseline for language models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import as_lists, split_bytes, concat_bytes
from holdfast.llm.token_models import TokenModel, count_tokens
from holdfast.llm.words import WHITE_SPACE, split_words
from holdfast.sources.scratch import materialize

SMOOTHING = 0.1


def words_and_end(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words and append an empty token as the end-of-text marker."""
    words = split_words(texts, WHITE_SPACE)
    word_bytes, word_offsets = concat_bytes(words.values)
    tokens = split_bytes(
        word_bytes,
        np.insert(word_offsets, words.bounds[1:], word_offsets[words.bounds[1:]]),
    )
    return as_lists(
        tokens.cast(pa.binary()), words.bounds + np.arange(len(words.bounds))
    )


def train_unigrams(docs: DataFrame, smoothing: float = SMOOTHING) -> TokenModel:
    """Train a unigram model on every word in ``docs``. Unknown words share one additional vocabulary entry."""
    counts = materialize(count_tokens(docs, words_and_end, "binary"))
    n_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()

    def add_log_prob(df: DataFrame, count: Column) -> DataFrame:
        total = (n_tokens or 0) + smoothing * (vocab_size + 1)
        return df.withColumn("log10_prob", F.log10((count + smoothing) / total))

    return TokenModel(
        words_and_end,
        add_log_prob(counts, F.col("count")),
        lambda df: add_log_prob(df, F.lit(0)),
    )
