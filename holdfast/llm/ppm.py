"""A byte-level prediction by partial matching (PPM) language model, pretrained on a corpus.

Each byte, and the end-of-text symbol, is predicted from the longest context it followed in training. Every longer
observed context emits an escape, whose count is the number of distinct symbols in that context (method C), and its
symbols are then excluded from shorter contexts. Unseen bytes share the remaining probability mass uniformly, so
the probabilities for any context sum to 1.

The context trie is stored in two DataFrames, so it can grow to any size. A byte string is encoded as an integer: a
leading 1, then the bytes, oldest first. An edge is a context plus a symbol, so ``edge >> 8`` is its source node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import as_bytes, as_lists, lengths_to_offsets, expand_ranges
from holdfast.llm.token_models import TokenModel, count_tokens
from holdfast.sources.scratch import materialize

ORDER = 4

# This byte never occurs in valid UTF-8. It pads the initial context and serves as the end-of-text symbol.
_BOUNDARY = b"\xff"
_SYMBOLS = 256
_FIRST_DEEP_NODE = 1 << 16


def byte_grams(texts: pa.Array, order: int, lower_case: bool) -> pa.ListArray:
    """Encode each byte of each text, plus the end-of-text symbol, as an edge from its longest context."""
    text_bytes = as_bytes(texts)
    padded = b"".join(_BOUNDARY * order + text + _BOUNDARY for text in text_bytes)
    windows = np.ndarray(
        len(padded),
        ">u8",
        (padded.lower() if lower_case else padded) + bytes(7),
        strides=1,
    )
    edges = (windows >> np.uint64(8 * (7 - order))).view(np.int64)
    edges |= 1 << 8 * (order + 1)
    lengths = np.array([len(text) + 1 for text in text_bytes])
    cross_text_indices = expand_ranges(
        lengths_to_offsets(lengths + order)[1:] - order, np.full(len(lengths), order)
    )
    return as_lists(np.delete(edges, cross_text_indices), lengths_to_offsets(lengths))


@dataclass(frozen=True)
class ContextTrie:
    """PPM context counts. ``edges`` holds each ``edge`` and its ``count``. ``nodes`` holds each ``node``'s ``total``
    count, number of distinct ``symbols``, and ``excluded``: those symbols' count in the next lower-order context.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, counts: DataFrame, order: int) -> ContextTrie:
        """Build the trie from the ``count`` of each ``token``, where a token is a highest-order edge."""
        suffixes = counts.select("count", _levels(F.col("token"), order))
        edges = materialize(
            suffixes.groupBy("level", "edge").agg(F.sum("count").alias("count"))
        )
        backoff_edge = F.get(_suffixes(F.col("edge"), order), F.col("level") - 1)
        backoff_counts = edges.select(
            F.col("edge").alias("shorter"), F.col("count").alias("count_below")
        )
        by_node = (
            edges.withColumn("shorter", backoff_edge)
            .join(backoff_counts, "shorter", "left")
            .groupBy(_node("edge"))
        )
        aggs = (
            F.sum("count").alias("total"),
            F.count("*").alias("symbols"),
            F.sum("count_below").alias("excluded"),
        )
        return cls(order, edges.drop("level"), materialize(by_node.agg(*aggs)))

    def price(self, df: DataFrame) -> DataFrame:
        """Add the ``log10_prob`` of each ``token``, backing off from its longest context to the empty context."""
        suffixes = materialize(df.select("token").distinct()).select(
            "token", _levels(F.col("token"), self.order)
        )
        counts = self._with_counts(suffixes.select("*", _node("edge")))

        def stat_at(level: int, name: str) -> Column:
            return F.coalesce(
                F.max(F.when(F.col("level") == level, F.col(name))), F.lit(0)
            )

        log10_prob = F.when(
            stat_at(0, "count") == 0, -F.log10(_SYMBOLS - stat_at(0, "symbols"))
        ).otherwise(0.0)
        for level in range(self.order + 1):
            # A context contains every symbol of its longer contexts, so excluding the next order is sufficient.
            n_symbols = stat_at(level, "symbols") - stat_at(level + 1, "symbols")
            escape_count = F.when(
                stat_at(level, "symbols") < _SYMBOLS, n_symbols
            ).otherwise(0)
            numerator = F.when(
                stat_at(level, "count") > 0, stat_at(level, "count")
            ).otherwise(escape_count)
            prob = F.try_divide(
                numerator,
                stat_at(level, "total") - stat_at(level + 1, "excluded") + escape_count,
            )
            log10_prob += F.when(
                (stat_at(level + 1, "count") == 0) & (n_symbols > 0), F.log10(prob)
            ).otherwise(0.0)
        return df.join(
            materialize(counts.groupBy("token").agg(log10_prob.alias("log10_prob"))),
            "token",
        )

    def _with_counts(self, suffixes: DataFrame) -> DataFrame:
        """Left-join the trie's ``edge`` and ``node`` counts onto ``suffixes``.

        Every token backs off to the same few order-0 and order-1 contexts, which would skew the join. These levels
        have at most 257 nodes of 256 edges each, so they are broadcast and only longer contexts are shuffled.
        """
        is_shallow_node = F.col("node") < _FIRST_DEEP_NODE
        is_shallow_edge = F.col("edge") < _FIRST_DEEP_NODE << 8
        shallow = suffixes.filter(is_shallow_node).join(
            F.broadcast(self.edges.filter(is_shallow_edge)), "edge", "left"
        )
        shallow = shallow.join(
            F.broadcast(self.nodes.filter(is_shallow_node)), "node", "left"
        )
        deep = (
            suffixes.filter(~is_shallow_node)
            .join(self.edges, "edge", "left")
            .join(self.nodes, "node", "left")
        )
        return shallow.unionByName(deep)


def train_ppm(
    docs: DataFrame, order: int = ORDER, lower_case: bool = False
) -> TokenModel:
    """Train a PPM model for ``score_documents`` by counting every context of up to ``order`` bytes in ``docs``.

    A document's code length in bits is ``log10_prob / -log10(2)``. A null or empty text contains only the
    end-of-text symbol. A model trained on no rows assigns every symbol a probability of 1/256.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    tokenize = partial(byte_grams, order=order, lower_case=lower_case)
    context_window = Window.partitionBy(F.shiftright("token", 8))
    escape_count = F.count("*").over(context_window) % _SYMBOLS
    log10_prob = F.log10(
        F.col("count") / (F.sum("count").over(context_window) + escape_count)
    )
    token_stats = materialize(
        count_tokens(docs, tokenize, "bigint").withColumn("log10_prob", log10_prob)
    )
    return TokenModel(tokenize, token_stats, ContextTrie.of(token_stats, order).price)


def _suffixes(edge: Column, order: int) -> Column:
    """Return the edges for the same symbol with the context truncated to its last 0, 1, ... ``order`` bytes."""
    return F.array(
        *(edge % (1 << 8 * size) + (1 << 8 * size) for size in range(1, order + 2))
    )


def _levels(edge: Column, order: int) -> Column:
    return F.posexplode(_suffixes(edge, order)).alias("level", "edge")


def _node(edge_col: str) -> Column:
    return F.shiftright(edge_col, 8).alias("node")
