"""Corpus token counts and document scoring for models whose tables are too large to broadcast.

Each model assigns a fixed probability to a token, which is either a word or a byte with its context. A bounded
number of the most frequent tokens are broadcast and scored map-side. The remaining tokens are joined to the
full table, so no counts are pruned and the frequent tokens never become hot keys in that join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import apply_in_slices, as_lists, as_structs, slice_bounds
from holdfast.llm.columns import with_fields
from holdfast.sources.scratch import materialize

MAX_BROADCAST_TOKENS = 1 << 19

_MAX_BROADCAST_TOKEN_BYTES = 48
_SLICE_BYTES = 3 << 20
_PARTIAL_COUNT_BYTES = 24 << 20

Splitter = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class TokenModel:
    """A token probability model. ``split`` tokenizes texts, and ``table`` holds each known ``token``, its ``count``
    and its ``log10_prob``. ``price_unknown`` adds ``log10_prob`` to rows whose ``token`` is out of vocabulary.
    """

    split: Splitter
    table: DataFrame
    price_unknown: Callable[[DataFrame], DataFrame]


def count_tokens(docs: DataFrame, tokenize: Splitter, token_type: str) -> DataFrame:
    """Return the ``count`` of each ``token`` across all texts, pre-aggregating in each task before the shuffle."""

    def merge_counts(chunks: list[pa.StructArray]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_struct_array(pa.chunked_array(chunks)).group_by(
            "values", use_threads=False
        )
        return (
            grouped.aggregate([("counts", "sum")])
            .rename_columns(["token", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in slice_bounds(batch["text"], _SLICE_BYTES)
        ):
            chunks.append(tokenize(texts).flatten().value_counts())
            if sum(chunk.nbytes for chunk in chunks) > _PARTIAL_COUNT_BYTES:
                yield from merge_counts(chunks)
                chunks = []
        yield from merge_counts(chunks) if chunks else ()

    partial_counts = docs.select("text").mapInArrow(
        count_partition, f"token {token_type}, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def score_documents(
    docs: DataFrame,
    models: Mapping[str, TokenModel],
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return each ``doc_id`` with a struct of ``n_tokens``, ``n_known`` and ``log10_prob`` named after each model.

    All models are scored in a single pass over the texts. Other input columns are dropped.
    """
    is_frequent = {
        name: _is_frequent(model.table, max_broadcast_tokens)
        for name, model in models.items()
    }
    tables = {
        name: models[name].table.filter(cond).select("token", "log10_prob")
        for name, cond in is_frequent.items()
    }
    lookups = docs.sparkSession.sparkContext.broadcast(
        {name: table.toArrow() for name, table in tables.items()}
    )
    splitters = {name: model.split for name, model in models.items()}

    def score_batch(texts: pa.Array) -> pa.Array:
        return as_structs(
            **{
                name: _sum_known(split(texts), lookups.value[name])
                for name, split in splitters.items()
            }
        )

    schema = ", ".join(
        f"{name} struct<n_tokens: bigint, log10_prob: double, rare: array<{dict(model.table.dtypes)['token']}>>"
        for name, model in models.items()
    )
    partial = with_fields(
        docs.select("doc_id", "text"),
        apply_in_slices("text", lambda: score_batch, schema, _SLICE_BYTES),
    )
    indexed = materialize(
        partial.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    scored, score_cols = indexed, []
    for name, model in models.items():
        rare_tokens = indexed.select("row", F.explode(f"{name}.rare").alias("token"))
        partial_score = F.col(name)
        rare_score = F.col(f"{name}_rest")
        scored = scored.join(
            _sum_rare(rare_tokens, model, ~is_frequent[name]).toDF(
                "row", f"{name}_rest"
            ),
            "row",
            "left",
        )
        n_known = partial_score["n_tokens"] - F.coalesce(
            rare_score["unknown"], F.lit(0)
        )
        log10_prob = partial_score["log10_prob"] + F.coalesce(
            rare_score["log10_prob"], F.lit(0.0)
        )
        totals = (
            partial_score["n_tokens"].alias("n_tokens"),
            n_known.alias("n_known"),
            log10_prob.alias("log10_prob"),
        )
        score_cols.append(F.struct(*totals).alias(name))
    return scored.select("doc_id", *score_cols)


def _is_frequent(table: DataFrame, limit: int) -> Column:
    """Build a filter for up to ``limit`` short, frequent tokens from a histogram of at most a few hundred buckets."""
    bucket = F.floor(4 * F.log2("count"))
    running_total, min_bucket = 0, None
    for bucket_id, n_tokens in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_tokens) <= limit:
            min_bucket = bucket_id
    is_short = (
        F.octet_length(F.col("token").cast("string")) <= _MAX_BROADCAST_TOKEN_BYTES
    )
    return F.lit(False) if min_bucket is None else (bucket >= min_bucket) & is_short


def _sum_known(token_lists: pa.ListArray, lookup: pa.Table) -> pa.StructArray:
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    lookup_indices = (
        pc.index_in(tokens, lookup["token"]).fill_null(len(lookup)).to_numpy()
    )
    rare_indices = np.flatnonzero(lookup_indices == len(lookup))
    return as_structs(
        n_tokens=np.diff(offsets).astype(np.int64),
        log10_prob=np.add.reduceat(
            np.append(lookup["log10_prob"].to_numpy(), 0.0)[lookup_indices],
            offsets[:-1],
        ),
        rare=as_lists(
            tokens.take(rare_indices), np.searchsorted(rare_indices, offsets)
        ),
    )


def _sum_rare(rare_tokens: DataFrame, model: TokenModel, is_rare: Column) -> DataFrame:
    """Sum ``log10_prob`` over each row's rare tokens and count the out-of-vocabulary ones as ``unknown``."""
    joined = rare_tokens.join(model.table.filter(is_rare), "token", "left")
    # Group a row's known tokens under a null token, and give each distinct unknown token its own group.
    grouped = joined.groupBy(
        "row", F.when(F.col("count").isNull(), F.col("token")).alias("token")
    )
    sums = materialize(
        grouped.agg(
            F.sum("log10_prob").alias("total"),
            F.count_if(F.isnull("count")).alias("unknown"),
        )
    )
    unknown = model.price_unknown(sums.filter(F.col("unknown") > 0))
    unknown_sums = unknown.withColumn(
        "total", F.col("log10_prob") * F.col("unknown")
    ).select(*sums.columns)
    totals = F.struct(
        F.sum("total").alias("log10_prob"), F.sum("unknown").alias("unknown")
    )
    return (
        sums.filter(F.col("unknown") == 0)
        .unionByName(unknown_sums)
        .groupBy("row")
        .agg(totals)
    )
