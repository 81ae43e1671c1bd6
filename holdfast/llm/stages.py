"""Corpus preparation stages. Each takes a SparkSession, the input documents and the directory of supporting tables.

Every stage except the last preserves its input columns and updates ``n_chars`` when the text changes. Filters treat
null and empty texts as clean, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.columns import columns_except
from holdfast.llm.decontamination import decontaminate
from holdfast.llm.personal_data import redact_personal_data
from holdfast.llm.pieces import encode_pieces
from holdfast.llm.queries import PIECE_MODEL, corpus_lexicon
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tables import read_table
from holdfast.llm.token_ids import tokenizer_file
from holdfast.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents scoring below ``TOXICITY_THRESHOLD``, using a lexicon trained on the labels in ``data_dir``."""
    rows = docs.select("text", F.struct(*columns_except(docs, "text")).alias("row"))
    clean = score_toxicity(rows, corpus_lexicon(spark, data_dir)).filter(
        F.col("score") < TOXICITY_THRESHOLD
    )
    return clean.select(
        *(
            F.col("text") if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark in ``data_dir``, and drop fully contaminated documents."""
    return _update_char_counts(
        decontaminate(docs, read_table(spark, data_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders."""
    return _update_char_counts(redact_personal_data(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids``, token count and a ``losslessly`` flag for exact round trips."""
    encoded = encode_pieces(docs, tokenizer_file(PIECE_MODEL), round_trip=True)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select(
        *columns_except(encoded, "text", "decoded", "losslessly"),
        is_lossless.alias("losslessly"),
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", F.when(F.col("n_chars").isNotNull(), F.coalesce(length, "n_chars"))
    )
