"""Predefined corpus jobs with production settings. Each takes a SparkSession and a directory of Parquet tables.

The jobs report per-document digests and counts for comparing runs. Use the underlying operators for the full data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.byte_pairs import byte_pair_tokenizer
from holdfast.llm.columns import fold_number
from holdfast.llm.credentials import STRONG_DETECTORS, find_secrets
from holdfast.llm.decontamination import find_contamination
from holdfast.llm.lexicon import Lexicon
from holdfast.llm.neighbours import build_index, search_index
from holdfast.llm.personal_data import RULES, find_personal_data
from holdfast.llm.pieces import encode_pieces
from holdfast.llm.ppm import train_ppm
from holdfast.llm.records import read_records, write_records
from holdfast.llm.sharding import read_shards, row_bytes, write_shards
from holdfast.llm.simhash import near_duplicate_groups
from holdfast.llm.spans import Detector, describe_spans
from holdfast.llm.tables import read_documents, read_table
from holdfast.llm.token_ids import tokenizer_file
from holdfast.llm.token_models import score_documents
from holdfast.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, score_toxicity
from holdfast.llm.unigrams import train_unigrams
from holdfast.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
QUERY_EVERY = 100


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir),
        tokenizer_file(PIECE_MODEL),
        packed=True,
        round_trip=True,
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into record files, then read back each document's token offset, count and checksum."""
    output_dir = create_scratch_folder(spark, "records")
    encode = byte_pair_tokenizer(
        tokenizer_file(BYTE_PAIR_VOCABULARY), END_OF_DOCUMENT_ID
    )
    write_records(read_table(spark, data_dir, "documents"), output_dir, "text", encode)
    records = read_records(spark, output_dir, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the document labels, excluding a 25% holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_lexicon_holdout())
    return learn_lexicon(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from 0 to 1 and whether it meets the rejection threshold."""
    scored = score_toxicity(
        read_documents(spark, data_dir), corpus_lexicon(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_lexicon_holdout().alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each whose id is a multiple of ``QUERY_EVERY``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def hashed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to size-bounded shards, then read back each document's shard and size in bytes."""
    output_dir = create_scratch_folder(spark, "shards")
    write_shards(read_table(spark, data_dir, "documents"), output_dir)
    return read_shards(spark, output_dir).select(
        "doc_id", "shard", row_bytes().alias("n_bytes")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all credential spans per document, with counts and a digest of the high-confidence matches."""
    return _span_report(find_secrets(read_documents(spark, data_dir)), STRONG_DETECTORS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the rule-based matches."""
    return _span_report(find_personal_data(read_documents(spark, data_dir)), RULES)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word unigram and PPM models, both ASCII case-insensitive.

    Both models are trained on the corpus excluding a 10% holdout set.
    """
    docs = read_documents(spark, data_dir)
    is_holdout = fold_number(10) == 0
    unigram_model = train_unigrams(docs.filter(~is_holdout))
    scored = score_documents(
        docs,
        {
            "words": unigram_model,
            "ppm": train_ppm(docs.filter(~is_holdout), lower_case=True),
        },
    )
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "words.n_tokens",
        "words.n_known",
        F.lit(unigram_model.table.agg(F.sum("count")).first()[0] or 0)
        .cast("long")
        .alias("train_tokens"),
        F.col("words.log10_prob").alias("base_score"),
        F.col("ppm.log10_prob").alias("score"),
        (F.col("ppm.log10_prob") / F.col("ppm.n_tokens") / -math.log10(2)).alias(
            "bits_per_byte"
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, with a count and digest of the matching benchmark items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _is_lexicon_holdout() -> Column:
    return fold_number(4) == 2


def _span_report(
    detections: DataFrame, base_detectors: Sequence[Detector]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in base_detectors]
    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(describe_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        describe_spans(F.col("spans")).alias("spans"),
    )
