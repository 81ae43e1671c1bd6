"""Shard assignments match a reference that recursively splits oversized buckets on the next hash bit."""

import struct

import xxhash
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.sharding import (
    assign_shards,
    build_directory,
    repartition_by_shard,
    read_shards,
    row_bytes,
    write_shards,
)
from tests.comparison import collect_by_key, collect_rows
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def weight(text):
    return len((text or "").encode()) + 8


def reference_shards(rows, max_bytes, prefix=""):
    if len(rows) <= 1 or sum(weight(text) for _, text in rows) <= max_bytes:
        return {doc_id: f"b{prefix}" for doc_id, _ in rows}
    buckets = {"0": [], "1": []}
    for row in rows:
        buckets[
            f"{xxhash.xxh64_intdigest(struct.pack('<q', row[0]), 42):064b}"[len(prefix)]
        ].append(row)
    return reference_shards(buckets["0"], max_bytes, prefix + "0") | reference_shards(
        buckets["1"], max_bytes, prefix + "1"
    )


def test_only_oversized_buckets_split(spark, nothing_is_small):
    rows = [(i, generate_text(400 if i % 40 == 0 else i % 20, i)) for i in range(500)]
    docs = make_corpus_df(spark, rows)
    directory = build_directory(docs, 2_000)
    expected = reference_shards(rows, 2_000)
    assert (
        collect_by_key(assign_shards(docs, directory, 2_000), "doc_id", "shard")
        == expected
    )
    assert (
        directory.count() == len(set(expected.values()))
        and len(set(map(len, expected.values()))) > 4
    )


def test_edge_cases_and_skewed_ids_round_trip_within_shard_size_limit(spark, tmp_path):
    rows = (
        make_edge_case_rows()
        + [(7, generate_text(i % 90, i)) for i in range(60)]
        + [(None, "x" * 100)] * 40
        + [(7, "y" * 1500)] * 3
    )
    write_shards(
        with_conflicting_columns(make_corpus_df(spark, rows)), str(tmp_path), 2_000
    )
    stored_df = read_shards(spark, str(tmp_path))
    assert sort_rows(collect_rows(stored_df, "doc_id", "text", "`a.b`")) == sort_rows(
        (*row, "other") for row in rows
    )
    shard_sizes = (
        stored_df.groupBy("shard").agg(F.sum(row_bytes()), F.count("*")).collect()
    )
    assert all(size <= 2_000 or count == 1 for _, size, count in shard_sizes)
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(shard_sizes)


def test_repartition_distributes_whole_shards_evenly(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("ab").alias("text")
    )
    repartitioned_df = repartition_by_shard(
        assign_shards(docs, build_directory(docs, 9_000), 9_000), 16
    )
    partition_by_shard = collect_by_key(
        repartitioned_df.select(
            "shard", F.spark_partition_id().alias("task")
        ).distinct(),
        "shard",
        "task",
    )
    assert sorted(partition_by_shard.values()) == sorted([*range(16)] * 2)


def test_empty_table(spark, tmp_path):
    write_shards(make_corpus_df(spark, []), str(tmp_path))
    assert collect_rows(read_shards(spark, str(tmp_path)), "doc_id", "shard") == []


def test_sample_data_fits_in_one_shard(spark, sample_dir):
    expected = {
        i: ("b", weight(text))
        for i, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert (
        collect_by_key(
            queries.hashed_shards(spark, sample_dir), "doc_id", "shard", "n_bytes"
        )
        == expected
    )
