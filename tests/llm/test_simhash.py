"""Near-duplicate groups match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.components import connected_components
from holdfast.llm.gray_index import GrayIndex, gray_rank
from holdfast.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from holdfast.sources.literal import literal_frame
from tests.comparison import collect_by_key, collect_rows
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )


def reference_connected_components(fingerprints, labels):
    values = np.array(fingerprints, np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    while (
        (propagated := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = propagated
    return labels.tolist()


def generate_fingerprints(count, seed):
    """Generate distinct fingerprints in chains and clusters, with Hamming distances on both sides of the threshold."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(set(fingerprints)) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 1, 2, 3, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(sorted(set(fingerprints)), np.uint64)


def test_neighbours_in_gray_order_differ_in_one_bit():
    ordered = np.argsort(gray_rank(np.arange(256, dtype=np.uint64)))
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 3), (5, 64), (65, 0), (700, 3), (700, 9)]
)
def test_gray_index_returns_each_close_pair_once(count, distance):
    index = GrayIndex(generate_fingerprints(count, count))
    actual = sorted(
        pair for left, right in index.close_pairs(distance) for pair in zip(left, right)
    )
    within_distance = (
        np.bitwise_count(index.fingerprints[:, None] ^ index.fingerprints) <= distance
    )
    assert actual == list(zip(*np.nonzero(np.triu(within_distance, 1))))


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = generate_fingerprints(300, 1)
    signed = fingerprints.view(np.int64).tolist()
    grouped_df = group_fingerprints(
        literal_frame(spark, zip(signed), "fingerprint bigint"), max_bucket_rows=30
    )
    assert collect_by_key(grouped_df, "fingerprint", "root") == dict(
        zip(signed, reference_connected_components(fingerprints, signed))
    )


def test_connected_components_of_chain_and_star_graphs(spark, nothing_is_small):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
        (None, 3),
    ]
    roots = collect_by_key(
        connected_components(literal_frame(spark, edges * 2, "a bigint, b bigint")),
        "node",
        "root",
    )
    assert roots == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 400), 500], 100),
    }


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (300, generate_text(70_000, 1) + " more"),
        (301, "TWO\twords"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    group_ids = reference_connected_components(
        fingerprints, [999 if doc_id is None else doc_id for doc_id, _ in rows]
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    expected = [
        (row[0], value, None if group_id == 999 else group_id)
        for row, value, group_id in zip(rows, signed, group_ids)
    ]
    docs = with_conflicting_columns(make_corpus_df(spark, rows)).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    assert sort_rows(collect_rows(near_duplicate_groups(docs))) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(collect_rows(deduplicated_df, "doc_id")) == sort_rows(
        zip([0, *range(4, 12), 13, 100, 100, None])
    )


def test_empty_table(spark):
    assert (
        near_duplicate_groups(make_corpus_df(spark, [])).collect()
        == drop_near_duplicates(make_corpus_df(spark, [])).collect()
        == []
    )


def test_sample_data_groups_match_reference(spark, sample_dir):
    ids, texts = zip(*read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    fingerprints = [reference_simhash(text) for text in texts]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_connected_components(fingerprints, ids),
    )
    assert sorted(collect_rows(queries.simhash_groups(spark, sample_dir))) == sorted(
        expected
    )
