"""Test FM-index benchmark contamination detection against a brute-force sliding-window search."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.decontamination import decontaminate, find_contamination
from holdfast.llm.fm_index import FmIndex, suffix_array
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


def make_benchmark_df(spark, rows):
    return literal_frame(spark, rows, "item_id bigint, text string")


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_overlaps(docs, items):
    item_ids_by_ngram = {}
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for start in range(max(1, len(words) - 9)):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=150),
    st.lists(st.integers(-1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(text, phrase):
    text = [*text, 4]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FmIndex(np.array(text), sample_every=5)
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 200, "max_broadcast_bytes": 0}])
def test_overlaps_match_brute_force_on_edge_cases(spark, limits):
    passage = generate_text(25, 50)
    fragments = " ".join(passage.split()[:9]), " ".join(passage.split()[9:18])
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (3, "TWO, words"),
        (4, None),
        (5, "?!"),
        (None, generate_text(9, 4)),
    ]
    docs = [
        *make_edge_case_rows(),
        (200, f"é {passage.replace(' ', ' | ')}. {passage}"),
        (201, fragments[0]),
        (202, fragments[1]),
    ]
    result_df = find_contamination(
        with_conflicting_columns(make_corpus_df(spark, docs)),
        with_conflicting_columns(make_benchmark_df(spark, items)),
        **limits,
    )
    expected = sort_rows(brute_force_overlaps(docs, items))
    assert (
        sort_rows(collect_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids"))
        == expected
    )
    assert (200, 51, 50, ["10", "9"]) in expected


def test_spans_are_merged_and_use_code_point_offsets(spark):
    docs_df = make_corpus_df(
        spark, [(1, "😀é a b c, d. gap A B"), (2, "ñ c d"), (3, "a " * 5000 + "b")]
    ).coalesce(1)
    actual = collect_by_key(
        find_contamination(docs_df, make_benchmark_df(spark, [(1, "a b"), (2, "c d")])),
        "doc_id",
        "spans",
    )
    assert actual == {1: [(3, 11), (17, 20)], 2: [(2, 5)], 3: [(9998, 10_001)]}


def test_removes_contaminated_passages_and_preserves_clean_documents(spark):
    texts = [
        "keep a b c this",
        "a b c!",
        "é x a b c y z end",
        "clean  text ",
        None,
        "",
        "...",
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, enumerate(texts)))
    cleaned_df = decontaminate(
        docs_df, make_benchmark_df(spark, [(1, "a b c"), (2, "x y z")])
    )
    assert cleaned_df.columns == docs_df.columns
    assert collect_by_key(cleaned_df, "doc_id", "text") == {
        0: "keep  this",
        2: "é  end",
        3: texts[3],
        4: None,
        5: "",
        6: "...",
    }


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_corpus_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_corpus_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
    )
    assert collect_rows(result_df) == [(1, "a", 1, 0, [], [])]


def test_overlaps_match_brute_force_on_sample_data(spark, sample_dir):
    docs = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    items = read_parquet_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_overlaps(docs, items)
    ]
    assert sorted(collect_rows(queries.benchmark_overlap(spark, sample_dir))) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)
