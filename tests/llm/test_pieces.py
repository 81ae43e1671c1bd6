"""Test that encoding and decoding exactly match the reference SentencePiece library."""

import hashlib
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import pieces, queries
from holdfast.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    merge_symbols,
)
from holdfast.llm.token_ids import tokenizer_file
from holdfast.sources.literal import literal_frame
from tests.comparison import collect_by_key, collect_rows
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)

MODEL_PATH = tokenizer_file(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))


@cache
def coders():
    return PieceEncoder(MODEL_PATH.read_bytes()), PieceDecoder(MODEL_PATH.read_bytes())


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"bc": 1, "abc": 3, "bcd": 2}) == ["a", "bcd"]
    assert merge_symbols("", {}) == []


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.text("ab", max_size=14),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
)
def test_merge_symbols_matches_brute_force(word, ranks):
    symbols = list(word)
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert merge_symbols(word, ranks) == symbols


def test_never_splits_inside_piece_or_character():
    split_table = pieces.build_split_table(["ab", "bé"])
    assert [split_table[pair] for pair in pairwise("abéa.ñ".encode())] == [
        False,
        False,
        False,
        True,
        True,
        True,
        False,
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.text() | st.text(" \u2581\nthe") | st.text(" .,)”’s1é日"),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_reference(texts):
    ids, offsets = coders()[0].encode(texts, check=False)
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == REFERENCE_TOKENIZER.encode(texts, add_bos=True, add_eos=True)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.integers(0, 300) | st.sampled_from([1, 2, 229, 153, 132, 28705, 31999]),
        min_size=1,
        max_size=9,
    )
)
def test_decode_matches_reference(ids):
    assert coders()[1].decode(np.array(ids), np.array([0, len(ids)]), check=False) == [
        REFERENCE_TOKENIZER.decode(ids)
    ]


def test_encode_raises_on_mismatch_with_reference(monkeypatch):
    monkeypatch.setattr(pieces, "merge_symbols", lambda word, costs: list(word))
    with pytest.raises(pieces.VocabularyMismatch):
        PieceEncoder(MODEL_PATH.read_bytes()).encode(["the merges are missing"])


def test_round_trip_matches_reference_on_edge_cases(spark):
    encoded_df = encode_pieces(
        with_conflicting_columns(make_corpus_df(spark, make_edge_case_rows())),
        MODEL_PATH,
        round_trip=True,
        check=False,
    )
    sequences = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, ids, len(ids), REFERENCE_TOKENIZER.decode(ids), "other")
        for doc_id, ids in sequences
    ]
    assert sort_rows(
        collect_rows(encoded_df, "doc_id", "ids", "n_tokens", "decoded", "`a.b`")
    ) == sort_rows(expected)


def test_decodes_missing_and_unknown_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [None, 32_000, -1]),
        (4, REFERENCE_TOKENIZER.encode("a text")),
        (5, [1, 2]),
    ]
    decoded_df = decode_pieces(
        literal_frame(spark, rows, "doc_id int, ids array<int>"), MODEL_PATH
    )
    assert collect_by_key(decoded_df, "doc_id", "decoded") == {
        1: "",
        2: "",
        3: REFERENCE_TOKENIZER.decode([0, 0, 0]),
        4: "a text",
        5: "",
    }


def test_empty_table(spark):
    assert (
        decode_pieces(
            encode_pieces(make_corpus_df(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )


def test_digests_match_reference_on_sample_data(spark, sample_dir):
    expected = {}
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        ids = REFERENCE_TOKENIZER.encode(text, add_bos=True, add_eos=True)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        expected[doc_id] = (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
    result_df = queries.piece_encoding(spark, sample_dir)
    assert (
        collect_by_key(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
