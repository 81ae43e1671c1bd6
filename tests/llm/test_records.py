"""Test record file round trips, sequential and shuffled reads, and corruption detection."""

import io
import json
import struct
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from holdfast.llm import framing, queries
from holdfast.llm.byte_pairs import BytePairEncoder, byte_pair_tokenizer
from holdfast.llm.records import (
    fetch_records,
    read_index,
    read_records,
    read_shuffled,
    write_records,
)
from holdfast.llm.token_ids import WordCache, tokenizer_file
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

VOCABULARY_PATH = tokenizer_file(queries.BYTE_PAIR_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(VOCABULARY_PATH))
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1f",
    "a",
    "é",
    "'s",
    "1",
    "!",
    "<|endoftext|>",
]


@cache
def encoder():
    return BytePairEncoder(REFERENCE_TOKENIZER.to_str())


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def make_sequences_df(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, ids array<int>")


def test_crc32c_matches_published_test_vectors():
    assert framing.crc32c([b"", b"123456789", bytes(32)]).tolist() == [
        0,
        0xE3069283,
        0x8A9136AA,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(bytes.__mul__, st.binary(max_size=40), st.integers(1, 20)),
        min_size=1,
        max_size=5,
    )
)
def test_crc32c_matches_reference_for_any_message_length(messages):
    assert framing.crc32c(messages).tolist() == [
        bitwise_crc32c(message) for message in messages
    ]


def test_record_layout():
    def masked_crc(message):
        crc = bitwise_crc32c(message)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 3)
    assert framing.frame_records([b"abc"]) == [
        length + masked_crc(length) + b"abc" + masked_crc(b"abc")
    ]


def test_detects_bit_flip_or_truncation_at_every_offset():
    data = b"".join(framing.frame_records([b"first", b"", b"third"]))
    assert list(framing.scan_records(io.BytesIO(data), len(data), 1)) == [
        [b"first"],
        [b""],
        [b"third"],
    ]
    for offset in range(len(data)):
        for corrupted in (
            data[:offset],
            data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :],
        ):
            with pytest.raises(framing.CorruptRecord):
                list(framing.scan_records(io.BytesIO(corrupted), len(data), 1000))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference(texts):
    ids, offsets = encoder().encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        REFERENCE_TOKENIZER.encode(text).ids for text in texts
    ]


def test_word_cache_eviction_does_not_change_ids():
    word_cache = WordCache(
        lambda words: [list(word.encode()) for word in words], max_bytes=3_000
    )
    for seed in range(20):
        data = np.frombuffer(generate_text(60, seed % 7).encode(), np.uint8)
        ids, _ = word_cache.encode(data, np.array([0, len(data)]), data == ord(" "))
        assert ids.tolist() == data.tolist()


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding():
    normalizer = {"type": "Replace", "pattern": {"String": "a b"}, "content": "c"}
    tokenizer_json = json.dumps(
        {**json.loads(REFERENCE_TOKENIZER.to_str()), "normalizer": normalizer}
    )
    ids, offsets = BytePairEncoder(tokenizer_json).encode(pa.array(["a b", None]))
    assert (ids.tolist(), offsets.tolist()) == (
        REFERENCE_TOKENIZER.encode("c").ids,
        [0, 1, 1],
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    encode = byte_pair_tokenizer(VOCABULARY_PATH, end_id=2)
    write_records(
        with_conflicting_columns(make_corpus_df(spark, make_edge_case_rows())),
        str(tmp_path),
        "text",
        encode,
        files=3,
    )
    actual = collect_rows(
        read_records(spark, str(tmp_path)).orderBy("start"), "doc_id", "ids", "start"
    )
    expected = [
        (doc_id, [*REFERENCE_TOKENIZER.encode(text or "").ids, 2])
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    assert [row[0] for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in expected if row[0] is not None),
    ]
    assert [row[2] for row in actual] == np.cumsum(
        [0, *(len(row[1]) for row in actual[:-1])]
    ).tolist()
    assert len(list((tmp_path / "data").iterdir())) == 3


def test_handles_large_missing_and_null_token_ids(spark, tmp_path):
    rows = [
        (-(2**63), [65_535]),
        (0, [65_536, 2**31 - 1, -1]),
        (1, None),
        (2, []),
        (3, [7, None, 8]),
    ]
    write_records(make_sequences_df(spark, rows), str(tmp_path))
    actual = collect_by_key(read_records(spark, str(tmp_path)), "doc_id", "ids")
    assert actual == {**dict(rows), 1: [], 3: [7, 8]}
    with pytest.raises(AnalysisException, match="already exists"):
        write_records(make_sequences_df(spark, rows), str(tmp_path))


def test_index_supports_shuffled_and_random_access_reads(spark, tmp_path):
    rows = [(i, list(range(i % 17))) for i in range(600)]
    records_dir = str(tmp_path)
    write_records(make_sequences_df(spark, rows), records_dir, files=4)
    shuffled, same_seed, other_seed = (
        collect_rows(read_shuffled(spark, records_dir, seed), "doc_id", "ids")
        for seed in (1, 1, 2)
    )
    assert (
        shuffled == same_seed != other_seed
        and shuffled != sorted(shuffled) == sorted(other_seed) == rows
    )
    assert collect_rows(
        fetch_records(
            read_index(spark, records_dir).filter("doc_id = 20"), records_dir
        ),
        "ids",
    ) == [([0, 1, 2],)]

    data_file = min((tmp_path / "data").iterdir())
    data_file.write_bytes(data_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_records(spark, records_dir).collect()


def test_empty_table(spark, tmp_path):
    write_records(make_sequences_df(spark, []), str(tmp_path))
    assert (
        read_records(spark, str(tmp_path)).collect()
        == read_shuffled(spark, str(tmp_path), 1).collect()
        == []
    )


def test_offsets_and_checksums_match_reference_on_sample_data(spark, sample_dir):
    expected, start = {}, 0
    for doc_id, text in sorted(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids, 2]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert (
        collect_by_key(
            queries.token_records(spark, sample_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )
