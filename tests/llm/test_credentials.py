"""Test that strong secrets match reference regexes and weak matches require a complementary match in scope."""

import hashlib
import random
import re

from holdfast.llm import queries
from holdfast.llm.credentials import find_secrets
from tests.comparison import collect_by_key, collect_rows
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)

# All credentials, names and hosts in this file are synthetic test data.
ACCESS_ID = "AKIA" + "MADEUP0123456789"
RANDOM_KEY = "maDEup0KEyFoRtheTESts1234567890abCDefGHi"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_match_reference_on_edge_case_and_random_rows(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "abc",
        "0123456789ab",
        "AKIA",
        "ABCDEFGH",
        "😀",
        "\n",
    ]
    rows = make_edge_case_rows() + [
        (200 + i, "".join(rng.choices(fragments, k=60))) for i in range(300)
    ]
    rows += [(7, f"é token=abcdef{i} " * 20_000) for i in range(2)] + [
        (8, "a" * 500_000),
        (9, "token" + " " * 200_000),
    ]
    actual = collect_rows(
        find_secrets(with_conflicting_columns(make_corpus_df(spark, rows)))
    )
    strong_spans = [
        (doc_id, [span[:3] for span in spans if span.linked_to is None])
        for doc_id, spans in actual
    ]
    assert sort_rows(strong_spans) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        f"😀 {ACCESS_ID} then {RANDOM_KEY}": [
            ("access", ACCESS_ID, None),
            ("random", RANDOM_KEY, 2),
        ],
        RANDOM_KEY: [],
        "user=alice host=db.example.com": [],
        f"pwd=abcd {RANDOM_KEY}": [],
        "user=alice\npwd=abcd": [
            ("identifier", "user=alice", 11),
            ("weak_secret", "pwd=abcd", 0),
        ],
        "user=alice\n \npwd=abcd": [],
        "user=alice\n[other]\npwd=abcd": [],
        f"user=bob{' ' * 200}pwd=abcd": [
            ("identifier", "user=bob", 208),
            ("weak_secret", "pwd=abcd", 0),
        ],
        f"user=bob{' ' * 201}pwd=abcd": [
            ("identifier", "user=bob", 209),
            ("weak_secret", "pwd=abcd", 0),
        ],
        f"user=bob{' ' * 50_000}pwd=abcd": [
            ("identifier", "user=bob", 50_008),
            ("weak_secret", "pwd=abcd", 0),
        ],
        f"user=bob{' ' * 500}\n[other]\npwd=abcd": [],
        "db://bob:s3cr3t@db.example:5432/x": [
            ("url_login", "bob:s3cr3t", 16),
            ("endpoint", "db.example:5432", 5),
        ],
        "see https://example.com/page": [],
        "host=a.example password=abcdefg": [
            ("endpoint", "host=a.example", 15),
            ("assign", "password=abcdefg", None),
        ],
        "uid=ann pin=1234 uid=bob": [
            ("identifier", "uid=ann", 8),
            ("weak_secret", "pin=1234", 0),
            ("identifier", "uid=bob", 8),
        ],
    }
    result_df = find_secrets(make_corpus_df(spark, enumerate(cases)))
    actual = collect_by_key(result_df, "doc_id", "spans")
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (span.kind, text[span.start : span.end], span.linked_to)
            for span in actual[doc_id]
        ] == expected


def test_links_to_nearest_complementary_match_in_entire_scope(spark):
    rng = random.Random(1)
    is_secret = {"user=bob": False, "host=a.example": False, "pwd=abcd": True}
    is_secret |= {f"uid={'x' * 450}": False, f"pin={'x' * 450}": True}
    texts, expected = [], {}
    for doc_id in range(200):
        text, expected[doc_id] = "", []
        for _ in range(3):
            scope_spans = []
            for fragment in rng.choices(list(is_secret), k=rng.randint(1, 8)):
                scope_spans.append(
                    (len(text), len(text) + len(fragment), is_secret[fragment])
                )
                text += fragment + " " * rng.choice([1, 192, 200, 201, 1_000])
            text += "\n\n"
            for start, end, secret in scope_spans:
                gaps = [
                    (max(left - end, start - right), left)
                    for left, right, other in scope_spans
                    if other != secret
                ]
                expected[doc_id] += [(start, end, min(gaps)[1])] if gaps else []
        texts.append(text)
    actual = collect_by_key(
        find_secrets(make_corpus_df(spark, enumerate(texts))), "doc_id", "spans"
    )
    assert {
        doc_id: [span[1:] for span in spans] for doc_id, spans in actual.items()
    } == expected


def test_empty_table(spark):
    assert find_secrets(make_corpus_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = {}
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected[doc_id] = (
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
            digest,
        )
    report_df = queries.secret_spans(spark, sample_dir)
    assert (
        collect_by_key(
            report_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )
