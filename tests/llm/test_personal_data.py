"""Test that PII rules match reference regexes and context patterns add only the identifiers the rules miss."""

import hashlib
import random
import re

from holdfast.llm import queries
from holdfast.llm.personal_data import find_personal_data, redact_personal_data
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

# All addresses and numbers in this file are synthetic test data.


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    total = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 13 <= len(extract_digits(match)) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    ]


def test_rule_spans_match_reference_on_edge_case_and_random_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "b.c",
        "+",
        "1",
        "4111",
        "255.",
        "256",
        "000.",
        "1.2.",
        " ",
        "-",
        "(",
        "😀",
    ]
    rows = make_edge_case_rows() + [
        (200 + i, "".join(rng.choices(fragments, k=150))) for i in range(400)
    ]
    rows += [
        (7, "a@b.c_d@e.f 4111 1111-1111 1111 and 4111111111111112"),
        (8, "é 10.0.0.1, " * 20_000),
    ]
    long_runs = [(9, "a" * 400_000 + "@"), (10, "1" * 400_000), (11, "1 " * 200_000)]
    actual = collect_rows(
        find_personal_data(
            with_conflicting_columns(make_corpus_df(spark, rows + long_runs))
        ),
        "doc_id",
        "spans",
    )
    rule_spans = [
        (doc_id, [tuple(span) for span in spans if span.kind in REFERENCE_RULES])
        for doc_id, spans in actual
    ]
    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows] + [
        (doc_id, []) for doc_id, _ in long_runs
    ]
    assert sort_rows(rule_spans) == sort_rows(expected)


def test_patterns_learned_from_seeds_detect_unseen_identifiers(spark, nothing_is_small):
    local_numbers = [f"555-010{i}" for i in range(6)]
    unchanged = [
        "order number 7654321",
        "the 1234567 stars",
        "the sky, the sea, the end " * 30,
        "",
        None,
    ]
    cases = {
        **{f"Call me at +1 202 555 01{i:02d}": "Call me at [PHONE]" for i in range(30)},
        **{f"the +1 202 555 01{i:02d}": "the [PHONE]" for i in range(9)},
        **{
            f"é call me at {number}": "é call me at [LIKELY_PHONE]"
            for number in local_numbers
        },
        **{
            f"my mobile: {number}": "my mobile: [LIKELY_PHONE]"
            for number in [*local_numbers, "(202) 555-0199"]
        },
        "wrote down 555-0100 today": "wrote down [LIKELY_PHONE] today",
        **{f"badge EMP-00000{i}": "badge [LIKELY_STAFF]" for i in range(6)},
        **dict(zip(unchanged, unchanged)),
    }
    seeds_df = literal_frame(
        spark,
        [("staff", f"EMP-00000{i}") for i in range(4)],
        "kind string, value string",
    )
    docs_df = with_conflicting_columns(make_corpus_df(spark, enumerate(cases)))
    redacted_df = redact_personal_data(docs_df, seeds_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_by_key(redacted_df, "doc_id", "text", "spans") == {
        i: (text, "other") for i, text in enumerate(cases.values())
    }


def test_overlapping_spans_become_one_placeholder(spark):
    filler = generate_text(50_000, 1)
    texts = [
        "\ufeff😀 10.1.2.3@example.com \ufeffand a@example.com\ufeff",
        f"{filler} 10.0.0.1",
        "10.0.0.1, " * 5000,
    ]
    expected = [
        "\ufeff😀 [EMAIL] \ufeffand [EMAIL]\ufeff",
        f"{filler} [IP]",
        "[IP], " * 5000,
    ]
    assert collect_by_key(
        redact_personal_data(make_corpus_df(spark, enumerate(texts))), "doc_id", "text"
    ) == dict(enumerate(expected))


def test_redacts_card_number_adjacent_to_another_span(spark):
    docs_df = make_corpus_df(spark, [(1, "paid 4111111111111111 10.0.0.1")])
    assert collect_rows(redact_personal_data(docs_df), "text") == [
        ("paid [CARD] [IP]",)
    ]


def test_empty_table(spark):
    assert redact_personal_data(make_corpus_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(
        collect_rows(queries.personal_data_spans(spark, sample_dir))
    ) == sorted(expected)
