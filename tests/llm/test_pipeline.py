"""Test that each pipeline stage filters or modifies only the documents it targets."""

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm.queries import PIECE_MODEL
from holdfast.llm.token_ids import tokenizer_file
from holdfast.sources.literal import literal_frame
from holdfast.sources.scratch import materialize
from tests.comparison import collect_by_key, collect_rows
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(15, 900)
# The toxic text and the email address are synthetic test data.
INJECTED_DOCS = [
    (500, f"{generate_text(30, 500)} 1d10t"),
    (501, generate_text(40, 501)),
    (502, generate_text(40, 501).title().replace("É", "é").replace("Ñ", "ñ")),
    (503, f"Before. {PASSAGE}. After."),
    (504, PASSAGE),
    (505, "Write to someone@example.com today"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled_docs = [
        (i, generate_text(30, i) + " idiot" * (i % 5 == 0)) for i in range(1000, 1100)
    ]
    tables = {
        "documents": make_corpus_df(spark, labelled_docs + INJECTED_DOCS),
        "labels": literal_frame(
            spark,
            [(i, int(i % 5 == 0)) for i, _ in labelled_docs],
            "doc_id bigint, toxic int",
        ),
        "benchmark": literal_frame(
            spark, [(1, PASSAGE)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_output_on_edge_cases(spark, data_dir):
    rows = make_edge_case_rows() + INJECTED_DOCS
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_dtypes = docs_df.dtypes
    rows_after = {"toxicity": [row for row in rows if row[0] != 500]}
    rows_after["near_duplicates"] = {
        row
        for row in rows_after["toxicity"]
        if row[0] not in (1, 2, 3, 12, 502) and any(row)
    }
    rows_after["near_duplicates"].add((0, None))
    rows_after["decontamination"] = rows_after["near_duplicates"] - set(
        INJECTED_DOCS[3:5]
    ) | {(503, "Before. . After.")}
    rows_after["personal_data"] = rows_after["decontamination"] - {INJECTED_DOCS[5]} | {
        (505, "Write to [EMAIL] today")
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        expected = [
            (doc_id, text, None if text is None else len(text), "other")
            for doc_id, text in rows_after[name]
        ]
        assert sort_rows(
            collect_rows(docs_df, "doc_id", "text", "n_chars", "SCORE")
        ) == sort_rows(expected), name
    encoded_rows = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), "doc_id", "losslessly"
    )
    assert sort_rows(encoded_rows) == sort_rows(
        (i, "▁" not in (text or "")) for i, text in rows_after["personal_data"]
    )


def test_every_stage_handles_empty_table(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_corpus_df(spark, []), data_dir).collect() == []


def test_pipeline_end_to_end(spark, data_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_MODEL))
    )
    token_ids_by_doc = collect_by_key(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids"
    )
    assert token_ids_by_doc.keys() == {
        501,
        503,
        505,
        *(i for i in range(1000, 1100) if i % 5),
    }
    assert tokenizer.decode(token_ids_by_doc[505]) == "Write to [EMAIL] today"
