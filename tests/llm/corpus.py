"""Helpers for building synthetic corpora and reading sample tables without Spark."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.literal import literal_frame

SYLLABLES = ("ka", "lo", "mi", "ré", "su", "ta", "ñe", "vo", "ber", "chen")
# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two Words",
    "  spaces   before, between  and after   ",
    "line\n\n break \n and\ttab\r\n",
    "ÉCOLE İstanbul ǅ ß 日本語のテキスト 😀👩\u200d👩\u200d👧 e\u0301",
    "\ufeffmarks \u2581 and\u2581\u2581 nul\x00 \u00a0 \u3000 \u0085 \x1f x",
    "it's <s> </s> <unk> <0x41>  <|endoftext|> \n <|endoftext|>  'll",
    "z" * 30_000,
    " " * 300,
]
# Column names that collide with operator output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "ids",
    "SCORE",
    "spans",
    "rest",
    "row",
    "row_key",
    "fingerprint",
    "root",
    "shard",
    "a.b",
    "x`y",
)


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(70_000, 1)]))
    return [
        *rows,
        (100, generate_text(30, 2)),
        (100, generate_text(30, 2)),
        (100, generate_text(30, 3)),
        (None, generate_text(9, 4)),
        (None, None),
    ]


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_frame(spark, rows, "doc_id bigint, text string").repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
