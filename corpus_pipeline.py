"""Convert raw documents to token IDs: filter toxic documents, remove near duplicates and benchmark passages,
redact PII, and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <input dir> <output dir>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import stages
from holdfast.llm.tables import read_documents
from holdfast.session import build_session
from holdfast.sources.scratch import materialize

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_per_group),
    ("decontamination", stages.cut_benchmark_passages),
    ("personal_data", stages.redact),
    ("piece_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for language-model training."
    )
    parser.add_argument(
        "input", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
