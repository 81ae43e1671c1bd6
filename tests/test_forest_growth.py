"""Random forests trained on row blocks match those trained by Spark ML, node by node."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from holdfast.models import growth
from holdfast.models.encoding import Encoding
from holdfast.models.training import fit_forest
from holdfast.models.votes import extract_forest_trees
from tests.comparison import collect_rows

ENCODING = Encoding(
    ["spend", "balance", "calls", "same_calls", "constant", "rare"],
    {"card_type": ["1", "2", "3"]},
)


def customers(spark, num_rows):
    """Generate synthetic customers with continuous, signed, tied, constant and sparse features. Each id appears twice."""
    return spark.range(num_rows).selectExpr(
        "id DIV 2 AS customer_id",
        "pmod(hash(id DIV 2, 1), 100000) / 7 AS spend",
        "hash(id DIV 2, 2) % 500 AS balance",
        "pmod(hash(id DIV 2, 3), 4) AS calls",
        "calls AS same_calls",
        "1 AS constant",
        "IF(id DIV 2 % 97 = 0, id DIV 2, 0) AS rare",
        "string(nullif(pmod(hash(id DIV 2, 4), 5), 4)) AS card_type",
        "int(IF(id < 4, id < 2, spend / 100 + balance / 9 + calls * 20 + hash(id DIV 2, 5) % 60 > 160)) AS is_churned",
    )


@pytest.mark.parametrize(
    "size, encoding, settings",
    [
        (30_000, ENCODING, {"trees": 40}),
        (600, ENCODING, {"trees": 4, "max_depth": 8, "seed": -7}),
        (24, ENCODING, {"trees": 70, "seed": 2**40}),
        (4, Encoding(["spend"]), {"trees": 200}),
    ],
)
def test_block_training_matches_spark_ml(
    spark, monkeypatch, setting, size, encoding, settings
):
    train_df = customers(spark, size)
    with monkeypatch.context() as patch, setting(
        "spark.sql.execution.arrow.maxRecordsPerBatch", "700"
    ):
        patch.setattr(growth, "BLOCK_ROWS", 1_000)
        patch.setattr(
            RandomForestClassifier,
            "_fit_java",
            lambda *_: pytest.fail("The rows were taken one by one"),
        )
        actual = fit_forest(train_df, encoding, **settings).classifier
    monkeypatch.setattr("holdfast.models.training._suits_blocks", lambda *_: False)
    expected = fit_forest(train_df, encoding, **settings).classifier
    assert extract_forest_trees(spark, actual) == extract_forest_trees(spark, expected)
    assert actual.featureImportances == expected.featureImportances


def test_heavily_weighted_minority_class_adds_bins_and_still_matches_spark_ml(
    spark, monkeypatch
):
    train_df = spark.range(12_000).selectExpr(
        "id AS customer_id",
        "id AS spend",
        "id * 7919 % 12000 AS balance",
        "int(id IN (500, 3000)) AS is_churned",
    )

    def fit_trees():
        return extract_forest_trees(
            spark,
            fit_forest(
                train_df, Encoding(["spend", "balance"]), trees=12, max_depth=3
            ).classifier,
        )

    bin_counts, original_tallies = [], growth._tallies
    monkeypatch.setattr(
        growth,
        "_tallies",
        lambda *args: bin_counts.append(args[-1]) or original_tallies(*args),
    )
    block_trees = fit_trees()
    assert len(bin_counts) == 3 and bin_counts[0] > 32
    monkeypatch.setattr(growth, "MAX_BLOCK_BINS", bin_counts[0] - 1)
    assert fit_trees() == block_trees and len(bin_counts) == 3


def assert_block_forest_matches_spark(job, spark, data_dir, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestClassifier,
            "_fit_java",
            lambda *_: pytest.fail("The rows were taken one by one"),
        )
        actual = sorted(collect_rows(job(spark, data_dir)))
    monkeypatch.setattr("holdfast.models.training._suits_blocks", lambda *_: False)
    assert actual and actual == sorted(collect_rows(job(spark, data_dir)))
