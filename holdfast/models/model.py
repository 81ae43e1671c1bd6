"""Bundle a fitted classifier with its encoding, so that training and scoring use the same preprocessing."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.encoding import Encoding
from holdfast.models.votes import (
    MAX_BATCHED_DEPTH,
    Tree,
    forest_probability,
    extract_forest_trees,
)
from holdfast.sources.files import SharedPath

Classifier = (
    LogisticRegressionModel | RandomForestClassificationModel | GBTClassificationModel
)

DECISION_THRESHOLD = 0.5

_CLASSIFIERS = {
    model_class.__name__: model_class for model_class in Classifier.__args__
}
_CLASSIFIER = "classifier"
_MANIFEST = "model.json"


@dataclass(frozen=True)
class ChurnModel:
    """Scores the feature table, or any DataFrame with the columns required by the encoding."""

    encoding: Encoding
    classifier: Classifier

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``churn_probability`` and ``predicted_churned``; both are null if a numeric feature is missing."""
        encoded_values = F.when(self.encoding.is_complete(), self.encoding.values())
        return self.with_decision(self.score_values(df, encoded_values))

    @staticmethod
    def with_decision(scored_df: DataFrame) -> DataFrame:
        """Add ``predicted_churned`` by applying the decision threshold to ``churn_probability``."""
        return scored_df.withColumn(
            "predicted_churned",
            (F.col("churn_probability") > DECISION_THRESHOLD).cast("int"),
        )

    def score_values(self, df: DataFrame, encoded_values: Column) -> DataFrame:
        """Add ``churn_probability`` for an already encoded feature array; null if the array is null."""
        scoring_df = df.withColumn("_values", encoded_values)
        is_forest = isinstance(self.classifier, RandomForestClassificationModel)
        if is_forest and self.classifier.getMaxDepth() <= MAX_BATCHED_DEPTH:
            probability = forest_probability(self._trees, "_values")
        else:
            filled_values = F.coalesce(
                "_values", F.array_repeat(F.lit(0.0), len(self.encoding.names))
            )
            scoring_df = self.classifier.transform(
                scoring_df.withColumn("features", array_to_vector(filled_values))
            )
            probability = F.when(
                F.isnotnull("_values"), vector_to_array(F.col("probability"))[1]
            )
        return scoring_df.select(*df.columns, probability.alias("churn_probability"))

    @cached_property
    def _trees(self) -> list[Tree]:
        return extract_forest_trees(SparkSession.active(), self.classifier)

    def save(self, path: str) -> str:
        """Save the model as a new version under ``path`` and return the path of its classifier.

        The completion marker is written last, so the previous version stays active until the new one is fully saved.
        """
        model_dir = SharedPath(SparkSession.active(), path)
        version_dir = model_dir.next_child(uuid.uuid4().hex)
        classifier_dir = version_dir / _CLASSIFIER
        self.classifier.save(classifier_dir.location)
        class_name = next(
            name
            for name, model_class in _CLASSIFIERS.items()
            if isinstance(self.classifier, model_class)
        )
        manifest = {"kind": class_name, "encoding": asdict(self.encoding)}
        (version_dir / _MANIFEST).write_text(json.dumps(manifest, indent=2))
        version_dir.mark_complete()
        return classifier_dir.location

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return bool(SharedPath(spark, path).complete_children())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        """Load the latest complete model version from ``path``."""
        model_dir = SharedPath(spark, path)
        versions = model_dir.complete_children()
        if not versions:
            raise FileNotFoundError(f"No model has been saved at {path}")
        latest_dir = model_dir / versions[-1]
        manifest = json.loads((latest_dir / _MANIFEST).read_text())
        classifier = _CLASSIFIERS[manifest["kind"]].load(
            (latest_dir / _CLASSIFIER).location
        )
        encoding = manifest["encoding"]
        if "card_types" in encoding:
            # Backward compatibility: models saved by version 0.1 stored levels only for card_type.
            encoding["levels"] = {"card_type": encoding.pop("card_types")}
        return cls(Encoding(**encoding), classifier)
