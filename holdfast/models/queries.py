"""Run each modelling step with default settings on the raw Parquet tables in a directory.

Each query builds its own features and fits the models it needs. Training is reproducible, so results are consistent.
To get several results from a single fit, use ``holdfast.plans.model_report`` or the other modules in this package.
Some queries also display a small table of checks, which is saved if a namespace is passed as ``checks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from holdfast.features.queries import feature_table
from holdfast.features.table import (
    FEATURE_SOURCES,
    TEST,
    customer_splits,
    materialized_features,
    open_accounts,
    with_split,
)
from holdfast.functions.risk import risk_tier
from holdfast.models import (
    calibration,
    clusters,
    curves,
    diagnostics,
    hazard,
    tiers,
    validation,
)
from holdfast.models.dataset import (
    LABEL,
    ModelData,
    balanced_weight,
    class_counts,
    get_dummy_levels,
    model_rows,
    prepare_model_data,
)
from holdfast.models.encoding import RATIO_CAPS, Encoding, numeric_feature_column
from holdfast.models.forest import summarize_trees
from holdfast.models.model import ChurnModel
from holdfast.models.shapley import shapley_explanations
from holdfast.models.training import (
    BOOSTED,
    LOGISTIC,
    fit_boosted_trees,
    fit_classifiers,
    fit_forest,
    fit_logistic,
)
from holdfast.operators.summaries import union_with_source
from holdfast.reporting import report
from holdfast.sources.namespaces import Namespace, load_table, load_tables
from holdfast.sources.scratch import materialize


def _data(spark: SparkSession, data_dir: str) -> ModelData:
    return prepare_model_data(
        materialized_features(*load_tables(spark, data_dir, *FEATURE_SOURCES))
    )


def _fit_forest_with_test_rows(
    spark: SparkSession, data_dir: str
) -> tuple[ChurnModel, DataFrame]:
    data = _data(spark, data_dir)
    return fit_forest(data.train, data.encoding), data.test


def _fit_logistic_with_test_rows(
    spark: SparkSession, data_dir: str
) -> tuple[ChurnModel, DataFrame]:
    data = _data(spark, data_dir)
    return fit_logistic(data.train, data.encoding), data.test


def _predict_with_classifiers(data: ModelData) -> dict[str, DataFrame]:
    return {
        name: tiers.predict(model, data.test)
        for name, model in fit_classifiers(data).items()
    }


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each customer's card type, using the levels found in the training set."""
    activity, customers = load_tables(spark, data_dir, "monthly_activity", "customers")
    card_types_df = customers.select("customer_id", "card_type")
    splits_df = materialize(
        customer_splits(activity).join(card_types_df, "customer_id", "left")
    )
    one_hot_df = Encoding(numeric=(), levels=get_dummy_levels(splits_df)).unpivot(
        splits_df
    )
    return one_hot_df.select(
        "customer_id", "feature", "dataset_split", F.col("value").cast("int")
    )


def capped_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capped spend and transaction trend ratios used by the models."""
    ratios = [numeric_feature_column(name).alias(name) for name in RATIO_CAPS]
    return feature_table(spark, data_dir).select("customer_id", *ratios)


def assemble_features(
    spark: SparkSession, data_dir: str, checks: Namespace | None = None
) -> DataFrame:
    """Return one row per usable customer and encoded feature. Excluded customers are counted in ``set_aside``."""
    data = _data(spark, data_dir)
    report({"set_aside": data.set_aside}, checks)
    features_df = data.encoding.unpivot(data.rows)
    return features_df.select(
        "customer_id", "feature", "feature_index", "value", "dataset_split", LABEL
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features to z-scores using training set statistics."""
    data = _data(spark, data_dir)
    scaled_df = data.encoding.standardized_on(data.train).unpivot(data.rows)
    return scaled_df.select(
        "customer_id", "feature", "dataset_split", F.col("value").alias("z_score")
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weight for each training row that balances the churned and retained classes."""
    train_df = _data(spark, data_dir).train
    return train_df.select(
        "customer_id", LABEL, balanced_weight(class_counts(train_df)).alias("weight")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and the label."""
    return diagnostics.feature_correlations(model_rows(feature_table(spark, data_dir)))


def feature_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each numeric feature alone separates churned from retained customers."""
    return diagnostics.feature_ranking_power(model_rows(feature_table(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each activity feature's distribution drift between the June and September snapshots."""
    return diagnostics.feature_drift(
        *load_tables(spark, data_dir, "monthly_activity", "churn_labels")
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a random forest and summarise each tree. Pass ``model_path`` to save it for ``ChurnModel.load``."""
    forest, _ = _fit_forest_with_test_rows(spark, data_dir)
    return summarize_trees(spark, forest, model_path)


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both classifiers' churn probabilities and predicted labels for the held-out customers."""
    return union_with_source(_predict_with_classifiers(_data(spark, data_dir)), "model")


def logistic_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's risk tiers for the held-out customers, to accompany its reason codes."""
    logistic_model, test_df = _fit_logistic_with_test_rows(spark, data_dir)
    tier = risk_tier(F.col("churn_probability")).alias("risk_tier")
    return logistic_model.score(test_df).select(
        "customer_id", "churn_probability", tier
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both classifiers' precision and recall at probability thresholds in steps of 0.05."""
    return curves.threshold_sweep(_predict_with_classifiers(_data(spark, data_dir)))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both classifiers' probabilities to observed churn rates, with and without class weight correction."""
    data = _data(spark, data_dir)
    return calibration.calibration_table(
        union_with_source(_predict_with_classifiers(data), "model"),
        calibration.churn_odds(data.train),
    )


def spend_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the forest to estimate the annual spend that open accounts will lose to churn, by card type and risk tier."""
    features_df = materialized_features(*load_tables(spark, data_dir, *FEATURE_SOURCES))
    data = prepare_model_data(features_df)
    scored_df = fit_forest(data.train, data.encoding).score(open_accounts(features_df))
    return calibration.spend_at_risk(scored_df, calibration.churn_odds(data.train))


def risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's churn probability and risk tier for each held-out customer."""
    return tiers.risk_predictions(
        tiers.predict(*_fit_forest_with_test_rows(spark, data_dir))
    )


def risk_tier_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out customer count and observed churn for each risk tier."""
    return tiers.risk_tier_churn_rate(risk_predictions(spark, data_dir))


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out customers per risk tier, largest tier first."""
    return risk_tier_churn_rate(spark, data_dir).select("risk_tier", "customers")


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's cumulative gains: churned customers captured by decile, highest risk first."""
    return curves.gains_by_decile(
        tiers.predict(*_fit_forest_with_test_rows(spark, data_dir))
    )


def rule_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the heuristic warning rules as baseline classifiers."""
    return tiers.rule_baseline_metrics(
        *load_tables(spark, data_dir, "monthly_activity", "churn_labels")
    )


def forest_shapley_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the forest's churn probability for each held-out customer into per-feature Shapley values."""
    return shapley_explanations(*_fit_forest_with_test_rows(spark, data_dir))


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three forest depths using three-fold cross-validation on the training set."""
    data = _data(spark, data_dir)
    return validation.cross_validate_depth(data.train, data.encoding)


def out_of_time_validation(
    spark: SparkSession, data_dir: str, checks: Namespace | None = None
) -> DataFrame:
    """Score September's customers with a forest trained only on data up to the June snapshot."""
    activity, labels = load_tables(spark, data_dir, "monthly_activity", "churn_labels")
    return validation.validate_out_of_time(activity, labels, checks=checks)


def behaviour_clusters(
    spark: SparkSession, data_dir: str, checks: Namespace | None = None
) -> DataFrame:
    """Assign each usable customer to one of four behaviour clusters."""
    return clusters.behaviour_clusters(_data(spark, data_dir), checks=checks)


def churn_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each time-varying activity feature on the monthly churn hazard."""
    return hazard.churn_hazard_model(
        *load_tables(spark, data_dir, "monthly_activity", "churn_labels")
    )
