"""Test fitted models against independent NumPy solutions, brute-force results and holdout baselines."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from holdfast.features.queries import feature_table
from holdfast.functions.risk import TIERS
from holdfast.models import calibration, queries
from holdfast.models.clusters import behaviour_clusters
from holdfast.models.dataset import prepare_model_data
from holdfast.models.encoding import NUMERIC_FEATURES, Encoding
from holdfast.models.forest import extract_forest_leaves, summarize_trees
from holdfast.models.model import ChurnModel
from holdfast.models.shapley import shapley_explanations
from holdfast.models.tiers import predict
from holdfast.models.training import (
    FOREST,
    LOGISTIC,
    ConvergenceError,
    fit_classifiers,
    fit_forest,
    fit_logistic,
    laid_out,
)
from holdfast.models.validation import cross_validate_depth, validate_out_of_time
from holdfast.plans.open_accounts import score_open_accounts
from holdfast.sources.literal import literal_frame
from holdfast.sources.namespaces import Folder, load_tables
from holdfast.sources.scratch import materialize
from holdfast.streaming.customers import ChurnScoreStream
from holdfast.streaming.replay import backfill
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    pairwise_auc,
    get_query_plan,
    collect_rows,
)
from tests.portfolio import make_df


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return materialize(feature_table(spark, sample_dir))


@pytest.fixture(scope="module")
def data(features):
    return prepare_model_data(features)


@pytest.fixture(scope="module")
def models(data):
    return fit_classifiers(data)


@pytest.fixture(scope="module")
def awkward_data(spark, awkward_dir):
    return prepare_model_data(materialize(feature_table(spark, awkward_dir)))


@pytest.fixture(scope="module")
def known(sample_dir):
    """Return the usable rows from the reference SQL query, indexed by customer ID."""
    return (
        run_reference_query(sample_dir, "model_rows")
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def held_out(known):
    return known[known.dataset_split == "test"]


@pytest.fixture(scope="module")
def z_scores(sample_dir, data):
    scaled = run_reference_query(sample_dir, "standard_scale").to_pandas()
    return scaled.pivot(index="customer_id", columns="feature", values="z_score")[
        data.encoding.names
    ]


@pytest.fixture(scope="module")
def minimiser(known, z_scores):
    """Minimise the L2-regularised weighted log loss by Newton's method; return coefficients, intercept last."""
    is_train = known.dataset_split == "train"
    x = np.c_[z_scores[is_train], np.ones(is_train.sum())]
    y = known.is_churned[is_train].to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty,
            x.T @ (weights * (p - y)) + penalty @ beta,
        )
    return beta


@pytest.fixture
def checks(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def to_pandas_by_customer(df):
    return df.toPandas().set_index("customer_id").sort_index()


def make_features_df(spark, rows):
    """Build a synthetic feature table from ``(split, label, card type, age)`` tuples; other features are constant."""
    columns = ("dataset_split", "is_churned", "card_type", "age")
    defaults = dict.fromkeys(NUMERIC_FEATURES, 1) | {"avg_spend_last_6m": 0.1}
    records = (
        {"customer_id": i, **defaults, **dict(zip(columns, row))}
        for i, row in enumerate(rows)
    )
    return make_df(spark, "churn_features", records)


def assert_beats_trend_baseline(predictions, held_out):
    assert predictions.index.equals(
        held_out.index
    ) and predictions.actual_churned.equals(held_out.is_churned)
    assert predictions.churn_probability.between(0, 1).all()
    assert (
        predictions.predicted_churned == (predictions.churn_probability > 0.5)
    ).all()
    baseline = pairwise_auc(held_out.is_churned, -held_out.spend_trend_ratio)
    assert pairwise_auc(held_out.is_churned, predictions.churn_probability) > baseline


def test_encoding_is_fitted_on_usable_train_rows_only(spark, job_log):
    rows = [
        ("train", 0, "Gold", 20),
        ("train", 1, "Green", 40),
        ("test", 1, "Green", 90),
        ("test", 0, "Amber", 30),
        ("test", 0, None, 30),
        ("train", None, "Black", 99),
        ("train", 0, "White", None),
    ]
    dataset = prepare_model_data(make_features_df(spark, rows))
    assert "Set aside 2 rows" in job_log.text
    assert dataset.encoding.names[10:] == ["card_type_Green"]
    scaled = dataset.rows.withColumn(
        "values", dataset.encoding.standardized_on(dataset.train).values()
    )
    expected = [[0] * 9 + tail for tail in ([-1, -1], [1, 1], [6, 1], [0, -1], [0, -1])]
    np.testing.assert_allclose(
        [values for _, values in sorted(collect_rows(scaled, "customer_id", "values"))],
        expected,
    )


def test_encoding_supports_multiple_categorical_columns_and_high_cardinality(
    spark, job_log
):
    df = make_features_df(
        spark, [("train", i % 2, f"type {i:05d}", 30) for i in range(10_050)]
    )
    df = df.withColumn(
        "home_state",
        F.when(F.col("customer_id") > 0, F.col("customer_id") % 3).cast("string"),
    )
    data = prepare_model_data(df, ["card_type", "home_state"])
    assert (
        len(data.encoding.names) == 10 + 10_049 + 2
        and "card_type has 10050 levels" in job_log.text
    )
    dummies = data.encoding.unpivot(data.rows.where("customer_id IN (0, 10049)")).where(
        "feature_index > 10"
    )
    assert collect_rows(dummies.where("value = 1"), "feature") == [
        ("card_type_type 10049",),
        ("home_state_2",),
    ]


def test_high_cardinality_fit_uses_sparse_vectors_and_matches_dense(
    spark, tmp_path, features, monkeypatch
):
    dataset = prepare_model_data(features, ["card_type", "home_state"])
    with laid_out(dataset.train, 1, dataset.encoding) as examples:
        assert (
            max(len(row.features.values) for row in examples.collect())
            <= len(NUMERIC_FEATURES) + 2
        )

    def fit_and_score():
        fit_logistic(dataset.train, dataset.encoding).save(str(tmp_path))
        fitted = ChurnModel.load(spark, str(tmp_path)), fit_forest(
            dataset.train, dataset.encoding, trees=10
        )
        return [
            to_pandas_by_customer(predict(model, dataset.test)).churn_probability
            for model in fitted
        ]

    sparse_logistic, sparse_forest = fit_and_score()
    monkeypatch.setattr(Encoding, "is_sparse", False)
    dense_logistic, dense_forest = fit_and_score()
    np.testing.assert_allclose(sparse_logistic, dense_logistic, atol=1e-6)
    assert sparse_forest.equals(dense_forest)


def test_logistic_fit_raises_when_not_converged(data):
    with pytest.raises(ConvergenceError, match="not converged in 1 steps"):
        fit_logistic(data.train, data.encoding, max_iter=1)


def test_training_raises_on_single_class_or_empty_data(spark):
    one_class = prepare_model_data(
        make_features_df(spark, [("train", 0, "Gold", 20), ("test", 1, "Gold", 30)])
    )
    for fit in (fit_logistic, fit_forest):
        with pytest.raises(ValueError, match="needs rows with is_churned 0 and 1"):
            fit(one_class.train, one_class.encoding)
    with pytest.raises(ValueError, match="no train rows"):
        Encoding().standardized_on(one_class.train.limit(0))


@pytest.mark.parametrize("name", [LOGISTIC, FOREST])
def test_classifiers_beat_trend_baseline(data, models, held_out, name):
    assert_beats_trend_baseline(
        to_pandas_by_customer(predict(models[name], data.test)), held_out
    )


def test_forest_is_independent_of_test_labels_and_partitioning(awkward_data):
    altered_label = F.when(
        F.col("dataset_split") == "test", 1 - F.col("is_churned")
    ).otherwise(F.col("is_churned"))
    altered = prepare_model_data(
        materialize(
            awkward_data.rows.withColumn("is_churned", altered_label).repartition(5)
        )
    )
    first, second = (
        fit_forest(dataset.train, dataset.encoding, trees=10)
        for dataset in (awkward_data, altered)
    )
    assert_same_rows(
        predict(first, awkward_data.rows), predict(second, awkward_data.rows)
    )


def test_scoring_works_after_session_uses_observation(spark, data, models, held_out):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    for model in models.values():
        assert len(predict(model, data.test).collect()) == len(held_out)


def test_tree_summary_matches_trees_and_saves_forest(spark, tmp_path, data, models):
    summary = sorted(
        collect_rows(summarize_trees(spark, models[FOREST], str(tmp_path)))
    )
    assert [row[0] for row in summary] == list(range(1, 201))
    assert all(
        depth <= 6 and depth < leaves <= 2**depth for _, depth, leaves, _ in summary
    )
    assert len({row[3] for row in summary}) > 3
    for (_, depth, leaves, root_feature), tree in zip(
        summary[:20], models[FOREST].classifier.trees
    ):
        assert (depth, 2 * leaves - 1) == (tree.depth, tree.numNodes)
        assert (
            f"If (feature {data.encoding.names.index(root_feature)} <="
            in tree.toDebugString.splitlines()[1]
        )
    assert_same_rows(
        predict(ChurnModel.load(spark, str(tmp_path)), data.test),
        predict(models[FOREST], data.test),
    )


def test_open_accounts_are_scored_with_latest_saved_model(
    spark, tmp_path, features, models
):
    path = str(tmp_path / "model")
    models[LOGISTIC].save(path)
    models[FOREST].save(path)
    scores = to_pandas_by_customer(
        score_open_accounts(features, path, Folder(spark, str(tmp_path)))
    )
    expected = to_pandas_by_customer(models[FOREST].score(features)).query(
        "is_churned != 1"
    )
    assert scores.churn_probability.equals(expected.churn_probability)
    assert (scores.scored == expected[list(NUMERIC_FEATURES)].notna().all(axis=1)).all()
    assert set(zip(scores.scored, scores.risk_tier)) == {
        (0, None),
        *((1, tier) for tier in TIERS),
    }


def test_streaming_scores_match_batch_and_restart_keeps_model(
    spark, tmp_path, awkward_dir, models
):
    activity, customers = load_tables(
        spark, awkward_dir, "monthly_activity", "customers"
    )
    ChurnScoreStream(spark, str(tmp_path), customers, models[LOGISTIC])
    restarted = ChurnScoreStream(spark, str(tmp_path), customers, models[FOREST])
    batch_scores = models[LOGISTIC].score(feature_table(spark, awkward_dir))
    scored_flag = Encoding().is_complete().cast("int").alias("scored")
    expected = batch_scores.select(
        "customer_id", "spend_trend_ratio", scored_flag, "churn_probability"
    )
    assert_same_rows(backfill(restarted, activity), expected)


@pytest.mark.parametrize("name", [LOGISTIC, FOREST])
def test_class_weight_correction_reduces_calibration_error(
    data, models, held_out, name
):
    predictions = predict(models[name], data.test).withColumn("model", F.lit(name))
    table = calibration.calibration_table(
        predictions, calibration.churn_odds(data.train)
    ).toPandas()
    assert table.customers.sum() == len(held_out)
    assert table.mean_corrected_probability.between(
        (table.band - 1) / 10, table.band / 10
    ).all()
    raw_error, corrected_error = (
        np.average(
            (table[column] - table.actual_churn_rate).abs(), weights=table.customers
        )
        for column in ("mean_probability", "mean_corrected_probability")
    )
    assert corrected_error < raw_error / 2


def test_spend_at_risk(spark):
    rows = [
        ("Gold", 100, 0.8),
        ("Gold", 50, 1.0),
        ("Gold", 10, 0.5),
        ("Gold", 70, None),
    ]
    scored = literal_frame(
        spark,
        rows,
        "card_type string, avg_spend_last_6m double, churn_probability double",
    )
    actual = {
        tier: metrics
        for _, tier, *metrics in collect_rows(
            calibration.spend_at_risk(scored, odds=0.25)
        )
    }
    assert actual == {
        TIERS[0]: pytest.approx([2, 1.5, 1800, 1200]),
        TIERS[1]: pytest.approx([1, 0.2, 120, 24]),
        None: [1, None, 840, None],
    }


def test_shapley_values_sum_to_predicted_probability(data, models, held_out):
    actual = (
        shapley_explanations(models[FOREST], data.test)
        .toPandas()
        .groupby("customer_id")
    )
    assert (
        len(actual) == len(held_out)
        and (actual.feature.nunique() == len(data.encoding.names)).all()
    )
    np.testing.assert_allclose(
        actual.base_value.first() + actual.contribution.sum(),
        actual.churn_probability.first(),
    )


def test_shapley_values_match_brute_force_over_all_coalitions(spark, awkward_data):
    encoding = Encoding(NUMERIC_FEATURES[6:], {"card_type": ["Green"]})
    forest = fit_forest(awkward_data.train, encoding, trees=4)
    leaves = extract_forest_leaves(spark, forest)
    feature_indices = range(len(encoding.names))

    def expectation(values, coalition):
        def branch_probability(index, condition):
            return (
                condition.above < values[index] <= condition.up_to
                if index in coalition
                else condition.share
            )

        leaf_weights = (
            math.prod(branch_probability(*item) for item in leaf.conditions.items())
            for leaf in leaves
        )
        return (
            sum(leaf.probability * weight for leaf, weight in zip(leaves, leaf_weights))
            / 4
        )

    def compute_shapley_value(values, index):
        others = [other for other in feature_indices if other != index]
        marginal_contributions = (
            [
                expectation(values, {*subset, index}) - expectation(values, subset)
                for subset in combinations(others, k)
            ]
            for k in feature_indices
        )
        return np.mean(
            [np.mean(contributions) for contributions in marginal_contributions]
        )

    actual = shapley_explanations(forest, awkward_data.test).toPandas()
    assert actual.contribution.abs().max() > 0.01
    for _, rows in actual.groupby("customer_id"):
        rows = rows.set_index("feature").loc[encoding.names]
        expected = [
            compute_shapley_value(rows.value.tolist(), index)
            for index in feature_indices
        ]
        np.testing.assert_allclose(rows.contribution, expected, atol=1e-12)


def test_summary_and_shapley_values_handle_forest_without_splits(spark):
    constant_data = prepare_model_data(
        make_features_df(spark, [("train", i % 2, None, 30) for i in range(40)])
    )
    forest = fit_forest(constant_data.train, constant_data.encoding, trees=2)
    assert collect_rows(summarize_trees(spark, forest)) == [
        (1, 0, 1, None),
        (2, 0, 1, None),
    ]
    assert set(
        collect_rows(shapley_explanations(forest, constant_data.train), "contribution")
    ) == {(0,)}


def test_vectorised_forest_scoring_matches_spark_ml(data, models):
    forest = models[FOREST]
    df = data.test.withColumn("age", F.expr("IF(age > 60, double('NaN'), age)"))
    ml_scores = forest.classifier.transform(
        df.withColumn("features", array_to_vector(forest.encoding.values()))
    )
    expected = ml_scores.select("customer_id", vector_to_array(F.col("probability"))[1])
    scored = forest.score(df).select("customer_id", "churn_probability")
    assert get_query_plan(scored).count("ArrowEvalPython") == 1
    assert dict(scored.collect()) == dict(expected.collect())


def test_cross_validation(data, known):
    cv_results = cross_validate_depth(
        data.train, data.encoding, depths=(1, 5), trees=30
    ).toPandas()
    train = known[known.dataset_split == "train"]
    assert (
        list(zip(cv_results.max_depth, cv_results.is_best))
        == [(1, 0)] * 3 + [(5, 1)] * 3
    )
    for row in cv_results.itertuples():
        fold = train[train.index % 3 == row.fold]
        assert (row.validation_rows, row.validation_churned) == (
            len(fold),
            fold.is_churned.sum(),
        )
        assert not row.is_best or row.roc_auc > pairwise_auc(
            fold.is_churned, -fold.spend_trend_ratio
        )

    forest = fit_forest(
        data.train.where("customer_id % 3 != 2"), data.encoding, trees=30, max_depth=5
    )
    scores = predict(forest, data.train.where("customer_id % 3 = 2")).toPandas()
    assert cv_results.roc_auc.iloc[-1] == pytest.approx(
        pairwise_auc(scores.actual_churned, scores.churn_probability)
    )


def test_cross_validation_fits_once_per_fold_at_max_depth(data, monkeypatch):
    fitted_depths = []

    def fit_forest_spy(*args, **kwargs):
        fitted_depths.append(kwargs["max_depth"])
        return fit_forest(*args, **kwargs)

    monkeypatch.setattr("holdfast.models.validation.fit_forest", fit_forest_spy)
    cv_results = (
        cross_validate_depth(data.train, data.encoding, trees=20)
        .where("fold = 0")
        .collect()
    )
    assert fitted_depths == [8, 8, 8] and len(cv_results) == 3
    for row in cv_results:
        forest = fit_forest(
            data.train.where("customer_id % 3 != 0"),
            data.encoding,
            trees=20,
            max_depth=row.max_depth,
        )
        fold = predict(forest, data.train.where("customer_id % 3 = 0")).toPandas()
        assert row.roc_auc == pytest.approx(
            pairwise_auc(fold.actual_churned, fold.churn_probability), abs=1e-12
        )


def test_out_of_time_validation_does_not_leak_future_activity(
    spark, sample_dir, checks
):
    activity, labels = load_tables(
        spark, sample_dir, "monthly_activity", "churn_labels"
    )
    scores = to_pandas_by_customer(
        queries.out_of_time_validation(spark, sample_dir, checks)
    )
    assert scores.equals(
        to_pandas_by_customer(
            validate_out_of_time(
                activity.where("activity_month < '2025-10-01'"), labels
            )
        )
    )
    y_pred = scores.churn_probability > 0.5
    y_true = scores.leaves_in_3m
    expected = (
        pairwise_auc(y_true, scores.churn_probability),
        y_true[y_pred].mean(),
        y_pred[y_true == 1].mean(),
    )
    stored = collect_rows(
        checks.read("out_of_time_metrics"), "roc_auc", "precision", "recall"
    )
    assert stored == [pytest.approx(expected, abs=1e-4)]

    snapshots = (
        run_reference_query(sample_dir, "feature_snapshots")
        .to_pandas()
        .dropna()
        .set_index("customer_id")
    )
    september = snapshots[snapshots.snapshot_month == date(2025, 9, 1)].sort_index()
    assert scores.leaves_in_3m.equals(september.leaves_in_3m)
    baseline = pairwise_auc(september.leaves_in_3m, -september.spend_trend_ratio)
    assert pairwise_auc(scores.leaves_in_3m, scores.churn_probability) > baseline - 0.04
    with pytest.raises(ValueError, match="not known until"):
        validate_out_of_time(activity, labels, test_month=date(2025, 8, 1))


def test_clusters_are_compact_and_numbered_by_size(
    spark, sample_dir, known, z_scores, checks
):
    actual = to_pandas_by_customer(
        queries.behaviour_clusters(spark, sample_dir, checks)
    )
    points = z_scores[list(NUMERIC_FEATURES)]
    sizes = actual.cluster.value_counts().sort_index()
    assert sizes.index.tolist() == [1, 2, 3, 4] and sizes.is_monotonic_decreasing
    centroids = points.groupby(actual.cluster).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        actual.squared_distance, distances[np.arange(len(actual)), actual.cluster - 1]
    )
    assert (distances.argmin(axis=1) + 1 == actual.cluster).mean() > 0.98

    quartile = known.total_spend_last_6m.rank(method="first").sub(1) * 4 // len(known)
    assert (
        actual.squared_distance.sum()
        < ((points - points.groupby(quartile).transform("mean")) ** 2).sum().sum()
    )
    stored_centroids = sorted(collect_rows(checks.read("cluster_centres")))
    np.testing.assert_allclose(
        stored_centroids, np.c_[sizes.index, sizes, centroids], atol=0.0051
    )


@pytest.mark.parametrize(
    "ages, sizes",
    [
        ([30] * 300 + [31, 32, 90], [300, 1, 1, 1]),
        ([30, 50, 50], [2, 1]),
        ([30, 30], [2]),
    ],
)
def test_few_distinct_points_get_one_cluster_each(spark, ages, sizes):
    actual = behaviour_clusters(
        prepare_model_data(
            make_features_df(spark, [("train", 0, None, age) for age in ages])
        )
    ).toPandas()
    assert actual.cluster.value_counts().sort_index().tolist() == sizes
    assert actual.squared_distance.max() < 1e-20
