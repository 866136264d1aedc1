"""Test the churn and house models against exact solutions, and metrics against definitions."""

import math
from dataclasses import replace
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.linalg import SparseVector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from civitally.learning import encoding, tuning
from civitally.learning.metrics import (
    classification_metrics,
    regression_metrics,
    roc_areas,
)
from civitally.learning.models import (
    CHURN_LOGISTIC,
    CHURN_TREE,
    HOUSE_LINEAR,
    HOUSE_TREE,
    prepared,
)
from civitally.learning.split import assign_fold
from civitally.learning.tasks import CHURN, HOUSES
from civitally.plans import modelling
from civitally.session import configured
from civitally.sources.scratch import materialize
from civitally.sources.tables import from_rows, read_table, table_path
from tests import exact_models
from tests.support import assert_same_rows, collect_records, rows

PREDICTIONS_SCHEMA = "label double, probability double, prediction double"


@cache
def exact(data_dir, task):
    """Return a task's complete rows, sorted by ID, along with the reference model results."""
    pdf = (
        pd.read_parquet(table_path(data_dir, task.table)).dropna().sort_values(task.key)
    )
    if task.is_classification:
        pdf = pdf[pdf[task.target].isin([0, 1])]
    ids = pdf[task.key].to_numpy()
    labels = pdf[task.target].to_numpy(float)
    train_mask = ids % 10 < 7
    features = exact_models.standardize(
        pdf[list(task.features)].to_numpy(float), train_mask
    )
    weights, intercept = exact_models.elastic_net(
        features[train_mask], labels[train_mask], task.is_classification
    )
    tree_predictions, importances = exact_models.fit_exact_tree(
        features, labels, train_mask
    )
    return SimpleNamespace(
        ids=ids,
        features=features,
        labels=labels,
        test=~train_mask,
        scale=1 if task.is_classification else labels[train_mask].std(),
        terms=dict(zip([*task.features, "intercept"], [*weights, intercept])),
        margins=features @ weights + intercept,
        tree=tree_predictions,
        importances=dict(zip(task.features, importances)),
    )


def to_sorted_pandas(df):
    return df.orderBy(df.columns[0]).toArrow().to_pandas()


def test_logistic_model_matches_elastic_net_reference(spark, sample_data):
    reference = exact(sample_data, CHURN)
    scored = to_sorted_pandas(modelling.churn_logistic_model(spark, sample_data))
    assert list(scored.customer_id) == list(reference.ids[reference.test])
    expected = exact_models.sigmoid(reference.margins[reference.test])
    np.testing.assert_allclose(scored.probability, expected, atol=0.001)
    assert list(scored.prediction) == list(scored.probability > 0.5)


def test_linear_model_matches_elastic_net_reference(spark, sample_data):
    reference = exact(sample_data, HOUSES)
    scored = to_sorted_pandas(modelling.house_linear_model(spark, sample_data))
    expected = reference.margins[reference.test]
    np.testing.assert_allclose(
        scored.prediction, expected, atol=0.001 * reference.scale
    )


def test_coefficients_are_reported_by_name(spark, sample_data):
    tasks = {"churn_logistic": CHURN, "house_linear": HOUSES}
    refs = {model: exact(sample_data, task) for model, task in tasks.items()}
    coefficients = rows(modelling.linear_model_coefficients(spark, sample_data))
    assert len(coefficients) == 14
    for model, term, value in coefficients:
        assert value == pytest.approx(
            refs[model].terms[term], abs=0.002 * refs[model].scale
        )


def test_churn_tree_predicts_leaf_rates_with_accuracy_close_to_reference(
    spark, sample_data
):
    reference = exact(sample_data, CHURN)
    scored = to_sorted_pandas(modelling.churn_tree_model(spark, sample_data))
    leaf_rates = scored[scored.side == "train"].groupby("probability").label.mean()
    assert len(leaf_rates) <= 32
    np.testing.assert_allclose(leaf_rates.index, leaf_rates)
    reference_accuracy = ((reference.tree > 0.5) == reference.labels)[
        reference.test
    ].mean()
    assert (scored.prediction == scored.label)[
        reference.test
    ].mean() >= reference_accuracy - 0.03


def test_house_tree_predicts_leaf_means_with_r2_close_to_reference(spark, sample_data):
    reference = exact(sample_data, HOUSES)
    scored = to_sorted_pandas(modelling.house_tree_model(spark, sample_data))
    leaf_means = scored[scored.side == "train"].groupby("prediction").label.mean()
    assert len(leaf_means) <= 32
    np.testing.assert_allclose(leaf_means.index, leaf_means)
    labels = reference.labels[reference.test]
    reference_r2 = exact_models.r_squared(labels, reference.tree[reference.test])
    assert (
        exact_models.r_squared(labels, scored.prediction[reference.test])
        >= reference_r2 - 0.05
    )


def test_feature_importances_are_close_to_reference(spark, sample_data):
    importances = (
        modelling.tree_feature_importances(spark, sample_data).toArrow().to_pandas()
    )
    for model, task in {"churn_tree": CHURN, "house_tree": HOUSES}.items():
        tree = importances[importances.model == model].set_index("feature")
        assert tree.importance.sum() == pytest.approx(1)
        assert all(2 * tree.depth + 1 <= tree.nodes) and all(
            tree.nodes < 2 ** (tree.depth + 1)
        )
        for feature, expected in exact(sample_data, task).importances.items():
            assert tree.importance.get(feature, 0) == pytest.approx(expected, abs=0.15)


def test_classification_metrics_match_reference(spark, as_if_large):
    rng = np.random.default_rng(1)
    scores = rng.random(500).round(2)
    labels = (rng.random(500) < scores**2) * 1.0
    scored = from_rows(
        spark, zip(labels, scores, (scores > 0.5) * 1.0), PREDICTIONS_SCHEMA
    )
    metrics = classification_metrics(scored).first()
    assert metrics.auc == pytest.approx(exact_models.auc(labels, scores))
    metric_names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    evaluators = [
        MulticlassClassificationEvaluator(metricName=name) for name in metric_names
    ]
    expected = [
        evaluator.evaluate(scored.drop("probability")) for evaluator in evaluators
    ]
    assert list(metrics[-4:]) == pytest.approx(expected)


def test_undefined_metrics_are_null(spark):
    single_class = from_rows(
        spark, [(0.0, 0.2, 0.0), (0.0, 0.7, 1.0)], PREDICTIONS_SCHEMA
    )
    expected = [(2, 0, 0, 1, 1, 0, None, 0.5, 1, 0.5, 2 / 3)]
    assert_same_rows(classification_metrics(single_class), expected)
    assert rows(classification_metrics(single_class.limit(0))) == [
        (0,) * 6 + (None,) * 5
    ]
    assert_same_rows(regression_metrics(single_class), [(2, math.sqrt(0.5), 0.5, None)])
    assert rows(regression_metrics(single_class.limit(0))) == [(0, None, None, None)]


def test_model_comparisons_cover_all_held_out_rows(spark, sample_data):
    churn = exact(sample_data, CHURN)
    houses = exact(sample_data, HOUSES)
    classifier_metrics = modelling.churn_classifier_metrics(spark, sample_data)
    logistic, tree = collect_records(classifier_metrics.orderBy("model"))
    assert logistic["test_rows"] == tree["test_rows"] == churn.test.sum()
    assert (
        logistic["churners"]
        == tree["tp"] + tree["fn"]
        == churn.labels[churn.test].sum()
    )
    expected = exact_models.auc(churn.labels[churn.test], churn.margins[churn.test])
    assert logistic["auc"] == pytest.approx(expected, abs=0.001)
    linear, _ = collect_records(
        modelling.house_regressor_metrics(spark, sample_data).orderBy("model")
    )
    expected = exact_models.r_squared(
        houses.labels[houses.test], houses.margins[houses.test]
    )
    assert linear["r2"] == pytest.approx(expected, abs=0.001)


@pytest.mark.parametrize("training_ids", [[], [-4], [1, 2]])
def test_features_with_no_training_variance_standardize_to_zero(
    spark, folder, training_ids
):
    customers = [(row_id, 30, 1_000, 1, 1, 1, 1, 0) for row_id in training_ids]
    folder.add("churn_customers", [*customers, (-3, 99, 9, 9, 9, 0, 0, 1)])
    standardized = rows(modelling.churn_features_standardized(spark, folder.path))
    split_by_id = {row[0]: row[1] for row in standardized}
    assert split_by_id == {**dict.fromkeys(training_ids, "train"), -3: "test"}
    assert {row[3:] for row in standardized} == {(0.0,) * 6}


@pytest.mark.parametrize(
    "recipe", [CHURN_LOGISTIC, CHURN_TREE], ids=lambda recipe: recipe.name
)
@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(
    spark, folder, recipe, label
):
    folder.add(
        "churn_customers", [(n, 20 + n, 1_000, 1, 1, 1, 1, label) for n in range(10)]
    )
    customers = read_table(spark, folder.path, CHURN.table)
    scored = recipe.fit(CHURN.examples(customers)).score(customers)
    assert set(rows(scored.select("probability", "prediction"))) == {(label, label)}


def test_models_without_training_rows_predict_null(spark, folder, output):
    folder.add("churn_customers", [(1, 30, 1_000, 1, 1, 1, 1, None)])
    folder.add("house_listings", [(9, 50, 2, 1, 1990, 0, 1.0, 50_000)])
    scores = rows(modelling.model_training_run(spark, folder.path, output))
    assert [score for _, _, score in scores] == [None] * 12
    assert rows(spark.read.parquet(f"{output}/reports/new_customer_scores")) == [
        (1, None, None)
    ]


def test_tuning_falls_back_to_first_params_with_too_few_rows(spark, folder):
    folder.add(
        "churn_customers", [(n, 30, 1_000, 1, 1, 1, 1, n % 2) for n in (1, 2, 7, 8)]
    )
    first, *others = sorted(rows(modelling.churn_tree_tuning(spark, folder.path)))
    assert first == (3, 1, None, True, 0.5)
    assert [row[2:] for row in others] == [(None, False, None)] * 8


def test_logistic_grid_scores_match_numpy_cross_validation(spark, tiny_data):
    data = exact(tiny_data, CHURN)
    ids = from_rows(spark, [(int(n),) for n in data.ids], "id bigint")
    folds = np.array(
        [fold for _, fold in sorted(rows(ids.select("id", assign_fold(ids.id, 3))))]
    )

    def compute_fold_auc(fold, alpha, l1_ratio):
        train_mask = ~data.test & (folds != fold)
        val_mask = ~data.test & (folds == fold)
        features = exact_models.standardize(data.features, train_mask)
        weights, _ = exact_models.elastic_net(
            features[train_mask],
            data.labels[train_mask],
            True,
            alpha * l1_ratio,
            alpha * (1 - l1_ratio),
        )
        return exact_models.auc(data.labels[val_mask], features[val_mask] @ weights)

    for *params, mean_auc, _, _ in rows(
        modelling.churn_logistic_tuning(spark, tiny_data)
    ):
        assert mean_auc == pytest.approx(
            np.mean([compute_fold_auc(n, *params) for n in range(3)]), abs=2e-3
        )


def test_grouped_roc_auc_matches_spark_evaluator(spark, as_if_large):
    rng = np.random.default_rng(4)
    probabilities = rng.random(300)
    labels = (rng.random(300) < probabilities).astype(float)
    groups = {
        "distinct": (labels, probabilities),
        "tied": (labels, probabilities.round(1)),
        "constant": (labels, np.full(300, 0.3)),
        "no_positives": (np.zeros(300), probabilities),
        "no_negatives": (np.ones(300), probabilities),
    }
    records = [
        (name, *pair) for name, columns in groups.items() for pair in zip(*columns)
    ]
    scored = from_rows(spark, records, "name string, label double, probability double")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    expected = [
        (x, evaluator.evaluate(scored.filter(F.col("name") == x))) for x in groups
    ]
    assert_same_rows(roc_areas(scored, ["name"]), expected)


def test_grid_search_computes_auc_once_and_matches_cross_validator(spark, monkeypatch):
    features = {name: F.hash("id", F.lit(name)) % 50 for name in CHURN.features}
    churn = (F.col("eta") + F.hash("id") % 60 > 0).cast("long")
    customers = spark.range(900).withColumns(features).withColumn("churn", churn)
    search = replace(tuning.TREE_SEARCH, grid={"maxDepth": (2, 4)})
    roc_areas_spy = Mock(wraps=roc_areas)
    monkeypatch.setattr(tuning, "roc_areas", roc_areas_spy)
    tree = CHURN_TREE.estimator()
    validator = CrossValidator(
        estimator=tree,
        estimatorParamMaps=[{tree.maxDepth: depth} for (depth,) in search.settings()],
        evaluator=BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        ),
        foldCol="fold",
    )
    with prepared(
        CHURN, CHURN.examples(customers.withColumnRenamed("id", CHURN.key))
    ) as training:
        scores = search.run_on(training).scores
        cv_df = CHURN_TREE.rows_of(training).withColumn(
            "fold", assign_fold(F.col(CHURN.key), 3)
        )
        assert list(scores.values()) == pytest.approx(
            validator.fit(cv_df).avgMetrics, abs=1e-12
        )
    roc_areas_spy.assert_called_once()


def test_best_model_across_grids_is_saved_and_scores_all_customers(
    spark, folder, output
):
    # Only mid-range ages churn, which a tree can learn but a logistic regression cannot.
    labelled = [
        (n, 20 + n % 29, 1_000, 1, 1, 1, 1, int(8 <= n % 29 < 20)) for n in range(600)
    ]
    unlabelled = [
        (700, 30, 1_000, 1, 1, 1, 1, None),
        (701, None, 1_000, 1, 1, 1, 1, None),
    ]
    folder.add("churn_customers", labelled + unlabelled)
    scores = sorted(rows(modelling.churn_best_model_scores(spark, folder.path, output)))
    assert {row[1:4] for row in scores} == {("churn_tree", None, None)}
    assert [row[6:] for row in (scores[0], *scores[-2:])] == [
        (0, 0),
        (1, 1),
        (None, None),
    ]
    assert_same_rows(
        modelling.churn_best_model_scores(spark, folder.path, output, use_saved=True),
        scores,
    )


def test_tree_is_independent_of_shuffle_partitions_and_file_layout(spark):
    features = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(99_999))
        for name in CHURN.features
    }
    customers = spark.range(90_000).withColumns(
        {"customer_id": F.col("id"), **features}
    )
    customers = customers.withColumn(
        "churn", (F.col("eta") > F.col("reddito")).cast("long")
    )
    predictions = []
    for num_partitions in (2, 5):
        with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            model = CHURN_TREE.fit(
                CHURN.examples(materialize(customers.repartition(num_partitions)))
            )
        predictions.append(rows(model.score(customers).select("probability")))
    assert predictions[0] == predictions[1]


def compute_reference_metrics(spark, data_dir, output, recipe):
    examples = recipe.task.examples(read_table(spark, data_dir, recipe.task.table))
    scored = (
        recipe.load(output)
        .score(examples.filter("side = 'test'"))
        .toArrow()
        .to_pandas()
    )
    label = scored.label.to_numpy()
    prediction = scored.prediction.to_numpy()
    if not recipe.task.is_classification:
        errors = prediction - label
        r2 = exact_models.r_squared(label, prediction)
        return {
            "rmse": np.sqrt(np.mean(errors**2)),
            "mae": np.abs(errors).mean(),
            "r2": r2,
        }
    masks = [(label == value, prediction == value) for value in (0, 1)]
    f1 = sum(
        true.mean() * 2 * (true & pred).sum() / (true.sum() + pred.sum())
        for true, pred in masks
    )
    auc = exact_models.auc(label, scored.probability.to_numpy())
    return {"auc": auc, "accuracy": np.mean(label == prediction), "f1": f1}


def test_training_run_saves_models_and_reports(spark, tiny_data, output):
    assert_same_rows(
        modelling.model_training_run(spark, tiny_data, output),
        [
            (recipe.name, *metric)
            for recipe in (CHURN_LOGISTIC, CHURN_TREE, HOUSE_LINEAR, HOUSE_TREE)
            for metric in compute_reference_metrics(
                spark, tiny_data, output, recipe
            ).items()
        ],
    )
    assert len(list(Path(output, "models").iterdir())) == 6

    def read_report(name):
        return spark.read.parquet(f"{output}/reports/{name}")

    customers = read_table(spark, tiny_data, CHURN.table)
    assert (
        sum(read_report("data_sizes").filter("dataset = 'churn'").first()[1:])
        == customers.count()
    )
    for name in ("churn_tree_tuning", "churn_logistic_tuning"):
        grid = sorted(rows(read_report(name)))
        best = max(grid, key=lambda row: row[2])
        assert len(grid) == 9
        assert [row for row in grid if row[3] or row[4] is not None] == [best]
        assert best[2] > 0.6 and best[4] > 0.6
    assert grid[-1][:3] == (0.5, 1.0, 0.5)

    saved_scores = read_report("new_customer_scores")
    assert saved_scores.count() == customers.filter(F.isnull("churn")).count()
    expected = saved_scores.dropna().first()
    customer_df = customers.filter(F.col("customer_id") == expected.customer_id).drop(
        "churn"
    )
    assert (
        CHURN_LOGISTIC.load(output).score(customer_df).first().probability
        == expected.probability
    )


def test_new_listings_with_missing_or_non_finite_features_get_null_price(spark, folder):
    labelled = [(n, 50 + n, 2, 1, 1990, 0, 1.0, 1_000 * (50 + n)) for n in range(30)]
    distances = {100: 1.0, 101: math.nan, 102: None, 103: math.inf}
    unlabelled = [(n, 200, 2, 1, 1990, 0, km, None) for n, km in distances.items()]
    folder.add("house_listings", labelled + unlabelled)
    listings = modelling.house_price_new_listings(spark, folder.path)
    (_, linear_price, tree_price), *others = sorted(rows(listings))
    assert linear_price == pytest.approx(200_000, rel=0.001)
    assert tree_price == 76_000
    assert others == [(101, None, None), (102, None, None), (103, None, None)]


def test_saved_model_scores_unlabelled_batch(spark, tiny_data, folder, output):
    scores = modelling.churn_score_new_customers(spark, tiny_data, output)
    unlabelled = read_table(spark, tiny_data, CHURN.table).filter(F.isnull("churn"))
    folder.add(CHURN.table, unlabelled.toArrow())
    rescored = modelling.churn_score_new_customers(
        spark, folder.path, output, use_saved=True
    )
    assert_same_rows(rescored, scores)


def test_split_matches_train_ratio_and_depends_only_on_id_and_seed(
    spark, sample_data, tiny_data
):
    def get_train_flags(data_dir, **options):
        assignments = rows(modelling.train_test_split(spark, data_dir, **options))
        return {
            (dataset, row_id): split == "train"
            for dataset, row_id, split in assignments
        }

    large = get_train_flags(sample_data)
    small = get_train_flags(tiny_data)
    for dataset in ("churn", "houses"):
        train_flags = [
            is_train for (name, _), is_train in sorted(large.items()) if name == dataset
        ]
        for subset in (train_flags, train_flags[: len(train_flags) // 2]):
            assert abs(np.mean(subset) - 0.7) <= 2 / math.sqrt(len(subset))
    common_keys = large.keys() & small.keys()
    assert common_keys and all(large[key] == small[key] for key in common_keys)
    assert get_train_flags(tiny_data, seed=43) != small


def test_saved_category_index_encodes_new_data(spark, folder, output):
    departments = ["b", "b", "a", "", None]
    employees = [
        (n, None, None, None, name, None) for n, name in enumerate(departments)
    ]
    folder.add("employees", employees)
    encoded = modelling.department_encoding(spark, folder.path, output)
    assert [row[2:] for row in sorted(rows(encoded))] == [
        (0, 4),
        (0, 4),
        (2, 4),
        (1, 4),
        (3, 4),
    ]
    category_index = spark.read.parquet(f"{output}/models/department_numbering")
    new_employees = from_rows(spark, [("a",), ("unseen",)], "dipartimento string")
    vectors = sorted(
        encoding.encode(new_employees, category_index, "dipartimento").collect()
    )
    assert [row.one_hot for row in vectors] == [
        SparseVector(4, {2: 1}),
        SparseVector(4, {3: 1}),
    ]
