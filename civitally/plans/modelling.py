"""Preprocessing, training, tuning, evaluation and scoring jobs for churn and house price models.

Fitted models are saved under ``<output_dir>/models``, each with its feature scaler.
"""

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.learning import encoding, split
from civitally.learning.metrics import classification_metrics, regression_metrics
from civitally.learning.models import (
    CHURN_LOGISTIC,
    CHURN_TREE,
    COEFFICIENT_SCHEMA,
    HOUSE_LINEAR,
    HOUSE_TREE,
    IMPORTANCE_SCHEMA,
    Model,
    ModelSpec,
    TrainingSet,
    model_path,
    prepared,
)
from civitally.learning.tasks import CHURN, HOUSES, TASKS, Task
from civitally.learning.tuning import (
    CHURN_SEARCHES,
    LOGISTIC_SEARCH,
    TREE_SEARCH,
    TuningResult,
    Search,
)
from civitally.operators.rows import union_all
from civitally.operators.sizing import spread
from civitally.session import map_concurrently, run_concurrently
from civitally.sources.exports import export_parquet
from civitally.sources.scratch import resolve_output_folder
from civitally.sources.tables import from_rows, read_table

log = logging.getLogger(__name__)

_BEST_CHURN_MODEL = "churn_best"


def model_training_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, tune, save and compare all models, score new customers and export the reports."""
    folder = resolve_output_folder(spark, output_dir)

    def export_report(name: str, df: DataFrame) -> DataFrame:
        return export_parquet(df, f"{folder}/reports/{name}")

    def compute_metrics(model: Model) -> DataFrame:
        metric_cols = (
            ["auc", "accuracy", "f1"]
            if model.task.is_classification
            else ["rmse", "mae", "r2"]
        )
        return _evaluate(spark, data_dir, model).unpivot(
            "model", metric_cols, "metric", "score"
        )

    recipes = [CHURN_LOGISTIC, HOUSE_LINEAR, CHURN_TREE, HOUSE_TREE]
    models, tuning_results = _train(
        spark, data_dir, recipes, CHURN_SEARCHES, save_in=folder
    )
    customers_df = _load_examples(spark, data_dir, CHURN)
    report_builders = {
        "comparison": lambda: union_all(
            map_concurrently(spark, compute_metrics, models)
        ),
        "data_sizes": lambda: union_all(
            _count_split_sizes(spark, data_dir, task) for task in TASKS
        ),
        "coefficients": partial(_extract_coefficients, spark, models[:2]),
        "feature_importances": partial(_extract_feature_importances, spark, models[2:]),
        "new_customer_scores": partial(_score_new_customers, spark, data_dir, folder),
        **{
            f"{x.search.recipe.name}_tuning": partial(x.report, customers_df)
            for x in tuning_results
        },
    }
    return map_concurrently(
        spark,
        lambda name: export_report(name, report_builders[name]()),
        report_builders,
    )[0]


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = split.TRAIN_FRACTION,
    seed: int = split.SEED,
) -> DataFrame:
    """Split both datasets' labelled rows deterministically by seeded hash and log the sizes."""
    splits_df = union_all(
        read_table(spark, data_dir, task.table)
        .filter(F.isnotnull(task.target))
        .select(
            F.lit(task.name).alias("dataset"),
            F.col(task.key).alias("row_id"),
            split.split_by_hash(task.name, F.col(task.key), train_share, seed),
        )
        for task in TASKS
    )
    for count_row in sorted(splits_df.groupBy("dataset", "side").count().collect()):
        log.info("Dataset %s, %s side: %d rows", *count_row)
    return splits_df


def churn_features_standardized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare standardised features and a numeric label for churn classification."""
    return _standardize(
        spark, data_dir, resolve_output_folder(spark, output_dir), CHURN
    )


def house_features_standardized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare standardised house features for regression, with the price as the label."""
    return _standardize(
        spark, data_dir, resolve_output_folder(spark, output_dir), HOUSES
    )


def department_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each employee's department and save the vectors and the index mapping."""
    folder = resolve_output_folder(spark, output_dir)
    employees_df = read_table(spark, data_dir, "employees").select(
        "employee_id", "dipartimento"
    )
    mapping_df = encoding.fit_category_encoding(employees_df, "dipartimento")
    mapping_df = export_parquet(mapping_df, model_path(folder, "department_numbering"))
    encoded_df = encoding.encode(employees_df, mapping_df, "dipartimento")
    return export_parquet(encoded_df, f"{folder}/encoded_departments").drop("one_hot")


def churn_logistic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an elastic-net logistic regression for churn and score the holdout set."""
    scored_df = _train_and_score(spark, data_dir, output_dir, CHURN_LOGISTIC)
    return split.get_holdout_rows(scored_df).drop("side")


def churn_tree_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a decision tree for churn and score all complete customer records."""
    return _train_and_score(spark, data_dir, output_dir, CHURN_TREE)


def house_linear_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an elastic-net linear regression for house prices and score the holdout set."""
    scored_df = _train_and_score(spark, data_dir, output_dir, HOUSE_LINEAR)
    return split.get_holdout_rows(scored_df).drop("side")


def house_tree_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a regression tree for house prices and score all complete house records."""
    return _train_and_score(spark, data_dir, output_dir, HOUSE_TREE)


def linear_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic and linear models' intercepts and coefficients by feature name."""
    return _extract_coefficients(
        spark, _fit(spark, data_dir, [CHURN_LOGISTIC, HOUSE_LINEAR])
    )


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature importances of both decision trees."""
    return _extract_feature_importances(
        spark, _fit(spark, data_dir, [CHURN_TREE, HOUSE_TREE])
    )


def churn_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both churn classifiers on the holdout set."""
    metrics_df = _fit_and_evaluate(spark, data_dir, [CHURN_LOGISTIC, CHURN_TREE])
    return metrics_df.withColumnRenamed("positives", "churners")


def house_regressor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both house price regressors on the holdout set."""
    return _fit_and_evaluate(spark, data_dir, [HOUSE_LINEAR, HOUSE_TREE])


def churn_logistic_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the logistic regression's regularisation by cross-validation and save the best model."""
    return _tune(
        spark, data_dir, resolve_output_folder(spark, output_dir), LOGISTIC_SEARCH
    )


def churn_tree_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the churn tree's depth and leaf size by cross-validation and save the best model."""
    return _tune(spark, data_dir, resolve_output_folder(spark, output_dir), TREE_SEARCH)


def churn_score_new_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved: bool = False,
) -> DataFrame:
    """Score unlabelled customers with the saved logistic model.

    If ``use_saved`` is set, reuse the model in ``output_dir``; otherwise train and save it first.
    """
    folder = resolve_output_folder(spark, output_dir)
    if not use_saved:
        _fit(spark, data_dir, [CHURN_LOGISTIC], save_in=folder)
    return _score_new_customers(spark, data_dir, folder)


def churn_best_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved: bool = False,
) -> DataFrame:
    """Score every customer with the best model across both grid searches, saved as ``churn_best``.

    If ``use_saved`` is set, reuse the best model in ``output_dir``; otherwise run the searches
    first. Ties are broken in favour of the logistic regression.
    """
    folder = resolve_output_folder(spark, output_dir)
    params_path = model_path(folder, f"{_BEST_CHURN_MODEL}_settings")
    if not use_saved:
        _, tuning_results = _train(spark, data_dir, [], CHURN_SEARCHES)
        best_result = max(
            tuning_results, key=lambda result: result.scores.get(result.best, 0)
        )
        replace(best_result.model, name=_BEST_CHURN_MODEL).save(folder)
        param_values = [
            value if x is best_result else None
            for x in tuning_results
            for value in x.best
        ]
        schema = ", ".join(
            ["model string", *(search.columns for search in CHURN_SEARCHES)]
        )
        export_parquet(
            from_rows(spark, [(best_result.search.recipe.name, *param_values)], schema),
            params_path,
        )
    params_df = spark.read.parquet(params_path)
    param_cols = [
        F.lit(value).cast(field.dataType).alias(field.name)
        for field, value in zip(params_df.schema, params_df.first())
    ]
    customers_df = read_table(spark, data_dir, CHURN.table).drop(CHURN.target)
    scored_df = Model.load(folder, _BEST_CHURN_MODEL, CHURN).score(customers_df)
    return scored_df.select(CHURN.key, *param_cols, "probability", "prediction")


def house_price_new_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved: bool = False,
) -> DataFrame:
    """Predict prices for unlabelled houses with both saved models.

    If ``use_saved`` is set, reuse the models in ``output_dir``; otherwise train and save them first.
    """
    folder = resolve_output_folder(spark, output_dir)
    recipes = {"linear_price": HOUSE_LINEAR, "tree_price": HOUSE_TREE}
    if not use_saved:
        _fit(spark, data_dir, list(recipes.values()), save_in=folder)
    models = map_concurrently(
        spark, lambda recipe: recipe.load(folder), recipes.values()
    )
    houses_df = _load_unlabelled(spark, data_dir, HOUSES)
    for column, model in zip(recipes, models):
        houses_df = model.score(houses_df).withColumnRenamed("prediction", column)
    return houses_df.select(HOUSES.key, *recipes)


def _load_examples(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    return task.examples(read_table(spark, data_dir, task.table))


def _load_unlabelled(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    return (
        read_table(spark, data_dir, task.table)
        .filter(F.isnull(task.target))
        .drop(task.target)
    )


def _count_split_sizes(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    split_col = F.when(task.is_complete(), split.split_by_last_digit(F.col(task.key)))
    return read_table(spark, data_dir, task.table).agg(
        F.lit(task.name).alias("dataset"),
        F.count_if(split_col.isNull()).alias("incomplete_rows"),
        F.count_if(split_col == split.TRAIN).alias("train_rows"),
        F.count_if(split_col == split.TEST).alias("test_rows"),
    )


def _standardize(
    spark: SparkSession, data_dir: str, folder: str, task: Task
) -> DataFrame:
    examples_df = _load_examples(spark, data_dir, task)
    scaler = task.fit_scaling(split.get_training_rows(examples_df))
    scaler.write().overwrite().save(model_path(folder, f"{task.name}_scaling"))
    scaled_df = scaler.transform(spread(examples_df, task.key))
    vectors_df = scaled_df.select(task.key, "side", "label", "features")
    feature_array = vector_to_array(F.col("features"))
    return (
        export_parquet(vectors_df, f"{folder}/{task.name}_features")
        .withColumns(
            {name: feature_array[index] for index, name in enumerate(task.features)}
        )
        .drop("features")
    )


def _train(
    spark: SparkSession,
    data_dir: str,
    recipes: Sequence[ModelSpec],
    searches: Sequence[Search] = (),
    save_in: str | None = None,
) -> tuple[list[Model], list[TuningResult]]:
    """Fit models and run grid searches concurrently, sharing one training set per task."""
    with ExitStack() as cache_stack:

        def prepare_training_set(task: Task) -> TrainingSet:
            return cache_stack.enter_context(
                prepared(task, _load_examples(spark, data_dir, task))
            )

        tasks = list(
            {recipe.task for recipe in [*recipes, *(x.recipe for x in searches)]}
        )
        training_sets = dict(
            zip(tasks, map_concurrently(spark, prepare_training_set, tasks))
        )
        results = run_concurrently(
            spark,
            *(partial(recipe.fit_on, training_sets[recipe.task]) for recipe in recipes),
            *(
                partial(search.run_on, training_sets[search.recipe.task])
                for search in searches
            ),
        )
    models = results[: len(recipes)]
    tuning_results = results[len(recipes) :]
    if save_in:
        tuned_models = [result.model for result in tuning_results]
        map_concurrently(
            spark, lambda model: model.save(save_in), models + tuned_models
        )
    return models, tuning_results


def _fit(
    spark: SparkSession,
    data_dir: str,
    recipes: Sequence[ModelSpec],
    save_in: str | None = None,
) -> list[Model]:
    return _train(spark, data_dir, recipes, save_in=save_in)[0]


def _train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None, recipe: ModelSpec
) -> DataFrame:
    (model,) = _fit(
        spark, data_dir, [recipe], save_in=resolve_output_folder(spark, output_dir)
    )
    examples_df = spread(_load_examples(spark, data_dir, recipe.task), recipe.task.key)
    scored_df = model.score(examples_df).drop(*recipe.task.features)
    return scored_df.withColumn(
        "label", F.col("label").cast(scored_df.schema["prediction"].dataType)
    )


def _evaluate(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    holdout_df = split.get_holdout_rows(_load_examples(spark, data_dir, model.task))
    scored_df = model.score(spread(holdout_df, model.task.key))
    metrics_fn = (
        classification_metrics if model.task.is_classification else regression_metrics
    )
    return metrics_fn(scored_df).select(F.lit(model.name).alias("model"), "*")


def _fit_and_evaluate(
    spark: SparkSession, data_dir: str, recipes: Sequence[ModelSpec]
) -> DataFrame:
    models = _fit(spark, data_dir, recipes)
    return union_all(
        map_concurrently(spark, lambda model: _evaluate(spark, data_dir, model), models)
    )


def _extract_coefficients(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    rows = [row for model in models for row in model.coefficients()]
    return from_rows(spark, rows, COEFFICIENT_SCHEMA)


def _extract_feature_importances(
    spark: SparkSession, models: Sequence[Model]
) -> DataFrame:
    rows = [row for model in models for row in model.importances()]
    return from_rows(spark, rows, IMPORTANCE_SCHEMA)


def _tune(spark: SparkSession, data_dir: str, folder: str, search: Search) -> DataFrame:
    model, report_df = search.run(_load_examples(spark, data_dir, search.recipe.task))
    model.save(folder)
    return report_df


def _score_new_customers(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    scored_df = CHURN_LOGISTIC.load(folder).score(
        _load_unlabelled(spark, data_dir, CHURN)
    )
    return scored_df.drop(*CHURN.features)
