"""Hyperparameters, training, persistence, inspection and scoring for the four models."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.learning.split import SEED, get_training_rows
from civitally.learning.tasks import CHURN, HOUSES, Task
from civitally.operators.sizing import repartition_deterministically
from civitally.session import cached
from civitally.sources import filesystem

log = logging.getLogger(__name__)

COEFFICIENT_SCHEMA = "model string, term string, coefficient double"
IMPORTANCE_SCHEMA = (
    "model string, feature string, importance double, depth int, nodes int"
)

# Max iterations, regularisation strength and L1 ratio; max depth and bins per feature.
_ELASTIC_NET_PARAMS = {"maxIter": 100, "regParam": 0.1, "elasticNetParam": 0.8}
_TREE_PARAMS = {"maxDepth": 5, "maxBins": 32, "seed": SEED}

_CLASSIFIER_OUTPUTS = {"probability": "double", "prediction": "int"}
_REGRESSOR_OUTPUTS = {"prediction": "double"}
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Model:
    """A fitted model bundled with its feature scaling, so that scoring never refits.

    A model trained on an empty dataset has no pipeline stages and predicts null.
    """

    name: str
    task: Task
    pipeline: PipelineModel

    @classmethod
    def load(cls, folder: str, name: str, task: Task) -> "Model":
        """Load the named model from ``folder``."""
        return cls(name, task, PipelineModel.load(model_path(folder, name)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for a classifier, the ``probability`` of class 1.

        ``df`` may be streaming and needs no label. Both outputs are null if a feature is missing.
        """
        outputs = (
            _CLASSIFIER_OUTPUTS if self.task.is_classification else _REGRESSOR_OUTPUTS
        )
        if not self.pipeline.stages:
            return df.withColumns(
                {name: F.lit(None).cast(outputs[name]) for name in outputs}
            )

        inputs, is_valid = F.col("given"), F.col("usable")
        flagged = df.select(
            F.struct("*").alias("given"), self.task.has_features().alias("usable")
        )
        filled = {
            name: F.when(is_valid, inputs[name]).otherwise(0)
            for name in self.task.features
        }
        scored = self.pipeline.transform(flagged.withColumns(filled))
        if self.task.is_classification:
            scored = scored.withColumn(
                "probability", vector_to_array(F.col("probability"))[1]
            )
        output_cols = [
            F.when(is_valid, F.col(name).cast(outputs[name])).alias(name)
            for name in outputs
        ]
        return scored.select("given.*", *output_cols)

    def save(self, folder: str) -> None:
        """Save the model under its name, overwriting any existing version."""
        self.pipeline.write().overwrite().save(model_path(folder, self.name))

    def coefficients(self) -> list[tuple]:
        """Return ``COEFFICIENT_SCHEMA`` rows for a linear model, on the standardised features."""
        terms = [*self.task.features, "intercept"]
        if not self.pipeline.stages:
            return [(self.name, term, None) for term in terms]
        linear_model = self.pipeline.stages[-1]
        values = [*linear_model.coefficients, linear_model.intercept]
        return [(self.name, term, float(value)) for term, value in zip(terms, values)]

    def importances(self) -> list[tuple]:
        """Return ``IMPORTANCE_SCHEMA`` rows for a tree's features with non-zero importance."""
        if not self.pipeline.stages:
            return []
        tree = self.pipeline.stages[-1]
        return [
            (self.name, feature, float(importance), tree.depth, tree.numNodes)
            for feature, importance in zip(
                self.task.features, tree.featureImportances.toArray()
            )
            if importance > 0
        ]


@dataclass(frozen=True)
class TrainingSet:
    """A task's fitted ``scaling`` pipeline and scaled training ``rows``, reusable across models."""

    scaling: PipelineModel
    rows: DataFrame
    size: int


@contextmanager
def prepared(task: Task, examples: DataFrame) -> Iterator[TrainingSet]:
    """Yield a ``TrainingSet``, caching the training split of ``examples`` within the context."""
    row_count = get_training_rows(examples).count()
    with cached(
        repartition_deterministically(
            get_training_rows(examples), [task.key], row_count
        )
    ) as df:
        scaling = task.fit_scaling(df)
        yield TrainingSet(scaling, scaling.transform(df), row_count)


@dataclass(frozen=True)
class ModelSpec:
    """The task, algorithm and hyperparameters used to train a model."""

    name: str
    task: Task
    algorithm: type[Estimator]
    settings: dict

    def estimator(self) -> Estimator:
        """Create an estimator with this spec's hyperparameters."""
        return self.algorithm(**self.settings)

    def rows_of(self, training: TrainingSet) -> DataFrame:
        """Return the training rows, adding label metadata if the algorithm requires it."""
        # A decision tree needs label metadata to retain both classes. Logistic regression always
        # retains both, and with the metadata it would treat all-0 labels as all-1.
        needs_metadata = self.algorithm is DecisionTreeClassifier
        return (
            training.rows.withMetadata("label", _BINARY_LABEL_METADATA)
            if needs_metadata
            else training.rows
        )

    def fit(self, examples: DataFrame) -> Model:
        """Fit the scaling pipeline and the model on the training split."""
        with prepared(self.task, examples) as training:
            return self.fit_on(training)

    def fit_on(self, training: TrainingSet) -> Model:
        """Fit the model on a training set produced by ``prepared``."""
        if not training.size:
            log.warning("%s has no training rows and will predict null", self.name)
            return Model(self.name, self.task, PipelineModel([]))
        fitted = self.estimator().fit(self.rows_of(training))
        return Model(
            self.name, self.task, PipelineModel([*training.scaling.stages, fitted])
        )

    def is_saved(self, spark: SparkSession, folder: str) -> bool:
        """Return whether a model with this name exists in ``folder``."""
        return filesystem.exists(spark, model_path(folder, self.name))

    def load(self, folder: str) -> Model:
        """Load the saved model from ``folder``."""
        return Model.load(folder, self.name, self.task)


def model_path(folder: str, name: str) -> str:
    """Return the path of a saved model within an output folder."""
    return f"{folder}/models/{name}"


CHURN_LOGISTIC = ModelSpec(
    "churn_logistic", CHURN, LogisticRegression, _ELASTIC_NET_PARAMS
)
CHURN_TREE = ModelSpec("churn_tree", CHURN, DecisionTreeClassifier, _TREE_PARAMS)
HOUSE_LINEAR = ModelSpec("house_linear", HOUSES, LinearRegression, _ELASTIC_NET_PARAMS)
HOUSE_TREE = ModelSpec("house_tree", HOUSES, DecisionTreeRegressor, _TREE_PARAMS)
