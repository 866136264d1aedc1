"""Choosing a classifier's settings by cross-validation over a grid."""

from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.learning.metrics import classification_metrics, roc_areas
from civitally.learning.models import (
    CHURN_LOGISTIC,
    CHURN_TREE,
    Model,
    ModelSpec,
    TrainingSet,
    prepared,
)
from civitally.learning.split import assign_fold, get_holdout_rows
from civitally.operators.rows import union_all
from civitally.session import cached, map_concurrently
from civitally.sources.scratch import scratch_scope
from civitally.sources.tables import from_rows

FOLDS = 3
# An iteration of the logistic regression over fewer rows than this is not worth a task.
_LINEAR_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TuningResult:
    """A search's ``best`` setting, that setting refitted, and each setting's mean area under the
    ROC curve. There are no ``scores`` if a fold has no rows.
    """

    search: "Search"
    best: tuple
    model: Model
    scores: dict[tuple, float]

    def report(self, examples: DataFrame) -> DataFrame:
        """A row per setting. Held-out rows only give the winner's ``test_auc``."""
        test_auc = classification_metrics(
            self.model.score(get_holdout_rows(examples))
        ).first()["auc"]
        rows = [
            (*values, self.scores.get(values), is_best, test_auc if is_best else None)
            for values in self.search.settings()
            for is_best in [values == self.best]
        ]
        schema = (
            f"{self.search.columns}, mean_auc double, is_best boolean, test_auc double"
        )
        return from_rows(examples.sparkSession, rows, schema)


@dataclass(frozen=True)
class Search:
    """A grid of values per estimator parameter, and the report columns for those parameters."""

    recipe: ModelSpec
    grid: dict[str, tuple]
    columns: str

    def settings(self) -> list[tuple]:
        """Every combination of the grid's values."""
        return list(product(*self.grid.values()))

    def run(self, examples: DataFrame) -> tuple[Model, DataFrame]:
        """The best setting refitted on all training rows, and the report."""
        with prepared(self.recipe.task, examples) as training:
            outcome = self.run_on(training)
        return outcome.model, outcome.report(examples)

    def run_on(self, training: TrainingSet) -> TuningResult:
        """Search on rows that are ``prepared`` already. On equal scores the first setting wins."""
        # One scaling serves all folds without a leak: trees are indifferent to scale, and the
        # logistic regression standardises again by the rows it is given.
        fold = assign_fold(F.col(self.recipe.task.key), FOLDS).alias("fold")
        rows = self.recipe.rows_of(training).select("features", "label", fold)
        has_all_folds = rows.select("fold").distinct().count() == FOLDS
        scores = self._mean_areas(rows, training.size) if has_all_folds else {}
        best = max(self.settings(), key=lambda values: scores.get(values, 0))
        model = replace(
            self._recipe_for(best).fit_on(training), name=f"{self.recipe.name}_tuned"
        )
        return TuningResult(self, best, model, scores)

    def _recipe_for(self, values: tuple) -> ModelSpec:
        return replace(
            self.recipe, settings=self.recipe.settings | dict(zip(self.grid, values))
        )

    def _mean_areas(self, rows: DataFrame, size: int) -> dict[tuple, float]:
        """Each setting's mean over the folds. One aggregation ranks the scores of all models."""
        scored = union_all(self._scored_fold(rows, size, fold) for fold in range(FOLDS))
        with scratch_scope(rows.sparkSession):
            areas = roc_areas(scored, ["setting", "fold"]).collect()
        return {
            values: fmean(area.auc for area in areas if area.setting == place)
            for place, values in enumerate(self.settings())
        }

    def _scored_fold(self, rows: DataFrame, size: int, fold: int) -> DataFrame:
        """A fold's rows with their ``probability`` by each ``setting``, fitted on the others."""
        with cached(rows.filter(F.col("fold") != fold)) as others:
            # A tree depends on the layout of its rows; the logistic regression does not.
            if self.recipe.algorithm is LogisticRegression:
                others = others.coalesce(size // _LINEAR_ROWS_PER_TASK + 1)
            estimators = [
                self._recipe_for(values).estimator() for values in self.settings()
            ]
            models = map_concurrently(
                rows.sparkSession, lambda each: each.fit(others), estimators
            )
        scored = rows.filter(F.col("fold") == fold)
        names = [f"probability_{place}" for place in range(len(models))]
        for name, model in zip(names, models):
            model.setRawPredictionCol("").setPredictionCol("").setProbabilityCol(name)
            scored = model.transform(scored)
        shares = F.array(*[vector_to_array(F.col(name))[1] for name in names])
        return scored.select(
            "fold", "label", F.posexplode(shares).alias("setting", "probability")
        )


LOGISTIC_SEARCH = Search(
    CHURN_LOGISTIC,
    grid={"regParam": (0.01, 0.1, 0.5), "elasticNetParam": (0.0, 0.5, 1.0)},
    columns="reg_param double, elastic_net double",
)
TREE_SEARCH = Search(
    CHURN_TREE,
    grid={"maxDepth": (3, 5, 7), "minInstancesPerNode": (1, 2, 5)},
    columns="max_depth int, min_leaf_rows int",
)
CHURN_SEARCHES = (LOGISTIC_SEARCH, TREE_SEARCH)
