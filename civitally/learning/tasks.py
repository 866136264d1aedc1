"""Prediction task definitions, example preparation and feature standardisation."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions.text import is_finite
from civitally.learning.split import split_by_last_digit
from civitally.operators.rows import all_of


@dataclass(frozen=True)
class Task:
    """A prediction task: its source table and its key, feature and target columns."""

    name: str
    table: str
    key: str
    features: tuple[str, ...]
    target: str
    is_classification: bool

    def has_features(self) -> Column:
        """Return whether every feature of a row is a finite number."""
        return all_of(is_finite(F.col(name).cast("double")) for name in self.features)

    def is_complete(self) -> Column:
        """Return whether a row has finite features and a valid target."""
        target = F.col(self.target)
        return self.has_features() & (
            target.isin(0, 1) if self.is_classification else target.isNotNull()
        )

    def examples(self, df: DataFrame) -> DataFrame:
        """Filter to complete rows and select the key, ``side``, ``label`` and feature columns."""
        return df.filter(self.is_complete()).select(
            self.key,
            split_by_last_digit(F.col(self.key)),
            F.col(self.target).cast("double").alias("label"),
            *self.features,
        )

    def fit_scaling(self, train_df: DataFrame) -> PipelineModel:
        """Fit a pipeline that assembles and standardises the ``features`` vector.

        Zero-variance features are scaled to 0, as are all features if ``train_df`` is empty.
        """
        if train_df.isEmpty():
            zeros = dict.fromkeys(self.features, F.lit(0.0))
            train_df = train_df.sparkSession.range(1).withColumns(zeros)
        stages = [
            VectorAssembler(inputCols=list(self.features), outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        ]
        return Pipeline(stages=stages).fit(train_df)


# Age, yearly income, months as a customer, products held, has a credit card, is active.
CHURN = Task(
    name="churn",
    table="churn_customers",
    key="customer_id",
    features=(
        "eta",
        "reddito",
        "mesi_cliente",
        "num_prodotti",
        "ha_carta_credito",
        "e_attivo",
    ),
    target="churn",
    is_classification=True,
)
# Square metres, rooms, bathrooms, year built, has a garage, distance to the centre.
HOUSES = Task(
    name="houses",
    table="house_listings",
    key="house_id",
    features=(
        "mq",
        "num_stanze",
        "num_bagni",
        "anno_costruzione",
        "ha_garage",
        "distanza_centro_km",
    ),
    target="prezzo",
    is_classification=False,
)
TASKS = (CHURN, HOUSES)
