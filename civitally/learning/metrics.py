"""Model evaluation metrics, computed together as aggregations. Undefined metrics are null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.operators.ordering import with_running_total


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Compute confusion counts, exact AUC, accuracy and class-weighted precision, recall and F1.

    ``scored`` must have ``label``, ``probability`` and ``prediction``. The result is a single row.
    Input is pre-aggregated by probability, so a tree's few distinct values do not cause skew.
    """
    histogram = scored.groupBy("probability", "prediction").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    cumulative = with_running_total(histogram, [], "probability", "negatives")

    def sum_counts(column: str, predicted: int) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("prediction") == predicted, F.col(column))), F.lit(0)
        )

    negatives_below = F.col("running") - F.col("negatives") / 2
    counts = cumulative.agg(
        sum_counts("positives", 1).alias("tp"),
        sum_counts("negatives", 1).alias("fp"),
        sum_counts("negatives", 0).alias("tn"),
        sum_counts("positives", 0).alias("fn"),
        F.sum(F.col("positives") * negatives_below).alias("pairs_in_order"),
    )
    tp, fp, tn, fn = (F.col(name) for name in ("tp", "fp", "tn", "fn"))
    positives, negatives = tp + fn, tn + fp

    def weighted_avg(pos_metric: Column, neg_metric: Column) -> Column:
        total = positives * F.zeroifnull(pos_metric) + negatives * F.zeroifnull(
            neg_metric
        )
        return F.try_divide(total, positives + negatives)

    def f1(num_correct: Column) -> Column:
        return F.try_divide(2 * num_correct, 2 * num_correct + fp + fn)

    return counts.select(
        (positives + negatives).alias("test_rows"),
        positives.alias("positives"),
        tp,
        fp,
        tn,
        fn,
        F.try_divide("pairs_in_order", positives.cast("double") * negatives).alias(
            "auc"
        ),
        F.try_divide(tp + tn, positives + negatives).alias("accuracy"),
        weighted_avg(F.try_divide(tp, tp + fp), F.try_divide(tn, tn + fn)).alias(
            "weighted_precision"
        ),
        weighted_avg(F.try_divide(tp, positives), F.try_divide(tn, negatives)).alias(
            "weighted_recall"
        ),
        weighted_avg(f1(tp), f1(tn)).alias("f1"),
    )


def roc_areas(scored: DataFrame, group: list[str]) -> DataFrame:
    """Compute the exact ROC ``auc`` of ``probability`` against ``label`` for each group.

    As with MLlib's evaluator, AUC is 0 with no positives and 1 with no negatives.
    """
    histogram = scored.groupBy(*group, "probability").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    cumulative = with_running_total(histogram, group, "probability", "negatives")
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("running") - F.col("negatives") / 2)
    )
    positives = F.sum("positives").cast("double")
    negatives = F.sum("negatives")
    auc = F.coalesce(
        F.try_divide(concordant_pairs, positives * negatives), F.signum(positives)
    )
    return cumulative.groupBy(*group).agg(auc.alias("auc"))


def error_metrics(error: Column) -> list[Column]:
    """Return aggregate expressions for ``rmse`` and ``mae``."""
    return [
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    ]


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Compute ``test_rows``, ``rmse``, ``mae`` and ``r2`` for ``prediction`` against ``label``."""
    error = F.col("prediction") - F.col("label")
    r2 = 1 - F.try_divide(F.avg(error * error), F.var_pop("label"))
    return scored.agg(
        F.count("*").alias("test_rows"), *error_metrics(error), r2.alias("r2")
    )
