"""Summary statistics for text files with one integer per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions import text
from civitally.operators.rows import with_computed

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14


def parse_integers(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``n`` per line; ``n`` is null unless the line is a 64-bit integer."""
    parsed = with_computed(
        lines, n=text.to_integer(text.strip_whitespace(F.col("line")))
    )
    return parsed.select("file_name", "n")


def summary_aggregates() -> list[Column]:
    """Return aggregates for ``integers``, ``bad_lines``, ``max_value`` and overflow-safe ``total``."""
    return [
        F.count("n").alias("integers"),
        F.count_if(F.col("n").isNull()).alias("bad_lines"),
        F.max("n").alias("max_value"),
        F.sum(F.col("n").cast("decimal(38,0)")).alias("total"),
    ]


def mean_value() -> Column:
    """Compute the mean from the ``summary_aggregates`` columns."""
    return F.try_divide(F.col("total").cast("double"), "integers").alias("mean_value")


def summarize(integers: DataFrame) -> DataFrame:
    """Return a single row with the ``summary_aggregates`` and the mean."""
    return integers.agg(*summary_aggregates()).select("*", mean_value())


def get_distinct_values(integers: DataFrame) -> DataFrame:
    """Return the distinct values of ``n``, with the ``bad_lines`` count under a null ``n``."""
    return integers.groupBy("n").agg(F.count_if(F.isnull("n")).alias("bad_lines"))


def estimate_distinct(integers: DataFrame) -> DataFrame:
    """Return ``distinct_estimate`` per ``file_name``, plus the overall estimate under a null name."""
    sketches = integers.groupBy("file_name").agg(
        F.hll_sketch_agg("n", SKETCH_BITS).alias("sketch")
    )
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0))
    overall = sketches.agg(
        F.lit(None).alias("file_name"), estimate.alias("distinct_estimate")
    )
    per_file = sketches.select(
        "file_name", F.hll_sketch_estimate("sketch").alias("distinct_estimate")
    )
    return per_file.unionByName(overall)
