"""Jobs that process very large text files of integers.

Malformed lines never fail a job: they are counted in the same pass that computes the result.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators import integers
from civitally.session import cached
from civitally.sources.exports import export_text
from civitally.sources.lines import read_lines
from civitally.sources.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def integer_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum integer and the number of malformed lines."""
    return integers.summarize(_load_integers(spark, data_dir)).select(
        "max_value", "bad_lines"
    )


def integer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, exact sum and mean of the integers. The sum may exceed 64 bits."""
    summary_df = materialize(integers.summarize(_load_integers(spark, data_dir)))
    _log_bad_lines(summary_df)
    return summary_df.select("integers", "total", "mean_value")


def integer_distinct(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the integers and write them to text files."""
    path = f"{resolve_output_folder(spark, output_dir)}/distinct_integers"
    with cached(
        integers.get_distinct_values(_load_integers(spark, data_dir))
    ) as distinct_df:
        exported_df = export_text(distinct_df.select("n").dropna(), path)
        _log_bad_lines(distinct_df.filter(F.isnull("n")))
    return exported_df


def integer_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct integers."""
    distinct_df = integers.get_distinct_values(_load_integers(spark, data_dir))
    summary_df = materialize(
        distinct_df.agg(
            F.count("n").alias("distinct_count"), F.sum("bad_lines").alias("bad_lines")
        )
    )
    _log_bad_lines(summary_df)
    return summary_df.select("distinct_count")


def integer_distinct_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count of distinct integers per file and overall, in bounded memory."""
    return integers.estimate_distinct(_load_integers(spark, data_dir))


def _load_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return integers.parse_integers(read_lines(spark, data_dir, "integer_lines"))


def _log_bad_lines(counts_df: DataFrame) -> None:
    row = counts_df.first()
    log.info("Left out %d lines that hold no integer", (row and row.bad_lines) or 0)
