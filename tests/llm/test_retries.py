"""Tests that job results are unchanged when tasks fail after processing and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import SparkSession

from civitally.llm import jobs
from civitally.llm.corpus import read_corpus
from civitally.llm.line_dedup import drop_repeated_lines
from civitally.llm.tasks import ship_library
from civitally.session import SESSION_SETTINGS, map_concurrently
from tests.support import assert_same_rows, rows


def lines_by_sharded_filters(spark, data_dir):
    return drop_repeated_lines(read_corpus(spark, data_dir), filter_bytes=512)


JOBS = [
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.token_file_round_trip,
    jobs.toxicity_scores,
    jobs.warc_round_trip,
    lines_by_sharded_filters,
]


def run_all_jobs(spark, data_dir):
    ship_library(spark)
    return map_concurrently(spark, lambda job: rows(job(spark, data_dir)), JOBS)


def results_with_lost_tasks(data_dir, checkpoint_dir):
    """Run all jobs, failing the first attempt of every ``mapInArrow`` task.

    Call this in a separate process, since the shared Spark session does not retry tasks.
    """
    spark = (
        SparkSession.builder.master("local[*,2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_failures(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("This loss is made up for the test.")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    with spark, patch.object(dataframe_cls, "mapInArrow", map_in_arrow_with_failures):
        return run_all_jobs(spark, data_dir)


def test_python_tasks_are_idempotent_on_retry(spark, tiny_data, tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(results_with_lost_tasks, tiny_data, str(tmp_path))
        for expected, actual in zip(
            run_all_jobs(spark, tiny_data), future.result(), strict=True
        ):
            assert expected
            assert_same_rows(actual, expected)
