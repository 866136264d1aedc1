"""Shared Spark session and data directory fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from civitally.session import configured
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Use a large, fractional UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def computed_ahead():
    return {}


@pytest.fixture
def side_by_side(spark, request, computed_ahead):
    """Return a function that gets ``compute(spark, **params)`` for the current parametrised case.

    Small jobs leave most cores idle, so the first case runs all selected cases concurrently, each
    in its own Spark session. Exceptions are re-raised in the case that caused them.
    """

    def get_result(compute):
        if request.node not in computed_ahead:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                for case in cases:
                    params = case.callspec.params
                    computed_ahead[case] = pool.submit(
                        compute, spark.newSession(), **params
                    )
        return computed_ahead.pop(request.node).result()

    return get_result


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def folder(tmp_path):
    """Return an empty data folder for test-generated rows."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark):
    """Simulate large-input plans by disabling auto-broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test with both small-input and large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
