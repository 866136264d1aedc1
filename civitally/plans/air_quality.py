"""Jobs over headerless text files of PM10 readings. Invalid lines are counted and never fail a job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators import air_quality
from civitally.operators.air_quality import PM10_LIMIT, READING_COLUMNS
from civitally.session import cached
from civitally.sources.exports import export_parquet
from civitally.sources.lines import read_lines
from civitally.sources.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def pm10_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files into a typed table of readings and quarantine invalid lines."""
    folder = resolve_output_folder(spark, output_dir)
    with cached(_load_readings(spark, data_dir)) as lines:
        invalid_lines = lines.filter(~F.col("valid")).select("file_name", "line")
        export_parquet(invalid_lines, f"{folder}/pm10_rejected")
        readings = lines.filter("valid").select(*READING_COLUMNS)
        return export_parquet(readings, f"{folder}/pm10_readings")


def pm10_days_over_limit(
    spark: SparkSession, data_dir: str, threshold: float = PM10_LIMIT
) -> DataFrame:
    """Count the days with a reading above the threshold for each sensor."""
    return _build_exceedance_report(spark, data_dir, "days_over", threshold)


def pm10_readings_over_limit(
    spark: SparkSession, data_dir: str, threshold: float = PM10_LIMIT
) -> DataFrame:
    """Count the readings above the threshold for each sensor, including multiple per day."""
    return _build_exceedance_report(spark, data_dir, "readings_over", threshold)


def pm10_worst_sensors_by_year(
    spark: SparkSession, data_dir: str, threshold: float = PM10_LIMIT, top: int = 10
) -> DataFrame:
    """Return the sensors with the most days above the threshold in each year."""
    readings = _load_readings(spark, data_dir).filter("valid")
    return air_quality.rank_worst_sensors_by_year(readings, threshold, top)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.parse_readings(read_lines(spark, data_dir, "pm10_lines"))


def _build_exceedance_report(
    spark: SparkSession, data_dir: str, measure: str, threshold: float
) -> DataFrame:
    counts = air_quality.count_exceedances(_load_readings(spark, data_dir), threshold)
    report = materialize(
        counts.select("sensor_id", measure, F.col("readings_over").alias("lines"))
    )
    invalid_summary = report.filter(F.isnull("sensor_id")).first()
    log.info(
        "Left out %d invalid lines", invalid_summary.lines if invalid_summary else 0
    )
    return report.filter(F.isnotnull("sensor_id")).drop("lines")
