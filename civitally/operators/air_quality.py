"""Parse PM10 readings and count exceedances of the daily limit per sensor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.functions import text
from civitally.operators.rows import with_computed

# The daily limit for PM10, in micrograms per cubic metre.
PM10_LIMIT = 50.0
READING_COLUMNS = ["sensor_id", "reading_date", "pm10"]


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse ``sensor,yyyy-MM-dd,value`` lines into columns and add a ``valid`` flag."""
    sensor, date, value = (
        text.strip_whitespace(F.get("fields", index)) for index in range(3)
    )
    parsed = with_computed(
        lines.withColumn("fields", F.split("line", ",")),
        sensor_id=F.when((F.size("fields") == 3) & (sensor != ""), sensor),
        reading_date=text.to_date(date),
        pm10=text.to_decimal_number(value),
    )
    is_valid = (
        F.isnotnull("sensor_id") & F.isnotnull("reading_date") & F.isnotnull("pm10")
    )
    return parsed.withColumn("valid", is_valid).drop("fields")


def filter_over_limit(readings: DataFrame, threshold: float) -> DataFrame:
    """Return the readings strictly above the threshold."""
    return readings.filter(F.col("pm10") > threshold)


def count_exceedances(parsed: DataFrame, threshold: float = PM10_LIMIT) -> DataFrame:
    """Return ``readings_over`` and ``days_over`` for each sensor that ever exceeds the threshold.

    Invalid lines are counted in the same pass, as ``readings_over`` under a null ``sensor_id``.
    """
    invalid_or_over_limit = parsed.filter(~F.col("valid") | (F.col("pm10") > threshold))
    sensor = F.when(F.col("valid"), F.col("sensor_id")).alias("sensor_id")
    return invalid_or_over_limit.groupBy(sensor).agg(
        F.count("*").alias("readings_over"), _count_days_over()
    )


def rank_worst_sensors_by_year(
    readings: DataFrame, threshold: float, top_n: int
) -> DataFrame:
    """Return the ``top_n`` sensors per year by days over the limit, including ties.

    A year has at most 366 distinct counts, so the counts are ranked rather than the sensors, and
    at most ``top_n`` of them per year are joined back with a broadcast join.
    """
    year = F.year("reading_date").alias("reading_year")
    exceedance_days = (
        filter_over_limit(readings, threshold)
        .groupBy(year, "sensor_id")
        .agg(_count_days_over())
    )
    rank_window = Window.partitionBy("reading_year").orderBy(F.desc("days_over"))
    ranks = (
        exceedance_days.groupBy("reading_year", "days_over")
        .count()
        .withColumn(
            "sensor_rank", F.sum("count").over(rank_window) - F.col("count") + 1
        )
        .filter(F.col("sensor_rank") <= top_n)
    )
    return exceedance_days.join(
        F.broadcast(ranks), ["reading_year", "days_over"]
    ).select("reading_year", "sensor_id", "days_over", F.col("sensor_rank").cast("int"))


def _count_days_over() -> Column:
    return F.count_distinct("reading_date").alias("days_over")
