"""Jobs that validate, normalise and enrich the incoming traffic data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions import geo
from civitally.sources.exports import export_parquet
from civitally.sources.scratch import resolve_output_folder
from civitally.traffic import messages
from civitally.traffic.city import City
from civitally.traffic.readings import compute_feed_health
from civitally.traffic.weather import weather_timeline
from civitally.traffic.zones import with_nearest_intersection


def unified_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine valid sensor, bus and app messages into one table with a common schema."""
    valid_df = messages.accepted(
        messages.parse_messages(City(spark, data_dir).messages)
    )
    return valid_df.select(
        "message_id",
        "source",
        "device_id",
        "ts",
        "lat",
        "lon",
        "speed_kmh",
        "vehicle_count",
    )


def message_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected traffic messages to Parquet, partitioned by topic and rejection reason."""
    rejected_df = messages.rejected(
        messages.parse_messages(City(spark, data_dir).messages)
    )
    partition_cols = ["topic", "reason"]
    path = f"{resolve_output_folder(spark, output_dir)}/message_quarantine"
    return export_parquet(
        rejected_df.hint("rebalance", *partition_cols), path, partition_cols
    ).drop("received_at")


def position_zone_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bus and app position to the nearest intersection and its zone."""
    city = City(spark, data_dir)
    parsed_df = messages.parse_messages(city.messages, [messages.BUSES, messages.APP])
    valid_df = parsed_df.filter(geo.is_valid_position(F.col("lat"), F.col("lon")))
    positions_df = valid_df.select("message_id", "lat", "lon")
    return with_nearest_intersection(positions_df, city.intersections).drop(
        "lat", "lon"
    )


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each archived reading to the latest weather report at or before its timestamp."""
    city = City(spark, data_dir)
    readings_df = city.archive.select("reading_id", "sensor_id", "ts")
    return weather_timeline(city.weather_reports).attach(readings_df, "ts")


def sensor_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sensors are inactive, unregistered, faulty or exceeding the latency target."""
    city = City(spark, data_dir)
    return compute_feed_health(city.all_readings(), city.intersections)
