"""Parse and validate JSON messages from the broker."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions import text
from civitally.functions.json_values import parse_identifier, parse_object
from civitally.operators.rows import with_computed
from civitally.operators.sizing import spread
from civitally.traffic.readings import is_plausible_speed

SUBSCRIPTIONS_TOPIC = "alert-subscriptions"


@dataclass(frozen=True)
class Feed:
    """A speed observation topic, its payload schema and the payload path of each common field."""

    topic: str
    source: str
    schema: str
    fields: dict[str, str]


def _position_feed(topic: str, source: str, id_field: str) -> Feed:
    schema = f"""struct<
        {id_field} variant, timestamp string, lat double, lon double, speed_kmh double
    >"""
    fields = {"device_id": id_field, "ts": "timestamp", "lat": "lat", "lon": "lon"}
    return Feed(topic, source, schema, {**fields, "speed_kmh": "speed_kmh"})


SENSORS = Feed(
    topic="traffic-sensors",
    source="sensor",
    schema="""struct<
        sensor_id variant, location struct<lat double, lon double>, timestamp string,
        measurements struct<vehicle_count int, avg_speed_kmh double, occupancy_percentage double>
    >""",
    fields={
        "device_id": "sensor_id",
        "ts": "timestamp",
        "lat": "location.lat",
        "lon": "location.lon",
        "speed_kmh": "measurements.avg_speed_kmh",
        "vehicle_count": "measurements.vehicle_count",
        "occupancy_percentage": "measurements.occupancy_percentage",
    },
)
BUSES = _position_feed("gps-tracking", "bus", "vehicle_id")
APP = _position_feed("mobile-app", "app", "user_id")
FEEDS = (SENSORS, BUSES, APP)


def parse_messages(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse messages from ``feeds``, adding ``source``, the common fields and ``reason``.

    ``reason`` is the first failed validation check, or null for a valid message. The log is scanned
    once, and each payload is parsed with its topic's schema.
    """
    topic = F.col("topic")
    payload_exprs = {
        feed.source: F.when(
            topic == feed.topic, parse_object(F.col("payload"), feed.schema)
        )
        for feed in feeds
    }
    filtered = messages.filter(topic.isin([feed.topic for feed in feeds]))
    parsed = with_computed(
        filtered if filtered.isStreaming else spread(filtered, "message_id"),
        **payload_exprs,
    )

    field_names = dict.fromkeys(name for feed in feeds for name in feed.fields)
    fields = {name: _common_field(feeds, name) for name in field_names}
    fields.update(
        device_id=parse_identifier(fields["device_id"]),
        ts=text.to_instant(fields["ts"]),
    )
    source = F.coalesce(
        *[F.when(F.isnotnull(feed.source), feed.source) for feed in feeds]
    )
    reason = (
        F.when(F.isnull("source"), "malformed")
        .when(F.isnull("device_id"), "no_id")
        .when(F.isnull("ts"), "bad_time")
        .when(F.col("ts") > F.col("received_at"), "future_time")
        .when(~is_plausible_speed(F.col("speed_kmh")).eqNullSafe(True), "bad_speed")
    )
    return (
        with_computed(parsed, source=source, **fields)
        .drop(*payload_exprs)
        .withColumn("reason", reason)
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that passed validation."""
    return parsed.filter(F.isnull("reason"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw payloads."""
    invalid = parsed.filter(F.isnotnull("reason"))
    return invalid.select("message_id", "topic", "reason", "payload", "received_at")


def to_valid_readings(parsed: DataFrame) -> DataFrame:
    """Convert valid sensor messages to readings, using the log position as ``reading_id``."""
    return to_checked_readings(accepted(parsed)).drop("reason", "payload")


def to_checked_readings(parsed: DataFrame) -> DataFrame:
    """Convert all sensor messages to readings; rejected rows keep ``reason`` and ``payload``."""
    return parsed.select(
        F.col("message_id").alias("reading_id"),
        F.col("device_id").alias("sensor_id"),
        "ts",
        "lat",
        "lon",
        "vehicle_count",
        F.col("speed_kmh").alias("avg_speed_kmh"),
        "occupancy_percentage",
        "received_at",
        "reason",
        F.when(F.isnotnull("reason"), F.col("payload")).alias("payload"),
    )


def sensor_readings(messages: DataFrame) -> DataFrame:
    """Extract valid sensor readings from raw messages."""
    return to_valid_readings(parse_messages(messages, [SENSORS]))


def parse_subscriptions(messages: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``zone_id``) alert subscriptions."""
    body = parse_object(F.col("payload"), "struct<user_id variant, zone_id variant>")
    subscriptions = with_computed(
        messages.filter(F.col("topic") == SUBSCRIPTIONS_TOPIC), body=body
    )
    id_cols = [
        parse_identifier(F.col("body")[name]).alias(name)
        for name in ("user_id", "zone_id")
    ]
    return subscriptions.select(*id_cols).dropna().distinct()


def _common_field(feeds: Sequence[Feed], name: str) -> Column:
    paths = [
        f"{feed.source}.{feed.fields[name]}" for feed in feeds if name in feed.fields
    ]
    return F.coalesce(*paths)
