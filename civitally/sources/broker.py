"""Read and write Kafka topics. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.sources.exports import JSON_OPTIONS

_SCHEME = "kafka://"
_PARTITION_BITS = 16


def is_broker(location: str) -> bool:
    """Return whether ``location`` refers to Kafka brokers rather than files."""
    return location.startswith(_SCHEME)


def source_options(location: str, topics: Sequence[str]) -> dict[str, str]:
    """Build read options for ``kafka://host:port[,...]``; new queries use the earliest offsets."""
    return {
        "kafka.bootstrap.servers": location.removeprefix(_SCHEME),
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }


def sink_options(location: str) -> dict[str, str]:
    """Build write options for ``kafka://host:port[,...]/topic``."""
    servers, _, topic = location.removeprefix(_SCHEME).partition("/")
    if not topic:
        raise ValueError(f"{location} names no topic.")
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def to_message_log(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the schema of the archived message log.

    ``message_id`` is unique within a topic and increases within a partition. Topics should be
    configured with ``LogAppendTime`` so that the record timestamp is the arrival time.
    """
    return records_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        "topic",
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(df: DataFrame, key_col: str) -> DataFrame:
    """Convert rows to Kafka records keyed by ``key_col``, with the full row as a JSON ``value``."""
    value = F.to_json(F.struct("*"), JSON_OPTIONS)
    return df.select(F.col(key_col).alias("key"), value.alias("value"))


def stream_topics(
    spark: SparkSession, location: str, topics: Sequence[str]
) -> DataFrame:
    """Subscribe to Kafka topics. High-volume partitions are split across multiple tasks."""
    reader = spark.readStream.format("kafka").options(
        **source_options(location, topics)
    )
    return to_message_log(
        reader.load(minPartitions=spark.sparkContext.defaultParallelism)
    )
