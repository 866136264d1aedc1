"""Input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LINE_ARCHIVE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "sensor_readings": """
        reading_id bigint, sensor_id string, location struct<lat double, lon double>, ts timestamp,
        measurements struct<vehicle_count int, avg_speed_kmh double, occupancy_percentage double>,
        received_at timestamp""",
    "topic_messages": "message_id bigint, topic string, received_at timestamp, payload string",
    "intersections": """
        sensor_id string, zone_id string, lat double, lon double, speed_limit_kmh int,
        roads array<struct<to_sensor_id string, length_m int>>""",
    "approach_counts": """
        count_id bigint, sensor_id string, approach string, ts timestamp, lanes int,
        vehicles int""",
    "weather_reports": "report_id bigint, ts timestamp, temp_c double, rain_mm double",
    "incident_reports": """
        incident_id bigint, revision int, reported_at timestamp, zone_id string, kind string,
        starts_at timestamp, ends_at timestamp, details string""",
    "matrix_elements": "element_id bigint, kind string, i bigint, j bigint, val double",
    "employees": """
        employee_id bigint, nome string, cognome string, eta int, dipartimento string,
        stipendio float""",
    "churn_customers": """
        customer_id bigint, eta bigint, reddito bigint, mesi_cliente bigint, num_prodotti bigint,
        ha_carta_credito bigint, e_attivo bigint, churn bigint""",
    "house_listings": """
        house_id bigint, mq bigint, num_stanze bigint, num_bagni bigint, anno_costruzione bigint,
        ha_garage bigint, distanza_centro_km double, prezzo bigint""",
    "integer_lines": LINE_ARCHIVE_SCHEMA,
    "pm10_lines": LINE_ARCHIVE_SCHEMA,
    "shop_file_lines": LINE_ARCHIVE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a small DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def describe_columns(
    spark: SparkSession, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """List ``column_name``, ``ordinal`` and ``data_type`` for the columns of each ``source``."""
    rows = [
        (source, name, ordinal, data_type)
        for source, df in sources.items()
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = "source string, column_name string, ordinal int, data_type string"
    return from_rows(spark, rows, schema)
