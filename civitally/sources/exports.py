"""Writers that overwrite any previous export and return the written data as a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless a custom nullValue is set; unquoted empty fields are always null.
_CSV_NULL = "\x00null\x00"
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "ignoreNullFields": "false",
}


def export_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write a Parquet table."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write CSV with a header, preserving nulls, empty strings, whitespace and line breaks.

    ``single_file`` writes all rows in one task and is intended for exports opened manually.
    """
    output_df = df.repartition(1) if single_file else df
    output_df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    reader = df.sparkSession.read.schema(df.schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=_CSV_NULL)


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines with explicit nulls and ISO 8601 UTC timestamps at second precision."""
    df.write.options(**JSON_OPTIONS).json(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS).json(path)


def export_text(df: DataFrame, path: str) -> DataFrame:
    """Write a single-column DataFrame as text files, one value per line."""
    (field,) = df.schema.fields
    df.select(F.col(field.name).cast("string")).write.mode("overwrite").text(path)
    lines_df = df.sparkSession.read.text(path)
    return lines_df.select(F.col("value").cast(field.dataType).alias(field.name))
