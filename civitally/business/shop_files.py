"""Parsers for the shop's export folder: products as CSV with a header, orders as JSON Lines.

Column names match the export: ``prodotto`` (product), ``categoria``, ``prezzo`` (price),
``quantita`` (stock), ``cliente`` (customer), ``ordine_id``, ``importo`` (amount) and ``stato``
(status).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions import text
from civitally.functions.json_values import json_type, parse_object
from civitally.operators.rows import all_of, with_computed
from civitally.operators.sizing import spread

PRODUCT_SCHEMA = {
    "id": "bigint",
    "prodotto": "string",
    "categoria": "string",
    "prezzo": "double",
    "quantita": "int",
}
ORDER_SCHEMA = {
    "cliente": "string",
    "importo": "double",
    "ordine_id": "bigint",
    "stato": "string",
}

LOADED = "loaded"
HEADER = "header"
BLANK = "blank"
REJECTED = "rejected"


def read_csv_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from the product CSV files."""
    return lines.filter(F.col("file_name").endswith(".csv"))


def read_json_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from the order JSON files."""
    return lines.filter(F.col("file_name").endswith(".json"))


def parse_products(lines: DataFrame) -> DataFrame:
    """Parse each line of the product files into typed fields and a parse ``outcome``."""
    raw_cols = {name: f"{name}_text" for name in PRODUCT_SCHEMA}
    raw_values = {
        name: text.csv_value(F.get("fields", i))
        for i, name in enumerate(raw_cols.values())
    }
    casts = {
        name: text.to_type(F.col(raw_cols[name]), dtype)
        for name, dtype in PRODUCT_SCHEMA.items()
    }
    repartitioned = spread(read_csv_lines(lines), "line_order")
    tokenized = with_computed(repartitioned, fields=text.split_csv(F.col("line")))
    unquoted = with_computed(tokenized, width=F.size("fields"), **raw_values)
    casts_valid = all_of(
        F.isnotnull(name) | F.isnull(raw_cols[name]) for name in PRODUCT_SCHEMA
    )
    outcome = (
        F.when((F.col("width") == len(PRODUCT_SCHEMA)) & casts_valid, LOADED)
        .when(F.col("line") == ",".join(PRODUCT_SCHEMA), HEADER)
        .when(F.col("line") != "", REJECTED)
        .otherwise(BLANK)
    )
    typed = with_computed(unquoted, **casts)
    return typed.select("file_name", "line", outcome.alias("outcome"), *PRODUCT_SCHEMA)


def parse_orders(lines: DataFrame) -> DataFrame:
    """Parse each line of the order files into typed fields and a parse ``outcome``."""
    string_cols = [name for name, dtype in ORDER_SCHEMA.items() if dtype == "string"]
    parse_types = ORDER_SCHEMA | dict.fromkeys(string_cols, "variant")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in parse_types.items())
    parsed = with_computed(
        spread(read_json_lines(lines), "line_order"),
        body=parse_object(F.col("line"), f"struct<{schema}>", well_typed=True),
    )
    body = F.col("body")
    strings_valid = all_of(
        json_type(body[name]).isin("null", "string") for name in string_cols
    )
    outcome = (
        F.when(body.isNotNull() & strings_valid, LOADED)
        .when(F.col("line") != "", REJECTED)
        .otherwise(BLANK)
    )
    fields = [
        body[name].try_cast(dtype).alias(name) for name, dtype in ORDER_SCHEMA.items()
    ]
    return parsed.select("file_name", "line", outcome.alias("outcome"), *fields)


def loaded(parsed: DataFrame) -> DataFrame:
    """Return the typed records that parsed successfully."""
    return parsed.filter(F.col("outcome") == LOADED).drop(
        "file_name", "line", "outcome"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``line`` of each malformed record."""
    return parsed.filter(F.col("outcome") == REJECTED).select("file_name", "line")
