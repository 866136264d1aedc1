"""Full-scan schema inference for CSV and JSON Lines files.

Each value is assigned its narrowest type, then an aggregation resolves the narrowest common type
per column. Unlike ``inferSchema``, malformed lines do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions import text
from civitally.functions.json_values import STRING_BODY, json_type, parse_object
from civitally.operators.ordering import with_row_number
from civitally.operators.rows import with_computed
from civitally.operators.sizing import spread


def infer_csv_columns(lines: DataFrame) -> DataFrame:
    """Infer ``column_name``, ``ordinal`` and ``data_type`` using the first file's header."""
    line = F.col("line")
    header = F.lit(
        lines.orderBy("file_name", "line_order").limit(1).agg(F.max(line)).first()[0]
    )
    names = text.split_csv(header.cast("string"))
    records = with_computed(lines.filter(line != header), fields=text.split_csv(line))
    fields = records.filter(F.size("fields") == F.size(names)).select(
        F.posexplode("fields")
    )
    value = F.col("value")
    value_type = (
        F.when(text.matches(value, text.INTEGER), "integer")
        .when(text.matches(value, text.NUMBER), "number")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNotNull(), "string")
        .otherwise("null")
    )
    values = fields.withColumn("value", text.csv_value(F.col("col")))
    types = _resolve_column_types(with_computed(values, value_type=value_type), "pos")
    columns = lines.sparkSession.range(1).select(F.posexplode(names))
    return columns.join(types, "pos", "left").select(
        text.csv_value(F.col("col")).alias("column_name"),
        (F.col("pos") + 1).alias("ordinal"),
        F.coalesce("data_type", F.lit("string")).alias("data_type"),
    )


def infer_json_columns(lines: DataFrame) -> DataFrame:
    """Infer ``column_name``, ``ordinal`` and ``data_type`` per top-level key, in name order."""
    line = F.col("line")
    objects = with_computed(
        spread(lines, "line_order"), body=parse_object(line, "map<string, variant>")
    )
    # Variants reject duplicate keys and store integers wider than 64 bits as fractional types.
    fits_variant = F.isnotnull("body") & ~line.rlike("[0-9]{19}")
    variant_types = F.transform(
        F.map_entries("body"), lambda x: _column_type_struct(x.key, json_type(x.value))
    )
    values = objects.select(
        F.inline(
            F.when(fits_variant, variant_types).otherwise(_infer_types_from_text(line))
        )
    )
    numbered = with_row_number(
        _resolve_column_types(values, "column_name"), ["column_name"], "ordinal"
    )
    return numbered.select("column_name", F.col("ordinal").cast("int"), "data_type")


def _column_type_struct(name: Column, value_type: Column) -> Column:
    return F.struct(name.alias("column_name"), value_type.alias("value_type"))


def _infer_types_from_text(line: Column) -> Column:
    """Infer each key's type from the raw JSON text, prefixing strings to identify them."""
    prefixed = F.regexp_replace(line, f'"({STRING_BODY})"', '"s$1"')

    def infer_entry_type(entry: Column) -> Column:
        value_type = (
            F.when(entry.value.isNull(), "null")
            .when(text.matches(entry.value, text.INTEGER), "integer")
            .when(entry.value.isin("true", "false"), "boolean")
            .when(entry.value.startswith("s"), "string")
            .when(entry.value.rlike(r"^[\[{]"), "nested")
            .otherwise("number")
        )
        return _column_type_struct(F.substr(entry.key, F.lit(2)), value_type)

    return F.transform(
        F.map_entries(parse_object(prefixed, "map<string, string>")), infer_entry_type
    )


def _resolve_column_types(values: DataFrame, group_col: str) -> DataFrame:
    def all_types_in(*types: str) -> Column:
        return F.bool_and(F.col("value_type").isin("null", *types))

    data_type = (
        F.when(all_types_in(), "string")
        .when(all_types_in("integer"), "integer")
        .when(all_types_in("integer", "number"), "double")
        .when(all_types_in("boolean"), "boolean")
        .otherwise("string")
    )
    return values.groupBy(group_col).agg(data_type.alias("data_type"))
