"""Strict JSON parsing with ``from_json``.

``from_json`` coerces any JSON value to text in a ``string`` field. When the JSON type matters,
declare the field as ``variant`` and read it with the functions in this module.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# The parser rejects numbers over 1,000 digits. 320 digits already exceed what a double can hold.
_MAX_NUMBER_LENGTH = 1_000
_STRING_OR_LONG_DIGITS = f'("{STRING_BODY}")|([0-9]{{320}})[0-9]++'
# Maps Spark's scalar variant type names to JSON types.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
}


def parse_object(text: Column, data_type: str, well_typed: bool = False) -> Column:
    """Parse ``text`` into a struct or map; return null unless it is exactly one JSON object.

    A type mismatch nulls only the affected field. If ``well_typed`` is set, it nulls the whole
    object.
    """
    truncated = F.regexp_replace(text, _STRING_OR_LONG_DIGITS, "$1$2")
    text = F.when(F.octet_length(text) > _MAX_NUMBER_LENGTH, truncated).otherwise(text)

    def extract_single_value(parsed: Column) -> Column:
        is_valid = parsed["fault"].isNull()
        # Fast path: text without a closing bracket cannot have closed the wrapper array early.
        # Reparse all other text, including corrupt records, which may have syntax errors.
        passes_fast_check = (
            is_valid & ~text.contains("]") & (F.size(parsed["values"]) == 1)
        )
        is_single = passes_fast_check | _is_single_json_value(text)
        return F.when(
            is_valid & is_single if well_typed else is_single,
            F.get(parsed["values"], 0),
        )

    # from_json ignores trailing content after the first value, except inside an array.
    wrapped = F.concat(F.lit('{"values":['), text, F.lit("]}"))
    parsed = F.from_json(
        wrapped, f"values array<{data_type}>, fault string", _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda argument so that repeated references don't reparse the text.
    return F.transform(F.array(parsed), extract_single_value)[0]


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, string, boolean, integer (64-bit), number or nested."""
    spark_type = F.coalesce(
        F.substring_index(F.schema_of_variant(value), "(", 1), F.lit("VOID")
    )
    type_map = F.create_map(*map(F.lit, chain(*_JSON_TYPES.items())))
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("nested"))


def parse_identifier(value: Column) -> Column:
    """Return a variant's value if it is a non-empty JSON string, otherwise null."""
    # Any JSON value can be cast to string, but only JSON strings can be cast to binary.
    return F.nullif(value.try_cast("binary").cast("string"), F.lit(""))


def _is_single_json_value(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value.

    Only such a value gives length 1 when wrapped in an array, and 2 with an element appended.
    """

    def wrapped_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return (wrapped_length(",null]") == 2) & (wrapped_length("]") == 1)
