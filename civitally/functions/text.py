"""Strict string parsing. Malformed values become null instead of raising an error.

Spark's casts alone are too permissive for validation: they accept ``NaN``, ``1d`` or ``2024-1``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?[0-9]++"
DECIMAL = INTEGER + r"(?:\.[0-9]++)?"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_INSTANT = (
    ISO_DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?(?:Z|[+-][0-9]{2}:[0-9]{2})"
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?:[^,"][^,]*+)?+'


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(" \t\r"))


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign; return null if they overflow ``data_type``."""
    return _cast_if_matches(text, INTEGER, data_type)


def to_decimal_number(text: Column) -> Column:
    """Parse a double written with an optional fractional part and no exponent."""
    return _cast_if_matches(text, DECIMAL, "double")


def to_finite_number(text: Column) -> Column:
    """Parse a finite double in plain or scientific notation."""
    number = text.try_cast("double")
    return F.when(matches(text, NUMBER) & is_finite(number), number)


def to_type(text: Column, data_type: str) -> Column:
    """Convert ``text`` to ``string``, ``double`` or an integer type."""
    if data_type == "string":
        return text
    return (
        to_finite_number(text) if data_type == "double" else to_integer(text, data_type)
    )


def to_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _cast_if_matches(text, ISO_DATE, "date")


def to_instant(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp with seconds and either ``Z`` or an offset."""
    return _cast_if_matches(text, ISO_INSTANT, "timestamp")


def split_csv(line: Column) -> Column:
    """Split a CSV line into raw fields, preserving quotes; return null if quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches(terminated, f"(?:(?:{_CSV_FIELD}),)++"),
        F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD}),")),
    )


def csv_value(field: Column) -> Column:
    """Unquote a raw CSV field without trimming it; return null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(matches(text, pattern), text.try_cast(data_type))
