"""Strict parsing of CSV strings. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# Fast path: nearly every coordinate has this format, which cannot overflow and so needs only one cast.
_PLAIN_DECIMAL = r"\A-?[0-9]{1,3}+\.[0-9]++\z"
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def quote_identifier(name: str) -> str:
    """Quote and escape a column name from a header or document for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def as_text(column: str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return expr(f"IF({column} = '', NULL, {column})")


def as_integer(column: str) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, ignoring surrounding spaces."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_INTEGER}' THEN try_cast({column} AS BIGINT) END"
    )


def as_decimal(column: str) -> Column:
    """Parse a decimal with optional sign and exponent as a finite double, ignoring surrounding spaces."""
    cast_sql = f"try_cast({column} AS DOUBLE)"
    return expr(
        f"""CASE WHEN {column} RLIKE r'{_PLAIN_DECIMAL}' THEN {cast_sql}
                 WHEN {column} RLIKE r'{_DECIMAL}' AND abs({cast_sql}) < double('Infinity') THEN {cast_sql} END"""
    )


def parse_csv_line(line: str) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if its quoting is malformed."""
    return expr(
        rf"""CASE WHEN {line} RLIKE r'\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z' THEN transform(
                 regexp_extract_all({line} || ',', r'({_CSV_FIELD}),', 1),
                 field -> IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)
             ) END"""
    )
