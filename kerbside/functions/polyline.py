"""Expressions for decoding encoded polylines with precision 5.

Each character's ASCII code minus 63 holds a 5-bit chunk and a continuation bit (32), least significant chunk first.
Values are zigzag-encoded and alternate between latitude and longitude deltas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract

UNITS_PER_DEGREE = 100_000
_MAX_NUMBER_CHARS = 7
_NUMBER = rf"[_-~]{{0,{_MAX_NUMBER_CHARS - 1}}}+[?-\^]"


def split_encoded_points(encoded: str) -> Column:
    """Split a polyline into an array of encoded points, or return null if it is empty or malformed."""
    pattern = f"(?:{_NUMBER}{_NUMBER})"
    return expr(
        rf"CASE WHEN {encoded} RLIKE r'\A{pattern}++\z' THEN regexp_extract_all({encoded}, r'{pattern}', 0) END"
    )


def split_encoded_deltas(point: str) -> dict[str, Column]:
    """Split a point from ``split_encoded_points`` into its encoded latitude and longitude deltas."""
    pattern = f"({_NUMBER})({_NUMBER})"
    return {
        "north": regexp_extract(point, pattern, 1),
        "east": regexp_extract(point, pattern, 2),
    }


def decode_delta(encoded: str) -> Column:
    """Decode a delta from ``split_encoded_deltas`` to a signed integer in units of 1e-5 degrees."""
    zigzag_sql = " + ".join(
        f"shiftleft(bigint(greatest(ascii(substr({encoded}, {i + 1}, 1)) - 63, 0) & 31), {5 * i})"
        for i in range(_MAX_NUMBER_CHARS)
    )
    return expr(f"shiftright({zigzag_sql}, 1) ^ -bigint((ascii({encoded}) - 63) & 1)")
