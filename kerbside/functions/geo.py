"""Great-circle distance expressions. Coordinates are in degrees and distances in kilometres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180


def haversine_term_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine of the central angle, which is monotonic in distance and cheaper to compute."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    return f"({lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return ``haversine_km`` as a SQL string, for use inside larger expressions."""
    # For antipodal points, floating-point error can push the haversine term above 1, making asin return NaN.
    return f"({2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine_term_sql(lat1, lon1, lat2, lon2)})), pi() / 2))"


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance, or null if any coordinate is null."""
    return expr(haversine_sql(lat1, lon1, lat2, lon2))


def is_valid_position(lat: str, lon: str) -> Column:
    """Check that both coordinates are in range; null if one is null, unless the other is out of range."""
    return expr(f"abs({lat}) <= 90 AND abs({lon}) <= 180")


def round_km_to_metre(km: str) -> Column:
    """Round kilometres to three decimal places using half-even rounding."""
    return expr(f"rint({km} * 1000) / 1000")
