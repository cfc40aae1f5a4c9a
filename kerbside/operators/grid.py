"""A 3D spatial grid that turns a proximity search into an equi-join.

Cells are cubes in earth-centred Cartesian space rather than degrees, so they have a uniform size and
the poles and antimeridian need no special handling. A chord is never longer than its great-circle
arc, so a search by Euclidean distance has no false negatives.

A cell's key packs its three indexes into one bigint.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from kerbside.functions.geo import EARTH_RADIUS_KM, is_valid_position

AXES = ("x", "y", "z")
INDEX_BITS = 21
SMALLEST_CELL_KM = 0.01
_INDEX_MASK = 2**INDEX_BITS - 1
_SHIFTS = (2 * INDEX_BITS, INDEX_BITS, 0)
# Far above floating-point error and far below GPS accuracy.
MARGIN_KM = 1e-6


def cartesian_coordinates(lat: str, lon: str) -> list[Column]:
    """Return coordinates in km along ``AXES``, measured from a corner of the earth's bounding cube."""
    return [
        expr(f"{sql} AS {axis}") for axis, sql in zip(AXES, _coordinates_sql(lat, lon))
    ]


def cell_of(lat: str, lon: str, cell_km: float) -> Column:
    """Return the key of the cell containing a position, or null if the position is invalid."""
    indexes = [_index_sql(sql, cell_km) for sql in _coordinates_sql(lat, lon)]
    return when(is_valid_position(lat, lon), expr(_key_sql(indexes)))


def explode_to_cells(
    df: DataFrame, lat: str, lon: str, radius_km: float, cell_km: float
) -> DataFrame:
    """Explode each row to every ``cell`` that may contain a position within ``radius_km`` (at most eight)."""
    buffer_km = radius_km + MARGIN_KM
    if cell_km < 2 * buffer_km:
        raise ValueError("Cells must be wider than twice the radius.")
    bounds = [
        [
            _index_sql(f"greatest(_{axis} + {km}D, 0)", cell_km)
            for km in (-buffer_km, buffer_km)
        ]
        for axis in AXES
    ]
    corner_keys = ", ".join(_key_sql(corner) for corner in itertools.product(*bounds))
    coords_df = df.selectExpr(
        "*",
        *(f"{sql} AS _{axis}" for axis, sql in zip(AXES, _coordinates_sql(lat, lon))),
    )
    return coords_df.select(
        *df.columns, expr(f"explode(array_distinct(array({corner_keys}))) AS cell")
    )


def cell_centre(cell_col: str, cell_km: float) -> list[Column]:
    """Return the ``cartesian_coordinates`` of a cell's centre."""
    return [
        expr(
            f"((shiftright({cell_col}, {shift}) & {_INDEX_MASK}) + 0.5D) * {cell_km}D AS {axis}"
        )
        for axis, shift in zip(AXES, _SHIFTS)
    ]


def enclosing_cell_sql(cell_col: str, levels_up: int) -> str:
    """Build SQL for the key of the ancestor cell that is ``2 ** levels_up`` times as wide."""
    prefix_mask = _INDEX_MASK >> levels_up << levels_up
    return f"({cell_col} & {sum(prefix_mask << shift for shift in _SHIFTS)}L)"


def _coordinates_sql(lat: str, lon: str) -> list[str]:
    unit_xy = (
        f"cos(radians({lat})) * cos(radians({lon}))",
        f"cos(radians({lat})) * sin(radians({lon}))",
    )
    return [
        f"({EARTH_RADIUS_KM}D * (1 + {component}))"
        for component in (*unit_xy, f"sin(radians({lat}))")
    ]


def _index_sql(coordinate: str, cell_km: float) -> str:
    if cell_km < SMALLEST_CELL_KM:
        raise ValueError(f"Cells must be at least {SMALLEST_CELL_KM} km wide.")
    return f"floor({coordinate} / {cell_km}D)"


def _key_sql(indexes: Sequence[str]) -> str:
    return (
        "("
        + " | ".join(
            f"shiftleft({index}, {shift})" for index, shift in zip(indexes, _SHIFTS)
        )
        + ")"
    )
