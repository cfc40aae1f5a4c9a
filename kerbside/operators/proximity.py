"""Distance joins between two sets of positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from kerbside.functions.geo import haversine_sql
from kerbside.operators import grid
from kerbside.operators.joins import salted_join, salted_self_join


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
    salted: bool = False,
) -> DataFrame:
    """Join left rows ``a`` to right rows ``b`` with equal ``keys`` and a distance ``km`` within the radius.

    Both sides must have valid ``latitude`` and ``longitude``. Each left row is assigned to one grid cell
    and each right row is replicated to every cell within the radius, so each pair is produced once.

    Adaptive query execution splits skewed cells by size in bytes. ``salted`` adds an extra pass to split
    them by row count, for small tables that may produce many pairs.
    """
    cell_km = _cell_km(radius_km)

    def pack_non_key_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*(column for column in df.columns if column not in keys)).alias(
                name
            ),
        )

    left_cells = pack_non_key_columns(left, "a").withColumn(
        "cell", grid.cell_of("a.latitude", "a.longitude", cell_km)
    )
    right_cells = grid.explode_to_cells(
        pack_non_key_columns(right, "b"),
        "b.latitude",
        "b.longitude",
        radius_km,
        cell_km,
    )
    candidates = (
        salted_join(left_cells, right_cells, [*keys, "cell"])
        if salted
        else left_cells.join(right_cells, [*keys, "cell"])
    )
    return _filter_within_radius(candidates, radius_km, keys)


def self_join_within_radius(
    df: DataFrame, is_left: Column, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join rows matching ``is_left`` to all of ``df``, like a salted ``join_within_radius`` but in one shuffle."""
    cell_km = _cell_km(radius_km)
    exploded = grid.explode_to_cells(df, "latitude", "longitude", radius_km, cell_km)
    is_left_in_own_cell = is_left & (
        col("cell") == grid.cell_of("latitude", "longitude", cell_km)
    )
    return _filter_within_radius(
        salted_self_join(exploded, [*keys, "cell"], is_left_in_own_cell),
        radius_km,
        keys,
    )


def _cell_km(radius_km: float) -> float:
    return max(10 * radius_km, grid.SMALLEST_CELL_KM)


def _filter_within_radius(
    candidates: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    km = haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return candidates.selectExpr(*keys, "a", "b", f"explode(array({km})) AS km").filter(
        col("km") <= radius_km
    )
