"""Spatial analysis of stops: nearby pairs, station clusters and observed stop positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    max_by,
    min_by,
)

from kerbside.functions.geo import haversine_km, is_valid_position
from kerbside.functions.names import normalize_name
from kerbside.operators import grid
from kerbside.operators.components import connected_components
from kerbside.operators.joins import with_pushdown_barrier
from kerbside.operators.nearest import NearbyStops
from kerbside.operators.ordered import compute_exact_median
from kerbside.operators.proximity import join_within_radius
from kerbside.scratch import checkpoint

_POSITION_COLUMNS = ["latitude", "longitude"]
# Cell IDs are assigned in row-major order, so they sort like (cell_y, cell_x).
_ROW_WIDTH = 2**32


def placed_stops(stops: DataFrame) -> DataFrame:
    """Return stops with valid coordinates, renaming those columns to ``latitude`` and ``longitude``."""
    renamed = stops.withColumnsRenamed(
        {"lat_stop": "latitude", "lon_stop": "longitude"}
    )
    return with_pushdown_barrier(renamed).filter(is_valid_position(*_POSITION_COLUMNS))


def find_nearby_pairs(stops: DataFrame, radius_km: float = 0.3) -> DataFrame:
    """Return all pairs of stops within walking distance, flagging those with the same normalized name."""
    located_stops = checkpoint(
        placed_stops(stops).withColumn("name", normalize_name("name"))
    )
    return (
        join_within_radius(located_stops, located_stops, radius_km, salted=True)
        .filter("a.stop_id < b.stop_id")
        .selectExpr(
            "a.stop_id AS stop_a",
            "b.stop_id AS stop_b",
            "km",
            "coalesce(a.name = b.name, false) AS same_name",
        )
    )


def cluster_stations(stops: DataFrame, link_km: float = 0.05) -> DataFrame:
    """Assign each stop to a station: a connected component of stops linked within ``link_km``.

    Graph nodes are grid cells small enough that all stops in a cell are linked. A dense cluster of stops
    therefore produces a few edges rather than one per pair.
    """
    located_stops = placed_stops(stops.drop("name")).withColumn(
        "node", grid.cell_of(*_POSITION_COLUMNS, link_km / 2)
    )
    positions = checkpoint(located_stops.drop("stop_id").distinct())
    edges = join_within_radius(positions, positions, link_km, salted=True).selectExpr(
        "a.node AS a", "b.node AS b"
    )
    members = located_stops.join(
        connected_components(edges.filter("a < b").distinct()), "node", "left"
    )
    members = members.withColumn("component", coalesce("component", "node"))
    station_stats = members.groupBy("component").agg(
        F.min("stop_id").alias("station_id"),
        count("*").alias("station_stops"),
        avg("latitude").alias("station_lat"),
        avg("longitude").alias("station_lon"),
    )
    return (
        members.select("stop_id", "component")
        .join(station_stats, "component")
        .drop("component")
    )


def compute_position_drift(
    stationary_fixes: DataFrame,
    stops: DataFrame,
    radius_km: float = 0.1,
    min_fixes: int = 5,
) -> DataFrame:
    """Compute the median position of stationary buses at each stop and its distance from the listed position."""
    listed_positions = stops.select("stop_id", "lat_stop", "lon_stop")
    matched_fixes = NearbyStops(listed_positions, radius_km).nearest(
        stationary_fixes.select(*_POSITION_COLUMNS)
    )
    coordinates = matched_fixes.selectExpr(
        "stop_id", "posexplode(array(latitude, longitude)) AS (axis, degrees)"
    )
    return (
        compute_exact_median(
            coordinates, ["stop_id", "axis"], "degrees", slice_width=1e-5
        )
        .filter(f"total >= {min_fixes}")
        .groupBy("stop_id", col("total").alias("fixes"))
        .agg(
            min_by("median", "axis").alias("observed_lat"),
            max_by("median", "axis").alias("observed_lon"),
        )
        .join(listed_positions, "stop_id")
        .withColumn(
            "drift_km",
            haversine_km("lat_stop", "lon_stop", "observed_lat", "observed_lon"),
        )
        .drop("lat_stop", "lon_stop")
    )


def find_unlisted_halts(
    stationary_fixes: DataFrame,
    stops: DataFrame,
    exclusion_km: float = 0.06,
    cells_per_degree: int = 5000,
    min_fixes: int = 5,
) -> DataFrame:
    """Find clusters of adjacent grid cells where buses often halt with no listed stop within ``exclusion_km``."""
    vehicle_cell_stats = checkpoint(
        NearbyStops(stops.drop("name"), exclusion_km)
        .nearest_or_null(stationary_fixes.select("vehicle_no", *_POSITION_COLUMNS))
        .filter("km IS NULL")
        .selectExpr(
            "*",
            f"int(floor(latitude * {cells_per_degree})) AS cell_y",
            f"int(floor(longitude * {cells_per_degree})) AS cell_x",
        )
        .groupBy(
            "cell_y",
            "cell_x",
            expr(f"cell_y * {_ROW_WIDTH} + cell_x AS node"),
            "vehicle_no",
        )
        .agg(
            count("*").alias("seen"),
            F.sum("latitude").alias("lat_sum"),
            F.sum("longitude").alias("lon_sum"),
        )
    )
    dense_cells = (
        vehicle_cell_stats.groupBy("node")
        .agg(F.sum("seen").alias("seen"))
        .filter(f"seen >= {min_fixes}")
        .select("node")
    )
    neighbours_sql = ", ".join(
        f"node + {offset}"
        for offset in (0, 1, _ROW_WIDTH - 1, _ROW_WIDTH, _ROW_WIDTH + 1)
    )
    edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({neighbours_sql})) AS b"
    ).join(dense_cells.toDF("b"), "b")
    return (
        vehicle_cell_stats.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            min_by("cell_y", "node").alias("cell_y"),
            min_by("cell_x", "node").alias("cell_x"),
            count_distinct("node").alias("cells"),
            F.sum("seen").alias("fixes"),
            count_distinct("vehicle_no").alias("vehicles"),
            expr("sum(lat_sum) / sum(seen) AS latitude"),
            expr("sum(lon_sum) / sum(seen) AS longitude"),
        )
        .drop("component")
    )
