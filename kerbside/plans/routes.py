"""Route stop lists, shapes, lengths and overlaps.

A route's stops and shape points all come from one row of the route table, which bounds the size of
every per-route window and array in the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    count,
    expr,
    lag,
    last,
    lit,
    posexplode,
    struct,
)

from kerbside.functions import polyline
from kerbside.functions.geo import haversine_km, is_valid_position
from kerbside.functions.parsing import as_decimal
from kerbside.operators.joins import salted_join
from kerbside.scratch import checkpoint

_STOP_IDS_SQL = "array_remove(split(seq, ' '), '')"


def stop_pairs(routes: DataFrame, skip_blanks: bool = False) -> DataFrame:
    """Return numbered pairs of consecutive stops. Extra spaces yield empty IDs unless ``skip_blanks`` is set."""
    stops_sql = _STOP_IDS_SQL if skip_blanks else "split(seq, ' ')"
    slices_sql = "slice(stops, 1, size(stops) - 1), slice(stops, 2, size(stops) - 1)"
    return (
        routes.selectExpr("route_id", f"{stops_sql} AS stops")
        .selectExpr(
            "route_id",
            f"posexplode(IF(size(stops) > 1, arrays_zip({slices_sql}), NULL)) AS (place, pair)",
        )
        .selectExpr(
            "route_id",
            "pair.`0` AS source",
            "pair.`1` AS destination",
            "place + 1 AS seq_no",
        )
    )


def explode_route_stops(routes: DataFrame) -> DataFrame:
    """Return one row per route stop, with a 1-based ``stop_no`` and the stop count in ``route_stops``."""
    return (
        routes.selectExpr("route_id", f"{_STOP_IDS_SQL} AS stops")
        .selectExpr("*", "size(stops) AS route_stops")
        .selectExpr("route_id", "route_stops", "posexplode(stops) AS (place, stop_id)")
        .selectExpr("route_id", "place + 1 AS stop_no", "stop_id", "route_stops")
    )


def get_served_stops(routes: DataFrame) -> DataFrame:
    """Return the distinct (route, stop) pairs."""
    return routes.selectExpr(
        "route_id", f"explode(array_distinct({_STOP_IDS_SQL})) AS stop_id"
    )


def get_terminals(routes: DataFrame) -> DataFrame:
    """Return each route's first and last stop."""
    return (
        explode_route_stops(routes)
        .filter("stop_no IN (1, route_stops)")
        .select("route_id", "stop_id")
    )


def get_agencies(routes: DataFrame) -> DataFrame:
    """Return the ``agency`` of each route that has one."""
    return routes.filter("ag IS NOT NULL").selectExpr("route_id", "ag AS agency")


def get_route_segments(routes: DataFrame) -> DataFrame:
    """Return each route's distinct segments, excluding empty stop IDs and self-loops."""
    valid_pairs = stop_pairs(routes).filter(
        "source != '' AND destination != '' AND source != destination"
    )
    return valid_pairs.drop("seq_no").distinct()


def decode_shape_points(routes: DataFrame) -> DataFrame:
    """Decode each route's polyline into points with cumulative distance. A malformed shape yields no points."""
    route_window = Window.partitionBy("route_id")
    ordered_window = route_window.orderBy("place")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    encoded_points = routes.select(
        "route_id",
        posexplode(polyline.split_encoded_points("poly")).alias("place", "point"),
    )
    points = (
        encoded_points.withColumns(polyline.split_encoded_deltas("point"))
        .withColumns(
            {
                "latitude": F.sum(polyline.decode_delta("north")).over(
                    cumulative_window
                )
                / polyline.UNITS_PER_DEGREE,
                "longitude": F.sum(polyline.decode_delta("east")).over(
                    cumulative_window
                )
                / polyline.UNITS_PER_DEGREE,
            }
        )
        .withColumn(
            "previous", lag(struct("latitude", "longitude")).over(ordered_window)
        )
        .withColumn(
            "whole",
            bool_and(is_valid_position("latitude", "longitude")).over(route_window),
        )
    )
    step_km = coalesce(
        haversine_km(
            "previous.latitude", "previous.longitude", "latitude", "longitude"
        ),
        lit(0.0),
    )
    return points.filter("whole").select(
        "route_id",
        expr("place + 1 AS point_no"),
        "latitude",
        "longitude",
        F.sum(step_km).over(cumulative_window).alias("along_km"),
    )


def shapes(points: DataFrame) -> DataFrame:
    """Collect the output of ``decode_shape_points`` into one ordered ``shape`` array per route."""
    shape = expr(
        "sort_array(collect_list(struct(point_no, latitude, longitude, along_km))) AS shape"
    )
    return points.groupBy("route_id").agg(shape)


def compute_stop_spacing(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the ``explode_route_stops`` rows with the distance in ``km`` from the previous located stop.

    ``placed`` flags stops with valid coordinates. ``km`` is null for stops without them.
    """
    located_stops = stops.filter(is_valid_position("lat_stop", "lon_stop")).selectExpr(
        "stop_id", "struct(lat_stop, lon_stop) AS here"
    )
    preceding_window = (
        Window.partitionBy("route_id")
        .orderBy("stop_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        explode_route_stops(routes)
        .join(located_stops, "stop_id", "left")
        .withColumn("previous", last("here", ignorenulls=True).over(preceding_window))
        .withColumn(
            "km",
            haversine_km(
                "previous.lat_stop",
                "previous.lon_stop",
                "here.lat_stop",
                "here.lon_stop",
            ),
        )
        .selectExpr(
            "route_id",
            "stop_no",
            "stop_id",
            "route_stops",
            "here IS NOT NULL AS placed",
            "km",
        )
    )


def compute_route_lengths(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each route's declared length, total stop-to-stop distance and shape length."""
    spacing_stats = (
        compute_stop_spacing(routes, stops)
        .groupBy("route_id")
        .agg(
            F.max("route_stops").alias("stops"),
            expr("int(count_if(placed)) AS placed_stops"),
            F.sum("km").alias("chain_km"),
            F.max("km").alias("widest_km"),
        )
    )
    shape_lengths = (
        decode_shape_points(routes)
        .groupBy("route_id")
        .agg(F.max("along_km").alias("shape_km"))
    )
    return (
        routes.join(spacing_stats, "route_id", "left")
        .join(shape_lengths, "route_id", "left")
        .select(
            *spacing_stats.columns,
            "shape_km",
            (as_decimal("distance") / 1000).alias("declared_km"),
        )
        .fillna(0, ["stops", "placed_stops"])
    )


def compute_route_overlap(routes: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of segments for every pair of routes that share at least one.

    Routes are deduplicated by stop list, with the lowest route ID as the representative. Only lists that
    share a segment are compared, and the results are then joined back to all routes with those lists.
    """
    distinct_stop_lists = routes.groupBy("seq").agg(F.min("route_id").alias("original"))
    route_mapping = checkpoint(
        routes.join(distinct_stop_lists, "seq").select("original", "route_id")
    )
    segments = get_route_segments(
        distinct_stop_lists.withColumnRenamed("original", "route_id")
    )
    segments = checkpoint(
        segments.withColumn("segments", count("*").over(Window.partitionBy("route_id")))
    )

    def alias_segments(suffix: str) -> DataFrame:
        return segments.withColumnsRenamed(
            {"route_id": f"list_{suffix}", "segments": f"segments_{suffix}"}
        )

    shared_counts = checkpoint(
        salted_join(alias_segments("a"), alias_segments("b"), ["source", "destination"])
        .groupBy("list_a", "list_b", "segments_a", "segments_b")
        .agg(count("*").alias("shared"))
        .join(route_mapping.toDF("list_a", "route_a"), "list_a")
    )
    return (
        salted_join(shared_counts, route_mapping.toDF("list_b", "route_b"), ["list_b"])
        .filter("route_a < route_b")
        .select("route_a", "route_b", "segments_a", "segments_b", "shared")
        .withColumn("similarity", expr("shared / (segments_a + segments_b - shared)"))
    )
