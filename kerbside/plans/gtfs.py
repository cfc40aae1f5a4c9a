"""GTFS feed tables built from the route network and the trips actually operated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    translate,
    when,
)

from kerbside.functions.clock import DAY_MS, SECOND_MS, utc_date
from kerbside.functions.geo import is_valid_position
from kerbside.plans.sessions import SESSION_KEY

# GTFS codes for a bus route (route_type) and for service added on a date (exception_type).
_BUS, _SERVICE_ADDED = 3, 1
_TRIP_ID = "userid || '_' || sessionstarttime"


def validate_stop_times(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep timed rows at stops with a valid position, adding the session's ``service_date`` and ``fault``, if any."""
    session_window = Window.partitionBy(*SESSION_KEY)
    fault = when(count("*").over(session_window) < 2, "one_timed_stop").when(
        bool_or("early").over(session_window), "times_run_backwards"
    )
    return (
        stop_times.filter("arrival_ms IS NOT NULL")
        .join(_filter_located_stops(stops), "stop_id", "left_semi")
        .withColumn(
            "early",
            col("arrival_ms")
            < lag("departure_ms").over(session_window.orderBy("stop_no")),
        )
        .withColumns(
            {
                "fault": fault,
                "service_date": F.min(utc_date("arrival_ms")).over(session_window),
            }
        )
        .drop("early")
    )


def build_feed_tables(
    validated_times: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
    shape_points: DataFrame,
    agency_url: str,
) -> dict[str, DataFrame]:
    """Build one DataFrame per GTFS file. Shapes reuse their route's ID, and each date has its own service ID."""
    feed_routes = routes.select(
        "route_id",
        expr("coalesce(ag, 'unknown') AS agency_id"),
        _name_or_id("route_id").alias("route_short_name"),
        lit(_BUS).alias("route_type"),
    )
    agency_columns = {
        "agency_name": col("agency_id"),
        "agency_url": lit(agency_url),
        "agency_timezone": lit("UTC"),
    }
    shapes = shape_points.selectExpr(
        "route_id AS shape_id",
        "latitude AS shape_pt_lat",
        "longitude AS shape_pt_lon",
        "point_no AS shape_pt_sequence",
    )
    route_shape_ids = shape_points.filter("point_no = 1").selectExpr(
        "route_id", "route_id AS shape_id"
    )
    trip_stop_times = validated_times.filter("fault IS NULL").selectExpr(
        "*",
        f"{_TRIP_ID} AS trip_id",
        "replace(string(service_date), '-', '') AS service_id",
    )
    dates = trip_stop_times.selectExpr(
        "service_id", "int(service_id) AS date", f"{_SERVICE_ADDED} AS exception_type"
    )
    return {
        "agency": feed_routes.select("agency_id")
        .distinct()
        .withColumns(agency_columns),
        "stops": _filter_located_stops(stops)
        .withColumn("stop_name", _name_or_id("stop_id"))
        .selectExpr(
            "stop_id", "stop_name", "lat_stop AS stop_lat", "lon_stop AS stop_lon"
        ),
        "routes": feed_routes,
        "shapes": shapes,
        "trips": trip_stop_times.select("route_id", "service_id", "trip_id")
        .distinct()
        .join(route_shape_ids, "route_id", "left"),
        "stop_times": trip_stop_times.select(
            "trip_id",
            _format_service_time("arrival_ms").alias("arrival_time"),
            _format_service_time("departure_ms").alias("departure_time"),
            "stop_id",
            col("stop_no").alias("stop_sequence"),
            expr("int(basis = 'observed') AS timepoint"),
        ),
        "calendar_dates": dates.distinct(),
    }


def find_feed_exclusions(
    validated_times: DataFrame, sessions: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the ``kind``, ``id`` and ``reason`` for each session and stop excluded from the feed."""
    reason = """CASE WHEN route_id IS NULL THEN 'unknown_route'
                     WHEN timed IS NULL THEN 'no_timed_stop' ELSE fault END AS reason"""
    session_reasons = (
        sessions.join(routes.select("route_id"), expr("routeid = route_id"), "left")
        .join(
            validated_times.selectExpr(
                *SESSION_KEY, "fault", "true AS timed"
            ).distinct(),
            list(SESSION_KEY),
            "left",
        )
        .selectExpr("'session' AS kind", f"{_TRIP_ID} AS id", reason)
    )
    invalid_stops = stops.filter(
        ~is_valid_position("lat_stop", "lon_stop").eqNullSafe(True)
    )
    return session_reasons.filter("reason IS NOT NULL").union(
        invalid_stops.selectExpr("'stop'", "stop_id", "'bad_position'")
    )


def build_timetable(feed: dict[str, DataFrame]) -> DataFrame:
    """Join each stop time in a feed to its service date, route, stop and shape point count."""
    shape_point_counts = feed["shapes"].groupBy("shape_id").count()
    trips = (
        feed["trips"]
        .join(feed["calendar_dates"], "service_id")
        .join(feed["routes"].join(feed["agency"], "agency_id"), "route_id")
        .join(shape_point_counts, "shape_id", "left")
        .withColumn(
            "service_date",
            expr("make_date(date div 10000, date div 100 % 100, date % 100)"),
        )
        .withColumn("shape_points", expr("coalesce(count, 0)"))
    )
    return (
        feed["stop_times"]
        .join(trips, "trip_id")
        .join(feed["stops"], "stop_id")
        .select(
            "trip_id",
            "stop_sequence",
            "service_date",
            "agency_id",
            "route_id",
            "route_short_name",
            "stop_id",
            "stop_name",
            "stop_lat",
            "stop_lon",
            "arrival_time",
            "departure_time",
            "timepoint",
            "shape_points",
        )
    )


def _filter_located_stops(stops: DataFrame) -> DataFrame:
    return stops.filter(is_valid_position("lat_stop", "lon_stop"))


def _name_or_id(id_column: str) -> Column:
    return coalesce(translate("name", "\t\r\n", "   "), id_column)


def _format_service_time(ms_column: str) -> Column:
    """Format a timestamp as HH:MM:SS since the start of ``service_date``. Hours may exceed 23."""
    seconds = f"(({ms_column} - unix_date(service_date) * {DAY_MS}L) div {SECOND_MS})"
    return expr(
        f"format_string('%02d:%02d:%02d', {seconds} div 3600, {seconds} div 60 % 60, {seconds} % 60)"
    )
