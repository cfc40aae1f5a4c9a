"""Reconstruct each session's actual trip, stop by stop.

A session lasts at most a day and its calls at the same stop are at least five minutes apart, so the row
count per session is bounded by the length of its route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, lag, row_number

from kerbside.functions.clock import MINUTE_MS, floor_div_sql
from kerbside.operators.intervals import overlap_join
from kerbside.plans.routes import explode_route_stops, stop_pairs
from kerbside.plans.sessions import SESSION_KEY

TRIP_KEY = [*SESSION_KEY, "route_id"]


def join_session_calls(sessions: DataFrame, calls: DataFrame) -> DataFrame:
    """Join each session to the stop calls of the same vehicle and route that overlap it in time."""
    matched = overlap_join(
        calls.withColumnRenamed("vehicle_no", "userid"),
        sessions.withColumnRenamed("routeid", "route_id"),
        ["userid", "route_id"],
        ("arrival_ms", "departure_ms"),
        ("sessionstarttime", "sessionendtime"),
    )
    return matched.select(*TRIP_KEY, "stop_id", "arrival_ms", "departure_ms")


def observed_stops(
    sessions: DataFrame, calls: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the calls that match a ``stop_no``: the k-th call at a stop matches its k-th occurrence in the route."""
    stop_occurrences = explode_route_stops(routes).withColumn(
        "turn",
        row_number().over(Window.partitionBy("route_id", "stop_id").orderBy("stop_no")),
    )
    return (
        join_session_calls(sessions, calls)
        .withColumn(
            "turn",
            row_number().over(
                Window.partitionBy(*SESSION_KEY, "stop_id").orderBy("arrival_ms")
            ),
        )
        .join(stop_occurrences, ["route_id", "stop_id", "turn"])
        .select(
            *TRIP_KEY, "stop_no", "stop_id", "route_stops", "arrival_ms", "departure_ms"
        )
    )


def interpolate_stop_times(
    sessions: DataFrame, observed: DataFrame, routes: DataFrame
) -> DataFrame:
    """Build each session's full timetable, interpolating times between observed stops."""
    planned_stops = sessions.selectExpr(*SESSION_KEY, "routeid AS route_id").join(
        explode_route_stops(routes), "route_id"
    )
    observed_times = observed.selectExpr(
        *SESSION_KEY, "stop_no", "struct(stop_no, arrival_ms, departure_ms) AS seen"
    )
    window_sql = "(seen) IGNORE NULLS OVER (PARTITION BY userid, sessionstarttime ORDER BY stop_no)"
    estimate_sql = "behind.departure_ms + " + floor_div_sql(
        "(ahead.arrival_ms - behind.departure_ms) * (stop_no - behind.stop_no)",
        "ahead.stop_no - behind.stop_no",
    )
    return (
        planned_stops.join(observed_times, [*SESSION_KEY, "stop_no"], "left")
        .selectExpr("*", f"lag{window_sql} AS behind", f"lead{window_sql} AS ahead")
        .selectExpr("*", f"{estimate_sql} AS estimate_ms")
        .selectExpr(
            *TRIP_KEY,
            "stop_no",
            "stop_id",
            """CASE WHEN seen IS NOT NULL THEN 'observed'
                    WHEN estimate_ms IS NOT NULL THEN 'interpolated' ELSE 'unknown' END AS basis""",
            "coalesce(seen.arrival_ms, estimate_ms) AS arrival_ms",
            "coalesce(seen.departure_ms, estimate_ms) AS departure_ms",
        )
    )


def compute_run_times(observed: DataFrame) -> DataFrame:
    """Compute each trip's run time from its first to last observed stop, and flag trips spanning the full route."""
    return (
        observed.groupBy(*TRIP_KEY, "route_stops")
        .agg(
            expr("int(count(*)) AS observed_stops"),
            F.min("stop_no").alias("first_stop_no"),
            F.max("stop_no").alias("last_stop_no"),
            expr(
                "max_by(arrival_ms, stop_no) - min_by(departure_ms, stop_no) AS run_ms"
            ),
        )
        .filter("observed_stops >= 2")
        .selectExpr(
            "* EXCEPT (run_ms)",
            f"IF(run_ms > 0, run_ms / {MINUTE_MS}, NULL) AS run_minutes",
            "run_ms > 0 AND first_stop_no = 1 AND last_stop_no = route_stops AS complete",
        )
    )


def compute_origin_destination_times(observed: DataFrame) -> DataFrame:
    """Compute ride time statistics for each origin-destination pair on a route.

    Pairs are exploded from one row per trip and partially aggregated, so only the aggregates are shuffled.
    """
    stops_agg = expr(
        "sort_array(collect_list(struct(stop_no, stop_id, arrival_ms, departure_ms))) AS stops"
    )
    return (
        observed.groupBy(*TRIP_KEY)
        .agg(stops_agg)
        .selectExpr("route_id", "stops", "posexplode(stops) AS (place, boarding)")
        .selectExpr(
            "route_id",
            "boarding",
            "explode(slice(stops, place + 2, size(stops))) AS alighting",
        )
        .selectExpr(
            "route_id",
            "boarding.stop_no AS origin_no",
            "alighting.stop_no AS destination_no",
            "boarding.stop_id AS origin",
            "alighting.stop_id AS destination",
            f"(alighting.arrival_ms - boarding.departure_ms) / {MINUTE_MS} AS minutes",
        )
        .filter("minutes > 0")
        .groupBy("route_id", "origin_no", "destination_no", "origin", "destination")
        .agg(
            count("*").alias("rides"),
            F.min("minutes").alias("min_minutes"),
            avg("minutes").alias("mean_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def count_missed_stops(observed: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the trips that passed each route stop, and how many of them were not observed there."""
    stop_keys = ["route_id", "stop_no"]
    stop_ranges = observed.groupBy(*TRIP_KEY).agg(
        F.min("stop_no").alias("first"), F.max("stop_no").alias("last")
    )
    passed_stops = stop_ranges.selectExpr(
        "route_id",
        "explode(sequence(first, last)) AS stop_no",
        "1 AS passed",
        "1 AS missed",
    )
    counts = (
        passed_stops.unionByName(
            observed.selectExpr(*stop_keys, "0 AS passed", "-1 AS missed")
        )
        .groupBy(*stop_keys)
        .agg(F.sum("passed").alias("passed"), F.sum("missed").alias("missed"))
    )
    return (
        explode_route_stops(routes)
        .join(counts, stop_keys, "left")
        .fillna(0, ["passed", "missed"])
        .selectExpr(
            *stop_keys,
            "stop_id",
            "passed",
            "missed",
            "try_divide(missed, passed) AS missed_share",
        )
    )


def find_wrong_direction_sessions(
    sessions: DataFrame, calls: DataFrame, routes: DataFrame
) -> DataFrame:
    """Find sessions with more backward than forward moves relative to their route's stop order."""
    directions = (
        stop_pairs(routes)
        .selectExpr(
            "route_id",
            "stack(2, source, destination, true, destination, source, false)",
        )
        .toDF("route_id", "behind", "stop_id", "ahead")
        .groupBy("route_id", "behind", "stop_id")
        .agg(expr("bool_or(ahead) AS forward"), expr("bool_or(NOT ahead) AS backward"))
    )
    arrival_window = Window.partitionBy(*SESSION_KEY).orderBy("arrival_ms", "stop_id")
    return (
        join_session_calls(sessions, calls)
        .withColumn("behind", lag("stop_id").over(arrival_window))
        .join(directions, ["route_id", "behind", "stop_id"])
        .groupBy(*TRIP_KEY)
        .agg(
            count_if("forward").alias("forward_moves"),
            count_if("backward").alias("backward_moves"),
        )
        .filter("backward_moves > forward_moves")
    )
