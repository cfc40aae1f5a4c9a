"""Stop-level service metrics. A *call* is one stay of a bus at a stop on its route, from arrival to departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    last,
    least,
)

from kerbside.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    period_index,
    utc_date,
    utc_hour,
)
from kerbside.operators.ordered import with_adjacent_rows, with_previous_row_within
from kerbside.operators.spans import merge_hourly_spans, merge_spans
from kerbside.plans.routes import get_served_stops, get_terminals
from kerbside.plans.sessions import merge_service_spans

CALL_KEY = ["vehicle_no", "route_id", "stop_id"]
MAX_PAUSE_MS = 300 * SECOND_MS
MAX_RIDE_MS = 30 * MINUTE_MS
_SINGLE_PING_SPAN_EXPRS = (
    "timestamp AS start_ms",
    "timestamp AS end_ms",
    "1L AS pings",
)


def sightings(
    stop_pings: DataFrame, hourly_sessions: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the distinct vehicle, route, stop and ``timestamp`` of visits to stops on the vehicle's route.

    ``stop_pings`` comes from a ``StopFinder`` and ``hourly_sessions`` from ``bucket_sessions_by_hour``.

    A shared vehicle number has many concurrent sessions, so its visits grow as pings times sessions.
    Merging sessions and adding the stop to the join key avoids that fan-out. Pings are
    shuffled once, as sets of timestamps per vehicle, stop and ``hour_no``; that partitioning is then
    reused by both the join and ``build_stop_calls``.
    """
    expected_stops = (
        merge_service_spans(hourly_sessions, ["userid", "routeid"])
        .withColumnsRenamed({"userid": "vehicle_no", "routeid": "route_id"})
        .join(get_served_stops(routes), "route_id")
    )
    return (
        stop_pings.groupBy(
            "vehicle_no", "stop_id", period_index("timestamp", HOUR_MS).alias("hour_no")
        )
        .agg(collect_set("timestamp").alias("timestamps"))
        .join(expected_stops, ["vehicle_no", "stop_id", "hour_no"])
        .withColumn("timestamp", explode("timestamps"))
        .filter("timestamp BETWEEN sessionstarttime AND sessionendtime")
        .select(*CALL_KEY, "hour_no", "timestamp")
    )


def build_stop_calls(stop_sightings: DataFrame) -> DataFrame:
    """Sessionise ``sightings`` into calls, starting a new call after a gap of more than five minutes."""
    spans = stop_sightings.selectExpr(*CALL_KEY, "hour_no", *_SINGLE_PING_SPAN_EXPRS)
    return _spans_to_calls(
        merge_hourly_spans(spans, CALL_KEY, MAX_PAUSE_MS, {"pings": "sum"})
    )


def extend_calls(calls: DataFrame, new_sightings: DataFrame) -> DataFrame:
    """Update calls incrementally with new ``sightings``, which may create, extend or merge calls."""
    existing_spans = calls.selectExpr(
        *CALL_KEY, "arrival_ms AS start_ms", "departure_ms AS end_ms", "pings"
    )
    spans = new_sightings.selectExpr(*CALL_KEY, *_SINGLE_PING_SPAN_EXPRS).union(
        existing_spans
    )
    return _spans_to_calls(merge_spans(spans, CALL_KEY, MAX_PAUSE_MS, {"pings": "sum"}))


def _spans_to_calls(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        *CALL_KEY, "start_ms AS arrival_ms", "end_ms AS departure_ms", "pings"
    )


def rides(calls: DataFrame) -> DataFrame:
    """Pair consecutive calls per vehicle and route into rides, keeping those with a plausible duration."""
    return (
        with_adjacent_rows(
            calls.drop("pings"), ["vehicle_no", "route_id"], ["arrival_ms", "stop_id"]
        )
        .selectExpr("*", "previous.stop_id AS source", "stop_id AS destination")
        .select(
            "vehicle_no",
            "route_id",
            "source",
            "destination",
            "previous.departure_ms",
            "arrival_ms",
        )
        .filter(f"arrival_ms - departure_ms BETWEEN 1 AND {MAX_RIDE_MS}")
    )


def compute_dwell_times(calls: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate dwell times by stop and hour of day, excluding layovers at each route's own terminals."""
    dwell_seconds = expr(f"(departure_ms - arrival_ms) / {SECOND_MS}")
    return (
        calls.join(get_terminals(routes), ["route_id", "stop_id"], "left_anti")
        .groupBy("stop_id", utc_hour("arrival_ms").alias("hour_of_day"))
        .agg(
            count("*").alias("calls"),
            expr("count_if(pings = 1) AS single_ping_calls"),
            avg(dwell_seconds).alias("mean_seconds"),
            F.max(dwell_seconds).alias("max_seconds"),
        )
    )


def compute_headways(calls: DataFrame, max_headway_ms: int = HOUR_MS) -> DataFrame:
    """Compute headways and the expected wait of a randomly arriving passenger, per route, stop and date."""
    arrivals = calls.select(*CALL_KEY, "arrival_ms")
    return (
        with_previous_row_within(
            arrivals,
            ["route_id", "stop_id"],
            ["arrival_ms", "vehicle_no"],
            max_headway_ms,
        )
        .selectExpr("*", f"(arrival_ms - previous.arrival_ms) / {MINUTE_MS} AS minutes")
        .groupBy("route_id", "stop_id", utc_date("arrival_ms").alias("service_date"))
        .agg(
            count("*").alias("headways"),
            avg("minutes").alias("mean_minutes"),
            F.max("minutes").alias("max_minutes"),
            expr(
                "try_divide(sum(minutes * minutes), 2 * sum(minutes)) AS expected_wait_minutes"
            ),
        )
    )


def detect_bunching(calls: DataFrame, within_ms: int = 120 * SECOND_MS) -> DataFrame:
    """Find pairs of buses that arrived at a stop within ``within_ms`` of each other, per route and date."""
    time_bucket = period_index("arrival_ms", within_ms)
    leaders = calls.withColumn(
        "slot", explode(array(time_bucket, time_bucket + 1))
    ).selectExpr(
        "route_id", "stop_id", "slot", "vehicle_no AS leader", "arrival_ms AS at_ms"
    )
    return (
        calls.withColumn("slot", time_bucket)
        .join(leaders, ["route_id", "stop_id", "slot"])
        .filter(f"leader != vehicle_no AND arrival_ms - at_ms <= {within_ms}")
        .filter("at_ms < arrival_ms OR at_ms = arrival_ms AND leader < vehicle_no")
        .groupBy(
            "route_id",
            utc_date("at_ms").alias("service_date"),
            least("leader", "vehicle_no").alias("vehicle_a"),
            greatest("leader", "vehicle_no").alias("vehicle_b"),
        )
        .agg(
            count("*").alias("meetings"),
            count_distinct("stop_id").alias("stops"),
            F.min("at_ms").alias("first_ms"),
            F.max("at_ms").alias("last_ms"),
            expr("min(arrival_ms - at_ms) AS least_gap_ms"),
        )
    )


def compute_transfer_waits(
    calls: DataFrame, max_wait_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Compute the wait from an arrival to another route's next departure, per stop and route pair.

    This is an as-of join. Each arrival is unioned once with the departures of each route leaving around
    that time, and a window function finds its connection. This avoids joining it to every departure.
    """
    partition_keys = ["stop_id", "to_route", "slot"]
    latest_first = Window.partitionBy(*partition_keys).orderBy(
        desc("at_ms"), asc_nulls_first("from_route"), "vehicle_no"
    )
    current_and_later = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    time_bucket = period_index("at_ms", max_wait_ms)

    departures = calls.selectExpr(
        "stop_id", "route_id AS to_route", "vehicle_no", "departure_ms AS at_ms"
    ).withColumn("slot", explode(array(time_bucket - 1, time_bucket)))
    arrivals = (
        calls.selectExpr(
            "stop_id", "route_id AS from_route", "vehicle_no", "arrival_ms AS at_ms"
        )
        .withColumn("slot", time_bucket)
        .join(departures.select(*partition_keys).distinct(), ["stop_id", "slot"])
        .filter("from_route != to_route")
    )
    departure = expr("IF(from_route IS NULL, struct(at_ms, vehicle_no), NULL)")
    other_vehicle_departure_ms = expr(
        "IF(from_route IS NULL AND next.vehicle_no != vehicle_no, next.at_ms, NULL)"
    )
    waits = (
        arrivals.unionByName(departures, allowMissingColumns=True)
        .withColumn(
            "next",
            last(departure, True).over(
                latest_first.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "next_other_ms",
            last(other_vehicle_departure_ms, True).over(current_and_later),
        )
        .selectExpr(
            "*",
            "IF(next.vehicle_no = vehicle_no, next_other_ms, next.at_ms) - at_ms AS wait_ms",
        )
        .filter(f"from_route IS NOT NULL AND wait_ms <= {max_wait_ms}")
        .groupBy("stop_id", "from_route", "to_route")
        .agg(
            count("*").alias("connections"),
            expr(f"avg(wait_ms) / {MINUTE_MS} AS mean_wait_minutes"),
            expr(f"max(wait_ms) / {MINUTE_MS} AS max_wait_minutes"),
        )
    )
    arrival_counts = calls.groupBy("stop_id", col("route_id").alias("from_route")).agg(
        count("*").alias("arrivals")
    )
    return waits.join(arrival_counts, ["stop_id", "from_route"]).select(
        *waits.columns[:3], "arrivals", *waits.columns[3:]
    )
