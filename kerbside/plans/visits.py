"""Match pings to stops. A *visit* is an in-session ping whose nearest stop is within the at-stop radius."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    struct,
)

from kerbside.functions.clock import utc_hour_parts, to_local_timestamp
from kerbside.functions.geo import is_valid_position, round_km_to_metre
from kerbside.operators.intervals import PreparedJoin
from kerbside.operators.nearest import NearbyStops, nearest_stop, flag_uncertain_matches
from kerbside.operators.sieve import KeyBloomFilter
from kerbside.plans.sessions import (
    SESSION_COLUMNS,
    build_session_interval_join,
    bucket_sessions_by_hour,
    prepare_session_join,
)
from kerbside.session import run_concurrently

AT_STOP_KM = 0.03
_KM_PER_METRE = 0.001
_STOP_COLUMNS = ("stop_id", "name", "lat_stop", "lon_stop")


def is_at_stop(radius_km: float = AT_STOP_KM) -> Column:
    """Check whether ``distance`` (km, rounded to the metre) is below the radius. Null gives false."""
    return expr(f"coalesce(distance < {radius_km}D, false)")


def with_nearest_stop(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the nearest stop and the ``distance`` to it to every ping."""
    return _with_distance(nearest_stop(pings, stops))


class StopFinder:
    """Finds the rows of ``with_nearest_stop`` within the at-stop radius, using a radius-limited search."""

    def __init__(self, stops: DataFrame, radius_km: float = AT_STOP_KM):
        self._radius_km = radius_km
        self._nearby = NearbyStops(stops, radius_km + _KM_PER_METRE)

    def pings_at_stops(self, pings: DataFrame) -> DataFrame:
        return _with_distance(self._nearby.nearest(pings)).filter(
            is_at_stop(self._radius_km)
        )


def match_session_pings_to_stops(
    dispatch: DataFrame, pings: DataFrame, stops: DataFrame
) -> DataFrame:
    """Left join each session row to its pings and their nearest stops, keeping sessions without pings."""

    def prepare_join() -> tuple[PreparedJoin, DataFrame]:
        session_join = prepare_session_join(dispatch, pings)
        return session_join, session_join.unmatched()

    (session_join, unmatched_sessions), ping_stops = run_concurrently(
        pings.sparkSession, prepare_join, lambda: with_nearest_stop(pings, stops)
    )
    joined = session_join.match(ping_stops).unionByName(
        unmatched_sessions, allowMissingColumns=True
    )
    return joined.selectExpr(
        *SESSION_COLUMNS[1:],
        "longitude",
        "latitude",
        "timestamp",
        "vehicle_no",
        *stops.columns,
        "distance",
    )


def split_stable_and_stale_matches(
    matches: DataFrame, stops: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``match_session_pings_to_stops`` rows by whether they are certain to keep their stop given new ``stops``.

    Stable rows come first and have the output schema of ``rematched``; the rest have its input schema.
    """
    flagged_matches = flag_uncertain_matches(matches, stops.select(*_STOP_COLUMNS))
    stable_matches = flagged_matches.filter("NOT in_doubt").withColumn(
        "old", struct(*_STOP_COLUMNS, "distance")
    )
    return stable_matches.drop("in_doubt"), flagged_matches.filter("in_doubt").drop(
        "in_doubt"
    )


def rematched(matches: DataFrame, stops: DataFrame) -> DataFrame:
    """Rematch ``match_session_pings_to_stops`` rows to new ``stops``, keeping the previous match in the ``old`` struct."""
    match_columns = (*_STOP_COLUMNS, "distance")
    return with_nearest_stop(
        matches.withColumn("old", struct(*match_columns)).drop(*match_columns),
        stops.select(*_STOP_COLUMNS),
    )


def summarise_match_changes(
    matches: DataFrame, radius_km: float = AT_STOP_KM
) -> DataFrame:
    """Count ``rematched`` rows, rows with any changed stop column, and visits before and after, per old and new stop."""
    unchanged_sql = " AND ".join(f"{name} <=> old.{name}" for name in _STOP_COLUMNS)
    return (
        matches.filter("old.distance IS NOT NULL OR distance IS NOT NULL")
        .groupBy(
            col("old.stop_id").alias("old_stop_id"), col("stop_id").alias("new_stop_id")
        )
        .agg(
            count("*").alias("pings"),
            count_if(~expr(unchanged_sql)).alias("changed_pings"),
            count_if(col("old.distance") < radius_km).alias("visits_before"),
            count_if(is_at_stop(radius_km)).alias("visits_after"),
        )
    )


def find_session_pings_at_stops(
    dispatch: DataFrame,
    pings: DataFrame,
    stops: DataFrame,
    radius_km: float = AT_STOP_KM,
) -> DataFrame:
    """Return the at-stop rows of ``match_session_pings_to_stops``, filtering pings before the session join."""
    session_join, stop_finder = run_concurrently(
        pings.sparkSession,
        lambda: prepare_session_join(dispatch, pings),
        lambda: StopFinder(stops, radius_km),
    )
    return session_join.match(stop_finder.pings_at_stops(pings)).drop("userid")


def counted_visits(
    at_stop_pings: DataFrame,
    hourly_sessions: DataFrame,
    key_filter: KeyBloomFilter | None = None,
) -> DataFrame:
    """Return one row per at-stop ping and ``routeid``, with its visit count on that route as ``copies``.

    The inputs come from ``StopFinder`` and ``bucket_sessions_by_hour``. Counting avoids the
    pings-times-sessions row explosion for shared vehicle numbers.
    """
    projected_pings = at_stop_pings.selectExpr(
        "stop_id", "vehicle_no", "timestamp AS timestamp_val"
    )
    return build_session_interval_join("timestamp_val").count(
        projected_pings, hourly_sessions, ["routeid"], key_filter
    )


def segment_visits(
    at_stop_pings: DataFrame, hourly_sessions: DataFrame, stop_pairs: DataFrame
) -> DataFrame:
    """Return ``counted_visits`` at the endpoints of their route's ``stop_pairs``, plus Bloom filter false positives.

    Without the filter, a shared vehicle number's pings would count on every route it is dispatched on,
    although most are far from that route's stops.
    """
    endpoints = stop_pairs.selectExpr(
        "route_id AS routeid", "explode(array(source, destination)) AS stop_id"
    )
    return counted_visits(at_stop_pings, hourly_sessions, KeyBloomFilter(endpoints))


def get_visits_by_hour(
    ping_stops: DataFrame, radius_km: float = AT_STOP_KM
) -> DataFrame:
    """Filter ``match_session_pings_to_stops`` rows to visits and add their UTC year, month, day and hour."""
    return ping_stops.filter(col("distance") < radius_km).select(
        col("timestamp").alias("timestamp_val"),
        "stop_id",
        "name",
        "distance",
        "routeid",
        "vehicle_no",
        lit(True).alias("is_stop"),
        *utc_hour_parts("timestamp"),
    )


def get_visits_in_local_time(
    ping_stops: DataFrame, time_zone: str, radius_km: float = AT_STOP_KM
) -> DataFrame:
    """Filter ``match_session_pings_to_stops`` rows to visits, with their session and local time in ``time_zone``."""
    local_visits = ping_stops.filter(col("distance") < radius_km).withColumn(
        "clock", to_local_timestamp("timestamp", time_zone)
    )
    time_part_exprs = (
        f"{part}(clock) AS local_{part}"
        for part in ("year", "month", "day", "hour", "minute")
    )
    return local_visits.selectExpr(
        *SESSION_COLUMNS[1:],
        "vehicle_no",
        "timestamp",
        "stop_id",
        "name",
        *time_part_exprs,
    )


def compute_radius_sensitivity(
    dispatch: DataFrame,
    pings: DataFrame,
    stops: DataFrame,
    radii_m: Sequence[int] = (10, 20, 30, 50, 75, 100),
) -> DataFrame:
    """Count the visits and distinct stops per route for each candidate at-stop radius.

    ``share`` is relative to all in-session pings that have a nearest stop. Beyond the largest radius it
    does not matter which stop is nearest, so the search is limited to that radius.
    """
    has_valid_stops = not stops.filter(
        is_valid_position("lat_stop", "lon_stop")
    ).isEmpty()
    nearby_stops = NearbyStops(stops.drop("name"), max(radii_m) * _KM_PER_METRE)
    ping_stops = nearby_stops.nearest_or_null(pings).filter(
        is_valid_position("latitude", "longitude") & has_valid_stops
    )
    distances = ping_stops.selectExpr(
        "vehicle_no", "timestamp", "stop_id", "rint(km * 1000) AS metres"
    )
    histogram = (
        build_session_interval_join("timestamp")
        .count(
            distances,
            bucket_sessions_by_hour(dispatch.filter("routeid IS NOT NULL"), pings),
            ["routeid"],
        )
        .groupBy("routeid", "stop_id", "metres")
        .agg(F.sum("copies").alias("count"))
    )
    return (
        histogram.withColumn("radius_m", explode(lit(list(radii_m))))
        .groupBy("routeid", "radius_m")
        .agg(
            expr("sum(IF(metres < radius_m, count, 0)) AS visits"),
            expr("count(DISTINCT IF(metres < radius_m, stop_id, NULL)) AS stops"),
            expr("sum(IF(metres < radius_m, count, 0)) / sum(count) AS share"),
        )
    )


def find_busiest_stops(visits: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` stops by total visits in ``counted_visits``.

    Counts are exact: partial aggregation with one counter per stop is as cheap as an approximate sketch.
    """
    sort_order = [desc("visits"), asc("stop_id")]
    top_stops = (
        visits.groupBy("stop_id")
        .agg(F.sum("copies").alias("visits"))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_stops.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "stop_id",
        "visits",
    )


def _with_distance(ping_stops: DataFrame) -> DataFrame:
    return ping_stops.withColumn("distance", round_km_to_metre("km")).drop("km")
