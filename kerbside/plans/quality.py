"""Cross-source data quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    upper,
    when,
)

from kerbside.functions.clock import utc_date
from kerbside.functions.geo import is_valid_position, round_km_to_metre
from kerbside.operators.intervals import overlap_join
from kerbside.operators.joins import broadcast_if_small, with_pushdown_barrier
from kerbside.operators.nearest import NearbyStops
from kerbside.plans.routes import explode_route_stops
from kerbside.plans.sessions import (
    SESSION_COLUMNS,
    build_session_interval_join,
    is_valid_session,
    merge_service_spans,
)
from kerbside.plans.visits import AT_STOP_KM, is_at_stop

# 2 ** 15 registers give a standard error of 0.6% in at most 32 KiB.
_SKETCH_BITS = 15
_SKETCH_COLUMNS = {
    "vehicles": ["vehicle_no"],
    "reports": ["vehicle_no", "timestamp"],
    "positions": ["latitude", "longitude"],
}


def find_orphan_ids(
    dispatch: DataFrame, pings: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Find IDs present in one source but missing from another. IDs are aggregated before joining."""

    def count_by_id(df: DataFrame, column: str) -> DataFrame:
        return (
            df.selectExpr(f"{column} AS id")
            .dropna()
            .groupBy("id")
            .agg(count("*").alias("occurrences"))
        )

    def find_unmatched_ids(
        left: DataFrame,
        right: DataFrame,
        left_only_label: str,
        right_only_label: str | None,
    ) -> DataFrame:
        return (
            left.toDF("id", "ours")
            .join(right.toDF("id", "theirs"), "id", "full")
            .select(
                when(isnull("theirs"), left_only_label)
                .when(isnull("ours"), right_only_label)
                .alias("problem"),
                "id",
                coalesce("ours", "theirs").alias("occurrences"),
            )
            .filter("problem IS NOT NULL")
        )

    unlocated_stops = stops.filter(
        ~is_valid_position("lat_stop", "lon_stop").eqNullSafe(True)
    )
    problems = [
        find_unmatched_ids(
            count_by_id(dispatch, "routeid"),
            count_by_id(routes, "route_id"),
            "unknown_route",
            None,
        ),
        find_unmatched_ids(
            count_by_id(dispatch, "userid"),
            count_by_id(pings, "vehicle_no"),
            "silent_vehicle",
            "undispatched_vehicle",
        ),
        find_unmatched_ids(
            count_by_id(explode_route_stops(routes), "stop_id"),
            count_by_id(stops, "stop_id"),
            "unknown_stop",
            "unserved_stop",
        ),
        count_by_id(unlocated_stops, "stop_id").withColumn(
            "problem", lit("unplaced_stop")
        ),
    ]
    return reduce(DataFrame.unionByName, problems)


def find_misspelt_vehicle_ids(dispatch: DataFrame, pings: DataFrame) -> DataFrame:
    """Find vehicle IDs that differ from a more common one only in case, spaces or punctuation.

    ``likely_id`` is the spelling with the most pings. Ties are broken by most sessions, then lowest ID.
    """
    id_counts = (
        pings.selectExpr("vehicle_no AS id", "true AS is_ping")
        .union(dispatch.selectExpr("userid", "false"))
        .groupBy("id")
        .agg(
            expr("count_if(is_ping) AS pings"),
            expr("count_if(NOT is_ping) AS sessions"),
        )
    )
    normalized_id = upper(regexp_replace("id", r"[^\p{L}\p{N}]", ""))
    spellings = (
        with_pushdown_barrier(id_counts)
        .withColumn("plate", normalized_id)
        .filter("plate != ''")
    )
    canonical_ids = spellings.groupBy("plate").agg(
        expr("min_by(id, struct(-pings, -sessions, id)) AS likely_id")
    )
    return (
        spellings.join(canonical_ids, "plate")
        .filter("id != likely_id")
        .select("id", "likely_id", "pings", "sessions")
    )


def compute_ping_funnel(
    dispatch: DataFrame, pings: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count the pings that pass each stage of visit detection, per landing date. Each ping counts once."""
    interval_join = build_session_interval_join("timestamp")
    service_spans = merge_service_spans(
        interval_join.file(dispatch.select(*SESSION_COLUMNS), pings), ["userid"]
    )
    nearby_stops = NearbyStops(stops.drop("name"), AT_STOP_KM)
    pings_with_stops = nearby_stops.nearest_or_null(pings).withColumn(
        "distance", round_km_to_metre("km")
    )
    is_readable = expr(
        "vehicle_no IS NOT NULL AND timestamp IS NOT NULL"
    ) & is_valid_position("latitude", "longitude")
    is_in_session = is_readable & isnotnull("userid")
    return (
        interval_join.match(pings_with_stops, broadcast_if_small(service_spans), "left")
        .groupBy(utc_date("unix_millis(landed_at)").alias("landing_date"))
        .agg(
            count("*").alias("pings"),
            count_if(is_readable).alias("readable"),
            count_if(is_in_session).alias("in_session"),
            count_if(is_in_session & is_at_stop()).alias("at_stop"),
        )
    )


def reconcile_dispatch_files(file_rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Match each distinct valid trip in the manually submitted files to the best session of the same bus.

    A session must cover at least half of the trip. Sessions on the same route are preferred, followed by
    the largest overlap. ``verdict`` is "known", "other_route" or "missing".
    """
    trips = with_pushdown_barrier(
        file_rows.filter(is_valid_session())
        .groupBy(*SESSION_COLUMNS)
        .agg(count("*").alias("lines"))
    )
    span_columns = ("sessionstarttime", "sessionendtime")
    # Wrap the route in a struct to make the join key null-safe.
    route_key = struct("routeid")
    join_keys = ["userid", *span_columns, "route"]
    known_sessions = sessions.select(*SESSION_COLUMNS).toDF(
        "userid", "known_start", "known_end", "known_route"
    )
    best_matches = (
        overlap_join(
            trips.withColumn("route", route_key),
            known_sessions,
            ["userid"],
            span_columns,
            ("known_start", "known_end"),
        )
        .selectExpr(
            "*",
            "least(sessionendtime, known_end) - greatest(sessionstarttime, known_start) AS shared_ms",
        )
        .filter("2 * shared_ms >= sessionendtime - sessionstarttime")
        .groupBy(*join_keys)
        .agg(
            expr(
                "max(struct(routeid <=> known_route AS same_route, shared_ms, known_start, known_route)) AS best"
            )
        )
    )
    verdict_sql = """CASE WHEN best IS NULL THEN 'missing'
                      WHEN best.same_route THEN 'known' ELSE 'other_route' END AS verdict"""
    reconciled_trips = trips.withColumn("route", route_key).join(
        best_matches, join_keys, "left"
    )
    return reconciled_trips.selectExpr(
        *trips.columns, "best.known_start", "best.known_route", verdict_sql
    )


def build_daily_sketches(pings: DataFrame) -> DataFrame:
    """Return the ping count and mergeable HyperLogLog sketches of distinct values per landing date."""

    def build_sketch_sql(columns: list[str]) -> str:
        not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"hll_sketch_agg(IF({not_null_sql}, xxhash64({', '.join(columns)}), NULL), {_SKETCH_BITS})"

    return (
        with_pushdown_barrier(pings)
        .groupBy(utc_date("unix_millis(landed_at)").alias("landing_date"))
        .agg(
            count("*").alias("pings"),
            *(
                expr(build_sketch_sql(columns)).alias(name)
                for name, columns in _SKETCH_COLUMNS.items()
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and overall distinct counts from the output of ``build_daily_sketches``."""
    daily_counts = sketches.selectExpr(
        "string(landing_date) AS period",
        "pings",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in _SKETCH_COLUMNS),
    )
    overall_counts = sketches.selectExpr(
        "'all'",
        "coalesce(sum(pings), 0)",
        *(f"hll_sketch_estimate(hll_union_agg({name}))" for name in _SKETCH_COLUMNS),
    )
    return daily_counts.union(overall_counts)
