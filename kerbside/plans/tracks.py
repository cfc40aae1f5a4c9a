"""Off-route detection, map matching and track simplification.

Fixes are passed to Python in arrays of at most ``fixes_per_part``, regardless of how many a vehicle number
has in an hour. This limit does not affect the results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    expr,
    floor,
    lit,
    row_number,
    struct,
)

from kerbside.functions.clock import HOUR_MS, period_index
from kerbside.functions.geo import KM_PER_DEGREE, haversine_sql
from kerbside.operators import curves
from kerbside.operators.intervals import explode_by_hour
from kerbside.operators.joins import broadcast_if_small, with_pushdown_barrier
from kerbside.plans.pings import PING_COLUMNS
from kerbside.plans.sessions import (
    SESSION_KEY,
    build_session_interval_join,
    merge_service_spans,
)
from kerbside.plans.trips import TRIP_KEY
from kerbside.scratch import checkpoint, checkpoint_with_metrics

FIXES_PER_PART = 250_000

_IN_SESSION = "timestamp BETWEEN sessionstarttime AND sessionendtime"
# A stretch (a contiguous section of an hourly track) is keyed by vehicle and start time.
_STRETCH_KEY = ["vehicle_no", "opens_ms"]


def off_route(
    sessions: DataFrame,
    fixes: DataFrame,
    shapes: DataFrame,
    limit_km: float = 0.1,
    fixes_per_part: int = FIXES_PER_PART,
) -> DataFrame:
    """Count each session's fixes more than ``limit_km`` from its route's shape, and report the maximum offset.

    A fix's offset is computed once per route, even if several sessions of that route contain it.
    """
    hourly_sessions = explode_by_hour(
        _filter_sessions_with_route(sessions), "sessionstarttime", "sessionendtime"
    )
    join_keys = ["userid", "route_id", "hour_no"]
    row_index = (
        row_number().over(Window.partitionBy(*join_keys).orderBy("timestamp")) - 1
    )
    in_service_fixes = (
        build_session_interval_join("timestamp")
        .match(fixes, merge_service_spans(hourly_sessions, join_keys[:2]))
        .withColumn("hour_no", period_index("timestamp", HOUR_MS))
        .withColumn("part", floor(row_index / fixes_per_part))
    )
    offsets = (
        _build_tracks(in_service_fixes, [*join_keys, "part"])
        .join(
            _filter_used_shapes(shapes.filter("size(shape) > 1"), sessions), "route_id"
        )
        .select(
            *join_keys,
            "track.timestamp",
            curves.offsets_from_shape("track", "shape").alias("km"),
        )
    )
    return (
        with_pushdown_barrier(offsets)
        .selectExpr(*join_keys, "inline(arrays_zip(timestamp, km))")
        .join(hourly_sessions, join_keys)
        .filter(_IN_SESSION)
        .groupBy(*TRIP_KEY)
        .agg(
            count("*").alias("fixes"),
            count_if(col("km") > limit_km).alias("off_route_fixes"),
            F.max("km").alias("max_offset_km"),
        )
    )


def map_matched(
    sessions: DataFrame,
    fixes: DataFrame,
    shapes: DataFrame,
    fixes_per_part: int = FIXES_PER_PART,
) -> DataFrame:
    """Match each in-session fix to its route's shape, keeping progress along the shape non-decreasing.

    The optimal match depends on the whole session, but very large sessions are still split into parts.
    The forward pass carries one cost per shape point between parts, and the backward pass carries a
    single point, so the result remains exact. Typical sessions have a single part.
    """
    parts, last_part = _build_session_parts(sessions, fixes, fixes_per_part)
    parts = parts.join(_filter_used_shapes(shapes, sessions), "route_id")

    parts_with_costs = [
        parts.filter("part = 0").withColumn("entering", lit(None).cast("array<double>"))
    ]
    for part in range(1, last_part + 1):
        exit_costs = (
            parts_with_costs[-1]
            .filter("part < last_part")
            .select(
                *SESSION_KEY,
                curves.match_costs("track", "shape", "entering").alias("entering"),
            )
        )
        parts_with_costs.append(
            parts.filter(col("part") == part).join(checkpoint(exit_costs), SESSION_KEY)
        )

    def match_part(part: DataFrame) -> DataFrame:
        offset_sql = haversine_sql(
            "fix.latitude",
            "fix.longitude",
            "shape[index].latitude",
            "shape[index].longitude",
        )
        match_sql = f"""named_struct('timestamp', fix.timestamp, 'point_no', index + 1,
                                  'along_km', shape[index].along_km, 'offset_km', {offset_sql})"""
        with_indexes = part.withColumn(
            "chosen", curves.matched_indexes("track", "shape", "entering", "limit")
        )
        return with_indexes.selectExpr(
            *TRIP_KEY, f"zip_with(track, chosen, (fix, index) -> {match_sql}) AS placed"
        ).selectExpr(
            "*",
            "aggregate(placed, 0D, (km, fix) -> km + fix.offset_km) AS session_cost_km",
        )

    matched = match_part(
        parts_with_costs.pop().withColumn("limit", lit(None).cast("int"))
    )
    if parts_with_costs:
        matched_parts = [checkpoint(matched)]
        for part in reversed(parts_with_costs):
            limits = matched_parts[-1].selectExpr(
                *SESSION_KEY, "placed[0].point_no - 1 AS limit"
            )
            matched_parts.append(
                checkpoint(match_part(part.join(limits, SESSION_KEY, "left")))
            )
        matched = reduce(DataFrame.union, matched_parts)
        session_costs = matched.groupBy(*SESSION_KEY).agg(
            F.sum("session_cost_km").alias("session_cost_km")
        )
        matched = matched.drop("session_cost_km").join(session_costs, SESSION_KEY)
    return matched.selectExpr(
        *TRIP_KEY, "session_cost_km", "inline_outer(placed)"
    ).select(
        *SESSION_KEY,
        "timestamp",
        "route_id",
        "point_no",
        "along_km",
        "offset_km",
        "session_cost_km",
    )


def simplified(
    fixes: DataFrame, tolerance_km: float = 0.025, fixes_per_part: int = FIXES_PER_PART
) -> DataFrame:
    """Simplify each vehicle's hourly tracks so that every dropped fix is within ``tolerance_km`` of the result.

    A track too long for one array is first split using aggregations, at the same fixes where the
    simplification algorithm would split it.
    """
    tolerance_deg = tolerance_km / KM_PER_DEGREE
    max_fixes = max(fixes_per_part, 2)

    def simplify_tracks(tracks: DataFrame) -> DataFrame:
        with_indexes = tracks.withColumn(
            "kept", curves.simplified_indexes("track", tolerance_deg)
        )
        return with_indexes.selectExpr(
            "vehicle_no", "inline(transform(kept, index -> track[index]))"
        ).select(*PING_COLUMNS)

    def build_projection_sql(origin_lat: str) -> str:
        return f"struct(fix.timestamp, fix.latitude, fix.longitude, fix.longitude * cos(radians({origin_lat})) AS east)"

    hourly_fixes = checkpoint(
        fixes.select(
            *PING_COLUMNS,
            (period_index("timestamp", HOUR_MS) * HOUR_MS).alias("opens_ms"),
        )
    )
    track_sizes = hourly_fixes.groupBy(*_STRETCH_KEY).agg(
        expr("count(*) AS fixes"), expr("min_by(latitude, timestamp) AS origin")
    )
    oversized = broadcast_if_small(track_sizes.filter(col("fixes") > max_fixes))
    unsplit_tracks = _build_tracks(
        hourly_fixes.join(oversized, _STRETCH_KEY, "left_anti"), _STRETCH_KEY
    )
    retained_fixes = simplify_tracks(
        unsplit_tracks.withColumn(
            "track",
            expr(
                f"transform(track, fix -> {build_projection_sql('track[0].latitude')})"
            ),
        )
    )
    if oversized.isEmpty():
        return retained_fixes
    fixes_to_split = hourly_fixes.join(oversized, _STRETCH_KEY).withColumn(
        "fix", struct("timestamp", "latitude", "longitude")
    )
    stretches = _split_stretches(
        fixes_to_split.selectExpr(
            *_STRETCH_KEY, f"{build_projection_sql('origin')} AS fix"
        ),
        tolerance_deg,
        max_fixes,
    )
    tracks = stretches.groupBy(*_STRETCH_KEY).agg(
        expr("sort_array(collect_list(fix)) AS track")
    )
    return retained_fixes.union(simplify_tracks(tracks).distinct())


def _split_stretches(
    stretches: DataFrame, tolerance_deg: float, max_fixes: int
) -> DataFrame:
    """Split stretches at their farthest ``fix`` until none exceeds ``max_fixes``. Both halves include the pivot."""
    squared_error_sql = curves.squared_distance_sql("fix", "first", "last")
    midpoint_offset_sql = "abs(2 * fix.timestamp - first.timestamp - last.timestamp)"
    pivot_agg = expr(
        f"min(struct(-({squared_error_sql}) AS nearness, {midpoint_offset_sql}, fix.timestamp)) AS pivot"
    )
    split_keys_sql = f"""
        CASE WHEN -pivot.nearness <= {tolerance_deg**2}D THEN IF(fix IN (first, last), array(opens_ms), NULL)
             WHEN fix.timestamp < pivot.timestamp THEN array(opens_ms)
             WHEN fix.timestamp > pivot.timestamp THEN array(pivot.timestamp)
             ELSE array(opens_ms, pivot.timestamp) END"""
    completed = []
    while True:
        stretches = checkpoint(stretches)
        stretch_stats = stretches.groupBy(*_STRETCH_KEY).agg(
            count("*").alias("fixes"),
            F.min("fix").alias("first"),
            F.max("fix").alias("last"),
        )
        oversized = broadcast_if_small(stretch_stats.filter(col("fixes") > max_fixes))
        completed.append(stretches.join(oversized, _STRETCH_KEY, "left_anti"))
        if oversized.isEmpty():
            return reduce(DataFrame.union, completed)
        pivots = (
            stretches.join(oversized, _STRETCH_KEY)
            .groupBy(*_STRETCH_KEY, "first", "last")
            .agg(pivot_agg)
        )
        stretches = stretches.join(broadcast_if_small(pivots), _STRETCH_KEY).selectExpr(
            "vehicle_no", f"explode({split_keys_sql}) AS opens_ms", "fix"
        )


def _filter_sessions_with_route(sessions: DataFrame) -> DataFrame:
    return sessions.filter("routeid IS NOT NULL").withColumnRenamed(
        "routeid", "route_id"
    )


def _filter_used_shapes(shapes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the shapes used by ``sessions``, broadcasting them only if they are small.

    The size is checked explicitly because Spark estimates decoded shapes from their much smaller encoded
    text and would otherwise broadcast them.
    """
    return broadcast_if_small(
        shapes.join(
            _filter_sessions_with_route(sessions).select("route_id").distinct(),
            "route_id",
            "left_semi",
        )
    )


def _build_tracks(fixes: DataFrame, group_keys: list[str]) -> DataFrame:
    return fixes.groupBy(*group_keys).agg(
        expr(
            "sort_array(collect_list(struct(timestamp, latitude, longitude))) AS track"
        )
    )


def _build_session_parts(
    sessions: DataFrame, fixes: DataFrame, fixes_per_part: int
) -> tuple[DataFrame, int]:
    """Return one ``track`` per session and zero-based ``part``, along with the highest part number.

    Fixes are bucketed into time slices of ``fixes_per_part // 2`` milliseconds, and slices are added to a part
    until it is half full. A vehicle has at most one fix per millisecond, so a part cannot exceed the limit.
    """
    half_part_size = max(fixes_per_part // 2, 1)
    slice_keys = ["userid", "hour_no", "slice_no"]
    fixes = checkpoint(fixes.withColumnRenamed("vehicle_no", "userid")).withColumns(
        {
            "hour_no": period_index("timestamp", HOUR_MS),
            "slice_no": period_index("timestamp", half_part_size),
        }
    )
    slices = fixes.groupBy(*slice_keys).agg(
        count("*").alias("count"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
    )
    session_window = Window.partitionBy(*SESSION_KEY)
    session_slices, metrics = checkpoint_with_metrics(
        explode_by_hour(
            _filter_sessions_with_route(sessions), "sessionstarttime", "sessionendtime"
        )
        .join(slices, slice_keys[:2])
        .filter("first_ms <= sessionendtime AND last_ms >= sessionstarttime")
        .withColumn(
            "before",
            F.sum("count").over(session_window.orderBy("first_ms")) - col("count"),
        )
        .withColumn(
            "part",
            dense_rank().over(
                session_window.orderBy(expr(f"before div {half_part_size}"))
            )
            - 1,
        )
        .withColumn("last_part", F.max("part").over(session_window)),
        last_part="max(part)",
    )
    parts = _build_tracks(
        fixes.join(session_slices, slice_keys).filter(_IN_SESSION),
        [*TRIP_KEY, "part", "last_part"],
    )
    return (
        (checkpoint(parts), metrics["last_part"])
        if metrics["last_part"]
        else (parts, 0)
    )
