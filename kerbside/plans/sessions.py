"""Dispatch sessions. A *session* is one trip of a bus on a route, keyed by the bus and its start time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
    sequence,
    shiftright,
)

from kerbside.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, period_index, utc_date
from kerbside.operators.intervals import (
    LONG_INTERVAL_HOURS,
    IntervalJoin,
    PreparedJoin,
    explode_by_hour,
    overlap_join,
)
from kerbside.operators.joins import broadcast_if_small, with_pushdown_barrier
from kerbside.operators.ordered import with_running_total
from kerbside.operators.spans import merge_spans_in_small_groups, merge_spans

SESSION_KEY = ["userid", "sessionstarttime"]
SESSION_COLUMNS = (*SESSION_KEY, "sessionendtime", "routeid")
MAX_SESSION_MS = DAY_MS
_BLOCK_MS = 3 * MINUTE_MS
_PREVIEW_SESSIONS = 10_000
_JOINED_PING_COLUMNS = ("vehicle_no", "longitude", "latitude", "timestamp")


def build_session_interval_join(time_column: str) -> IntervalJoin:
    """Build an interval join from rows to the sessions of their ``vehicle_no`` that contain ``time_column``."""
    return IntervalJoin(
        {"vehicle_no": "userid"}, time_column, "sessionstarttime", "sessionendtime"
    )


def bucket_sessions_by_hour(dispatch: DataFrame, pings: DataFrame) -> DataFrame:
    """Bucket sessions of any duration by hour, for joining with ``pings`` or a subset of them."""
    return build_session_interval_join("timestamp").file(
        dispatch.select(*SESSION_COLUMNS), pings
    )


def prepare_session_join(dispatch: DataFrame, pings: DataFrame) -> PreparedJoin:
    """Prepare a join between sessions of any duration and ``pings``, spreading skewed hours across tasks."""
    return PreparedJoin(
        build_session_interval_join("timestamp"),
        dispatch.select(*SESSION_COLUMNS),
        pings,
    )


def prune_sessions_for_pings(dispatch: DataFrame, pings: DataFrame) -> DataFrame:
    """Filter a long session history to the rows that may match a small batch of pings."""
    ping_ranges = pings.groupBy(
        "vehicle_no", period_index("timestamp", DAY_MS).alias("day")
    ).agg(F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"))
    overlap_condition = expr(
        "userid = vehicle_no AND sessionstarttime <= last_ms AND first_ms <= sessionendtime"
    )
    return with_pushdown_barrier(dispatch).join(
        broadcast_if_small(ping_ranges), overlap_condition, "left_semi"
    )


def is_valid_session() -> Column:
    """Check that a dispatch row has a vehicle ID and a positive duration of at most one day."""
    duration_sql = "try_subtract(sessionendtime, sessionstarttime)"
    return expr(
        f"coalesce(userid IS NOT NULL AND {duration_sql} BETWEEN 1 AND {MAX_SESSION_MS}, false)"
    )


def get_latest_sessions(exports: DataFrame) -> DataFrame:
    """Return the latest landed valid export per session, breaking ties by highest end time, route and count."""
    return (
        with_pushdown_barrier(exports)
        .filter(is_valid_session())
        .groupBy(*SESSION_KEY)
        .agg(expr("max(struct(landed_at, sessionendtime, routeid, count)) AS latest"))
        .selectExpr(
            *SESSION_KEY,
            "latest.sessionendtime",
            "latest.routeid",
            "latest.count",
            "latest.landed_at",
        )
    )


def merge_service_spans(
    bucketed_sessions: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Merge hour-bucketed sessions into disjoint spans per ``group_keys``, so a timestamp matches at most one."""
    start_sql = f"greatest(sessionstarttime, try_multiply(hour_no, {HOUR_MS}))"
    spans = bucketed_sessions.selectExpr(
        *group_keys, "hour_no", f"{start_sql} AS start_ms", "sessionendtime AS end_ms"
    )
    longest_spans = spans.groupBy(*group_keys, "hour_no", "start_ms").agg(
        F.max("end_ms").alias("end_ms")
    )
    merged_spans = merge_spans_in_small_groups(longest_spans, [*group_keys, "hour_no"])
    return merged_spans.withColumnsRenamed(
        {"start_ms": "sessionstarttime", "end_ms": "sessionendtime"}
    )


def with_in_service(df: DataFrame, sessions: DataFrame, time_column: str) -> DataFrame:
    """Add ``in_service``, true if any session of the vehicle contains ``time_column``, without duplicating rows."""
    spans = merge_service_spans(
        explode_by_hour(sessions, "sessionstarttime", "sessionendtime"), ["userid"]
    )
    return (
        build_session_interval_join(time_column)
        .match(df, spans, "left")
        .selectExpr(*df.columns, "userid IS NOT NULL AS in_service")
    )


def join_sessions_with_pings(
    dispatch: DataFrame, pings: DataFrame, keep_stray_pings: bool = False
) -> DataFrame:
    """Left join sessions to their pings. ``keep_stray_pings`` also keeps unmatched pings (a full outer join)."""
    session_join = prepare_session_join(dispatch, pings)
    joined_pings = session_join.match(
        with_pushdown_barrier(pings.select(*_JOINED_PING_COLUMNS)),
        "left" if keep_stray_pings else "inner",
    )
    return joined_pings.unionByName(
        session_join.unmatched(), allowMissingColumns=True
    ).select(*SESSION_COLUMNS, *_JOINED_PING_COLUMNS)


def preview_session_pings(
    dispatch: DataFrame, pings: DataFrame, num_rows: int
) -> DataFrame:
    """Return up to ``num_rows`` rows of ``join_sessions_with_pings`` with ``keep_stray_pings`` enabled.

    A matched row belongs to the result regardless of the remaining data, so pings are scanned only until
    enough of them match a limited set of sessions. Falls back to the full join if too few match.
    """
    is_short_session = expr(
        f"try_subtract(sessionendtime, sessionstarttime) BETWEEN 0 AND {LONG_INTERVAL_HOURS * HOUR_MS}"
    )
    sessions = with_pushdown_barrier(dispatch.select(*SESSION_COLUMNS)).filter(
        is_short_session
    )
    preview_sessions = dispatch.sparkSession.createDataFrame(
        sessions.take(_PREVIEW_SESSIONS), sessions.schema
    )
    matches = build_session_interval_join("timestamp").join(
        with_pushdown_barrier(pings.select(*_JOINED_PING_COLUMNS)),
        broadcast(preview_sessions),
    )
    matches = matches.select(*SESSION_COLUMNS, *_JOINED_PING_COLUMNS)
    if len(preview_rows := matches.take(num_rows)) == num_rows:
        return dispatch.sparkSession.createDataFrame(preview_rows, matches.schema)
    return join_sessions_with_pings(dispatch, pings, keep_stray_pings=True).limit(
        num_rows
    )


def compute_ping_coverage(sessions: DataFrame, fixes: DataFrame) -> DataFrame:
    """Compute each session's fix count and longest gap without a fix, including leading and trailing gaps.

    Fixes are pre-aggregated into blocks of a few minutes, and each session scans only its first and last
    block. This avoids reading every fix for each of the many concurrent sessions of a shared vehicle ID.
    """

    def build_summary_sql(times_column: str) -> str:
        gaps_sql = f"transform({times_column}, (ms, place) -> ms - get({times_column}, place - 1))"
        return f"""named_struct('fixes', size({times_column}), 'first_ms', array_min({times_column}),
                                'last_ms', array_max({times_column}), 'gap_ms', array_max({gaps_sql}))"""

    blocks = (
        fixes.groupBy(
            col("vehicle_no").alias("userid"),
            period_index("timestamp", _BLOCK_MS).alias("block"),
        )
        .agg(expr("sort_array(collect_list(timestamp)) AS times"))
        .selectExpr("userid", "times", f"{build_summary_sql('times')} AS whole")
    )
    span_columns = ("sessionstarttime", "sessionendtime")
    is_partial_block_sql = (
        "whole.first_ms < sessionstarttime OR whole.last_ms > sessionendtime"
    )
    times_in_session_sql = (
        "filter(times, ms -> ms >= sessionstarttime AND ms <= sessionendtime)"
    )
    coverage_stats = (
        overlap_join(
            with_pushdown_barrier(blocks),
            sessions,
            ["userid"],
            ("whole.first_ms", "whole.last_ms"),
            span_columns,
        )
        .selectExpr(
            *SESSION_KEY,
            "whole",
            f"IF({is_partial_block_sql}, {times_in_session_sql}, NULL) AS inside",
        )
        .selectExpr(
            *SESSION_KEY,
            f"inline(array(IF(inside IS NULL, whole, {build_summary_sql('inside')})))",
        )
        .filter("fixes > 0")
        .withColumn(
            "before_ms",
            lag("last_ms").over(Window.partitionBy(*SESSION_KEY).orderBy("first_ms")),
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("fixes").alias("fixes"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            expr("max(greatest(gap_ms, first_ms - before_ms)) AS gap_ms"),
        )
    )
    return sessions.join(coverage_stats, SESSION_KEY, "left").selectExpr(
        *SESSION_KEY,
        "routeid",
        "coalesce(fixes, 0) AS fixes",
        "first_ms",
        "last_ms",
        """greatest(first_ms - sessionstarttime, gap_ms, sessionendtime - coalesce(last_ms, sessionstarttime))
           AS longest_gap_ms""",
    )


def find_overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Find pairs of sessions of the same vehicle where the later starts at or before the end of the earlier."""

    def alias_sessions(prefix: str) -> DataFrame:
        return sessions.select(*SESSION_COLUMNS).toDF(
            f"{prefix}_bus", f"{prefix}_start", f"{prefix}_end", f"{prefix}_route"
        )

    interval_join = IntervalJoin(
        {"second_bus": "first_bus"}, "second_start", "first_start", "first_end"
    )
    return (
        interval_join.join(alias_sessions("second"), alias_sessions("first"))
        .filter("first_start < second_start")
        .selectExpr(
            "first_bus AS userid",
            "first_start",
            "second_start",
            "first_route",
            "second_route",
            "least(first_end, second_end) - second_start AS overlap_ms",
        )
    )


def compute_peak_fleet(sessions: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent buses per route and date. Session end times are exclusive here."""
    days = sequence(
        period_index("sessionstarttime", DAY_MS),
        period_index("sessionendtime - 1", DAY_MS),
    )
    daily_spans = (
        sessions.filter("routeid IS NOT NULL")
        .withColumn("day", explode(days))
        .selectExpr(
            "routeid AS route_id",
            "day",
            "userid",
            f"greatest(sessionstarttime, day * {DAY_MS}) AS start_ms",
            f"least(sessionendtime, (day + 1) * {DAY_MS}) AS end_ms",
        )
    )
    group_keys = ["route_id", "day"]
    fleet_deltas = (
        merge_spans(daily_spans, [*group_keys, "userid"])
        .selectExpr(*group_keys, "stack(2, start_ms, 1, end_ms, -1) AS (at_ms, change)")
        .groupBy(*group_keys, "at_ms")
        .agg(F.sum("change").alias("change"))
    )
    peaks = (
        with_running_total(
            fleet_deltas,
            group_keys,
            ["at_ms"],
            period_index("at_ms", HOUR_MS),
            col("change"),
        )
        .groupBy(*group_keys)
        .agg(
            F.max("running").alias("peak_vehicles"),
            expr("min_by(at_ms, struct(-running, at_ms)) AS peak_ms"),
        )
    )
    vehicle_counts = daily_spans.groupBy(*group_keys).agg(
        count_distinct("userid").alias("vehicles")
    )
    return peaks.join(vehicle_counts, group_keys).select(
        "route_id",
        utc_date("peak_ms").alias("service_date"),
        "vehicles",
        "peak_vehicles",
        "peak_ms",
    )


def build_duty_blocks(
    sessions: DataFrame, max_layover_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Merge each bus's sessions into duty blocks and split each block's duration into service and layover."""
    spans = sessions.selectExpr(
        "userid AS bus", "sessionstarttime AS start_ms", "sessionendtime AS end_ms"
    )
    service_spans = merge_spans(spans, ["bus"]).selectExpr(
        "*", "end_ms - start_ms AS service_ms"
    )
    duty_blocks = merge_spans(
        service_spans, ["bus"], max_layover_ms, {"service_ms": "sum"}
    )
    return (
        IntervalJoin({"userid": "bus"}, "sessionstarttime", "start_ms", "end_ms")
        .join(sessions, duty_blocks)
        .groupBy("userid", "start_ms", "end_ms")
        .agg(
            count("*").alias("sessions"),
            count_distinct("routeid").alias("routes"),
            F.max("service_ms").alias("service_ms"),
        )
        .selectExpr("*", "end_ms - start_ms - service_ms AS layover_ms")
    )


def sample_sessions_for_audit(
    sessions: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of sessions, stratified by route.

    Selects exactly ``ceil(n / one_in)`` of each route's ``n`` sessions, ranked by a hash of the session key.
    """
    hashed_sessions = sessions.filter("routeid IS NOT NULL").selectExpr(
        "routeid AS route_id",
        *SESSION_KEY,
        f"xxhash64(userid, sessionstarttime, {seed}) AS ticket",
    )
    ranked_sessions = with_running_total(
        hashed_sessions,
        ["route_id"],
        ["ticket", *SESSION_KEY],
        shiftright("ticket", 52),
        lit(1),
    )
    sample_size_sql = f"((total + {one_in - 1}) div {one_in})"
    return ranked_sessions.filter(f"running <= {sample_size_sql}").selectExpr(
        "route_id",
        "int(running) AS draw_no",
        *SESSION_KEY,
        "total AS route_sessions",
        f"total / {sample_size_sql} AS weight",
    )
