"""Vehicle movement metrics. A *step* connects two consecutive GPS fixes of a vehicle.

A vehicle has at most one fix per millisecond, which bounds the size of each vehicle-hour group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    sequence,
)

from kerbside.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_div_sql,
    period_index,
    utc_date,
    utc_hour,
)
from kerbside.functions.geo import haversine_sql
from kerbside.operators.joins import with_pushdown_barrier
from kerbside.operators.ordered import with_adjacent_rows, with_previous_row_within
from kerbside.operators.proximity import self_join_within_radius
from kerbside.operators.spans import merge_spans
from kerbside.plans.pings import PING_COLUMNS
from kerbside.plans.sessions import build_session_interval_join
from kerbside.scratch import checkpoint

GAP_MS = 120 * SECOND_MS
MAX_SPEED_KMH = 120
STANDING_KMH = 3


def build_steps(fixes: DataFrame) -> DataFrame:
    """Build steps with their distance, speed and ``state``: gap, jump, standing or moving."""
    adjacent_fixes = with_adjacent_rows(
        fixes.select(*PING_COLUMNS), ["vehicle_no"], ["timestamp"]
    )
    return _compute_step_metrics(adjacent_fixes.filter("previous IS NOT NULL")).drop(
        "previous"
    )


def build_steps_without_gaps(fixes: DataFrame) -> DataFrame:
    """Build non-gap steps with their ``previous`` fix. Unlike ``build_steps``, this needs only a bounded lookback."""
    return _compute_step_metrics(
        with_previous_row_within(
            fixes.select(*PING_COLUMNS), ["vehicle_no"], ["timestamp"], GAP_MS
        )
    )


def tracked_steps(fixes: DataFrame) -> DataFrame:
    """Return the standing and moving steps from ``build_steps_without_gaps``."""
    return build_steps_without_gaps(fixes).filter(f"kmh <= {MAX_SPEED_KMH}")


def join_session_steps(sessions: DataFrame, steps: DataFrame) -> DataFrame:
    """Join each session to the tracked steps it fully contains."""
    return (
        build_session_interval_join("end_ms")
        .join(steps, sessions)
        .filter("start_ms >= sessionstarttime")
    )


def compute_daily_distance(moving_steps: DataFrame) -> DataFrame:
    """Sum kilometres per bus and day from moving steps, split by their ``in_service`` flag."""
    return moving_steps.groupBy(
        "vehicle_no", utc_date("end_ms").alias("service_date")
    ).agg(
        expr("sum(IF(in_service, km, 0)) AS service_km"),
        expr("sum(IF(in_service, 0, km)) AS dead_km"),
        expr("sum(end_ms - start_ms) AS moving_ms"),
    )


def detect_position_spikes(fixes: DataFrame) -> DataFrame:
    """Find fixes implying an impossible speed to both neighbours, where the speed between those is plausible."""

    def distance_sql(start: str, end: str) -> str:
        return haversine_sql(
            f"{start}latitude", f"{start}longitude", f"{end}latitude", f"{end}longitude"
        )

    def exceeds_max_speed(start: str, end: str) -> str:
        return f"{distance_sql(start, end)} / (({end}timestamp - {start}timestamp) / {HOUR_MS}) > {MAX_SPEED_KMH}"

    return (
        with_adjacent_rows(fixes.select(*PING_COLUMNS), ["vehicle_no"], ["timestamp"])
        .filter(
            f"{exceeds_max_speed('previous.', '')} AND {exceeds_max_speed('', 'next.')} AND NOT {exceeds_max_speed('previous.', 'next.')}"
        )
        .selectExpr(*PING_COLUMNS, f"{distance_sql('previous.', '')} AS leap_km")
    )


def find_standing_periods(steps: DataFrame) -> DataFrame:
    """Merge standing steps into periods. Consecutive steps share a boundary, so any other step ends the period."""
    standing = steps.filter("state = 'standing'").selectExpr(
        "vehicle_no",
        "start_ms",
        "end_ms",
        "1L AS step_count",
        "struct(end_ms, latitude, longitude) AS first",
    )
    periods = merge_spans(
        standing, ["vehicle_no"], measures={"step_count": "sum", "first": "min"}
    )
    return periods.selectExpr(
        "vehicle_no",
        "start_ms",
        "end_ms",
        "step_count",
        "first.latitude",
        "first.longitude",
    )


def find_idle_periods(
    steps: DataFrame, sessions: DataFrame, min_duration_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Find standing periods of at least ``min_duration_ms`` and flag those contained in a single session."""
    periods = find_standing_periods(steps).filter(
        f"end_ms - start_ms >= {min_duration_ms}"
    )
    return (
        build_session_interval_join("start_ms")
        .join(periods, sessions, "left")
        .groupBy(*periods.columns)
        .agg(expr("coalesce(max(sessionendtime) >= end_ms, false) AS in_session"))
    )


def interpolate_minute_positions(fixes: DataFrame) -> DataFrame:
    """Resample each bus's position at whole minutes, interpolating along tracked steps only."""
    fixes = with_pushdown_barrier(fixes.select(*PING_COLUMNS))
    first_minute = floor_div_sql("start_ms", MINUTE_MS)
    last_minute = floor_div_sql("end_ms", MINUTE_MS)
    fraction = "((minute_ms - start_ms) / (end_ms - start_ms))"
    interpolated = (
        tracked_steps(fixes)
        .selectExpr(
            "*",
            f"explode(sequence({first_minute} * {MINUTE_MS}, {last_minute} * {MINUTE_MS}, {MINUTE_MS})) AS minute_ms",
        )
        .filter("start_ms < minute_ms AND minute_ms < end_ms")
        .selectExpr(
            "vehicle_no",
            "minute_ms",
            f"previous.latitude + (latitude - previous.latitude) * {fraction} AS latitude",
            f"previous.longitude + (longitude - previous.longitude) * {fraction} AS longitude",
            "true AS interpolated",
        )
    )
    observed = fixes.filter(f"timestamp % {MINUTE_MS} = 0").selectExpr(
        *PING_COLUMNS, "false"
    )
    return interpolated.union(observed)


def compute_speed_grid(steps: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Compute tracked speed by grid cell and hour of day as total distance over total time, not a mean of speeds."""
    return steps.groupBy(
        expr(f"int(floor(latitude * {cells_per_degree})) AS cell_y"),
        expr(f"int(floor(longitude * {cells_per_degree})) AS cell_x"),
        utc_hour("end_ms").alias("hour_of_day"),
    ).agg(
        count("*").alias("step_count"),
        expr("count_if(state = 'standing') AS standing_steps"),
        count_distinct("vehicle_no").alias("vehicles"),
        expr(f"sum(km) / (sum(end_ms - start_ms) / {HOUR_MS}) AS kmh"),
    )


def find_encounters(
    fixes: DataFrame, within_km: float = 0.05, within_ms: int = 15 * SECOND_MS
) -> DataFrame:
    """Find pairs of buses with fixes within ``within_km`` and ``within_ms`` of each other, per date."""
    bucket_ms = 4 * within_ms
    fixes = checkpoint(fixes.select(*PING_COLUMNS))
    in_own_bucket = col("slot") == period_index("timestamp", bucket_ms)
    candidate_buckets = sequence(
        period_index(f"timestamp - {within_ms}", bucket_ms),
        period_index("timestamp", bucket_ms),
    )
    bucketed_fixes = fixes.withColumn("slot", explode(candidate_buckets))
    return (
        self_join_within_radius(bucketed_fixes, in_own_bucket, within_km, keys=["slot"])
        .filter(
            f"a.vehicle_no != b.vehicle_no AND b.timestamp - a.timestamp <= {within_ms}"
        )
        .filter(
            "a.timestamp < b.timestamp OR a.timestamp = b.timestamp AND a.vehicle_no < b.vehicle_no"
        )
        .groupBy(
            least("a.vehicle_no", "b.vehicle_no").alias("vehicle_a"),
            greatest("a.vehicle_no", "b.vehicle_no").alias("vehicle_b"),
            utc_date("a.timestamp").alias("contact_date"),
        )
        .agg(
            count("*").alias("contacts"),
            F.min("a.timestamp").alias("first_ms"),
            F.max("a.timestamp").alias("last_ms"),
            F.min("km").alias("least_km"),
        )
    )


def _compute_step_metrics(adjacent_fixes: DataFrame) -> DataFrame:
    km = haversine_sql(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )
    state = f"""CASE WHEN end_ms - start_ms > {GAP_MS} THEN 'gap' WHEN kmh > {MAX_SPEED_KMH} THEN 'jump'
                     WHEN kmh < {STANDING_KMH} THEN 'standing' ELSE 'moving' END"""
    return (
        adjacent_fixes.selectExpr(
            "vehicle_no",
            "previous",
            "previous.timestamp AS start_ms",
            "timestamp AS end_ms",
            "latitude",
            "longitude",
            f"explode(array({km})) AS km",
        )
        .selectExpr("*", f"km / ((end_ms - start_ms) / {HOUR_MS}) AS kmh")
        .selectExpr("*", f"{state} AS state")
    )
