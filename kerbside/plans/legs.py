"""Running time metrics. A *leg* is one observed drive between two consecutive stops of a route.

Leg durations are integer milliseconds, at most half an hour. Spark's exact percentile keeps one
counter per distinct value, so its state stays bounded regardless of how many legs a segment has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    median,
    percentile,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from kerbside.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    is_weekend,
    period_index,
    utc_date,
    utc_hour,
    week_start,
)
from kerbside.functions.geo import haversine_km
from kerbside.plans.routes import get_agencies, get_route_segments, stop_pairs
from kerbside.plans.segments import ROUTE_SEGMENT_KEY

SEGMENT_KEY = ["source", "destination"]


def segment_legs(rides: DataFrame, routes: DataFrame) -> DataFrame:
    """Keep rides that match a segment of their route and add their duration in ``minutes``."""
    return rides.join(
        get_route_segments(routes), ROUTE_SEGMENT_KEY, "left_semi"
    ).selectExpr(
        *rides.columns, f"(arrival_ms - departure_ms) / {MINUTE_MS} AS minutes"
    )


def with_segment_km(segments: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the great-circle distance ``km`` from ``source`` to ``destination``."""
    with_positions = segments
    for endpoint in SEGMENT_KEY:
        positions = stops.selectExpr(
            f"stop_id AS {endpoint}",
            f"lat_stop AS {endpoint}_lat",
            f"lon_stop AS {endpoint}_lon",
        )
        with_positions = with_positions.join(positions, endpoint, "left")
    km = haversine_km("source_lat", "source_lon", "destination_lat", "destination_lon")
    return with_positions.select(*segments.columns, km.alias("km"))


def compute_median_times(legs: DataFrame) -> DataFrame:
    """Compute each segment's exact ``median_ms`` across all routes."""
    return legs.groupBy(*SEGMENT_KEY).agg(
        expr("median(arrival_ms - departure_ms) AS median_ms")
    )


def compute_time_profile(legs: DataFrame) -> DataFrame:
    """Compute mean, median and p90 running times per route segment, day type and hour of day."""
    day_type = when(is_weekend("departure_ms"), "weekend").otherwise("weekday")
    return (
        legs.groupBy(
            *ROUTE_SEGMENT_KEY,
            day_type.alias("day_type"),
            utc_hour("departure_ms").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("legs"),
            avg("minutes").alias("mean_minutes"),
            percentile("minutes", [0.5, 0.9]).alias("at"),
        )
        .selectExpr("* EXCEPT (at)", "at[0] AS median_minutes", "at[1] AS p90_minutes")
    )


def compute_running_times(legs: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute median segment times and their cumulative sum in stop order, for each route that has legs.

    ``unmeasured`` is the running count of segments that have no legs and are therefore missing from that sum.
    """
    medians = legs.groupBy(*ROUTE_SEGMENT_KEY).agg(
        count("*").alias("legs"), median("minutes").alias("median_minutes")
    )
    route_window = Window.partitionBy("route_id")
    cumulative_window = route_window.orderBy("seq_no")
    return (
        stop_pairs(routes)
        .join(medians, ROUTE_SEGMENT_KEY, "left")
        .withColumn("measured", count("legs").over(route_window))
        .filter("measured > 0")
        .select(
            "route_id",
            "seq_no",
            *SEGMENT_KEY,
            zeroifnull("legs").alias("legs"),
            "median_minutes",
            F.sum("median_minutes").over(cumulative_window).alias("elapsed_minutes"),
            count_if(isnull("legs")).over(cumulative_window).alias("unmeasured"),
        )
    )


def compute_hourly_method_bias(legs: DataFrame, hourly_stats: DataFrame) -> DataFrame:
    """Compare mean forward times from ``segments.compute_hourly_statistics`` with leg times, per route segment.

    Pairing all visits within an hour includes some dwell time and pairs from different trips, and misses
    the ``hour_crossing_legs``.
    """
    pair_stats = hourly_stats.groupBy(*ROUTE_SEGMENT_KEY).agg(
        expr(
            "try_divide(sum(mean_minutes * forward_pairs), sum(forward_pairs)) AS paired_minutes"
        )
    )
    crosses_hour = period_index("departure_ms", HOUR_MS) != period_index(
        "arrival_ms", HOUR_MS
    )
    leg_stats = legs.groupBy(*ROUTE_SEGMENT_KEY).agg(
        count("*").alias("legs"),
        count_if(crosses_hour).alias("hour_crossing_legs"),
        avg("minutes").alias("leg_minutes"),
    )
    return leg_stats.join(pair_stats, ROUTE_SEGMENT_KEY, "left").selectExpr(
        "*", "paired_minutes - leg_minutes AS bias_minutes"
    )


def find_slowest_segments(
    legs: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
    top_n: int = 10,
    min_legs: int = 3,
) -> DataFrame:
    """Rank each agency's slowest segments by straight-line speed. Spark applies the limit before the shuffle."""
    segment_stats = (
        legs.join(get_agencies(routes), "route_id")
        .groupBy("agency", *SEGMENT_KEY)
        .agg(
            count("*").alias("legs"),
            expr(f"avg(arrival_ms - departure_ms) / {HOUR_MS} AS hours"),
        )
        .filter(f"legs >= {min_legs}")
    )
    rank_window = Window.partitionBy("agency").orderBy(F.round("kmh", 3), *SEGMENT_KEY)
    return (
        with_segment_km(segment_stats, stops)
        .selectExpr("*", "km / hours AS kmh")
        .select(
            "agency",
            row_number().over(rank_window).alias("place"),
            *SEGMENT_KEY,
            "legs",
            "km",
            "kmh",
        )
        .filter(f"place <= {top_n}")
    )


def detect_congestion_episodes(legs: DataFrame, slowdown: float = 1.5) -> DataFrame:
    """Find consecutive clock hours in which a segment's mean time exceeded ``slowdown`` times its median."""
    hourly = legs.groupBy(
        *SEGMENT_KEY, period_index("departure_ms", HOUR_MS).alias("hour_no")
    ).agg(count("*").alias("legs"), expr("sum(arrival_ms - departure_ms) AS total_ms"))
    congested = hourly.join(compute_median_times(legs), SEGMENT_KEY).filter(
        f"total_ms > {slowdown}D * median_ms * legs"
    )
    episode_id = col("hour_no") - row_number().over(
        Window.partitionBy(*SEGMENT_KEY).orderBy("hour_no")
    )
    return (
        congested.withColumn("episode", episode_id)
        .groupBy(*SEGMENT_KEY, "episode")
        .agg(
            expr(f"min(hour_no) * {HOUR_MS} AS start_ms"),
            expr("int(count(*)) AS hours"),
            F.sum("legs").alias("legs"),
            expr(f"max(median_ms) / {MINUTE_MS} AS usual_minutes"),
            expr(f"max(total_ms / legs) / {MINUTE_MS} AS worst_minutes"),
        )
        .drop("episode")
    )


def compute_weekly_change(legs: DataFrame) -> DataFrame:
    """Compare each route segment's weekly mean time with that of the previous calendar week."""
    previous_week_window = (
        Window.partitionBy(*ROUTE_SEGMENT_KEY)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        legs.groupBy(*ROUTE_SEGMENT_KEY, week_start("departure_ms").alias("week_start"))
        .agg(count("*").alias("legs"), avg("minutes").alias("mean_minutes"))
        .withColumn(
            "previous_minutes", F.max("mean_minutes").over(previous_week_window)
        )
        .selectExpr("*", "mean_minutes / previous_minutes AS ratio")
    )


def rollup(legs: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate driving time, buses and segments by agency, route and day, with subtotals and a grand total."""
    daily = legs.groupBy(
        *ROUTE_SEGMENT_KEY, "vehicle_no", utc_date("departure_ms").alias("leg_date")
    ).agg(
        count("*").alias("drives"), expr("sum(arrival_ms - departure_ms) AS total_ms")
    )
    return (
        daily.join(get_agencies(routes), "route_id", "left")
        .rollup("agency", "route_id", "leg_date")
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'day', 'route', 'agency', 'total') AS level"
            ),
            F.sum("drives").alias("legs"),
            count_distinct("vehicle_no").alias("vehicles"),
            count_distinct(*SEGMENT_KEY).alias("segments"),
            expr(f"sum(total_ms) / {MINUTE_MS} AS total_minutes"),
        )
        .selectExpr("level", "* EXCEPT (level)", "total_minutes / legs AS mean_minutes")
    )
