"""Detect anomalous trips by scoring them against per-route baselines.

Each feature gets a robust z-score from its route's median and interquartile range, so a few outliers do
not shift the baseline. Routes with few trips fall back to the network-wide baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    percentile,
    when,
)

from kerbside.functions.clock import MINUTE_MS
from kerbside.operators import grid
from kerbside.operators.intervals import overlap_join
from kerbside.operators.joins import broadcast_if_small
from kerbside.plans.legs import SEGMENT_KEY, compute_median_times
from kerbside.plans.movement import find_standing_periods
from kerbside.plans.sessions import SESSION_KEY, build_session_interval_join
from kerbside.plans.trips import TRIP_KEY
from kerbside.scratch import checkpoint
from kerbside.sources.warehouse import Warehouse

# Feature name -> (anomaly type, minimum spread used when scoring).
TRIP_FEATURES = {
    "pace": ("timing", 0.05),
    "longest_halt_minutes": ("halt", 1.0),
    "unusual_path_share": ("path", 0.04),
}
_BASELINES_TABLE = "trip_norms"
_CELL_KM = 0.2
# A grid cell is off a route's usual path if at most this fraction of the route's other trips visit it.
_RARE_SHARE = 0.05
_MIN_TRIPS = 10
_MIXED_JUMP_SHARE = 0.1
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_trip_features(
    sessions: DataFrame, steps: DataFrame, legs: DataFrame
) -> DataFrame:
    """Compute ``TRIP_FEATURES`` and a ``scorable`` flag for each session that has a route.

    ``pace`` is the ratio of total leg time to the sum of those legs' median times, and is null without
    legs. ``unusual_path_share`` is null if the bus never moved. All features are null if the bus was not
    tracked, or if so many of its short ``steps`` are jumps that the track must mix several buses, which
    is common for the default vehicle number.
    """
    routed_sessions = sessions.filter("routeid IS NOT NULL").selectExpr(
        *SESSION_KEY, "sessionendtime", "routeid AS route_id"
    )
    moving_cell = when(
        col("state") == "moving", grid.cell_of("latitude", "longitude", _CELL_KM)
    )
    cell_counts = checkpoint(
        build_session_interval_join("end_ms")
        .join(
            steps.select("vehicle_no", "end_ms", "state", moving_cell.alias("cell")),
            routed_sessions,
        )
        .groupBy(*TRIP_KEY, "state", "cell")
        .count()
    )
    jump_shares = cell_counts.groupBy(*SESSION_KEY).agg(
        expr("sum(IF(state = 'jump', count, 0)) / sum(count) AS share")
    )
    multi_bus_sessions = broadcast_if_small(
        jump_shares.filter(col("share") > _MIXED_JUMP_SHARE).select(*SESSION_KEY)
    )
    trips = checkpoint(
        routed_sessions.join(multi_bus_sessions, SESSION_KEY, "left_anti")
    )

    legs_with_medians = legs.join(
        compute_median_times(legs), SEGMENT_KEY
    ).withColumnRenamed("route_id", "leg_route")
    paces = (
        build_session_interval_join("departure_ms")
        .join(legs_with_medians, trips)
        .filter("leg_route = route_id")
        .groupBy(*SESSION_KEY)
        .agg(expr("sum(arrival_ms - departure_ms) / sum(median_ms) AS pace"))
    )

    standing_periods = find_standing_periods(steps).withColumnRenamed(
        "vehicle_no", "userid"
    )
    overlap_ms = "least(end_ms, sessionendtime) - greatest(start_ms, sessionstarttime)"
    longest_halts = (
        overlap_join(
            standing_periods,
            trips,
            ["userid"],
            ("start_ms", "end_ms"),
            ("sessionstarttime", "sessionendtime"),
        )
        .groupBy(*SESSION_KEY)
        .agg(expr(f"max({overlap_ms}) / {MINUTE_MS} AS longest_halt_minutes"))
    )

    visited_cells = (
        cell_counts.filter("state = 'moving'")
        .join(multi_bus_sessions, SESSION_KEY, "left_anti")
        .select(*TRIP_KEY, "cell")
    )
    path_deviations = (
        visited_cells.join(
            visited_cells.groupBy("route_id", "cell").agg(count("*").alias("through")),
            ["route_id", "cell"],
        )
        .join(
            visited_cells.groupBy("route_id").agg(
                count_distinct(*SESSION_KEY).alias("trips")
            ),
            "route_id",
        )
        .groupBy(*TRIP_KEY)
        .agg(
            expr(
                f"avg(int(trips > 1 AND through - 1 <= {_RARE_SHARE} * (trips - 1))) AS unusual_path_share"
            )
        )
    )
    return (
        routed_sessions.join(path_deviations.drop("route_id"), SESSION_KEY, "left")
        .join(paces, SESSION_KEY, "left")
        .join(longest_halts, SESSION_KEY, "left")
        .select(
            *TRIP_KEY,
            *TRIP_FEATURES,
            coalesce(*TRIP_FEATURES).isNotNull().alias("scorable"),
        )
        .withColumn(
            "longest_halt_minutes",
            expr("IF(scorable, coalesce(longest_halt_minutes, 0), NULL)"),
        )
    )


def train(warehouse: Warehouse, features: DataFrame) -> None:
    """Store each feature's median and spread per route, plus a network-wide row with a null ``route_id``."""
    quartiles = (
        percentile(F.round(feature, 2), [0.25, 0.5, 0.75]).alias(feature)
        for feature in TRIP_FEATURES
    )
    baselines = (
        features.filter("scorable")
        .rollup("route_id")
        .agg(count("*").alias("trips"), *quartiles)
        .filter(f"route_id IS NULL OR trips >= {_MIN_TRIPS}")
        .selectExpr(
            "route_id",
            *(f"{feature}[1] AS {feature}_usual" for feature in TRIP_FEATURES),
            *(
                f"({feature}[2] - {feature}[0]) / {_NORMAL_IQR}D AS {feature}_spread"
                for feature in TRIP_FEATURES
            ),
        )
    )
    warehouse.store(_BASELINES_TABLE, baselines)


def score(
    warehouse: Warehouse, features: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Add a score per feature, their maximum as ``score``, and a ``reason`` if it exceeds ``threshold``.

    Pace is scored in both directions; halts and path deviations count only above the baseline. The added
    columns are null unless the trip is ``scorable``.
    """
    baselines = warehouse.read(_BASELINES_TABLE)
    network_row = baselines.filter("route_id IS NULL").drop("route_id").first()
    fallback = {
        name: value
        for name, value in (network_row.asDict() if network_row else {}).items()
        if value is not None
    }
    with_baselines = features.join(baselines, "route_id", "left").fillna(fallback)

    scores = {}
    for feature, (anomaly_type, min_spread) in TRIP_FEATURES.items():
        z_score = (
            f"({feature} - {feature}_usual) / greatest({feature}_spread, {min_spread}D)"
        )
        z_score = f"abs({z_score})" if feature == "pace" else z_score
        scores[f"{anomaly_type}_score"] = expr(
            f"IF(scorable, greatest({z_score}, 0), NULL)"
        )
    reason_cases = " ".join(
        f"WHEN score = {anomaly_type}_score THEN '{anomaly_type}'"
        for anomaly_type, _ in TRIP_FEATURES.values()
    )
    return (
        with_baselines.withColumns(scores)
        .select(*features.columns, *scores, greatest(*scores).alias("score"))
        .withColumn(
            "reason",
            expr(f"CASE WHEN score <= {threshold}D THEN NULL {reason_cases} END"),
        )
    )
