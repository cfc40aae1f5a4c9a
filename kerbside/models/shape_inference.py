"""Infer the shape of each route from its GPS tracks alone.

Every trip is resampled at the same fractions of its own length, and the route's shape is the median
position at each fraction. The median is robust to a minority of detours and mislabelled trips; trips of
atypical length, such as short turns, are filtered out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit, median, struct

from kerbside.functions.clock import HOUR_MS, period_index
from kerbside.functions.geo import haversine_km
from kerbside.operators.ordered import with_running_total
from kerbside.plans.sessions import SESSION_KEY
from kerbside.plans.trips import TRIP_KEY
from kerbside.scratch import checkpoint

# Trips with lower time coverage have tracking gaps, or mix buses that share a vehicle number.
_MIN_TRACKED_SHARE = 0.85
_LENGTH_TOLERANCE = 0.1


def infer_route_shapes(
    steps: DataFrame, routes: DataFrame, spacing_km: float = 0.05, fewest_trips: int = 3
) -> DataFrame:
    """Return points about ``spacing_km`` apart along each route with at least ``fewest_trips`` usable trips.

    ``steps`` contains sessions joined to their tracked steps.
    """
    steps = steps.withColumnRenamed("routeid", "route_id").join(
        routes, "route_id", "left_semi"
    )
    steps = checkpoint(
        steps.selectExpr(
            *TRIP_KEY,
            "end_ms",
            "(end_ms - start_ms) / (sessionendtime - sessionstarttime) AS time_share",
            "IF(state = 'moving', bigint(km * 1e6), 0) AS mm",
            "previous",
            "latitude",
            "longitude",
        )
    )
    trips = _typical_trips(steps, spacing_km)

    moving_steps = steps.filter("mm > 0").join(trips, SESSION_KEY)
    cumulative_distances = with_running_total(
        moving_steps,
        SESSION_KEY,
        ["end_ms"],
        period_index("end_ms", HOUR_MS),
        col("mm"),
    )
    first_index = "IF(running = mm, 0, (running - mm) * pieces div total + 1)"
    last_index = "running * pieces div total"
    fraction_from_end = "((running - place * total / pieces) / mm)"
    axes = ("latitude", "longitude")
    interpolated_coords = (
        f"rint(({axis} - ({axis} - previous.{axis}) * {fraction_from_end}) * 1e5) AS {axis}"
        for axis in axes
    )
    medians = (expr(f"median({axis}) / 1e5 AS {axis}") for axis in axes)
    points = (
        cumulative_distances.filter(f"{first_index} <= {last_index}")
        .selectExpr("*", f"explode(sequence({first_index}, {last_index})) AS place")
        .selectExpr("route_id", "int(place) + 1 AS point_no", *interpolated_coords)
        # A point's trips span many partitions, and shuffling partial medians costs far more than shuffling rows.
        .repartition("route_id", "point_no")
        .groupBy("route_id", "point_no")
        .agg(*medians, count("*").alias("trips"))
        .filter(col("trips") >= fewest_trips)
    )

    route_window = Window.partitionBy("route_id").orderBy("point_no")
    step_km = haversine_km(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )
    return points.withColumn(
        "previous", lag(struct("latitude", "longitude")).over(route_window)
    ).select(
        "route_id",
        "point_no",
        "latitude",
        "longitude",
        F.sum(coalesce(step_km, lit(0.0))).over(route_window).alias("along_km"),
        "trips",
    )


def _typical_trips(steps: DataFrame, spacing_km: float) -> DataFrame:
    """Return well-tracked trips near their route's median length, with the resampling interval count ``pieces``."""
    trips = (
        steps.groupBy(*TRIP_KEY)
        .agg(
            expr("rint(sum(mm) / 1e4) / 100 AS km"),
            F.sum("time_share").alias("tracked"),
        )
        .filter(f"km > 0 AND tracked >= {_MIN_TRACKED_SHARE}")
    )
    return (
        trips.join(
            trips.groupBy("route_id").agg(median("km").alias("usual_km")), "route_id"
        )
        .filter(f"abs(km - usual_km) <= {_LENGTH_TOLERANCE} * usual_km")
        .selectExpr(*SESSION_KEY, f"ceil(usual_km / {spacing_km}D) AS pieces")
    )
