"""Models and features for predicting travel time to the next stop and to the end of the trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from kerbside.functions.clock import MINUTE_MS, is_weekend, utc_hour
from kerbside.models.effects import EffectsModel
from kerbside.plans.legs import with_segment_km
from kerbside.plans.routes import compute_stop_spacing
from kerbside.plans.sessions import SESSION_KEY
from kerbside.plans.trips import TRIP_KEY

# Approximate per-stop overhead (braking, boarding, pulling out) as an equivalent driving distance.
_KM_PER_STOP = 0.1
# Fallback spacing for stops with an unknown position.
_USUAL_SPACING_KM = 0.4

LEG_TIMES = EffectsModel(
    "leg_time_model",
    target="minutes",
    levels=[
        ["weekend", "hour_of_day"],
        ["source", "destination"],
        ["source", "destination", "weekend", "hour_of_day"],
    ],
)
TRIP_ETA = EffectsModel(
    "trip_eta_model",
    target="remaining_minutes",
    levels=[
        ["weekend", "hour_of_day"],
        ["route_id", "stop_no"],
        ["route_id", "weekend", "hour_of_day"],
    ],
)


def leg_examples(legs: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the ``LEG_TIMES`` features to each leg. All of them are known at departure time."""
    baseline = expr(
        f"coalesce(km, {_USUAL_SPACING_KM}D) + {_KM_PER_STOP}D AS yardstick"
    )
    return with_segment_km(legs, stops).select(
        *legs.columns, baseline, *_time_of_week()
    )


def eta_examples(
    observed_stops: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Build one example per departure, labelled with ``remaining_minutes``, for trips observed at their last stop."""
    final_arrival = F.max(expr("IF(stop_no = route_stops, arrival_ms, NULL)")).over(
        Window.partitionBy(*SESSION_KEY)
    )
    departures = (
        observed_stops.withColumn(
            "remaining_minutes", (final_arrival - col("departure_ms")) / MINUTE_MS
        )
        .filter("stop_no < route_stops AND remaining_minutes > 0")
        .select(*TRIP_KEY, "stop_no", "departure_ms", "remaining_minutes")
    )
    return with_eta_features(departures, routes, stops)


def with_eta_features(
    departures: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Add the ``TRIP_ETA`` features to rows with ``route_id``, ``stop_no`` and ``departure_ms``."""
    later_stops_window = (
        Window.partitionBy("route_id")
        .orderBy(desc("stop_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_distances = compute_stop_spacing(routes, stops).select(
        "route_id",
        "stop_no",
        F.sum(expr(f"coalesce(km, {_USUAL_SPACING_KM}D) + {_KM_PER_STOP}D"))
        .over(later_stops_window)
        .alias("yardstick"),
    )
    return departures.join(remaining_distances, ["route_id", "stop_no"]).select(
        *departures.columns, "yardstick", *_time_of_week()
    )


def _time_of_week() -> list[Column]:
    return [
        is_weekend("departure_ms").alias("weekend"),
        utc_hour("departure_ms").alias("hour_of_day"),
    ]
