"""Machine learning queries. Each model is trained, saved and then loaded for inference."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.dataset import TransitData
from kerbside.models import (
    anomalies,
    route_classifier,
    segment_clusters,
    shape_inference,
    travel_times,
)
from kerbside.plans.movement import join_session_steps, build_steps_without_gaps
from kerbside.plans.sessions import SESSION_KEY
from kerbside.scratch import checkpoint
from kerbside.session import run_concurrently
from kerbside.sources.warehouse import Warehouse

# Time-based split: data before the cutoff is used for training, and the rest for prediction.
CUTOFF_MS = int(datetime(2024, 1, 5, tzinfo=timezone.utc).timestamp() * 1000)


def leg_time_model(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Return actual and predicted minutes to the next stop for legs departing at or after the cutoff.

    The model scales a segment's length by per-hour and per-segment factors fitted on earlier legs.
    """
    data = TransitData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    examples = checkpoint(travel_times.leg_examples(data.legs, data.stops))
    is_training = col("departure_ms") < cutoff_ms
    travel_times.LEG_TIMES.train(warehouse, examples.filter(is_training))
    return travel_times.LEG_TIMES.predict(
        warehouse, examples.filter(~is_training)
    ).select(
        "vehicle_no",
        "route_id",
        "departure_ms",
        "source",
        "destination",
        "minutes",
        "predicted_minutes",
    )


def trip_eta_model(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Return actual and predicted minutes from each stop to the last, for trips starting at or after the cutoff.

    The model scales the remaining distance by hour, route and stop factors fitted on earlier trips.
    """
    data = TransitData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    examples = checkpoint(
        travel_times.eta_examples(data.observed_stops, data.routes, data.stops)
    )
    is_training = col("sessionstarttime") < cutoff_ms
    travel_times.TRIP_ETA.train(warehouse, examples.filter(is_training))
    return travel_times.TRIP_ETA.predict(
        warehouse, examples.filter(~is_training)
    ).select(
        *SESSION_KEY, "stop_no", "route_id", "remaining_minutes", "predicted_minutes"
    )


def session_route_classifier(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Predict the route of each held-out or unlabelled session from its track, alongside the dispatched route.

    Sessions need at least ten fixes. Those before the cutoff with a known route are used for training and
    excluded from the output.
    """
    data = TransitData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    data.fixes = checkpoint(data.fixes)
    sessions, features = run_concurrently(
        spark,
        lambda: checkpoint(
            route_classifier.tracked_sessions(data.sessions, data.fixes)
        ),
        lambda: checkpoint(
            route_classifier.extract_track_features(
                join_session_steps(data.sessions, data.tracked_steps)
            )
        ),
    )
    known_routes = data.routes.selectExpr("route_id AS routeid")
    training_sessions = sessions.filter(col("sessionstarttime") < cutoff_ms).join(
        known_routes, "routeid", "left_semi"
    )
    route_classifier.train(warehouse, training_sessions, features)
    return route_classifier.predict(
        warehouse, sessions.join(training_sessions, SESSION_KEY, "left_anti"), features
    )


def segment_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster segments by their daily travel time profile, such as morning peak or flat.

    A segment needs at least five legs. Its four features are the ratios of each period's mean time to the all-day mean.
    """
    warehouse = Warehouse.scratch(spark)
    profiles = checkpoint(
        segment_clusters.build_segment_profiles(TransitData(spark, data_dir).legs)
    )
    segment_clusters.train(warehouse, profiles)
    return segment_clusters.assign(warehouse, profiles)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trip's timing, halts and path are for its route.

    Scores are robust z-scores relative to the route's median. Above 3.5, ``reason`` names the most anomalous
    feature. Every session with a route has a row; those without their own track are not ``scorable``.
    """
    data = TransitData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    non_gap_steps = build_steps_without_gaps(data.fixes).drop("previous", "km", "kmh")
    steps, legs = run_concurrently(
        spark, lambda: checkpoint(non_gap_steps), lambda: checkpoint(data.legs)
    )
    features = checkpoint(anomalies.compute_trip_features(data.sessions, steps, legs))
    anomalies.train(warehouse, features)
    return anomalies.score(warehouse, features)


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's shape from observed tracks, to replace missing or outdated shapes.

    Points are about 50 m apart. A route needs at least three well-tracked trips; ``trips`` is the number
    contributing to each point.
    """
    data = TransitData(spark, data_dir)
    return shape_inference.infer_route_shapes(
        join_session_steps(data.sessions, data.tracked_steps), data.routes
    )
