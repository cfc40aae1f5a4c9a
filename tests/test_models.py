"""Test the models on small examples with known results and on empty training data."""

import pytest

from kerbside.models import (
    anomalies,
    route_classifier,
    segment_clusters,
    shape_inference,
)
from kerbside.models.effects import EffectsModel
from kerbside.plans import movement
from kerbside.plans.pings import DEFAULT_VEHICLE_NO
from tests.support import MINUTE, create_df, rows

SESSIONS_SCHEMA = (
    "userid string, sessionstarttime bigint, sessionendtime bigint, routeid string"
)
GPS_FIXES_SCHEMA = (
    "vehicle_no string, timestamp bigint, latitude double, longitude double"
)


def test_effects_fall_back_for_unseen_groups_and_ignore_outliers(spark, warehouse):
    model = EffectsModel("model", "minutes", [["street"]], caution=0)
    schema = "street string, yardstick double, minutes double"
    examples = (
        [("usual", 1.0, 2.0)] * 5 + [("slow", 1.0, 6.0)] * 2 + [("slow", 1.0, 600.0)]
    )
    test_df = create_df(
        spark,
        "street string, yardstick double",
        [("new", 10.0), ("slow", 10.0), ("usual", 10.0)],
    )
    for train_rows, expected_minutes in ((examples, [20, 60, 20]), ([], [10, 10, 10])):
        model.train(warehouse, create_df(spark, schema, train_rows))
        assert [
            row[-1] for row in rows(model.predict(warehouse, test_df))
        ] == pytest.approx(expected_minutes, rel=0.005)


def test_classifier_falls_back_from_track_to_vehicle_to_most_frequent_route(
    spark, warehouse
):
    labelled_df = create_df(
        spark,
        SESSIONS_SCHEMA,
        [("a", 0, 1, "east"), ("a", 1, 2, "east"), ("b", 0, 1, "west")],
    )
    features_df = create_df(
        spark,
        "userid string, sessionstarttime bigint, cell bigint, heading int",
        [("a", 0, 7, 1), ("a", 1, 7, 1), ("b", 0, 7, 3), ("a", 9, 7, 3)],
    )
    test_df = create_df(spark, SESSIONS_SCHEMA, [(bus, 9, 10, "east") for bus in "abc"])
    for train_df, expected_routes in (
        (labelled_df, ["west", "west", "east"]),
        (labelled_df.limit(0), [None] * 3),
    ):
        route_classifier.train(warehouse, train_df, features_df)
        assert [
            row[-1]
            for row in rows(route_classifier.predict(warehouse, test_df, features_df))
        ] == expected_routes


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark, warehouse):
    schema = ", ".join(f"{period} double" for period in segment_clusters.PERIODS)
    profiles_df = create_df(
        spark, schema, [(1.0, 1.0, 1.0, 1.0)] * 2 + [(2.0, 1.0, 1.0, 0.5)]
    )
    segment_clusters.train(warehouse, profiles_df)
    assert [
        row[-1] for row in rows(segment_clusters.assign(warehouse, profiles_df))
    ] == [0, 0, 1]


def test_inferred_shape_ignores_a_short_turn_and_a_parallel_street(spark):
    trips = {
        "a": (20, 0.0),
        "b": (20, 0.0),
        "c": (20, 0.0),
        "short": (8, 0.0),
        "astray": (20, 0.01),
    }
    fixes = [
        (bus, step * MINUTE, lat, 1 + step / 1000)
        for bus, (num_steps, lat) in trips.items()
        for step in range(num_steps + 1)
    ]
    sessions_df = create_df(
        spark,
        SESSIONS_SCHEMA,
        [(bus, 0, num_steps * MINUTE, "r") for bus, (num_steps, _) in trips.items()],
    )
    steps_df = movement.join_session_steps(
        sessions_df, movement.tracked_steps(create_df(spark, GPS_FIXES_SCHEMA, fixes))
    )
    points = rows(
        shape_inference.infer_route_shapes(
            steps_df, create_df(spark, "route_id string", [("r",)])
        )
    )
    assert {(latitude, count) for _, _, latitude, _, _, count in points} == {(0.0, 4)}
    assert (points[0][3], points[-1][3]) == (1.0, 1.02) and points[-1][
        4
    ] == pytest.approx(2.224, abs=0.001)


def test_empty_clusters_are_reseeded_with_farthest_profiles(spark):
    schema = " double, ".join(segment_clusters.PERIODS) + " double"
    profiles_df = create_df(
        spark, schema, [(value,) * 4 for value in (1.0, 1.1, 2.0, 5.0)]
    )
    centroids = segment_clusters.reseed_empty_clusters(
        profiles_df, [[value] * 4 for value in (1.0, 1.0, 99.0)]
    )
    assert centroids == [[value] * 4 for value in (1.0, 5.0, 2.0)]


def test_stationary_bus_is_flagged_and_mixed_or_missing_tracks_are_not_scored(
    spark, warehouse
):
    speeds = {f"driving {number}": 0.002 for number in range(12)} | {
        "standing": 0,
        DEFAULT_VEHICLE_NO: 0,
    }
    fixes = [
        (bus, step * 30_000, 1 + step * speed, 1.0)
        for bus, speed in speeds.items()
        for step in range(61)
    ]
    fixes += [(DEFAULT_VEHICLE_NO, step * 90_000 + 1, 2.0, 2.0) for step in range(20)]
    sessions_df = create_df(
        spark,
        SESSIONS_SCHEMA,
        [(bus, 0, 30 * MINUTE, "r") for bus in [*speeds, "silent"]],
    )
    leg_key_schema = (
        "vehicle_no string, route_id string, source string, destination string"
    )
    legs_df = create_df(
        spark, f"{leg_key_schema}, departure_ms bigint, arrival_ms bigint", []
    )
    features_df = anomalies.compute_trip_features(
        sessions_df,
        movement.build_steps_without_gaps(create_df(spark, GPS_FIXES_SCHEMA, fixes)),
        legs_df,
    )
    anomalies.train(warehouse, features_df)
    result_df = anomalies.score(warehouse, features_df).filter(
        "reason IS NOT NULL OR score IS NULL"
    )
    assert rows(result_df.select("userid", "scorable", "reason")) == [
        (DEFAULT_VEHICLE_NO, False, None),
        ("silent", False, None),
        ("standing", True, "halt"),
    ]
