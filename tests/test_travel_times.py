"""Tests for the travel time pipeline: results on small, hand-checkable inputs and physical plan properties."""

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbside.dataset import TransitData
from kerbside.plans import calls, legs, movement, routes, segments, visits
from kerbside.plans.sessions import bucket_sessions_by_hour
from kerbside.session import overridden
from kerbside.sources import tables
from tests.support import (
    HOUR,
    KM_PER_DEGREE,
    MINUTE,
    create_df,
    get_physical_plan,
    rows,
)

ROUTES_SCHEMA = "route_id string, seq string"


@pytest.fixture
def stops(spark):
    return create_df(
        spark, tables.STOPS.schema, [("a", "A", 0.0, 1.0), ("b", "B", 0.0, 2.0)]
    )


def test_stop_sequences_are_split_on_every_space(spark):
    route_rows = [
        ("ring", "a b a"),
        ("gaps", "a  b "),
        ("one", "a"),
        ("empty", ""),
        ("none", None),
    ]
    pairs_df = routes.stop_pairs(create_df(spark, ROUTES_SCHEMA, route_rows))
    assert rows(pairs_df.select("route_id", "seq_no", "source", "destination")) == [
        ("gaps", 1, "a", ""),
        ("gaps", 2, "", "b"),
        ("gaps", 3, "b", ""),
        ("ring", 1, "a", "b"),
        ("ring", 2, "b", "a"),
    ]


def test_stop_radius_applies_to_distance_rounded_to_metres(spark, stops):
    dispatch = create_df(
        spark,
        tables.DISPATCH.schema,
        [("bus", 0, 2, None, 1), ("silent", 0, 2, "r", 1)],
    )
    ping_rows = [
        ("bus", km / KM_PER_DEGREE, 1.0, ms)
        for ms, km in enumerate([0.0294, 0.0296, 0.0, 0.0])
    ]
    pings = create_df(spark, tables.PINGS.schema, ping_rows)
    ping_stops_df = visits.match_session_pings_to_stops(dispatch, pings, stops)
    assert rows(ping_stops_df.select("timestamp", "distance")) == [
        (None, None),
        (0, 0.029),
        (1, 0.03),
        (2, 0.0),
    ]
    for source_df in (
        ping_stops_df,
        visits.find_session_pings_at_stops(dispatch, pings, stops),
    ):
        assert rows(visits.get_visits_by_hour(source_df).select("timestamp_val")) == [
            (0,),
            (2,),
        ]


def test_legs_cross_hour_boundaries_but_travel_times_do_not(spark, stops):
    dispatch = create_df(
        spark,
        tables.DISPATCH.schema,
        [("bus", 0, 2 * HOUR, "r", 1), ("bus", 0, 10 * MINUTE, "r", 1)],
    )
    track = [(1.0, 10), (2.0, 13), (1.0, 58), (2.0, 62)]
    pings = create_df(
        spark,
        tables.PINGS.schema,
        [("bus", 0.0, lon, minute * MINUTE) for lon, minute in track],
    )
    route_df = create_df(spark, ROUTES_SCHEMA, [("r", "a b")])

    visits_df = visits.get_visits_by_hour(
        visits.find_session_pings_at_stops(dispatch, pings, stops)
    )
    travel_times_df = segments.compute_travel_times(
        routes.stop_pairs(route_df), visits_df, keep_seq_no=True
    )
    assert rows(travel_times_df.select("seq_no", "metric_hour", "time_taken")) == [
        (1, 0, -45.0),
        (1, 0, 3.0),
        (1, 0, 3.0),
    ]
    stop_pings_df = calls.sightings(
        visits.StopFinder(stops).pings_at_stops(pings),
        bucket_sessions_by_hour(dispatch, pings),
        route_df,
    )
    legs_df = legs.segment_legs(
        calls.rides(calls.build_stop_calls(stop_pings_df)), route_df
    )
    assert rows(legs_df.select("minutes")) == [(3.0,), (4.0,)]


def test_travel_time_plan_uses_only_equi_joins_and_no_python_udfs(
    shuffling_spark, archives
):
    data = TransitData(shuffling_spark, archives["awkward"])
    visits_df = visits.get_visits_by_hour(
        visits.match_session_pings_to_stops(data.dispatch, data.pings, data.stops)
    )
    plan = get_physical_plan(segments.compute_travel_times(data.stop_pairs, visits_df))
    for forbidden_operator in (
        "Cartesian",
        "NestedLoop",
        "Broadcast",
        "Python",
        "SinglePartition",
    ):
        assert forbidden_operator not in plan
    assert "ReadSchema: struct<route_id:string,seq:string>" in plan


def test_visits_avoid_shuffle_when_stops_and_sessions_are_small(spark, archives):
    assert "hashpartitioning" not in get_physical_plan(
        TransitData(spark, archives["awkward"]).visits
    )


def test_single_vehicle_does_not_cause_partition_skew(spark):
    fixes = spark.range(30_000).selectExpr(
        "'bus' AS vehicle_no",
        "id * 30000 AS timestamp",
        "1D AS latitude",
        "1D AS longitude",
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows_per_partition = [
            row["count"]
            for row in movement.build_steps(fixes)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(rows_per_partition) == 29_999 and max(rows_per_partition) < 15_000
