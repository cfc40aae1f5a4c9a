"""Check that jobs avoid unnecessary shuffles and driver transfers of large tables."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from kerbside.models import anomalies, shape_inference
from kerbside.operators import joins, line_search, nearest, pagerank, sieve
from kerbside.plans import movement, pings, sessions, tracks, visits
from kerbside.sources.archive import RAW_SCHEMAS
from kerbside.sources.tables import DISPATCH, PINGS, STOP_PAIRS, STOPS
from tests.support import DAY, create_df, ms_to_datetime, get_physical_plan, rows

STREET_STOPS = [(f"s{number}", None, 1.0, number / 100) for number in range(40)]
TRIP_PINGS = [("bus", 1.0, step / 1000, step * 10_000) for step in range(400)]


@pytest.fixture
def tight_spark(spark):
    """Return a session where broadcasts are enabled but every size-checked table exceeds the limit."""
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT_SETTING, "0")
    return session


@pytest.fixture
def stored_plans(tight_spark, monkeypatch):
    """Capture the physical plans of DataFrames checkpointed in ``tight_spark``."""
    plans, df_class = [], type(tight_spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = original_checkpoint(df)
        if df.sparkSession is tight_spark:
            plans.append(get_physical_plan(df))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record_plan)
    return plans


@pytest.mark.parametrize(
    ("most_words", "most_passing"), [(sieve.MAX_WORDS, 1500), (2, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, most_words, most_passing
):
    df = spark.range(10_000).selectExpr("id", "nullif(id, 0) AS key")
    filtered_df = sieve.KeyBloomFilter(
        df.filter("id < 1000").select("key"), most_words
    ).sift(df)
    assert (
        filtered_df.filter("id < 1000").count() == 1000
        and filtered_df.count() <= most_passing
    )


def test_only_pings_near_changed_stops_are_rematched(spark):
    stored_df = visits.with_nearest_stop(
        create_df(spark, PINGS.schema, TRIP_PINGS),
        create_df(spark, STOPS.schema, STREET_STOPS),
    )
    changed_stops = [
        ("s1", "Renamed", 1.0, 0.01),
        ("s2", None, 1.0, 0.024),
        ("a", None, 1.0, 0.2),
        ("z", None, 1.0, 0.305),
    ]
    stops_df = create_df(spark, STOPS.schema, changed_stops + STREET_STOPS[3:])
    stable_df, stale_df = visits.split_stable_and_stale_matches(stored_df, stops_df)
    result_df = stable_df.unionByName(visits.rematched(stale_df, stops_df))
    assert rows(result_df) == rows(
        visits.rematched(stored_df, stops_df).select(*result_df.columns)
    )
    assert stale_df.count() < len(TRIP_PINGS) / 3


def test_shapes_over_size_limit_are_not_broadcast(tight_spark):
    sessions_df = create_df(
        tight_spark, DISPATCH.schema, [("bus", 0, DAY, "0", 1)]
    ).drop("count")
    point_expr = "named_struct('latitude', 1D, 'longitude', place / 100D, 'along_km', double(place))"
    shape_expr = f"transform(sequence(id, 40), place -> {point_expr}) AS shape"
    shapes_df = tight_spark.range(1).selectExpr("string(id) AS route_id", shape_expr)
    for transform in (tracks.map_matched, tracks.off_route):
        result_df = transform(
            sessions_df, create_df(tight_spark, PINGS.schema, TRIP_PINGS), shapes_df
        )
        assert not re.search(
            r"BroadcastHashJoin \[route_id#\d+\]", get_physical_plan(result_df)
        )


def test_raw_text_is_retained_only_for_rejection_candidates(spark):
    suspect_pings = [
        ("bus", "2", "2", " 7", ms_to_datetime(DAY)),
        (None, "1", "1", "8", ms_to_datetime(DAY)),
    ]
    valid_pings = [
        ("bus", "1", "1", str(ms), ms_to_datetime(DAY)) for ms in range(1000)
    ]
    raw_df = create_df(spark, RAW_SCHEMAS["gps_raw"], suspect_pings + valid_pings)
    raw_timestamps = rows(
        pings.find_rejection_candidates(
            raw_df, pings.fixes(pings.get_valid_pings(raw_df))
        ).select("text.timestamp")
    )
    assert {("7",), (" 7",), ("8",)} <= set(raw_timestamps) and len(raw_timestamps) < 30


def assert_iterations_do_not_shuffle_graph(plans):
    iteration_plans = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert len(iteration_plans) > 1 and not any(
        "BroadcastExchange" in plan for plan in iteration_plans
    )
    shuffle_pattern = r"Exchange .*\n(.*(Filter|Project|TableCacheQueryStage).*\n)*.*InMemoryTableScan"
    assert not any(re.search(shuffle_pattern, plan) for plan in iteration_plans)


def test_line_search_shuffles_hops_only_before_first_iteration(
    tight_spark, stored_plans
):
    hops_df = tight_spark.range(3).selectExpr(
        "id AS line", "1 AS position", "id AS source", "id + 1 AS destination"
    )
    origins_df = tight_spark.range(1).selectExpr(
        "id AS search", "id AS stop_id", "0 AS cost"
    )
    assert rows(line_search.search_lines(origins_df, hops_df, "cost + 1", "fare")) == [
        (0, stop, stop) for stop in range(4)
    ]
    assert_iterations_do_not_shuffle_graph(stored_plans)


def test_salted_self_join_returns_unique_pairs_and_distributes_skewed_key(spark):
    df = spark.range(300).selectExpr("IF(id < 290, 0, id) AS key", "id")
    joined_df = joins.salted_self_join(
        df, ["key"], expr("id % 2 = 0"), rows_per_salt=10
    )
    assert joined_df.count() == joined_df.distinct().count() == 145 * 290 + 5
    assert (
        joined_df.select(spark_partition_id(), "key")
        .filter("key = 0")
        .distinct()
        .count()
        > 1
    )


def test_encounters_join_reuses_one_shuffle_for_both_sides(spark):
    follower_pings = [
        ("other", lat, lon, ms + 15_000) for _, lat, lon, ms in TRIP_PINGS
    ]
    encounters_df = movement.find_encounters(
        create_df(spark, PINGS.schema, TRIP_PINGS + follower_pings)
    )
    assert [row.contacts for row in encounters_df.collect()] == [len(TRIP_PINGS)]
    assert (
        get_physical_plan(encounters_df)
        .split("== Initial Plan ==")[0]
        .count("- Exchange hashpartitioning(slot")
        == 1
    )


def test_segment_visits_prefilters_off_route_visits(spark):
    visits_df = spark.range(500).selectExpr(
        "'bus' AS vehicle_no", "id AS timestamp", "string(id) AS stop_id"
    )
    bucketed_sessions_df = sessions.bucket_sessions_by_hour(
        create_df(spark, DISPATCH.schema, [("bus", 0, 500, "r", 1)] * 2), visits_df
    )
    counts_df = visits.segment_visits(
        visits_df,
        bucketed_sessions_df,
        create_df(spark, STOP_PAIRS.schema, [("r", "1", "2", 1)]),
    )
    actual = rows(counts_df.select("stop_id", "copies"))
    assert {("1", 2), ("2", 2)} <= set(actual) and len(actual) < 20


def test_pagerank_shuffles_edges_only_before_first_iteration(tight_spark, stored_plans):
    edges = [(node, node + 1, 1) for node in range(12)]
    scores_df = pagerank.pagerank(
        create_df(tight_spark, "source int, destination int, weight int", edges)
    )
    unnormalized_ranks = [1 - 0.85 ** (node + 1) for node in range(13)]
    assert [score for _, score in rows(scores_df)] == pytest.approx(
        [rank / sum(unnormalized_ranks) for rank in unnormalized_ranks]
    )
    assert_iterations_do_not_shuffle_graph(stored_plans)


def test_pings_far_from_stops_are_filtered_before_shuffle_join_with_large_index(
    tight_spark, monkeypatch
):
    row_counts, original_pick = [], nearest._pick
    monkeypatch.setattr(
        nearest,
        "_pick",
        lambda df, *args: row_counts.append(df.count()) or original_pick(df, *args),
    )
    stop_index = nearest.NearbyStops(
        create_df(tight_spark, STOPS.schema, STREET_STOPS), 0.03
    )
    result_df = stop_index.nearest(create_df(tight_spark, PINGS.schema, TRIP_PINGS))
    assert rows(result_df.select("stop_id")) == sorted(
        stop[:1] for stop in STREET_STOPS
    )
    assert row_counts[0] < len(TRIP_PINGS) / 2


def test_ping_session_join_uses_sort_merge_only_when_partition_exceeds_task_memory(
    spark, shuffling_spark
):
    hash_join_spark = spark.newSession()
    hash_join_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    trips = [
        ("bus", 0, 2_000_000, "r", 1),
        ("bus", 1_500_000, DAY, "q", 1),
        ("idle", 0, DAY, "r", 1),
    ]

    def match_pings(session):
        inputs = (
            (DISPATCH, trips),
            (PINGS, [*TRIP_PINGS, ("bus", None, None, 5)]),
            (STOPS, STREET_STOPS),
        )
        return visits.match_session_pings_to_stops(
            *(create_df(session, table.schema, values) for table, values in inputs)
        )

    expected_rows = rows(match_pings(spark))
    assert len(expected_rows) == 202 + 250 + 1
    for session, join_strategy in (
        (hash_join_spark, "ShuffledHashJoin"),
        (shuffling_spark, "SortMergeJoin"),
    ):
        result_df = match_pings(session)
        assert re.findall(
            r"(\w+Join) \[vehicle_no#.* >= sessionstarttime",
            get_physical_plan(result_df),
        ) == [join_strategy]
        assert rows(result_df) == expected_rows


def test_partial_medians_of_shape_points_are_not_shuffled(spark):
    sessions_df = create_df(
        spark, DISPATCH.schema, [("bus", 0, TRIP_PINGS[-1][-1], "r", 1)]
    )
    steps_df = movement.join_session_steps(
        sessions_df, movement.tracked_steps(create_df(spark, PINGS.schema, TRIP_PINGS))
    )
    shapes_df = shape_inference.infer_route_shapes(
        steps_df, create_df(spark, "route_id string", [("r",)]), fewest_trips=1
    )
    assert not re.search(
        r"Exchange .*point_no.*\n.*partial_(median|percentile)",
        get_physical_plan(shapes_df),
    )
    assert {row.latitude for row in shapes_df.collect()} == {1.0}


def test_trip_features_join_steps_to_sessions_once(tight_spark, stored_plans):
    sessions_df = create_df(tight_spark, DISPATCH.schema, [("bus", 0, DAY, "r", 1)])
    leg_schema = "vehicle_no string, route_id string, source string, destination string, departure_ms long, arrival_ms long"
    steps_df = movement.build_steps_without_gaps(
        create_df(tight_spark, PINGS.schema, TRIP_PINGS)
    )
    features_df = anomalies.compute_trip_features(
        sessions_df,
        steps_df,
        create_df(tight_spark, leg_schema, [("bus", "r", "a", "b", 0, 9)]),
    )
    plans = (
        plan.split("== Initial Plan ==")[-1]
        for plan in (*stored_plans, get_physical_plan(features_df))
    )
    assert (
        len(re.findall(r"Join .*\(end_ms#\d+L >= sessionstarttime", "\n".join(plans)))
        == 1
    )
    assert rows(features_df.select("pace", "unusual_path_share", "scorable")) == [
        (1.0, 0.0, True)
    ]
