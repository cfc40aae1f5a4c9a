"""Compare each operator with a brute-force implementation on random data."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from kerbside.operators import curves, nearest, ordered
from kerbside.operators.components import connected_components
from kerbside.operators.intervals import IntervalJoin, PreparedJoin, overlap_join
from kerbside.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    salted_join,
)
from kerbside.operators.line_search import search_lines
from kerbside.operators.proximity import join_within_radius
from kerbside.operators.spans import merge_spans
from kerbside.session import overridden
from tests.support import (
    HOUR,
    KM_PER_DEGREE,
    MINUTE,
    assert_same_rows,
    distance_to_segment,
    douglas_peucker,
    create_df,
    haversine,
    get_physical_plan,
    rows,
)

STOPS_SCHEMA = "stop_id string, lat_stop double, lon_stop double"
POSITIONS_SCHEMA = "id int, latitude double, longitude double"


@pytest.fixture
def chance():
    return random.Random(5)


def generate_positions(rng, count, stddev):
    """Generate random positions near the North Pole, the antimeridian, (0, 0) and a mid-latitude town."""
    centres = [(90, 0), (-17, 180), (0, 0), (48, 11)]
    return [
        (
            min(90.0, max(-90.0, lat + rng.gauss(0, stddev))),
            (lon + rng.gauss(0, stddev) + 180) % 360 - 180,
        )
        for lat, lon in rng.choices(centres, k=count)
    ]


def generate_time_near_quarter_hour(rng, max_quarter_hours=20):
    return rng.randrange(
        -max_quarter_hours, max_quarter_hours
    ) * 15 * MINUTE + rng.choice([-1, 0, 0, 1])


def test_nearest_stop_is_exact_at_any_distance(spark, chance):
    stop_coords = [
        coords
        for coords in generate_positions(chance, 200, 0.01)
        + generate_positions(chance, 60, 3)
        if coords[0] < 90
    ]
    stops = [
        (f"s{number:03d}", *coords)
        for number, coords in enumerate(stop_coords + stop_coords[:20])
    ]
    antipodes = [(-lat, lon - math.copysign(180, lon)) for lat, lon in stop_coords[:20]]
    positions = list(
        enumerate(
            generate_positions(chance, 1200, 0.01)
            + generate_positions(chance, 600, 50)
            + antipodes
            + stop_coords[:30]
        )
    )
    invalid_stops = [("a", None, 0.0), ("b", 90.5, 0.0)]
    expected_rows = [
        (n, *min((haversine(*coords, lat, lon), stop) for stop, lat, lon in stops))
        for n, coords in positions
    ]

    points_df = create_df(
        spark,
        POSITIONS_SCHEMA,
        [(n, *coords) for n, coords in positions] + [(-1, None, 0.0), (-2, 0.0, 180.5)],
    )
    stops_df = create_df(spark, STOPS_SCHEMA, stops[::-1] + invalid_stops)
    result_df = nearest.nearest_stop(points_df, stops_df).select("id", "km", "stop_id")
    assert_same_rows(
        result_df.collect(), expected_rows + [(-1, None, None), (-2, None, None)]
    )
    result_df = (
        nearest.NearbyStops(stops_df, 0.2)
        .nearest(points_df)
        .select("id", "km", "stop_id")
    )
    assert_same_rows(
        result_df.collect(), [row for row in expected_rows if row[1] <= 0.2]
    )


@pytest.mark.parametrize(
    "stops, wanted",
    [
        ([("b", 20.0, 9.5), ("a", 20.0, 10.5), ("c", 20.0, 10.5)], "a"),
        ([("a", 91.0, 0.0)], None),
    ],
)
def test_nearest_stop_handles_ties_and_no_valid_stops(spark, stops, wanted):
    result_df = nearest.nearest_stop(
        create_df(spark, POSITIONS_SCHEMA, [(1, 20.0, 10.0)]),
        create_df(spark, STOPS_SCHEMA, stops),
    )
    assert rows(result_df.select("stop_id")) == [(wanted,)]


@pytest.mark.parametrize("salted", [False, True])
def test_join_within_radius_returns_each_pair_once(spark, chance, salted):
    points = [
        (point_id, *coords)
        for point_id, coords in enumerate(generate_positions(chance, 300, 0.005))
    ]
    expected_rows = [
        (a[0], b[0])
        for a in points
        for b in points
        if haversine(*a[1:], *b[1:]) <= 0.15
    ]
    df = create_df(spark, POSITIONS_SCHEMA, points)
    assert (
        rows(join_within_radius(df, df, 0.15, salted=salted).select("a.id", "b.id"))
        == expected_rows
    )


def test_salted_join_distributes_skewed_key(spark):
    left_df = spark.range(300).selectExpr("IF(id < 290, 0, id) AS key", "id AS a")
    joined_df = salted_join(
        left_df, left_df.toDF("key", "b"), ["key"], rows_per_salt=10
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 290**2 + 10
    assert max(partition_sizes) < 0.7 * sum(partition_sizes)


def test_broadcast_depends_on_measured_bytes(spark):
    def is_broadcast(text_length):
        lookup_df = spark.range(10).selectExpr(
            "id", f"array(struct(repeat('x', {text_length}) AS text)) AS nested"
        )
        return "BroadcastHashJoin" in get_physical_plan(
            spark.range(10**9).join(broadcast_if_small(lookup_df), "id")
        )

    with overridden(spark, {BROADCAST_LIMIT_SETTING: 10_000}):
        assert is_broadcast(10) and not is_broadcast(1000)


def test_interval_join_handles_touching_reversed_and_unbounded_intervals(spark, chance):
    events = [
        (chance.choice(["a", "b", None]), generate_time_near_quarter_hour(chance))
        for _ in range(150)
    ]
    events += [("a", None), ("a", 2**63 - 1), ("a", -(2**63))]
    intervals = [
        (
            chance.choice(["a", "b", "c", None]),
            generate_time_near_quarter_hour(chance),
            generate_time_near_quarter_hour(chance),
        )
        for _ in range(60)
    ]
    intervals += [
        ("a", -(2**63), 2**63 - 1),
        ("b", 0, 10**15),
        ("b", 10**14, 10**15),
        ("a", None, 5),
        ("a", 7, 7),
        *intervals[:9],
    ]

    def is_match(event, interval):
        return (
            None not in (*event, *interval)
            and event[0] == interval[0]
            and interval[1] <= event[1] <= interval[2]
        )

    join = IntervalJoin({"key": "owner"}, "ms", "opens", "closes")
    events_df = create_df(spark, "key string, ms bigint", events)
    intervals_df = create_df(
        spark, "owner string, opens bigint, closes bigint", intervals
    )
    bucketed_df = join.file(intervals_df, events_df)
    expected_matches = [
        event + interval
        for event in events
        for interval in [iv for iv in intervals if is_match(event, iv)] or [(None,) * 3]
    ]
    assert_same_rows(
        join.match(events_df, bucketed_df, "left").collect(), expected_matches
    )
    for events_per_salt in (1000, 2):
        prepared_join = PreparedJoin(join, intervals_df, events_df, events_per_salt)
        assert_same_rows(
            prepared_join.match(events_df, "left").collect(), expected_matches
        )
        assert_same_rows(
            prepared_join.unmatched().collect(),
            [iv for iv in intervals if not any(is_match(e, iv) for e in events)],
        )
    expected_counts = [
        (*event, match_count)
        for event in events
        if (match_count := sum(is_match(event, interval) for interval in intervals))
    ]
    assert_same_rows(join.count(events_df, bucketed_df).collect(), expected_counts)


def test_intervals_between_close_events_are_matched_exactly(spark):
    events_df = create_df(
        spark, "key string, ms bigint", [("a", ms) for ms in (10, 20, 20, 30)]
    )
    unmatched_intervals = [("a", 0, 9), ("a", 11, 19), ("a", 21, 29), ("a", 31, 40)]
    intervals = [
        *unmatched_intervals,
        ("a", 11, 20),
        ("a", 20, 20),
        ("a", 20, 29),
        ("a", 11, 29),
        ("a", 30, 40),
    ]
    join = IntervalJoin({"key": "owner"}, "ms", "opens", "closes")
    intervals_df = create_df(
        spark, "owner string, opens bigint, closes bigint", intervals
    )
    assert (
        rows(PreparedJoin(join, intervals_df, events_df).unmatched())
        == unmatched_intervals
    )


def test_interval_join_distributes_single_key_and_hour_across_partitions(
    shuffling_spark,
):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    events_df = session.range(60_000).selectExpr("'a' AS key", "id AS ms")
    intervals_df = session.range(3).selectExpr(
        "'a' AS owner", "0L AS opens", f"{HOUR}L AS closes"
    )
    join = PreparedJoin(
        IntervalJoin({"key": "owner"}, "ms", "opens", "closes"),
        intervals_df,
        events_df,
        events_per_salt=2000,
    )
    partition_sizes = [
        count
        for _, count in join.match(events_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 180_000 and max(partition_sizes) < 100_000


def test_overlap_join_counts_long_overlaps_once(spark, chance):
    intervals = [
        (
            1,
            *sorted(
                (
                    generate_time_near_quarter_hour(chance),
                    generate_time_near_quarter_hour(chance),
                )
            ),
        )
        for _ in range(40)
    ]
    left_df = create_df(spark, "key int, a bigint, b bigint", intervals)
    result_df = overlap_join(
        left_df, left_df.toDF("key", "c", "d"), ["key"], ("a", "b"), ("c", "d")
    )
    assert_same_rows(
        result_df.collect(),
        [
            x + y[1:]
            for x in intervals
            for y in intervals
            if x[1] <= y[2] and y[1] <= x[2]
        ],
    )


@pytest.mark.parametrize("gap", [0, 5 * MINUTE, 45 * MINUTE, 2 * HOUR])
def test_merge_spans_across_hours(spark, chance, gap):
    starts = [
        (key, chance.randrange(-500, 500) * 5 * MINUTE + chance.choice([0, 1]))
        for key in [1, 1, 1, 1, 2] * 70
    ]
    spans = [
        (key, ms, ms + chance.choice([0] * 12 + [5 * MINUTE] * 12 + [3 * HOUR]), 1)
        for key, ms in starts
    ]
    merged_spans = []
    for key, start, end, _ in sorted(spans):
        if (
            merged_spans
            and merged_spans[-1][0] == key
            and start - merged_spans[-1][2] <= gap
        ):
            merged_spans[-1][2:] = (
                max(end, merged_spans[-1][2]),
                merged_spans[-1][3] + 1,
            )
        else:
            merged_spans.append([key, start, end, 1])
    df = create_df(spark, "key int, start_ms bigint, end_ms bigint, spans int", spans)
    assert_same_rows(
        merge_spans(df, ["key"], gap, {"spans": "sum"}).collect(), merged_spans
    )


def test_adjacent_rows_across_empty_hours(spark, chance):
    times_by_key = {
        key: sorted(
            {generate_time_near_quarter_hour(chance, 100) for _ in range(count)}
        )
        for key, count in enumerate([200, 12, 1])
    }
    df = create_df(
        spark,
        "key int, ms bigint",
        [(key, ms) for key in times_by_key for ms in times_by_key[key]],
    )
    expected_rows = [
        (key, *values)
        for key, times in times_by_key.items()
        for values in zip(times, [None, *times], [*times[1:], None])
    ]
    assert (
        rows(
            ordered.with_adjacent_rows(df, ["key"], ["ms"]).select(
                "key", "ms", "previous.ms", "next.ms"
            )
        )
        == expected_rows
    )
    for max_gap_ms in (15 * MINUTE, 2 * HOUR):
        result_df = ordered.with_previous_row_within(
            df, ["key"], ["ms"], max_gap_ms
        ).select("key", "ms", "previous.ms")
        assert rows(result_df) == [
            row[:3]
            for row in expected_rows
            if row[2] is not None and row[1] - row[2] <= max_gap_ms
        ]


def test_exact_median_with_repeated_values(spark, chance):
    values_by_key = {
        count: [chance.randrange(-6, 6) / 4 for _ in range(count)]
        for count in range(1, 40)
    }
    df = create_df(
        spark,
        "key int, value double",
        [(key, value) for key in values_by_key for value in values_by_key[key]],
    )
    result_df = ordered.compute_exact_median(df, ["key"], "value", slice_width=1.0)
    assert rows(result_df) == [
        (key, key, statistics.median(values)) for key, values in values_by_key.items()
    ]


def test_connected_components_of_long_chain_and_star_with_small_merge_batches(
    spark, chance
):
    node_ids = chance.sample(range(10**6), 2603)
    chain = node_ids[:2000]
    star = node_ids[2000:2600]
    pair = node_ids[2600:2602]
    self_loop = node_ids[2602:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        pair,
        pair,
        pair[::-1],
        self_loop * 2,
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8k"}):
        result_df = connected_components(
            create_df(spark, "a bigint, b bigint", chance.sample(edges, len(edges))),
            edges_per_merge=400,
        )
    assert rows(result_df) == sorted(
        (node, min(component))
        for component in (chain, star, pair, self_loop)
        for node in component
    )


def test_line_search_finds_shortest_paths(spark, chance):
    hops = []
    for line in range(12):
        elapsed = 0
        for position, pair in enumerate(
            itertools.pairwise(chance.choices(range(45), k=7))
        ):
            length = chance.randrange(1, 50)
            elapsed += length
            hops.append((line, position, *pair, length, elapsed))
    min_costs = {(origin, origin): 0 for origin in (hops[0][2], hops[30][2], 99)}
    origins_df = create_df(
        spark, "origin int, stop_id int, cost int", [(*key, 0) for key in min_costs]
    )
    for _, (_, _, source, destination, length, _) in itertools.product(range(45), hops):
        for (origin, stop), cost in list(min_costs.items()):
            if stop == source and cost + length < min_costs.get(
                (origin, destination), math.inf
            ):
                min_costs[origin, destination] = cost + length
    hops_df = create_df(
        spark,
        "line int, position int, source int, destination int, length int, elapsed int",
        hops,
    )
    result_df = search_lines(
        origins_df, hops_df, "cost - elapsed + length", "fare + elapsed"
    )
    assert rows(result_df) == sorted((*key, cost) for key, cost in min_costs.items())


def test_matcher_finds_minimum_cost_monotonic_match(chance):
    for _ in range(40):
        fixes, shape = (
            [(chance.random(), chance.random()) for _ in range(chance.randint(1, 6))]
            for _ in range(2)
        )

        def compute_cost(indexes):
            return sum(
                haversine(*fix, *shape[index])
                for fix, index in zip(fixes, indexes, strict=True)
            )

        matched_indexes = list(
            curves.Matcher(
                *np.array(fixes).T, *np.array(shape).T, block_cells=1
            ).points()
        )
        assert matched_indexes == sorted(matched_indexes)
        candidates = itertools.combinations_with_replacement(
            range(len(shape)), len(fixes)
        )
        assert compute_cost(matched_indexes) == pytest.approx(
            min(map(compute_cost, candidates))
        )


def test_simplification_of_short_stationary_and_very_long_tracks(spark, chance):
    random_walk = list(
        itertools.accumulate(
            complex(chance.gauss(1e-4, 1e-4), chance.gauss(0, 1e-4))
            for _ in range(9000)
        )
    )
    zigzag = [complex(step * 1e-6, step % 2) for step in range(200_000)]
    corner_track = [
        complex(min(step, 359), max(step - 359, 0)) / 1e4 for step in range(3600)
    ]
    corner_tracks = [corner_track[:size] for size in (2049, 2051, 3600)]
    tracks = [
        [0j],
        [0j, 0j],
        [0j] * 9,
        [0j, 1j, 0j],
        [0j, *random_walk[:300]],
        [0j, *random_walk],
        *corner_tracks,
        zigzag,
    ]
    track_rows = [
        ([(ms, point.real, point.imag) for ms, point in enumerate(track)],)
        for track in tracks
    ]
    df = create_df(
        spark,
        "track array<struct<timestamp: bigint, east: double, latitude: double>>",
        track_rows,
    )
    tolerance = 0.025 / KM_PER_DEGREE
    retained_indexes = [
        row[0]
        for row in df.select(curves.simplified_indexes("track", tolerance)).collect()
    ]

    assert retained_indexes[:6] == [
        douglas_peucker(track, tolerance) for track in tracks[:6]
    ]
    assert retained_indexes[6:9] == [
        [0, 359, len(track) - 1] for track in corner_tracks
    ]
    for track, indexes in zip(tracks, retained_indexes):
        for first, last in itertools.pairwise(indexes):
            assert all(
                distance_to_segment(point, track[first], track[last]) <= tolerance
                for point in track[first:last]
            )
