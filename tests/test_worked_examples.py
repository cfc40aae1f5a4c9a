"""Test reports against hand-computed results on small inputs, with boundary values at and just past each threshold."""

from datetime import date

import pytest

from kerbside.plans import (
    calls,
    legs,
    network,
    pings,
    quality,
    segments,
    sessions,
    trips,
    visits,
)
from kerbside.sources import tables
from kerbside.sources.archive import RAW_SCHEMAS
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    NEW_YEAR_MS,
    assert_same_rows,
    create_df,
    ms_to_datetime,
    rows,
)

STOP_CALLS_SCHEMA = "vehicle_no string, route_id string, stop_id string, arrival_ms bigint, departure_ms bigint"
SESSIONS_SCHEMA = (
    "userid string, sessionstarttime bigint, sessionendtime bigint, routeid string"
)
LEGS_SCHEMA = "route_id string, source string, destination string, departure_ms bigint, arrival_ms bigint, minutes double"
ROUTES_SCHEMA = "route_id string, seq string"
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


def make_leg_row(departure_ms, duration_ms, source="a", destination="b"):
    return (
        "r",
        source,
        destination,
        departure_ms,
        departure_ms + duration_ms,
        duration_ms / MINUTE,
    )


def test_transfer_requires_different_vehicle_within_30_minutes(spark):
    call_rows = [
        ("1", "in", "s", 0, 0),
        ("1", "out", "s", MINUTE, MINUTE),
        ("2", "out", "s", 30 * MINUTE, 30 * MINUTE),
        ("1", "in", "s", 2 * HOUR, 2 * HOUR),
        ("2", "out", "s", 2 * HOUR + 1, 2 * HOUR + 30 * MINUTE + 1),
        ("1", "in", "s", 5 * HOUR, 5 * HOUR),
        ("2", "out", "s", 5 * HOUR - MINUTE, 5 * HOUR),
    ]
    result_df = calls.compute_transfer_waits(
        create_df(spark, STOP_CALLS_SCHEMA, call_rows)
    )
    assert rows(result_df) == [
        ("s", "in", "out", 3, 2, 15.0, 30.0),
        ("s", "out", "in", 4, 1, 1.0, 1.0),
    ]


def test_headways_include_zero_and_one_hour_but_exclude_longer_gaps(spark):
    arrivals = [
        DAY - 20 * MINUTE,
        DAY - 20 * MINUTE,
        DAY,
        DAY + HOUR,
        DAY + 2 * HOUR + 1,
    ]
    result_df = calls.compute_headways(
        create_df(
            spark,
            STOP_CALLS_SCHEMA,
            [
                (str(vehicle_no), "r", "s", ms, ms)
                for vehicle_no, ms in enumerate(arrivals)
            ],
        )
    )
    assert rows(result_df) == [
        ("r", "s", FIRST_DAY, 1, 0.0, 0.0, None),
        ("r", "s", SECOND_DAY, 2, 40.0, 60.0, 25.0),
    ]


def test_bunching_includes_gaps_up_to_two_minutes_and_uses_first_arrival_date(spark):
    arrivals = [
        ("2", "r", "a", DAY - MINUTE),
        ("1", "r", "a", DAY + MINUTE),
        ("1", "r", "b", HOUR),
        ("2", "r", "b", HOUR),
        ("3", "r", "b", HOUR + 2 * MINUTE + 1),
        ("3", "r", "b", HOUR + 3 * MINUTE),
        ("4", "other", "b", HOUR),
    ]
    result_df = calls.detect_bunching(
        create_df(spark, STOP_CALLS_SCHEMA, [(*call, call[-1]) for call in arrivals])
    )
    assert rows(result_df) == [("r", FIRST_DAY, "1", "2", 2, 2, HOUR, DAY - MINUTE, 0)]


def test_stop_times_are_interpolated_only_between_observed_stops(spark):
    sessions_df = create_df(spark, SESSIONS_SCHEMA, [("1", 100, 300, "r")])
    routes_df = create_df(spark, ROUTES_SCHEMA, [("r", "z a b  c a y")])
    calls_df = create_df(
        spark,
        STOP_CALLS_SCHEMA,
        [
            ("1", "r", "a", 90, 100),
            ("1", "r", "a", 300, 310),
            ("1", "r", "y", 301, 302),
        ],
    )
    result_df = trips.interpolate_stop_times(
        sessions_df, trips.observed_stops(sessions_df, calls_df, routes_df), routes_df
    )
    assert rows(
        result_df.select("stop_no", "stop_id", "basis", "arrival_ms", "departure_ms")
    ) == [
        (1, "z", "unknown", None, None),
        (2, "a", "observed", 90, 100),
        (3, "b", "interpolated", 166, 166),
        (4, "c", "interpolated", 233, 233),
        (5, "a", "observed", 300, 310),
        (6, "y", "unknown", None, None),
    ]


def test_congestion_starts_above_one_and_a_half_times_baseline(spark):
    baseline_legs = [
        make_leg_row(departure_ms, 2 * MINUTE) for departure_ms in range(6)
    ]
    slow_legs = [
        make_leg_row(22 * HOUR, 3 * MINUTE),
        make_leg_row(23 * HOUR, 3 * MINUTE + 1),
        make_leg_row(DAY, 3 * MINUTE),
        make_leg_row(DAY, 7 * MINUTE),
    ]
    result_df = legs.detect_congestion_episodes(
        create_df(
            spark,
            LEGS_SCHEMA,
            [*baseline_legs, *slow_legs, make_leg_row(DAY + 2 * HOUR, 4 * MINUTE)],
        )
    )
    assert rows(result_df) == [
        ("a", "b", 23 * HOUR, 2, 3, 2.0, 5.0),
        ("a", "b", DAY + 2 * HOUR, 1, 1, 2.0, 4.0),
    ]


def test_back_to_back_sessions_do_not_increase_peak_fleet(spark):
    session_rows = [
        ("1", 0, 10),
        ("1", 5, 20),
        ("2", 20, 40),
        ("3", 39, 50),
        ("4", DAY - 9, DAY),
        ("5", DAY - 1, DAY + 1),
    ]
    result_df = sessions.compute_peak_fleet(
        create_df(
            spark,
            SESSIONS_SCHEMA,
            [(*session, "r") for session in session_rows] + [("6", 0, 99, None)],
        )
    )
    assert rows(result_df) == [("r", FIRST_DAY, 5, 2, 39), ("r", SECOND_DAY, 1, 1, DAY)]


def test_duty_block_continues_across_gaps_up_to_30_minutes(spark):
    session_rows = [
        (0, HOUR, "r"),
        (MINUTE, 2 * MINUTE, None),
        (90 * MINUTE, 2 * HOUR, "q"),
        (150 * MINUTE + 1, 3 * HOUR, "q"),
    ]
    assert rows(
        sessions.build_duty_blocks(
            create_df(
                spark, SESSIONS_SCHEMA, [("1", *session) for session in session_rows]
            )
        )
    ) == [
        ("1", 0, 2 * HOUR, 3, 2, 90 * MINUTE, 30 * MINUTE),
        ("1", 150 * MINUTE + 1, 3 * HOUR, 1, 1, 30 * MINUTE - 1, 0),
    ]


def test_earliest_arrivals_start_at_7am_and_allow_zero_wait_transfers(spark):
    start_ms = 7 * HOUR
    call_offsets = [
        ("early", "hub", -1),
        ("early", "a", 5),
        ("1", "hub", 0),
        ("1", "a", 10),
        ("2", "a", 10),
        ("2", "b", 10 + 30 * MINUTE),
        ("missed", "a", 9),
        ("missed", "c", 20),
        ("too slow", "hub", 1),
        ("too slow", "d", 2 + 30 * MINUTE),
    ]
    rides_df = calls.rides(
        create_df(
            spark,
            STOP_CALLS_SCHEMA,
            [
                (vehicle_no, "r", stop_id, start_ms + offset_ms, start_ms + offset_ms)
                for vehicle_no, stop_id, offset_ms in call_offsets
            ],
        )
    )
    result_df = network.compute_earliest_arrivals(
        rides_df, create_df(spark, "agency string, hub string", [("town", "hub")])
    )
    expected_offsets = {"a": 10, "b": 10 + 30 * MINUTE, "hub": 0}
    assert rows(result_df) == [
        ("town", FIRST_DAY, "hub", stop_id, start_ms + offset_ms)
        for stop_id, offset_ms in expected_offsets.items()
    ]


def test_reconciliation_prefers_matching_route_over_larger_overlap(spark):
    dispatch_rows = [
        ("1", 0, 100, "r"),
        ("1", 0, 100, "x"),
        ("1", 0, 100, None),
        ("2", 0, 100, "r"),
    ]
    known_session_rows = [("1", 0, 100, "q"), ("1", 50, 150, "r"), ("2", 51, 150, "r")]
    result_df = quality.reconcile_dispatch_files(
        create_df(spark, SESSIONS_SCHEMA, dispatch_rows),
        create_df(spark, SESSIONS_SCHEMA, known_session_rows),
    )
    assert rows(result_df.select("userid", "routeid", "known_route", "verdict")) == [
        ("1", None, "q", "other_route"),
        ("1", "r", "r", "known"),
        ("1", "x", "q", "other_route"),
        ("2", "r", None, "missing"),
    ]


def test_misspelt_vehicle_ids_map_to_variant_with_most_pings(spark):
    pings_df = create_df(
        spark,
        "vehicle_no string",
        zip(["AB12", "AB12", "ab 12", "AB13", "/", "-", None]),
    )
    result_df = quality.find_misspelt_vehicle_ids(
        create_df(spark, "userid string", zip(["AB/12"] * 3)), pings_df
    )
    assert rows(result_df) == [("AB/12", "AB12", 0, 3), ("ab 12", "AB12", 1, 0)]


def test_only_formatting_errors_are_repaired(spark):
    raw_values = [
        ("1,5", str(NEW_YEAR_MS)),
        ("2", "1704067200"),
        ("3", "2024-01-01T00:00:00Z"),
    ]
    raw_values += [
        ("4", str(NEW_YEAR_MS)),
        ("91,5", str(NEW_YEAR_MS)),
        ("5", "1704067201"),
    ]
    raw_df = create_df(
        spark,
        RAW_SCHEMAS["gps_raw"],
        [
            ("1", latitude, "8", timestamp, ms_to_datetime(NEW_YEAR_MS))
            for latitude, timestamp in raw_values
        ],
    )
    result_df = pings.repair_pings(raw_df).select("latitude", "timestamp", "time_fault")
    assert rows(result_df) == [
        (1.5, NEW_YEAR_MS, None),
        (2.0, NEW_YEAR_MS, "seconds"),
        (3.0, NEW_YEAR_MS, "iso_text"),
    ]


def test_funnel_counts_each_ping_once_per_stage(spark):
    ping_rows = [
        ("1", 1.0, 1.0, 10),
        ("1", 1.1, 1.0, 20),
        ("1", 1.0, 1.0, 21),
        ("1", None, 1.0, 15),
    ]
    result_df = quality.compute_ping_funnel(
        create_df(spark, SESSIONS_SCHEMA, [("1", 10, 20, "r"), ("1", 0, 20, "q")]),
        create_df(
            spark,
            f"{tables.PINGS.schema}, landed_at timestamp",
            [(*ping, ms_to_datetime(HOUR)) for ping in ping_rows],
        ),
        create_df(spark, tables.STOPS.schema, [("a", "A", 1.0, 1.0)]),
    )
    assert rows(result_df) == [(FIRST_DAY, 4, 3, 2, 1)]


def test_running_times_accumulate_medians_and_count_missing_segments(spark):
    leg_rows = [
        make_leg_row(0, MINUTE),
        make_leg_row(0, 3 * MINUTE),
        make_leg_row(0, 5 * MINUTE, "c", "d"),
    ]
    result_df = legs.compute_running_times(
        create_df(spark, LEGS_SCHEMA, leg_rows),
        create_df(spark, ROUTES_SCHEMA, [("r", "a b c d"), ("idle", "a b")]),
    )
    assert rows(result_df.drop("route_id", "source", "destination")) == [
        (1, 2, 2.0, 2.0, 0),
        (2, 0, None, 2.0, 1),
        (3, 1, 5.0, 7.0, 1),
    ]


def test_bias_compares_weighted_forward_pair_mean_with_leg_mean(spark):
    schema = "route_id string, source string, destination string, forward_pairs bigint, mean_minutes double"
    hourly_df = create_df(
        spark, schema, [("r", "a", "b", 3, 2.0), ("r", "a", "b", 1, 6.0)]
    )
    legs_df = create_df(
        spark,
        LEGS_SCHEMA,
        [make_leg_row(0, 3 * MINUTE), make_leg_row(59 * MINUTE, MINUTE)],
    )
    assert rows(legs.compute_hourly_method_bias(legs_df, hourly_df)) == [
        ("r", "a", "b", 2, 1, 2.0, 3.0, 1.0)
    ]


@pytest.mark.parametrize("size", [10, 100])
def test_counted_visits_do_not_fan_out_with_overlapping_sessions(spark, size):
    ping_rows = [("ab"[second % 2], "1", second * 1000) for second in range(size)]
    stop_pings_df = create_df(
        spark, "stop_id string, vehicle_no string, timestamp bigint", ping_rows
    )
    sessions_df = create_df(
        spark,
        SESSIONS_SCHEMA,
        [("1", second * 1000, HOUR, "r") for second in range(size)],
    )
    counted_visits_df = visits.counted_visits(
        stop_pings_df, sessions.bucket_sessions_by_hour(sessions_df, stop_pings_df)
    )
    assert rows(counted_visits_df.select("timestamp_val", "copies")) == [
        (second * 1000, second + 1) for second in range(size)
    ]

    weighted_durations = sorted(
        (b - a, (a + 1) * (b + 1))
        for a in range(0, size, 2)
        for b in range(a + 1, size, 2)
    )
    total_weight = sum(weight for _, weight in weighted_durations)
    cumulative_weights = [
        (
            seconds,
            sum(
                weight for duration, weight in weighted_durations if duration <= seconds
            ),
        )
        for seconds in range(size)
    ]
    expected_percentiles = [
        next(
            seconds / 60
            for seconds, count in cumulative_weights
            if 100 * count >= q * total_weight
        )
        for q in (50, 90, 99)
    ]
    result_df = segments.compute_forward_percentiles(
        create_df(spark, tables.STOP_PAIRS.schema, [("r", "a", "b", 1)]),
        counted_visits_df,
    )
    assert_same_rows(
        result_df.collect(), [("r", "a", "b", total_weight, *expected_percentiles)]
    )


def test_preview_short_circuits_at_limit_and_otherwise_includes_unmatched_rows(spark):
    timestamp_expr = (
        "IF(id < 50000, id, bigint(raise_error('read too far'))) AS timestamp"
    )
    pings_df = spark.range(0, 100_000, 1, 10).selectExpr(
        "'1' AS vehicle_no", "1D AS latitude", "1D AS longitude", timestamp_expr
    )
    sessions_df = create_df(
        spark, SESSIONS_SCHEMA, [("1", 1, HOUR, "r"), ("2", 0, 1, "r")]
    )
    assert (
        sessions.preview_session_pings(sessions_df, pings_df, 10)
        .filter("userid = vehicle_no")
        .count()
        == 10
    )
    small_pings_df = create_df(
        spark, tables.PINGS.schema, [("1", 1.0, 1.0, 0), ("1", 1.0, 1.0, 1)]
    )
    assert rows(
        sessions.preview_session_pings(sessions_df, small_pings_df, 10).select(
            "userid", "timestamp"
        )
    ) == [(None, 0), ("1", 1), ("2", None)]
