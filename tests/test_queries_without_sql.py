"""Tests for queries with no SQL reference, validated by brute force, error bounds or held-out data."""

import itertools
import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from kerbside.dataset import TransitData
from kerbside.plans import tracks
from kerbside.plans.sessions import sample_sessions_for_audit
from kerbside.queries.learning import CUTOFF_MS
from tests.support import (
    HOUR,
    KM_PER_DEGREE,
    MINUTE,
    assert_same_rows,
    distance_to_segment,
    douglas_peucker,
    create_df,
    group_records,
    haversine,
)

SESSION_KEY = ("userid", "sessionstarttime")
ALL_ARCHIVES = ("awkward", "sample")


def parametrize_query(name, *archives):
    return pytest.mark.parametrize(
        "name, archive", [(name, archive) for archive in archives]
    )


def mean_absolute_error(records, label_col, predict):
    return statistics.fmean(
        abs(record[label_col] - predict(record)) for record in records
    )


@parametrize_query("joined_preview", *ALL_ARCHIVES)
def test_preview_returns_ten_rows_from_full_join(result, expected, name, archive):
    all_rows = Counter(
        tuple(record.values())
        for record in expected[archive].records("dispatch_gps_full_outer")
    )
    assert (
        result.num_rows == 10
        and Counter(tuple(record.values()) for record in result.to_pylist()) <= all_rows
    )


@parametrize_query("approx_segment_percentiles", *ALL_ARCHIVES)
def test_percentile_rank_error_is_within_one_percent(result, expected, name, archive):
    positive_records = [
        record
        for record in expected[archive].records("segment_time_taken")
        if record["time_taken"] > 0
    ]
    groups = group_records(positive_records, "route_id", "source", "destination")
    assert result.num_rows == len(groups)
    for record in result.to_pylist():
        times = np.array(
            [
                row["time_taken"]
                for row in groups[
                    record["route_id"], record["source"], record["destination"]
                ]
            ]
        )
        assert record["pairs"] == len(times)
        for percentile in (50, 90, 99):
            estimate = record[f"p{percentile}_minutes"]
            assert (times < estimate).sum() <= (percentile + 1) / 100 * len(times) + 1
            assert (times <= estimate).sum() >= (percentile - 1) / 100 * len(times) - 1


def test_audit_sample_is_uniform_and_deterministic(spark):
    sessions = spark.range(20_000).selectExpr(
        "'bus' AS userid", "id AS sessionstarttime", "'r' AS routeid"
    )
    sampled_rows = sorted(sample_sessions_for_audit(sessions).collect())
    assert sampled_rows == sorted(
        sample_sessions_for_audit(sessions.repartition(5)).collect()
    )
    assert 450 < sum(row.sessionstarttime < 10_000 for row in sampled_rows) < 550


@parametrize_query("stop_importance", *ALL_ARCHIVES)
def test_stop_importance_matches_stationary_distribution(
    result, expected, name, archive
):
    scores = result.to_pylist()
    stop_index = {record["stop_id"]: index for index, record in enumerate(scores)}
    weights = np.zeros((len(stop_index), len(stop_index)))
    for edge in expected[archive].records("distinct_segments"):
        weights[stop_index[edge["destination"]], stop_index[edge["source"]]] += 1
    assert [record["links_in"] for record in scores] == list((weights > 0).sum(1))
    assert [record["links_out"] for record in scores] == list((weights > 0).sum(0))
    weights[:, weights.sum(0) == 0] = 1
    expected_pagerank = np.linalg.solve(
        np.eye(len(stop_index)) - 0.85 * weights / weights.sum(0),
        np.full(len(stop_index), 0.15 / len(stop_index)),
    )
    assert [record["score"] for record in scores] == pytest.approx(
        expected_pagerank, rel=0.001
    )


@parametrize_query("track_simplification", *ALL_ARCHIVES)
def test_track_simplification_is_consistent_with_douglas_peucker(
    result, expected, name, archive
):
    fixes = sorted(
        expected[archive].records("gps_clean_fixes"), key=lambda fix: fix["timestamp"]
    )
    retained_fixes = {tuple(record.values()) for record in result.to_pylist()}
    actual_count = reference_count = 0
    for track in group_records(
        [fix | {"hour": fix["timestamp"] // HOUR} for fix in fixes],
        "vehicle_no",
        "hour",
    ).values():
        lon_scale = math.cos(math.radians(track[0]["latitude"]))
        points = [
            complex(fix["longitude"] * lon_scale, fix["latitude"]) * KM_PER_DEGREE
            for fix in track
        ]
        retained_indices = [
            index
            for index, fix in enumerate(track)
            if tuple(fix.values())[:4] in retained_fixes
        ]
        assert retained_indices[0] == 0 and retained_indices[-1] == len(track) - 1
        for start, end in itertools.pairwise(retained_indices):
            assert all(
                distance_to_segment(point, points[start], points[end]) <= 0.025
                for point in points[start:end]
            )
        actual_count = actual_count + len(retained_indices)
        reference_count = reference_count + len(douglas_peucker(points, 0.025))
    assert result.num_rows == actual_count <= 1.01 * reference_count


def assert_optimal_matches(records, expected):
    shapes = group_records(
        sorted(
            expected.records("route_shape_points"), key=lambda point: point["point_no"]
        ),
        "route_id",
    )
    fixes = sorted(expected.records("session_fixes"), key=lambda fix: fix["timestamp"])
    expected_tracks = group_records(
        [fix for fix in fixes if (fix["route_id"],) in shapes], *SESSION_KEY, "route_id"
    )
    matches = group_records(
        sorted(records, key=lambda record: record["timestamp"]),
        *SESSION_KEY,
        "route_id",
    )
    assert matches and matches.keys() == expected_tracks.keys()
    for key, track in expected_tracks.items():
        shape = shapes[key[2:]]
        min_costs = [0.0] * len(shape)
        for fix, match in zip(track, matches[key], strict=True):
            distances_km = [
                haversine(
                    fix["latitude"],
                    fix["longitude"],
                    point["latitude"],
                    point["longitude"],
                )
                for point in shape
            ]
            min_costs = [
                distance + prev_cost
                for distance, prev_cost in zip(
                    distances_km, itertools.accumulate(min_costs, min)
                )
            ]
            assert match["timestamp"] == fix["timestamp"]
            assert math.isclose(
                match["offset_km"], distances_km[match["point_no"] - 1], abs_tol=1e-9
            )
            assert math.isclose(
                match["along_km"],
                shape[match["point_no"] - 1]["along_km"],
                abs_tol=1e-9,
            )
        assert all(
            a["point_no"] <= b["point_no"] for a, b in itertools.pairwise(matches[key])
        )
        total_costs = [
            sum(match["offset_km"] for match in matches[key]),
            *{match["session_cost_km"] for match in matches[key]},
        ]
        assert total_costs == pytest.approx([min(min_costs)] * 2, rel=1e-9)


@parametrize_query("route_map_matching", *ALL_ARCHIVES)
def test_map_matching_has_minimum_cost(result, expected, name, archive):
    assert_optimal_matches(result.to_pylist(), expected[archive])


def test_chunked_map_matching_has_minimum_cost(spark, archives, expected):
    data = TransitData(spark, archives["awkward"])
    matched_df = tracks.map_matched(
        data.sessions, data.fixes, data.shapes, fixes_per_part=250
    )
    assert "Union" in matched_df._jdf.queryExecution().toString()
    assert_optimal_matches(matched_df.toArrow().to_pylist(), expected["awkward"])


def test_chunking_large_tracks_does_not_change_results(spark):
    rng, chunk_size = np.random.default_rng(0), 100
    path = np.cumsum(rng.normal([1e-4, 0], 2e-4, (600, 2)), axis=0) + [50, 8]
    path[450:] = path[450]
    values = [
        ("bus", 50 * step, *point) for step, point in enumerate(path.tolist())
    ] + [("other", 0, 1.0, 1.0)]
    fixes = create_df(
        spark,
        "vehicle_no string, timestamp bigint, latitude double, longitude double",
        values,
    )
    trips = [("bus", 0, HOUR, "r"), ("bus", 777, 20_000, "r")]
    sessions = create_df(
        spark,
        "userid string, sessionstarttime bigint, sessionendtime bigint, routeid string",
        trips,
    )
    shape = [(*point, float(index)) for index, point in enumerate(path[::40].tolist())]
    point_schema = "struct<latitude: double, longitude: double, along_km: double>"
    shapes = create_df(
        spark, f"route_id string, shape array<{point_schema}>", [("r", shape)]
    )
    for transform, inputs in [
        (tracks.simplified, [fixes]),
        (tracks.off_route, [sessions, fixes, shapes]),
        (tracks.map_matched, [sessions, fixes.filter("timestamp < 10000"), shapes]),
    ]:
        assert_same_rows(
            transform(*inputs, fixes_per_part=chunk_size).collect(),
            transform(*inputs).collect(),
        )
    chunks_df, _ = tracks._build_session_parts(sessions, fixes, chunk_size)
    track_df = fixes.selectExpr(
        "vehicle_no",
        "0L AS opens_ms",
        "struct(timestamp, latitude, longitude AS east) AS fix",
    )
    assert chunks_df.filter(size("track") > chunk_size).isEmpty()
    assert (
        tracks._split_stretches(track_df, 1e-4, chunk_size)
        .groupBy("opens_ms")
        .count()
        .filter(col("count") > chunk_size)
        .isEmpty()
    )


@parametrize_query("leg_time_model", *ALL_ARCHIVES)
def test_leg_time_model_beats_median_baseline_on_holdout(
    result, expected, name, archive
):
    legs = expected[archive].records("segment_legs")
    predictions = result.to_pylist()
    training_minutes = [
        leg["minutes"] for leg in legs if leg["departure_ms"] < CUTOFF_MS
    ]
    assert len(predictions) == len(legs) - len(training_minutes) > 0
    assert all(0 < record["predicted_minutes"] < math.inf for record in predictions)
    if archive == "sample":
        median = statistics.median(training_minutes)
        model_mae = mean_absolute_error(
            predictions, "minutes", lambda record: record["predicted_minutes"]
        )
        assert model_mae <= 0.7 * mean_absolute_error(
            predictions, "minutes", lambda _: median
        )


@parametrize_query("trip_eta_model", *ALL_ARCHIVES)
def test_eta_model_beats_median_baseline_on_holdout(result, expected, name, archive):
    labels = {}
    for session_key, stops in group_records(
        expected[archive].records("trip_stop_times"), *SESSION_KEY
    ).items():
        *earlier_stops, last_stop = sorted(stops, key=lambda stop: stop["stop_no"])
        for stop in earlier_stops:
            if (
                stop["basis"] == last_stop["basis"] == "observed"
                and stop["departure_ms"] < last_stop["arrival_ms"]
            ):
                labels[(*session_key, stop["stop_no"])] = (
                    last_stop["arrival_ms"] - stop["departure_ms"]
                ) / MINUTE
    predictions = result.to_pylist()
    actual_labels = {
        tuple(record.values())[:3]: record["remaining_minutes"]
        for record in predictions
    }
    assert actual_labels == {
        key: minutes for key, minutes in labels.items() if key[1] >= CUTOFF_MS
    }
    assert all(0 < record["predicted_minutes"] < math.inf for record in predictions)
    if archive == "sample":
        median = statistics.median(
            minutes for key, minutes in labels.items() if key[1] < CUTOFF_MS
        )
        model_mae = mean_absolute_error(
            predictions, "remaining_minutes", lambda record: record["predicted_minutes"]
        )
        assert model_mae <= 0.35 * mean_absolute_error(
            predictions, "remaining_minutes", lambda _: median
        )


@parametrize_query("session_route_classifier", *ALL_ARCHIVES)
def test_classifier_predicts_routes_of_holdout_sessions(
    result, expected, name, archive
):
    known_routes = {
        route["route_id"] for route in expected[archive].records("route_ingest")
    }
    fixes_by_session = group_records(
        expected[archive].records("session_fixes"), *SESSION_KEY, "route_id"
    )
    eligible_keys = {key for key, fixes in fixes_by_session.items() if len(fixes) >= 10}
    training_keys = {
        key for key in eligible_keys if key[1] < CUTOFF_MS and key[2] in known_routes
    }
    predictions = result.to_pylist()
    assert Counter(tuple(record.values())[:3] for record in predictions) == Counter(
        eligible_keys - training_keys
    )
    assert {record["predicted_route"] for record in predictions} <= known_routes
    if archive == "sample":
        training_routes = {key[2] for key in training_keys}
        is_correct = [
            record["predicted_route"] == record["routeid"]
            for record in predictions
            if record["routeid"] in training_routes
        ]
        assert statistics.fmean(is_correct) >= 0.9


@parametrize_query("segment_profile_clusters", *ALL_ARCHIVES)
def test_segment_clusters_meet_explained_variance_threshold(
    result, expected, name, archive
):
    periods = [range(6, 10), range(10, 16), range(16, 20), [*range(20, 24), *range(6)]]
    legs_by_segment = group_records(
        expected[archive].records("segment_legs"), "source", "destination"
    )
    records = result.to_pylist()
    assert len(records) == sum(len(legs) >= 5 for legs in legs_by_segment.values())
    for source, destination, *profile, _ in (record.values() for record in records):
        legs = legs_by_segment[source, destination]
        mean = statistics.fmean(leg["minutes"] for leg in legs)
        times_by_period = [
            [
                leg["minutes"]
                for leg in legs
                if leg["departure_ms"] // HOUR % 24 in hours
            ]
            for hours in periods
        ]
        assert profile == pytest.approx(
            [statistics.fmean(times or [mean]) / mean for times in times_by_period]
        )
    profiles = np.array([list(record.values())[2:6] for record in records])
    labels = result["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    within_cluster_variance = sum(
        profiles[labels == label].var(0).sum() * (labels == label).mean()
        for label in range(4)
    )
    assert within_cluster_variance <= 0.65 * profiles.var(0).sum()


@parametrize_query("trip_anomaly_scores", "sample")
def test_detours_and_breakdowns_have_high_anomaly_scores(
    result, expected, name, archive
):
    scores = {
        key: group[0]
        for key, group in group_records(result.to_pylist(), *SESSION_KEY).items()
    }
    sessions = expected[archive].records("dispatch_session_upsert")
    assert (
        scores.keys()
        == group_records(
            (session for session in sessions if session["routeid"]), *SESSION_KEY
        ).keys()
    )
    assert all(
        (score["score"] is not None) == score["scorable"] for score in scores.values()
    )
    scores = {key: score for key, score in scores.items() if score["scorable"]}
    assert (
        0
        < statistics.fmean(score["reason"] is not None for score in scores.values())
        < 0.15
    )

    # The model does not use the reference route shapes, so they provide independent labels for detours.
    off_route_counts = {
        tuple(record.values())[:2]: record["off_route_fixes"]
        for record in expected[archive].records("off_route_sessions")
    }
    detour_scores = [
        score["path_score"]
        for key, score in scores.items()
        if off_route_counts.get(key, 0) >= 3
    ]
    on_route_scores = [
        score["path_score"]
        for key, score in scores.items()
        if off_route_counts.get(key) == 0
    ]
    assert (
        statistics.fmean(
            detour > on_route
            for detour in detour_scores
            for on_route in on_route_scores
        )
        >= 0.9
    )

    breakdowns = [
        idle_period
        for idle_period in expected[archive].records("vehicle_idle_spells")
        if idle_period["in_session"]
        and idle_period["end_ms"] - idle_period["start_ms"] >= 10 * MINUTE
    ]
    flagged_vehicles = {
        record["userid"] for record in scores.values() if record["halt_score"] > 3.5
    }
    assert (
        breakdowns
        and {idle_period["vehicle_no"] for idle_period in breakdowns}
        <= flagged_vehicles
    )


@parametrize_query("route_shape_inference", "sample")
def test_inferred_shapes_match_reference_shapes(result, expected, name, archive):
    def build_polylines(records):
        routes = group_records(
            sorted(records, key=lambda point: point["point_no"]), "route_id"
        )
        lon_scale = math.cos(math.radians(result["latitude"][0].as_py()))
        return {
            key: [
                complex(p["longitude"] * lon_scale, p["latitude"]) * KM_PER_DEGREE
                for p in points
            ]
            for key, points in routes.items()
        }

    def compute_offsets(points, polyline):
        return [
            min(
                distance_to_segment(point, *segment)
                for segment in itertools.pairwise(polyline)
            )
            for point in points
        ]

    reference = build_polylines(expected[archive].records("route_shape_points"))
    inferred = build_polylines(result.to_pylist())
    assert len(reference.keys() & inferred.keys()) >= 5
    for route in reference.keys() & inferred.keys():
        assert (
            statistics.median(compute_offsets(inferred[route], reference[route])) < 0.01
        )
        assert max(compute_offsets(reference[route], inferred[route])) < 0.1
        assert abs(inferred[route][0] - reference[route][0]) < 0.1


@pytest.mark.parametrize("archive", ["awkward"])
@pytest.mark.parametrize(
    "name, key",
    [
        ("trip_anomaly_scores", SESSION_KEY),
        ("route_shape_inference", ("route_id", "point_no")),
    ],
)
def test_edge_case_rows_produce_finite_results_with_unique_keys(
    result, name, archive, key
):
    records = result.to_pylist()
    assert len(group_records(records, *key)) == len(records)
    assert all(
        math.isfinite(value)
        for record in records
        for value in record.values()
        if isinstance(value, float)
    )
