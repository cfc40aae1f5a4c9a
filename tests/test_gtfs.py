"""Check the GTFS feed against a Python reference implementation and a hand-computed overnight trip."""

import csv
import re
from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest

from kerbside.jobs.gtfs import FEED, publish
from kerbside.plans import gtfs
from kerbside.sources.tables import STOPS
from tests.support import (
    DAY,
    NEW_YEAR_MS,
    assert_same_rows,
    create_df,
    group_records,
    ms_to_datetime,
    rows,
)


def format_gtfs_time(ms):
    minutes, seconds = divmod(ms // 1000, 60)
    return f"{minutes // 60:02}:{minutes % 60:02}:{seconds:02}"


def sanitize_name(name, fallback):
    return fallback if name is None else re.sub("[\t\r\n]", " ", name)


@pytest.mark.parametrize("archive", ["awkward", "sample"])
@pytest.mark.parametrize("name", ["gtfs_export"])
def test_feed_contains_all_valid_trips(result, expected, name, archive):
    get_records = expected[archive].records
    stops = {
        stop["stop_id"]: (
            stop["stop_id"],
            sanitize_name(stop["name"], stop["stop_id"]),
            stop["lat_stop"],
            stop["lon_stop"],
        )
        for stop in get_records("placed_stops")
    }
    routes = {
        route["route_id"]: (
            route["ag"] or "unknown",
            route["route_id"],
            sanitize_name(route["name"], route["route_id"]),
        )
        for route in get_records("route_ingest")
    }
    point_counts = Counter(
        point["route_id"] for point in get_records("route_shape_points")
    )
    known_stop_times = [
        row
        for row in get_records("trip_stop_times")
        if row["basis"] != "unknown" and row["stop_id"] in stops
    ]
    expected_rows = []
    for (bus, start, route), stop_times in group_records(
        known_stop_times, "userid", "sessionstarttime", "route_id"
    ).items():
        stop_times.sort(key=lambda stop_time: stop_time["stop_no"])
        if len(stop_times) < 2 or any(
            next_stop_time["arrival_ms"] < stop_time["departure_ms"]
            for stop_time, next_stop_time in pairwise(stop_times)
        ):
            continue
        midnight_ms = stop_times[0]["arrival_ms"] // DAY * DAY
        for stop_time in stop_times:
            trip = (
                f"{bus}_{start}",
                stop_time["stop_no"],
                ms_to_datetime(midnight_ms).date(),
                *routes[route],
            )
            times = format_gtfs_time(
                stop_time["arrival_ms"] - midnight_ms
            ), format_gtfs_time(stop_time["departure_ms"] - midnight_ms)
            expected_rows.append(
                (
                    *trip,
                    *stops[stop_time["stop_id"]],
                    *times,
                    int(stop_time["basis"] == "observed"),
                    point_counts[route],
                )
            )
    assert expected_rows
    assert_same_rows(zip(*result.to_pydict().values()), expected_rows)


def test_overnight_feed_is_published_and_not_overwritten_by_invalid_feed(
    spark, warehouse
):
    arrivals = {
        "night": [-1001, 0, 61_999],
        "back": [5, 6, 4],
        "short": [0, 1, None],
        "unseen": [None] * 3,
    }
    stop_times = create_df(
        spark,
        "userid string, sessionstarttime bigint, route_id string, stop_no int, stop_id string, basis string, ms bigint",
        [
            (bus, 7, "r", n + 1, "axb"[n], "observed", times[n])
            for bus, times in arrivals.items()
            for n in range(3)
        ],
    ).selectExpr(
        "*", f"ms + {NEW_YEAR_MS} AS arrival_ms", f"ms + {NEW_YEAR_MS} AS departure_ms"
    )
    sessions = [*((bus, 7, "r") for bus in arrivals), ("lost", 7, None)]
    sessions = create_df(
        spark, "userid string, sessionstarttime bigint, routeid string", sessions
    )
    stops = [
        ("a", "A\tside", 1.0, 2.0),
        ("b", None, 90.0, 180.0),
        ("x", "X", 91.0, 0.0),
        ("unused", "U", 0.0, 0.0),
    ]
    stops = create_df(spark, STOPS.schema, stops)
    routes = create_df(
        spark, "route_id string, ag string, name string", [("r", None, None)]
    )
    shape_points = create_df(
        spark, "route_id string, point_no int, latitude double, longitude double", []
    )
    validated_stop_times = gtfs.validate_stop_times(stop_times, stops)
    feed = publish(
        warehouse,
        gtfs.build_feed_tables(
            validated_stop_times, stops, routes, shape_points, "https://example.org/"
        ),
    )

    invalid_feed = feed | {
        "stops": feed["stops"].filter("stop_id != 'a'"),
        "trips": feed["trips"].union(feed["trips"]),
    }
    with pytest.raises(
        ValueError, match="stop_id that stops.txt lacks; trips.txt has repeated"
    ):
        publish(warehouse, invalid_feed)
    service_date = date(2023, 12, 31)
    assert rows(gtfs.build_timetable(feed)) == [
        (
            "night_7",
            1,
            service_date,
            "unknown",
            "r",
            "r",
            "a",
            "A side",
            1.0,
            2.0,
            "23:59:58",
            "23:59:58",
            1,
            0,
        ),
        (
            "night_7",
            3,
            service_date,
            "unknown",
            "r",
            "r",
            "b",
            "b",
            90.0,
            180.0,
            "24:01:01",
            "24:01:01",
            1,
            0,
        ),
    ]
    part_files = Path(warehouse.path(FEED), "stops.txt").glob("part-*")
    published_stop_ids = [
        stop["stop_id"]
        for path in part_files
        for stop in csv.DictReader(path.read_text("utf-8").splitlines())
    ]
    assert sorted(published_stop_ids) == ["a", "b", "unused"]
    assert rows(
        gtfs.find_feed_exclusions(validated_stop_times, sessions, stops, routes)
    ) == [
        ("session", "back_7", "times_run_backwards"),
        ("session", "lost_7", "unknown_route"),
        ("session", "short_7", "one_timed_stop"),
        ("session", "unseen_7", "no_timed_stop"),
        ("stop", "x", "bad_position"),
    ]
