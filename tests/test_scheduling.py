"""Tests that schedules are feasible and use the minimum fleet size given by bipartite matching over all trip pairs."""

import math
import random
from itertools import pairwise

import pandas as pd
import pytest

from kerbside.plans.scheduling import schedule_day
from tests.support import HOUR, MINUTE, group_records, haversine, ms_to_datetime


def make_trip(first, last, stop_coords, **fields):
    for prefix, stop in (("first", first), ("last", last)):
        lat, lon = stop_coords.get(stop, (math.nan, math.nan))
        fields |= {f"{prefix}_stop": stop, f"{prefix}_lat": lat, f"{prefix}_lon": lon}
    return fields


def can_chain_trips(trip, next_trip):
    gap_ms = next_trip["sessionstarttime"] - trip["sessionendtime"]
    deadhead_coords = (
        trip["last_lat"],
        trip["last_lon"],
        next_trip["first_lat"],
        next_trip["first_lon"],
    )
    if trip["last_stop"] == next_trip["first_stop"]:
        return gap_ms >= 0
    return (
        not math.isnan(sum(deadhead_coords))
        and gap_ms >= haversine(*deadhead_coords) / 20 * HOUR
    )


def compute_min_fleet_size(trips):
    successors = [
        [
            index
            for index, next_trip in enumerate(trips)
            if can_chain_trips(trip, next_trip)
        ]
        for trip in trips
    ]
    predecessors = {}

    def augment_matching(trip_index, visited):
        for successor in successors[trip_index]:
            if successor not in visited:
                visited.add(successor)
                if successor not in predecessors or augment_matching(
                    predecessors[successor], visited
                ):
                    predecessors[successor] = trip_index
                    return True
        return False

    return sum(
        not augment_matching(trip_index, set()) for trip_index in range(len(trips))
    )


def assert_optimal_schedule(schedule, trips):
    trips_by_key = {(trip["sessionstarttime"], trip["userid"]): trip for trip in trips}
    assert sorted(
        (row["sessionstarttime"], row["userid"]) for row in schedule
    ) == sorted(trips_by_key)
    buses_needed = compute_min_fleet_size(trips)
    buses_used = len({trip["userid"] for trip in trips})
    assert {(row["buses_needed"], row["buses_used"]) for row in schedule} == {
        (buses_needed, buses_used)
    }
    assert {row["bus_no"] for row in schedule} == set(range(1, buses_needed + 1))
    for bus_trips in group_records(schedule, "bus_no").values():
        keys = sorted((row["sessionstarttime"], row["userid"]) for row in bus_trips)
        assert all(
            can_chain_trips(trips_by_key[first], trips_by_key[second])
            for first, second in pairwise(keys)
        )


def test_schedule_is_optimal_for_random_trips_with_ties_and_missing_coordinates():
    rng = random.Random(0)
    for _ in range(200):
        stop_coords = {
            stop: (rng.uniform(0, 0.1), rng.uniform(0, 0.1)) for stop in "abcde"
        }
        trips = []
        for index in range(rng.randint(1, 60)):
            start_ms = rng.randrange(40) * 5 * MINUTE
            times = {
                "sessionstarttime": start_ms,
                "sessionendtime": start_ms + rng.randint(1, 6) * 5 * MINUTE,
            }
            identifiers = {
                "userid": str(index),
                "route_id": "r",
                "agency": "a",
                "service_date": None,
            }
            trips.append(
                make_trip(
                    *rng.choices("abcdexy", k=2), stop_coords, **times, **identifiers
                )
            )
        assert_optimal_schedule(
            schedule_day(pd.DataFrame(trips), 20).to_dict("records"), trips
        )


@pytest.mark.parametrize("archive", ["awkward", "sample"])
@pytest.mark.parametrize("name", ["minimum_fleet_schedule"])
def test_schedule_is_optimal_for_each_agency_and_day(result, expected, name, archive):
    get_records = expected[archive].records
    stop_coords = {
        stop["stop_id"]: (stop["lat_stop"], stop["lon_stop"])
        for stop in get_records("placed_stops")
    }
    routes = {
        route["route_id"]: route for route in get_records("route_ingest") if route["ag"]
    }
    trips = []
    for session in get_records("dispatch_session_upsert"):
        route = routes.get(session["routeid"])
        if route and (
            stops := [stop for stop in (route["seq"] or "").split(" ") if stop]
        ):
            date = ms_to_datetime(session["sessionstarttime"]).date()
            trips.append(
                make_trip(
                    stops[0],
                    stops[-1],
                    stop_coords,
                    agency=route["ag"],
                    service_date=date,
                    **session,
                )
            )
    daily_trips, schedules = (
        group_records(rows, "agency", "service_date")
        for rows in (trips, result.to_pylist())
    )
    assert daily_trips and schedules.keys() == daily_trips.keys()
    for agency_day in daily_trips:
        assert_optimal_schedule(schedules[agency_day], daily_trips[agency_day])
