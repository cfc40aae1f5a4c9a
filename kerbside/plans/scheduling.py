"""Minimum fleet scheduling for each agency and service date.

Chaining one trip after another saves a bus, so the optimal schedule is a maximum bipartite matching of
trips to successors. The optimum depends on all trips of an agency and date, so each group runs in a
single task. Trip pairs are never materialized, so task memory is linear in the number of trips.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, min_by

from kerbside.functions.clock import HOUR_MS, utc_date
from kerbside.functions.geo import EARTH_RADIUS_KM, is_valid_position
from kerbside.plans.routes import get_agencies, explode_route_stops

_SCHEDULE_SCHEMA = (
    "userid string, sessionstarttime bigint, route_id string, agency string, service_date date, "
    "bus_no int, buses_needed int, buses_used int"
)
_NO_TRIP = -1

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def schedule_minimum_fleet(
    sessions: DataFrame, routes: DataFrame, stops: DataFrame, deadhead_kmh: float = 20.0
) -> DataFrame:
    """Assign a ``bus_no`` to each session whose route has an agency and stops, using the fewest buses.

    Between trips, a bus deadheads (runs empty) in a straight line to the next trip's first stop at
    ``deadhead_kmh``. It cannot deadhead to or from a stop without coordinates, but it can wait there.
    """
    if deadhead_kmh <= 0:
        raise ValueError("The speed of empty drives must be positive.")
    terminals = (
        explode_route_stops(routes)
        .groupBy("route_id")
        .agg(
            min_by("stop_id", "stop_no").alias("first_stop"),
            max_by("stop_id", "stop_no").alias("last_stop"),
        )
    )
    located_stops = stops.where(is_valid_position("lat_stop", "lon_stop")).select(
        "stop_id", "lat_stop", "lon_stop"
    )
    for prefix in ("first", "last"):
        terminals = terminals.join(
            located_stops.toDF(f"{prefix}_stop", f"{prefix}_lat", f"{prefix}_lon"),
            f"{prefix}_stop",
            "left",
        )
    return (
        sessions.selectExpr(
            "userid", "sessionstarttime", "sessionendtime", "routeid AS route_id"
        )
        .join(terminals.join(get_agencies(routes), "route_id"), "route_id")
        .withColumn("service_date", utc_date("sessionstarttime"))
        .groupBy("agency", "service_date")
        .applyInPandas(
            lambda trips: schedule_day(trips, deadhead_kmh), _SCHEDULE_SCHEMA
        )
    )


def schedule_day(trips: pd.DataFrame, deadhead_kmh: float) -> pd.DataFrame:
    """Schedule one agency's trips for one day within a task. Buses are numbered in order of first departure."""
    trips = trips.sort_values(
        ["first_stop", "sessionstarttime", "userid"], ignore_index=True
    )
    predecessors = _TripMatcher(trips, deadhead_kmh).maximum()
    bus_no = np.zeros(len(trips), np.int32)
    bus_count = 0
    for trip in np.argsort(trips["sessionstarttime"].to_numpy(), kind="stable"):
        if predecessors[trip] == _NO_TRIP:
            bus_no[trip] = bus_count = bus_count + 1
        else:
            bus_no[trip] = bus_no[predecessors[trip]]
    schedule = trips[
        ["userid", "sessionstarttime", "route_id", "agency", "service_date"]
    ]
    return schedule.assign(
        bus_no=bus_no, buses_needed=bus_count, buses_used=trips["userid"].nunique()
    )


class _TripMatcher:
    """Maximum bipartite matching using augmenting paths with lookahead (Pothen and Fan, 1990).

    Trips must be sorted by first stop and start time. The trips departing from one stop form a *queue*,
    and those a bus can reach are a suffix of it. Trips are matched and searched from the back, so a single
    index per queue tracks which are still unmatched, and another which are still unvisited.
    """

    def __init__(self, trips: pd.DataFrame, deadhead_kmh: float):
        times = trips[["sessionstarttime", "sessionendtime"]].to_numpy()
        starts, self._ends = (times - times.min()).T
        queue_ids, first_stops = pd.factorize(trips["first_stop"])
        self._backs = np.cumsum(np.bincount(queue_ids))
        self._too_late = starts.max() + 1
        self._offsets = np.arange(len(first_stops)) * (self._too_late + 1)
        self._departures = self._offsets[queue_ids] + starts
        self._queue_at_end = first_stops.get_indexer(trips["last_stop"])
        self._queue_positions = np.radians(
            trips[["first_lat", "first_lon"]].to_numpy(float)
        )[self._backs - 1].T
        self._end_positions = np.radians(
            trips[["last_lat", "last_lon"]].to_numpy(float)
        )
        self._ms_per_radian = EARTH_RADIUS_KM / deadhead_kmh * HOUR_MS
        self._free = self._backs.copy()
        self._previous = np.full(len(trips), _NO_TRIP)

    def maximum(self) -> np.ndarray:
        """Compute a maximum matching and return each trip's predecessor, or ``_NO_TRIP`` if it has none."""
        unmatched_trips = np.argsort(-self._ends, kind="stable").tolist()
        while True:
            unvisited_ends = self._backs.copy()
            remaining = [
                trip
                for trip in unmatched_trips
                if not self._find_successor(trip, unvisited_ends)
            ]
            if len(remaining) == len(unmatched_trips):
                return self._previous
            unmatched_trips = remaining

    def _find_successor(self, trip: int, unvisited_ends: np.ndarray) -> bool:
        """Search depth-first for an augmenting path from ``trip``. If one is found, apply it and return True."""
        path_trips, path_successors = [trip], []
        while path_trips:
            drive_ms = self._drive_ms(path_trips[-1])
            arrival_ms = np.fmin(
                self._ends[path_trips[-1]] + np.ceil(drive_ms), self._too_late
            ).astype(np.int64)
            first_reachable = np.searchsorted(
                self._departures, self._offsets + arrival_ms
            )
            if (
                successor := _pop_nearest_trip(self._free, first_reachable, drive_ms)
            ) != _NO_TRIP:
                self._previous[[*path_successors, successor]] = path_trips
                return True
            if (
                successor := _pop_nearest_trip(
                    unvisited_ends, first_reachable, drive_ms
                )
            ) != _NO_TRIP:
                path_successors.append(successor)
                path_trips.append(self._previous[successor])
            else:
                del path_trips[-1], path_successors[-1:]
        return False

    def _drive_ms(self, trip: int) -> np.ndarray:
        """Return the deadhead time from the trip's last stop to each queue's stop, or NaN if unreachable."""
        (lat, lon), (lats, lons) = self._end_positions[trip], self._queue_positions
        haversine = (
            np.sin((lats - lat) / 2) ** 2
            + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
        )
        drive_ms = (
            2 * np.arcsin(np.sqrt(np.minimum(haversine, 1))) * self._ms_per_radian
        )
        if self._queue_at_end[trip] >= 0:
            drive_ms[self._queue_at_end[trip]] = 0
        return drive_ms


def _pop_nearest_trip(
    queue_ends: np.ndarray, first_reachable: np.ndarray, drive_ms: np.ndarray
) -> int:
    """Pop the last trip from the nearest queue with a reachable trip, or return ``_NO_TRIP`` if there is none."""
    candidate_queues = np.flatnonzero(queue_ends > first_reachable)
    if not len(candidate_queues):
        return _NO_TRIP
    nearest_queue = candidate_queues[drive_ms[candidate_queues].argmin()]
    queue_ends[nearest_queue] -= 1
    return queue_ends[nearest_queue]
