"""A transit operator's tables, from the raw archive to derived calls, legs and steps."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans import (
    calls,
    ingest,
    legs,
    movement,
    pings,
    routes,
    sessions,
    trips,
    visits,
)
from kerbside.scratch import checkpoint
from kerbside.sources.archive import read_raw


@dataclass
class TransitData:
    """An operator's DataFrames, each built lazily on first access and reused by downstream tables.

    Assign to an attribute to use a precomputed table, e.g. ``data.calls = stored_calls``.
    """

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @cached_property
    def pings(self) -> DataFrame:
        return ingest.typed_pings(self.raw("gps_raw"))

    @cached_property
    def dispatch(self) -> DataFrame:
        return ingest.cast_dispatch(self.raw("dispatch_raw"))

    @cached_property
    def stops(self) -> DataFrame:
        return ingest.cast_stops(self.raw("stop_raw"))

    @cached_property
    def routes(self) -> DataFrame:
        return ingest.typed_routes(self.raw("route_raw"))

    @cached_property
    def stop_pairs(self) -> DataFrame:
        return routes.stop_pairs(self.routes)

    @cached_property
    def shapes(self) -> DataFrame:
        return routes.shapes(routes.decode_shape_points(self.routes))

    @cached_property
    def sessions(self) -> DataFrame:
        dispatch_df = ingest.cast_dispatch(self.raw("dispatch_raw"), keep=["landed_at"])
        return sessions.get_latest_sessions(dispatch_df).select(
            *sessions.SESSION_COLUMNS
        )

    @cached_property
    def fixes(self) -> DataFrame:
        return pings.fixes(pings.get_valid_pings(self.raw("gps_raw"))).select(
            *pings.PING_COLUMNS
        )

    @cached_property
    def tracked_steps(self) -> DataFrame:
        return movement.tracked_steps(self.fixes)

    @cached_property
    def pings_at_stops(self) -> DataFrame:
        return visits.find_session_pings_at_stops(self.dispatch, self.pings, self.stops)

    @cached_property
    def visits(self) -> DataFrame:
        return visits.get_visits_by_hour(self.pings_at_stops)

    @cached_property
    def at_stops(self) -> DataFrame:
        """The vehicle, timestamp and stop of each ping matched to a stop, including pings outside sessions."""
        matched_df = visits.StopFinder(self.stops.drop("name")).pings_at_stops(
            self.pings
        )
        return matched_df.select("vehicle_no", "timestamp", "stop_id")

    @cached_property
    def counted_visits(self) -> DataFrame:
        return visits.counted_visits(
            self.at_stops, sessions.bucket_sessions_by_hour(self.dispatch, self.pings)
        )

    @cached_property
    def segment_visits(self) -> DataFrame:
        return visits.segment_visits(
            self.at_stops,
            sessions.bucket_sessions_by_hour(self.dispatch, self.pings),
            self.stop_pairs,
        )

    @cached_property
    def calls(self) -> DataFrame:
        """Stop calls, checkpointed because they are a tenth the size of the pings and usually read twice."""
        hourly_sessions = sessions.bucket_sessions_by_hour(self.dispatch, self.pings)
        return checkpoint(
            calls.build_stop_calls(
                calls.sightings(self.at_stops, hourly_sessions, self.routes)
            )
        )

    @cached_property
    def rides(self) -> DataFrame:
        return calls.rides(self.calls)

    @cached_property
    def legs(self) -> DataFrame:
        return legs.segment_legs(self.rides, self.routes)

    @cached_property
    def observed_stops(self) -> DataFrame:
        return trips.observed_stops(self.sessions, self.calls, self.routes)
