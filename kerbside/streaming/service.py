"""Streaming jobs that derive visits, calls and travel times from pings and static sessions, stops and routes.

These jobs accept arbitrarily late pings, so no watermark could bound Spark's state. They keep their
state in tables instead, and each batch recomputes only the affected keys and time ranges, using the
same plans as the batch jobs. The static inputs are those passed to the job when it starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.functions.clock import HOUR_MS, period_index
from kerbside.plans import calls, segments, sessions, visits
from kerbside.plans.calls import CALL_KEY, MAX_PAUSE_MS
from kerbside.plans.ingest import typed_pings
from kerbside.plans.routes import stop_pairs
from kerbside.scratch import checkpoint, checkpoint_with_metrics
from kerbside.sources.commits import AppendTable, KeyedTable
from kerbside.sources.tables import VISITS
from kerbside.streaming.base import StreamJob

_CALL_KEY_SCHEMA = "vehicle_no string, route_id string, stop_id string"


class _AtStopsJob(StreamJob):
    def _follow(
        self,
        query_name: str,
        raw_pings: DataFrame,
        dispatch: DataFrame,
        stops: DataFrame,
        process_batch: Callable[[DataFrame, DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each batch's pings at stops, their candidate sessions and the batch ID."""
        stop_finder = visits.StopFinder(stops)

        def handle_batch(pings: DataFrame, batch_id: int) -> None:
            stop_pings = checkpoint(stop_finder.pings_at_stops(pings))
            process_batch(
                stop_pings,
                sessions.bucket_sessions_by_hour(
                    sessions.prune_sessions_for_pings(dispatch, stop_pings), stop_pings
                ),
                batch_id,
            )

        self._for_each_batch(query_name, typed_pings(raw_pings), handle_batch)


class StopVisits(_AtStopsJob):
    """Appends the stop visits found in each batch of pings."""

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.warehouse.folder("live_visits"), VISITS.schema)

    def start(
        self, raw_pings: DataFrame, dispatch: DataFrame, stops: DataFrame
    ) -> None:
        def process_batch(
            stop_pings: DataFrame, bucketed_sessions: DataFrame, batch_id: int
        ) -> None:
            matches = sessions.build_session_interval_join("timestamp").match(
                stop_pings, bucketed_sessions
            )
            self.table.append(batch_id, visits.get_visits_by_hour(matches))

        self._follow("live_visits", raw_pings, dispatch, stops, process_batch)

    def read(self) -> DataFrame:
        return self.table.read()


class StopCalls(_AtStopsJob):
    """Maintains the table of stop calls, extending and merging them as pings arrive."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            f"{_CALL_KEY_SCHEMA}, arrival_ms bigint, departure_ms bigint, pings bigint"
        )
        return KeyedTable(
            self.warehouse.folder("live_calls"), schema, [*CALL_KEY, "arrival_ms"]
        )

    @property
    def sightings(self) -> AppendTable:
        """Sightings already counted, used to deduplicate resent pings."""
        return AppendTable(
            self.warehouse.folder("live_sightings"),
            f"{_CALL_KEY_SCHEMA}, timestamp bigint",
        )

    def start(
        self,
        raw_pings: DataFrame,
        dispatch: DataFrame,
        stops: DataFrame,
        routes: DataFrame,
    ) -> None:
        def process_batch(
            stop_pings: DataFrame, bucketed_sessions: DataFrame, batch_id: int
        ) -> None:
            self._take(calls.sightings(stop_pings, bucketed_sessions, routes), batch_id)

        self._follow(
            "live_calls", raw_pings, dispatch, stops.drop("name"), process_batch
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _take(self, batch_sightings: DataFrame, batch_id: int) -> None:
        batch_sightings, metrics = checkpoint_with_metrics(
            batch_sightings, since="min(timestamp)"
        )
        if (min_ts := metrics["since"]) is None:
            return
        existing_sightings = self.sightings.read(before=batch_id).filter(
            col("timestamp") >= min_ts
        )
        new_sightings = checkpoint(
            batch_sightings.join(
                existing_sightings, existing_sightings.columns, "left_anti"
            )
        )
        self.sightings.append(batch_id, new_sightings)

        def filter_affected_calls(df: DataFrame) -> DataFrame:
            # A call's departure time never decreases, so once a version passes this filter, all later ones do.
            recent_calls = df.filter(col("departure_ms") >= min_ts - MAX_PAUSE_MS)
            return recent_calls.join(
                new_sightings.select(*CALL_KEY).distinct(), CALL_KEY, "left_semi"
            )

        existing_calls = self.table.read(before=batch_id, scope=filter_affected_calls)
        self.table.replace(
            batch_id, existing_calls, calls.extend_calls(existing_calls, new_sightings)
        )


class SegmentTimes(_AtStopsJob):
    """Maintains the count, minimum and mean of forward travel times per route segment and hour."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            "route_id string, source string, destination string, hour_start_ms bigint, pairs bigint, "
            "min_minutes double, mean_minutes double"
        )
        key_cols = [*segments.ROUTE_SEGMENT_KEY, "hour_start_ms"]
        return KeyedTable(self.warehouse.folder("live_segment_times"), schema, key_cols)

    @property
    def visits(self) -> AppendTable:
        schema = "routeid string, stop_id string, vehicle_no string, timestamp_val bigint, copies bigint"
        return AppendTable(self.warehouse.folder("live_segment_visits"), schema)

    def start(
        self,
        raw_pings: DataFrame,
        dispatch: DataFrame,
        stops: DataFrame,
        routes: DataFrame,
    ) -> None:
        def process_batch(
            stop_pings: DataFrame, bucketed_sessions: DataFrame, batch_id: int
        ) -> None:
            self._take(
                visits.counted_visits(stop_pings, bucketed_sessions),
                stop_pairs(routes),
                batch_id,
            )

        self._follow(
            "live_segment_times", raw_pings, dispatch, stops.drop("name"), process_batch
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _take(
        self, new_visits: DataFrame, route_segments: DataFrame, batch_id: int
    ) -> None:
        new_visits, metrics = checkpoint_with_metrics(
            new_visits.select(*self.visits.columns), since="min(timestamp_val)"
        )
        if metrics["since"] is None:
            return
        self.visits.append(batch_id, new_visits)
        hour_no = period_index("timestamp_val", HOUR_MS)
        affected_keys = new_visits.select(
            "routeid", hour_no.alias("hour_no")
        ).distinct()
        prior_visits = (
            self.visits.read(before=batch_id)
            .filter(col("timestamp_val") > metrics["since"] - HOUR_MS)
            .withColumn("hour_no", hour_no)
            .join(affected_keys, ["routeid", "hour_no"], "left_semi")
        )
        hourly_stats = segments.compute_hourly_statistics(
            route_segments, new_visits.unionByName(prior_visits.drop("hour_no"))
        )
        derived_cols = {
            "hour_start_ms": col("hour_no") * HOUR_MS,
            "pairs": col("forward_pairs"),
        }
        self.table.upsert(
            batch_id, hourly_stats.filter("forward_pairs > 0").withColumns(derived_cols)
        )
