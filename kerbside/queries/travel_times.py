"""The main pipeline, from session pings to stop-to-stop travel times, and views of its stages.

The first four queries run the persisted stages. Inputs read only by that stage are written unpartitioned.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.dataset import TransitData
from kerbside.functions.clock import HOUR_PARTS
from kerbside.jobs import stages
from kerbside.plans import legs, segments, sessions, visits
from kerbside.plans.pings import PING_COLUMNS
from kerbside.scratch import checkpoint
from kerbside.session import run_concurrently
from kerbside.sources import tables
from kerbside.sources.warehouse import Warehouse


def gps_dispatch_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sessions to their pings, adding each ping's nearest stop and the distance to it.

    A ping matching two session rows appears twice. A session without pings appears once, with null ping and
    stop columns. All stops are candidates, with no distance limit; ``distance`` is in km, to the metre.
    """
    data = TransitData(spark, data_dir)
    warehouse = _build_warehouse(
        spark,
        {
            tables.PINGS: data.pings,
            tables.DISPATCH: data.dispatch,
            tables.STOPS: data.stops,
        },
    )
    stages.build_ping_stops(warehouse)
    return warehouse.read(tables.PING_STOPS)


def route_stop_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each route's stop list into numbered pairs of consecutive stops.

    ``seq_no`` is 1-based. The list is split on single spaces, so extra spaces produce empty ids.
    """
    warehouse = _build_warehouse(
        spark, {tables.ROUTES: TransitData(spark, data_dir).routes}
    )
    stages.build_stop_pairs(warehouse)
    return warehouse.read(tables.STOP_PAIRS)


def stop_visits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of in-session pings at a stop, partitioned by UTC hour and route.

    Keeps rows of ``gps_dispatch_stop`` with ``distance`` below 0.03 km, even if the stop is not on the
    session's route. Duplicates are preserved.
    """
    data = TransitData(spark, data_dir)
    warehouse = _build_warehouse(
        spark,
        {
            tables.PING_STOPS: visits.match_session_pings_to_stops(
                data.dispatch, data.pings, data.stops
            )
        },
    )
    stages.build_visits(warehouse)
    return warehouse.read_whole(tables.VISITS)


def segment_time_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main output: minutes between a bus's visits to consecutive stops on its route, by hour.

    Every source visit is paired with every destination visit for the same bus, route and UTC hour, so
    ``time_taken`` can be zero or negative. See ``segment_legs`` for one travel time per leg.
    """
    data = TransitData(spark, data_dir)
    warehouse = _build_warehouse(
        spark, {tables.VISITS: data.visits, tables.STOP_PAIRS: data.stop_pairs}
    )
    stages.build_travel_times(warehouse)
    return warehouse.read(tables.TRAVEL_TIMES)


def dispatch_gps_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each session to its bus's pings between the session start and end times."""
    data = TransitData(spark, data_dir)
    return sessions.join_sessions_with_pings(data.dispatch, data.pings).drop("userid")


def dispatch_gps_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of sessions and pings.

    Unmatched rows have nulls for the other side. Every input row appears at least once, which is useful
    for finding pings with no dispatch session.
    """
    data = TransitData(spark, data_dir)
    return sessions.join_sessions_with_pings(
        data.dispatch, data.pings, keep_stray_pings=True
    )


def joined_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Preview a few rows of ``dispatch_gps_full_outer``."""
    data = TransitData(spark, data_dir)
    return sessions.preview_session_pings(data.dispatch, data.pings, rows)


def ping_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ping to its nearest stop, with no distance limit, and flag whether it is at that stop.

    One row per ping, including pings outside sessions. Without valid coordinates, the stop is null and
    ``is_stop`` is false.
    """
    data = TransitData(spark, data_dir)
    nearest_stop_df = visits.with_nearest_stop(data.pings, data.stops)
    return nearest_stop_df.select(
        *PING_COLUMNS,
        "stop_id",
        "name",
        "distance",
        visits.is_at_stop().alias("is_stop"),
    )


def session_visits_local_time(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Kolkata"
) -> DataFrame:
    """Return each bus's stop visits in local time.

    One row per visit, with its session and timestamp components (year to minute) in ``zone``.
    """
    return visits.get_visits_in_local_time(
        TransitData(spark, data_dir).pings_at_stops, zone
    )


def source_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each route segment to the visits at its source stop.

    One row per stop pair and source visit on the same route. Visit columns are null for segments with no
    matching visit.
    """
    data = TransitData(spark, data_dir)
    source_visits_df = segments.join_source_visits(
        data.stop_pairs, checkpoint(data.visits)
    )
    return source_visits_df.select(
        *data.stop_pairs.columns, "timestamp_source", "name", "vehicle_no", *HOUR_PARTS
    )


def segment_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise travel times and visit pair counts per route segment and hour.

    ``pairs`` counts the rows of ``segment_time_taken``, and ``forward_pairs`` those with a positive travel time.
    Travel time statistics cover forward pairs only, and are null if there are none.
    """
    data = TransitData(spark, data_dir)
    return segments.compute_hourly_summary(data.stop_pairs, data.segment_visits)


def segment_time_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward times in ``segment_time_taken`` with actual leg times, and count the legs it misses.

    One row per route segment with a leg. ``bias_minutes`` is the mean forward time minus the mean leg time.
    """
    data = TransitData(spark, data_dir)
    data.at_stops = checkpoint(data.at_stops)
    return legs.compute_hourly_method_bias(
        data.legs,
        segments.compute_hourly_statistics(data.stop_pairs, data.segment_visits),
    )


def stop_radius_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's visits and stops under different at-stop radius thresholds.

    One row per route and radius, from 10 to 100 m. ``share`` is relative to the route's in-session pings
    that have coordinates.
    """
    data = TransitData(spark, data_dir)
    return visits.compute_radius_sensitivity(data.dispatch, data.pings, data.stops)


def approx_segment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of each route segment's forward travel times.

    ``pairs`` is the number of travel times. Percentiles use the nearest-rank definition.
    """
    data = TransitData(spark, data_dir)
    return segments.compute_forward_percentiles(data.stop_pairs, data.segment_visits)


def approx_busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty stops by visit count.

    Counts are exact and include duplicates; ties are broken by ascending stop id.
    """
    return visits.find_busiest_stops(TransitData(spark, data_dir).counted_visits)


def _build_warehouse(
    spark: SparkSession, inputs: dict[tables.Table, DataFrame]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        *(
            partial(warehouse.write, table.partitioned_by(), df)
            for table, df in inputs.items()
        ),
    )
    return warehouse
