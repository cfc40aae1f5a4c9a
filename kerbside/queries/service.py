"""Service performance queries: stop calls, legs, trips and wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.dataset import TransitData
from kerbside.jobs.gtfs import export
from kerbside.plans import calls, gtfs, legs, trips
from kerbside.sources.warehouse import Warehouse


def stop_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bus's visits to stops on its route into calls with arrival and departure times.

    Visits at most five minutes apart form one call, even across hour or session boundaries. ``pings``
    counts their distinct timestamps.
    """
    return TransitData(spark, data_dir).calls


def segment_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one positive travel time per leg between consecutive stops, including across hour boundaries.

    A leg runs from one call's departure to the bus's next arrival on the same route, within 30 minutes.
    Unobserved stops have no inbound or outbound leg.
    """
    return TransitData(spark, data_dir).legs


def segment_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 90th percentile travel times per route segment and hour, for weekdays and weekends.

    Legs are bucketed by UTC departure hour. Both percentiles are exact.
    """
    return legs.compute_time_profile(TransitData(spark, data_dir).legs)


def route_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median running times along each route in stop order, for timetable planning.

    One row per stop pair of each route with at least one leg. Dwell time is excluded.
    """
    data = TransitData(spark, data_dir)
    return legs.compute_running_times(data.legs, data.routes)


def slowest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each agency's ten slowest segments, as candidates for bus priority measures.

    Legs are aggregated across routes, and each segment needs at least three. ``kmh`` is the straight-line
    distance divided by the mean travel time.
    """
    data = TransitData(spark, data_dir)
    return legs.find_slowest_segments(data.legs, data.routes, data.stops)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive congested hours on each segment.

    An hour is congested if its mean leg time exceeds 1.5 times the segment's median. An hour without legs
    ends the episode.
    """
    return legs.detect_congestion_episodes(TransitData(spark, data_dir).legs)


def segment_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each route segment's mean travel time.

    Weeks start on Monday, UTC. ``previous_minutes`` and ``ratio`` are null if the immediately preceding week
    had no legs.
    """
    return legs.compute_weekly_change(TransitData(spark, data_dir).legs)


def travel_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up driving time and bus counts by agency, route and day, with subtotals and a grand total.

    ``level`` distinguishes subtotals from groups with a null agency. Distinct counts are not additive across
    levels.
    """
    data = TransitData(spark, data_dir)
    return legs.rollup(data.legs, data.routes)


def trip_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each session's actual stop times, interpolating unobserved stops.

    One row per session and stop on its route. ``basis`` is "observed" for a call, "interpolated" between
    two calls, and "unknown", with null times, before the first call or after the last.
    """
    data = TransitData(spark, data_dir)
    return trips.interpolate_stop_times(data.sessions, data.observed_stops, data.routes)


def gtfs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the network and actual timetables as a GTFS feed, and return its stop times.

    A session becomes a trip if it has at least two stops with times and coordinates, and its times are
    non-decreasing. Its service date is the UTC date of its first arrival. ``timepoint`` is 1 for observed times.
    """
    return gtfs.build_timetable(
        export(Warehouse.scratch(spark), TransitData(spark, data_dir))
    )


def trip_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's run time from first to last observed stop, and whether it covered the full route.

    One row per session with at least two observed stops. ``run_minutes`` is null unless it is positive.
    """
    return trips.compute_run_times(TransitData(spark, data_dir).observed_stops)


def origin_destination_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride times for each origin-destination pair on a route.

    A ride runs from an observed departure to a later observed arrival at a downstream stop on the same trip.
    """
    return trips.compute_origin_destination_times(
        TransitData(spark, data_dir).observed_stops
    )


def missed_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often buses pass each stop on a route without being observed there.

    One row per stop of every route. A trip has passed a stop if it was observed there, or both upstream and
    downstream of it.
    """
    data = TransitData(spark, data_dir)
    return trips.count_missed_stops(data.observed_stops, data.routes)


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times per stop and hour of day, excluding terminal layovers.

    Calls with a single ping have a dwell time of 0 and are counted in ``single_ping_calls``.
    """
    data = TransitData(spark, data_dir)
    return calls.compute_dwell_times(data.calls, data.routes)


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's headways and expected passenger wait time at each stop.

    One row per route, stop and date. Headways over an hour are excluded as service breaks. Irregular
    headways increase the expected wait, since more passengers arrive during the long gaps.
    """
    return calls.compute_headways(TransitData(spark, data_dir).calls)


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bunching between pairs of buses on the same route.

    Two buses are bunched if they arrive at a stop at most two minutes apart. One row per route, date and pair.
    """
    return calls.detect_bunching(TransitData(spark, data_dir).calls)


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer wait times between routes at shared stops.

    Each arrival is matched to the other route's first departure by a different bus within 30 minutes.
    ``arrivals`` counts all arrivals, and ``connections`` counts those with a match.
    """
    return calls.compute_transfer_waits(TransitData(spark, data_dir).calls)
