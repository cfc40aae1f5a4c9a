"""Fleet queries: duty blocks, distances, speeds and tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.dataset import TransitData
from kerbside.plans import movement, scheduling, sessions, tracks


def route_peak_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of buses concurrently in service per route and day.

    A bus is counted once even if its sessions overlap, and session end times are exclusive. ``peak_ms`` is
    when the peak was first reached.
    """
    return sessions.compute_peak_fleet(TransitData(spark, data_dir).sessions)


def minimum_fleet_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each agency's daily trips to the minimum number of buses, and report the number actually used.

    Returns one row per session whose route has an agency and stops. A bus can take a trip if it can reach the
    first stop in time, driving in a straight line at 20 km/h. Trips are grouped by UTC start date.
    """
    data = TransitData(spark, data_dir)
    return scheduling.schedule_minimum_fleet(data.sessions, data.routes, data.stops)


def vehicle_duty_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bus's sessions into duty blocks, splitting their time into service and layover.

    A block continues while the next session starts within 30 minutes of the latest end time so far.
    """
    return sessions.build_duty_blocks(TransitData(spark, data_dir).sessions)


def vehicle_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, speed and state between consecutive positions of each bus.

    A step longer than two minutes is a "gap". Otherwise it is a "jump" above 120 km/h, "standing" below
    3 km/h, or "moving".
    """
    return movement.build_steps(TransitData(spark, data_dir).fixes)


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bus's daily kilometres in and out of service.

    Only moving steps are counted. A step's end time determines its date and whether it is in service.
    """
    data = TransitData(spark, data_dir)
    moving_steps = data.tracked_steps.filter("state = 'moving'")
    return movement.compute_daily_distance(
        sessions.with_in_service(moving_steps, data.sessions, "end_ms")
    )


def vehicle_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a bus was idle for at least five minutes, such as layovers and breakdowns.

    An idle period is a run of consecutive standing steps. ``in_session`` is true if one session fully contains it.
    """
    data = TransitData(spark, data_dir)
    return movement.find_idle_periods(data.tracked_steps, data.sessions)


def vehicle_minute_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to one position per bus and whole minute, for replays and fleet snapshots.

    Positions are interpolated between fixes, but never across a gap or a jump.
    """
    return movement.interpolate_minute_positions(TransitData(spark, data_dir).fixes)


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bus speeds by grid cell and hour of day, regardless of routes and stops.

    Cells are 0.002 degrees wide. Standing steps are counted, so ``kmh`` includes waiting time.
    """
    return movement.compute_speed_grid(TransitData(spark, data_dir).tracked_steps)


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buses that were at the same place at the same time, such as convoys or two trackers in one bus.

    A contact is a pair of fixes within 15 seconds and 50 m. Returns one row per pair of buses and date.
    """
    return movement.find_encounters(TransitData(spark, data_dir).fixes)


def off_route_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how far each session deviated from its route's shape.

    A fix is off route if it is more than 100 m from the shape. Sessions without a fix or a shape are excluded.
    """
    data = TransitData(spark, data_dir)
    return tracks.off_route(data.sessions, data.fixes, data.shapes)


def route_map_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each in-session fix to its route's shape, keeping progress along the shape non-decreasing.

    Fixes are matched to the shape points that minimise their total ``offset_km``, reported as
    ``session_cost_km``. This also distinguishes the start of a circular route from its end.
    """
    data = TransitData(spark, data_dir)
    return tracks.map_matched(data.sessions, data.fixes, data.shapes)


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for maps and archives, with a tolerance of 25 metres.

    Each bus's fixes are simplified per clock hour, and the first and last fix of each hour are always kept.
    """
    return tracks.simplified(TransitData(spark, data_dir).fixes)
