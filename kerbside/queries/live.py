"""Streaming queries, backfilled by replaying the archive in landing-time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.dataset import TransitData
from kerbside.functions.clock import SECOND_MS
from kerbside.scratch import make_scratch_path
from kerbside.sources.landing import LandingFolder
from kerbside.sources.replay import split_by_landing_time
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming import feed, service
from kerbside.streaming.base import StreamJob

_DELIVERIES = 3
_FEEDS = {"gps_raw": LandingFolder.pings, "dispatch_raw": LandingFolder.dispatch}


def stream_gps_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the ping stream.

    Invalid pings are quarantined as in ``gps_clean_fixes``, but different positions with the same timestamp
    are all kept.
    """
    return _backfill(TransitData(spark, data_dir), feed.PingIngestion)


def stream_session_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ping stream to the dispatch stream, where sessions usually arrive after their pings.

    Only rows that landed within seven days and sessions of at most one day are included. Every version of a
    session is joined; unmatched rows are dropped.
    """
    return _backfill(
        TransitData(spark, data_dir),
        feed.SessionPings,
        feeds=("gps_raw", "dispatch_raw"),
    )


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each bus's latest position. Late-arriving pings never overwrite a newer position.

    One row per bus with a valid ping, including its first timestamp and valid ping count.
    """
    return _backfill(TransitData(spark, data_dir), feed.LastPositions)


def stream_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and reporting buses per grid cell in sliding windows, to detect feed outages.

    Windows are 15 minutes long and slide every 5; cells are 0.1 degrees wide. Both counts are exact.
    """
    return _backfill(TransitData(spark, data_dir), feed.FleetActivity)


def stream_signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect GPS signal gaps that have not been filled by late-arriving pings.

    A gap is more than two minutes without a ping. Gaps longer than an hour are treated as off-duty time.
    """
    return _backfill(TransitData(spark, data_dir), feed.SignalGaps)


def stream_stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stop visits in each micro-batch.

    The final table matches ``stop_visits_by_hour``, regardless of how late pings arrive.
    """
    data = TransitData(spark, data_dir)
    return _backfill(data, service.StopVisits, data.dispatch, data.stops)


def stream_stop_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track arrivals and departures at stops, extending and merging calls as pings arrive.

    The final table matches ``stop_calls``, regardless of how late pings arrive.
    """
    data = TransitData(spark, data_dir)
    return _backfill(data, service.StopCalls, data.dispatch, data.stops, data.routes)


def stream_segment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly stop-to-stop travel times as pings arrive.

    One row per route segment and hour, aggregating the positive travel times in ``segment_time_taken``.
    """
    data = TransitData(spark, data_dir)
    return _backfill(data, service.SegmentTimes, data.dispatch, data.stops, data.routes)


def _backfill(
    data: TransitData,
    kind: type[StreamJob],
    *stored: DataFrame,
    feeds: Sequence[str] = ("gps_raw",),
) -> DataFrame:
    """Replay the feeds in batches by landing time, running the job to completion after each batch."""
    job = kind(Warehouse.scratch(data.spark))
    landing_folders = {
        name: LandingFolder(data.spark, make_scratch_path(data.spark, "landing"))
        for name in feeds
    }
    for feed_batches in zip(
        *(
            split_by_landing_time(data.raw(name), _DELIVERIES, SECOND_MS)
            for name in feeds
        )
    ):
        for folder, batch_df in zip(landing_folders.values(), feed_batches):
            batch_df.write.mode("append").parquet(folder.path)
        job.start(
            *(_FEEDS[name](folder) for name, folder in landing_folders.items()), *stored
        )
        job.wait()
    return job.read()
