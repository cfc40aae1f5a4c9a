"""Streaming recovery tests: stop each job after its first micro-batch, replay that batch, then deliver late pings."""

import os
from pathlib import Path

import pytest

from kerbside.sources import tables
from kerbside.sources.csv_files import DISPATCH_CSV, GPS_CSV
from kerbside.sources.landing import LandingFolder
from kerbside.streaming import feed, service
from tests.support import DAY, HOUR, MINUTE, NEW_YEAR_MS, create_df, rows

A, B = (1.0, 1.0), (1.01, 1.0)


def minutes_to_epoch_ms(minutes):
    return NEW_YEAR_MS + minutes * MINUTE


class LandingZone:
    """A directory of CSV files whose modification times represent their landing times."""

    def __init__(self, spark, path, export):
        path.mkdir()
        self.path, self.export = path, export
        self.folder = LandingFolder(spark, str(path), "csv")

    def deliver(self, landed_ms, *records):
        file = self.path / f"{landed_ms}.csv"
        file.write_text(
            "\n".join(
                ",".join(map(str, record))
                for record in (self.export.headers.values(), *records)
            )
        )
        os.utime(file, (landed_ms / 1000, landed_ms / 1000))


@pytest.fixture
def gps(spark, tmp_path):
    return LandingZone(spark, tmp_path / "gps", GPS_CSV)


@pytest.fixture
def network(spark):
    return (
        create_df(
            spark,
            tables.DISPATCH.schema,
            [("bus", minutes_to_epoch_ms(0), minutes_to_epoch_ms(600), "r", 1)],
        ),
        create_df(spark, tables.STOPS.schema, [("a", "A", *A), ("b", "B", *B)]),
        create_df(spark, "route_id string, seq string", [("r", "a b")]),
    )


def process_available_data(job, *inputs):
    job.start(*inputs)
    job.wait()
    return rows(job.read())


def remove_first_batch_commit(warehouse):
    """Simulate a crash after the first batch writes its output but before it is committed to the checkpoint."""
    commit_files = list(Path(warehouse.root).glob("checkpoints/*/commits/0"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def test_ingestion_deduplicates_and_keeps_late_pings(gps, warehouse):
    job = feed.PingIngestion(warehouse, partitions=1)
    week_later_ms = minutes_to_epoch_ms(0) + 7 * DAY
    gps.deliver(
        week_later_ms - MINUTE,
        ("bus", *A, minutes_to_epoch_ms(1)),
        ("bus", *A, week_later_ms - MINUTE),
        ("bus", *A, week_later_ms + 365 * DAY),
    )
    first_batch_rows = process_available_data(job, gps.folder.pings())
    remove_first_batch_commit(warehouse)
    gps.deliver(week_later_ms - 1000, ("bus", "1e0", " 1 ", minutes_to_epoch_ms(1)))
    assert (
        process_available_data(job, gps.folder.pings())
        == first_batch_rows
        == [("bus", minutes_to_epoch_ms(1), *A), ("bus", week_later_ms - MINUTE, *A)]
    )
    gps.deliver(week_later_ms, ("bus", *B, minutes_to_epoch_ms(0)))
    assert process_available_data(job, gps.folder.pings()) == [
        ("bus", minutes_to_epoch_ms(0), *B),
        *first_batch_rows,
    ]
    assert rows(warehouse.read(job.QUARANTINE).select("reason")) == [("bad_time",)]


def test_ingestion_treats_negative_zero_as_zero(gps, warehouse):
    gps.deliver(
        minutes_to_epoch_ms(5),
        ("bus", 1, "0.0", minutes_to_epoch_ms(1)),
        ("bus", 1, "-0.0", minutes_to_epoch_ms(1)),
    )
    assert process_available_data(
        feed.PingIngestion(warehouse, partitions=1), gps.folder.pings()
    ) == [("bus", minutes_to_epoch_ms(1), 1.0, 0.0)]


def test_sessions_and_pings_join_regardless_of_arrival_order(
    spark, gps, warehouse, tmp_path
):
    job = feed.SessionPings(warehouse, partitions=1)
    dispatch = LandingZone(spark, tmp_path / "dispatch", DISPATCH_CSV)
    gps.deliver(minutes_to_epoch_ms(200), ("bus", *A, minutes_to_epoch_ms(70)))
    dispatch.deliver(
        minutes_to_epoch_ms(200),
        ("bus", minutes_to_epoch_ms(100), minutes_to_epoch_ms(130), "later", 1),
    )
    assert (
        process_available_data(job, gps.folder.pings(), dispatch.folder.dispatch())
        == []
    )
    remove_first_batch_commit(warehouse)
    gps.deliver(minutes_to_epoch_ms(0) + 7 * DAY, ("bus", *B, minutes_to_epoch_ms(100)))
    dispatch.deliver(
        minutes_to_epoch_ms(0) + 7 * DAY,
        ("bus", minutes_to_epoch_ms(0), minutes_to_epoch_ms(70), "earlier", 1),
    )
    assert process_available_data(
        job, gps.folder.pings(), dispatch.folder.dispatch()
    ) == [
        (
            "bus",
            minutes_to_epoch_ms(0),
            minutes_to_epoch_ms(70),
            "earlier",
            minutes_to_epoch_ms(70),
            *A,
        ),
        (
            "bus",
            minutes_to_epoch_ms(100),
            minutes_to_epoch_ms(130),
            "later",
            minutes_to_epoch_ms(100),
            *B,
        ),
    ]


def test_late_pings_do_not_overwrite_last_position(gps, warehouse):
    job = feed.LastPositions(warehouse, partitions=1)
    gps.deliver(minutes_to_epoch_ms(10), ("bus", *B, minutes_to_epoch_ms(5)))
    process_available_data(job, gps.folder.pings())
    remove_first_batch_commit(warehouse)
    gps.deliver(
        minutes_to_epoch_ms(20),
        ("bus", *A, minutes_to_epoch_ms(5)),
        ("bus", *A, minutes_to_epoch_ms(1)),
    )
    assert process_available_data(job, gps.folder.pings()) == [
        ("bus", minutes_to_epoch_ms(5), *B, minutes_to_epoch_ms(1), 3)
    ]


def test_fleet_activity_counts_late_pings_in_event_time_windows(gps, warehouse):
    job = feed.FleetActivity(warehouse, partitions=1)
    gps.deliver(minutes_to_epoch_ms(10), ("bus", *A, minutes_to_epoch_ms(0)))
    assert process_available_data(job, gps.folder.pings()) == [
        (minutes_to_epoch_ms(start), 10, 10, 1, 1) for start in (-10, -5, 0)
    ]
    remove_first_batch_commit(warehouse)
    gps.deliver(
        minutes_to_epoch_ms(0) + 7 * DAY,
        ("bus", *A, minutes_to_epoch_ms(1)),
        ("other", *A, minutes_to_epoch_ms(4)),
    )
    assert process_available_data(job, gps.folder.pings()) == [
        (minutes_to_epoch_ms(start), 10, 10, 3, 2) for start in (-10, -5, 0)
    ]


def test_late_pings_shorten_remove_and_create_gaps(gps, warehouse):
    def make_gap_rows(*intervals):
        return [
            (
                "bus",
                minutes_to_epoch_ms(start),
                minutes_to_epoch_ms(end),
                minutes_to_epoch_ms(end) - minutes_to_epoch_ms(start),
            )
            for start, end in intervals
        ]

    job = feed.SignalGaps(warehouse, partitions=1)
    gps.deliver(
        minutes_to_epoch_ms(300),
        *(("bus", *A, minutes_to_epoch_ms(minute)) for minute in (50, 70, 74, 200)),
    )
    assert process_available_data(job, gps.folder.pings()) == make_gap_rows(
        (50, 70), (70, 74)
    )
    remove_first_batch_commit(warehouse)
    gps.deliver(
        minutes_to_epoch_ms(400),
        *(("bus", *A, minutes_to_epoch_ms(minute)) for minute in (69, 72, 140)),
    )
    assert process_available_data(job, gps.folder.pings()) == make_gap_rows(
        (50, 69), (140, 200)
    )


def test_visits_are_appended_exactly_once(gps, warehouse, network):
    job = service.StopVisits(warehouse, partitions=1)
    gps.deliver(minutes_to_epoch_ms(10), ("bus", *A, minutes_to_epoch_ms(1)))
    process_available_data(job, gps.folder.pings(), *network[:2])
    remove_first_batch_commit(warehouse)
    gps.deliver(
        minutes_to_epoch_ms(0) + 30 * DAY,
        ("bus", *B, minutes_to_epoch_ms(2)),
        ("bus", *B, minutes_to_epoch_ms(601)),
    )
    assert [
        visit[:2]
        for visit in process_available_data(job, gps.folder.pings(), *network[:2])
    ] == [(minutes_to_epoch_ms(1), "a"), (minutes_to_epoch_ms(2), "b")]


def test_late_pings_extend_and_merge_stop_calls(gps, warehouse, network):
    job = service.StopCalls(warehouse, partitions=1)
    gps.deliver(
        minutes_to_epoch_ms(70),
        ("bus", *A, minutes_to_epoch_ms(55)),
        ("bus", *A, minutes_to_epoch_ms(65)),
    )
    assert len(process_available_data(job, gps.folder.pings(), *network)) == 2
    remove_first_batch_commit(warehouse)
    gps.deliver(
        minutes_to_epoch_ms(0) + 30 * DAY,
        *(("bus", *A, minutes_to_epoch_ms(minute)) for minute in (50, 55, 60)),
    )
    assert process_available_data(job, gps.folder.pings(), *network) == [
        ("bus", "r", "a", minutes_to_epoch_ms(50), minutes_to_epoch_ms(65), 4)
    ]


def test_segment_times_combine_visits_across_batches(gps, warehouse, network):
    job = service.SegmentTimes(warehouse, partitions=1)
    gps.deliver(minutes_to_epoch_ms(70), ("bus", *B, minutes_to_epoch_ms(65)))
    assert process_available_data(job, gps.folder.pings(), *network) == []
    remove_first_batch_commit(warehouse)
    gps.deliver(
        minutes_to_epoch_ms(0) + 30 * DAY,
        *(("bus", *A, minutes_to_epoch_ms(minute)) for minute in (59, 61, 63, 66)),
    )
    assert process_available_data(job, gps.folder.pings(), *network) == [
        ("r", "a", "b", minutes_to_epoch_ms(0) + HOUR, 2, 2.0, 3.0)
    ]


def test_ingestion_configures_rocksdb_and_counts_rows_behind_watermark(warehouse, gps):
    job = feed.PingIngestion(warehouse)
    for day in (20, 21, 0):
        gps.deliver(
            minutes_to_epoch_ms(5) + day * DAY,
            ("bus", *A, minutes_to_epoch_ms(0) + day * DAY),
            ("bus", *A, minutes_to_epoch_ms(1) + day * DAY),
        )
        actual_rows = process_available_data(job, gps.folder.pings())
    assert len(actual_rows) == 4 and job.late_rows() == 2
    offset_log = Path(
        warehouse.path("checkpoints/distinct_pings/offsets/0")
    ).read_text()
    assert (
        "RocksDBStateStoreProvider" in offset_log
        and '"spark.sql.shuffle.partitions":"3"' in offset_log
    )


def test_session_join_preserves_duplicates_across_batches_without_state_store(
    spark, gps, warehouse, tmp_path
):
    job = feed.SessionPings(warehouse, partitions=1)
    dispatch = LandingZone(spark, tmp_path / "dispatch", DISPATCH_CSV)
    for num_copies in (1, 2):
        gps.deliver(
            minutes_to_epoch_ms(200 + num_copies), ("bus", *A, minutes_to_epoch_ms(70))
        )
        dispatch.deliver(
            minutes_to_epoch_ms(200 + num_copies),
            ("bus", minutes_to_epoch_ms(0), minutes_to_epoch_ms(70), "r", 1),
        )
        actual_rows = process_available_data(
            job, gps.folder.pings(), dispatch.folder.dispatch()
        )
        assert (
            actual_rows
            == [
                (
                    "bus",
                    minutes_to_epoch_ms(0),
                    minutes_to_epoch_ms(70),
                    "r",
                    minutes_to_epoch_ms(70),
                    *A,
                )
            ]
            * num_copies**2
        )
    gps.deliver(minutes_to_epoch_ms(300), ("bus", *A, minutes_to_epoch_ms(0)))
    assert (
        len(process_available_data(job, gps.folder.pings(), dispatch.folder.dispatch()))
        == 6
    )
    assert not list(Path(warehouse.root).glob("checkpoints/*/state"))


def test_ingestion_deduplicates_without_state_store(gps, warehouse):
    job = feed.PingIngestion(warehouse, partitions=1)
    for minute in (5, 6):
        gps.deliver(
            minutes_to_epoch_ms(minute),
            ("bus", *A, minutes_to_epoch_ms(1)),
            ("bus", *A, minutes_to_epoch_ms(minute)),
        )
        actual_rows = process_available_data(job, gps.folder.pings())
    assert actual_rows == [
        ("bus", minutes_to_epoch_ms(minute), *A) for minute in (1, 5, 6)
    ]
    assert not list(Path(warehouse.root).glob("checkpoints/*/state"))


def test_segment_times_prune_stop_name_column(spark, gps, warehouse, network):
    dispatch, stops, routes = network
    stops = stops.drop("name").crossJoin(
        spark.range(1).selectExpr("string(raise_error('read')) AS name")
    )
    gps.deliver(
        minutes_to_epoch_ms(9),
        ("bus", *A, minutes_to_epoch_ms(1)),
        ("bus", *B, minutes_to_epoch_ms(3)),
    )
    actual_rows = process_available_data(
        service.SegmentTimes(warehouse, partitions=1),
        gps.folder.pings(),
        dispatch,
        stops,
        routes,
    )
    assert actual_rows == [("r", "a", "b", minutes_to_epoch_ms(0), 1, 2.0, 2.0)]
