"""Tests for batch job outputs, failure safety and idempotency."""

import json
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from kerbside.jobs import maintenance
from kerbside.jobs.sessions import SessionTable
from kerbside.sources import tables
from kerbside.sources.archive import RAW_SCHEMAS
from kerbside.sources.warehouse import Warehouse
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    NEW_YEAR_MS,
    create_df,
    ms_to_datetime,
    get_physical_plan,
    rows,
)

GPS_HEADER = "vehicle_no,latitude,longitude,timestamp\n"
SINGLE_TRAVEL_TIME_ROWS = [("007", "01", "b", "a", 2024, 1, 1, 0, 2.5)]


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path.parent)


def list_part_files(directory):
    return {path.relative_to(directory) for path in Path(directory).rglob("part-*")}


def test_failed_compaction_leaves_daily_table_unchanged(spark, warehouse):
    class RowDroppingWarehouse(Warehouse):
        def write(self, table, df):
            super().write(table, df.limit(1))

    visit = (NEW_YEAR_MS, "a", "A", 0.0, "r", "bus", True, 2024, 1, 1, 0)
    for row_count in (1, 2):
        warehouse.write(
            tables.VISITS, create_df(spark, tables.VISITS.schema, [visit] * row_count)
        )
        assert maintenance.compact_visits(warehouse).count() == row_count
    with pytest.raises(RuntimeError, match="read 2 visits but stored 1"):
        maintenance.compact_visits(RowDroppingWarehouse(spark, warehouse.root))
    assert warehouse.read(tables.DAILY_VISITS).count() == 2


def test_session_merge_handles_out_of_order_and_duplicate_batches(spark, warehouse):
    def create_batch(landed_at_ms, *records):
        return create_df(
            spark,
            RAW_SCHEMAS["dispatch_raw"],
            [(*record, "1", ms_to_datetime(landed_at_ms)) for record in records],
        )

    older_df = create_batch(1, ("a", "0", "9", "old"), ("b", "0", "9", "r"))
    newer_df = create_batch(
        2,
        ("a", "0", "5", None),
        ("a", "0", "5", "new"),
        ("b", "0", None, "r"),
        ("b", "0", None, "r"),
    )
    table = SessionTable(warehouse)
    for batch_df in (newer_df, newer_df, older_df):
        table.merge(batch_df)
    assert rows(table.read()) == [("a", 0, 5, "new", 1), ("b", 0, 9, "r", 1)]
    assert rows(table.quarantine.read().select("userid", "copies")) == [("b", 2)]


def test_refresh_rewrites_only_hourly_partitions_with_late_pings(spark, warehouse):
    travel_times = maintenance.HourlyTravelTimes(
        warehouse,
        create_df(spark, tables.DISPATCH.schema, [("bus", 0, DAY, "r", 1)]),
        create_df(
            spark, tables.STOPS.schema, [("a", "A", 1.0, 1.0), ("b", "B", 2.0, 2.0)]
        ),
        create_df(spark, tables.STOP_PAIRS.schema, [("r", "a", "b", 1)]),
    )
    on_time_pings = [
        ("bus", 1.0 + minute, 1.0 + minute, hour * HOUR + minute * MINUTE)
        for hour in (0, 1)
        for minute in (0, 1)
    ]
    late_df = create_df(
        spark, tables.PINGS.schema, [("bus", 2.0, 2.0, HOUR + 3 * MINUTE)]
    )
    on_time_df = create_df(spark, tables.PINGS.schema, on_time_pings)
    travel_times.build(on_time_df)
    original_files = list_part_files(warehouse.path(tables.HOURLY_TRAVEL_TIMES))
    for _ in range(2):
        travel_times.refresh(late_df)
        assert rows(
            travel_times.totals().select("metric_hour", "rows", "total_ms")
        ) == [(0, 1, MINUTE), (1, 2, 4 * MINUTE)]
    assert [
        path.parent.name
        for path in original_files
        & list_part_files(warehouse.path(tables.HOURLY_TRAVEL_TIMES))
    ] == ["metric_hour=0"]
    assert re.search(
        r"PartitionFilters: \[[^]]*hour_no#\d+L = 1",
        get_physical_plan(travel_times.stored_visits([1])),
    )
    travel_times.refresh(late_df, delivery=2)
    assert rows(travel_times.totals().select("rows")) == [(1,), (3,)]
