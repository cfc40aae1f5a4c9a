"""Tests for tables with many small partitions. The edge-case IDs are synthetic."""

import pytest

from kerbside.jobs import maintenance
from kerbside.sources.tables import VISITS
from kerbside.sources.warehouse import Warehouse
from tests.support import HOUR, NEW_YEAR_MS, create_df, sort_rows, rows

EDGE_CASE_ROUTE_IDS = [
    "007",
    "7",
    None,
    "",
    " a b ",
    "é",
    "a/b=c",
    "%41",
    "\"#'*:?\\{}[]^+",
    "__x",
    "a\nb",
    "x" * 300,
]


def make_visit_rows(route_ids):
    return [
        (
            NEW_YEAR_MS + hour * HOUR,
            "a",
            None,
            0.01,
            route_id,
            "bus",
            True,
            2024,
            1,
            1,
            hour,
        )
        for route_id in route_ids
        for hour in (0, 0, 13)
    ]


def test_task_level_io_matches_spark_partition_layout(spark, warehouse, tmp_path):
    visits = make_visit_rows(EDGE_CASE_ROUTE_IDS)
    native_warehouse = Warehouse(spark, str(tmp_path / "by spark"))
    warehouse.write(VISITS, create_df(spark, VISITS.schema, visits))
    native_warehouse.write(
        VISITS, create_df(spark, VISITS.schema, visits), only_given_partitions=True
    )
    assert warehouse.folder(VISITS).glob("*/*/*/*/*") == native_warehouse.folder(
        VISITS
    ).glob("*/*/*/*/*")
    assert rows(warehouse.read(VISITS)) == sort_rows(visits)
    for full_df in (warehouse.read_whole(VISITS), native_warehouse.read_whole(VISITS)):
        assert rows(full_df) == sort_rows(visits) and full_df.inputFiles() == []


def test_overwrite_replaces_partitions_and_marks_complete_only_on_success(
    spark, warehouse
):
    for route_ids in (["old"], ["new"] * 6000, []):
        warehouse.write(
            VISITS, create_df(spark, VISITS.schema, make_visit_rows(route_ids))
        )
        assert warehouse.folder(VISITS).glob("_*") == ["_SUCCESS"]
        assert rows(warehouse.read_whole(VISITS)) == sort_rows(
            make_visit_rows(route_ids)
        )
    failing_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS name")
    with pytest.raises(Exception, match="stopped"):
        warehouse.write(
            VISITS,
            create_df(spark, VISITS.schema, make_visit_rows(["r"]))
            .drop("name")
            .crossJoin(failing_df),
        )
    assert not warehouse.folder(VISITS).is_complete()


def test_compaction_does_not_list_small_files_on_driver(spark, warehouse, monkeypatch):
    tables_read, original_read = [], Warehouse.read
    monkeypatch.setattr(
        Warehouse,
        "read",
        lambda self, table: tables_read.append(table) or original_read(self, table),
    )
    warehouse.write(
        VISITS, create_df(spark, VISITS.schema, make_visit_rows(EDGE_CASE_ROUTE_IDS))
    )
    assert rows(maintenance.compact_visits(warehouse).drop("visit_date")) == sort_rows(
        make_visit_rows(EDGE_CASE_ROUTE_IDS)
    )
    assert VISITS not in tables_read
