"""Tests for unknown JSON members, schema drift and stop changes. Inputs are synthetic, some deliberately corrupted."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from kerbside.jobs import column_drift, maintenance
from kerbside.sources.csv_files import GPS_CSV
from kerbside.sources.folders import Folder
from kerbside.sources.tables import PING_STOPS, STOPS
from tests.support import create_df, rows


@pytest.mark.parametrize("archive", ["awkward", "sample"])
@pytest.mark.parametrize("name", ["catalog_member_flatten"])
def test_flattened_members_include_fixed_schema_columns(
    result, expected, name, archive
):
    cells = {
        (
            cell["catalog"],
            cell["doc_id"],
            cell["entry_id"],
            cell["member"].lower().replace(".", "_"),
            cell["value"],
        )
        for cell in result.to_pylist()
    }
    for catalog, id_column in (("routes", "route_id"), ("stops", "stop_id")):
        fixed_schema_cells = {
            (catalog, entry["doc_id"], entry[id_column], column, value)
            for entry in expected[archive].records(f"{catalog}_json_to_csv")
            for column, value in entry.items()
            if isinstance(value, str)
        }
        assert fixed_schema_cells and fixed_schema_cells <= cells
        assert {cell[:3] for cell in cells if cell[0] == catalog} == {
            cell[:3] for cell in fixed_schema_cells
        }


@pytest.mark.parametrize("one_line_rows", [False, True])
def test_each_file_is_parsed_with_its_own_header(warehouse, tmp_path, one_line_rows):
    files = {
        "gps/a.csv": "vehicle_no,latitude,longitude,timestamp\n007,1,2,3\n007,1,2,3\n,x,,\n",
        "gps/b.csv": '\ufeff"Speed, km.h",TIMESTAMP,vehicle_no,longitude,latitude\r\n007,4,b,2,1\r\n"",5,b,2,1\r\n',
        "gps/later/c d.csv": 'vehicle_no,latitude,longitude,timestamp,`id`,"Speed, km.h"\nc,1,2,6, x ,08\n',
        "gps/later/no-rows.csv": "vehicle_no,latitude,longitude,timestamp,unused\n",
        "routes/a.csv": 'seq,route_id,Via Note\na b,r,"two\nlines"\n',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    csv_spec = replace(GPS_CSV, one_line_rows=one_line_rows)
    pings = column_drift.load_pings(warehouse, str(tmp_path / "gps"), csv_spec)
    routes = column_drift.load_routes(warehouse, str(tmp_path / "routes"))
    assert pings.columns[4:] == ["Speed, km.h", "`id`", "unused"]
    assert rows(column_drift.unpivot_extra_columns(pings, routes)) == [
        ("gps_raw", None, None, None, None, None, None),
        *[("gps_raw", "007", 3, 1.0, 2.0, None, None)] * 2,
        ("gps_raw", "b", 4, 1.0, 2.0, "Speed, km.h", "007"),
        ("gps_raw", "b", 5, 1.0, 2.0, None, None),
        ("gps_raw", "c", 6, 1.0, 2.0, "Speed, km.h", "08"),
        ("gps_raw", "c", 6, 1.0, 2.0, "`id`", " x "),
        ("route_info", "r", None, None, None, "Via Note", "two\nlines"),
    ]
    (tmp_path / "gps/headless.csv").write_text("d,1,2,3\nd,1,2,4\n")
    with pytest.raises(Exception, match="no usable header"):
        column_drift.load_pings(warehouse, str(tmp_path / "gps"), csv_spec)


def test_rematch_can_be_retried_after_failure_between_renames(
    spark, warehouse, monkeypatch
):
    ping = (0, 9, "007", 0.0, 0.0, 5, "bus")
    null_row = (0, 9, None, *[None] * 9)
    warehouse.write(
        PING_STOPS,
        create_df(
            spark,
            PING_STOPS.schema,
            [(*ping, "far", "Far", 0.001, 0.0, 0.111)] * 2 + [null_row],
        ),
    )
    stops = create_df(
        spark, STOPS.schema, [("far", "Far", 0.001, 0.0), ("new", None, 0.0001, 0.0)]
    )
    assert rows(maintenance.rematch_stops(warehouse, stops)) == [
        ("far", "new", 2, 2, 0, 2)
    ]

    original_rename = Folder.rename
    named_stops = stops.fillna("New")

    def fail_on_staging_rename(folder, name, new_name):
        if "draft" in name:
            raise OSError("stopped")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", fail_on_staging_rename)
        maintenance.rematch_stops(warehouse, named_stops)
    assert rows(maintenance.rematch_stops(warehouse, named_stops)) == [
        ("new", "new", 2, 0, 2, 2)
    ]
    assert rows(warehouse.read(PING_STOPS)) == [
        null_row,
        *[(*ping, "new", "New", 0.0001, 0.0, 0.011)] * 2,
    ]
    assert len(list(Path(warehouse.root).iterdir())) == 3
