"""Tests for readers, writers and warehouse tables. The edge-case IDs and strings are synthetic."""

import re
import threading
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation

from kerbside.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    make_scratch_path,
    get_scratch_root,
)
from kerbside.session import overridden
from kerbside.sources.commits import AppendTable, KeyedTable
from kerbside.sources.csv_files import DISPATCH_CSV, GPS_CSV, STOPS_CSV
from kerbside.sources.folders import Folder
from kerbside.sources.replay import split_by_landing_time
from kerbside.sources.tables import PING_STOPS, STOPS
from tests.support import (
    DAY,
    create_df,
    ms_to_datetime,
    sort_rows,
    get_physical_plan,
    rows,
)

EDGE_CASE_STRINGS = [
    "007",
    "7",
    "1e3",
    "null",
    "NULL",
    " padded ",
    " ",
    "a,b",
    '"',
    '""',
    "\\",
    'a\\"b',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#x",
    "é",
    "e\u0301",
    "बस",
    "a/b",
    "a=b",
    "%41",
    "..",
    "*",
    "_x",
    "\x00",
    "__HIVE_DEFAULT_PARTITION__",
    "__OTHER__",
    "x._COPYING_",
    "x" * 70_000,
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = [(text,) * 4 for text in [*EDGE_CASE_STRINGS, None]]
    STOPS_CSV.write(
        create_df(spark, "lat string, lon string, name string, stop_id string", values),
        str(tmp_path / "csv"),
    )
    assert rows(STOPS_CSV.read(spark, str(tmp_path / "csv"))) == sort_rows(values)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    header = "ROUTEID.keyword: descending,remark,userid.keyword: descending,"
    header += "sessionendtime: descending,sessionstarttime: descending"
    (tmp_path / "export.csv").write_bytes(
        f"\ufeff{header}\r\nr,late,bus,2,1\r\n".encode()
    )
    assert rows(DISPATCH_CSV.read(spark, str(tmp_path))) == [
        ("bus", "1", "2", "r", None)
    ]
    with pytest.raises(ValueError, match="lack the columns"):
        STOPS_CSV.read(spark, str(tmp_path))


def test_single_line_mode_preserves_rows_and_splits_large_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    texts = [
        *(text for text in EDGE_CASE_STRINGS if not re.search("[\r\n]", text)),
        None,
        "timestamp",
        *map(str, range(5000)),
    ]
    values = [(text,) * 4 for text in texts]
    GPS_CSV.write(
        create_df(
            session, " string, ".join(GPS_CSV.headers) + " string", values
        ).coalesce(1),
        str(tmp_path),
    )
    actual_df = replace(GPS_CSV, one_line_rows=True).read(session, str(tmp_path))
    assert rows(actual_df) == sort_rows(values)
    assert actual_df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert GPS_CSV.splittable_for(actual_df).one_line_rows
    for unsplittable_row in (("a\nb", "1", "2", "3"), tuple(GPS_CSV.headers)):
        assert not GPS_CSV.splittable_for(
            spark.createDataFrame([unsplittable_row], actual_df.schema)
        ).one_line_rows


def test_unquoted_line_fast_path_matches_multiline_parser(spark, tmp_path):
    lines = [
        "a,1,2,3",
        ",,,",
        "a,,2,",
        " a , ,\t,\\",
        "short,1",
        "#a,\x00,é,3",
        "a\uffffb,1,2,3",
        '"a,b",,"""",3',
    ]
    (tmp_path / "1.csv").write_bytes(
        "\n".join(["\ufeffVEHICLE_NO,Latitude,longitude,timestamp", *lines]).encode()
    )
    actual_df = replace(GPS_CSV, one_line_rows=True).read(spark, str(tmp_path))
    assert actual_df.count() == len(lines) and rows(actual_df) == rows(
        GPS_CSV.read(spark, str(tmp_path))
    )
    assert re.search(
        r'WHEN Contains\(value#\d+, "\) THEN from_csv', get_physical_plan(actual_df)
    )


@pytest.mark.parametrize(
    ("other_file", "complaint"),
    [
        (
            'vehicle_no,latitude,longitude,timestamp\n"a""",1,1,"2\n3"',
            "holds a line break",
        ),
        ("vehicle_no,longitude,latitude,timestamp\na,1,2,3", "differ in their headers"),
    ],
)
def test_single_line_mode_raises_on_multiline_fields_or_mismatched_headers(
    spark, tmp_path, other_file, complaint
):
    (tmp_path / "1.csv").write_text(
        'vehicle_no,latitude,longitude,timestamp\na"b,1,2,3'
    )
    (tmp_path / "2.csv").write_text(other_file)
    with pytest.raises(Exception, match=complaint):
        replace(GPS_CSV, one_line_rows=True).read(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("one_line_rows", [False, True])
def test_extra_columns_are_preserved_when_requested(spark, tmp_path, one_line_rows):
    lines = [
        "\ufeffVehicle_No,km.h,latitude,longitude,timestamp",
        'a"b,040,1,2,3',
        "",
        "short",
        "",
    ]
    (tmp_path / "1.csv").write_text("\r\n".join(lines))
    actual_df = replace(GPS_CSV, one_line_rows=one_line_rows, keep_further=True).read(
        spark, str(tmp_path)
    )
    assert actual_df.collect() == [
        ('a"b', "1", "2", "3", {"km.h": "040"}),
        ("short", None, None, None, {"km.h": None}),
    ]


def test_long_ids_need_no_sidecar_files_and_short_ids_remain_prunable(spark, warehouse):
    values = [(stop_id, None, None, None) for stop_id in ("007", "x" * 300, "y" * 300)]
    warehouse.write(
        STOPS.partitioned_by("stop_id"), create_df(spark, STOPS.schema, values)
    )
    assert [
        name
        for name in warehouse.folder(STOPS).glob("*")
        if not name.startswith("stop_id=")
    ] == ["_SUCCESS"]
    assert (
        spark.read.parquet(warehouse.path(STOPS)).select("stop_id").distinct().count()
        == 3
    )
    for row in values:
        actual_df = warehouse.read(STOPS).filter(f"stop_id = '{row[0]}'")
        assert rows(actual_df) == [row]
    assert re.search(
        r"PartitionFilters: \[[^]]*= 007",
        get_physical_plan(warehouse.read(STOPS).filter("stop_id = '007'")),
    )


def test_latest_commit_lookup_does_not_list_compacted_commits(warehouse, monkeypatch):
    for commit_no in range(1002):
        parent_dir = Path(
            warehouse.path("table"),
            "from-00000000",
            f"from-{commit_no // 100 * 100:08d}",
        )
        for name in [
            f"commits-{commit_no:08d}-{commit_no:08d}-0",
            *["commits-00000000-00000999-2"] * (commit_no == 999),
        ]:
            (parent_dir / name).mkdir(parents=True)
            (parent_dir / name / "_SUCCESS").touch()
    glob_calls, original_glob = [], Folder.glob
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda self, pattern: glob_calls.append((self, pattern))
        or original_glob(self, pattern),
    )
    assert AppendTable(warehouse.folder("table"), "key string").next_commit() == 1002
    assert sum(folder == warehouse.folder("table") for folder, _ in glob_calls) == 4


def test_unpartitioned_ping_stops_are_stored_without_dictionary_encoding(
    spark, warehouse
):
    values = [
        (0, 9, "r", 1.0, 2.0, ms, "bus", "s", None, 2.0, 1.0, 0.0) for ms in range(100)
    ]
    assert (
        rows(
            warehouse.store(
                PING_STOPS.partitioned_by(), create_df(spark, PING_STOPS.schema, values)
            )
        )
        == values
    )
    row_group = pq.read_metadata(
        min(Path(warehouse.path(PING_STOPS)).glob("part-*"))
    ).row_group(0)
    columns = map(row_group.column, range(row_group.num_columns))
    assert {(column.compression, column.has_dictionary_page) for column in columns} == {
        ("ZSTD", False)
    }


def test_partitioned_round_trip_preserves_edge_case_ids(spark, warehouse):
    values = [(text, text, 1.0, None) for text in [*EDGE_CASE_STRINGS, "", None]]
    warehouse.write(
        STOPS.partitioned_by("stop_id"), create_df(spark, STOPS.schema, values)
    )
    assert warehouse.folder(STOPS).has("stop_id=007")
    assert rows(warehouse.read("stop_info")) == sort_rows(values)


def test_table_overwrite_drops_old_partitions_even_in_dynamic_mode(spark, warehouse):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for stop_id in ("old", "new"):
            warehouse.write(
                STOPS.partitioned_by("stop_id"),
                create_df(spark, STOPS.schema, [(stop_id, None, None, None)]),
            )
    assert warehouse.register_views() == ["stop_info"]
    assert rows(spark.sql("SELECT stop_id FROM stop_info")) == [("new",)]


def test_keyed_table_handles_upserts_crash_recovery_and_compaction(spark, warehouse):
    table = KeyedTable(
        warehouse.folder("table"), "key string, value int", ["key"], fold=2
    )

    def make_batch(**values):
        return create_df(spark, table.schema, values.items())

    def count_commits_per_folder():
        folder_names = sorted(
            {path.split("/")[-2] for path in table.read().inputFiles()}
        )
        return [
            int(name.split("-")[2]) - int(name.split("-")[1]) + 1
            for name in folder_names
        ]

    assert rows(table.read()) == []
    table.upsert(0, make_batch(a=1, b=2, c=None))
    table.upsert(0, make_batch(a=99))
    table.upsert(1, make_batch(half_written=0))
    next(
        Path(warehouse.path("table")).rglob("commits-00000001-00000001-0/_SUCCESS")
    ).unlink()
    assert table.next_commit() == 1 and rows(table.read()) == [
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]

    table.upsert(1, make_batch(d=1))
    table.replace(2, table.read(), make_batch(a=None, c=None, d=2))
    for commit_no, expected_layout in {3: [2, 1, 1], 4: [4, 1]}.items():
        table.upsert(commit_no, make_batch(d=commit_no))
        assert count_commits_per_folder() == expected_layout
        assert rows(table.read()) == [("a", None), ("c", None), ("d", commit_no)]
        assert rows(table.read(before=commit_no)) == [
            ("a", None),
            ("c", None),
            ("d", commit_no - 1),
        ]

    table.replace(5, table.read(), make_batch(d=5))
    table.upsert(6, make_batch(e=6))
    assert count_commits_per_folder() == [4, 2, 1] and rows(table.read()) == [
        ("d", 5),
        ("e", 6),
    ]


def test_replay_batches_contain_each_row_once_in_landing_order(spark):
    timestamps = [-1, 0, DAY - 1, DAY, 3 * DAY]
    raw_df = create_df(
        spark,
        "ms bigint, landed_at timestamp",
        [(ms, ms_to_datetime(ms)) for ms in timestamps],
    )
    batches = [
        [ms for (ms,) in rows(batch_df.select("ms"))]
        for batch_df in split_by_landing_time(raw_df, 2)
    ]
    assert batches == [timestamps[:3], timestamps[3:]]


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert Path(make_scratch_path(spark, "x")).parent == checkpoint_dir


def test_checkpoint_returns_metrics_when_observation_hangs(spark, monkeypatch):
    class HangingObservation(Observation):
        get = property(lambda self: threading.Event().wait())

    caller_thread = threading.current_thread()
    observation_classes = {True: HangingObservation, False: Observation}
    monkeypatch.setattr(
        "kerbside.scratch.Observation",
        lambda: observation_classes[threading.current_thread() is caller_thread](),
    )
    assert checkpoint_with_metrics(spark.range(4), total="sum(id)")[1] == {"total": 6}


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_overlapping_overrides_restore_session_config(spark):
    first, second = (
        overridden(spark, {"spark.kerbside.example": value}) for value in "ab"
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.kerbside.example") == "b"
    assert spark.conf.get("spark.kerbside.example", None) is None
