"""Readers for the raw archive, which stores each source unmodified in its own Parquet table.

Values are raw strings. ``landed_at`` is when a row's file arrived in the landing directory. It is stored
as UTC without a time zone, and read as ``timestamp_ltz`` so the session time zone does not affect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.csv_files import ROUTE_COLUMNS

_DOCUMENT_SCHEMA = "doc_id bigint, feed string, landed_at timestamp_ltz, body string"
RAW_SCHEMAS = {
    "gps_raw": "vehicle_no string, latitude string, longitude string, timestamp string, landed_at timestamp_ltz",
    "dispatch_raw": (
        "userid string, sessionstarttime string, sessionendtime string, routeid string, count string, "
        "landed_at timestamp_ltz"
    ),
    "dispatch_files": "file_id bigint, landed_at timestamp_ltz, body string",
    "stop_raw": "stop_id string, name string, lat string, lon string",
    "route_raw": ", ".join(f"{name} string" for name in ROUTE_COLUMNS),
    "stop_docs": _DOCUMENT_SCHEMA,
    "route_docs": _DOCUMENT_SCHEMA,
}


def raw_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[table_name]).parquet(
        raw_path(data_dir, table_name)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue documents from an archive table (``*.parquet``) or a directory of JSON files.

    For JSON files, ``feed`` is the parent directory name and ``landed_at`` is the file modification time.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(_DOCUMENT_SCHEMA).parquet(path)
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        "xxhash64(_metadata.file_path) AS doc_id",
        "split_part(_metadata.file_path, '/', -2) AS feed",
        "_metadata.file_modification_time AS landed_at",
        "value AS body",
    )
