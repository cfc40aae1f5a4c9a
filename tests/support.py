"""Test helpers for creating DataFrames, comparing results and computing reference geometry in pure Python."""

import math
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.queries import sql
from kerbside.sources.archive import RAW_SCHEMAS, raw_path

NEW_YEAR_MS = 1_704_067_200_000
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
KM_PER_DEGREE = 6371 * math.pi / 180


class ExpectedResults:
    """Evaluate the SQL definitions against one archive in DuckDB, materializing each at most once."""

    def __init__(self, archive_dir):
        self.database = duckdb.connect()
        for table in RAW_SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {table} AS FROM '{raw_path(archive_dir, table)}'"
            )

    def table(self, name):
        for table_name in (*sql.resolve_dependencies(name), name):
            self.database.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS {sql.definitions()[table_name]}"
            )
        return pa.table(self.database.sql(f"FROM {name}"))

    def records(self, name):
        return self.table(name).to_pylist()


def create_df(spark, schema, data):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
        )
    )


def sort_rows(records):
    """Return rows as sorted tuples, rounding floats in the sort key so tiny differences don't affect the order."""

    def sort_key(row):
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def rows(df):
    return sort_rows(df.collect())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def group_records(records, *keys):
    groups = {}
    for record in records:
        groups.setdefault(tuple(record[key] for key in keys), []).append(record)
    return groups


def ms_to_datetime(ms):
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)


def haversine(lat1, lon1, lat2, lon2):
    sin_half_dlat = math.sin(math.radians(lat2 - lat1) / 2)
    sin_half_dlon = math.sin(math.radians(lon2 - lon1) / 2)
    a = (
        sin_half_dlat**2
        + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * sin_half_dlon**2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(a)))


def distance_to_segment(point, start, end):
    """Return the planar distance from a point to a segment, with positions given as complex numbers."""
    fraction = (
        0 if start == end else min(1, max(0, ((point - start) / (end - start)).real))
    )
    return abs(point - start - fraction * (end - start))


def douglas_peucker(points, tolerance):
    kept_indices = {0, len(points) - 1}
    stack = [(0, len(points) - 1)]
    while stack:
        first, last = stack.pop()
        distances = {
            i: distance_to_segment(points[i], points[first], points[last])
            for i in range(first + 1, last)
        }
        if distances and max(distances.values()) > tolerance:
            pivot = max(distances, key=distances.get)
            kept_indices.add(pivot)
            stack += [(first, pivot), (pivot, last)]
    return sorted(kept_indices)


def encode_polyline(points):
    encoded, prev_scaled = "", (0, 0)
    for point in points:
        scaled = [int(f"{degrees * 1e5:.0f}") for degrees in point]
        for delta in (scaled[0] - prev_scaled[0], scaled[1] - prev_scaled[1]):
            zigzag = 2 * delta if delta >= 0 else -2 * delta - 1
            while zigzag >= 32:
                encoded += chr(95 + zigzag % 32)
                zigzag //= 32
            encoded += chr(63 + zigzag)
        prev_scaled = scaled
    return encoded
