"""Table definitions for the travel time pipeline: names, schemas and partitioning."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from kerbside.functions.clock import HOUR_PARTS
from kerbside.sources.csv_files import EXTRA_FIELDS_COLUMN, ROUTE_COLUMNS


@dataclass(frozen=True)
class Table:
    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    file_format: Literal["parquet", "csv"] = "parquet"
    # Whether to rebalance before writing. False if the input is already clustered by the partition columns.
    regroup: bool = True
    # True if cardinality in unpartitioned files is too high to benefit from Parquet dictionary encoding.
    varied: bool = False

    def partitioned_by(self, *columns: str) -> Table:
        """Return a copy with different partition columns. Readers do not need to know which layout was written."""
        return replace(self, partition_by=columns)

    def with_further(self) -> Table:
        """Return a copy with the map column for extra CSV fields, which is null if they were not kept."""
        return replace(
            self, schema=f"{self.schema}, {EXTRA_FIELDS_COLUMN} map<string,string>"
        )


_HOUR_SCHEMA = ", ".join(f"{part} int" for part in HOUR_PARTS)
_ROUTE_SCHEMA = ", ".join(f"{name} string" for name in ROUTE_COLUMNS)

FLAT_STOPS = Table(
    "stops_csv",
    "doc_id bigint, stop_id string, name string, lat double, lon double",
    file_format="csv",
)
FLAT_ROUTES = Table(
    "routes_csv",
    f"doc_id bigint, {_ROUTE_SCHEMA}, fare_min string, fare_max string",
    file_format="csv",
)

DISPATCH = Table(
    "dispatch",
    "userid string, sessionstarttime bigint, sessionendtime bigint, routeid string, count bigint",
    ("userid",),
)
PINGS = Table(
    "gps_raw",
    "vehicle_no string, latitude double, longitude double, timestamp bigint",
    ("vehicle_no",),
)
ROUTES = Table("route_info", _ROUTE_SCHEMA)
STOPS = Table(
    "stop_info", "stop_id string, name string, lat_stop double, lon_stop double"
)

PING_STOPS = Table(
    "gps_dispatch_stop",
    "sessionstarttime bigint, sessionendtime bigint, routeid string, longitude double, latitude double, "
    "timestamp bigint, vehicle_no string, stop_id string, name string, lat_stop double, lon_stop double, "
    "distance double",
    ("routeid",),
    varied=True,
)
STOP_PAIRS = Table(
    "route_stop_sequence",
    "route_id string, source string, destination string, seq_no int",
    ("route_id",),
)
VISITS = Table(
    "stop_visits_by_hour",
    "timestamp_val bigint, stop_id string, name string, distance double, routeid string, vehicle_no string, "
    f"is_stop boolean, {_HOUR_SCHEMA}",
    (*HOUR_PARTS, "routeid"),
)
DAILY_VISITS = Table(
    "stop_visits_by_day", f"{VISITS.schema}, visit_date date", ("visit_date",)
)
TRAVEL_TIMES = Table(
    "segment_time_taken",
    f"vehicle_no string, route_id string, destination string, source string, {_HOUR_SCHEMA}, time_taken double",
    file_format="csv",
)
HOURLY_TRAVEL_TIMES = Table("segment_times_by_hour", TRAVEL_TIMES.schema, HOUR_PARTS)

TABLES = {
    table.name: table
    for table in (
        FLAT_STOPS,
        FLAT_ROUTES,
        DISPATCH,
        PINGS,
        ROUTES,
        STOPS,
        PING_STOPS,
        STOP_PAIRS,
        VISITS,
        DAILY_VISITS,
        TRAVEL_TIMES,
        HOURLY_TRAVEL_TIMES,
    )
}
