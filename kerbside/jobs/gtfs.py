"""Publishes a GTFS feed. Each GTFS file is a directory of CSV part files with headers, written in parallel."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbside.dataset import TransitData
from kerbside.plans import gtfs, routes, trips
from kerbside.scratch import materialise_as_parquet
from kerbside.session import run_concurrently
from kerbside.sources.tables import Table
from kerbside.sources.warehouse import Warehouse, make_staging_name

FEED, LEFT_OUT = "gtfs", "gtfs_left_out"
# GTFS requires a URL for each agency, but the sources do not provide one.
PLACEHOLDER_URL = "https://example.org/"

# Primary and foreign key constraints for the GTFS files.
_PRIMARY_KEYS = {
    "agency": ["agency_id"],
    "stops": ["stop_id"],
    "routes": ["route_id"],
    "shapes": ["shape_id", "shape_pt_sequence"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "calendar_dates": ["service_id", "date"],
}
_FOREIGN_KEYS = (
    ("routes", "agency_id", "agency"),
    ("trips", "route_id", "routes"),
    ("trips", "service_id", "calendar_dates"),
    ("trips", "shape_id", "shapes"),
    ("stop_times", "trip_id", "trips"),
    ("stop_times", "stop_id", "stops"),
)


def export(
    warehouse: Warehouse, data: TransitData, agency_url: str = PLACEHOLDER_URL
) -> dict[str, DataFrame]:
    """Publish an operator's feed and return its tables. Exclusions are recorded in the ``gtfs_left_out`` table."""
    stop_times = trips.interpolate_stop_times(
        data.sessions, data.observed_stops, data.routes
    )
    validated_df = materialise_as_parquet(
        gtfs.validate_stop_times(stop_times, data.stops), "stop-times"
    )
    shape_points = materialise_as_parquet(
        routes.decode_shape_points(data.routes), "shape-points"
    )
    feed = publish(
        warehouse,
        gtfs.build_feed_tables(
            validated_df, data.stops, data.routes, shape_points, agency_url
        ),
    )
    warehouse.store(
        LEFT_OUT,
        gtfs.find_feed_exclusions(validated_df, data.sessions, data.stops, data.routes),
    )
    return feed


def publish(warehouse: Warehouse, feed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the feed to staging and replace the previous feed only if primary and foreign key checks pass."""

    def make_table(directory: str, name: str) -> Table:
        schema = ", ".join(f"{column} {dtype}" for column, dtype in feed[name].dtypes)
        return Table(f"{directory}/{name}.txt", schema, file_format="csv")

    staging_dir = make_staging_name(FEED)
    staged_dfs = run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.store, make_table(staging_dir, name), feed[name])
            for name in feed
        ),
    )
    if violations := _find_integrity_violations(dict(zip(feed, staged_dfs))):
        raise ValueError(f"The feed was not published: {'; '.join(violations)}.")
    warehouse.publish(staging_dir)
    return {name: warehouse.read(make_table(FEED, name)) for name in feed}


def _find_integrity_violations(feed: dict[str, DataFrame]) -> list[str]:
    checks = {}
    for name, key_cols in _PRIMARY_KEYS.items():
        is_invalid = " OR ".join(
            ["count > 1", *(f"{field} IS NULL" for field in key_cols)]
        )
        checks[f"{name}.txt has repeated or missing keys"] = (
            feed[name].groupBy(*key_cols).count().filter(is_invalid)
        )
    for name, field, parent in _FOREIGN_KEYS:
        keys_df = feed[name].select(field).dropna().distinct()
        checks[f"{name}.txt has a {field} that {parent}.txt lacks"] = keys_df.join(
            feed[parent], field, "left_anti"
        )
    violations_df = reduce(
        DataFrame.union, (df.select(lit(message)) for message, df in checks.items())
    )
    return sorted(message for (message,) in violations_df.distinct().collect())
