"""Type casting for the four raw text sources. No rows are dropped; unparseable values become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from kerbside.functions.parsing import as_decimal, as_integer, as_text
from kerbside.sources.csv_files import ROUTE_COLUMNS


def cast_dispatch(raw: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    return raw.select(
        as_text("userid").alias("userid"),
        as_integer("sessionstarttime").alias("sessionstarttime"),
        as_integer("sessionendtime").alias("sessionendtime"),
        as_text("routeid").alias("routeid"),
        as_integer("count").alias("count"),
        *keep,
    )


def typed_pings(raw: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    return raw.select(
        as_text("vehicle_no").alias("vehicle_no"),
        as_decimal("latitude").alias("latitude"),
        as_decimal("longitude").alias("longitude"),
        as_integer("timestamp").alias("timestamp"),
        *keep,
    )


def cast_stops(raw: DataFrame) -> DataFrame:
    return raw.select(
        as_text("stop_id").alias("stop_id"),
        as_text("name").alias("name"),
        as_decimal("lat").alias("lat_stop"),
        as_decimal("lon").alias("lon_stop"),
    )


def typed_routes(raw: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    return raw.select(*(as_text(name).alias(name) for name in ROUTE_COLUMNS), *keep)
