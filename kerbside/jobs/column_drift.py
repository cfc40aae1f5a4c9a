"""Loads ping and route files with schema drift between batches.

Known columns are cast as in regular ingestion, and no rows are dropped. Extra columns from any file are stored
as strings under their original names. Names that differ only in case require ``spark.sql.caseSensitive``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, explode_outer, lit, map_filter

from kerbside.functions.parsing import quote_identifier
from kerbside.plans.ingest import typed_pings, typed_routes
from kerbside.sources.csv_files import GPS_CSV, ROUTES_CSV, CsvSource
from kerbside.sources.tables import PINGS, ROUTES, Table
from kerbside.sources.warehouse import Warehouse


def load_pings(
    warehouse: Warehouse, input_dir: str, source: CsvSource = GPS_CSV
) -> DataFrame:
    """Overwrite the pings table with the files under ``input_dir`` and return it, including extra columns."""
    return _load(warehouse, PINGS, source, input_dir, typed_pings)


def load_routes(
    warehouse: Warehouse, input_dir: str, source: CsvSource = ROUTES_CSV
) -> DataFrame:
    """Overwrite the routes table with the files under ``input_dir`` and return it, including extra columns."""
    return _load(warehouse, ROUTES, source, input_dir, typed_routes)


def unpivot_extra_columns(pings: DataFrame, routes: DataFrame) -> DataFrame:
    """Unpivot non-null extra columns to ``column_name`` and ``value``. Rows with none appear once, with both null."""

    def unpivot(
        df: DataFrame, table: Table, source: CsvSource, id_column: str, *keep_cols: str
    ) -> DataFrame:
        extra_cols = [name for name in df.columns if name not in source.headers]
        value_map = create_map(
            *(
                col
                for name in extra_cols
                for col in (lit(name), F.col(quote_identifier(name)))
            )
        )
        non_null_map = map_filter(
            value_map.cast("map<string,string>"), lambda _, value: value.isNotNull()
        )
        entries = explode_outer(non_null_map).alias("column_name", "value")
        return df.select(
            lit(table.name).alias("table_name"),
            F.col(id_column).alias("id"),
            *keep_cols,
            entries,
        )

    unpivoted_pings = unpivot(
        pings, PINGS, GPS_CSV, "vehicle_no", "timestamp", "latitude", "longitude"
    )
    return unpivoted_pings.unionByName(
        unpivot(routes, ROUTES, ROUTES_CSV, "route_id"), allowMissingColumns=True
    )


def _load(
    warehouse: Warehouse,
    table: Table,
    source: CsvSource,
    input_dir: str,
    cast_fn: Callable,
) -> DataFrame:
    raw_df = source.read_by_own_headers(warehouse.spark, input_dir)
    extra_cols = [
        quote_identifier(name) for name in raw_df.columns[len(source.headers) :]
    ]
    schema = ", ".join([table.schema, *(f"{name} string" for name in extra_cols)])
    return warehouse.store(Table(table.name, schema), cast_fn(raw_df, keep=extra_cols))
