"""Ingestion and maintenance queries that replay archived data through the ingestion jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.dataset import TransitData
from kerbside.functions.clock import landed_late, utc_date
from kerbside.jobs import catalogue, ingest, maintenance
from kerbside.jobs.full_run import run_all
from kerbside.jobs.sessions import SessionTable
from kerbside.plans.ingest import typed_pings
from kerbside.plans.pings import LATE_AFTER_MS
from kerbside.plans.visits import match_session_pings_to_stops
from kerbside.scratch import checkpoint, make_scratch_path
from kerbside.session import run_concurrently
from kerbside.sources.archive import raw_path, read_raw
from kerbside.sources.csv_files import (
    DISPATCH_CSV,
    GPS_CSV,
    ROUTES_CSV,
    STOPS_CSV,
    CsvSource,
)
from kerbside.sources.replay import split_by_landing_time
from kerbside.sources.tables import PING_STOPS, TRAVEL_TIMES, VISITS
from kerbside.sources.warehouse import Warehouse

_EXPORTS = {
    "dispatch_raw": DISPATCH_CSV,
    "gps_raw": GPS_CSV,
    "route_raw": ROUTES_CSV,
    "stop_raw": STOPS_CSV,
}


def stops_json_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stops in every catalogue document to CSV and return the rows.

    One row per document and bus stop. Documents with incomplete JSON are skipped. For duplicate ids, the
    last entry is kept.
    """
    return catalogue.stops_to_csv(
        Warehouse.scratch(spark), read_raw(spark, data_dir, "stop_docs")
    )


def routes_json_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the routes in every catalogue document to CSV, with space-delimited lists, and return the rows.

    One row per document and route, with all values preserved as raw strings. Entries without a stop list
    are reported in a separate table.
    """
    return catalogue.routes_to_csv(
        Warehouse.scratch(spark), read_raw(spark, data_dir, "route_docs")
    )


def catalog_member_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all JSON members of route and stop entries to CSV, inferring the columns from the documents.

    One row per document, entry and member with a value. Nested members use dotted paths, and duplicate keys
    keep the last value. Standard route lists are space-delimited; other lists remain JSON.
    """
    docs = (read_raw(spark, data_dir, name) for name in ("route_docs", "stop_docs"))
    return catalogue.all_members_to_csv(Warehouse.scratch(spark), *docs)


def source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four CSV sources and report row counts and completeness for each table.

    One row per table. ``incomplete_rows`` counts rows with a missing or unparseable numeric value.
    """
    source_dirs = run_concurrently(
        spark,
        *(partial(_restore_csv_files, spark, data_dir, name) for name in _EXPORTS),
    )
    sources = ingest.SourceFolders(
        *source_dirs, gps_export=_get_ping_csv_source(spark, data_dir)
    )
    return ingest.ingest_sources("source_ingest", sources, Warehouse.scratch(spark))


def dispatch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dispatch export with normalised column names and typed timestamps, stored by bus.

    Invalid rows are kept. Ids are preserved verbatim, and values that fail integer parsing become null.
    """
    return ingest.ingest_dispatch(
        Warehouse.scratch(spark), _restore_csv_files(spark, data_dir, "dispatch_raw")
    )


def gps_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pings with typed coordinates and timestamps, stored by bus.

    Invalid rows are kept. Unparseable or non-finite numbers become null; ranges are not validated.
    """
    source_dir = _restore_csv_files(spark, data_dir, "gps_raw")
    return ingest.ingest_pings(
        Warehouse.scratch(spark),
        source_dir,
        export=_get_ping_csv_source(spark, data_dir),
    )


def route_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the routes CSV into a table with all columns as strings.

    Empty strings become null; all other values are unchanged.
    """
    return ingest.ingest_routes(
        Warehouse.scratch(spark), _restore_csv_files(spark, data_dir, "route_raw")
    )


def stop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stops CSV into a table with typed coordinates.

    All stops are kept. Unparseable or non-finite coordinates become null.
    """
    return ingest.ingest_stops(
        Warehouse.scratch(spark), _restore_csv_files(spark, data_dir, "stop_raw")
    )


def travel_time_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full travel time pipeline, using stops and routes from the latest catalogue documents.

    Equivalent to the ``run`` command. The output matches ``segment_time_taken``.
    """
    restore_actions = (
        partial(_restore_csv_files, spark, data_dir, name)
        for name in ("dispatch_raw", "gps_raw")
    )
    dispatch_dir, gps_dir, csv_source = run_concurrently(
        spark, *restore_actions, partial(_get_ping_csv_source, spark, data_dir)
    )
    catalogue_paths = raw_path(data_dir, "route_docs"), raw_path(data_dir, "stop_docs")
    sources = ingest.SourceFolders(
        dispatch_dir, gps_dir, *catalogue_paths, gps_export=csv_source
    )
    warehouse = Warehouse.scratch(spark)
    run_all(sources, warehouse)
    return warehouse.read(TRAVEL_TIMES)


def dispatch_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually submitted dispatch files into typed rows, flagging malformed lines.

    Columns are resolved from each file's header. A line is malformed if it has invalid quoting or the wrong
    number of fields. Empty lines and repeated headers are skipped but still count towards ``line_no``.
    """
    return ingest.load_dispatch_files(
        Warehouse.scratch(spark), read_raw(spark, data_dir, "dispatch_files")
    )


def gps_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load daily ping files over two runs, and count rows by landing date and event date.

    Each file is loaded exactly once. ``event_date`` is null if the timestamp is missing or outside the years
    1970 to 9999.
    """
    warehouse = Warehouse.scratch(spark)
    landing_dir = make_scratch_path(spark, "landing")
    csv_source = _get_ping_csv_source(spark, data_dir)
    for batch_df in split_by_landing_time(read_raw(spark, data_dir, "gps_raw"), 2):
        dated_df = batch_df.withColumn(
            "landing_date", utc_date("unix_millis(landed_at)")
        )
        csv_source.write(
            dated_df, landing_dir, partition_by=["landing_date"], mode="append"
        )
        ingest.load_new_pings(warehouse, landing_dir, csv_source)
    return ingest.load_report(warehouse)


def gps_clean_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pings to one valid position per bus and timestamp, quarantining the rest with a reason.

    A valid ping has a vehicle, a timestamp in the seven days up to its landing time, and in-range coordinates
    other than (0, 0). The earliest-landed duplicate is kept, and ``copies`` counts all valid copies.
    """
    return ingest.clean_pings(
        Warehouse.scratch(spark), read_raw(spark, data_dir, "gps_raw")
    )


def dispatch_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dispatch exports in batches and return the current state of each session.

    One row per bus and start time, from the most recently landed export. Records that do not end within a
    day after their start are quarantined and never overwrite existing rows.
    """
    table = SessionTable(Warehouse.scratch(spark))
    for batch_df in split_by_landing_time(read_raw(spark, data_dir, "dispatch_raw"), 2):
        table.merge(batch_df)
    return table.read()


def stop_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all published documents into the stop table, flagging stops as added, moved or renamed.

    Each stop is fully replaced by its entry in the latest document that lists it; stops are never deleted.
    ``change`` is relative to the initial table, with moved taking precedence over renamed.
    """
    data = TransitData(spark, data_dir)
    stop_catalogue = catalogue.StopCatalogue(Warehouse.scratch(spark))
    stop_catalogue.start_from(data.stops)
    stop_catalogue.merge(data.raw("stop_docs"))
    return stop_catalogue.changes()


def stop_change_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch stored pings to the merged stop catalogue and report which stops gain or lose pings and visits.

    One row per (old stop, new stop) pair, including unchanged pairs. ``changed_pings`` counts pings whose stop
    id, name or position changed. The update reads the stored table, not the raw pings and sessions.
    """
    data = TransitData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _, merged_stops_df = run_concurrently(
        spark,
        lambda: warehouse.write(
            PING_STOPS,
            match_session_pings_to_stops(data.dispatch, data.pings, data.stops),
        ),
        lambda: checkpoint(stop_catalog_merge(spark, data_dir)),
    )
    return maintenance.rematch_stops(warehouse, merged_stops_df)


def route_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each route's stop list, with validity intervals (SCD Type 2).

    A version is closed when its feed publishes a release that changes the stop list or omits the route.
    ``valid_to_ms`` is null for current versions.
    """
    history = catalogue.RouteHistory(Warehouse.scratch(spark))
    for batch_df in split_by_landing_time(read_raw(spark, data_dir, "route_docs"), 2):
        history.take_in(batch_df)
    return history.read()


def segment_times_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count travel time rows per route and hour, before and after processing late-arriving pings.

    A ping is late if it landed more than an hour after its event time. Only hours with late pings are
    rebuilt, and the final table matches ``segment_time_taken``.
    """
    data = TransitData(spark, data_dir)
    travel_times = maintenance.HourlyTravelTimes(
        Warehouse.scratch(spark), data.dispatch, data.stops, data.stop_pairs
    )
    pings_df = typed_pings(data.raw("gps_raw"), keep=["landed_at"])
    is_late = landed_late("timestamp", LATE_AFTER_MS)
    travel_times.build(pings_df.filter(~is_late).drop("landed_at"))
    initial_counts_df = checkpoint(
        travel_times.totals().selectExpr(*maintenance.ROUTE_HOUR, "rows AS rows_before")
    )
    travel_times.refresh(pings_df.filter(is_late))
    return (
        travel_times.totals()
        .join(initial_counts_df, maintenance.ROUTE_HOUR, "left")
        .selectExpr(
            *maintenance.ROUTE_HOUR, "rows_before", "rows AS rows_after", "total_ms"
        )
        .fillna(0, ["rows_before"])
    )


def visit_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the visit table's hour and route partitions into daily partitions, and report their counts.

    One row per date and route; ``hours`` is the number of source partitions merged. The job fails if any
    rows are lost.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.write(VISITS, TransitData(spark, data_dir).visits)
    return maintenance.daily_visit_report(maintenance.compact_visits(warehouse))


def _get_ping_csv_source(spark: SparkSession, data_dir: str) -> CsvSource:
    """Return the ping CSV source, splittable across tasks unless an archived value prevents it."""
    return GPS_CSV.splittable_for(read_raw(spark, data_dir, "gps_raw"))


def _restore_csv_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write an archived source back to its original CSV format and return the output directory."""
    output_dir = make_scratch_path(spark, name)
    _EXPORTS[name].write(read_raw(spark, data_dir, name), output_dir)
    return output_dir
