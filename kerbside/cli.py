"""Command-line interface: ``python -m kerbside <command>`` or ``spark-submit kerbside/__main__.py <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from kerbside import queries
from kerbside.dataset import TransitData
from kerbside.jobs import catalogue, column_drift, gtfs, ingest, maintenance, stages
from kerbside.jobs.full_run import run_all
from kerbside.jobs.sessions import SessionTable
from kerbside.session import build_session
from kerbside.sources import tables
from kerbside.sources.archive import read_documents
from kerbside.sources.csv_files import DISPATCH_CSV, GPS_CSV, ROUTES_CSV, write_csv
from kerbside.sources.landing import LandingFolder
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming import feed, service

STAGES = {
    tables.PING_STOPS.name: stages.build_ping_stops,
    tables.STOP_PAIRS.name: stages.build_stop_pairs,
    tables.VISITS.name: stages.build_visits,
    tables.TRAVEL_TIMES.name: stages.build_travel_times,
}
# Maps each stream name to its job class and the static tables it needs in addition to the pings.
STREAMS = {
    "intake": (feed.PingIngestion, ()),
    "session-pings": (feed.SessionPings, ()),
    "last-positions": (feed.LastPositions, ()),
    "fleet-activity": (feed.FleetActivity, ()),
    "signal-gaps": (feed.SignalGaps, ()),
    "visits": (service.StopVisits, (tables.DISPATCH, tables.STOPS)),
    "calls": (service.StopCalls, (tables.DISPATCH, tables.STOPS, tables.ROUTES)),
    "segment-times": (
        service.SegmentTimes,
        (tables.DISPATCH, tables.STOPS, tables.ROUTES),
    ),
}
_SOURCES = ("dispatch", "gps", "routes", "stops")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                _describe_query(name, query, args.full)
                for name, query in queries.catalogue().items()
            )
        )
        return
    if args.command == "stream" and args.name == "session-pings" and not args.dispatch:
        parser.error("session-pings needs --dispatch")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    args.action(
        build_session(
            getattr(args, "job_name", f"kerbside {args.command}"), args.local
        ),
        args,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the full pipeline, from catalogue JSON and raw CSV to the travel time CSV."""
    run_all(
        _source_folders(args),
        Warehouse(spark, args.output),
        args.folder_per_id,
        args.stop_after,
    )


def _flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the stop and route catalogues from JSON to CSV."""
    warehouse = Warehouse(spark, args.output)
    catalogue.stops_to_csv(
        warehouse, read_documents(spark, args.stops), latest_only=not args.all_releases
    )
    catalogue.routes_to_csv(
        warehouse,
        read_documents(spark, args.routes),
        not args.all_releases,
        args.route_members,
    )


def _flatten_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert all releases of both catalogues to CSV, with a column for every JSON field found."""
    docs = read_documents(spark, args.routes), read_documents(spark, args.stops)
    catalogue.all_members_to_csv(Warehouse(spark, args.output), *docs)


def _load_with_schema_drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load ping and route files with schema drift, preserving all columns."""
    warehouse = Warehouse(spark, args.output)
    column_drift.load_pings(
        warehouse, args.gps, replace(GPS_CSV, one_line_rows=args.one_line_pings)
    )
    column_drift.load_routes(warehouse, args.routes)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the four CSV sources into typed tables."""
    ingest.ingest_sources(
        args.job_name, _source_folders(args), Warehouse(spark, args.output), args.by_id
    ).show()


def _rebuild_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one table from its stored upstream tables."""
    table = tables.TABLES[args.name]
    target_table = (
        table if args.partition_by is None else table.partitioned_by(*args.partition_by)
    )
    STAGES[args.name](Warehouse(spark, args.output), target_table)


def _load_pings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the ping files that have landed since the last run."""
    ingest.load_new_pings(
        Warehouse(spark, args.output),
        args.gps,
        replace(GPS_CSV, one_line_rows=args.one_line_pings),
    )


def _merge_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of dispatch CSV files into the current sessions table."""
    batch_df = DISPATCH_CSV.read(spark, args.dispatch, with_landed_at=True)
    SessionTable(Warehouse(spark, args.output)).merge(batch_df)


def _merge_catalogues(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge JSON releases into the stop catalogue (seeded from the ingested stops) and the route history."""
    warehouse = Warehouse(spark, args.output)
    stop_catalogue = catalogue.StopCatalogue(warehouse)
    stop_catalogue.start_from(warehouse.read(tables.STOPS))
    stop_catalogue.merge(read_documents(spark, args.stops))
    catalogue.RouteHistory(warehouse).take_in(read_documents(spark, args.routes))
    stop_catalogue.changes().groupBy("change").count().show()


def _rematch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the stored ping-to-stop matches against the merged stop catalogue."""
    warehouse = Warehouse(spark, args.output)
    maintenance.rematch_stops(
        warehouse, catalogue.StopCatalogue(warehouse).changes()
    ).filter("changed_pings > 0").show()


def _publish_gtfs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the network and observed timetables from the raw archive as a GTFS feed."""
    gtfs.export(
        Warehouse(spark, args.output), TransitData(spark, args.data), args.agency_url
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the visits table into daily partitions."""
    maintenance.compact_visits(Warehouse(spark, args.output))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the stored tables and show the first rows."""
    Warehouse(spark, args.output).register_views()
    spark.sql(args.statement).show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on a landing folder."""
    warehouse = Warehouse(spark, args.output)
    job_class, static_tables = STREAMS[args.name]
    pings = LandingFolder(
        spark, args.gps, args.format, one_line_rows=args.one_line_pings
    ).pings()
    inputs = [pings, *(warehouse.read(table) for table in static_tables)]
    if job_class is feed.SessionPings:
        inputs.append(LandingFolder(spark, args.dispatch, args.format).dispatch())
    job = job_class(warehouse, every=args.every)
    job.start(*inputs)
    job.wait()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on the raw archive, and show its first rows or write the result to a new folder."""
    result_df = queries.catalogue()[args.name](spark, args.data)
    if not args.output:
        result_df.show(truncate=False)
    elif args.format == "csv":
        write_csv(result_df, args.output, mode="errorifexists")
    else:
        result_df.write.parquet(args.output)


def _describe_query(name: str, query: Callable, verbose: bool) -> str:
    doc = inspect.getdoc(query)
    return (
        f"{name}\n{textwrap.indent(doc, '    ')}\n"
        if verbose
        else f"{name:29}{doc.splitlines()[0]}"
    )


def _source_folders(args: argparse.Namespace) -> ingest.SourceFolders:
    return ingest.SourceFolders(
        *(getattr(args, name) for name in _SOURCES),
        gps_export=replace(
            GPS_CSV,
            one_line_rows=args.one_line_pings,
            keep_further=args.keep_further_columns,
        ),
        routes_export=replace(ROUTES_CSV, keep_further=args.keep_further_columns),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Bus travel times and network analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_cmd(
        name: str, action: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in folder_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser

    list_cmd = subparsers.add_parser("list", help="List the queries.")
    list_cmd.add_argument("--full", action="store_true", help="with the rules of each")
    query_cmd = add_cmd("query", _query, "data")
    query_cmd.add_argument("name", choices=queries.catalogue(), metavar="NAME")
    query_cmd.add_argument("--output", metavar="FOLDER")
    query_cmd.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    run_cmd = add_cmd("run", _run, *_SOURCES, "output")
    run_cmd.add_argument(
        "--folder-per-id",
        action="store_true",
        help="partition tables by vehicle, route and hour",
    )
    run_cmd.add_argument("--stop-after", choices=tables.TABLES, metavar="TABLE")
    flatten_cmd = add_cmd("flatten", _flatten, "routes", "stops", "output")
    flatten_cmd.add_argument("--all-releases", action="store_true")
    flatten_cmd.add_argument(
        "--route-members",
        nargs="*",
        default=(),
        metavar="NAME",
        help="further members to keep",
    )
    ingest_cmd = add_cmd("ingest", _ingest, *_SOURCES, "output")
    ingest_cmd.add_argument("--job-name", required=True)
    source_tables = [table.name for table in ingest.ID_COLUMNS]
    ingest_cmd.add_argument(
        "--by-id",
        nargs="*",
        choices=source_tables,
        default=ingest.BY_ID,
        help="tables to partition",
    )
    stage_cmd = add_cmd("stage", _rebuild_stage, "output")
    stage_cmd.add_argument("name", choices=STAGES)
    stage_cmd.add_argument("--partition-by", nargs="*", metavar="COLUMN")
    load_pings_cmd = add_cmd("load-pings", _load_pings, "gps", "output")
    add_cmd("merge-sessions", _merge_sessions, "dispatch", "output")
    add_cmd("merge-catalogues", _merge_catalogues, "routes", "stops", "output")
    add_cmd("flatten-all", _flatten_all, "routes", "stops", "output")
    load_drifting_cmd = add_cmd(
        "load-drifting", _load_with_schema_drift, "gps", "routes", "output"
    )
    add_cmd("rematch", _rematch, "output")
    add_cmd("publish-gtfs", _publish_gtfs, "data", "output").add_argument(
        "--agency-url", required=True, metavar="URL"
    )
    add_cmd("compact", _compact, "output")
    add_cmd("sql", _sql, "output").add_argument("statement")

    stream_cmd = add_cmd("stream", _stream, "gps", "output")
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument("--dispatch", metavar="FOLDER")
    stream_cmd.add_argument("--format", choices=("csv", "parquet"), default="csv")
    stream_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every e.g. "1 minute"',
    )
    for cmd in (run_cmd, ingest_cmd, load_pings_cmd, load_drifting_cmd, stream_cmd):
        cmd.add_argument(
            "--one-line-pings",
            action="store_true",
            help="split files; values have no line breaks",
        )
    for cmd in (run_cmd, ingest_cmd):
        cmd.add_argument(
            "--keep-further-columns",
            action="store_true",
            help="keep unknown CSV columns as text",
        )
    return parser
