"""Table maintenance: refreshes after late-arriving pings or stop changes, and small-file compaction."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from kerbside.functions.clock import (
    HOUR_MS,
    HOUR_PARTS,
    MINUTE_MS,
    period_index,
    utc_date,
)
from kerbside.plans import segments, sessions, visits
from kerbside.scratch import checkpoint, checkpoint_with_metrics, materialise_as_parquet
from kerbside.sources.tables import (
    DAILY_VISITS,
    HOURLY_TRAVEL_TIMES,
    PING_STOPS,
    VISITS,
    Table,
)
from kerbside.sources.warehouse import (
    Warehouse,
    repartition_for_write,
    make_staging_name,
)

ROUTE_HOUR = ["route_id", *HOUR_PARTS]

_HOURLY_VISITS = Table(
    "visits_by_delivery",
    "routeid string, stop_id string, vehicle_no string, timestamp_val bigint, hour_no bigint, delivery int",
    ("delivery", "hour_no"),
)


class HourlyTravelTimes:
    """Maintains travel times and their source visits, partitioned by hour.

    A travel time never crosses an hour boundary, so a late-arriving ping affects only its own hour.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        dispatch: DataFrame,
        stops: DataFrame,
        pairs: DataFrame,
    ):
        self.warehouse = warehouse
        self.dispatch = dispatch
        self.pairs = pairs
        self._finder = visits.StopFinder(stops.drop("name"))

    def build(self, pings: DataFrame) -> None:
        visits_df = self.warehouse.store(
            _HOURLY_VISITS, self._visits(self.dispatch, pings, 0)
        )
        self.warehouse.write(
            HOURLY_TRAVEL_TIMES, segments.compute_travel_times(self.pairs, visits_df)
        )

    def refresh(self, late_pings: DataFrame, delivery: int = 1) -> None:
        """Add visits from late-arriving pings and recompute the affected hours, reading only their partitions.

        Each batch of late pings has its own ``delivery`` number, starting at 1. Replaying a batch is idempotent.
        """
        if delivery < 1:
            raise ValueError("Deliveries are numbered from 1.")
        late_visits = checkpoint(
            self._visits(
                sessions.prune_sessions_for_pings(self.dispatch, late_pings),
                late_pings,
                delivery,
            )
        )
        # Safe to collect: one value per affected partition, and Spark has to list those partitions anyway.
        if affected_hours := [
            row.hour_no for row in late_visits.select("hour_no").distinct().collect()
        ]:
            self.warehouse.write(
                _HOURLY_VISITS, late_visits, only_given_partitions=True
            )
            travel_times = segments.compute_travel_times(
                self.pairs, self.stored_visits(affected_hours)
            )
            self.warehouse.write(
                HOURLY_TRAVEL_TIMES, travel_times, only_given_partitions=True
            )

    def stored_visits(self, epoch_hours: list[int]) -> DataFrame:
        """Read the visits for the given hours, expressed as hours since the Unix epoch."""
        return self.warehouse.read(_HOURLY_VISITS).filter(
            col("hour_no").isin(epoch_hours)
        )

    def totals(self) -> DataFrame:
        """Aggregate the stored travel times into ``rows`` and ``total_ms`` per route and hour."""
        return (
            self.warehouse.read(HOURLY_TRAVEL_TIMES)
            .groupBy(*ROUTE_HOUR)
            .agg(
                count("*").alias("rows"),
                expr(f"sum(bigint(rint(time_taken * {MINUTE_MS}))) AS total_ms"),
            )
        )

    def _visits(
        self, dispatch: DataFrame, pings: DataFrame, delivery: int
    ) -> DataFrame:
        matched_df = sessions.prepare_session_join(dispatch, pings).match(
            self._finder.pings_at_stops(pings)
        )
        partition_cols = {
            "hour_no": period_index("timestamp", HOUR_MS),
            "delivery": lit(delivery),
        }
        return matched_df.withColumns(partition_cols).withColumnRenamed(
            "timestamp", "timestamp_val"
        )


def compact_visits(warehouse: Warehouse) -> DataFrame:
    """Compact the visits table into daily partitions and return the new table.

    The output is staged and published as the daily table only after its row count is verified. Any
    previous daily table is kept alongside it as a backup, with ``replaced`` in its name.
    """
    visits_df, metrics = checkpoint_with_metrics(
        warehouse.read_whole(VISITS), visits="count(*)"
    )
    daily_df = visits_df.withColumn("visit_date", utc_date("timestamp_val"))
    return _replace_with_count_check(
        warehouse, DAILY_VISITS, daily_df, metrics["visits"] or 0, "visits"
    )


def daily_visit_report(compacted_df: DataFrame) -> DataFrame:
    """Summarise compacted visits per date and route. ``hours`` counts the hourly partitions that were merged."""
    return compacted_df.groupBy("visit_date", "routeid").agg(
        count("*").alias("visits"),
        count_distinct("vehicle_no").alias("vehicles"),
        expr("bit_count(bit_or(shiftleft(1, metric_hour))) AS hours"),
        F.min("timestamp_val").alias("first_ms"),
        F.max("timestamp_val").alias("last_ms"),
    )


def rematch_stops(warehouse: Warehouse, stops: DataFrame) -> DataFrame:
    """Rematch stored pings to the nearest stop in ``stops`` and return the ``summarise_match_changes`` result.

    Reads only the ping-to-stop table. The table keeps its partitioning and is replaced as in ``compact_visits``;
    the write is skipped if no rows would change. Safe to rerun after an interruption at any point.
    """
    warehouse.finish_publishing(PING_STOPS.name)
    existing_df = warehouse.read(PING_STOPS)
    stable_df, stale_df = visits.split_stable_and_stale_matches(existing_df, stops)
    rematched_df = materialise_as_parquet(
        visits.rematched(stale_df, stops), "rematched"
    )
    changes_df = checkpoint(
        visits.summarise_match_changes(stable_df.unionByName(rematched_df))
    )
    if not changes_df.filter("changed_pings > 0").isEmpty():
        table = PING_STOPS.partitioned_by(
            *warehouse.folder(PING_STOPS).partition_columns()
        )
        # Stable rows are already grouped by partition when read, so only rematched rows need repartitioning.
        updated_df = stable_df.unionByName(repartition_for_write(rematched_df, table))
        _replace_with_count_check(
            warehouse,
            replace(table, regroup=False),
            updated_df,
            existing_df.count(),
            "matches",
        )
    return changes_df


def _replace_with_count_check(
    warehouse: Warehouse, table: Table, df: DataFrame, expected: int, label: str
) -> DataFrame:
    staging_table = replace(table, name=make_staging_name(table.name))
    if (actual := warehouse.store(staging_table, df).count()) != expected:
        raise RuntimeError(
            f"The job read {expected} {label} but stored {actual}; {table.name} is unchanged."
        )
    warehouse.publish(staging_table.name)
    return warehouse.read(table)
