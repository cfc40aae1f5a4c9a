"""Streaming jobs on the GPS ping feed.

A valid ping arrives at most seven days after its event time and never before it. With files processed in
arrival order, a watermark delay of a little over seven days therefore bounds Spark's state without ever
dropping a valid ping. Invalid timestamps are filtered out before they can advance the watermark. Rows from
a file restored after that delay are dropped and counted in the job's ``late_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lead,
    lit,
    timestamp_millis,
    unix_millis,
    window,
)

from kerbside.functions.clock import (
    DAY_MS,
    HOUR_MS,
    floor_div_sql,
    landed_within,
    period_index,
)
from kerbside.operators.intervals import PreparedJoin, explode_by_hour
from kerbside.operators.joins import with_pushdown_barrier
from kerbside.operators.sieve import KeyBloomFilter
from kerbside.plans.ingest import cast_dispatch, typed_pings
from kerbside.plans.movement import GAP_MS
from kerbside.plans.pings import (
    MAX_DELAY_MS,
    PING_COLUMNS,
    validate_pings,
    get_valid_pings,
)
from kerbside.plans.sessions import (
    SESSION_COLUMNS,
    build_session_interval_join,
    is_valid_session,
)
from kerbside.scratch import checkpoint, checkpoint_with_metrics
from kerbside.sources.archive import RAW_SCHEMAS
from kerbside.sources.commits import AppendTable, KeyedTable
from kerbside.sources.tables import Table
from kerbside.streaming.base import StreamJob

_WATERMARK_DELAY_MS = MAX_DELAY_MS + DAY_MS


class PingIngestion(StreamJob):
    """Appends deduplicated valid pings and quarantines invalid ones with their raw text and rejection reason.

    Each batch is deduplicated against stored pings for the same vehicles and hours, so no per-ping state is kept.
    """

    PINGS = Table(
        "distinct_pings",
        "vehicle_no string, timestamp bigint, latitude double, longitude double",
    )
    QUARANTINE = Table("invalid_pings", f"{RAW_SCHEMAS['gps_raw']}, reason string")

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.warehouse.folder(self.PINGS), self.PINGS.schema)

    @property
    def watermarks(self) -> AppendTable:
        return AppendTable(
            self.warehouse.folder("intake_watermarks"), "watermark_ms bigint"
        )

    def start(self, raw_pings: DataFrame) -> None:
        # Adding zero normalises -0.0 to 0.0.
        pings = get_valid_pings(raw_pings).withColumns(
            {axis: col(axis) + 0.0 for axis in ("latitude", "longitude")}
        )
        self._for_each_batch(self.PINGS.name, pings.select(*PING_COLUMNS), self._take)
        invalid_pings = validate_pings(raw_pings, keep_text=True).filter(
            "reason IS NOT NULL"
        )
        self._append_to(
            self.QUARANTINE, invalid_pings.select("text.*", "landed_at", "reason")
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _take(self, pings: DataFrame, batch_id: int) -> None:
        # As in Spark's built-in operators, the watermark from batch N takes effect in batch N + 2.
        watermark = (
            self.watermarks.read(before=batch_id - 1)
            .agg(F.max("watermark_ms"))
            .first()[0]
        )
        is_late = "false" if watermark is None else f"timestamp <= {watermark}"
        distinct_pings, metrics = checkpoint_with_metrics(
            pings.groupBy(*PING_COLUMNS).count(),
            since="min(timestamp)",
            until="max(timestamp)",
            dropped=f"sum(IF({is_late}, count, 0))",
        )
        if metrics["since"] is None:
            return
        hour_no = period_index("timestamp", HOUR_MS).alias("hour_no")
        batch_key_filter = KeyBloomFilter(
            distinct_pings.select("vehicle_no", hour_no).distinct()
        )
        in_time_range = col("timestamp").between(metrics["since"], metrics["until"])
        recent_pings = self.table.read(before=batch_id).filter(in_time_range)
        existing_pings = checkpoint(
            batch_key_filter.sift(recent_pings.select("*", hour_no)).drop("hour_no")
        )
        flagged_pings = KeyBloomFilter(existing_pings).mark(
            distinct_pings.filter(f"NOT ({is_late})"), "familiar"
        )
        false_positives = flagged_pings.filter("familiar").join(
            existing_pings, list(PING_COLUMNS), "left_anti"
        )
        self.table.append(
            batch_id, flagged_pings.filter("NOT familiar").unionByName(false_positives)
        )
        self._note_dropped(self.PINGS.name, batch_id, metrics["dropped"])
        new_watermark = metrics["until"] - _WATERMARK_DELAY_MS
        self.watermarks.append(
            batch_id,
            self.warehouse.spark.sql(f"SELECT {new_watermark}L AS watermark_ms"),
        )


class SessionPings(StreamJob):
    """Joins pings to the sessions that contain them and appends the matches, regardless of arrival order.

    Both streams are buffered in a table instead of Spark's state store. Each batch joins its pings to all
    sessions so far, and its sessions to earlier pings for the same vehicles and hours.
    """

    MATCHES = Table(
        "session_pings",
        "vehicle_no string, sessionstarttime bigint, sessionendtime bigint, routeid string, timestamp bigint, "
        "latitude double, longitude double",
    )

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.warehouse.folder(self.MATCHES), self.MATCHES.schema)

    @property
    def arrivals(self) -> AppendTable:
        """Buffered rows from both streams: pings have a ``vehicle_no`` and sessions have a ``userid``."""
        return AppendTable(
            self.warehouse.folder("session_ping_arrivals"),
            f"{self.MATCHES.schema}, userid string",
        )

    def start(self, raw_pings: DataFrame, raw_dispatch: DataFrame) -> None:
        pings = (
            with_pushdown_barrier(typed_pings(raw_pings, keep=["landed_at"]))
            .filter(isnotnull("vehicle_no") & landed_within("timestamp", MAX_DELAY_MS))
            .select(*PING_COLUMNS)
        )
        sessions = (
            with_pushdown_barrier(cast_dispatch(raw_dispatch, keep=["landed_at"]))
            .filter(
                is_valid_session() & landed_within("sessionstarttime", MAX_DELAY_MS)
            )
            .select(*SESSION_COLUMNS)
        )
        self._for_each_batch(
            self.MATCHES.name,
            pings.unionByName(sessions, allowMissingColumns=True),
            self._take,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_pings(df: DataFrame, is_new: bool) -> DataFrame:
            return df.filter("vehicle_no IS NOT NULL").select(
                *PING_COLUMNS, lit(is_new).alias("new_ping")
            )

        def get_sessions(df: DataFrame, is_new: bool) -> DataFrame:
            return df.filter("userid IS NOT NULL").select(
                *SESSION_COLUMNS, lit(is_new).alias("new_session")
            )

        self.arrivals.append(batch_id, batch_df)
        new_df = self.arrivals.changes(batch_id)
        prior_df = self.arrivals.read(before=batch_id)
        time, start, end = (
            col(name) for name in ("timestamp", "sessionstarttime", "sessionendtime")
        )
        min_ts, max_ts, min_start, max_end = new_df.agg(
            F.min(time), F.max(time), F.min(start), F.max(end)
        ).first()

        bucketed_sessions = explode_by_hour(
            get_sessions(new_df, True), "sessionstarttime", "sessionendtime"
        )
        key_filter = KeyBloomFilter(
            bucketed_sessions.selectExpr("userid AS vehicle_no", "hour_no")
        )
        prior_pings = get_pings(
            prior_df.filter(time.between(min_start, max_end)), False
        )
        prior_pings = key_filter.sift(
            prior_pings.withColumn("hour_no", period_index("timestamp", HOUR_MS))
        ).drop("hour_no")
        events = get_pings(new_df, True).union(prior_pings)
        intervals = get_sessions(new_df, True).union(
            get_sessions(prior_df.filter((start <= max_ts) & (end >= min_ts)), False)
        )
        matches = PreparedJoin(
            build_session_interval_join("timestamp"), intervals, events
        ).match(events)
        self.table.append(batch_id, matches.filter("new_ping OR new_session"))


class LastPositions(StreamJob):
    """Maintains each bus's latest position by event time, so late data never overwrites a newer position."""

    @property
    def table(self) -> KeyedTable:
        schema = f"{PingIngestion.PINGS.schema}, first_ms bigint, pings bigint"
        return KeyedTable(
            self.warehouse.folder("last_positions"), schema, ["vehicle_no"]
        )

    def start(self, raw_pings: DataFrame) -> None:
        latest_positions = (
            get_valid_pings(raw_pings)
            .groupBy("vehicle_no")
            .agg(
                expr(
                    "min(struct(-timestamp AS age, landed_at, latitude, longitude)) AS last"
                ),
                F.min("timestamp").alias("first_ms"),
                count("*").alias("pings"),
            )
            .selectExpr(
                "vehicle_no",
                "-last.age AS timestamp",
                "last.latitude",
                "last.longitude",
                "first_ms",
                "pings",
            )
        )
        self._upsert_into("last_positions", self.table, latest_positions)

    def read(self) -> DataFrame:
        return self.table.read()


class FleetActivity(StreamJob):
    """Counts pings and distinct buses per area in sliding windows.

    Streaming aggregations do not support exact distinct counts, and a set per window would grow with the
    fleet. Instead, the stream counts pings per window, area and bus, which allows partial aggregation
    before the shuffle, and each batch re-aggregates the windows it changed.
    """

    KEY = ["window_start_ms", "area_y", "area_x"]
    _COUNTS = "window_start_ms bigint, area_y int, area_x int, pings bigint"

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.warehouse.folder("fleet_activity"),
            f"{self._COUNTS}, vehicles bigint",
            self.KEY,
        )

    @property
    def presence(self) -> KeyedTable:
        schema = f"{self._COUNTS}, vehicle_no string"
        return KeyedTable(
            self.warehouse.folder("fleet_presence"), schema, [*self.KEY, "vehicle_no"]
        )

    def start(
        self,
        raw_pings: DataFrame,
        window_duration: str = "15 minutes",
        slide_duration: str = "5 minutes",
    ) -> None:
        vehicle_counts = (
            _with_watermark(get_valid_pings(raw_pings), "timestamp", "event_time")
            .groupBy(
                window("event_time", window_duration, slide_duration),
                expr("int(floor(latitude * 10)) AS area_y"),
                expr("int(floor(longitude * 10)) AS area_x"),
                "vehicle_no",
            )
            .agg(count("*").alias("pings"))
            .withColumn("window_start_ms", unix_millis("window.start"))
        )
        self._upsert_into(
            "fleet_activity", self.presence, vehicle_counts, then=self._sum_up
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _sum_up(self, batch_id: int) -> None:
        changed_keys = self.presence.changes(batch_id).select(*self.KEY).distinct()
        changed_keys, metrics = checkpoint_with_metrics(
            changed_keys, since="min(window_start_ms)"
        )

        def filter_changed_windows(df: DataFrame) -> DataFrame:
            return df.filter(col("window_start_ms") >= metrics["since"]).join(
                changed_keys, self.KEY, "left_semi"
            )

        vehicle_counts = self.presence.read(scope=filter_changed_windows)
        totals = vehicle_counts.groupBy(*self.KEY).agg(
            F.sum("pings").alias("pings"), count("*").alias("vehicles")
        )
        self.table.upsert(batch_id, totals)


class SignalGaps(StreamJob):
    """Maintains a table of signal gaps of up to an hour, updating gaps when late pings fall inside them.

    Pings are bucketed into slots of the minimum gap length. No gap fits inside a slot, so only each slot's
    first and last ping are stored. A ping affects gaps that start in the same or the previous hour, so
    only those hours are recomputed for its vehicle.
    """

    @property
    def table(self) -> KeyedTable:
        schema = "vehicle_no string, start_ms bigint, end_ms bigint, gap_ms bigint"
        return KeyedTable(
            self.warehouse.folder("signal_gaps"), schema, ["vehicle_no", "start_ms"]
        )

    @property
    def slots(self) -> AppendTable:
        return AppendTable(
            self.warehouse.folder("signal_slots"),
            "vehicle_no string, first_ms bigint, last_ms bigint",
        )

    def start(self, raw_pings: DataFrame) -> None:
        self._for_each_batch(
            "signal_gaps",
            get_valid_pings(raw_pings).select("vehicle_no", "timestamp"),
            self._take,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _take(self, pings: DataFrame, batch_id: int) -> None:
        batch_slots, bounds = checkpoint_with_metrics(
            pings.groupBy(
                "vehicle_no", period_index("timestamp", GAP_MS).alias("slot")
            ).agg(
                F.min("timestamp").alias("first_ms"),
                F.max("timestamp").alias("last_ms"),
            ),
            since=f"min(first_ms) - {2 * HOUR_MS}",
            until=f"max(last_ms) + {2 * HOUR_MS}",
        )
        if bounds["since"] is None:
            return
        self.slots.append(batch_id, batch_slots)

        key_cols = ["vehicle_no", "hour_no"]
        slot_hour_sql = floor_div_sql("first_ms", HOUR_MS)
        affected_hours = expr(f"explode(array({slot_hour_sql} - 1, {slot_hour_sql}))")
        affected_keys = batch_slots.select(
            "vehicle_no", affected_hours.alias("hour_no")
        ).distinct()
        gaps = (
            self.slots.read()
            .filter(col("first_ms").between(bounds["since"], bounds["until"]))
            .withColumn("hour_no", affected_hours)
            .join(affected_keys, key_cols, "left_semi")
            .groupBy(*key_cols, period_index("first_ms", GAP_MS))
            .agg(
                F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("start_ms")
            )
            .withColumn(
                "end_ms",
                lead("first_ms").over(
                    Window.partitionBy(*key_cols).orderBy("first_ms")
                ),
            )
            .selectExpr("*", "end_ms - start_ms AS gap_ms")
            .filter(
                f"hour_no = {floor_div_sql('start_ms', HOUR_MS)} AND gap_ms > {GAP_MS} AND gap_ms <= {HOUR_MS}"
            )
        )

        def filter_affected_gaps(df: DataFrame) -> DataFrame:
            recent_gaps = df.filter(
                col("start_ms").between(bounds["since"], bounds["until"])
            )
            return recent_gaps.withColumn(
                "hour_no", period_index("start_ms", HOUR_MS)
            ).join(affected_keys, key_cols, "left_semi")

        self.table.replace(
            batch_id, self.table.read(before=batch_id, scope=filter_affected_gaps), gaps
        )


def _with_watermark(df: DataFrame, millis_col: str, time_col: str) -> DataFrame:
    return df.withColumn(time_col, timestamp_millis(millis_col)).withWatermark(
        time_col, f"{_WATERMARK_DELAY_MS} milliseconds"
    )
