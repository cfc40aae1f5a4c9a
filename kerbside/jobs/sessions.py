"""The table of current dispatch sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from kerbside.plans.ingest import cast_dispatch
from kerbside.plans.sessions import SESSION_KEY, get_latest_sessions, is_valid_session
from kerbside.session import run_concurrently
from kerbside.sources.archive import RAW_SCHEMAS
from kerbside.sources.commits import KeyedTable
from kerbside.sources.csv_files import DISPATCH_CSV
from kerbside.sources.tables import DISPATCH
from kerbside.sources.warehouse import Warehouse


class SessionTable:
    """Stores the latest record per session, merged from exports that contain duplicates and corrections.

    Each record keeps its ``landed_at`` timestamp, so merges are idempotent and batches can arrive out of order.
    """

    def __init__(self, warehouse: Warehouse):
        schema = f"{DISPATCH.schema}, landed_at timestamp_ltz"
        self.sessions = KeyedTable(warehouse.folder("sessions"), schema, SESSION_KEY)
        self.quarantine = KeyedTable(
            warehouse.folder("sessions_quarantine"),
            f"{RAW_SCHEMAS['dispatch_raw']}, copies bigint",
            [*DISPATCH_CSV.headers, "landed_at"],
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert sessions from a batch of raw rows, quarantining invalid rows with their original string values."""
        typed_df = cast_dispatch(
            batch_df, keep=["landed_at", struct(*self.quarantine.key).alias("text")]
        )
        invalid_df = (
            typed_df.filter(~is_valid_session())
            .groupBy("text")
            .count()
            .selectExpr("text.*", "count AS copies")
        )
        incoming_df = typed_df.drop("text")
        incoming_keys = incoming_df.select(*SESSION_KEY).distinct()
        existing_df = self.sessions.read(
            scope=lambda df: df.join(incoming_keys, SESSION_KEY, "left_semi")
        )
        merged_df = get_latest_sessions(incoming_df.unionByName(existing_df))
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.quarantine.upsert(self.quarantine.next_commit(), invalid_df),
            lambda: self.sessions.replace(
                self.sessions.next_commit(), existing_df, merged_df
            ),
        )

    def read(self) -> DataFrame:
        return self.sessions.read().drop("landed_at")
