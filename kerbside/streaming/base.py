"""Base class for streaming jobs, providing the output location, trigger and restartable sinks."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.session import overridden
from kerbside.sources.commits import AppendTable, KeyedTable
from kerbside.sources.tables import Table
from kerbside.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)
# Default to RocksDB, since days of state would not fit on the heap. Explicit session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamJob:
    """Subclasses implement ``start`` and ``read``. Restarting on the same warehouse resumes from the checkpoints.

    ``every`` is the trigger interval, such as "1 minute". If set, the job runs until stopped; otherwise it
    processes the available data and exits. ``partitions`` overrides the session's shuffle partition count
    for this job. Spark fixes that count when the job first starts.
    """

    warehouse: Warehouse
    every: str | None = None
    partitions: int | None = None
    queries: dict[str, StreamingQuery] = field(default_factory=dict, init=False)

    def wait(self) -> None:
        """Block until the job terminates. If one of its queries fails, stop the others and raise."""
        try:
            while not all(
                [query.awaitTermination(1) for query in self.queries.values()]
            ):
                self._record_late_rows()
            self._record_late_rows()
        finally:
            self.stop()

    def stop(self) -> None:
        while self.queries:
            self.queries.popitem()[1].stop()

    def late_rows(self) -> int:
        """Count the late rows (e.g. from restored old files) dropped by the watermark while ``wait`` was running.

        Aggregations report dropped groups rather than input rows.
        """
        logs = map(self._late_log, self.warehouse.folder("late_rows").glob("*"))
        return sum(log.read().agg(F.sum("dropped")).first()[0] or 0 for log in logs)

    def _late_log(self, name: str) -> AppendTable:
        return AppendTable(self.warehouse.folder(f"late_rows/{name}"), "dropped bigint")

    def _record_late_rows(self) -> None:
        for name, query in self.queries.items():
            for progress in query.recentProgress:
                num_dropped = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                self._note_dropped(name, progress.batchId, num_dropped)

    def _note_dropped(self, name: str, batch_id: int, num_dropped: int) -> None:
        if num_dropped and not (log := self._late_log(name)).has_commit(batch_id):
            _LOG.warning(
                "Batch %d of %s dropped %d rows behind the watermark.",
                batch_id,
                name,
                num_dropped,
            )
            log.append(
                batch_id, self.warehouse.spark.sql(f"SELECT {num_dropped}L AS dropped")
            )

    def _append_to(self, table: Table, df: DataFrame) -> None:
        writer = df.writeStream.format("parquet").option(
            "path", self.warehouse.path(table)
        )
        self._launch(table.name, writer)

    def _upsert_into(
        self,
        name: str,
        table: KeyedTable,
        updates_df: DataFrame,
        then: Callable[[int], None] | None = None,
    ) -> None:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_commit(batch_id):
                # The batch is already committed, but Spark only updates its state store if the rows are consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_id, batch_df)
            if then:
                then(batch_id)

        self._launch(
            name, updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )

    def _for_each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        self._launch(name, df.writeStream.foreachBatch(process_batch))

    def _launch(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.warehouse.path(f"checkpoints/{name}")
        )
        # No output here waits for the watermark to advance, so no-data micro-batches are unnecessary.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        settings |= {
            key: self.warehouse.spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session config when it starts, so a temporary override is enough.
        with overridden(self.warehouse.spark, settings):
            self.queries[name] = writer.start()
