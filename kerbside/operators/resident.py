"""A cached, pre-partitioned table for repeated joins in iterative algorithms.

Broadcasts and shuffles serve a single job, so a loop would otherwise transfer the whole table on every iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

_MIN_PARTITION_BYTES = 2**20
_MAX_PARTITION_BYTES = 64 * 2**20


@dataclass(frozen=True)
class PrepartitionedTable:
    rows: DataFrame
    keys: Sequence[str]
    partitions: int

    def alongside(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with this table. Grouping by the join keys preserves the partitioning."""
        return df.repartition(self.partitions, *self.keys)

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join a DataFrame co-partitioned by ``alongside`` to this table, without shuffling either side."""
        return df.join(self.rows.hint("merge"), list(self.keys))


@contextmanager
def resident(
    stored: DataFrame, weight: int, keys: Sequence[str]
) -> Iterator[PrepartitionedTable]:
    """Cache a result of ``checkpoint_with_size``, partitioned and sorted by ``keys``, until the context exits."""
    parallelism = stored.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(parallelism, weight // _MIN_PARTITION_BYTES),
        weight // _MAX_PARTITION_BYTES + 1,
    )
    cached = (
        stored.repartition(num_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        # Downstream plans only see the cache's partitioning once it is materialized.
        cached.count()
        yield PrepartitionedTable(cached, keys, num_partitions)
    finally:
        cached.unpersist()
