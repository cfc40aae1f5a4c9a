"""Range joins between timestamps and intervals, implemented as equi-joins on key and hour bucket.

Joining on the key alone would compare each of a vehicle's pings with each of its sessions in a single
task. Exploding intervals into hour buckets spreads a hot key across the cluster and compares an event
only with the intervals in its bucket. Each event falls in one bucket, so matches are never duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, pmod, sequence, when

from kerbside.functions.clock import HOUR_MS, MINUTE_MS, floor_div_sql, period_index
from kerbside.operators.joins import (
    broadcast_if_small,
    with_pushdown_barrier,
    prepare_lookup_side,
)
from kerbside.operators.sieve import KeyBloomFilter
from kerbside.scratch import checkpoint_with_metrics

# Intervals spanning more hour buckets than this are assigned only to buckets that contain events.
LONG_INTERVAL_HOURS = 48
EVENTS_PER_SALT = 10_000

_BLOCK_MS = 5 * MINUTE_MS
_BLOCKS_PER_HOUR = HOUR_MS // _BLOCK_MS


def explode_by_hour(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each closed interval to one row per ``hour_no`` it overlaps. Requires ``start <= end``."""
    return intervals.withColumn(
        "hour_no",
        explode(sequence(period_index(start, HOUR_MS), period_index(end, HOUR_MS))),
    )


@dataclass(frozen=True)
class IntervalJoin:
    """Joins events to intervals with the same key that contain the event time, bounds inclusive.

    ``keys`` maps event columns to interval columns; the two sides must not share column names.
    Nulls never match.
    """

    keys: Mapping[str, str]
    time: str
    start: str
    end: str

    def join(
        self, events: DataFrame, intervals: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join events (left side) to intervals that are known to be short enough to explode by hour."""
        return self.match(events, explode_by_hour(intervals, self.start, self.end), how)

    def file(self, intervals: DataFrame, events: DataFrame) -> DataFrame:
        """Bucket intervals of any length (e.g. left open until 2100) by hour for joining to ``events``."""
        keys = list(self.keys.values())
        first = floor_div_sql(self.start, HOUR_MS)
        last = floor_div_sql(self.end, HOUR_MS)
        valid_df = (
            with_pushdown_barrier(intervals)
            .filter(f"{self.start} <= {self.end}")
            .dropna(subset=keys)
        )
        is_long = expr(f"{last} - {first} >= {LONG_INTERVAL_HOURS}")
        event_hours = events.select(
            *(col(name).alias(key) for name, key in self.keys.items()),
            period_index(self.time, HOUR_MS).alias("hour_no"),
        ).distinct()
        long_df = (
            valid_df.filter(is_long)
            .join(with_pushdown_barrier(event_hours), keys)
            .filter(f"hour_no BETWEEN {first} AND {last}")
        )
        return explode_by_hour(
            valid_df.filter(~is_long), self.start, self.end
        ).unionByName(long_df)

    def match(
        self, events: DataFrame, bucketed_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join events (left side) to bucketed intervals. Supports inner, left, left_semi and left_anti."""
        conditions = [f"{name} = {key}" for name, key in self.keys.items()]
        conditions.append(f"{floor_div_sql(self.time, HOUR_MS)} = hour_no")
        conditions.append(f"{self.time} >= {self.start} AND {self.time} <= {self.end}")
        return events.join(bucketed_df, expr(" AND ".join(conditions)), how).drop(
            "hour_no"
        )

    def count(
        self,
        events: DataFrame,
        bucketed_df: DataFrame,
        by: Sequence[str] = (),
        bloom_filter: KeyBloomFilter | None = None,
    ) -> DataFrame:
        """Count the rows that ``match`` would return for each event, grouped by the ``by`` columns.

        The count, ``copies``, is a running sum over interval starts and ends within blocks of a few
        minutes, so the cost scales with events plus intervals rather than their product.
        Rows rejected by ``bloom_filter`` are dropped before counting.
        """
        join_keys = [*self.keys, "_block"]
        group_cols = [*self.keys, "_block", *by]
        first = floor_div_sql(self.start, _BLOCK_MS)
        last = floor_div_sql(self.end, _BLOCK_MS)
        hour_start = f"hour_no * {_BLOCKS_PER_HOUR}"
        blocks_sql = f"sequence(greatest({first}, {hour_start}), least({last}, {hour_start} + {_BLOCKS_PER_HOUR - 1}))"
        interval_blocks = bucketed_df.withColumn(
            "_block", explode(expr(blocks_sql))
        ).selectExpr(
            *(f"{key} AS {name}" for name, key in self.keys.items()),
            "_block",
            *by,
            f"IF({first} < _block, 0, pmod({self.start}, {_BLOCK_MS})) AS _from",
            f"IF({last} > _block, {_BLOCK_MS}, pmod({self.end}, {_BLOCK_MS}) + 1) AS _until",
        )
        deltas = (
            interval_blocks.selectExpr(
                *group_cols, "stack(2, _from, 1, _until, -1) AS (_ms, _step)"
            )
            .groupBy(*group_cols, "_ms")
            .agg(F.sum("_step").alias("_step"))
        )
        probes = events.withColumns(
            {
                "_block": period_index(self.time, _BLOCK_MS),
                "_ms": pmod(self.time, _BLOCK_MS),
            }
        )
        probes = probes.join(interval_blocks.select(*group_cols).distinct(), join_keys)
        return (
            (bloom_filter.sift(probes) if bloom_filter else probes)
            .unionByName(deltas, allowMissingColumns=True)
            .withColumn(
                "copies",
                F.sum("_step").over(Window.partitionBy(*group_cols).orderBy("_ms")),
            )
            .filter("_step IS NULL AND copies > 0")
            .select(*events.columns, *by, "copies")
        )


class PreparedJoin:
    """An ``IntervalJoin`` of two given tables, planned from event statistics that are computed once.

    The statistics hold the event count and min and max time per key and block of a few minutes. They
    determine the hour buckets for open-ended intervals, which skewed buckets of a key to salt, and in
    nearly all cases whether an interval contains any event.
    """

    def __init__(
        self,
        spec: IntervalJoin,
        intervals: DataFrame,
        events: DataFrame,
        events_per_salt: int = EVENTS_PER_SALT,
    ):
        self._within = spec
        self._intervals = intervals
        self._keys = list(spec.keys.values())
        valid_events = with_pushdown_barrier(
            events.select(*spec.keys, spec.time)
        ).dropna()
        self._events = valid_events.withColumn(
            "_block", period_index(spec.time, _BLOCK_MS)
        )
        self._blocks, metrics = checkpoint_with_metrics(
            self._events.groupBy(*spec.keys, "_block").agg(
                F.count("*").alias("_events"),
                F.min(spec.time).alias(spec.time),
                F.max(spec.time).alias("_last"),
            ),
            most="max(_events)",
        )
        bucketed_df = spec.file(intervals, self._blocks)
        self._crowded = None
        if (metrics["most"] or 0) * _BLOCKS_PER_HOUR > events_per_salt:
            num_salts = expr(f"int(ceil(sum(_events) / {events_per_salt})) AS _salts")
            hours = self._blocks.groupBy(
                *spec.keys, period_index(spec.time, HOUR_MS).alias("_hour")
            ).agg(num_salts)
            self._crowded = broadcast_if_small(hours.filter("_salts > 1"))
            bucketed_df = bucketed_df.join(
                self._crowded.toDF(*self._keys, "hour_no", "_salts"),
                [*self._keys, "hour_no"],
                "left",
            )
            bucketed_df = bucketed_df.selectExpr(
                *intervals.columns,
                "hour_no",
                "explode(sequence(1, nvl(_salts, 1))) AS _copy",
            )
        self._filed = prepare_lookup_side(bucketed_df)

    def match(self, events: DataFrame, how: str = "inner") -> DataFrame:
        """Run ``IntervalJoin.match`` on the original events or a subset, which may have extra columns."""
        spec = self._within
        if self._crowded is None:
            return spec.match(events, self._filed, how)
        salt = when(col("_salts").isNull(), 1).otherwise(
            pmod(F.hash(*events.columns), "_salts") + 1
        )
        salted_events = (
            events.withColumn("_hour", period_index(spec.time, HOUR_MS))
            .join(self._crowded, [*spec.keys, "_hour"], "left")
            .select(*events.columns, salt.alias("_salt"))
        )
        salted_spec = replace(spec, keys={**spec.keys, "_salt": "_copy"})
        return salted_spec.match(salted_events, self._filed, how).drop("_salt", "_copy")

    def unmatched(self) -> DataFrame:
        """Return the intervals that contain no event, preserving duplicates."""
        spec, keys = self._within, self._keys
        start, end, time = spec.start, spec.end, spec.time
        blocks = self._blocks.withColumnsRenamed(dict(spec.keys)).withColumn(
            "hour_no", period_index(time, HOUR_MS)
        )
        bucketed_df = (
            self._filed if self._crowded is None else self._filed.filter("_copy = 1")
        )
        overlaps = blocks.join(bucketed_df, [*keys, "hour_no"]).filter(
            f"{time} <= {end} AND {start} <= _last"
        )
        is_inside = expr(f"{time} < {start} AND {end} < _last")

        # Only intervals strictly between a block's first and last event need a next-event lookup from their start.
        ambiguous_df = (
            overlaps.filter(is_inside)
            .select(*keys, "_block", start, end, col(start).alias("_at"))
            .distinct()
        )
        block_events = self._events.withColumnsRenamed(dict(spec.keys)).join(
            broadcast_if_small(ambiguous_df.select(*keys, "_block").distinct()),
            [*keys, "_block"],
            "left_semi",
        )
        resolved_df = (
            ambiguous_df.unionByName(
                block_events.distinct().withColumn("_at", col(time)),
                allowMissingColumns=True,
            )
            .withColumn(
                "_next",
                F.min(time).over(
                    Window.partitionBy(*keys, "_block").orderBy(desc("_at"))
                ),
            )
            .filter(f"_next <= {end}")
        )
        join_keys = [*keys, start, end]
        matched_df = (
            overlaps.filter(~is_inside)
            .select(*join_keys)
            .union(resolved_df.select(*join_keys))
        )
        return self._intervals.join(matched_df.distinct(), join_keys, "left_anti")


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
) -> DataFrame:
    """Inner join intervals that have the same ``keys`` and overlap, bounds inclusive.

    A pair may share many hour buckets; to avoid duplicates, it is kept only in the one where the overlap starts.
    """
    start = f"greatest({left_span[0]}, {right_span[0]})"
    end = f"least({left_span[1]}, {right_span[1]})"
    return (
        explode_by_hour(left, *left_span)
        .join(explode_by_hour(right, *right_span), [*keys, "hour_no"])
        .filter(f"{start} <= {end} AND {floor_div_sql(start, HOUR_MS)} = hour_no")
        .drop("hour_no")
    )
