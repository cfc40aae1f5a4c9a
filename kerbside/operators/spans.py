"""Merging of time spans into runs (sessionisation), without sorting all rows of a key in one task.

A span is a row with inclusive ``start_ms`` and ``end_ms`` bounds, which are equal for a point in time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbside.functions.clock import HOUR_MS
from kerbside.operators.intervals import explode_by_hour

_HOUR_OPENS = f"hour_no * {HOUR_MS}"
_HOUR_CLOSES = f"(hour_no + 1) * {HOUR_MS}"


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap_ms: int = 0,
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Transitively merge each key's spans that overlap or are at most ``gap_ms`` apart.

    ``measures`` maps columns to the aggregate ("sum", "min" or "max") applied over the spans of a run.
    """
    hourly_spans = explode_by_hour(spans, "start_ms", "end_ms").selectExpr(
        *keys,
        "hour_no",
        *(
            f"IF(start_ms >= {_HOUR_OPENS}, {name}, NULL) AS {name}"
            for name in measures or {}
        ),
        f"greatest(start_ms, {_HOUR_OPENS}) AS start_ms",
        f"least(end_ms, {_HOUR_CLOSES}) AS end_ms",
    )
    return merge_hourly_spans(hourly_spans, keys, gap_ms, measures)


def merge_hourly_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap_ms: int = 0,
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge spans like ``merge_spans``, assuming each lies within its ``hour_no``.

    Spans are merged within each hour first. Only a run within ``gap_ms`` of an hour boundary can
    continue into another hour, so the final cross-hour pass sees at most two rows per key and hour,
    regardless of how many spans the key has.
    """
    near_boundary = (
        f"start_ms - {_HOUR_OPENS} <= {gap_ms} OR {_HOUR_CLOSES} - end_ms <= {gap_ms}"
    )
    hourly = merge_spans_in_small_groups(spans, [*keys, "hour_no"], gap_ms, measures)
    hourly = hourly.withColumn("hour_no", expr(f"IF({near_boundary}, NULL, hour_no)"))
    return merge_spans_in_small_groups(
        hourly, [*keys, "hour_no"], gap_ms, measures
    ).drop("hour_no")


def merge_spans_in_small_groups(
    spans: DataFrame,
    keys: Sequence[str],
    gap_ms: int = 0,
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge spans like ``merge_spans`` in one shuffle, for keys that include the hour or otherwise bound group size."""
    window = Window.partitionBy(*keys).orderBy("start_ms")
    max_previous_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = expr(
        f"IF(start_ms <= _reach OR start_ms - _reach <= {gap_ms}, NULL, start_ms)"
    )
    return (
        spans.withColumn("_reach", max_previous_end)
        .withColumn(
            "_run",
            F.max(run_start).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_run")
        .agg(
            *(
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in {"end_ms": "max", **(measures or {})}.items()
            )
        )
        .withColumnRenamed("_run", "start_ms")
    )
