"""Replay archived rows, unchanged and in landing order, to backfill incremental jobs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from kerbside.functions.clock import DAY_MS, period_index


def split_by_landing_time(
    df: DataFrame, num_splits: int, period_ms: int = DAY_MS
) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` consecutive landing time ranges, aligned to periods (UTC days by default)."""
    period = period_index("unix_millis(landed_at)", period_ms)
    first, last = df.agg(F.min(period), F.max(period)).fillna(0).first()
    bounds = [
        timestamp_millis(
            lit((first + (last + 1 - first) * i // num_splits) * period_ms)
        )
        for i in range(num_splits + 1)
    ]
    return [
        df.filter((col("landed_at") >= start) & (col("landed_at") < end))
        for start, end in pairwise(bounds)
    ]
