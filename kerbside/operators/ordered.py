"""Lag, lead, running totals and medians that stay parallel on skewed keys.

A plain window sorts all rows of a key in one task. These operators partition each key into slices and
combine the slices using one or two rows from each. Keys and ordering columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr, floor, lag, lead, struct

from kerbside.functions.clock import HOUR_MS, floor_div_sql, period_index
from kerbside.operators.joins import with_pushdown_barrier


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add the ``previous`` and ``next`` row per key as structs, regardless of time gap; null if there is none.

    ``order_cols`` must start with a time in milliseconds and uniquely identify rows within a key.
    """
    row = _row_struct(df, keys, order_cols)
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(*order_cols)
    windowed_df = (
        df.withColumn("_hour", period_index(order_cols[0], HOUR_MS))
        .withColumns(
            {
                "previous": lag(row).over(hour_window),
                "next": lead(row).over(hour_window),
            }
        )
        .drop("_hour")
    )

    # Only an hour's first and last rows can be missing a neighbour, which is then also a boundary row.
    is_boundary = expr("previous IS NULL OR next IS NULL")
    key_window = Window.partitionBy(*keys).orderBy(*order_cols)
    fallbacks = {
        "previous": lag(row).over(key_window),
        "next": lead(row).over(key_window),
    }
    boundary_df = windowed_df.filter(is_boundary).withColumns(
        {name: coalesce(name, col) for name, col in fallbacks.items()}
    )
    return windowed_df.filter(~is_boundary).union(boundary_df)


def with_previous_row_within(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], max_gap_ms: int
) -> DataFrame:
    """Add the ``previous`` row as a struct, keeping only rows where it is at most ``max_gap_ms`` older.

    Cheaper than ``with_adjacent_rows``: rows near the end of an hour are replicated to later hour
    buckets within ``max_gap_ms``, which takes one pass and no join.
    """
    time_col = order_cols[0]
    row_hour = floor_div_sql(time_col, HOUR_MS)
    last_hour = floor_div_sql(f"{time_col} + {max_gap_ms}", HOUR_MS)
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(*order_cols)
    return (
        df.selectExpr("*", f"explode(sequence({row_hour}, {last_hour})) AS _hour")
        .withColumn(
            "previous", lag(_row_struct(df, keys, order_cols)).over(hour_window)
        )
        .filter(
            f"_hour = {row_hour} AND {time_col} - previous.{time_col} <= {max_gap_ms}"
        )
        .drop("_hour")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slice_id: Column,
    amount: Column,
) -> DataFrame:
    """Add the per-key ``running`` sum of ``amount``, including the current row, and the per-key ``total``.

    ``slice_id`` partitions a key into slices and must be non-decreasing when sorted by ``order_cols``.
    """
    sliced_df = with_pushdown_barrier(
        df.withColumns({"_slice": slice_id, "_amount": amount})
    )
    key_window = Window.partitionBy(*keys)
    offsets = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            *keys,
            "_slice",
            (F.sum("_sum").over(key_window.orderBy("_slice")) - F.col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(key_window).alias("total"),
        )
    )
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.withColumn("running", F.sum("_amount").over(slice_window))
        .join(offsets, [*keys, "_slice"])
        .selectExpr(*df.columns, "running + _offset AS running", "total")
    )


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_width: float
) -> DataFrame:
    """Return the exact ``median`` of ``value_col`` and the ``total`` row count for each key.

    Spark's built-in ``median`` holds all distinct values of a key in memory. This ranks them in slices
    of ``slice_width`` instead.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    ranked_df = with_running_total(
        counts,
        keys,
        [value_col],
        floor(F.col(value_col) / slice_width),
        F.col("_copies"),
    )
    middle_values = ranked_df.filter(
        "2 * running >= total AND 2 * (running - _copies) <= total"
    )
    return middle_values.groupBy(*keys, "total").agg(avg(value_col).alias("median"))


def _row_struct(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> Column:
    return struct(
        *order_cols, *(name for name in df.columns if name not in (*keys, *order_cols))
    )
