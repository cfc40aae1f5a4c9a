"""Stop-to-stop travel times from visits. A *segment* is two consecutive stops of a route.

Every visit at a segment's source is paired with every visit at its destination by the same vehicle in
the same UTC hour, so times may be zero or negative. See ``plans.legs`` for one time per actual traversal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from kerbside.functions.clock import (
    HOUR_MS,
    HOUR_PARTS,
    MINUTE_MS,
    period_index,
    utc_hour_parts,
)
from kerbside.operators.ordered import with_running_total
from kerbside.scratch import checkpoint

ROUTE_SEGMENT_KEY = ["route_id", "source", "destination"]


def join_source_visits(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """Left join stop pairs to the visits at their source stop.

    Implemented as an inner join plus an anti join, because Spark cannot split a skewed key on the
    nullable side of an outer join.
    """
    source_visits = visits.selectExpr(
        "routeid AS route_id",
        "stop_id AS source",
        "timestamp_val AS timestamp_source",
        "name",
        "vehicle_no",
        *HOUR_PARTS,
    )
    join_keys = ["route_id", "source"]
    unmatched_pairs = pairs.join(
        source_visits.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return pairs.join(source_visits, join_keys).unionByName(
        unmatched_pairs, allowMissingColumns=True
    )


def compute_travel_times(
    pairs: DataFrame, visits: DataFrame, keep_seq_no: bool = False
) -> DataFrame:
    """Compute the minutes from each source visit to each destination visit with the same vehicle and hour.

    ``visits`` is read twice, so it should be materialized first.
    """

    def alias_visits(endpoint: str) -> DataFrame:
        return visits.selectExpr(
            "routeid AS route_id",
            f"stop_id AS {endpoint}",
            "vehicle_no",
            f"timestamp_val AS {endpoint}_ms",
        ).withColumn("hour_no", period_index(f"{endpoint}_ms", HOUR_MS))

    # The join sorts rows by its keys in this order, and the first two are nearly unique together.
    return (
        alias_visits("source")
        .join(pairs, ["source", "route_id"])
        .join(
            alias_visits("destination"),
            ["destination", "hour_no", "vehicle_no", "route_id"],
        )
        .select(
            "vehicle_no",
            "route_id",
            "destination",
            "source",
            *(["seq_no"] if keep_seq_no else []),
            *utc_hour_parts("source_ms"),
            expr("(destination_ms - source_ms) / 1000 / 60 AS time_taken"),
        )
    )


def compute_hourly_statistics(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate travel times by route segment and ``hour_no`` without building the ``compute_travel_times`` rows.

    ``visits`` must have a ``copies`` count, as produced by ``visits.counted_visits``.

    The number of visit pairs is quadratic in a vehicle's visits. Instead, running totals over the source
    visits give the count, sum, min and max of each destination visit's positive travel times in one sorted
    pass. A window partition holds at most two rows per millisecond of one hour.
    """
    visit_counts = _group_visits_by_timestamp(visits)
    segment_endpoints = (
        pairs.groupBy(*ROUTE_SEGMENT_KEY)
        .agg(count("*").alias("repeats"))
        .selectExpr(
            "*", "explode(array_distinct(array(source, destination))) AS stop_id"
        )
    )
    group_keys = [*ROUTE_SEGMENT_KEY, "hour_no"]
    preceding_window = (
        Window.partitionBy(*group_keys, "vehicle_no")
        .orderBy("ms")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    start_ms = expr("IF(starts > 0, ms, NULL)")
    vehicle_stats = (
        visit_counts.join(segment_endpoints, ["route_id", "stop_id"])
        .selectExpr(
            "*",
            "IF(stop_id = source, count, 0) AS starts",
            "IF(stop_id = destination, count * repeats, 0) AS ends",
        )
        .select(
            "*",
            F.sum("starts").over(preceding_window).alias("started"),
            F.sum(expr("double(starts) * ms"))
            .over(preceding_window)
            .alias("started_ms"),
            F.min(start_ms).over(preceding_window).alias("earliest_ms"),
            F.max(start_ms).over(preceding_window).alias("latest_ms"),
        )
        .groupBy(*group_keys, "vehicle_no")
        .agg(
            expr("sum(starts) * sum(ends) AS combinations"),
            expr("coalesce(sum(ends * started), 0) AS forward"),
            expr("sum(ends * (double(started) * ms - started_ms)) AS total_ms"),
            expr("min(IF(ends > 0, ms - latest_ms, NULL)) AS min_ms"),
            expr("max(IF(ends > 0, ms - earliest_ms, NULL)) AS max_ms"),
        )
    )
    return (
        vehicle_stats.filter("combinations > 0")
        .groupBy(*group_keys)
        .agg(
            F.sum("combinations").alias("pairs"),
            F.sum("forward").alias("forward_pairs"),
            count("*").alias("vehicles"),
            expr("min(min_ms) / 1000 / 60 AS min_minutes"),
            expr(
                f"try_divide(sum(total_ms), sum(forward)) / {MINUTE_MS} AS mean_minutes"
            ),
            expr("max(max_ms) / 1000 / 60 AS max_minutes"),
        )
    )


def compute_hourly_summary(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """Return ``compute_hourly_statistics`` with ``hour_no`` expanded to UTC year, month, day and hour."""
    hourly_stats = compute_hourly_statistics(pairs, visits)
    metric_columns = [
        name
        for name in hourly_stats.columns
        if name not in (*ROUTE_SEGMENT_KEY, "hour_no")
    ]
    return hourly_stats.select(
        *ROUTE_SEGMENT_KEY, *utc_hour_parts(f"hour_no * {HOUR_MS}"), *metric_columns
    )


def compute_forward_percentiles(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute exact percentiles of the positive ``compute_travel_times`` values for each route segment.

    ``visits`` must have a ``copies`` count. Only distinct timestamps are paired, weighted by their counts.
    Pairs are aggregated as they are generated into a histogram with at most one row per segment and
    millisecond of an hour.
    """
    visit_counts = checkpoint(_group_visits_by_timestamp(visits))

    def alias_visit_counts(endpoint: str) -> DataFrame:
        return visit_counts.withColumnsRenamed(
            {"stop_id": endpoint, "ms": f"{endpoint}_ms", "count": f"{endpoint}_count"}
        )

    histogram = checkpoint(
        alias_visit_counts("source")
        .join(
            pairs.groupBy(*ROUTE_SEGMENT_KEY).agg(count("*").alias("repeats")),
            ["route_id", "source"],
        )
        .join(
            alias_visit_counts("destination"),
            ["route_id", "destination", "vehicle_no", "hour_no"],
        )
        .filter("destination_ms > source_ms")
        .groupBy(*ROUTE_SEGMENT_KEY, expr("destination_ms - source_ms AS ms"))
        .agg(expr("sum(source_count * destination_count * repeats) AS times"))
    )
    cumulative_histogram = with_running_total(
        histogram,
        ROUTE_SEGMENT_KEY,
        ["ms"],
        period_index("ms", MINUTE_MS),
        col("times"),
    )
    percentiles = (
        expr(
            f"min(ms) FILTER (WHERE running >= total * {percent / 100}) / 1000 / 60 AS p{percent}_minutes"
        )
        for percent in (50, 90, 99)
    )
    return cumulative_histogram.groupBy(
        *ROUTE_SEGMENT_KEY, col("total").alias("pairs")
    ).agg(*percentiles)


def _group_visits_by_timestamp(visits: DataFrame) -> DataFrame:
    return visits.groupBy(
        col("routeid").alias("route_id"),
        "stop_id",
        "vehicle_no",
        period_index("timestamp_val", HOUR_MS).alias("hour_no"),
        expr(f"pmod(timestamp_val, {HOUR_MS}) AS ms"),
    ).agg(F.sum("copies").alias("count"))
