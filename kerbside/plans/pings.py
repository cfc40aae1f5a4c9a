"""Ping validation. A *fix* is the valid ping retained per vehicle and timestamp after deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    struct,
    translate,
    when,
)

from kerbside.functions.clock import (
    DAY_MS,
    HOUR_MS,
    landed_late,
    landed_within,
    utc_date,
)
from kerbside.functions.geo import is_valid_position
from kerbside.operators.joins import with_pushdown_barrier
from kerbside.operators.sieve import KeyBloomFilter
from kerbside.plans.ingest import typed_pings

PING_COLUMNS = ("vehicle_no", "timestamp", "latitude", "longitude")
MAX_DELAY_MS = 7 * DAY_MS
LATE_AFTER_MS = HOUR_MS
# All unconfigured trackers send this ID, so it appears in many locations at once.
DEFAULT_VEHICLE_NO = "0000000000"
_DUPLICATES_PER_TASK = 100_000
_EPOCH_SECONDS_PATTERN = r"\A *\+?0*[1-9][0-9]{9} *\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?Z\z"
)


def validate_pings(
    raw_pings: DataFrame, keep_text: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return typed pings with their first rejection ``reason``, or null if valid. Supports streaming input.

    ``keep_text`` adds a ``text`` struct with the raw values. ``keep`` lists extra columns to pass through.
    """
    extra_columns = [
        "landed_at",
        *keep,
        *([struct(*PING_COLUMNS).alias("text")] if keep_text else []),
    ]
    has_valid_position = is_valid_position("latitude", "longitude") & expr(
        "latitude != 0 OR longitude != 0"
    )
    reason = (
        when(isnull("vehicle_no"), "no_vehicle")
        .when(~landed_within("timestamp", MAX_DELAY_MS), "bad_time")
        .when(~has_valid_position.eqNullSafe(True), "bad_position")
    )
    return with_pushdown_barrier(typed_pings(raw_pings, extra_columns)).withColumn(
        "reason", reason
    )


def get_valid_pings(raw_pings: DataFrame) -> DataFrame:
    return validate_pings(raw_pings).filter("reason IS NULL").drop("reason")


def fixes(valid_pings: DataFrame) -> DataFrame:
    """Deduplicate pings by vehicle and timestamp, recording each group's row count in ``copies``.

    Keeps the earliest landed ping, breaking ties by lowest latitude, then longitude. Uses an aggregate
    rather than a window so duplicates are combined before the shuffle. The aggregate is sort-based,
    so it is fastest with the nearly unique timestamp as the first key.
    """
    order_columns = ["landed_at", "latitude", "longitude"]
    other_columns = [
        name
        for name in valid_pings.columns
        if name not in (*PING_COLUMNS, *order_columns)
    ]
    return (
        valid_pings.groupBy("timestamp", "vehicle_no")
        .agg(
            F.min(struct(*order_columns, *other_columns)).alias("kept"),
            count("*").alias("copies"),
        )
        .selectExpr("vehicle_no", "timestamp", "kept.*", "copies")
    )


def find_rejection_candidates(
    raw_pings: DataFrame, deduplicated_pings: DataFrame
) -> DataFrame:
    """Return the ``validate_pings`` rows, with raw text, that are invalid or have a duplicated key.

    A Bloom filter on the duplicated keys drops nearly all of the raw text without a shuffle. The result
    may include a few false positives.
    """
    duplicate_key_filter = KeyBloomFilter(
        deduplicated_pings.filter("copies > 1").select("vehicle_no", "timestamp")
    )
    validated_pings = duplicate_key_filter.mark(
        validate_pings(raw_pings, keep_text=True), "contested"
    )
    return validated_pings.filter("contested OR reason IS NOT NULL").drop("contested")


def get_rejected_pings(
    validated_pings: DataFrame, deduplicated_pings: DataFrame
) -> DataFrame:
    """Return every input row that did not become a fix, with its raw text and rejection ``reason``.

    ``deduplicated_pings`` holds the fixes derived from ``validated_pings``. Both need the ``text`` column.
    """
    fixes_with_duplicates = deduplicated_pings.filter("copies > 1")
    candidates = validated_pings.join(
        fixes_with_duplicates.select("vehicle_no", "timestamp", "copies"),
        ["vehicle_no", "timestamp"],
        "left",
    )
    columns = [*PING_COLUMNS, "landed_at", "reason"]
    rejected_counts = (
        candidates.filter("reason IS NOT NULL OR copies IS NOT NULL")
        .selectExpr(
            "text.*",
            "landed_at",
            "coalesce(reason, 'duplicate') AS reason",
            "1 AS copies",
        )
        .union(
            fixes_with_duplicates.selectExpr("text.*", "landed_at", "'duplicate'", "-1")
        )
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    # Explode in chunks so that a heavily duplicated row is expanded across many tasks, avoiding skew.
    return (
        rejected_counts.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {_DUPLICATES_PER_TASK})) AS done"
        )
        .repartition(validated_pings.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            *columns,
            f"explode(sequence(1, least(copies - done, {_DUPLICATES_PER_TASK})))",
        )
        .select(*columns)
    )


def repair_pings(raw_pings: DataFrame) -> DataFrame:
    """Return pings that become valid after normalizing decimal commas and epoch-second or ISO timestamps.

    A repaired timestamp must still be consistent with ``landed_at``, which guards against misdetected formats.
    """
    time_fault = when(col("timestamp").rlike(_EPOCH_SECONDS_PATTERN), "seconds").when(
        col("timestamp").rlike(_ISO_TIMESTAMP_PATTERN), "iso_text"
    )
    epoch_ms_sql = """CASE time_fault WHEN 'seconds' THEN trim(timestamp) || '000'
                                      WHEN 'iso_text' THEN string(unix_millis(try_cast(timestamp AS timestamp_ltz)))
                                      ELSE timestamp END"""
    fault_columns = {
        "decimal_comma": concat("latitude", "longitude").contains(","),
        "time_fault": time_fault,
    }
    repaired_pings = (
        raw_pings.withColumns(fault_columns)
        .filter("decimal_comma OR time_fault IS NOT NULL")
        .withColumns(
            {
                column: translate(column, ",", ".")
                for column in ("latitude", "longitude")
            }
        )
        .withColumn("timestamp", expr(epoch_ms_sql))
    )
    return (
        validate_pings(repaired_pings, keep=list(fault_columns))
        .filter("reason IS NULL")
        .select(*PING_COLUMNS, *fault_columns)
    )


def compute_tracker_health(validated_pings: DataFrame) -> DataFrame:
    """Count invalid, duplicate and late pings per tracker and landing date."""
    landing_date = utc_date("unix_millis(landed_at)").alias("landing_date")
    ping_counts = (
        validated_pings.filter("vehicle_no IS NOT NULL")
        .groupBy("vehicle_no", landing_date)
        .agg(
            count("*").alias("pings"),
            expr("count_if(reason = 'bad_time') AS bad_time"),
            expr("count_if(reason = 'bad_position') AS bad_position"),
        )
    )
    fix_stats = (
        validated_pings.filter("reason IS NULL")
        .groupBy("vehicle_no", "timestamp")
        .agg(F.min("landed_at").alias("landed_at"))
        .groupBy("vehicle_no", landing_date)
        .agg(
            count("*").alias("fixes"),
            count_if(landed_late("timestamp", LATE_AFTER_MS)).alias("late_fixes"),
            expr("max(unix_millis(landed_at) - timestamp) AS max_delay_ms"),
        )
    )
    return (
        ping_counts.join(fix_stats, ["vehicle_no", "landing_date"], "left")
        .fillna(0, ["fixes", "late_fixes"])
        .selectExpr(
            *ping_counts.columns,
            "pings - bad_time - bad_position - fixes AS duplicates",
            "fixes",
            "late_fixes",
            "max_delay_ms",
        )
    )
