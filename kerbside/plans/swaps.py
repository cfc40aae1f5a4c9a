"""Detect and correct pings with swapped latitude and longitude, using the surrounding track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    try_divide,
)

from kerbside.functions.clock import HOUR_MS, MINUTE_MS, period_index
from kerbside.functions.geo import is_valid_position
from kerbside.operators import grid
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.proximity import join_within_radius
from kerbside.plans.pings import PING_COLUMNS, fixes
from kerbside.scratch import checkpoint

_SWAP_CHECK_FILTER = "reason IS NULL OR reason = 'bad_position'"


def fix_swapped_coordinates(
    validated_pings: DataFrame,
    max_speed_kmh: float = 120.0,
    window_ms: int = 2 * MINUTE_MS,
    min_support: int = 2,
) -> DataFrame:
    """Return all rows of ``validate_pings``, correcting ``swapped`` ones and adding their support before and after.

    A position's *support* is the number of the vehicle's fixes, at other timestamps within ``window_ms``, that are
    reachable from it at ``max_speed_kmh``. A ping is flagged if swapping its coordinates increases its support
    to at least ``min_support``. Pings without a vehicle or a plausible timestamp are not checked.
    """
    radius_km = max_speed_kmh * window_ms / HOUR_MS + grid.MARGIN_KM
    valid_pings = validated_pings.filter("reason IS NULL").select(
        *PING_COLUMNS, "landed_at"
    )
    candidates = checkpoint(
        _find_swap_candidates(
            validated_pings.filter(_SWAP_CHECK_FILTER), valid_pings, radius_km
        )
    )
    swaps = (
        _join_nearby_fixes(candidates, valid_pings, radius_km, window_ms)
        .filter(try_divide("km", col("apart_ms") / HOUR_MS) <= max_speed_kmh)
        .groupBy(*PING_COLUMNS)
        .agg(
            expr("count_if(NOT exchanged) AS support_before"),
            expr("count_if(exchanged) AS support_after"),
        )
        .filter(f"support_after > support_before AND support_after >= {min_support}")
        .withColumn("examined", lit(True))
    )
    return (
        validated_pings.withColumn("examined", expr(_SWAP_CHECK_FILTER))
        .join(broadcast_if_small(swaps), [*PING_COLUMNS, "examined"], "left")
        .withColumn("swapped", isnotnull("support_after"))
        .selectExpr(
            "vehicle_no",
            "timestamp",
            *_position_exprs("swapped"),
            "swapped",
            "support_before",
            "support_after",
        )
    )


def _find_swap_candidates(
    pings: DataFrame, valid_pings: DataFrame, radius_km: float
) -> DataFrame:
    """Return distinct pings whose swapped position is near their vehicle's track. Only these are shuffled."""
    cell_km = 5 * radius_km
    visited_cells = valid_pings.select(
        "vehicle_no", grid.cell_of("latitude", "longitude", cell_km).alias("cell")
    ).distinct()
    swappable_pings = pings.filter(is_valid_position("longitude", "latitude")).select(
        *PING_COLUMNS
    )
    ping_cells = grid.explode_to_cells(
        swappable_pings, "longitude", "latitude", radius_km, cell_km
    )
    return (
        ping_cells.join(
            broadcast_if_small(visited_cells), ["vehicle_no", "cell"], "left_semi"
        )
        .drop("cell")
        .distinct()
    )


def _join_nearby_fixes(
    candidates: DataFrame, valid_pings: DataFrame, radius_km: float, window_ms: int
) -> DataFrame:
    """Join each candidate's original and swapped (``exchanged``) position to nearby fixes, adding ``km`` and ``apart_ms``.

    Joining on location as well as time reduces skew when many trackers share a vehicle number.
    """
    bucket_ms = 2 * window_ms
    join_keys = ["vehicle_no", "slot"]
    time_buckets = sequence(
        *(
            period_index(f"timestamp + {offset_ms}", bucket_ms)
            for offset_ms in (-window_ms, window_ms)
        )
    )
    bucketed_candidates = candidates.withColumn("slot", explode(time_buckets))
    candidate_positions = (
        bucketed_candidates.selectExpr(
            "*",
            "struct(latitude, longitude) AS sent",
            "explode(array(false, true)) AS exchanged",
        )
        .selectExpr(
            *join_keys, "timestamp", "sent", "exchanged", *_position_exprs("exchanged")
        )
        .filter(is_valid_position("latitude", "longitude"))
    )
    candidate_keys = broadcast_if_small(
        bucketed_candidates.select(*join_keys).distinct()
    )
    nearby_fixes = fixes(
        valid_pings.withColumn("slot", period_index("timestamp", bucket_ms)).join(
            candidate_keys, join_keys, "left_semi"
        )
    )
    return (
        join_within_radius(nearby_fixes, candidate_positions, radius_km, join_keys)
        .withColumn("apart_ms", expr("abs(a.timestamp - b.timestamp)"))
        .filter(col("apart_ms").between(1, window_ms))
        .select(
            "vehicle_no", "b.timestamp", "b.sent.*", "b.exchanged", "km", "apart_ms"
        )
    )


def _position_exprs(swap_flag_col: str) -> list[str]:
    return [
        f"IF({swap_flag_col}, longitude, latitude) AS latitude",
        f"IF({swap_flag_col}, latitude, longitude) AS longitude",
    ]
