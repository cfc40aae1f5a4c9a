"""Per-track geometry for the three iterative algorithms that SQL cannot express.

Spark groups the GPS fixes and joins each group to its shape; NumPy does the computation within a group.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from kerbside.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE

# Maximum number of fix-to-point distances that a task holds in memory at once.
BLOCK_CELLS = 1_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def offsets_from_shape(track_col: str, shape_col: str) -> Column:
    """Return each fix's distance in km to the nearest shape segment, in a plane centred on the fix.

    Both columns are arrays of structs with ``latitude`` and ``longitude``; the shape needs at least two points.
    """

    @pandas_udf("array<double>")
    def offsets_udf(
        lat: pd.Series, lon: pd.Series, shape_lat: pd.Series, shape_lon: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [_offsets_km(*row) for row in zip(lat, lon, shape_lat, shape_lon)]
        )

    return offsets_udf(*_coordinate_columns(track_col), *_coordinate_columns(shape_col))


def simplified_indexes(track_col: str, tolerance: float) -> Column:
    """Return the indexes retained by Douglas-Peucker simplification of an ordered array of fixes.

    Fixes have a ``timestamp`` and planar coordinates ``east`` and ``latitude``. Ties for the pivot go to the
    fix nearest the time midpoint, so a regular zigzag is split in half instead of one fix at a time.
    """

    @pandas_udf("array<int>")
    def simplify_udf(times: pd.Series, east: pd.Series, north: pd.Series) -> pd.Series:
        return pd.Series(_simplify(list(times), list(east), list(north), tolerance))

    return simplify_udf(
        f"{track_col}.timestamp", f"{track_col}.east", f"{track_col}.latitude"
    )


def squared_distance_sql(fix: str, start: str, end: str) -> str:
    """Build SQL for the squared fix-to-segment distance, matching ``simplified_indexes`` bit for bit."""
    x, y, dx, dy = (
        f"({point}.{axis} - {start}.{axis})"
        for point in (fix, end)
        for axis in ("east", "latitude")
    )
    length_sq = f"({dx} * {dx} + {dy} * {dy})"
    fraction = f"least(greatest(({x} * {dx} + {y} * {dy}) / IF({length_sq} > 0, {length_sq}, 1), 0), 1)"
    return " + ".join(
        f"({p} - {fraction} * {dp}) * ({p} - {fraction} * {dp})"
        for p, dp in ((x, dx), (y, dy))
    )


def match_costs(track_col: str, shape_col: str, initial_costs_col: str) -> Column:
    """Return, for each shape point, the minimum total distance of a track match ending at that point.

    ``initial_costs_col`` holds this function's result for the fixes before the track, or null if there are none.
    """

    @pandas_udf("array<double>")
    def costs_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series([Matcher(*row).final_costs() for row in zip(*columns)])

    return costs_udf(
        *_coordinate_columns(track_col),
        *_coordinate_columns(shape_col),
        initial_costs_col,
    )


def matched_indexes(
    track_col: str, shape_col: str, initial_costs_col: str, max_index_col: str
) -> Column:
    """Return each fix's shape point index in the monotonic match with the minimum total distance.

    ``max_index_col`` holds the index matched to the first fix after the track, or null if there is none.
    """

    @pandas_udf("array<int>")
    def match_udf(max_indexes: pd.Series, *columns: pd.Series) -> pd.Series:
        bounds = [None if pd.isna(bound) else int(bound) for bound in max_indexes]
        return pd.Series(
            [Matcher(*row).points(bound) for bound, *row in zip(bounds, *columns)]
        )

    return match_udf(
        max_index_col,
        *_coordinate_columns(track_col),
        *_coordinate_columns(shape_col),
        initial_costs_col,
    )


def _coordinate_columns(points_col: str) -> tuple[str, str]:
    return f"{points_col}.latitude", f"{points_col}.longitude"


def _squared_distance_to_segment(
    x: np.ndarray, y: np.ndarray, dx: np.ndarray, dy: np.ndarray
) -> np.ndarray:
    """Return the squared distance from (x, y) to the closed segment between the origin and (dx, dy)."""
    length_sq = dx * dx + dy * dy
    fraction = np.clip((x * dx + y * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1)
    return (x - fraction * dx) ** 2 + (y - fraction * dy) ** 2


def _offsets_km(
    lat: np.ndarray, lon: np.ndarray, shape_lat: np.ndarray, shape_lon: np.ndarray
) -> np.ndarray:
    """Compute each fix's distance in km to the shape, pruning chunks of segments by bounding box."""
    num_segments = len(shape_lat) - 1
    chunk_size = math.isqrt(num_segments)
    point_idx = np.minimum(
        np.arange(0, num_segments, chunk_size)[:, None] + np.arange(chunk_size + 1),
        num_segments,
    )
    chunk_lat = shape_lat[point_idx]
    chunk_lon = shape_lon[point_idx]
    min_dist_sq = np.full(len(lat), np.inf)
    block_size = max(1, BLOCK_CELLS // num_segments)
    for start in range(0, len(lat), block_size):
        y = lat[start : start + block_size, None]
        x = lon[start : start + block_size, None]
        lon_scale = np.cos(np.radians(y))
        bbox_dist_sq = (np.clip(y, chunk_lat.min(1), chunk_lat.max(1)) - y) ** 2
        bbox_dist_sq += (
            (np.clip(x, chunk_lon.min(1), chunk_lon.max(1)) - x) * lon_scale
        ) ** 2
        start_dist_sq = (chunk_lat[:, 0] - y) ** 2 + (
            (chunk_lon[:, 0] - x) * lon_scale
        ) ** 2
        fix_idx, chunk_idx = np.nonzero(
            bbox_dist_sq <= start_dist_sq.min(1, keepdims=True)
        )
        dist_sq = _squared_distance_to_segment(
            (x[fix_idx] - chunk_lon[chunk_idx, :-1]) * lon_scale[fix_idx],
            y[fix_idx] - chunk_lat[chunk_idx, :-1],
            np.diff(chunk_lon)[chunk_idx] * lon_scale[fix_idx],
            np.diff(chunk_lat)[chunk_idx],
        )
        np.minimum.at(min_dist_sq, start + fix_idx, dist_sq.min(1))
    return np.sqrt(min_dist_sq) * KM_PER_DEGREE


def _simplify(
    times: list[np.ndarray],
    xs: list[np.ndarray],
    ys: list[np.ndarray],
    tolerance: float,
) -> list:
    """Run Douglas-Peucker on a batch of tracks, splitting all pending segments in each iteration."""
    track_sizes = np.array([len(track) for track in times])
    track_ends = np.cumsum(track_sizes)
    time_ms, x, y = map(np.concatenate, (times, xs, ys))
    keep_mask = np.zeros(len(y), bool)
    first = track_ends - track_sizes
    last = track_ends - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        counts = last - first - 1
        offsets = np.cumsum(counts) - counts
        segment_idx = np.repeat(np.arange(len(counts)), counts)
        a, b = first[segment_idx], last[segment_idx]
        idx = np.arange(len(segment_idx)) - offsets[segment_idx] + a + 1
        error = _squared_distance_to_segment(
            x[idx] - x[a], y[idx] - y[a], x[b] - x[a], y[b] - y[a]
        )
        max_error = np.maximum.reduceat(error, offsets)
        needs_split = max_error > tolerance**2
        tiebreaker = np.where(
            error == max_error[segment_idx],
            abs(2 * time_ms[idx] - time_ms[a] - time_ms[b]),
            np.inf,
        )
        is_candidate = (
            tiebreaker == np.minimum.reduceat(tiebreaker, offsets)[segment_idx]
        )
        pivots = np.minimum.reduceat(np.where(is_candidate, idx, len(y)), offsets)[
            needs_split
        ]
        keep_mask[pivots] = True
        first = np.concatenate([first[needs_split], pivots])
        last = np.concatenate([pivots, last[needs_split]])
    return [
        np.flatnonzero(track_mask)
        for track_mask in np.split(keep_mask, track_ends[:-1])
    ]


class Matcher:
    """Matches fixes to shape points monotonically using dynamic programming.

    cost[fix, point] = distance + the previous fix's minimum cost up to that point. The forward pass
    stores one row per block of fixes and backtracking recomputes one block at a time, so the full cost
    table is never held in memory.
    """

    def __init__(
        self,
        lat: np.ndarray,
        lon: np.ndarray,
        shape_lat: np.ndarray,
        shape_lon: np.ndarray,
        initial_costs: np.ndarray | None = None,
        block_cells: int = BLOCK_CELLS,
    ):
        self.shape = _unit_vectors(shape_lat, shape_lon)
        block_size = max(block_cells // len(shape_lat), math.isqrt(len(lat)))
        self.blocks = np.split(
            _unit_vectors(lat, lon), range(block_size, len(lat), block_size), axis=1
        )
        self.entering = [
            np.zeros(len(shape_lat)) if initial_costs is None else initial_costs
        ]
        for block in self.blocks[:-1]:
            self.entering.append(self._table(block, self.entering[-1])[-1].copy())

    def final_costs(self) -> np.ndarray:
        return self._table(self.blocks[-1], self.entering[-1])[-1].copy()

    def points(self, max_index: int | None = None) -> np.ndarray:
        point_idx = self.shape.shape[1] - 1 if max_index is None else max_index
        path = []
        for block, prev_costs in zip(self.blocks[::-1], self.entering[::-1]):
            for row in self._table(block, prev_costs)[::-1]:
                point_idx = row[: point_idx + 1].argmin()
                path.append(point_idx)
        return np.array(path[::-1])

    def _table(self, block: np.ndarray, prev_costs: np.ndarray) -> np.ndarray:
        chords = np.sqrt(
            sum(
                (fixes[:, None] - points) ** 2
                for fixes, points in zip(block, self.shape)
            )
        )
        costs = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / 2, 1))
        for row in costs:
            row += np.minimum.accumulate(prev_costs)
            prev_costs = row
        return costs


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
