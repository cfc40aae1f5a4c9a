"""Exact nearest-stop search without a cross join of positions and stops.

Both searches build an index from grid cell to the few stops that can be nearest to a position in
that cell. Positions are equi-joined to the index and the nearest candidate is selected within each row,
so they need no aggregation, and no shuffle at all if the index is small enough to broadcast. The index
grows with the area served, not with the number of positions.

Positions have ``latitude`` and ``longitude``. Stops have ``stop_id``, ``lat_stop`` and ``lon_stop``;
any other columns are passed through. Ties go to the lowest ``stop_id``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, struct, when

from kerbside.functions.geo import haversine_km, is_valid_position, haversine_term_sql
from kerbside.operators import grid
from kerbside.operators.grid import AXES
from kerbside.operators.joins import (
    broadcast_bounded,
    broadcast_if_small,
    checkpoint_with_size,
    with_pushdown_barrier,
    may_broadcast,
)
from kerbside.operators.sieve import KeyBloomFilter
from kerbside.scratch import checkpoint

CELL_KM = 0.2
# Each search tree level has boxes CELL_KM * 2**level wide, starting from the root (the whole globe).
_LEVELS = (grid.INDEX_BITS, 12, 9, 6, 3)
# Down to this depth boxes are over 100 km wide, so the globe has fewer than 100,000 of them.
_CROWN_DEPTH = 2
_UNROLLED = 8


def nearest_stop(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the nearest stop's columns and its distance ``km``, with no distance limit.

    All rows are preserved. The new columns are null if the position is invalid or no stop has a valid position.
    """
    indexed_df = _with_cell(positions, CELL_KM)
    cells = (
        _with_cell(positions.select("latitude", "longitude"), CELL_KM)
        .select("cell")
        .dropna()
        .distinct()
    )
    return _pick(
        indexed_df,
        broadcast_if_small(
            _collect_candidates_by_cell(
                _build_candidate_index(cells, _deduplicate_stops_by_position(stops))
            )
        ),
        "left",
    )


def flag_uncertain_matches(matched_df: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``in_doubt`` to the output of one ``nearest_stop`` search: false only if ``stops`` gives the same match.

    A row's stop already ranks ahead of the stops matched to all other rows. It remains the nearest if it is
    still a candidate for the row's cell and every other candidate for that cell is matched to some row.
    """
    indexed_df = matched_df.withColumn(
        "cell", grid.cell_of("latitude", "longitude", CELL_KM)
    )
    unique_stops = _deduplicate_stops_by_position(stops)
    stop = struct(*unique_stops.schema["stop"].dataType.names).alias("stop")
    matches = checkpoint(indexed_df.select("cell", stop).distinct()).filter(
        "cell IS NOT NULL"
    )
    candidates = checkpoint(
        _build_candidate_index(matches.select("cell").distinct(), unique_stops)
    )
    stop_keys = ["stop_id", "lat_stop", "lon_stop"]
    matched_stops = matches.select("stop.*").select(*stop_keys).distinct()
    ambiguous_df = matches.join(
        candidates.select("cell", "stop.*").join(matched_stops, stop_keys, "left_anti"),
        "cell",
        "left_semi",
    )
    stale_df = matches.join(candidates, ["cell", "stop"], "left_anti")
    return (
        KeyBloomFilter(ambiguous_df.union(stale_df).select("cell", "stop.stop_id"))
        .mark(indexed_df, "in_doubt")
        .drop("cell")
    )


class NearbyStops:
    """Nearest-stop search within a radius. The index depends only on the stops, so it is reusable across batches."""

    def __init__(self, stops: DataFrame, radius_km: float):
        self._cell_km = _cell_km(radius_km)
        self._is_near = col("km") <= radius_km
        stop_cells = grid.explode_to_cells(
            _deduplicate_stops_by_position(stops),
            "lat_stop",
            "lon_stop",
            radius_km,
            self._cell_km,
        )
        index, size_bytes = checkpoint_with_size(
            _collect_candidates_by_cell(stop_cells)
        )
        if may_broadcast(stops.sparkSession, size_bytes):
            self._index = broadcast(index)
            self._occupied = None
        else:
            self._index = index.hint("merge")
            self._occupied = KeyBloomFilter(index.select("cell"))

    def nearest(self, positions: DataFrame) -> DataFrame:
        """Return the rows of ``nearest_stop`` whose stop is within the radius."""
        indexed_df = _with_cell(positions, self._cell_km)
        prefiltered_df = (
            self._occupied.sift(indexed_df) if self._occupied else indexed_df
        )
        return _pick(prefiltered_df, self._index, "inner").filter(self._is_near)

    def nearest_or_null(self, positions: DataFrame) -> DataFrame:
        """Add the nearest ``stop_id`` and its distance ``km`` to every position; both are null beyond the radius."""
        matched_df = _pick(_with_cell(positions, self._cell_km), self._index, "left")
        match_cols = (
            when(self._is_near, col(name)).alias(name) for name in ("stop_id", "km")
        )
        return matched_df.select(*positions.columns, *match_cols)


def all_stops_within(
    positions: DataFrame, stops: DataFrame, radius_km: float
) -> DataFrame:
    """Join each position to every stop within ``radius_km``, not only the nearest."""
    cell_km = _cell_km(radius_km)
    valid_stops = with_pushdown_barrier(stops).filter(
        is_valid_position("lat_stop", "lon_stop")
    )
    index = broadcast_if_small(
        grid.explode_to_cells(valid_stops, "lat_stop", "lon_stop", radius_km, cell_km)
    )
    distance_km = haversine_km("latitude", "longitude", "lat_stop", "lon_stop")
    candidates = _with_cell(positions, cell_km).join(index, "cell").drop("cell")
    return candidates.withColumn("km", distance_km).filter(col("km") <= radius_km)


def _cell_km(radius_km: float) -> float:
    return max(3 * radius_km, grid.SMALLEST_CELL_KM)


def _with_cell(positions: DataFrame, cell_km: float) -> DataFrame:
    return with_pushdown_barrier(
        with_pushdown_barrier(positions).withColumn(
            "cell", grid.cell_of("latitude", "longitude", cell_km)
        )
    )


def _deduplicate_stops_by_position(stops: DataFrame) -> DataFrame:
    """Keep the ``stop`` with the lowest id at each valid position, since only that one can be selected."""
    stop = struct("stop_id", *(name for name in stops.columns if name != "stop_id"))
    valid_stops = with_pushdown_barrier(stops).filter(
        is_valid_position("lat_stop", "lon_stop")
    )
    return valid_stops.groupBy("lat_stop", "lon_stop").agg(F.min(stop).alias("stop"))


def _collect_candidates_by_cell(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("cell").agg(
        expr("sort_array(collect_list(stop)) AS candidates")
    )


def _pick(located: DataFrame, index: DataFrame, how: str) -> DataFrame:
    input_cols = [name for name in located.columns if name != "cell"]
    distance_km = haversine_km(
        "latitude", "longitude", "stop.lat_stop", "stop.lon_stop"
    )
    scored_df = located.join(index, "cell", how).withColumn(
        "_apart", _candidate_haversine_terms()
    )
    matches = scored_df.select(
        *input_cols,
        expr("candidates[array_position(_apart, array_min(_apart)) - 1] AS stop"),
    )
    return with_pushdown_barrier(matches).select(
        *input_cols, "stop.*", explode(array(distance_km)).alias("km")
    )


def _candidate_haversine_terms() -> Column:
    """Return the haversine terms used to rank the candidates by distance, in candidate order.

    Spark interprets lambdas but compiles plain expressions, so the common case of a short array is unrolled.
    """

    def term_sql(stop: str) -> str:
        return haversine_term_sql(
            "latitude", "longitude", f"{stop}.lat_stop", f"{stop}.lon_stop"
        )

    unrolled_terms = (
        f"IF({i} < size(candidates), {term_sql(f'candidates[{i}]')}, NULL)"
        for i in range(_UNROLLED)
    )
    return expr(f"""CASE WHEN size(candidates) = 1 THEN array(0D)
                 WHEN size(candidates) <= {_UNROLLED} THEN array({", ".join(unrolled_terms)})
                 ELSE transform(candidates, stop -> {term_sql("stop")}) END""")


def _build_candidate_index(cells: DataFrame, unique_stops: DataFrame) -> DataFrame:
    """Find each cell's candidate stops by branch and bound over a bounding box tree.

    A box is pruned once its distance from the cell's centre exceeds that of a known stop by more than
    the cell's diagonal: no position in the cell can then be nearer to anything in the box.
    """
    tree = broadcast_if_small(_build_spatial_tree(unique_stops))
    # Broadcast the top levels: nearly all cells share these few boxes, which would be hot keys in a shuffle join.
    top_levels = broadcast_bounded(
        tree.filter(f"parent % {2 ** _LEVELS[-1]} < {_CROWN_DEPTH}")
    )
    buffer_km = math.sqrt(3) * CELL_KM + grid.MARGIN_KM
    bbox_dist_sq = " + ".join(
        f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)"
        for axis in AXES
    )
    sample_dist_sq = " + ".join(f"pow(sample.{axis} - {axis}, 2)" for axis in AXES)
    cell_window = Window.partitionBy("cell")

    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frontier = (
        with_pushdown_barrier(cells)
        .repartition(num_partitions, "cell")
        .select("cell", *grid.cell_centre("cell", CELL_KM))
        .selectExpr("*", f"{_node_id_sql(0)} AS node", "double('Infinity') AS reach")
    )
    for depth in range(len(_LEVELS)):
        frontier = (
            frontier.selectExpr("cell", *AXES, "node AS parent", "reach")
            .join(top_levels if depth < _CROWN_DEPTH else tree, "parent")
            .selectExpr(
                "*",
                f"sqrt({bbox_dist_sq}) AS box_km",
                f"sqrt({sample_dist_sq}) AS sample_km",
            )
            .filter("box_km <= reach")
            .withColumn("reach", F.min("sample_km").over(cell_window) + buffer_km)
            .filter("box_km <= reach")
        )

    # A stop can be closer than the one nearest the centre only if their bisecting plane intersects the cell.
    l1_dist = " + ".join(f"abs(sample.{axis} - central.sample.{axis})" for axis in AXES)
    return (
        frontier.withColumn(
            "central", F.min(struct("sample_km", "sample")).over(cell_window)
        )
        .filter(
            f"pow(sample_km, 2) - pow(central.sample_km, 2) <= {CELL_KM}D * ({l1_dist}) + {grid.MARGIN_KM}D"
        )
        .select("cell", "stop")
    )


def _build_spatial_tree(unique_stops: DataFrame) -> DataFrame:
    """Build a tree of non-empty boxes, each with its bounds and one ``sample`` stop; the stops are the leaves."""
    coords_df = unique_stops.select(
        "stop",
        grid.cell_of("lat_stop", "lon_stop", CELL_KM).alias("cell"),
        *grid.cartesian_coordinates("lat_stop", "lon_stop"),
    )
    edges_sql = ", ".join(
        f"struct({_node_id_sql(depth - 1)} AS parent, {_node_id_sql(depth)} AS node)"
        for depth in range(1, len(_LEVELS))
    )
    boxes = (
        coords_df.selectExpr(*AXES, f"inline(array({edges_sql}))")
        .groupBy("parent", "node")
        .agg(
            *(expr(f"min({axis}) AS low_{axis}") for axis in AXES),
            *(expr(f"max({axis}) AS high_{axis}") for axis in AXES),
            expr("min(struct(x, y, z)) AS sample"),
        )
    )
    leaves = coords_df.selectExpr(
        f"{_node_id_sql(len(_LEVELS) - 1)} AS parent",
        *(f"{axis} AS {bound}_{axis}" for bound in ("low", "high") for axis in AXES),
        "struct(x, y, z) AS sample",
        "stop",
    )
    return boxes.unionByName(leaves, allowMissingColumns=True)


def _node_id_sql(depth: int) -> str:
    """Build SQL for the id of the ancestor of ``cell`` at ``depth``, storing the depth in the unused low bits."""
    return f"({grid.enclosing_cell_sql('cell', _LEVELS[depth])} | {depth})"
