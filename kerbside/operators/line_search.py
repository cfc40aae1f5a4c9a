"""Shortest paths from many origins over a network made of lines, such as routes or bus runs.

Relaxing one edge per Spark job takes as many jobs as the longest path has edges. Instead, each iteration
scans every line serving a newly improved stop to its end with a running minimum, so the number of
iterations scales with the number of transfers (based on Delling, Pajor and Werneck's RAPTOR, 2012).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbside.operators.joins import checkpoint_with_size
from kerbside.operators.resident import resident
from kerbside.scratch import checkpoint_with_metrics


def search_lines(
    origins: DataFrame,
    edges: DataFrame,
    board: str,
    alight: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the minimum ``cost`` at which each search reaches each ``stop_id``.

    ``origins`` has ``stop_id`` and an integer ``cost``; its other columns identify a search. ``edges`` has
    ``line``, ``position``, ``source`` and ``destination``, each edge starting where the previous one ends.
    A search uses only the edges that match it on the ``scope`` columns.

    ``board`` is SQL for the ``fare`` (boarding cost) at an edge's source when reached at ``cost``, or null if
    boarding is impossible. ``alight`` is SQL for the cost at an edge's destination, given the minimum ``fare``.
    """
    search_keys = [name for name in origins.columns if name not in ("stop_id", "cost")]
    edges, size_bytes = checkpoint_with_size(edges)
    window = (
        Window.partitionBy(*search_keys, "line")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fares = expr("map_from_entries(collect_list(struct(position, fare))) AS fares")
    min_fare = F.min(expr("try_element_at(fares, position)")).over(window)
    label_aggs = [
        expr("min(cost) AS cost"),
        expr("coalesce(min(cost) < min(IF(improved, NULL, cost)), true) AS improved"),
    ]

    labels = origins.selectExpr(
        *search_keys, "stop_id", "bigint(cost) AS cost", "true AS improved"
    )
    with (
        resident(edges, size_bytes, [*scope, "source"]) as by_source,
        resident(edges.drop(*scope), size_bytes, ["line"]) as by_line,
    ):
        while True:
            labels, metrics = checkpoint_with_metrics(
                labels, improved="count_if(improved)"
            )
            if not metrics["improved"]:
                return labels.drop("improved")
            boardings = (
                by_source.join(
                    by_source.alongside(
                        labels.filter("improved").withColumnRenamed("stop_id", "source")
                    )
                )
                .selectExpr(*search_keys, "line", "position", f"{board} AS fare")
                .filter("fare IS NOT NULL")
            )
            candidate_labels = (
                by_line.join(
                    by_line.alongside(boardings)
                    .groupBy(*search_keys, "line")
                    .agg(fares)
                )
                .withColumn("fare", min_fare)
                .filter("fare IS NOT NULL")
                .selectExpr(
                    *search_keys,
                    "destination AS stop_id",
                    f"{alight} AS cost",
                    "true AS improved",
                )
            )
            prev_labels = labels.selectExpr(
                *search_keys, "stop_id", "cost", "false AS improved"
            )
            labels = (
                prev_labels.union(candidate_labels)
                .groupBy(*search_keys, "stop_id")
                .agg(*label_aggs)
            )
