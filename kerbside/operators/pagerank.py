"""Weighted PageRank with a proven bound on every score's relative error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbside.operators.joins import checkpoint_with_size
from kerbside.operators.resident import resident
from kerbside.scratch import checkpoint_with_metrics

_ITERATIONS_PER_CHECKPOINT = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in ``edges`` (source, destination, weight). Scores sum to 1.

    Iterates x = (1 - damping) + damping * P'x. Dangling nodes teleport uniformly like all other nodes,
    which only scales x, so the final normalisation accounts for them. If no entry changed by more
    than c in an iteration, each has a relative error of at most c / (1 - damping).
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    nodes = edges.selectExpr("explode(array(source, destination)) AS node").distinct()
    # Zero-weight self-loops preserve each node and its previous score in every iteration.
    transitions, size_bytes = checkpoint_with_size(
        edges.join(out_weights, "source")
        .selectExpr(
            "source AS node",
            "destination",
            f"{damping}D * weight / total AS share",
            "false AS stays",
        )
        .unionByName(
            nodes.selectExpr(
                "node", "node AS destination", "0D AS share", "true AS stays"
            )
        )
    )
    target_node = col("destination").alias("node")
    aggs = [
        expr(f"{1 - damping}D + sum(score * share) AS score"),
        expr("max(IF(stays, score, NULL)) AS before"),
    ]

    with resident(transitions, size_bytes, ["node"]) as by_node:
        scores = nodes.selectExpr("node", "1D AS score")
        while True:
            scores = by_node.alongside(scores)
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                contributions = by_node.join(scores).select(
                    target_node, "score", "share", "stays"
                )
                scores = by_node.alongside(contributions).groupBy("node").agg(*aggs)
            scores, metrics = checkpoint_with_metrics(
                scores, change="max(abs(score - before))", total="sum(score)"
            )
            error_bound = (metrics["change"] or 0) / (1 - damping)
            if 2 * error_bound <= tolerance * (1 - error_bound):
                return scores.select(
                    "node", (col("score") / (metrics["total"] or 1.0)).alias("score")
                )
