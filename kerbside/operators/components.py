"""Connected components by iterative graph contraction.

Each task finds the components of its local edges and labels each one with its node of lowest random
rank. Each node then takes its lowest-ranked candidate label, and the edges are relabelled. Regardless
of partitioning, an iteration removes a quarter of the nodes in expectation (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020), so the number of iterations is logarithmic even for
one long chain. Local merging within tasks usually reduces it much further.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from kerbside.scratch import checkpoint_with_metrics, materialise_as_parquet

EDGES_PER_MERGE = 500_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (a, b) with the smallest node in its ``component``.

    Nodes are strings or integers. No task holds much more than ``edges_per_merge`` edges in memory.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    edges, metrics = checkpoint_with_metrics(edges.select("a", "b"), edges="count(*)")
    num_edges = metrics["edges"] or 0
    label_mappings = []
    for seed in itertools.count():
        candidates = (
            edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
            .hint("rebalance", 1 + 2 * num_edges // edges_per_merge, "a")
            .selectExpr(
                "a",
                "b",
                f"xxhash64({seed}, a) AS rank_a",
                f"xxhash64({seed}, b) AS rank_b",
            )
            .mapInArrow(
                lambda batches: _propose_labels(batches, edges_per_merge),
                f"node {node_type}, name {node_type}, rank bigint",
            )
        )
        labels = materialise_as_parquet(
            candidates.groupBy("node").agg(min_by("name", "rank").alias("name")),
            "components",
        )
        label_mappings.append(labels)
        relabelled_edges = edges.join(labels.toDF("a", "new_a"), "a").join(
            labels.toDF("b", "new_b"), "b"
        )
        remaining_edges = relabelled_edges.selectExpr(
            "new_a AS a", "new_b AS b"
        ).filter("a != b")
        edges = materialise_as_parquet(remaining_edges.distinct(), "edges")
        if not (num_edges := edges.count()):
            break

    final_labels = label_mappings.pop()
    for labels in reversed(label_mappings):
        joined = labels.join(final_labels.toDF("name", "later"), "name", "left")
        final_labels = joined.selectExpr("node", "coalesce(later, name) AS name")
    component_ids = final_labels.groupBy("name").agg(F.min("node").alias("component"))
    return final_labels.join(component_ids, "name").select("node", "component")


def min_component_labels(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using in-memory union-find on the edges (a, b)."""
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[a] != parents[b]
        a, b = parents[a[unmerged]], parents[b[unmerged]]
    return parents


def _propose_labels(
    batches: Iterator[pa.RecordBatch], edges_per_merge: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= edges_per_merge:
            yield _merge_edges(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _merge_edges(pa.Table.from_batches(buffer))


def _merge_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[codes], 2)
    label_indices = rank_order[min_component_labels(len(nodes), a, b)]
    return pa.record_batch(
        {
            "node": nodes.take(rank_order),
            "name": nodes.take(label_indices),
            "rank": ranks[label_indices],
        }
    )
