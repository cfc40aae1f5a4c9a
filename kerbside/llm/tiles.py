"""Blocked pairwise text comparison that bounds task size and avoids shuffling pairs.

Nodes are partitioned into *blocks*, and a *tile* is a pair of blocks (possibly the same block twice).
Each row assigns a ``node`` from block ``own`` to the tile formed with block ``other``. Nodes that share
a ``core`` are already known to be linked and are not compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from kerbside.llm.arrays import concat_ranges, run_offsets, slice_by_weight
from kerbside.llm.batches import (
    batch_maker,
    to_list_array,
    map_batches,
    rebatch_by_group,
)
from kerbside.llm.minhash import Signatures, Similarity, jaccard
from kerbside.operators.components import min_component_labels

_TILE_KEYS = ["low", "high"]
_PAIRS_PER_BATCH = 1 << 14


class TileComparison:
    """Compare nodes within tiles. Pruning requires a ``signature`` column; verification also requires ``text``."""

    def __init__(self, similarity: Similarity):
        self._similarity = similarity
        self._band_values = similarity.band_values
        self._least_matches = similarity.least_matches()

    def prune(self, df: DataFrame) -> DataFrame:
        """Return the tiles in which each node has a candidate match, using the ``block`` column for block ids."""
        candidates_df = _map_tiles(
            df,
            "signature",
            self._prune,
            "node bigint, own bigint, others array<bigint>",
        )
        # A node matches mostly the same blocks in each of its buckets, so deduplicate the lists before exploding.
        merged_df = candidates_df.groupBy("node", "own").agg(
            expr("array_distinct(flatten(collect_set(others))) AS others")
        )
        return merged_df.selectExpr("node", "own", "explode(others) AS other")

    def count_links(self, df: DataFrame, threshold: float) -> DataFrame:
        """Return each linked ``node`` per tile, its component ``root``, and its neighbours' total ``copies`` as ``links``."""
        return _map_tiles(
            df,
            "text",
            partial(self._count_links, threshold),
            "node bigint, root bigint, links bigint",
        )

    def list_links(self, df: DataFrame) -> DataFrame:
        return _map_tiles(
            df,
            "text",
            self._list_links,
            "doc_id_a bigint, doc_id_b bigint, jaccard double",
        )

    def _prune(self, batch: pa.RecordBatch) -> dict:
        signatures = Signatures(batch["signature"], self._least_matches)
        block_ids, block_idx = np.unique(batch["block"].to_numpy(), return_inverse=True)
        has_candidate = np.zeros((len(batch), len(block_ids)), bool)
        for a, b in _iter_pair_indexes(batch):
            needs_check = ~(
                has_candidate[a, block_idx[b]] & has_candidate[b, block_idx[a]]
            )
            a, b = signatures.plausible(a[needs_check], b[needs_check])
            has_candidate[a, block_idx[b]] = has_candidate[b, block_idx[a]] = True
        row_idx, other_idx = np.nonzero(has_candidate)
        offsets = run_offsets(row_idx)
        row_idx = row_idx[offsets[:-1]]
        return {
            "node": batch["node"].take(row_idx),
            "own": block_ids[block_idx[row_idx]],
            "others": to_list_array(offsets, block_ids[other_idx]),
        }

    def _count_links(self, threshold: float, batch: pa.RecordBatch) -> dict:
        a, b, _ = self._verified(batch, threshold)
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = (
            np.bincount(a, copies[b], len(batch))
            + np.bincount(b, copies[a], len(batch))
        ).astype(np.int64)
        linked_idx = np.flatnonzero(link_counts)
        root_idx = min_component_labels(len(batch), a, b)
        return {
            "node": nodes[linked_idx],
            "root": nodes[root_idx[linked_idx]],
            "links": link_counts[linked_idx],
        }

    def _list_links(self, batch: pa.RecordBatch) -> dict:
        a, b, similarities = self._verified(batch, self._similarity.threshold)
        doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        a, b = np.where(doc_ids[a] <= doc_ids[b], [a, b], [b, a])
        return {
            "doc_id_a": batch["doc_id"].take(a),
            "doc_id_b": batch["doc_id"].take(b),
            "jaccard": similarities,
        }

    def _verified(
        self, batch: pa.RecordBatch, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indexes and exact Jaccard similarity of the candidate pairs that meet ``threshold``."""
        signatures = Signatures(batch["signature"], self._least_matches)
        candidate_pairs = np.concatenate(
            [signatures.plausible(a, b) for a, b in _iter_pair_indexes(batch)], axis=1
        )
        a, b = signatures.sharing_a_band(*candidate_pairs, self._band_values)
        shingle_sets = self._similarity.shingle_sets(batch["text"])
        similarities = np.zeros(len(a))
        for start, stop in pairwise(
            run_offsets(*(batch[name].to_numpy() for name in _TILE_KEYS))
        ):
            tile_slice = slice(*np.searchsorted(a, [start, stop]))
            similarities[tile_slice] = jaccard(
                shingle_sets[start:stop], a[tile_slice] - start, b[tile_slice] - start
            )
        is_similar = similarities >= threshold
        return a[is_similar], b[is_similar], similarities[is_similar]


def _map_tiles(
    df: DataFrame,
    payload_column: str,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, with each tile's lower block sorted first.

    The partition count is fixed because a tile's compute cost is not proportional to its size in bytes.
    """
    make_batch = batch_maker(schema)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            make_batch(**func(batch))
            for batch in rebatch_by_group(batches, _TILE_KEYS, payload_column)
        )

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = df.withColumns(
        {"low": least("own", "other"), "high": greatest("own", "other")}
    ).drop("other")
    sorted_df = keyed_df.repartition(num_partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "own"
    )
    return map_batches(sorted_df, compare_tiles, schema)


def _iter_pair_indexes(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs in order, across each tile's two blocks or within its single block."""
    low, high, own, core = (
        batch[name].to_numpy() for name in (*_TILE_KEYS, "own", "core")
    )
    tile_offsets = run_offsets(low, high)
    block_offsets = run_offsets(low, high, own)
    row_idx = np.arange(len(batch))
    pair_starts = np.where(
        low == high, row_idx + 1, np.repeat(block_offsets[1:], np.diff(block_offsets))
    )
    pair_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - pair_starts
    for chunk in slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
        a = np.repeat(row_idx[chunk], pair_counts[chunk])
        b = concat_ranges(pair_starts[chunk], pair_counts[chunk])
        different_core = core[a] != core[b]
        yield a[different_core], b[different_core]
