"""A self-join of documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

Based on Satuluri and Parthasarathy, "Bayesian locality sensitive hashing" (2012), using the variant with
exact verification.

1. Exact duplicates, which have the same words, are collapsed into one *node*.
2. Nodes whose MinHash signatures match in a band share a *bucket* and become candidates. Signatures are
   compared incrementally, and a pair is pruned once it is unlikely to reach the threshold.
3. Text is fetched only for nodes with a remaining pair, and those pairs are verified on their shingles.

Steps 2 and 3 run in ``tiles``, so a skewed bucket is spread over many tasks without dropping candidates.
A large group of near-duplicates is first verified against its most central node. Nodes close enough to it
form a *core*, whose pairs need no comparison, so only the rest (the *fringe*) costs more than linear time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from kerbside.llm.batches import chunked_udf, with_struct_fields
from kerbside.llm.minhash import SKETCH_SCHEMA, VALUE_BYTES, Similarity
from kerbside.llm.tiles import TileComparison
from kerbside.operators.components import connected_components
from kerbside.operators.joins import broadcast_if_small
from kerbside.scratch import materialise_as_parquet

# When sizing blocks, a text takes one slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 512


class JaccardJoin:
    """A similarity self-join that links near-duplicate documents (an integer ``doc_id`` and a ``text``).

    A text that is null or has no words matches nothing. Every row is a document, so repeated rows count
    as exact duplicates. Documents are ordered by id, nulls last, with the text hash as a tiebreaker.
    Texts are compared in full, other columns are ignored regardless of name, and empty input returns no rows.
    ``block_size`` limits the work per task.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity | None = None,
        block_size: int = 512,
    ):
        self._docs = docs
        self._similarity = similarity or Similarity()
        self._block_size = block_size
        self._compare = TileComparison(self._similarity)

    def classes(self) -> DataFrame:
        """Cluster the documents, returning one row per document with only these columns.

        - ``doc_id``
        - ``class_id``: the first document in its connected component, possibly itself.
        - ``copy_of``: the first document with the same words, possibly itself.
        - ``n_links``: the number of other documents similar to it, including exact duplicates.
        """
        # By the triangle inequality, all texts within half the threshold's Jaccard distance of a centre are linked.
        members = self._members(closeness=(1 + self._similarity.threshold) / 2)
        return members.selectExpr(
            "doc_id", "head.doc_id AS class_id", "first.doc_id AS copy_of", "n_links"
        )

    def pairs(self) -> DataFrame:
        """Return similar pairs of distinct texts, keyed by ``copy_of``: ``doc_id_a``, ``doc_id_b`` and ``jaccard``.

        Unlike ``classes``, this is quadratic in the size of a group of near-duplicates.
        """
        return self._compare.list_links(
            self._plausible(
                self._candidates.selectExpr("node", "node AS core").limit(0)
            )
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping the original row of the first document in each cluster."""
        duplicates = materialise_as_parquet(
            self._members(closeness=self._similarity.threshold)
            .filter("n_links > 0")
            .groupBy(
                "doc_id",
                "tie",
                expr("doc_id <=> head.doc_id AND tie = head.tie AS stays"),
            )
            .count()
            .filter("NOT stays OR count > 1"),
            "duplicates",
        )
        deduped = _join_docs_to_keys(
            self._docs, duplicates.filter("stays"), "left_semi"
        ).dropDuplicates(["doc_id", "text"])
        return _join_docs_to_keys(self._docs, duplicates, "left_anti").union(deduped)

    @cached_property
    def _sketches(self) -> DataFrame:
        keyed_docs = self._docs.selectExpr(
            "bigint(doc_id) AS doc_id", "xxhash64(text) AS tie", "text"
        )
        sketches = with_struct_fields(
            keyed_docs, chunked_udf(self._similarity.sketch, SKETCH_SCHEMA)("text")
        ).drop("text")
        sort_key = expr("struct(doc_id IS NULL AS unnamed, doc_id, tie)")
        return materialise_as_parquet(sketches, "sketches").withColumn("rank", sort_key)

    @cached_property
    def _nodes(self) -> DataFrame:
        nodes = (
            self._sketches.filter("size > 0")
            .groupBy("digest", "size", "signature")
            .agg(F.min("rank").alias("first"), count("*").alias("copies"))
        )
        return materialise_as_parquet(
            nodes.withColumn("node", monotonically_increasing_id()), "nodes"
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """The nodes that share an LSH bucket, with those ``buckets`` and the minimum node id in them as ``family``.

        Near-duplicates usually share a family, so blocking by family keeps them in few tiles.
        """
        band_bytes = self._similarity.band_values * VALUE_BYTES
        band_starts = range(
            1, self._similarity.hashes * VALUE_BYTES - band_bytes + 2, band_bytes
        )
        bucket_keys = [
            xxhash64(lit(start), substring("signature", start, band_bytes))
            for start in band_starts
        ]
        bands = self._nodes.select("node", explode(array(*bucket_keys)).alias("bucket"))
        buckets = bands.groupBy("bucket").agg(
            count("*").alias("nodes"), F.min("node").alias("least")
        )
        return materialise_as_parquet(
            bands.join(broadcast_if_small(buckets.filter("nodes > 1")), "bucket")
            .groupBy("node")
            .agg(
                collect_list(struct("bucket", "nodes")).alias("buckets"),
                F.min("least").alias("family"),
            )
            .join(self._nodes.select("node", "size", "signature"), "node"),
            "candidates",
        )

    @cached_property
    def _large_families(self) -> DataFrame:
        """The families that need multiple ``blocks``. The ``centre`` is the node with the largest total bucket size."""
        families = self._candidates.groupBy("family").agg(
            expr(
                f"ceil(sum(ceil(size / {_SHINGLES_PER_SLOT})) / {self._block_size}) AS blocks"
            ),
            expr(
                "max(struct(aggregate(buckets.nodes, 0L, (sum, n) -> sum + n), node)).node AS centre"
            ),
        )
        return broadcast_if_small(families.filter("blocks > 1"))

    def _cores(self, closeness: float) -> DataFrame:
        """Map each ``node`` to its family's centre, as ``core``, if their similarity is at least ``closeness``."""
        members = self._candidates.join(self._large_families, "family").selectExpr(
            "node", "centre", "blocks"
        )
        if self._large_families.isEmpty():
            return members.selectExpr("node", "centre AS core").limit(0)
        # The centre gets its own block, numbered -1.
        centre_tiles = members.selectExpr(
            "node",
            "centre",
            "IF(node = centre, -1, pmod(xxhash64(node), blocks)) AS own",
            "explode(IF(node = centre, sequence(0, blocks - 1), array(-1))) AS other",
        ).selectExpr(
            "node",
            "node AS core",
            "xxhash64(centre, own) AS own",
            "xxhash64(centre, other) AS other",
        )
        matches = self._compare.count_links(self._with_texts(centre_tiles), closeness)
        return materialise_as_parquet(
            members.join(matches, "node", "left_semi").selectExpr(
                "node", "centre AS core"
            ),
            "cores",
        )

    def _plausible(self, cores: DataFrame) -> DataFrame:
        """Return each node with its text, once per tile in which it still has a candidate pair after pruning."""
        core = coalesce("core", "node").alias("core")
        block = expr(
            "xxhash64(family, core, pmod(xxhash64(node), coalesce(blocks, 1))) AS block"
        )
        members = (
            self._candidates.join(self._large_families, "family", "left")
            .join(cores, "node", "left")
            .select(
                "node",
                "signature",
                block,
                core,
                col("core").isNotNull().alias("in_core"),
                inline("buckets"),
            )
        )
        candidates = self._compare.prune(self._bucket_tiles(members)).join(
            cores, "node", "left"
        )
        return self._with_texts(
            materialise_as_parquet(
                candidates.select("node", core, "own", "other"), "tiles"
            )
        )

    def _bucket_tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition each bucket into blocks and pair the blocks into tiles.

        Blocks of the bucket's largest core are numbered last and are not compared with each other.
        """
        largest_cores = (
            members.filter("in_core")
            .groupBy("bucket", "core")
            .count()
            .groupBy("bucket")
            .agg(F.max(struct("count", "core")).alias("largest"))
        )
        in_largest_core = "core <=> largest.core"
        with_block_counts = members.join(
            broadcast_if_small(largest_cores), "bucket", "left"
        ).selectExpr(
            "*",
            f"ceil((nodes - nvl(largest.count, 0)) / {self._block_size}) AS fringe",
            f"ceil(nvl(largest.count, 0) / {self._block_size}) AS inner",
        )
        return with_block_counts.filter("fringe > 0").selectExpr(
            "node",
            "signature",
            "block",
            "core",
            f"xxhash64(bucket, IF({in_largest_core}, fringe + pmod(hash(node), inner), pmod(hash(node), fringe))) AS own",
            f"""explode(transform(sequence(0, IF({in_largest_core}, fringe, fringe + inner) - 1),
                                  number -> xxhash64(bucket, number))) AS other""",
        )

    def _with_texts(self, df: DataFrame) -> DataFrame:
        nodes = self._nodes.join(df, "node", "left_semi").select(
            "node", "first.*", "copies", "signature"
        )
        texts = _join_docs_to_keys(
            self._docs.select("doc_id", "text"), nodes, "inner", "node"
        ).select("node", "text")
        return (
            texts.dropDuplicates(["node"])
            .join(nodes.drop("unnamed", "tie"), "node")
            .join(df, "node")
        )

    def _members(self, closeness: float) -> DataFrame:
        """Return each document with the ``first`` of its exact duplicates, its cluster ``head``, and ``n_links``.

        All pairs within a core are counted as links without being compared.
        """
        cores = self._cores(closeness)
        core_nodes = cores.join(self._nodes.select("node", "copies"), "node")
        core_sizes = broadcast_if_small(
            core_nodes.groupBy("core").agg(F.sum("copies").alias("size"))
        )
        implied_links = core_nodes.join(core_sizes, "core").selectExpr(
            "node", "core AS root", "size - copies AS links"
        )
        verified_links = self._compare.count_links(
            self._plausible(cores), self._similarity.threshold
        )
        links = materialise_as_parquet(verified_links.union(implied_links), "links")
        linked_nodes = materialise_as_parquet(
            connected_components(
                links.selectExpr("node AS a", "root AS b").filter("a != b").distinct()
            )
            .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node")
            .join(self._nodes.select("node", "digest", "first"), "node"),
            "linked",
        )
        heads = broadcast_if_small(
            linked_nodes.groupBy("component").agg(F.min("first").alias("head"))
        )
        exact_dups = self._nodes.filter("copies > 1").select(
            "digest", "first", "copies"
        )
        all_dups = (
            linked_nodes.join(heads, "component")
            .select("digest", "head", "links")
            .join(exact_dups, "digest", "full")
        )
        return self._sketches.join(
            broadcast_if_small(all_dups), "digest", "left"
        ).selectExpr(
            "doc_id",
            "tie",
            "coalesce(first, rank) AS first",
            "coalesce(head, first, rank) AS head",
            "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
        )


def _join_docs_to_keys(
    docs: DataFrame, keys: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join documents to ``keys`` on ``doc_id`` (null-safe) and ``tie``, the hash of the text."""
    keys = broadcast_if_small(keys.selectExpr("doc_id AS key", "tie", *extra_cols))
    return docs.join(
        keys,
        docs["doc_id"].eqNullSafe(keys["key"])
        & (xxhash64(docs["text"]) == keys["tie"]),
        how,
    )
