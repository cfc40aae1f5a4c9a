"""Extracts the main text of web pages with a site style tree.

Based on Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003). The pages of
a host are merged into one tree. Nodes that vary across pages, in their child tag sequence (*presentation*)
or their text (*content*), have high entropy and are important; repeated nodes are template boilerplate.

The tree is a DataFrame built from aggregated counts, so even a very large host is spread over many tasks.
Pages with the same branches share a *layout*, and each layout is classified once.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.batches import columns_except, chunked_udf, with_struct_fields
from kerbside.llm.dom import ARTICLE, FURNITURE, PLAIN, Outline
from kerbside.llm.urls import url_host
from kerbside.operators.joins import broadcast_if_small
from kerbside.scratch import materialise_as_parquet

# The share of a node's importance that comes from its subtree rather than its own presentation.
_ATTENUATION = 0.9
_OUTLINE_SCHEMA = """
    branches array<struct<path: bigint, parent: int, role: tinyint>>,
    styles array<string>,
    blocks array<struct<branch: int, text: string>>"""


def extract_text(
    pages: DataFrame, threshold: float = 0.6, trust_markup: bool = True
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, and add the length in code points as ``n_chars``.

    A branch is removed if neither it nor any descendant reaches ``threshold`` times the importance of
    the page's main content node. Entropy cannot detect user comments, or any boilerplate on a single-page
    host. So with ``trust_markup``, elements marked up as menus, adverts, comments or similar get zero
    importance, and a branch of an ``article`` is only subject to the threshold if it appears in at least
    half of the articles at that path.

    Character references are decoded, whitespace and ``<br>`` within a block collapse to one space, and blocks
    are joined with newlines. Null html gives empty text. A page whose ``url`` has no host is treated as its
    own site. Pages are parsed in full, and duplicate rows are preserved and counted separately. Existing
    result columns are overwritten, and empty input returns no rows.
    """
    passthrough = struct(*columns_except(pages, ["html", "text", "n_chars"]))
    site_key = when(url_host("url") != "", xxhash64(url_host("url"))).otherwise(
        xxhash64("html")
    )
    outlines = with_struct_fields(
        pages.select(passthrough.alias("page"), site_key.alias("site"), "html"),
        chunked_udf(_parse_outlines, _OUTLINE_SCHEMA)("html"),
    ).withColumn("layout", xxhash64("site", "branches"))

    fingerprints = materialise_as_parquet(_fingerprints(outlines), "page-fingerprints")
    classify_udf = chunked_udf(
        partial(_classify_layouts, threshold, trust_markup), "kept array<boolean>"
    )
    keep_masks = with_struct_fields(
        _layouts(fingerprints, style_tree(fingerprints)), classify_udf("nodes")
    ).drop("nodes")
    text_expr = (
        "array_join(filter(blocks, block -> kept[block.branch]).text, '\\n') AS text"
    )
    cleaned = outlines.join(
        broadcast_if_small(keep_masks), ["site", "layout"], "left"
    ).selectExpr("page.*", text_expr)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def style_tree(fingerprints: DataFrame) -> DataFrame:
    """Compute ``pages``, mean ``chars``, and ``presentation`` and ``content`` importance per ``site`` and ``path``.

    Both importance scores are entropies, normalised to 1 when all pages differ and near 0 when many pages
    agree. Text blocks are weighted by length.
    """
    feature_counts = (
        fingerprints.selectExpr("site", "inline(features)")
        .groupBy("site", "path", "feature", "chars")
        .agg(count("*").alias("holders"))
    )
    n_pages = "sum(holders) FILTER (WHERE chars = 0)"
    total_chars = "sum(holders * chars)"
    return feature_counts.groupBy("site", "path").agg(
        expr(f"{n_pages} AS pages"),
        expr(f"{total_chars} / {n_pages} AS chars"),
        expr(
            f"1 - sum(holders * ln(holders)) FILTER (WHERE chars = 0) / {n_pages} / ln(1 + {n_pages}) AS presentation"
        ),
        expr(
            f"1 - sum(holders * chars * ln(holders)) / greatest({total_chars}, 1) / ln(1 + {n_pages}) AS content"
        ),
    )


def _fingerprints(outlines: DataFrame) -> DataFrame:
    """Reduce each page to deduplicated hashes of its branch styles (with ``chars`` = 0) and text blocks."""
    style_features = """zip_with(branches, styles, (branch, style) ->
        struct(branch.path AS path, xxhash64(style) AS feature, 0 AS chars))"""
    block_features = """transform(blocks, block ->
        struct(branches[block.branch].path AS path, xxhash64(block.text) AS feature, length(block.text) AS chars))"""
    features = f"sort_array(concat({style_features}, {block_features}))"
    deduplicated = f"transform(array({features}), every -> filter(every, (one, i) -> NOT one <=> get(every, i - 1)))[0]"
    return outlines.selectExpr(
        "site", "layout", "branches", f"{deduplicated} AS features"
    )


def _layouts(fingerprints: DataFrame, tree: DataFrame) -> DataFrame:
    """Collect each layout's style tree ``nodes`` in branch order. The list is bounded by one page's branch count."""
    node = struct(
        "place",
        "branch.parent",
        "branch.role",
        "pages",
        "chars",
        "presentation",
        "content",
    )
    return (
        fingerprints.selectExpr(
            "site", "layout", "posexplode(branches) AS (place, branch)"
        )
        .distinct()
        .withColumn("path", col("branch.path"))
        .join(broadcast_if_small(tree), ["site", "path"])
        .groupBy("site", "layout")
        .agg(sort_array(collect_list(node)).alias("nodes"))
    )


def _parse_outlines(pages: pa.Array) -> dict:
    outlines = [Outline(markup or "") for markup in pages.to_pylist()]
    return {
        "branches": [
            [(branch.path, branch.parent, branch.role) for branch in page.branches]
            for page in outlines
        ],
        "styles": [
            [" ".join(branch.children) for branch in page.branches] for page in outlines
        ],
        "blocks": [page.blocks for page in outlines],
    }


def _classify_layouts(threshold: float, trust_markup: bool, layouts: pa.Array) -> dict:
    return {
        "kept": [
            _branch_keep_mask(nodes, threshold, trust_markup)
            for nodes in layouts.to_pylist()
        ]
    }


def _branch_keep_mask(
    nodes: list[dict], threshold: float, trust_markup: bool
) -> list[bool]:
    for node in nodes:
        parent = nodes[node["parent"]]
        role = node["role"] if trust_markup else PLAIN
        node["furniture"] = role == FURNITURE or parent.get("furniture", False)
        node["articles"] = (
            node["pages"] if role == ARTICLE else parent.get("articles", 0)
        )
        node["protected"] = role == ARTICLE or 2 * node["pages"] < node["articles"]
        node["weight"] = 0 if node["furniture"] else node["chars"]
        node["mass"], node["peak"] = node["weight"] * node["content"], 0
    main_node = max(nodes, key=lambda node: node["mass"])

    for node in reversed(nodes):
        avg_score = node["mass"] / node["weight"] if node["weight"] else 0
        node["importance"] = (
            (1 - _ATTENUATION) * node["presentation"] + _ATTENUATION * avg_score
            if avg_score
            else 0
        )
        node["peak"] = max(node["peak"], node["importance"])
        if (parent := nodes[node["parent"]]) is not node:
            parent["weight"] += node["weight"]
            parent["mass"] += node["weight"] * node["importance"]
            parent["peak"] = max(parent["peak"], node["peak"])

    min_importance = threshold * main_node["importance"]
    return [
        node["peak"] > 0 and (node["peak"] >= min_importance or node["protected"])
        for node in nodes
    ]
