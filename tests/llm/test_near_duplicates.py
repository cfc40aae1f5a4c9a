import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import queries
from kerbside.llm.minhash import Signatures, Similarity
from kerbside.llm.near_duplicates import JaccardJoin
from tests.llm.support import (
    DOCS_SCHEMA,
    make_edge_case_docs,
    make_text,
    sample,
    get_sample_dir,
    with_extra_columns,
    make_words,
)
from tests.support import assert_same_rows, create_df, sort_rows, rows


def split(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()))


def brute_force(docs):
    """Return the expected near-duplicate classes and pairs. ``docs`` must be sorted by ID."""
    doc_words = [split(text) for _, text in docs]
    shingles = [
        {hash(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}
        for words in doc_words
    ]
    first_indices = [
        doc_words.index(words) if words else i for i, words in enumerate(doc_words)
    ]
    roots, degrees, pairs = list(range(len(docs))), [0] * len(docs), []
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * (overlap := len(shingles[a] & shingles[b]))
            >= 4 * (min_size + max_size)
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            roots = [
                min(roots[a], roots[b]) if root in (roots[a], roots[b]) else root
                for root in roots
            ]
            if (first_indices[a], first_indices[b]) == (a, b):
                pairs.append(
                    (docs[a][0], docs[b][0], overlap / (min_size + max_size - overlap))
                )
    return [
        (doc[0], docs[root][0], docs[first][0], degree)
        for doc, root, first, degree in zip(docs, roots, first_indices, degrees)
    ], pairs


def make_near_duplicate_docs():
    rng = random.Random(0)
    base_words = make_words("base", 150)
    chain_words = make_words("drift", 400)
    texts = [
        "Two words",
        "two\n WORDS",
        "two words more",
        "la " * 6,
        "la " * 60,
        make_text("long", 110_000),
    ]
    texts += [make_text("edge", num_words) for num_words in (104, 84, 83)] + [
        make_text("copy", 40)
    ] * 50
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(word if rng.random() > 0.012 else f"e{i}" for word in base_words)
        for i in range(120)
    ]
    texts += [make_text("shared", 60) + " " + make_text(i, i % 50) for i in range(100)]
    rng.shuffle(texts)
    return sorted(
        [*enumerate(texts), *make_edge_case_docs(), (None, make_text("copy", 40))],
        key=lambda d: (d[0] is None, d[0] or 0),
    )


@pytest.mark.parametrize("block_size", [512, 16])
def test_matches_brute_force(spark, shuffling_spark, block_size):
    docs = make_near_duplicate_docs()
    expected_classes, expected_pairs = brute_force(docs)
    docs_df = with_extra_columns(
        create_df(spark if block_size == 512 else shuffling_spark, DOCS_SCHEMA, docs),
        "tie",
        "key",
        "node",
    )
    join = JaccardJoin(docs_df, block_size=block_size)
    assert rows(join.classes()) == sort_rows(expected_classes)
    assert_same_rows(join.pairs().collect(), expected_pairs)
    representatives = {
        doc
        for doc, (doc_id, class_id, *_) in zip(docs, expected_classes)
        if doc_id == class_id
    }
    assert rows(join.representatives()) == sort_rows(
        (*doc, *["extra"] * 4) for doc in representatives
    )


def test_links_dense_cluster_without_pairwise_comparison(spark):
    join = JaccardJoin(
        create_df(
            spark,
            DOCS_SCHEMA,
            [(i, f"{make_text('form', 200)} no. {i}") for i in range(3000)],
        )
    )
    assert join._plausible(join._cores(0.9)).isEmpty()
    assert rows(join.classes()) == [(i, 0, i, 2999) for i in range(3000)]


def test_classes_match_brute_force_on_sample_data(spark):
    expected_classes, _ = brute_force(sorted(sample("documents", "doc_id", "text")))
    assert rows(queries.similar_documents(spark, get_sample_dir())) == sort_rows(
        expected_classes
    )


def test_prunes_pairs_exactly_when_posterior_is_below_tolerance():
    similarity = Similarity()
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(num_matches, num_compared):
        density = grid**num_matches * (1 - grid) ** (num_compared - num_matches)
        return density[grid >= similarity.threshold].sum() / density.sum()

    for num_compared, min_matches in similarity.least_matches().items():
        assert (
            compute_posterior(min_matches - 1, num_compared)
            < similarity.tolerance
            <= compute_posterior(min_matches, num_compared)
        )


@pytest.mark.parametrize(("shared_shingles", "share_kept"), [(80, 1), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_shingles, share_kept
):
    similarity, num_pairs = Similarity(), 1000
    texts = [
        make_text(seed, length)
        for seed in range(num_pairs)
        for length in (104, shared_shingles + 4)
    ]
    signatures = Signatures(
        pa.array(similarity.sketch(pa.array(texts))["signature"]),
        similarity.least_matches(),
    )
    candidates = signatures.plausible(
        2 * np.arange(num_pairs), 2 * np.arange(num_pairs) + 1
    )
    assert (
        len(candidates[0])
        == len(signatures.sharing_a_band(*candidates, similarity.band_values)[0])
        == share_kept * num_pairs
    )
