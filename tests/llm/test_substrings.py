import random
import re

import pytest

from kerbside.llm import queries
from kerbside.llm.substrings import assign_blocks, deduplicate_substrings
from tests.llm.support import (
    DOCS_SCHEMA,
    make_edge_case_docs,
    make_text,
    sample,
    get_sample_dir,
    sha256,
    with_extra_columns,
    make_words,
)
from tests.support import create_df, sort_rows, get_physical_plan, rows


def brute_force(docs, window=20):
    seen = set()
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        words, removed = tuple(match[0] for match in matches), set()
        for start in range(len(words) - window + 1):
            if words[start : start + window] in seen:
                removed.update(range(start, start + window))
            seen.add(words[start : start + window])
        starts = [matches[i].start() for i in sorted(removed) if i - 1 not in removed]
        ends = [matches[i].end() for i in sorted(removed) if i + 1 not in removed]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, deduped_text, len(words), len(removed), list(zip(starts, ends))


def make_repetitive_docs():
    rng = random.Random(0)
    passage = make_words("passage", 70)
    long_passage = make_words("long", 120_000)
    texts = [
        " ".join(passage[:19]),
        " ".join(passage[:20]),
        "\n\t".join(passage[:20]),
        " ".join(passage).upper(),
    ]
    texts += [
        "la " * 20,
        "la " * 21,
        "la " * 9000,
        "a b c " * 50,
        "b c a " * 9,
        " ".join(long_passage[5000:11_000]),
    ]
    for i in range(300):
        edited = [word if rng.random() > 0.02 else f"edit{i % 40}" for word in passage]
        texts.append(
            " ".join(
                [
                    *make_words(i % 90, i % 30),
                    *edited[rng.randrange(30) :],
                    make_text(-i, 9),
                ]
            )
        )
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_docs(), (None, " ".join(passage))]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 200_000, "copies_per_shard": 2}],
    ids=["usual", "tiny shards"],
)
def test_matches_brute_force(spark, sizes):
    docs = make_repetitive_docs()
    assert rows(
        deduplicate_substrings(create_df(spark, DOCS_SCHEMA, docs), **sizes)
    ) == sort_rows(brute_force(docs))


@pytest.mark.parametrize("window", [2, 11])
def test_matches_brute_force_on_highly_repetitive_text(spark, window):
    rng = random.Random(window)
    docs = [(i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(80)]
    actual = deduplicate_substrings(
        create_df(spark, DOCS_SCHEMA, docs),
        window,
        block_bytes=2000,
        copies_per_shard=8,
    )
    assert rows(actual) == sort_rows(brute_force(docs, window))


@pytest.mark.parametrize("doc_id", [150, None])
def test_heavily_duplicated_row_does_not_skew_blocks(spark, doc_id):
    other_docs = [
        (i, f"{make_text(i, 10)} {make_text('hot', 22)}") for i in range(1, 1200, 2)
    ]
    docs = other_docs + [(doc_id, make_text("hot", 50))] * 600
    blocks, n_blocks = assign_blocks(
        create_df(spark, DOCS_SCHEMA, docs), block_bytes=60_000, most_repeats=128
    )
    assert (
        n_blocks >= 10
        and max(n for _, n in blocks.groupBy("block").count().collect())
        < 2 * len(docs) / n_blocks
    )
    assert rows(
        deduplicate_substrings(create_df(spark, DOCS_SCHEMA, docs), block_bytes=60_000)
    ) == sort_rows(brute_force(docs))


def test_sharding_preserves_order_of_rows_with_duplicate_ids(spark):
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(1, f"{make_text(i % 20, 5)} {make_text('shared', 25)}") for i in range(60)],
    )
    assert rows(deduplicate_substrings(docs, copies_per_shard=8)) == rows(
        deduplicate_substrings(docs)
    )


def test_preserves_extra_columns(spark):
    actual = deduplicate_substrings(
        with_extra_columns(
            create_df(spark, DOCS_SCHEMA, [(1, "a  b")]), "block", "tie", "n_words"
        )
    )
    assert rows(actual) == [(1, "extra", "extra", "extra", "a b", 2, 0, [])]
    assert deduplicate_substrings(create_df(spark, DOCS_SCHEMA, [])).collect() == []


def test_repeated_passages_matches_brute_force_and_reuses_shuffle(spark):
    expected = brute_force(sample("documents", "doc_id", "text"))
    expected = [
        (doc_id, n_words, n_removed, sha256(text))
        for doc_id, text, n_words, n_removed, _ in expected
    ]
    actual = queries.repeated_passages(spark, get_sample_dir())
    assert rows(actual) == sort_rows(expected)
    assert (
        get_physical_plan(actual).split("Initial Plan")[0].count("ReusedExchange") == 2
    )
