import random
import re

import pytest

from kerbside.llm import queries
from kerbside.llm.decontamination import find_contamination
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

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = make_words("question", 30)
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:18])),
    (10, "Short, Answer!"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
    (6, "again again"),
    (6, "again again"),
]
DOCS_QUOTING_BENCHMARK = [
    (1, "😀 Préface: " + ",\n".join(QUESTION[3:20]) + " – fin"),
    (2, " ".join(QUESTION[:12])),
    (3, " ".join(QUESTION[12:24])),
    (4, make_text(4, 38) + " SHORT_answer"),
    (5, make_text(5, 39) + " short answer"),
    (6, "ashort answer, short answers, short\u00a0answer, short"),
    (7, "answer. Nameless item again again again"),
]


def find_words_with_offsets(text):
    matches = re.finditer(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    return [(match[0], *match.span()) for match in matches]


def brute_force(docs, benchmark, window=13):
    ngram_index = {}
    for item_id, text in benchmark:
        words = tuple(word for word, *_ in find_words_with_offsets(text))
        for start in range(max(1, len(words) - window + 1) if words else 0):
            ngram_index.setdefault(words[start : start + window], set()).add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in docs:
        word_spans = find_words_with_offsets(text)
        words, hit_positions, item_ids = (
            tuple(word for word, *_ in word_spans),
            set(),
            set(),
        )
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        starts = [
            word_spans[i][1]
            for i in sorted(hit_positions)
            if i - 1 not in hit_positions
        ]
        ends = [
            word_spans[i][2]
            for i in sorted(hit_positions)
            if i + 1 not in hit_positions
        ]
        yield doc_id, len(words), len(hit_positions), sorted(item_ids), list(
            zip(starts, ends)
        ), 0 < len(words) <= 20 * len(hit_positions)


@pytest.mark.parametrize(
    "max_states", [3_000_000, 900, 150], ids=["one automaton", "a small one", "several"]
)
def test_matches_brute_force(spark, max_states):
    docs = DOCS_QUOTING_BENCHMARK + make_edge_case_docs()
    docs_df = with_extra_columns(
        create_df(spark, DOCS_SCHEMA, docs), "n_hit", "hit_words", "doc"
    )
    actual = find_contamination(
        docs_df, create_df(spark, ITEMS_SCHEMA, BENCHMARK), max_states=max_states
    )
    assert actual.columns[:5] == ["doc_id", "text", "hit_words", "doc", "odd.name"]
    actual = rows(actual.select("doc_id", *actual.columns[5:]))
    assert actual == sort_rows(brute_force(docs, BENCHMARK))
    assert [row[0] for row in actual if row[-1]] == [1, 4, 7]


@pytest.mark.parametrize("window", [1, 2, 4, 7, 13])
def test_finds_all_ngrams_among_many_partial_matches(spark, window):
    rng = random.Random(window)

    def make_docs(lengths):
        return [
            (i, " ".join(rng.choices(["à", "àà"], k=length)))
            for i, length in enumerate(lengths)
        ]

    benchmark = make_docs([(window + 1) // 2, window, window + 1, 2 * window, 45])
    docs = make_docs([*range(60)] * 5)
    actual = find_contamination(
        create_df(spark, DOCS_SCHEMA, docs),
        create_df(spark, ITEMS_SCHEMA, benchmark),
        window=window,
    )
    assert rows(actual.drop("text")) == sort_rows(brute_force(docs, benchmark, window))


def test_one_megabyte_benchmark_uses_single_scan(spark):
    benchmark = [(i, make_text(i, 50)) for i in range(2000)]
    assert sum(len(text.encode()) for _, text in benchmark) > 1_000_000
    docs = [
        (start, " ".join(make_words(start, 50)[start : start + 13]))
        for start in range(40)
    ]
    actual = find_contamination(
        create_df(spark, DOCS_SCHEMA, docs), create_df(spark, ITEMS_SCHEMA, benchmark)
    )
    assert rows(actual.drop("text")) == sort_rows(brute_force(docs, benchmark))
    assert actual.inputFiles() == []


def test_matches_questions_and_answers_separately(spark):
    benchmark = create_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "Who was it?", "Ada King")],
    )
    actual = find_contamination(
        create_df(spark, DOCS_SCHEMA, [(1, "é Ada  KING.")]),
        benchmark,
        parts=["question", "answer"],
    )
    assert rows(actual.select("items", "spans")) == [(["q"], [(2, 11)])]
    assert "Exchange" not in get_physical_plan(actual)


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_df(spark, DOCS_SCHEMA, []), create_df(spark, ITEMS_SCHEMA, BENCHMARK)
        ).collect()
        == []
    )
    actual = find_contamination(
        create_df(spark, DOCS_SCHEMA, DOCS_QUOTING_BENCHMARK),
        create_df(spark, ITEMS_SCHEMA, []),
    )
    assert rows(actual.drop("text")) == sort_rows(
        brute_force(DOCS_QUOTING_BENCHMARK, [])
    )


def test_report_matches_brute_force_on_sample_data(spark):
    expected = brute_force(
        sample("documents", "doc_id", "text"), sample("benchmark", "item_id", "text")
    )
    expected = [
        (*counts, len(item_ids), sha256(",".join(item_ids)), is_contaminated)
        for *counts, item_ids, _, is_contaminated in expected
    ]
    assert rows(queries.benchmark_contamination(spark, get_sample_dir())) == sort_rows(
        expected
    )
    assert any(row[-1] for row in expected)
