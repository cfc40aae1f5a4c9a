import re
from collections import Counter

import numpy as np
import pytest

from kerbside.llm import outliers, quality, queries
from tests.llm.support import (
    make_edge_case_docs,
    make_text,
    sample,
    get_sample_dir,
    with_extra_columns,
    make_words,
)
from tests.support import create_df, sort_rows, get_physical_plan, rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(doc_id, text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_and_base_rules_match_brute_force(spark):
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        *(" ".join(unique_words[:count]) for count in (1, 2, 3, 49, 50)),
        *(" ".join(unique_words[:count] + unique_words[:25]) for count in (75, 74)),
        "a a a a",
        "a b c a b c! a b c\x01 a b\tc 1 a b c 10",
        "x\n\n \n \nx\nx \nx\r\n\u00a0\n\u00a0\n#*$%&|<>@ 😀",
        "la " * 100_000,
    ]
    docs = [*enumerate(texts), *make_edge_case_docs()]
    input_df = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, docs), "words", "n_words", "x", "kept"
    )
    actual = quality.evaluate_quality(input_df)
    assert rows(actual.select(BASE_COLUMNS)) == sort_rows(
        brute_force(*doc) for doc in docs
    )
    assert all(
        row.distance is None and row.kept != row.base_failed for row in actual.collect()
    )
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(quality.text_statistics(input_df))
    )


def test_empty_table(spark):
    assert (
        quality.evaluate_quality(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
    )


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0.1], [0, 0.1, 0.5]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 6000)
    strata = {1: inliers, 2: np.vstack([inliers, rng.normal([6, -3, 3], 1, (3000, 3))])}
    points = [
        (stratum, vector)
        for stratum, vectors in strata.items()
        for vector in vectors.tolist()
    ]
    estimates = outliers.robust_estimates(
        create_df(spark, "stratum bigint, x array<double>", points), [1e-3] * 3
    ).collect()
    assert len(estimates) == 2
    for estimate in estimates:
        assert estimate.centre == pytest.approx([1, 2, 3], abs=0.1)
        assert np.linalg.inv(np.reshape(estimate.precision, (3, 3))) == pytest.approx(
            covariance, rel=0.15, abs=0.08
        )


def test_chi_square_quantiles_match_reference_values():
    actual = [
        outliers.chi_square_quantile(*args)
        for args in [(0.95, 1), (0.975, 6), (0.999, 5)]
    ]
    assert actual == pytest.approx([3.841, 14.449, 20.515], abs=1e-3)


def test_outlier_detection_is_stratified_by_language_and_source(shuffling_spark):
    docs = [(i, make_text(i, 80), "en", "prose") for i in range(100)]
    docs += [(100 + i, make_text(i, 80).upper(), "en", None) for i in range(100)]
    docs += [(200 + i, make_text(i, 80), None, f"small {i}") for i in range(70)]
    docs += [(300 + i, make_text(i, 80), "de", "large") for i in range(60)]
    outlier_docs = [
        (1000, make_text(1000, 80).upper(), "en", "prose"),
        (1001, " ".join(f"{word}###" for word in make_words(1001, 80)), "en", "prose"),
        (1002, make_text(1002, 80), "en", None),
        (1003, make_text(1003, 80).upper(), None, "small 0"),
        (1005, make_text(1005, 80).upper(), "de", "tiny"),
    ]
    singleton_doc = (1004, make_text(1004, 80).upper(), "fr", "prose")
    actual = quality.evaluate_quality(
        create_df(
            shuffling_spark, DOCUMENTS_SCHEMA, [*docs, *outlier_docs, singleton_doc]
        )
    )
    assert rows(actual.filter("NOT kept").select("doc_id")) == [
        doc[:1] for doc in outlier_docs
    ]


def test_quality_verdicts_agree_with_sample_labels(spark):
    actual = queries.quality_verdicts(spark, get_sample_dir()).collect()
    expected = [brute_force(*doc) for doc in sample("documents", "doc_id", "text")]
    assert sort_rows(row[: len(BASE_COLUMNS)] for row in actual) == sort_rows(expected)
    labels = dict(sample("labels", "doc_id", "quality"))
    predictions_and_labels = [
        (row.kept, labels[row.doc_id])
        for row in actual
        if not row.base_failed and row.doc_id in labels
    ]
    is_kept, is_high_quality = np.array(predictions_and_labels, bool).T
    assert (
        is_kept[is_high_quality].mean() > 0.98
        and is_kept[~is_high_quality].mean() < 0.1
    )
