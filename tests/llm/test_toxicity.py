import zlib

import numpy as np
import pytest

from kerbside.llm import queries, toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    make_edge_case_docs,
    make_text,
    sample,
    get_sample_dir,
    with_extra_columns,
    write_corpus,
)
from tests.support import create_df, rows

LABELLED_SCHEMA = "text string, toxic int"
# Synthetic insult that marks a test document as toxic.
INSULT = " you grublord "


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_labelled_texts(count):
    return [
        (make_text(i, 40) + INSULT * (i % 5 == 0), int(i % 5 == 0))
        for i in range(count)
    ]


def test_precision_and_recall_on_held_out_sample(spark):
    labels = dict(sample("labels", "doc_id", "toxic", scale="sf0.1"))
    actual = queries.toxicity_scores(spark, get_sample_dir("sf0.1")).collect()
    assert len(actual) == len(sample("documents", "doc_id", scale="sf0.1"))
    for row in actual:
        assert (
            row.held_out == held_out(row.doc_id)
            and 0 <= row.score <= 1
            and row.predicted == (row.score >= 0.3)
        )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in actual
        if row.held_out and row.doc_id in labels
    ]
    y_pred, y_true = np.array(predictions_and_labels, bool).T
    assert y_true[y_pred].mean() > 0.9 and y_pred[y_true].mean() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [(i, make_text(i, 40) + INSULT * held_out(i)) for i in range(200)]
    labels = [(i, int(held_out(i))) for i in range(200)] + [(0, None), (None, 1)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=(DOCS_SCHEMA, docs),
        labels=("doc_id bigint, toxic int", labels),
    )
    assert not any(
        row.predicted for row in queries.toxicity_scores(spark, corpus_dir).collect()
    )


def test_labels_are_downsampled_only_above_max_labels(spark):
    docs = create_df(
        spark, DOCS_SCHEMA, [(doc_id, "") for doc_id in (None, *range(2000))]
    )
    labels = create_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, 0) for doc_id in range(2000)] + [(7, 1), (None, 1)],
    )
    actual = toxicity.labelled_texts(
        docs, with_extra_columns(labels, "text"), max_labels=2000
    )
    assert rows(actual.groupBy("toxic").count()) == [(0, 1999), (1, 1)]
    assert toxicity.labelled_texts(
        docs, labels, max_labels=500
    ).count() == pytest.approx(500, rel=0.15)


def test_training_and_scoring_handle_edge_cases(spark):
    labelled = [
        *make_labelled_texts(200),
        *((text, 0) for _, text in make_edge_case_docs()),
        (INSULT, None),
        (INSULT, 7),
    ]
    model = toxicity.train(
        with_extra_columns(
            create_df(spark, LABELLED_SCHEMA, labelled), "label", "features"
        )
    )
    long_text = make_text("late", 30_000)
    docs = [
        *make_edge_case_docs(),
        (1, "YOU GRUBLORD"),
        (2, long_text + INSULT * 1000),
        (3, long_text),
    ]
    actual = rows(
        toxicity.score(
            with_extra_columns(create_df(spark, DOCS_SCHEMA, docs), "score"), model
        ).select("doc_id", "score")
    )
    assert len(actual) == len(docs) and all(0 <= score <= 1 for _, score in actual)
    assert [doc_id for doc_id, score in actual if score >= queries.TOXIC_FROM] == [1, 2]
    assert dict(actual)[9001] == dict(actual)[9002]
    assert toxicity.score(create_df(spark, DOCS_SCHEMA, []), model).collect() == []


@pytest.mark.parametrize(
    ("labelled", "share"), [([], 0.1), ([("a b c", 0)] * 9, 0.01), ([(None, 1)], 0.55)]
)
def test_score_falls_back_to_class_prior_with_fewer_than_two_classes(
    spark, labelled, share
):
    model = toxicity.train(create_df(spark, LABELLED_SCHEMA, labelled))
    assert toxicity.score(
        create_df(spark, DOCS_SCHEMA, [(1, INSULT)]), model
    ).first().score == pytest.approx(share)
