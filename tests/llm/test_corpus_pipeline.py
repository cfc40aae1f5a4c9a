import struct

import corpus_pipeline
from kerbside.llm import queries
from kerbside.scratch import materialise_as_parquet
from tests.llm.support import (
    make_edge_case_docs,
    make_text,
    with_extra_columns,
    write_corpus,
)
from tests.llm.test_tokenization import load_reference_tokenizer
from tests.support import sort_rows, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS = "doc_id bigint, toxic int"
ITEMS = "item_id bigint, text string"
# The insult and the email address are synthetic test data.
INSULT = " you grublord "
ADDRESS = "jo@mail.example.com"


def test_each_stage_produces_expected_output(spark, tmp_path):
    labelled_docs = [(i, make_text(i, 40) + INSULT * (i % 5 == 0)) for i in range(200)]
    injected_docs = [
        (300, make_text("rude", 40) + INSULT),
        (301, make_text("rude", 40)),
        (302, make_text("rude", 41)),
        (303, make_text(303, 100) + " " + make_text("item", 15)),
        (304, make_text(304, 400) + " " + make_text("item", 15)),
        (305, f"write to {ADDRESS}"),
    ]
    documents = [
        (*doc, None, "web", doc[1] and len(doc[1]) or None)
        for doc in labelled_docs + injected_docs + make_edge_case_docs()
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=(DOCUMENTS_SCHEMA, documents),
        labels=(LABELS, [(i, int(i % 5 == 0)) for i in range(200)]),
        benchmark=(ITEMS, [(1, make_text("item", 20))]),
    )
    docs_df = with_extra_columns(
        queries.read_table(spark, data_dir, "documents"),
        "score",
        "contaminated",
        "doc",
        "n_tokens",
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = [doc[0] for doc in documents]
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        cleaning_stages, [[*range(0, 200, 5), 300], [302, 9006], [303], []], strict=True
    ):
        docs_df = materialise_as_parquet(stage(spark, docs_df, data_dir), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes and rows(
            docs_df.select("doc_id")
        ) == sort_rows(zip(expected_ids))
    assert rows(docs_df.filter("doc_id = 305").select("text", "n_chars")) == [
        ("write to <EMAIL>", 16)
    ]

    tokenizer = load_reference_tokenizer(queries.VOCABULARY)
    encoded_docs = (
        (doc.doc_id, tokenizer.encode(doc.text or "").ids) for doc in docs_df.collect()
    )
    expected = [
        (doc_id, struct.pack(f"<{len(tokens)}I", *tokens))
        for doc_id, tokens in encoded_docs
    ]
    assert rows(
        tokenize(spark, docs_df, data_dir).select("doc_id", "token_ids")
    ) == sort_rows(expected)


def test_empty_tables(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=(DOCUMENTS_SCHEMA, []),
        labels=(LABELS, []),
        benchmark=(ITEMS, []),
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
