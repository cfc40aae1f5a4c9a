"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import random
import re

from kerbside.llm import pii, queries
from tests.llm.support import (
    DOCS_SCHEMA,
    make_edge_case_docs,
    sample,
    sha256,
    with_extra_columns,
    write_corpus,
)
from tests.support import create_df, sort_rows, rows


def extract_digits(span):
    return [int(character) for character in span if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda span: 12 <= len(extract_digits(span)) <= 19
        and passes_luhn(extract_digits(span)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}
REDACTION_CASES = {
    "😀 write to jo.81@mail.example.com.": "😀 write to <EMAIL>.",
    "10.0.0.255 and 10.0.0.256": "<IP> and 10.0.0.256",
    "order 4111 1111 1111 1111, 4111 1111 1111 1112": "order <CARD>, 4111 1111 1111 1112",
    "+1 (955) 555-0791, +1 555": "<PHONE>, +1 555",
    "me@10.0.0.1 here": "<EMAIL> here",
    "GB82WEST12345698765432, GB83WEST12345698765432": "<IBAN>, GB83WEST12345698765432",
    "BE68 5390 0754 7034 EUR": "<IBAN> EUR",
    "at 2001:db8::1, at 12:30:45, std::abs": "at <IPV6>, at 12:30:45, std::abs",
    "it is 123-45-6789": "it is <SSN>",
    "serial 123-45-6789": "serial 123-45-6789",
    "SSN 666-45-6789": "SSN 666-45-6789",
    "SIN: 046 454 286": "SIN: <SIN>",
    "SIN: 046 454 287": "SIN: 046 454 287",
    "just 046 454 286": "just 046 454 286",
    "943 476 5919 (NHS)": "<NHS> (NHS)",
    "12345678Z or 12345678A": "<DNI> or 12345678A",
    "Call (955) 555-0791.": "Call <LOCAL_PHONE>.",
    "We made 955 555 0791": "We made 955 555 0791",
    "": "",
    None: None,
}


def build_reference_report(doc_id, text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    formatted_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
    )
    return (
        doc_id,
        *(sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES),
        sha256(formatted_spans),
        formatted_spans,
    )


def test_base_pii_kinds_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"a@@...--  ++()é\n",
        "0",
        "00",
        "12",
        "255",
        "256",
        "4111",
        "1111",
        "1.2.",
        "x.y",
        " order ",
    ]
    fuzz_docs = [(-i, "".join(rng.choices(fragments, k=60))) for i in range(1, 6000)]
    docs = [
        *fuzz_docs,
        *sample("documents", "doc_id", "text"),
        *((None, text) for text in REDACTION_CASES),
    ]
    actual = queries.personal_data(
        spark, write_corpus(spark, tmp_path, documents=(DOCS_SCHEMA, docs))
    ).collect()
    base_report = [
        (
            *row[:-1],
            ",".join(
                s for s in row.spans.split(",") if s.split(":")[0] in REFERENCE_RULES
            ),
        )
        for row in actual
    ]
    assert sort_rows(base_report) == sort_rows(
        build_reference_report(*doc) for doc in docs
    )
    assert all(
        sum(row[col_index] for row in actual if (row.doc_id or 0) < 0) > 10
        for col_index in range(1, 5)
    )
    assert "iban:0:22" in {row.spans for row in actual}


def test_redaction_uses_checksums_and_context(spark):
    actual = create_df(spark, "text string", zip(REDACTION_CASES)).select(
        "text", pii.redact_pii("text")
    )
    assert dict(actual.collect()) == REDACTION_CASES


def test_context_adjusts_confidence_score(spark):
    docs = enumerate(
        f"{prefix} 4111111111111111"
        for prefix in ("invoice", "so", "Visa", "Visa" + " so" * 30)
    )
    actual = pii.find_pii(create_df(spark, DOCS_SCHEMA, docs)).selectExpr(
        "doc_id", "pii[0].score"
    )
    assert rows(actual) == [(0, 0.6), (1, 0.8), (2, 1.0), (3, 0.8)]


def test_handles_edge_cases_and_long_repetitive_texts(spark):
    repetitive_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "+1" * 150_000,
        "a@" * 150_000,
        "a" * 300_000 + " @b.c",
        "1:" * 150_000,
    ]
    docs = [
        *make_edge_case_docs(),
        *enumerate(repetitive_texts),
        (7, "0" * 9000 + "1.2.3.4"),
        (8, "a" * 300_000 + "@b" + ".c" * 50_000),
    ]
    actual = pii.find_pii(
        with_extra_columns(create_df(spark, DOCS_SCHEMA, docs), "pii")
    ).selectExpr("doc_id", "pii.kind")
    assert rows(actual) == sort_rows(
        (doc_id, {7: ["ip"], 8: ["email"]}.get(doc_id, [])) for doc_id, _ in docs
    )
    assert pii.find_pii(create_df(spark, DOCS_SCHEMA, [])).collect() == []
