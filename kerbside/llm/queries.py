"""Run each operator on a corpus: a directory of ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.

Each query returns a report with one row per document or page. Long outputs are reported as hex SHA-256
digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from kerbside.llm import (
    decontamination,
    extraction,
    pii,
    quality,
    substrings,
    tokenization,
    toxicity,
    urls,
    warc,
)
from kerbside.llm.near_duplicates import JaccardJoin
from kerbside.scratch import make_scratch_path

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)
VOCABULARY = "word_bpe_49k.json"
TOXIC_FROM = 0.3

_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives in the shared scratch directory and report the records read back."""
    archives = warc.write_archives(
        read_table(spark, sf_dir, "pages"), make_scratch_path(spark, "warc")
    )
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to language models trained on rule matches."""
    return urls.filter_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, sf_dir, "documents")).drop("token_ids")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality filters."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(read_table(spark, sf_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the kinds that are always reported."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.find_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    return toxicity.score(docs, train_toxicity_model(spark, sf_dir)).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXIC_FROM}D) AS predicted",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words substring deduplication removes per document, with a digest of the remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    deduplicated = substrings.deduplicate_substrings(docs)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count."""
    return JaccardJoin(read_table(spark, sf_dir, "documents")).classes()


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extraction.extract_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a quarter of the ids."""
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {_HELD_OUT}")
    return toxicity.train(
        toxicity.labelled_texts(read_table(spark, sf_dir, "documents"), labels)
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize the documents with ``VOCABULARY`` and add digests of the token ids and decoded text."""
    return tokenization.round_trip(
        docs, tokenization.Tokenizer.load(VOCABULARY)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )
