"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import hashlib
import os
import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
SYLLABLES = "ka lo mi ne ru sa ti vo ße ña ét ün".split()


def get_sample_dir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sample(table_name, *columns, scale="sf0.01"):
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def make_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 7))) for _ in range(num_words)
    ]


def make_text(seed, num_words):
    return " ".join(make_words(seed, num_words))


def make_edge_case_docs():
    """Return documents covering nulls, empty and very long texts, a duplicate row, and an ID with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, make_text("long", 120_000)),
        (9005, "x" * 300_000),
        (9006, make_text("twice", 60)),
        (9006, make_text("twice", 60)),
        (9007, make_text("one", 60)),
        (9007, make_text("other", 60)),
        (None, make_text("nameless", 60)),
        (None, None),
        (-3, "😀\u00a0é\0İΣ 日本語\r\n"),
    ]


def with_extra_columns(df, *names):
    """Add constant columns with the given names, plus one whose name needs quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "odd.name")))


def write_corpus(spark, data_dir, **tables):
    for name, (schema, records) in tables.items():
        create_df(spark, schema, records).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
