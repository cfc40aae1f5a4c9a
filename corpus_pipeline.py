"""Prepares a corpus for training: drops toxic, duplicate and contaminated documents, redacts PII and tokenizes.

Each stage takes the SparkSession, the previous stage's output and the corpus directory. Every stage except
the last preserves its input columns. Documents with null or empty text pass through and produce no tokens,
unless the labels mark such texts as toxic. Documents are not dropped for having a null id.
Texts are never truncated. Extra columns are preserved regardless of name, and empty input produces empty
output. Duplicate rows are kept or dropped together, except that the near-duplicate stage keeps only one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from kerbside.llm import decontamination, pii, queries, toxicity
from kerbside.llm.near_duplicates import JaccardJoin
from kerbside.scratch import materialise_as_parquet
from kerbside.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a classifier trained on the corpus labels."""
    scored_df = toxicity.score(
        _packed(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("score") < queries.TOXIC_FROM).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return JaccardJoin(docs).representatives()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    flagged_df = decontamination.find_contamination(
        _packed(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("doc.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed."""
    redacted = pii.redact_pii("text")
    n_chars = when(redacted != col("text"), length(redacted)).otherwise(col("n_chars"))
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its ``token_ids``, token count, and digests of the tokens and decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline", args.local), args.corpus).write.parquet(
        args.output
    )


def _packed(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``text``, so operator outputs cannot overwrite its columns."""
    return docs.select(struct("*").alias("doc"), "text")


if __name__ == "__main__":
    main()
