"""A toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and bigrams" (2012). The n-grams of all labelled texts are hashed
and counted per class. Discriminative n-grams become features: the square root of their frequency in a
text, times their log-count ratio. Logistic regression then fits the feature weights. Using
length-normalised frequency rather than presence keeps long non-toxic texts from accumulating chance matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from kerbside.llm.arrays import GOLDEN_RATIO_64, run_offsets
from kerbside.llm.batches import (
    batch_maker,
    to_list_array,
    map_batches,
    chunk_slices,
    chunked_udf,
    release_memory,
    with_struct_fields,
)
from kerbside.operators.joins import broadcast_if_small
from kerbside.scratch import materialise_as_parquet

# The hash table size bounds the data collected or broadcast, regardless of the number of texts.
_BUCKET_BITS = 21
_BUCKETS = 1 << _BUCKET_BITS
_STRIPES = 512
# Frequencies are per thousand characters, and damped for short texts of about a sentence or two.
_RATE_CHARS, _DAMPING_CHARS = 1000, 200
_CHARS_PER_BATCH = 1 << 16
_COUNTS = "stripe int, counts array<int>"
_EXAMPLES_SCHEMA = StructType().add("label", "double").add("features", VectorUDT())


@dataclass(frozen=True)
class ToxicityModel:
    orders: tuple[int, ...]
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int = 500_000
) -> DataFrame:
    """Join document ``text`` to ``toxic`` labels on ``doc_id``. Conflicting labels resolve to toxic.

    If more than ``max_labels`` ids are labelled, about that many are sampled by hash. This bounds
    the training cost and allows the labels to be broadcast.
    """
    deduped_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_df = deduped_df.where(
        pmod(xxhash64("doc_id"), max(deduped_df.count(), 1)) < max_labels
    )
    return docs.select("doc_id", "text").join(broadcast_if_small(sampled_df), "doc_id")


def train(
    labelled_df: DataFrame,
    label: str = "toxic",
    orders: Sequence[int] = (3, 5, 7),
    max_features: int = 8192,
    min_g_statistic: float = 10.83,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Fit a model on the full ``text`` of every row whose ``label`` is 0 or 1; other rows are ignored.

    A feature needs a G statistic of at least ``min_g_statistic`` (p = 0.001 by default) and must rank
    in the top ``max_features``. ``penalty`` is the precision of the Gaussian prior on the weights.
    If no features are selected, as with single-class or empty input, the model predicts the smoothed
    fraction of toxic rows, which is 0.1 for empty input.
    """
    examples_df = materialise_as_parquet(
        labelled_df.selectExpr("text", f"try_cast(`{label}` AS double) AS label").where(
            "label IN (0, 1)"
        ),
        "labelled",
    )
    num_rows, num_toxic = examples_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    orders = tuple(orders)
    buckets, log_ratios = _select_discriminative_ngrams(
        _class_counts(examples_df, orders), max_features, min_g_statistic
    )
    release_memory()
    nb_model = ToxicityModel(
        orders,
        buckets,
        log_ratios,
        math.log((num_toxic + 0.1) / (num_rows - num_toxic + 0.9)),
    )
    if not len(buckets):
        return nb_model
    features_df = map_batches(
        examples_df,
        partial(_vectorize_batches, nb_model, list(to_arrow_type(VectorUDT()))),
        _EXAMPLES_SCHEMA,
    )
    lr_model = LogisticRegression(
        regParam=penalty / num_rows, standardization=False, maxIter=40, tol=1e-4
    ).fit(features_df)
    return replace(
        nb_model,
        weights=log_ratios * lr_model.coefficients.toArray(),
        intercept=lr_model.intercept,
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic.

    Null or empty text is scored from the intercept alone. All rows are preserved, including duplicates.
    An existing ``score`` column is overwritten, and empty input returns an empty DataFrame.
    """
    return with_struct_fields(
        docs,
        chunked_udf(_score_toxicity, "score double", partial(_FeatureExtractor, model))(
            "text"
        ),
    )


class _FeatureExtractor:
    """Extract a model's weighted features from texts as sparse (row, column, value) arrays in row order."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._used = np.zeros(_BUCKETS, bool)
        self._used[model.buckets] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_idx, buckets, counts = _ngram_counts(texts, self.model.orders, self._used)
        col_idx = np.searchsorted(self.model.buckets, buckets)
        text_lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        return (
            row_idx,
            col_idx,
            np.sqrt(_RATE_CHARS * counts / (text_lengths[row_idx] + _DAMPING_CHARS))
            * self.model.weights[col_idx],
        )


def _ngram_counts(
    texts: pa.Array, orders: Sequence[int], bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count lowercased n-grams per text and hash bucket, optionally filtered by ``bucket_mask``."""
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_idx = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    key_chunks = []
    for start in range(0, len(code_points), _CHARS_PER_BATCH):
        chunk = slice(start, start + _CHARS_PER_BATCH + max(orders) - 1)
        chunk_codes = code_points[chunk].astype(np.uint64)
        chunk_rows = row_idx[chunk]
        hashes = np.ones(len(chunk_codes) + 1, np.uint64)
        for order in range(1, max(orders) + 1):
            hashes = (hashes[:-1] + chunk_codes[order - 1 :]) * GOLDEN_RATIO_64
            if order in orders:
                buckets = (hashes[:_CHARS_PER_BATCH] >> (64 - _BUCKET_BITS)).view(
                    np.int64
                )
                positions = (
                    np.arange(len(buckets))
                    if bucket_mask is None
                    else np.flatnonzero(bucket_mask.take(buckets))
                )
                positions = positions[
                    chunk_rows[positions] == chunk_rows[positions + order - 1]
                ]
                key_chunks.append(
                    chunk_rows[positions].astype(np.int64) << _BUCKET_BITS
                    | buckets[positions]
                )
    keys = np.sort(np.concatenate(key_chunks))
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    return keys >> _BUCKET_BITS, keys & (_BUCKETS - 1), np.diff(offsets)


def _class_counts(examples_df: DataFrame, orders: Sequence[int]) -> np.ndarray:
    """Compute document frequency per class and bucket. Tasks emit partial counts, which are summed by stripe."""
    make_batch = batch_maker(_COUNTS)

    def split_into_stripes(table: np.ndarray) -> pa.RecordBatch:
        table = table.reshape(_STRIPES, -1)
        nonempty_idx = np.flatnonzero(table.any(axis=1))
        return make_batch(
            stripe=nonempty_idx,
            counts=to_list_array(
                np.arange(len(nonempty_idx) + 1) * table.shape[1],
                table[nonempty_idx].ravel(),
            ),
        )

    def count_ngrams(batches):
        table = np.zeros(2 * _BUCKETS, np.int32)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                row_idx, buckets, _ = _ngram_counts(batch["text"][chunk], orders)
                labels = batch["label"][chunk].to_numpy().astype(np.int64)
                np.add.at(table, labels[row_idx] * _BUCKETS + buckets, np.int32(1))
        yield split_into_stripes(table)

    def sum_stripes(batches):
        totals = {}
        for batch in batches:
            for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                totals[stripe] = totals.get(stripe, 0) + counts.values.to_numpy()
        yield make_batch(stripe=list(totals), counts=list(totals.values()))

    partial_counts_df = map_batches(examples_df, count_ngrams, _COUNTS).repartition(
        "stripe"
    )
    stripe_totals = map_batches(partial_counts_df, sum_stripes, _COUNTS).toArrow()
    table = np.zeros(2 * _BUCKETS, np.int32).reshape(_STRIPES, -1)
    table[stripe_totals["stripe"].to_numpy()] = (
        pc.list_flatten(stripe_totals["counts"]).to_numpy().reshape(-1, table.shape[1])
    )
    return table.reshape(2, _BUCKETS)


def _select_discriminative_ngrams(
    counts: np.ndarray, max_features: int, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select the most discriminative buckets by G-test and return them with their log-count ratios."""
    if not counts.any(axis=1).all():
        return np.empty(0, np.int64), np.empty(0)
    observed_buckets = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, observed_buckets]
    class_proportions = counts.sum(axis=1, keepdims=True) / counts.sum()
    g_statistic = 2 * (
        counts
        * np.log(np.maximum(counts, 1) / (class_proportions * counts.sum(axis=0)))
    ).sum(axis=0)
    top_idx = np.argsort(-g_statistic, kind="stable")[:max_features]
    top_idx = np.sort(top_idx[g_statistic[top_idx] >= min_g_statistic])
    # Two pseudo-counts, split by class proportion, shrink the ratios of rare n-grams towards zero.
    log_non_toxic, log_toxic = np.log(counts[:, top_idx] / class_proportions + 2)
    return observed_buckets[top_idx], log_toxic - log_non_toxic


def _vectorize_batches(
    model: ToxicityModel,
    vector_fields: list[pa.Field],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    extractor = _FeatureExtractor(model)
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            labels = batch["label"][chunk]
            row_idx, col_idx, values = extractor(batch["text"][chunk])
            offsets = np.searchsorted(row_idx, np.arange(len(labels) + 1))
            sparse_type = np.zeros(len(labels), np.int8)
            vector_size = np.full(len(labels), len(model.buckets), np.int32)
            columns = [
                sparse_type,
                vector_size,
                to_list_array(offsets, col_idx.astype(np.int32)),
                to_list_array(offsets, values),
            ]
            field_arrays = [
                pa.array(column).cast(field.type)
                for column, field in zip(columns, vector_fields)
            ]
            vectors = pa.StructArray.from_arrays(field_arrays, fields=vector_fields)
            yield pa.record_batch({"label": labels, "features": vectors})


def _score_toxicity(features: _FeatureExtractor, texts: pa.Array) -> dict:
    row_idx, _, values = features(texts)
    margin = np.bincount(row_idx, values, len(texts)) + features.model.intercept
    return {"score": np.exp(-np.logaddexp(0, -margin))}
