"""Rule-based URL filtering that falls back to the likelihood ratio of two character language models.

One model is trained on accepted URLs and the other on rejected URLs. Each is a variable-order Markov
model that predicts a character from the longest known context, interpolated with shorter contexts by
Witten-Bell smoothing. The per-character log-likelihood ratio is calibrated into a rejection probability
by isotonic regression on held-out URLs.

Both models are stored in one table of all observed n-grams, which grows with the corpus. The table is
broadcast if it fits the session's broadcast limit; otherwise each block of URLs is joined to the rows
it needs. Both strategies produce the same scores.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from kerbside.llm.arrays import concat_ranges
from kerbside.llm.batches import (
    batch_maker,
    columns_except,
    flatten_bytes,
    map_batches,
    chunk_slices,
    chunked_udf,
    broadcast_model,
    with_struct_fields,
)
from kerbside.operators.joins import broadcast_limit
from kerbside.scratch import materialise_as_parquet

# Sentinels for the start and end of a URL. Neither byte occurs in valid UTF-8.
_BEGIN, _END = b"\xfe", b"\xff"
# N-grams are packed into an int64 after a leading 1 bit, so seven bytes fit and 1 is the empty context.
_MAX_CONTEXT_LENGTH = 6
_CALIBRATION_FOLDS, _BINS_PER_NAT = 5, 1000
_CLASSES = {"accepted": False, "rejected": True}
_COUNT_FIELDS = ("count", "followers", "kinds")
_COUNTS = "rejected boolean, held_out boolean, gram bigint, count bigint"
_RESULT_COLUMNS = ("log_ratio", "reject_probability")
_SCORES_SCHEMA = ", ".join(f"{name} double" for name in _RESULT_COLUMNS)


class Rule(NamedTuple):
    """An allow or block rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """``grams`` holds, per ``gram`` and class, its count and the total and distinct counts of following characters.

    ``calibration`` holds ascending log ratios and the rejection probability at each.
    """

    order: int
    smoothing: float
    grams: DataFrame
    calibration: tuple[tuple[float, ...], tuple[float, ...]] = (0.0,), (0.5,)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    block_threshold: float = 0.5,
    **train_kwargs,
) -> DataFrame:
    """Run ``apply_rules``, then classify unmatched URLs with a model trained on the matched ones.

    Adds the columns of ``apply_rules`` and ``score``. Every row gets a ``verdict``: unmatched URLs are blocked
    if their probability exceeds ``block_threshold``. If no URL matches a rule, every probability is 0.5.

    Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows are preserved and each counts
    in training. Existing output columns are overwritten, and empty input returns an empty DataFrame.
    """
    labelled_df = apply_rules(pages, rules)
    model = train(
        labelled_df.selectExpr("url", "verdict = 'block' AS rejected"), **train_kwargs
    )
    predicted_verdict = when(
        col("reject_probability") > block_threshold, "block"
    ).otherwise("allow")
    return score(labelled_df, model).withColumn(
        "verdict", coalesce("verdict", predicted_verdict)
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Block rules take
    precedence among rules of equal length.
    """
    if unknown_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"Unknown verdicts: {sorted(unknown_verdicts)}")
    parsed_df = pages.withColumns(
        {"host": url_host("url"), "path": _url_part("url", 2)}
    )
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, rule_struct)
    return parsed_df.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def url_host(url: Column | str) -> Column:
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def train(labelled_df: DataFrame, order: int = 4, smoothing: float = 8.0) -> UrlModel:
    """Train a model by counting the n-grams of every ``url`` with a non-null ``rejected`` label.

    Characters are UTF-8 bytes, and null URLs are treated as empty. Contexts have up to ``order`` characters.
    Each distinct character seen after a context adds ``smoothing`` to the weight of the shorter context.
    Calibration holds out a fifth of the URLs and scores them using counts from the rest.
    """
    if not 0 <= order <= _MAX_CONTEXT_LENGTH or smoothing <= 0:
        raise ValueError(
            f"The order must be from 0 to {_MAX_CONTEXT_LENGTH}, and the smoothing positive."
        )
    held_out = pmod(xxhash64("url"), _CALIBRATION_FOLDS) == 0
    examples_df = labelled_df.select(
        "url", "rejected", held_out.alias("held_out")
    ).filter("rejected IS NOT NULL")
    partial_counts_df = map_batches(
        examples_df, partial(_count_ngrams, order, batch_maker(_COUNTS)), _COUNTS
    )
    totals_df = partial_counts_df.groupBy("rejected", "held_out", "gram").agg(
        F.sum("count").alias("count")
    )
    counts_df = materialise_as_parquet(totals_df, "url-grams")
    # The ratio is a mean of bounded terms, so the number of bins is bounded too.
    histogram_df = (
        score(
            examples_df.filter("held_out"),
            UrlModel(
                order, smoothing, _build_ngram_table(counts_df.filter("NOT held_out"))
            ),
        )
        .groupBy(expr(f"rint(log_ratio * {_BINS_PER_NAT}) / {_BINS_PER_NAT}"))
        .agg(count("*"), count_if("rejected"))
    )
    model = UrlModel(order, smoothing, _build_ngram_table(counts_df))
    return (
        replace(model, calibration=_fit_isotonic(bins))
        if (bins := histogram_df.collect())
        else model
    )


def score(pages: DataFrame, model: UrlModel, block_urls: int = 65_536) -> DataFrame:
    """Add each ``url``'s per-character ``log_ratio`` (rejected over accepted) and its ``reject_probability``.

    If the model is too large to broadcast, each task loads model rows for at most ``block_urls`` URLs at a time.
    """
    spark = pages.sparkSession
    make_scorer = partial(_Scorer, model.order, model.smoothing, model.calibration)
    if 8 * len(model.grams.columns) * model.grams.count() > broadcast_limit(spark):
        return _score_in_blocks(pages, model, make_scorer, block_urls)
    score_udf = chunked_udf(
        _Scorer.scores,
        _SCORES_SCHEMA,
        broadcast_model(spark, make_scorer(model.grams.toArrow())),
    )
    return with_struct_fields(pages, score_udf("url"))


def _url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)


def _build_ngram_table(counts_df: DataFrame) -> DataFrame:
    """Build a model's ``grams`` table. Each n-gram contributes to its own count and its context's follower counts."""
    stack_expr = "stack(2, gram, count, 0L, 0L, shiftright(gram, 8), 0L, count, 1L) AS (gram, count, followers, kinds)"
    stacked_df = (
        counts_df.groupBy("rejected", "gram")
        .agg(F.sum("count").alias("count"))
        .selectExpr("rejected", stack_expr)
    )
    agg_exprs = (
        expr(f"sum(IF(rejected = {label}, {field}, 0)) AS {name}_{field}")
        for (name, label), field in product(_CLASSES.items(), _COUNT_FIELDS)
    )
    return materialise_as_parquet(
        stacked_df.groupBy("gram").agg(*agg_exprs), "url-model"
    )


def _score_in_blocks(
    pages: DataFrame,
    model: UrlModel,
    make_scorer: Callable[[pa.Table], _Scorer],
    block_urls: int,
) -> DataFrame:
    """Score URLs in blocks by row id, joining each n-gram once per block to avoid skew from frequent URLs or n-grams."""
    page_struct = struct(*columns_except(pages, _RESULT_COLUMNS)).alias("page")
    indexed_df = materialise_as_parquet(
        pages.select(page_struct, monotonically_increasing_id().alias("row")),
        "numbered-pages",
    )
    order = model.order
    schema = f"row bigint, {_SCORES_SCHEMA}"
    make_batch = batch_maker(schema)

    def group_by_block() -> GroupedData:
        return indexed_df.selectExpr(
            f"row div {block_urls} AS block", "row AS number", "page.url"
        ).groupBy("block")

    def get_required_ngrams(block):
        ngrams = np.concatenate(
            [
                np.unique(_extract_ngrams(block["url"][chunk], order)[0])
                for chunk in chunk_slices(block["url"])
            ]
        )
        ngrams = np.union1d(ngrams, ngrams >> 8)
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
        )

    def score_block(block, ngrams):
        scorer = make_scorer(ngrams)
        urls = block["url"]
        row_ids = block["number"]
        return pa.Table.from_batches(
            [
                make_batch(row=row_ids[chunk], **scorer.scores(urls[chunk]))
                for chunk in chunk_slices(urls)
            ]
        )

    block_ngrams_df = (
        group_by_block()
        .applyInArrow(get_required_ngrams, "block bigint, gram bigint")
        .join(model.grams, "gram")
    )
    scores_df = (
        group_by_block()
        .cogroup(block_ngrams_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return indexed_df.join(scores_df, "row").select("page.*", *_RESULT_COLUMNS)


def _fit_isotonic(
    bins: Sequence[tuple[float, int, int]],
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Fit an isotonic regression to (log ratio, URL count, rejected count) bins and return its breakpoints.

    Uses pool adjacent violators: a bin is merged into the previous pool unless its rejection rate is higher.
    """
    pools = []
    for ratio, num_urls, num_rejected in sorted(bins):
        min_ratio = ratio
        while pools and pools[-1][3] * num_urls >= num_rejected * pools[-1][2]:
            min_ratio, _, pool_urls, pool_rejected = pools.pop()
            num_urls, num_rejected = num_urls + pool_urls, num_rejected + pool_rejected
        pools.append((min_ratio, ratio, num_urls, num_rejected))
    return tuple(
        zip(
            *(
                (endpoint, num_rejected / num_urls)
                for *endpoints, num_urls, num_rejected in pools
                for endpoint in endpoints
            )
        )
    )


def _extract_ngrams(urls: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character per context length (0 if none), and the character count per URL."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            _BEGIN, urls.cast(pa.binary()).fill_null(b""), _END, b""
        )
    )
    lengths = np.diff(offsets) - 1
    positions = concat_ranges(offsets[:-1] + 1, lengths)
    history_lengths = concat_ranges(np.ones_like(lengths), lengths)
    ngrams = np.zeros((order + 1, len(positions)), np.int64)
    packed = 0
    for lag in range(order + 1):
        packed = (
            packed | data.take(positions - lag, mode="clip").astype(np.int64) << 8 * lag
        )
        ngrams[lag] = np.where(history_lengths >= lag, packed | 1 << 8 * (lag + 1), 0)
    return ngrams, lengths


def _count_ngrams(
    order: int, make: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rejected, held_out in product((False, True), repeat=2):
            group_mask = pc.and_(
                pc.equal(batch["rejected"], rejected),
                pc.equal(batch["held_out"], held_out),
            )
            urls = batch["url"].filter(group_mask)
            for chunk in chunk_slices(urls):
                ngrams, _ = _extract_ngrams(urls[chunk], order)
                ngrams, counts = np.unique(ngrams[ngrams > 0], return_counts=True)
                group_columns = {
                    "rejected": np.full(len(ngrams), rejected),
                    "held_out": np.full(len(ngrams), held_out),
                }
                yield make(**group_columns, gram=ngrams, count=counts)


class _Scorer:
    """Score URLs in a task using model rows held as per-class arrays. A trailing zero entry represents unseen n-grams."""

    def __init__(
        self,
        order: int,
        smoothing: float,
        calibration: Sequence[Sequence[float]],
        ngrams: pa.Table,
    ):
        self._order = order
        self._smoothing = smoothing
        self._calibration = calibration
        ngrams = ngrams.sort_by("gram")
        self._keys = np.append(ngrams["gram"].to_numpy(), np.iinfo(np.int64).max)
        self._count, self._followers, self._kinds = (
            np.array(
                [
                    np.append(ngrams[f"{name}_{field}"].to_numpy(), 0)
                    for name in _CLASSES
                ]
            )
            for field in _COUNT_FIELDS
        )

    def scores(self, urls: pa.Array) -> dict:
        ngrams_by_order, lengths = _extract_ngrams(urls, self._order)
        probabilities = 1 / 256
        for ngrams in ngrams_by_order:
            ngram_idx = self._entries(ngrams)
            context_idx = self._entries(ngrams >> 8)
            backoff_weights = self._smoothing * np.maximum(
                self._kinds[:, context_idx], 1
            )
            probabilities = (
                self._count[:, ngram_idx] + backoff_weights * probabilities
            ) / (self._followers[:, context_idx] + backoff_weights)
        log_accepted, log_rejected = np.log(probabilities)
        log_ratio = (
            np.add.reduceat(log_rejected - log_accepted, np.cumsum(lengths) - lengths)
            / lengths
        )
        return {
            "log_ratio": log_ratio,
            "reject_probability": np.interp(log_ratio, *self._calibration),
        }

    def _entries(self, ngrams: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._keys, ngrams)
        return np.where(self._keys[positions] == ngrams, positions, -1)
