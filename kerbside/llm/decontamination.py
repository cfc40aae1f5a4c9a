"""Detects benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A to Z are lowercased, and words are split on
non-alphanumeric ASCII characters. One automaton holds all items, so a text is scanned once with no shuffle.

Sliding windows overlap, so using them as patterns would store each word of an item many times. Instead,
the automaton holds the items split into *seeds* of half a window. Every window contains a complete seed,
so looking up the few windows around each seed match finds all exact occurrences.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    size,
    struct,
    translate,
    xxhash64,
)

from kerbside.llm.arrays import coverage_mask
from kerbside.llm.batches import (
    columns_except,
    flatten_bytes,
    chunked_udf,
    broadcast_model,
    with_struct_fields,
)
from kerbside.llm.words import SPANS_TYPE, Words
from kerbside.scratch import materialise_as_parquet

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SCAN_SCHEMA = (
    f"n_words bigint, hit_words array<int>, items array<string>, spans {SPANS_TYPE}"
)
_RESULT_COLUMNS = ("n_words", "n_hit", "items", "spans", "contaminated")
# Bytes per automaton state, and per entry in the window lookup table (excluding its text).
_STATE_BYTES, _ENTRY_BYTES = 80, 240


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    parts: Sequence[str] = ("text",),
    window: int = 13,
    min_hit_percent: int = 5,
    max_states: int = 3_000_000,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` items (``item_id`` and text ``parts``).

    A window is ``window`` consecutive words of a part, such as a question or an answer; a shorter part with
    at least one word is a single window. A document's word is a hit if a matching window covers it.

    - ``n_words``, ``n_hit``: the number of words and of hits. A null text has no words.
    - ``items``: the sorted ids, as strings, of the items with a matching window. Rows with the same
      id count as one item, and a null id becomes the empty string.
    - ``spans``: the matched passages, in code points of the original text.
    - ``contaminated``: whether there is a hit and at least ``min_hit_percent`` of the words are hits.

    Texts are scanned in full. All rows are preserved, including duplicates and null ids, and existing
    result columns are overwritten. An empty benchmark matches nothing, and empty ``docs`` returns no rows.

    An automaton takes about 80 bytes per state in each Python worker. If the automaton and its window lookup
    table could need more memory than ``max_states`` states, the benchmark is sharded across several automata.
    This costs one scan per shard and gives the same result.
    """
    windows = materialise_as_parquet(
        _benchmark_windows(benchmark, parts, window), "benchmark-windows"
    )
    n_shards = 1 + _estimate_states(windows) // max_states
    empty_cols = expr("cast(array() AS array<int>) AS hit_words"), expr(
        "cast(array() AS array<string>) AS items"
    )
    results = docs.select(
        struct(*columns_except(docs, _RESULT_COLUMNS)).alias("doc"), *empty_cols
    )
    for shard in range(n_shards):
        shard_windows = windows.filter(
            pmod(xxhash64("seed", "item"), n_shards) == shard
        )
        scan_udf = chunked_udf(
            _scan, _SCAN_SCHEMA, _broadcast_matcher(shard_windows, window)
        )
        prev_results = (
            materialise_as_parquet(results, "contamination") if shard else results
        )
        results = with_struct_fields(
            prev_results, scan_udf(struct("doc.text", "hit_words", "items"))
        )
    n_hit = size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return results.select(
        "doc.*",
        "n_words",
        n_hit.alias("n_hit"),
        "items",
        "spans",
        contaminated.alias("contaminated"),
    )


def _benchmark_windows(
    benchmark: DataFrame, parts: Sequence[str], window: int
) -> DataFrame:
    """Return the windows of each ``item`` as ``phrase``, with the first complete ``seed`` in each window."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    lowercased = translate("part", string.ascii_uppercase, string.ascii_lowercase)
    seed_len = (window + 1) // 2
    seed_expr = f"IF(size(words) < {window}, words, slice(words, 1 + pmod(-start, {seed_len}), {seed_len}))"
    return (
        benchmark.select(item_id.alias("item"), explode(array(*parts)).alias("part"))
        .select("item", regexp_extract_all(lowercased, lit(_WORD), 0).alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "item",
            "words",
            f"explode(sequence(0, greatest(size(words) - {window}, 0))) AS start",
        )
        .selectExpr("item", "start", f"slice(words, start + 1, {window}) AS words")
        .selectExpr(
            "item",
            "array_join(words, ' ') AS phrase",
            f"array_join({seed_expr}, ' ') AS seed",
        )
        .distinct()
    )


def _estimate_states(windows: DataFrame) -> int:
    """Estimate an upper bound on the memory of a ``_Matcher``, in automaton states."""
    entry_sizes = windows.groupBy("seed", "item").agg(
        expr(
            f"sum({_ENTRY_BYTES} + octet_length(phrase) + octet_length(item)) AS bytes"
        )
    )
    return (
        entry_sizes.selectExpr(
            f"sum(octet_length(seed) + 2 + bytes div {_STATE_BYTES})"
        ).first()[0]
        or 0
    )


def _broadcast_matcher(windows: DataFrame, window: int) -> Callable[[], _Matcher]:
    """Broadcast the windows for each task to compile, since pyahocorasick leaks unpickled automata."""
    load_windows = broadcast_model(windows.sparkSession, windows.toArrow())
    return lambda: _Matcher(load_windows(), window)


class _Matcher:
    """An automaton that matches seeds in UTF-8 bytes, plus a lookup table from window to item ids."""

    def __init__(self, windows: pa.Table, window: int):
        self._window, self._items = window, {}
        for phrase, item_id in zip(
            windows["phrase"].cast(pa.binary()).to_pylist(), windows["item"].to_pylist()
        ):
            self._items.setdefault(phrase, []).append(item_id)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed in windows["seed"].unique().to_pylist():
            self._automaton.add_word(
                f" {seed} ".encode().decode("latin-1"), seed.count(" ") + 1
            )
        self._automaton.make_automaton()

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int, list[str]]]:
        """Yield (start word, exclusive stop word, item ids) for each window found in normalised, space-padded text."""
        if not self._items:
            return
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(text, np.uint8) == ord(" "))) + 1
        )
        word_starts = boundaries[::2]
        word_ends = boundaries[1::2].copy()
        for end_offset, seed_len in self._automaton.iter(text.decode("latin-1")):
            seed_stop = int(word_ends.searchsorted(end_offset)) + 1
            starts = range(
                max(seed_stop - self._window, 0),
                min(seed_stop - seed_len, len(word_ends) - self._window) + 1,
            )
            for start, stop in [
                (seed_stop - seed_len, seed_stop),
                *((start, start + self._window) for start in starts),
            ]:
                if item_ids := self._items.get(
                    text[word_starts[start] : word_ends[stop - 1]]
                ):
                    yield start, stop, item_ids


def _scan(matcher: _Matcher, docs: pa.StructArray) -> dict:
    """Scan the documents with ``matcher`` and merge the matches with those from previous shards."""
    texts, prev_hits, prev_items = docs.flatten()
    words = Words(texts, SEPARATORS)
    # Pad each text with a space on both sides: the double space prevents matches across text boundaries.
    padded, _ = flatten_bytes(
        pc.binary_join_element_wise(
            "", words.joined(np.arange(len(words)), words.counts), "", " "
        )
    )
    matches = list(matcher.occurrences(padded.tobytes().lower()))

    starts, stops = (
        np.array([match[:2] for match in matches], np.int64).reshape(-1, 2).T
    )
    hit_mask = coverage_mask(len(words), starts, stops)
    hit_mask[
        words.bounds[prev_hits.value_parent_indices()] + prev_hits.flatten().to_numpy()
    ] = True

    items_by_doc = [set(ids) for ids in prev_items.to_pylist()]
    for doc_idx, (_, _, item_ids) in zip(words.text_of(starts).tolist(), matches):
        items_by_doc[doc_idx].update(item_ids)
    return {
        "n_words": words.counts,
        "hit_words": words.marked_places(hit_mask),
        "items": list(map(sorted, items_by_doc)),
        "spans": words.marked_spans(hit_mask),
    }
