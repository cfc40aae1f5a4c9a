"""Exact substring deduplication across a corpus, using sharded Aho-Corasick automata.

A single automaton over all repeated passages would not fit on one machine, and scanning every document
against every shard would take quadratic time. Text is therefore routed only to the shard that can match it:

1. A window's *anchor* (minimizer) is the minimum hash of its short word n-grams. Identical windows have the
   same anchor, and adjacent windows usually share one, so there are few anchors. They are counted corpus-wide.
2. Each recurring anchor gets a shard key derived from one of its locations. All documents are scanned
   again, and each segment of windows with recurring anchors is routed to the corresponding shard.
3. Each shard finds the repeated passages in its segments, compiles them into an automaton, and locates
   every exact occurrence. All but the first occurrence of each passage are removed.
4. Hot anchors are salted across multiple shards. The first occurrence of each window in those shards is
   reshuffled by the window's own hash, and step 3 is repeated.

Hashes are used only for routing and candidate generation; nothing is removed without an exact match.
Documents are shuffled once, into blocks, and all three passes reuse that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbside.llm.arrays import coverage_mask, mix_hash, concat_ranges, run_offsets
from kerbside.llm.batches import (
    batch_maker,
    columns_except,
    to_list_array,
    chunk_slices,
    rebatch_by_group,
)
from kerbside.llm.words import SPANS_TYPE, Words, ngram_hashes
from kerbside.scratch import materialise_as_parquet

# A location spans this many words of one document. This bounds the number of anchors that map to one shard.
_WORDS_PER_LOCATION = 2048
_ROW_BYTES = 64
_TIE_SALTS = 1 << 28
_ANCHOR_COUNTS_SCHEMA = "bucket int, block int, anchors array<bigint>, places array<bigint>, counts array<bigint>"
# A segment is the word range ``[start, stop)`` of a document. Null text marks it for removal.
_SEGMENTS_SCHEMA = """
    shard bigint, doc_id bigint, tie bigint, block int, row int, start int, stop int, dealt boolean, text string"""
_RESULT_SCHEMA = f"text string, n_words bigint, n_removed bigint, removed {SPANS_TYPE}"
_DOCUMENT_ORDER = [("doc_id", "ascending"), ("tie", "ascending")]


def deduplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    block_bytes: int = 16 * 2**20,
    copies_per_shard: int = 128,
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered by
    integer ``doc_id`` (nulls last), then by position; windows are matched against the original input.
    Rows that share an id are ordered by a hash of their text, and one of any identical rows counts as first.

    ``text`` becomes the remaining words joined by single spaces, or an empty string if null. Adds ``n_words``,
    ``n_removed`` and ``removed`` (the removed spans, in code points of the original text). Existing columns
    with these names are overwritten and others are preserved. Text is not truncated, and empty input
    returns an empty DataFrame.

    Each task holds about ``block_bytes`` of text, and each shard about ``copies_per_shard`` occurrences of
    an anchor. Neither setting affects the result.
    """
    if window < 2:
        raise ValueError("A window has at least two words.")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    blocks, n_blocks = assign_blocks(docs, block_bytes, copies_per_shard)
    finder = _DuplicateFinder(window, n_blocks, copies_per_shard)

    def group_by(key: str, df: DataFrame) -> GroupedData:
        # Re-alias the columns so that a DataFrame can be cogrouped with one derived from it.
        return df.toDF(*df.columns).repartitionById(n_blocks, key).groupBy(key)

    def apply_per_block(
        other_df: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = group_by("block", blocks).cogroup(group_by("block", other_df))
        return cogrouped.applyInArrow(lambda block, other: func(block, other), schema)

    anchor_counts = group_by("block", blocks).applyInArrow(
        lambda block: finder.count_anchors(block), _ANCHOR_COUNTS_SCHEMA
    )
    recurring = group_by("bucket", anchor_counts).applyInArrow(
        lambda bucket: finder.recurring_anchors(bucket), _ANCHOR_COUNTS_SCHEMA
    )
    segments = apply_per_block(recurring, finder.route, _SEGMENTS_SCHEMA)
    for _ in range(2):
        shards = segments.repartition(n_blocks, "shard").sortWithinPartitions("shard")
        segments = shards.mapInArrow(finder.search_shards, _SEGMENTS_SCHEMA)
    duplicates = segments.select("block", "row", "start", "stop")
    return apply_per_block(
        duplicates, finder.cut, StructType([blocks.schema["doc"], *result_schema])
    ).select("doc.*", *result_schema.names)


def assign_blocks(
    docs: DataFrame, block_bytes: int, most_repeats: int
) -> tuple[DataFrame, int]:
    """Return the documents with their ``block`` and per-id tiebreaker ``tie``, along with the number of blocks.

    Duplicate rows hash to the same block. If any id has more than ``most_repeats`` rows, the low bits of each
    tiebreaker are salted by row id, and the rows are materialised so that task retries see the same values.
    """
    id_stats = docs.groupBy("doc_id").agg(
        expr(f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L) AS bytes"),
        count("*").alias("repeats"),
    )
    total_bytes, max_rows_per_id = id_stats.selectExpr(
        "coalesce(sum(bytes), 0)", "coalesce(max(repeats), 0)"
    ).first()
    n_blocks = max(
        1 + total_bytes // block_bytes,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    passthrough = struct(
        *columns_except(docs, StructType.fromDDL(_RESULT_SCHEMA).names)
    )
    keyed = docs.select(
        passthrough.alias("doc"),
        col("doc_id").cast("long"),
        xxhash64("text").alias("tie"),
        "text",
    )
    if max_rows_per_id > most_repeats:
        salt = pmod(xxhash64(monotonically_increasing_id()), _TIE_SALTS)
        keyed = materialise_as_parquet(
            keyed.withColumn("tie", col("tie").bitwiseXOR(salt)), "salted-documents"
        )
    return (
        keyed.withColumn(
            "block", pmod(xxhash64("doc_id", "tie"), n_blocks).cast("int")
        ),
        n_blocks,
    )


class _AnchorCounts(NamedTuple):
    """Parallel arrays of anchors, their minimum location hashes and their occurrence counts."""

    anchors: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> _AnchorCounts:
        return _AnchorCounts(
            *(pc.list_flatten(table[name]).to_numpy() for name in _AnchorCounts._fields)
        )

    def take(self, indices: np.ndarray) -> _AnchorCounts:
        return _AnchorCounts(*(column[indices] for column in self))

    def summed(self) -> tuple[_AnchorCounts, np.ndarray]:
        """Aggregate by anchor, returning the sorted totals and each input entry's index into them."""
        anchors, inverse = np.unique(self.anchors, return_inverse=True)
        locations = np.full(len(anchors), np.iinfo(np.int64).max)
        counts = np.zeros(len(anchors), np.int64)
        np.minimum.at(locations, inverse, self.places)
        np.add.at(counts, inverse, self.counts)
        return _AnchorCounts(anchors, locations, counts), inverse


class _DuplicateFinder:
    """Executor-side steps of substring deduplication."""

    def __init__(self, window: int, blocks: int, copies_per_shard: int):
        self.window = window
        self.blocks = blocks
        self.copies_per_shard = copies_per_shard
        self.gram = max(1, 2 * window // 5)
        self.reach = window - self.gram + 1
        self.tallies, self.stretches, self.results = map(
            batch_maker, (_ANCHOR_COUNTS_SCHEMA, _SEGMENTS_SCHEMA, _RESULT_SCHEMA)
        )

    def count_anchors(self, block: pa.Table) -> pa.Table:
        occurrences = []
        for _, docs, words in _read(block):
            hashes, anchors = self._anchors(words)
            positions = np.flatnonzero(
                hashes == _sliding_extreme(np.maximum, anchors[::-1], self.reach)[::-1]
            )
            occurrences.append(
                (
                    hashes[positions],
                    _location_hashes(docs, words, positions),
                    np.ones_like(positions),
                )
            )
        totals, _ = _AnchorCounts(*map(np.concatenate, zip(*occurrences))).summed()
        block_ids = np.full(len(totals.anchors), block["block"][0].as_py())
        return self._packed(totals, mix_hash(totals.anchors) % self.blocks, block_ids)

    def recurring_anchors(self, bucket: pa.Table) -> pa.Table:
        totals, inverse = _AnchorCounts.of(bucket).summed()
        is_recurring = totals.counts[inverse] > 1
        keys = (
            bucket.select(["bucket", "block"])
            .take(pc.list_parent_indices(bucket["anchors"]))
            .filter(is_recurring)
        )
        return self._packed(
            totals.take(inverse[is_recurring]),
            keys["bucket"].to_numpy(),
            keys["block"].to_numpy(),
        )

    def route(self, block: pa.Table, recurring: pa.Table) -> pa.Table:
        totals, _ = _AnchorCounts.of(recurring).summed()
        # Round up to a power of four so that anchors in the same passage usually get the same number of salts.
        n_salts = 4 ** np.ceil(
            np.log2(np.maximum(totals.counts / self.copies_per_shard, 1)) / 2
        ).astype(np.uint64)
        padded_anchors = np.append(totals.anchors, -1)
        batches = []
        for first_row, docs, words in _read(block):
            _, anchors = self._anchors(words)
            runs = run_offsets(
                anchors,
                concat_ranges(np.zeros_like(words.counts), words.counts)
                // _WORDS_PER_LOCATION,
            )
            anchor_idx = np.searchsorted(totals.anchors, anchors[runs[:-1]])
            is_recurring = padded_anchors[anchor_idx] == anchors[runs[:-1]]
            start = runs[:-1][is_recurring]
            stop = runs[1:][is_recurring]
            anchor_idx = anchor_idx[is_recurring]
            salt = (
                _location_hashes(docs, words, start).view(np.uint64)
                % n_salts[anchor_idx]
            )
            shard = mix_hash(totals.places[anchor_idx]) ^ mix_hash(
                n_salts[anchor_idx] + salt
            )
            merged_runs = run_offsets(shard, stop - np.cumsum(stop - start))
            first = merged_runs[:-1]
            last = merged_runs[1:] - 1
            docs = docs.append_column("row", pa.array(first_row + np.arange(len(docs))))
            docs = docs.append_column("start", pa.array(np.zeros(len(docs), np.int32)))
            batches.append(
                self._stretches(
                    docs,
                    words,
                    start[first],
                    stop[last],
                    shard[first],
                    n_salts[anchor_idx[first]] > 1,
                )
            )
        return pa.Table.from_batches(batches)

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["shard"], "text"):
            yield batch.filter(batch["text"].is_null())
            sort_keys = [*_DOCUMENT_ORDER, ("row", "ascending"), ("start", "ascending")]
            batch = batch.filter(batch["text"].is_valid()).sort_by(sort_keys)
            words = Words(batch["text"])
            hashes = ngram_hashes(words.hashes(), self.window)
            has_full_window = words.remaining() >= self.window
            is_duplicate = self._later_occurrences(
                words,
                *self._recurring_passages(hashes, np.flatnonzero(has_full_window)),
            )
            start, stop = words.marked_runs(is_duplicate)
            yield self._stretches(
                batch,
                words,
                start,
                stop,
                batch["shard"].to_numpy()[words.text_of(start)],
            )
            is_salted = np.repeat(
                batch["dealt"].to_numpy(zero_copy_only=False), words.counts
            )
            start = np.flatnonzero(has_full_window & is_salted & ~is_duplicate)
            yield self._stretches(
                batch,
                words,
                start,
                start + 1,
                hashes[start],
                np.zeros(len(start), bool),
            )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        row, start, stop = (
            duplicates[name].to_numpy() for name in ("row", "start", "stop")
        )
        tables = []
        for first_row, docs, words in _read(block):
            in_chunk = (first_row <= row) & (row < first_row + len(docs))
            doc_offset = words.bounds[row[in_chunk] - first_row]
            is_removed = coverage_mask(
                len(words), doc_offset + start[in_chunk], doc_offset + stop[in_chunk]
            )
            n_removed = words.marked_counts(is_removed)
            text = words.joined(np.flatnonzero(~is_removed), words.counts - n_removed)
            spans = words.marked_spans(is_removed)
            results = self.results(
                text=text, n_words=words.counts, n_removed=n_removed, removed=spans
            )
            tables.append(pa.table(results).add_column(0, "doc", docs["doc"]))
        return pa.concat_tables(tables)

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive n-gram hash and the window anchor (0 if no full window fits) starting at each word."""
        hashes = (ngram_hashes(words.hashes(), self.gram) >> 1 | 1).view(np.int64)
        return hashes, np.where(
            words.remaining() >= self.window,
            _sliding_extreme(np.minimum, hashes, self.reach),
            0,
        )

    def _recurring_passages(
        self, hashes: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Return the start positions and lengths of passages that together cover every recurring window.

        A passage extends as long as consecutive windows have their first occurrences at consecutive positions.
        """
        _, first_idx, inverse = np.unique(
            hashes[window_starts], return_index=True, return_inverse=True
        )
        originals = window_starts[first_idx[inverse]]
        duplicates = window_starts[originals != window_starts]
        originals = originals[originals != window_starts]
        runs = run_offsets(
            duplicates - np.arange(len(duplicates)), duplicates - originals
        )
        return np.unique(
            np.column_stack([originals[runs[:-1]], np.diff(runs) + self.window - 1]),
            axis=0,
        ).T

    def _later_occurrences(
        self, words: Words, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the words that start a window contained in a passage's second or later occurrence."""
        if not len(starts):
            return np.zeros(len(words), bool)
        word_ids = tuple(
            words.strings(np.arange(len(words)))
            .dictionary_encode()
            .indices.to_numpy()
            .tolist()
        )
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE
        )
        for passage_id, (start, length) in enumerate(
            zip(starts.tolist(), lengths.tolist())
        ):
            automaton.add_word(word_ids[start : start + length], passage_id)
        automaton.make_automaton()
        last, passage_ids = np.fromiter(automaton.iter(word_ids), (np.int64, 2)).T
        first = last + 1 - lengths[passage_ids]
        valid_matches = np.flatnonzero(words.text_of(first) == words.text_of(last))
        duplicates = np.delete(
            valid_matches, np.unique(passage_ids[valid_matches], return_index=True)[1]
        )
        return coverage_mask(
            len(words), first[duplicates], last[duplicates] + 2 - self.window
        )

    def _stretches(
        self, rows, words: Words, start, stop, shard, is_salted=None
    ) -> pa.RecordBatch:
        """Build segment rows for the windows starting in ``[start, stop)``.

        If ``is_salted`` is given, the segments include text to search. Otherwise they are marked for removal.
        """
        parent_idx = words.text_of(start)
        length = stop - start + self.window - 1
        parent_keys = rows.select(["doc_id", "tie", "block", "row"]).take(parent_idx)
        offset = start - words.bounds[parent_idx] + rows["start"].to_numpy()[parent_idx]
        return self.stretches(
            **dict(zip(parent_keys.column_names, parent_keys.columns)),
            shard=shard.view(np.int64),
            start=offset,
            stop=offset + length,
            dealt=pa.nulls(len(start)) if is_salted is None else is_salted,
            text=(
                pa.nulls(len(start))
                if is_salted is None
                else words.joined(concat_ranges(start, length), length)
            ),
        )

    def _packed(
        self, anchor_counts: _AnchorCounts, bucket: np.ndarray, block: np.ndarray
    ) -> pa.Table:
        """Pack anchor counts into one row per bucket and block, sorted by location to improve shuffle compression."""
        order = np.lexsort((anchor_counts.places, block, bucket))
        offsets = run_offsets(bucket[order], block[order])
        columns = {
            name: to_list_array(offsets, column)
            for name, column in anchor_counts.take(order)._asdict().items()
        }
        return pa.table(
            self.tallies(
                bucket=bucket[order[offsets[:-1]]],
                block=block[order[offsets[:-1]]],
                **columns,
            )
        )


def _read(block: pa.Table) -> Iterator[tuple[int, pa.Table, Words]]:
    """Yield ``(first_row, docs, words)`` for each chunk of a block. Row numbers are stable across passes."""
    block = block.sort_by(_DOCUMENT_ORDER)
    for chunk in chunk_slices(block["text"]):
        yield chunk.start, block[chunk], Words(block["text"][chunk])


def _location_hashes(docs: pa.Table, words: Words, positions: np.ndarray) -> np.ndarray:
    doc_idx = words.text_of(positions)
    doc_hashes = (
        mix_hash(docs["doc_id"].fill_null(0).to_numpy()).view(np.int64)
        ^ docs["tie"].to_numpy()
    )
    return mix_hash(
        doc_hashes[doc_idx] + (positions - words.bounds[doc_idx]) // _WORDS_PER_LOCATION
    ).view(np.int64)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling min or max of the ``width`` values starting at each position, truncated at the array's end."""
    values, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values[:-step] = reducer(values[:-step], values[step:])
        current_width += step
    return values
