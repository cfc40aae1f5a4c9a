"""Vectorised word tokenisation over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix_hash,
    concat_ranges,
)
from kerbside.llm.batches import flatten_bytes, to_list_array

WHITE_SPACE = b" \t\n\v\f\r"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words:
    """Words split on ASCII ``separators`` and indexed consecutively across texts. Null texts have no words.

    The words of text ``t`` have indices from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, self._text_starts = flatten_bytes(padded_texts)
        self._data = data.tobytes() + b" " * 8
        in_word = np.frombuffer(
            self._data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts, self._ends = self._edges[::2], self._edges[1::2]
        self.bounds = (np.searchsorted(self._edges, self._text_starts) + 1) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self._data))),
            pa.py_buffer(self._data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * word_indices).cast(pa.string())

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the selected words with single spaces, putting ``counts[i]`` words in string ``i``."""
        return pc.binary_join(
            to_list_array(lengths_to_offsets(counts), self.strings(word_indices)), " "
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self._ends - self._starts
        hashes = mix_hash(
            (uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunks)
        chunks = (
            uint64_view[self._starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix_hash(chunks ^ mix_hash(offsets) ^ hashes[word_indices]),
        )
        return hashes

    def marked_runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end indices of each run of marked words within a text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def marked_counts(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(mask)[self.bounds])

    def marked_places(self, mask: np.ndarray) -> pa.ListArray:
        """Return the zero-based positions of the marked words within each text."""
        indices = np.flatnonzero(mask)
        return to_list_array(
            np.searchsorted(indices, self.bounds),
            indices - self.bounds[self.text_of(indices)],
        )

    def marked_spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of marked words as ``SPANS_TYPE``, using end-exclusive code point offsets."""
        run_starts, run_ends = self.marked_runs(mask)
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._data, np.uint8) & 0xC0 == 0x80
        )
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self._text_starts[self.text_of(run_starts)],
                self._starts[run_starts],
                self._ends[run_ends - 1],
            )
        )
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return to_list_array(np.searchsorted(run_starts, self.bounds), spans)


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, ignoring text boundaries."""
    combined_hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        combined_hashes *= GOLDEN_RATIO_64
        combined_hashes[:-offset] += word_hashes[offset:]
    return mix_hash(combined_hashes)
