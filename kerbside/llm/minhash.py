"""Word shingling, MinHash signatures, and similarity checks for candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbside.llm.arrays import lengths_to_offsets, mix_hash, run_offsets
from kerbside.llm.batches import flatten_bytes
from kerbside.llm.words import Words, ngram_hashes

SKETCH_SCHEMA = "digest binary, size bigint, signature binary"
# Each MinHash value is truncated to 16 bits. Collisions can only keep a pair, never prune it.
VALUE_BYTES = 2

_VALUES_PER_STEP = 32
_BITSET_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, lowercased and split on ASCII whitespace. A shorter
    text is a single shingle, and a text without words has none. ``tolerance`` bounds both the probability
    that a pair exactly at the threshold shares no LSH band, and the posterior at which a pair is pruned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-5
    hashes: int = 160

    @property
    def band_values(self) -> int:
        """The largest LSH band size that keeps the false negative rate within ``tolerance``."""
        for band_size in range(self.hashes, 0, -1):
            if (1 - self.threshold**band_size) ** (
                self.hashes // band_size
            ) <= self.tolerance:
                return band_size
        raise ValueError("This threshold and tolerance need more hashes.")

    def least_matches(self) -> dict[int, int]:
        """Map the number of values compared to the minimum matches a pair needs to avoid pruning.

        With a uniform prior, m matches among n values give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above t equals P(X <= m) for X ~ Binomial(n + 1, t).
        """
        min_matches = {}
        bernoulli_pmf = np.array([1 - self.threshold, self.threshold])
        binomial_pmf = bernoulli_pmf
        for n_compared in range(1, self.hashes + 1):
            binomial_pmf = np.convolve(binomial_pmf, bernoulli_pmf)
            if n_compared % _VALUES_PER_STEP == 0 or n_compared == self.hashes:
                min_matches[n_compared] = min(
                    n_compared,
                    int(np.searchsorted(np.cumsum(binomial_pmf), self.tolerance)),
                )
        return min_matches

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each text's ``SKETCH_SCHEMA`` fields: word digest, shingle count and MinHash signature."""
        shingles, offsets, digests = self._shingles(texts)
        sizes = np.diff(offsets)
        hashes = (shingles >> 32).astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        minima = np.zeros((self.hashes, len(texts)), np.uint32)
        permutations = mix_hash(np.arange(self.hashes)).astype(np.uint32) | 1
        minima[:, sizes > 0] = [
            np.minimum.reduceat(hashes * factor, starts) for factor in permutations
        ]
        return {
            "digest": digests,
            "size": sizes,
            "signature": list(map(bytes, mix_hash(minima).T.astype("<u2", "C"))),
        }

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets, _ = self._shingles(texts)
        return [
            hashes[run_offsets(hashes)[:-1]]
            for hashes in map(np.sort, np.split(shingles, offsets[1:-1]))
        ]

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        words = Words(pc.utf8_lower(texts))
        word_hashes = words.hashes()
        digests = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(word_hashes, words.bounds[1:-1])
        ]
        shingles = ngram_hashes(word_hashes, self.shingle_words)
        is_valid = words.remaining() >= self.shingle_words
        for i in np.flatnonzero(
            (0 < words.counts) & (words.counts < self.shingle_words)
        ):
            shingles[words.bounds[i]], is_valid[words.bounds[i]] = (
                xxhash.xxh3_64_intdigest(digests[i]),
                True,
            )
        return (
            shingles[is_valid],
            lengths_to_offsets(words.marked_counts(is_valid)),
            digests,
        )


class Signatures:
    """A matrix of MinHash signatures. Candidate pairs are given as arrays of row indices."""

    def __init__(self, signatures: pa.Array, min_matches: dict[int, int]):
        self._values = (
            flatten_bytes(signatures)[0].view("<u2").reshape(len(signatures), -1)
        )
        self._least_matches = min_matches

    def plausible(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally, pruning each pair as soon as its posterior is too low."""
        matches, start = 0, 0
        for stop, min_matches in self._least_matches.items():
            values = self._values[:, start:stop]
            matches = matches + (values[a] == values[b]).sum(axis=1)
            keep_mask = matches >= min_matches
            a = a[keep_mask]
            b = b[keep_mask]
            matches = matches[keep_mask]
            start = stop
        return a, b

    def sharing_a_band(
        self, a: np.ndarray, b: np.ndarray, band_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        unmatched = np.arange(len(a))
        for stop in range(band_size, self._values.shape[1] + 1, band_size):
            band = self._values[:, stop - band_size : stop]
            unmatched = unmatched[
                (band[a[unmatched]] != band[b[unmatched]]).any(axis=1)
            ]
        return np.delete(a, unmatched), np.delete(b, unmatched)


def jaccard(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact Jaccard similarity for pairs of ``sets``, using bitsets of the elements in two or more sets."""
    sizes = np.array([len(elements) for elements in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    row = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    bit = np.cumsum(counts > 1)[element_ids[is_shared]]
    bits = np.zeros((len(sets), bit.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bits.ravel(), row * bits.shape[1] + bit // 64, 1 << (bit % 64).astype(np.uint64)
    )
    batches = np.array_split(
        np.arange(len(a)),
        max(1, math.ceil(len(a) * bits.shape[1] / _BITSET_WORDS_PER_BATCH)),
    )
    overlap = np.concatenate(
        [
            np.bitwise_count(bits[a[batch]] & bits[b[batch]]).sum(1, np.int64)
            for batch in batches
        ]
    )
    return overlap / (sizes[a] + sizes[b] - overlap)
