"""Bloom filtering to prune rows with no matching join key before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, expr, lit, xxhash64

from kerbside.operators.joins import may_broadcast
from kerbside.scratch import checkpoint, checkpoint_with_metrics

_KEYS_PER_WORD = 4
MAX_WORDS = 2**20


class KeyBloomFilter:
    """A Bloom filter over the rows of ``keys``, stored as a table small enough to broadcast.

    Matching is null-safe, with no false negatives and a false positive rate of 1-2%. The rate rises once
    the filter is capped at ``max_words`` and holds more than a few keys per word. Rows with equal keys
    always get the same result. Their key columns must have the same names and types as those of ``keys``.

    If broadcasts are disabled in the session, the filter cannot save a shuffle, so every row passes.
    """

    def __init__(self, keys: DataFrame, max_words: int = MAX_WORDS):
        self._hash = xxhash64(*keys.columns)
        self._words = None
        if not may_broadcast(keys.sparkSession):
            return
        hashes, metrics = checkpoint_with_metrics(
            keys.select(self._hash.alias("_hash")), keys="count(*)"
        )
        num_words = min((metrics["keys"] or 0) // _KEYS_PER_WORD + 1, max_words)
        self._word = expr(f"pmod(shiftright(_hash, 12), {num_words})")
        self._bits = expr(
            "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
        )
        bitset = hashes.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_set")
        )
        self._words = broadcast(checkpoint(bitset))

    def mark(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` indicating whether each row passes the filter."""
        if self._words is None:
            return df.withColumn(output_column, lit(True))
        might_contain = coalesce("_set", lit(0)).bitwiseAND(self._bits) == self._bits
        hashed = df.withColumn("_hash", self._hash).withColumn("_word", self._word)
        return hashed.join(self._words, "_word", "left").select(
            *df.columns, might_contain.alias(output_column)
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter."""
        return self.mark(df, "_passes").filter("_passes").drop("_passes")
