"""Bloom filtering to avoid shuffling wide rows when only a few of them require it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.operators.keyed import Order, get_broadcast_limit, first_per_key
from watchlake.operators.lineage import materialize

# A broadcast row has several 64-bit words of overhead, so each row stores a block of words.
_ROW_BYTES = 56
_WORD_BYTES = 8
_BLOCK_WORDS = 32

# The false positive rate is below 1 in 1000 at two keys per word, and about 1 in 30 at eight.
_KEYS_PER_WORD = 2
_SATURATED_KEYS_PER_WORD = 8

# Offsets of the hash segments that each select one bit in the key's word.
_BIT_SHIFTS = (34, 40, 46, 52, 58)
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in _BIT_SHIFTS
)


class BloomFilter:
    """A Bloom filter on key columns, built eagerly and capped at the broadcast limit.

    It has no false negatives but may have false positives, so an exact check must follow. It grows
    by five bytes per key to keep the false positive rate constant until it reaches the limit. If
    broadcasting is disabled, it matches every row. ``is_selective`` indicates whether the false
    positive rate is low.
    """

    def __init__(self, hashes: DataFrame, keys: Sequence[str]) -> None:
        self._keys = keys
        self._blocks = self._listed = None
        self.is_selective = False
        max_bytes = get_broadcast_limit(hashes.sparkSession)
        self._width = block_width = min(
            _BLOCK_WORDS, (max_bytes - _ROW_BYTES) // _WORD_BYTES
        )
        if block_width < 1:
            return
        hashes = materialize(hashes.select("_hash"))
        first_hashes = hashes.take(2 * block_width + 1)
        if len(first_hashes) <= 2 * block_width:
            # Compare small sets of hashes directly to avoid a join.
            self._listed = [key_hash for (key_hash,) in first_hashes]
            self.is_selective = True
            return
        num_hashes = hashes.count()
        required_blocks = num_hashes // (_KEYS_PER_WORD * block_width) + 1
        self._size = min(
            required_blocks, max_bytes // (_ROW_BYTES + _WORD_BYTES * block_width)
        )
        self.is_selective = (
            num_hashes <= _SATURATED_KEYS_PER_WORD * block_width * self._size
        )
        self._blocks = F.broadcast(materialize(self._filled(hashes)))

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from all keys in ``rows``. Probed tables must have the same key types."""
        return cls(rows.select(F.xxhash64(*keys).alias("_hash")), keys)

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the duplicate keys in ``rows``, shuffling only key hashes."""
        counts = rows.groupBy(F.xxhash64(*keys).alias("_hash")).count()
        return cls(counts.filter("count > 1"), keys)

    def marked(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col``: true if the row matches the filter, otherwise false."""
        if self._listed is not None:
            hashes = F.expr(
                f"array({', '.join(f'{key_hash}L' for key_hash in self._listed)})"
            )
            is_match = F.array_contains(hashes, F.xxhash64(*self._keys))
            return rows.withColumn(flag_col, is_match if self._listed else F.lit(False))
        if self._blocks is None:
            return rows.withColumn(flag_col, F.lit(True))
        (block_index, word_index), mask = self._place(), F.expr(_BIT_MASK_SQL)
        hashed = rows.withColumn("_hash", F.xxhash64(*self._keys))
        return (
            hashed.join(self._blocks, block_index == F.col("_block"), "left")
            .withColumn(
                flag_col, F.get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
            )
            .drop("_hash", "_block", "_words")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the matching and non-matching rows. Each result scans ``rows`` separately."""
        flagged = self.marked(rows, "_caught")
        is_match = F.col("_caught")
        return flagged.filter(is_match).drop("_caught"), flagged.filter(~is_match).drop(
            "_caught"
        )

    def _filled(self, hashes: DataFrame) -> DataFrame:
        """Build the filter's blocks, repartitioning first so tasks don't each shuffle a full filter."""
        block_index, word_index = self._place()
        partitioned = hashes.withColumn("_block", block_index).repartition("_block")
        masks = partitioned.withColumns(
            {"_slot": word_index, "_bits": F.expr(_BIT_MASK_SQL)}
        )
        words_sql = ", ".join(
            f"bit_or(if(_slot = {i}, _bits, 0L))" for i in range(self._width)
        )
        return masks.groupBy("_block").agg(
            F.expr(f"array({words_sql})").alias("_words")
        )

    def _place(self) -> tuple[Column, Column]:
        """Return a hash's block index and its word index within that block."""
        block_index = F.expr(f"pmod(_hash div {self._width}, {self._size})")
        return block_index, F.expr(f"int(pmod(_hash, {self._width}))")


def without_repeats(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate like ``first_per_key``, optimized for stored data with mostly unique keys.

    Rows with unique keys generally skip the shuffle, at the cost of scanning ``rows`` three times.
    """
    possible_duplicates, unique_rows = BloomFilter.of_repeated(rows, keys).split(rows)
    return unique_rows.unionByName(first_per_key(possible_duplicates, keys, order))
