"""Approximate set membership for any number of hashes in bounded memory, where some false positives are acceptable."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    xxhash64,
)

from reviewtide.llm.tasks import settle
from reviewtide.llm.words import find_sorted

# The bitmap used to split rows is broadcast as a table of 64-bit words, so it has at most 2 ** 22 (index, word) rows.
_PARTING_BITS = 28


@dataclass(frozen=True)
class SparseHashBitmap:
    """A sparse bitmap indexed by the low ``bits`` of each hash. Only non-zero 64-bit ``words`` are stored."""

    bits: int
    places: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hash_col: str, bits: int) -> SparseHashBitmap:
        """Build a bitmap of the hashes in ``hash_col``, using at most 2 ** (``bits`` - 2) bytes for any input size."""
        words = _build_bitmap_words(rows, col(hash_col), bits)
        return cls(
            bits,
            *[column.to_numpy() for column in words.toArrow().sort_by("place").columns],
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & (1 << self.bits) - 1
        positions = find_sorted(self.places, slots >> 6)
        is_set = positions >= 0
        is_set[is_set] = self.words[positions[is_set]] >> (slots[is_set] & 63) & 1
        return is_set


def split_by_key_membership(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` are definitely not in ``table`` and those that may match.

    ``rows`` is not shuffled, and only the possible matches need to be joined to the table. The false positive rate
    grows with the table: 0.4% for a million keys, a third for a hundred million. Key types must match on both sides.
    """
    key_hash = xxhash64(*keys)
    words = settle(_build_bitmap_words(table, key_hash, _PARTING_BITS)).toDF(
        "_place", "_word"
    )
    word_index, bit_mask = _slot(key_hash, _PARTING_BITS)
    joined = rows.join(broadcast(words), word_index == col("_place"), "left")
    is_set = coalesce("_word", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(~is_set).drop(*words.columns), joined.filter(is_set).drop(
        *words.columns
    )


def _slot(hashes: Column, bits: int) -> tuple[Column, Column]:
    """Return each hash's word index in the bitmap and its bit mask within that word."""
    slot = hashes.bitwiseAND((1 << bits) - 1)
    return shiftright(slot, 6), call_function(
        "shiftleft", lit(1).cast("long"), slot.bitwiseAND(63).cast("int")
    )


def _build_bitmap_words(rows: DataFrame, hashes: Column, bits: int) -> DataFrame:
    word_index, bit_mask = _slot(hashes, bits)
    return rows.groupBy(word_index.alias("place")).agg(bit_or(bit_mask).alias("word"))
