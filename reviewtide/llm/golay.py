"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

The Golay code is a perfect code: every 23-bit segment is within Hamming distance 3 of exactly one of 4,096
codewords. A segment and its one-bit neighbours decode to at most six codewords. Two segments within Hamming
distance 2 share a neighbour, and therefore a codeword.

A 12-bit codeword index is not selective enough for a large corpus, so it is combined with bits that must match
exactly. Each half of the fingerprint is split into three bit ranges, and dropping the same range from both halves
gives two segments. If three bits differ, one half contains at most one of them. Dropping the range with that bit
(or, if there is none, any range with a differing bit) makes that half's segments equal and leaves at most two
differing bits in the other half's.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial of the (23, 12) code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_MAX_NEARBY_CODEWORDS = 6

# Start (inclusive) and end (exclusive) of the three bit ranges in a 32-bit half.
_BIT_RANGES = ((0, 11), (11, 22), (22, 32))


def codeword_index(segments: np.ndarray) -> np.ndarray:
    """Return the 12 data bits of the codeword nearest to each segment."""
    return (segments ^ _error_patterns()[_syndromes(segments)]) >> _CHECK_BITS


def nearby_indices(segments: np.ndarray) -> np.ndarray:
    """Return one row of codeword indices per segment, covering the segment and its one-bit neighbours.

    Short rows are padded by repeating the last index.
    """
    return (segments[:, None] ^ _nearby_patterns()[_syndromes(segments)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and each key's fingerprint index. Fingerprints within ``MAX_DISTANCE`` bits share a key."""
    halves = [fingerprints & 0xFFFFFFFF, (fingerprints >> 32) & 0xFFFFFFFF]
    keys, fingerprint_indices = [], []
    for low, high in _BIT_RANGES:
        segments = [
            (half >> high << low) | (half & ((1 << low) - 1)) for half in halves
        ]
        for exact, fuzzy in (segments, segments[::-1]):
            indices = nearby_indices(fuzzy)
            row, column = np.nonzero(np.diff(indices, axis=1, prepend=-1))
            table_id = len(keys)
            keys.append(
                (table_id << _LENGTH | exact[row]) << _INDEX_BITS | indices[row, column]
            )
            fingerprint_indices.append(row)
    return np.concatenate(keys), np.concatenate(fingerprint_indices)


def _syndromes(segments: np.ndarray) -> np.ndarray:
    remainders = segments.copy()
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        remainders ^= (remainders >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return remainders


@cache
def _error_patterns() -> np.ndarray:
    """Build the lookup table from syndrome to error pattern: up to three bit flips that give the nearest codeword."""
    flips = [bits for count in range(4) for bits in combinations(range(_LENGTH), count)]
    patterns = np.array([sum(1 << bit for bit in bits) for bits in flips], np.int64)
    return patterns[np.argsort(_syndromes(patterns))]


@cache
def _nearby_patterns() -> np.ndarray:
    """Build the lookup table from syndrome to XOR masks, one per codeword that a segment or a neighbour decodes to."""
    flips = np.array([0, *(1 << bit for bit in range(_LENGTH))], np.int64)
    errors = _error_patterns()
    patterns = flips ^ errors[_syndromes(errors[:, None] ^ flips)]
    distinct = map(np.unique, patterns)
    return np.array(
        [np.pad(row, (0, _MAX_NEARBY_CODEWORDS - len(row)), "edge") for row in distinct]
    )
