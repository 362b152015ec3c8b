"""Elias-Fano encoding of non-decreasing sequences, with vectorized reads directly from the encoded bytes."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from reviewtide.llm.words import run_start_mask

_HEADER_BYTES = 16
_BISECTIONS_PER_PASS = 2


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty sorted array of integers from 0 to 2 ** 56, using about 2 + log2(mean gap) bits each.

    The low bits of the values are bit-packed. The high parts are unary-coded: value ``i`` sets the bit at its
    high part plus ``i``, so one bits count values and zero bits count increments of the high part.
    """
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    indices = np.arange(len(values))
    bit_offsets = indices * width
    low = (values & (1 << width) - 1).astype(np.uint64)
    shifts = (bit_offsets & 63).astype(np.uint64)
    first_in_word = np.flatnonzero(run_start_mask(bit_offsets >> 6))
    last_in_word = np.append(first_in_word[1:], len(values)) - 1
    low_words = np.zeros(_count_low_bit_words(len(values), width), "<u8")
    low_words[: len(first_in_word)] = np.bitwise_or.reduceat(
        low << shifts, first_in_word
    )
    low_words[1 : len(first_in_word) + 1] |= (
        low[last_in_word] >> (63 - shifts[last_in_word]) >> 1
    )

    positions = (values >> width) + indices
    high_bits = np.zeros(positions[-1] + 2, bool)
    high_bits[positions] = True
    header = np.array([len(values), width], "<i8")
    return np.concatenate(
        [
            header.view(np.uint8),
            low_words.view(np.uint8),
            np.packbits(high_bits, bitorder="little"),
        ]
    )


def _count_low_bit_words(count: int, width: int) -> int:
    """Return the number of 64-bit words for the low bits, padded so an 8-byte read at any value stays in bounds."""
    return count * width // 64 + 2


class EliasFano:
    """A zero-copy view of the bytes produced by ``encode``, which may be memory-mapped.

    The positions of the one and zero bits are indexed lazily and cached for the lifetime of the view.
    """

    def __init__(self, encoded: np.ndarray):
        self._count, self._width = np.frombuffer(
            encoded[:_HEADER_BYTES].tobytes(), "<i8"
        ).tolist()
        low_bytes = 8 * _count_low_bit_words(self._count, self._width)
        self._lanes = np.ndarray(low_bytes - 7, "<i8", encoded, _HEADER_BYTES, (1,))
        self._high = encoded[_HEADER_BYTES + low_bytes :]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices) << self._width | self._low(indices)

    def successor(
        self,
        targets: np.ndarray,
        start: np.ndarray | int = 0,
        stop: np.ndarray | int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match.

        The zero bits locate the bucket of values sharing the target's high part, whose low bits are then
        binary-searched. The search is limited to the index range ``[start, stop)``.
        """
        high = np.minimum(targets >> self._width, len(self._zeros) - 2)
        low = targets - (high << self._width)
        indices = np.maximum(self._zeros.take(high) - high + 1, start)
        end = np.minimum(
            self._zeros.take(high + 1) - high, self._count if stop is None else stop
        )

        pending = np.flatnonzero(end - indices > 1)
        begin = indices[pending]
        size = (end - indices)[pending]
        target_low = low[pending]
        while len(pending):
            for _ in range(_BISECTIONS_PER_PASS):
                half = size >> 1
                begin += half * (
                    self._low(begin + np.maximum(half - 1, 0)) < target_low
                )
                size -= half
            indices[pending] = begin
            active = np.flatnonzero(size > 1)
            pending = pending[active]
            begin = begin[active]
            size = size[active]
            target_low = target_low[active]
        candidate_low = self._low(np.minimum(indices, self._count - 1))
        in_range = indices < end
        return indices + (in_range & (candidate_low < low)), in_range & (
            candidate_low == low
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._lanes[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._high, bitorder="little").view(bool))

    @cached_property
    def _zeros(self) -> np.ndarray:
        """Positions of the zero bits, preceded by a sentinel at -1."""
        return (
            np.flatnonzero(
                np.append(
                    True, np.unpackbits(~self._high, bitorder="little").view(bool)
                )
            )
            - 1
        )
