"""Tokenisation of text batches into flat arrays, so that tasks can process words without a per-word loop."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# Lower-cases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
NO_PUNCTUATION = bytes(
    LOWER_CASE[byte] if byte in _ALPHANUMERIC or byte > 127 else 32
    for byte in range(256)
)

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts, split on ASCII whitespace after applying the byte table ``translation``.

    ``data`` holds all words in order, each followed by one space, so consecutive words form a contiguous slice.
    Word ``i`` starts at byte ``starts[i]``, and text ``t`` spans the words from ``first[t]`` to ``first[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], translation: bytes | None = None):
        table = (
            translation.translate(_WHITESPACE_TO_SPACE)
            if translation
            else _WHITESPACE_TO_SPACE
        )
        translated = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(table), np.uint8
        )
        is_space = translated == _SPACE
        is_extra_space = is_space[1:] & is_space[:-1]
        self.data = translated[1:][~is_extra_space].tobytes()
        self.starts = np.append(
            0, np.flatnonzero(np.frombuffer(self.data, np.uint8) == _SPACE) + 1
        )
        bounds = offsets([len(text) + 1 for text in texts])
        self.first = np.searchsorted(
            self.starts,
            bounds - np.searchsorted(np.flatnonzero(is_extra_space), bounds),
        )
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return np.diff(self.starts) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts[:-1], self.lengths)

    def distinct(self) -> tuple[Words, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary as a single text and each word's index into it."""
        encoded = slices(self.data, self.starts).dictionary_encode()
        return Words([concat_bytes(encoded.dictionary)]), encoded.indices.to_numpy()

    def phrases(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the space-separated words in each range ``[start, end)``."""
        data = self.data
        return [
            data[low:high]
            for low, high in zip(
                self.starts[start].tolist(), (self.starts[end] - 1).tolist()
            )
        ]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that lies within a single text."""
        text_ids, positions = ragged_indices(np.maximum(self.counts - size + 1, 0))
        return self.first[text_ids] + positions

    def window_ranks(self, size: int) -> np.ndarray:
        """Return the dense rank of every window of ``size`` words, computed by prefix doubling."""
        ranks = (
            slices(self.data, self.starts)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        width = 1
        while width < size:
            step = min(width, size - width)
            pairs, order = sort_with_indices(
                ranks[:-step] << len(self).bit_length() | ranks[step:]
            )
            ranks = np.empty_like(order)
            ranks[order] = np.cumsum(run_start_mask(pairs)) - 1
            width += step
        return ranks


def slices(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def concat_bytes(parts: pa.Array) -> bytes:
    """Concatenate the values of a binary array."""
    list_array = pa.LargeListArray.from_arrays(
        [0, len(parts)], parts.cast(pa.large_binary())
    )
    return pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))[0].as_py()


def find_sorted(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``values``, or -1 if it is missing."""
    if not len(values):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(values, targets), len(values) - 1)
    return np.where(values[indices] == targets, indices, -1)


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def downcast_ints(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest signed dtype that holds them."""
    return values.astype(np.min_scalar_type(-1 - int(values.max(initial=0))))


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return segment_ids, np.arange(len(segment_ids)) - offsets(sizes)[segment_ids]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys, returning the sorted keys and their original indices.

    A direct sort is several times faster than argsort, so each index is packed into its key's low bits if it fits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine several hash columns into one hash per row. Column order matters."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= _ODD_MULTIPLIER
        combined += column.astype(np.uint64, copy=False)
    return mix64(combined)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash per window of ``size`` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - size + 1, 0)
    return combine_hashes(*[hashes[offset : offset + count] for offset in range(size)])


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full length of each span of ``data``, reading eight bytes at a time."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[start] & _PREFIX_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _ODD_MULTIPLIER
        )

    hashes = hash_chunk(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunks = (lengths[long_spans] - 1) // 8
        span_ids, chunk_ids = ragged_indices(extra_chunks)
        offset = 8 * (chunk_ids + 1)
        tail_hashes = hash_chunk(
            starts[long_spans][span_ids] + offset,
            lengths[long_spans][span_ids] - offset,
        )
        hashes[long_spans] = combine_hashes(
            hashes[long_spans], np.add.reduceat(tail_hashes, offsets(extra_chunks)[:-1])
        )
    return hashes
