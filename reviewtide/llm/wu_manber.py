"""Wu-Manber multi-pattern matching over words instead of characters."""

from __future__ import annotations

import numpy as np

from reviewtide.llm.words import Words, combine_hashes, downcast_ints, ragged_indices

_BLOCK_WORDS = 3

# Blocks whose hashes collide get the shorter shift, so keep the table at least this sparse.
_SLOTS_PER_BLOCK = 8

# A batch of texts is split into lanes of this many words, which are scanned in lockstep.
_LANE_WORDS = 512


class WuManberMatcher:
    """Finds all occurrences of distinct, non-empty patterns, given as word ``starts`` and ``lengths`` in ``source``.

    Overlapping patterns share their bytes, so indexing every window of a text needs little memory beyond the tables.
    The shortest pattern limits the maximum shift, so patterns are grouped by length, within a factor of two,
    to keep one short pattern from slowing the search for the long ones.
    """

    def __init__(self, source: Words, starts: np.ndarray, lengths: np.ndarray):
        self.lengths = downcast_ints(lengths)
        self._data = source.data
        self._bounds = downcast_ints(
            np.stack(
                [source.starts[starts], source.starts[starts + lengths] - 1], axis=1
            )
        )
        size_classes = np.log2(lengths).astype(int)
        groups = [
            np.flatnonzero(size_classes == size_class)
            for size_class in np.unique(size_classes)
        ]
        self._tables = [
            _SearchTables(source, group, starts[group], int(lengths[group].min()))
            for group in groups
        ]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of each match. Matches never cross text boundaries."""
        candidates = [tables.candidates(words.hashes) for tables in self._tables]
        starts, pattern_ids = np.hstack([np.empty((2, 0), np.int64), *candidates])
        ends = starts + self.lengths[pattern_ids]
        in_bounds = ends <= words.first[words.owners[starts] + 1]
        starts, ends, pattern_ids = (
            starts[in_bounds],
            ends[in_bounds],
            pattern_ids[in_bounds],
        )
        patterns = (
            self._data[low:high] for low, high in self._bounds[pattern_ids].tolist()
        )
        is_match = np.fromiter(
            map(bytes.__eq__, words.phrases(starts, ends), patterns), bool, len(starts)
        )
        return starts[is_match], pattern_ids[is_match]


class _SearchTables:
    """The shift table and hash buckets for a group of patterns, built from the first ``span`` words of each."""

    def __init__(
        self, source: Words, pattern_ids: np.ndarray, starts: np.ndarray, span: int
    ):
        self.span = span
        self.block = min(_BLOCK_WORDS, span)
        max_shift = span - self.block + 1
        num_slots = (
            1
            << (
                _SLOTS_PER_BLOCK * min(len(pattern_ids) * max_shift, len(source))
            ).bit_length()
        )
        self.shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        block_slots = self._slot(source.hashes, np.arange(len(source) - self.block + 1))
        for shift in reversed(range(max_shift)):
            self.shifts[block_slots[starts + span - self.block - shift]] = shift

        keys = self._bucket(source.hashes, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.members = downcast_ints(pattern_ids[order])

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return candidate matches as two rows: zero-shift positions, and the pattern indices in their buckets."""
        num_positions = max(len(hashes) - self.span + 1, 0)
        starts = np.arange(0, num_positions, _LANE_WORDS)
        lane_ends = np.minimum(starts + _LANE_WORDS, num_positions)
        hits = [starts[:0]]
        while len(starts):
            shift = self.shifts[self._slot(hashes, starts + self.span - self.block)]
            hits.append(starts[shift == 0])
            starts = starts + np.maximum(shift, 1)
            starts, lane_ends = (
                starts[starts < lane_ends],
                lane_ends[starts < lane_ends],
            )

        starts = np.concatenate(hits)
        keys = self._bucket(hashes, starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        hit_ids, bucket_offsets = ragged_indices(
            np.searchsorted(self.keys, keys, "right") - bucket_starts
        )
        return np.stack(
            [starts[hit_ids], self.members[bucket_starts[hit_ids] + bucket_offsets]]
        )

    def _block_hash(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return combine_hashes(
            *[hashes[starts + offset] for offset in range(self.block)]
        )

    def _slot(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._block_hash(hashes, starts).view(np.int64) & (len(self.shifts) - 1)

    def _bucket(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute bucket keys from both the last and first block of each span, as many patterns may share a suffix."""
        return combine_hashes(
            self._block_hash(hashes, starts + self.span - self.block),
            self._block_hash(hashes, starts),
        )
