"""Hashed character n-gram features, stored as sparse rows."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reviewtide.llm.words import offsets, run_start_mask

MAX_NGRAM_LENGTH = 3

# Longer input is processed in overlapping chunks, so no n-gram is lost at a chunk boundary.
PIECE_CHARACTERS = 1 << 18

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``r`` is the slice ``first[r]:first[r + 1]`` of ``features`` (ascending) and ``values``."""

    first: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per row. ``values`` holds one scalar or vector for each entry of ``features``."""
        totals = np.zeros((len(self), *values.shape[1:]))
        is_nonempty = np.diff(self.first) > 0
        totals[is_nonempty] = np.add.reduceat(
            values, self.first[:-1][is_nonempty], dtype=float
        )
        return totals


def count_ngrams(texts: Sequence[bytes], feature_bits: int) -> SparseRows:
    """Count each text's n-grams of up to ``MAX_NGRAM_LENGTH`` characters. A text with no letters gets an empty row.

    Letters and combining marks are lowercased. Each text is padded with a space at both ends, and every run of
    other characters collapses to a single space.
    """
    # Each key packs the text index into the high bits and the feature index into the low bits.
    key_type = np.uint32 if len(texts) << feature_bits < 1 << 32 else np.uint64
    decoded = [f" {text.decode(errors='replace')} " for text in texts]
    joined = "".join(decoded)
    text_offsets = offsets([len(text) for text in decoded])
    has_letter = np.zeros(len(texts), bool)
    completed = []
    codes = np.zeros(0, np.uint32)
    text_ids = np.zeros(0, key_type)
    keys = np.zeros(0, key_type)
    counts = np.zeros(0, np.int64)

    for chunk_start in range(0, len(joined), PIECE_CHARACTERS):
        chunk_codes, is_letter = _normalize_characters(
            joined[chunk_start : chunk_start + PIECE_CHARACTERS]
        )
        lengths = np.diff(np.clip(text_offsets - chunk_start, 0, len(chunk_codes)))
        chunk_text_ids = np.repeat(np.arange(len(texts), dtype=key_type), lengths)
        has_letter[lengths > 0] |= np.logical_or.reduceat(
            is_letter, offsets(lengths)[:-1][lengths > 0]
        )

        overlap = min(len(codes), MAX_NGRAM_LENGTH - 1)
        codes, text_ids = np.append(
            codes[len(codes) - overlap :], chunk_codes
        ), np.append(text_ids[len(codes) - overlap :], chunk_text_ids)
        keep_mask = np.append(
            True,
            (codes[1:] != _SPACE)
            | (codes[:-1] != _SPACE)
            | (text_ids[1:] != text_ids[:-1]),
        )
        codes = codes[keep_mask]
        text_ids = text_ids[keep_mask]
        chunk_keys, chunk_counts = _counted(
            _compute_ngram_keys(codes, text_ids, overlap, feature_bits)
        )

        # The pending counts belong to the last text of the previous chunk. Merge in its counts from this chunk.
        n_continued = (
            np.searchsorted(
                chunk_keys, keys[0] | key_type((1 << feature_bits) - 1), "right"
            )
            if len(keys)
            else 0
        )
        merged_keys, inverse = np.unique(
            np.append(keys, chunk_keys[:n_continued]), return_inverse=True
        )
        merged_counts = np.bincount(
            inverse, np.append(counts, chunk_counts[:n_continued])
        ).astype(np.int64)
        keys = np.append(merged_keys, chunk_keys[n_continued:])
        counts = np.append(merged_counts, chunk_counts[n_continued:])
        pending_start = np.searchsorted(keys, text_ids[-1] << key_type(feature_bits))
        completed.append((keys[:pending_start].copy(), counts[:pending_start].copy()))
        keys = keys[pending_start:]
        counts = counts[pending_start:]

    keys, counts = map(np.concatenate, zip(*completed, (keys, counts)))
    if not has_letter.all():
        keep_mask = has_letter[keys >> key_type(feature_bits)]
        keys, counts = keys[keep_mask], counts[keep_mask]
    row_offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=key_type) << key_type(feature_bits)
    )
    return SparseRows(
        row_offsets, (keys & key_type((1 << feature_bits) - 1)).astype(np.int32), counts
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute sublinear TF-IDF weights, ``(1 + log(count)) * idf``, and L2-normalize each row."""
    weights = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(counts.sums(weights * weights)).astype(np.float32)
    scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    return SparseRows(
        counts.first,
        counts.features,
        weights * np.repeat(scales, np.diff(counts.first)),
    )


def _normalize_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's normalized code point and whether it is a letter."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    unique_codes = np.flatnonzero(np.bincount(code_points))
    characters = list(map(chr, unique_codes.tolist()))
    normalized = np.zeros(unique_codes[-1] + 1, np.uint32)
    is_letter = np.zeros(unique_codes[-1] + 1, bool)
    normalized[unique_codes] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    ]
    is_letter[unique_codes] = list(map(str.isalpha, characters))
    return normalized.take(code_points), is_letter.take(code_points)


def _compute_ngram_keys(
    codes: np.ndarray, text_ids: np.ndarray, overlap: int, feature_bits: int
) -> np.ndarray:
    """Return a key per n-gram, skipping those that span texts or end within the first ``overlap`` characters."""
    hashes = np.zeros(len(codes), np.uint32)
    keys = []
    key_prefixes = text_ids << text_ids.dtype.type(feature_bits)
    for offset in range(min(MAX_NGRAM_LENGTH, len(codes))):
        hashes = hashes[: len(codes) - offset]
        hashes = (
            (hashes ^ hashes >> np.uint32(15)) + codes[offset:]
        ) * _HASH_MULTIPLIER
        is_valid = text_ids[offset:] == text_ids[: len(hashes)]
        is_valid[: max(overlap - offset, 0)] = False
        keys.append(
            (key_prefixes[offset:] | hashes >> np.uint32(32 - feature_bits))[is_valid]
        )
    return np.concatenate(keys)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))
