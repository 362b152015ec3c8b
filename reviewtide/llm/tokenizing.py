"""Byte-level BPE tokenization with a per-word token id cache shared across texts."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from reviewtide.llm.words import (
    combine_hashes,
    concat_bytes,
    offsets,
    run_start_mask,
    slices,
)

TOKEN_ID = np.dtype("<u4")

_CACHE_SLOTS = 1 << 21
_MAX_CACHED_IDS = 1 << 23
_KEY_LANES = 3
_KEY_MASKS = (255 * np.tri(8 * _KEY_LANES, k=-1, dtype=np.uint8)).view("<u8")

_BYTES_PER_STRING = 1_000
_STRINGS_PER_CALL = 32


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition. Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        encoding="utf-8",
    ) as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, memoized so its token cache persists across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges a word with the whitespace after it, so texts are split into chunks at
    those boundaries and each chunk's ids are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizers.ByteLevel.alphabet()
            )
            and not any(
                token.rstrip or len(token.content.split()) != 1
                for token in added_tokens
            )
        )
        self._tokenizer = tokenizer
        if self._by_words:
            vocabulary = tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._token_bytes[[vocabulary[token.content] for token in added_tokens]] = [
                len(token.content.encode()) for token in added_tokens
            ]
            self._memory = _TokenCache()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        strings = [text.decode(errors="replace") for text in texts]
        if not self._by_words:
            return [np.array(ids, TOKEN_ID) for ids in self._ids(strings)]
        texts = [string.encode() for string in strings]
        data = b"".join(texts)
        text_offsets = offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_find_word_ends(data)] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        keys = _TokenCache.keys(data, chunk_offsets)
        starts, sizes = self._memory.recall(keys)
        misses = np.flatnonzero(sizes == 0)
        uncached = slices(data, chunk_offsets).take(misses).dictionary_encode()
        dict_idx = uncached.indices.to_numpy()
        bounds = self._memory.store(*self._encode_parts(uncached.dictionary))
        starts[misses], sizes[misses] = bounds[dict_idx], np.diff(bounds)[dict_idx]
        self._memory.remember(keys[misses], starts[misses], sizes[misses])

        token_offsets = offsets(sizes)
        ids = self._memory.ids[
            np.repeat(starts - token_offsets[:-1], sizes) + np.arange(token_offsets[-1])
        ]
        return np.split(
            ids, token_offsets[np.searchsorted(chunk_offsets, text_offsets[1:])]
        )[:-1]

    def _encode_parts(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and each chunk's offset. Chunks that BPE cannot merge are encoded as one string."""
        data = concat_bytes(chunks)
        chunk_offsets = offsets(pc.binary_length(chunks).to_numpy())
        is_split = ~np.isin(
            chunk_offsets, _find_word_ends(data), kind="table"
        ) | run_start_mask(chunk_offsets // _BYTES_PER_STRING)
        split_offsets = chunk_offsets[is_split].tolist()
        strings = [
            data[start:end].decode()
            for start, end in zip(split_offsets, split_offsets[1:])
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(strings)), TOKEN_ID)
        return ids, np.searchsorted(offsets(self._token_bytes[ids]), chunk_offsets)

    def _ids(self, strings: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


class _TokenCache:
    """Fixed-size, direct-mapped cache of token ids for short chunks. A collision evicts the existing entry.

    Each row stores the chunk itself in three 8-byte lanes, followed by the location of its tokens in ``ids``.
    """

    def __init__(self) -> None:
        self._table = np.zeros((_CACHE_SLOTS, _KEY_LANES + 1), np.uint64)
        self.ids = np.empty(_MAX_CACHED_IDS, TOKEN_ID)
        self._used = 0

    @staticmethod
    def keys(data: bytes, chunk_offsets: np.ndarray) -> np.ndarray:
        """Build a cache key from each chunk's bytes and length. Chunks over 23 bytes get an all-zero key."""
        starts = chunk_offsets[:-1]
        lengths = np.diff(chunk_offsets)
        keys = np.ndarray(
            len(data) + 1,
            f"V{8 * _KEY_LANES}",
            data + bytes(8 * _KEY_LANES),
            strides=(1,),
        )[starts]
        key_lengths = np.where(lengths < 8 * _KEY_LANES, lengths, 0)
        keys = keys.view("<u8").reshape(-1, _KEY_LANES) & _KEY_MASKS.take(
            key_lengths, axis=0
        )
        keys[:, -1] |= key_lengths.astype(np.uint64) << 56
        return keys

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each chunk's offset in ``ids`` and its token count. The count is 0 on a cache miss."""
        if self._used > _MAX_CACHED_IDS:
            self._table[:], self._used = 0, 0
        rows = self._table.take(self._slots(keys), axis=0)
        is_hit = np.logical_and.reduce(
            [rows[:, lane] == keys[:, lane] for lane in range(_KEY_LANES)]
        )
        locations = rows[:, -1].astype(np.int64) * is_hit
        return locations >> 8, locations & 255

    def store(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Append ``ids`` to the buffer and return ``bounds`` as buffer offsets."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self.ids):
            self.ids = np.concatenate([self.ids[:start], ids])
        self.ids[start : self._used] = ids
        return start + bounds

    def remember(self, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        is_cacheable = keys[:, -1] != 0
        rows = np.column_stack([keys, (starts << 8 | sizes).astype(np.uint64)])[
            is_cacheable
        ]
        slots, first_idx = np.unique(self._slots(keys[is_cacheable]), return_index=True)
        self._table[slots] = rows[first_idx]

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return combine_hashes(*keys.T).view(np.int64) & (_CACHE_SLOTS - 1)


def _find_word_ends(data: bytes) -> np.ndarray:
    """Return offsets of spaces and newlines after a known non-whitespace character (ASCII, or U+00C0 to U+07FF)."""
    values = np.frombuffer(data, np.uint8)
    whitespace_idx = np.flatnonzero((values[2:] == 32) | (values[2:] == 10)) + 2
    last_byte = values[whitespace_idx - 1]
    lead_byte = values[whitespace_idx - 2]
    return whitespace_idx[
        (last_byte > 32) & (last_byte < 127) | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    ]
