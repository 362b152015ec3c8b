"""An interpolated Kneser-Ney trigram model stored as an Elias-Fano trie (following Pibiri and Venturini).

Each path starts at the word immediately before the predicted word, so all n-gram orders of a context are co-located:

    last ── bigram               the last word, and the words that follow it
      └──── pair ── trigram      the word before the last, and the words that follow both

Each level stores two monotone sequences: pointers to each parent's first child, and the children's word ids. A
parent's child ids are offset by the previous parent's last value, so finding a child takes one successor search.

A trie may be one shard of a model and hold only some of the words that follow a context. It is then smoothed with
the totals across all shards. The back-off of such a split pair is also needed in shards with none of its trigrams, so
it is applied one word early, on the bigram of the same two words, and shards that do hold the pair subtract it again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np

from reviewtide.llm import elias_fano
from reviewtide.llm.elias_fano import EliasFano
from reviewtide.llm.words import find_sorted, offsets, run_start_mask, sort_with_indices

_CODEBOOK_SIZE = 256

Unigrams = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ContextStats:
    """The total count and number of distinct following words for each context, sorted by key."""

    keys: np.ndarray
    totals: np.ndarray
    followers: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> ContextStats:
        return ContextStats(
            self.keys[chosen], self.totals[chosen], self.followers[chosen]
        )

    def completed(self, global_stats: ContextStats) -> ContextStats:
        """Return a copy with values overridden by ``global_stats`` for matching keys."""
        indices = find_sorted(global_stats.keys, self.keys)
        totals = self.totals.copy()
        followers = self.followers.copy()
        is_match = indices >= 0
        totals[is_match], followers[is_match] = (
            global_stats.totals[indices[is_match]],
            global_stats.followers[indices[is_match]],
        )
        return ContextStats(self.keys, totals, followers)

    def backoffs(self, discount: float) -> np.ndarray:
        return discount * self.followers / self.totals

    def log_backoffs(self, keys: np.ndarray, discount: float) -> np.ndarray:
        """Return the log10 back-off weight for each key, or 0 if the key is missing."""
        return np.append(np.log10(self.backoffs(discount)), 0.0)[
            find_sorted(self.keys, keys)
        ]


EMPTY_CONTEXT_STATS = ContextStats(*np.zeros((3, 0), np.int64))


@dataclass(frozen=True)
class Smoothing:
    """Parameters shared by all shards: the discounts, and global stats for one-word contexts split across shards."""

    bigram_discount: float
    trigram_discount: float
    words: ContextStats = EMPTY_CONTEXT_STATS

    def word_backoffs(self, ids: np.ndarray) -> np.ndarray:
        return self.words.log_backoffs(ids, self.bigram_discount)

    def prepaid(self, pair_stats: ContextStats, keys: np.ndarray) -> np.ndarray:
        """Return the log10 back-offs of split pairs, rounded identically wherever they are added or subtracted."""
        return pair_stats.log_backoffs(keys, self.trigram_discount).astype(np.float16)


class TrigramCounts:
    """Counts of word id trigrams, sorted into trie levels. The input may contain duplicate trigrams."""

    def __init__(
        self, before: np.ndarray, last: np.ndarray, word: np.ndarray, counts: np.ndarray
    ):
        self.root, self.last_ids, last = _build_nodes(np.zeros_like(last), last)
        self.pair_parents, self.pair_ids, pair_nodes = _build_nodes(last, before)
        self.trigram_parents, self.trigram_ids, trigram_nodes = _build_nodes(
            pair_nodes, word
        )
        last_nodes = self.pair_parents[self.trigram_parents]
        self.bigram_parents, self.bigram_ids, self.bigram = _build_nodes(
            last_nodes, self.trigram_ids
        )

        # Bigrams use continuation counts (distinct preceding words) rather than occurrence counts.
        self.bigram_counts = np.bincount(self.bigram)
        self.trigram_counts = np.bincount(trigram_nodes, counts).astype(np.int64)

    def distinct(self) -> np.ndarray:
        """Return the four input arrays stacked, with trigrams deduplicated and their counts summed."""
        before = self.pair_ids[self.trigram_parents]
        last = self.last_ids[self.pair_parents][self.trigram_parents]
        return np.stack([before, last, self.trigram_ids, self.trigram_counts])

    def words(self) -> ContextStats:
        return _compute_context_stats(
            self.last_ids, self.bigram_parents, self.bigram_counts
        )

    def pairs(self) -> ContextStats:
        keys = encode_pair_keys(self.pair_ids, self.last_ids[self.pair_parents])
        return _compute_context_stats(keys, self.trigram_parents, self.trigram_counts)

    def rare(self) -> list[int]:
        """Return the counts of counts: the number of bigrams with count 1 and 2, then the same for trigrams."""
        return [
            int((counts == n).sum())
            for counts in (self.bigram_counts, self.trigram_counts)
            for n in (1, 2)
        ]


def encode_pair_keys(before: np.ndarray | int, last: np.ndarray | int) -> np.ndarray:
    """Encode two ids losslessly as one complex number, which sorts by its real part (``last``) first."""
    return last + 1j * before


def pair_ids(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys.imag.astype(np.int64), keys.real.astype(np.int64)


def estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate the bigram and trigram discounts from the output of ``TrigramCounts.rare``."""
    return [
        min(max(n1 / max(n1 + 2 * n2, 1), 0.5), 0.98)
        for n1, n2 in (counts_of_counts[:2], counts_of_counts[2:])
    ]


def build_trie(
    before: np.ndarray,
    last: np.ndarray,
    word: np.ndarray,
    counts: np.ndarray,
    unigrams: Unigrams,
    smoothing: Smoothing | None = None,
    split_pairs: ContextStats = EMPTY_CONTEXT_STATS,
    eos_id: int = 0,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from counts of word id trigrams. The input may contain duplicate trigrams.

    ``unigrams`` returns the unigram probabilities that bigrams back off to. For one shard of a model, pass the
    shared ``smoothing`` and, in ``split_pairs``, the global stats of the split pairs among its pairs and bigrams.
    No back-off is applied early on ``eos_id``, since no word follows it in the same text.
    """
    shard = TrigramCounts(before, last, word, counts)
    smoothing = smoothing or Smoothing(*estimate_discounts(shard.rare()))
    word_stats = shard.words().completed(smoothing.words)
    pair_stats = shard.pairs().completed(split_pairs)
    bigram_probs, last_backoffs = _smooth(
        shard.bigram_parents,
        shard.bigram_counts,
        unigrams(shard.bigram_ids),
        word_stats,
        smoothing.bigram_discount,
    )
    trigram_probs, pair_backoffs = _smooth(
        shard.trigram_parents,
        shard.trigram_counts,
        bigram_probs[shard.bigram],
        pair_stats,
        smoothing.trigram_discount,
    )
    arrays = (
        _encode_level("last", shard.root, shard.last_ids, last_backoffs)
        | _encode_level("bigram", shard.bigram_parents, shard.bigram_ids, bigram_probs)
        | _encode_level("pair", shard.pair_parents, shard.pair_ids, pair_backoffs)
        | _encode_level(
            "trigram", shard.trigram_parents, shard.trigram_ids, trigram_probs
        )
    )
    if len(split_pairs.keys):
        early_backoffs = smoothing.prepaid(
            split_pairs,
            encode_pair_keys(shard.last_ids[shard.bigram_parents], shard.bigram_ids),
        )
        early_backoffs[shard.bigram_ids == eos_id] = 0
        arrays |= {
            "paid_ahead": early_backoffs,
            "prepaid": smoothing.prepaid(split_pairs, pair_stats.keys),
        }
    return arrays


class TrigramTrie:
    """Query interface for the arrays from ``build_trie``. Requires the same ``smoothing`` used to build them."""

    def __init__(
        self, arrays: Mapping[str, np.ndarray], smoothing: Smoothing | None = None
    ):
        self._last, self._bigram, self._pair, self._trigram = (
            _TrieLevel(name, arrays) for name in ("last", "bigram", "pair", "trigram")
        )
        self._smoothing = smoothing
        self._paid_ahead = arrays.get("paid_ahead")
        self._prepaid = arrays.get("prepaid")

    def score(
        self, before: np.ndarray, last: np.ndarray, word: np.ndarray, unigrams: Unigrams
    ) -> np.ndarray:
        """Return the log10 probability of each word given the two preceding words. Sorted queries are fastest.

        A split pair's back-off is applied to the previous word, so only the sum over a text is a valid log probability.
        """
        last_nodes = self._last.find(np.zeros_like(last), last)
        pair_nodes = self._pair.find(last_nodes, before)
        trigram_nodes = self._trigram.find(pair_nodes, word)
        log_probs = self._trigram.values(trigram_nodes)

        unseen = np.flatnonzero(trigram_nodes < 0)
        bigram_nodes = self._bigram.find(last_nodes[unseen], word[unseen])
        backoffs = self._last.values(last_nodes[unseen])
        if self._smoothing:
            backoffs = np.where(
                last_nodes[unseen] < 0,
                self._smoothing.word_backoffs(last[unseen]),
                backoffs,
            )
        lower_order_log_probs = np.where(
            bigram_nodes < 0,
            backoffs + np.log10(unigrams(word[unseen])),
            self._bigram.values(bigram_nodes),
        )
        log_probs[unseen] = (
            self._pair.values(pair_nodes[unseen]) + lower_order_log_probs
        )

        if self._prepaid is not None:
            log_probs -= np.where(pair_nodes < 0, 0, self._prepaid[pair_nodes])
            split_word_idx = np.flatnonzero(np.isin(word, self._smoothing.words.keys))
            bigram_nodes = self._bigram.find(
                last_nodes[split_word_idx], word[split_word_idx]
            )
            log_probs[split_word_idx] += np.where(
                bigram_nodes < 0, 0, self._paid_ahead[bigram_nodes]
            )
        return log_probs


class _TrieLevel:
    def __init__(self, name: str, arrays: Mapping[str, np.ndarray]):
        self._pointers = EliasFano(arrays[f"{name}_pointers"])
        self._ids = EliasFano(arrays[f"{name}_ids"])
        self._codes = arrays[f"{name}_codes"]
        self._codebook = arrays[f"{name}_codebook"]

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each parent's child node with the given word id, or -1 if there is none or the parent is -1."""
        is_run_start = run_start_mask(parents, ids)
        parents = parents[is_run_start]
        ids = ids[is_run_start]
        nodes = np.full(is_run_start.sum(), -1)
        valid_idx = np.flatnonzero(parents >= 0)
        is_new_parent = run_start_mask(parents[valid_idx])
        unique_parents = parents[valid_idx][is_new_parent]
        inverse = np.cumsum(is_new_parent) - 1
        start = self._pointers[unique_parents]
        end = self._pointers[unique_parents + 1]
        positions, is_match = self._ids.successor(
            self._ids[start][inverse] + ids[valid_idx] + 1,
            start[inverse] + 1,
            end[inverse] + 1,
        )
        nodes[valid_idx] = np.where(is_match, positions - 1, -1)
        return nodes[np.cumsum(is_run_start) - 1]

    def values(self, nodes: np.ndarray) -> np.ndarray:
        """Return the log10 value stored at each node, or 0 for node -1."""
        return np.where(nodes < 0, 0.0, self._codebook[self._codes[nodes]])


def _build_nodes(
    parents: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and deduplicate (parent, id) pairs. Return their parents, their ids and each input pair's node index."""
    id_bits = int(ids.max()).bit_length()
    if int(parents.max()).bit_length() + id_bits > 63:
        unique_ids, ranks = np.unique(ids, return_inverse=True)
        parents, ranks, nodes = _build_nodes(parents, ranks)
        return parents, unique_ids[ranks], nodes
    keys, order = sort_with_indices(parents << id_bits | ids)
    is_run_start = run_start_mask(keys)
    nodes = np.empty_like(order)
    nodes[order] = np.cumsum(is_run_start) - 1
    return keys[is_run_start] >> id_bits, keys[is_run_start] & (1 << id_bits) - 1, nodes


def _compute_context_stats(
    keys: np.ndarray, parents: np.ndarray, counts: np.ndarray
) -> ContextStats:
    return ContextStats(
        keys, np.bincount(parents, counts).astype(np.int64), np.bincount(parents)
    )


def _smooth(
    parents: np.ndarray,
    counts: np.ndarray,
    lower_order_probs: np.ndarray,
    contexts: ContextStats,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate discounted counts with ``lower_order_probs``. Return the probabilities and per-parent back-offs."""
    backoffs = contexts.backoffs(discount)
    return (counts - discount) / contexts.totals[parents] + backoffs[
        parents
    ] * lower_order_probs, backoffs


def _encode_level(
    name: str, parents: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> dict[str, np.ndarray]:
    """Encode a trie level, quantizing the log10 of ``values`` to 8 bits using the means of 256 equal-width bins."""
    pointers = offsets(np.bincount(parents))
    bases = offsets(ids[pointers[1:] - 1] + 1)
    log_values = np.log10(values)
    codes = (
        (log_values - log_values.min()) * (_CODEBOOK_SIZE / (np.ptp(log_values) + 1e-9))
    ).astype(np.intp)
    codebook = np.bincount(codes, log_values, _CODEBOOK_SIZE) / np.maximum(
        np.bincount(codes, minlength=_CODEBOOK_SIZE), 1
    )
    return {
        f"{name}_pointers": elias_fano.encode(pointers),
        f"{name}_ids": elias_fano.encode(np.append(0, bases[parents] + ids + 1)),
        f"{name}_codes": codes.astype(np.uint8),
        f"{name}_codebook": codebook,
    }
