"""Normalize leetspeak, letter spacing and character repetition with a noisy-channel model.

Each observed word is modelled as a plain word passed through a channel that may replace letters with
homoglyphs, insert separators or repeat letters. Every candidate decoding is a path through a lattice.
The Viterbi algorithm finds the path that minimizes the channel cost plus the cost under a character
language model, which is trained on the unobfuscated words of the corpus itself.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.tasks import blocks, map_batches, map_texts, encode_utf8
from reviewtide.llm.viterbi import DROP, END, FOREIGN, ORDER, SYMBOLS, ViterbiDecoder
from reviewtide.llm.words import Words, offsets, run_start_mask
from reviewtide.operators.layout import repartition_small_input

# The letters that a digit or symbol commonly stands for.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = "*+-./_|~"

# Placeholder for the whitespace between spaced-out letters.
_GAP_MARKER = "\x1f"

# Channel costs, as negative natural log probabilities.
_SUBSTITUTION_COST = 2.0
_LITERAL_COST = 4.0
_SINGLE_CHAR_SEPARATOR_COST = 0.5
_SEPARATOR_COST = 5.0
_DOUBLED_CHAR_COST = 6.0
_REPEATED_CHAR_COST = 1.0
_DELETION_COSTS = [
    *sorted(
        {
            _SINGLE_CHAR_SEPARATOR_COST,
            _SEPARATOR_COST,
            _DOUBLED_CHAR_COST,
            _REPEATED_CHAR_COST,
        }
    ),
    None,
]

# A character's candidates depend on two neighbours on each side, so batched words are separated by two spaces.
_WORD_DELIMITER = b"  "

_NON_ASCII_CODE = 128
_BYTE_TO_SYMBOL = np.array(
    [
        string.ascii_lowercase.find(chr(byte)) + 1 if byte < 128 else FOREIGN
        for byte in range(256)
    ]
)

_IS_OBFUSCATION_BYTE = np.isin(
    np.arange(256), list("".join([*HOMOGLYPHS, SEPARATORS, _GAP_MARKER]).encode())
)
_IS_WORD_FINAL_HOMOGLYPH = np.isin(np.arange(256), list(b"0123456789$@"))

# Limits for the decoded-word cache. Longer words, such as encoded data, rarely recur.
_MAX_CACHED_WORDS = 100_000
_MAX_CACHED_WORD_BYTES = 128


class Deobfuscator:
    """Restores obfuscated text using a character language model built from 4-gram counts."""

    def __init__(self, counts: np.ndarray):
        self._costs = (
            -np.log(_smooth_witten_bell(counts.reshape([SYMBOLS] * ORDER)))
            .astype(np.float32)
            .ravel()
        )
        self._costs[0] = 0
        char_classes = product(
            map(chr, range(_NON_ASCII_CODE + 1)), (0.0, _LITERAL_COST), _DELETION_COSTS
        )
        self._decoder = ViterbiDecoder(
            self._costs, [_arcs(*char_class) for char_class in char_classes]
        )
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def fit(cls, documents: DataFrame) -> Deobfuscator:
        """Fit on all of ``text``. Each task and the result hold at most 28 ** 4 counts, regardless of corpus size."""
        texts = repartition_small_input(documents.select("text")).select(
            encode_utf8("text").alias("text")
        )
        partial_counts = map_batches(texts, _count_char_ngrams, "cell long, count long")
        total_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(SYMBOLS**ORDER)
        counts[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
        return cls(counts)

    def restore(self, texts: Sequence[bytes]) -> list[bytes]:
        """Lowercase the texts, collapse whitespace and replace each word with its most likely decoding."""
        words = Words(_join_spaced_characters(Words(list(map(_lowercase_utf8, texts)))))
        unique_words, inverse = words.distinct()
        vocab = unique_words.phrases(
            np.arange(len(unique_words)), np.arange(len(unique_words)) + 1
        )
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        candidate_indices = np.flatnonzero(self._has_lattice(unique_words)).tolist()
        cache_misses = [
            vocab[index]
            for index in candidate_indices
            if vocab[index] not in self._known
        ]
        decoded = dict(zip(cache_misses, self.decode(cache_misses)))
        for index in candidate_indices:
            vocab[index] = (decoded if vocab[index] in decoded else self._known)[
                vocab[index]
            ]
        self._known.update(
            entry
            for entry in decoded.items()
            if len(entry[0]) <= _MAX_CACHED_WORD_BYTES
        )
        restored = pa.ListArray.from_arrays(
            words.first, pa.array(vocab, pa.binary()).take(inverse)
        )
        return pc.binary_join(restored, pa.scalar(b" ")).to_pylist()

    def decode(self, words: Sequence[bytes]) -> list[bytes]:
        """Decode each lowercase word, of any length, as the minimum-cost path through its lattice."""
        code_points = np.frombuffer(
            _WORD_DELIMITER.join([b"", *words, b""]).decode().encode("utf-32-le"), "<u4"
        )
        char_classes = _classify_code_points(code_points)
        best_path = self._decoder.cheapest_path(char_classes)
        output_codes = np.where(
            best_path == self._decoder.as_written(char_classes),
            code_points,
            best_path + (ord("a") - 1),
        )[best_path != DROP]
        decoded_words = (
            output_codes.tobytes()
            .decode("utf-32-le")
            .encode()
            .split(_WORD_DELIMITER)[1:-1]
        )
        return [word.replace(_GAP_MARKER.encode(), b" ") for word in decoded_words]

    def _has_lattice(self, words: Words) -> np.ndarray:
        """Flag words with a plausible alternative decoding. Double letters the model finds likely are ignored."""
        lead_bytes, word_ids, symbols, ngram_ids = _encode_characters(words)
        is_unlikely_double = _repeated_letter_mask(symbols, 2) & (
            self._costs[ngram_ids] > _DOUBLED_CHAR_COST
        )
        is_suspicious = (
            _obfuscation_mask(lead_bytes, symbols)
            | _repeated_letter_mask(symbols, 3)
            | is_unlikely_double
            | (lead_bytes == ord(_GAP_MARKER))
        )
        return np.bincount(word_ids[is_suspicious], minlength=len(words)) > 0


def deobfuscate_texts(documents: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add or overwrite the ``restored_text`` column. Null texts become empty strings."""
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(deobfuscator)
    restored = map_texts(
        spark,
        lambda texts: pa.array(broadcast_model.value.restore(texts), pa.binary()),
        "binary",
    )
    return documents.withColumn("restored_text", restored.cast("string"))


def _arcs(
    character: str, literal_cost: float, deletion_cost: float | None
) -> list[tuple[int, float]]:
    """Return a character's lattice arcs as (candidate symbol, cost) pairs."""
    arcs = [(int(_BYTE_TO_SYMBOL[ord(character)]), literal_cost)]
    arcs += [
        (int(_BYTE_TO_SYMBOL[ord(letter)]), _SUBSTITUTION_COST)
        for letter in HOMOGLYPHS.get(character, "")
    ]
    return arcs if deletion_cost is None else [*arcs, (DROP, deletion_cost)]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to a class id encoding its character, whether a literal cost applies, and its deletion cost."""
    codes = np.minimum(code_points, _NON_ASCII_CODE).astype(np.int16)
    is_alphanumeric = np.char.isalnum(code_points.view("<U1"))

    def is_one_of(characters: str) -> np.ndarray:
        return np.isin(np.arange(_NON_ASCII_CODE + 1), list(characters.encode()))[codes]

    equals_two_back, equals_previous, equals_next = (
        code_points == np.roll(code_points, shift) for shift in (2, 1, -1)
    )
    has_literal_cost = is_one_of("".join(HOMOGLYPHS)) & (
        is_one_of(string.digits) | (np.roll(codes, -1) != ord(" "))
    )
    is_separator = is_one_of(SEPARATORS + _GAP_MARKER)
    is_doubled = equals_previous & (codes != ord(" "))
    deletion_rules = [
        (_SEPARATOR_COST, is_separator),
        (
            _SINGLE_CHAR_SEPARATOR_COST,
            is_separator & ~np.roll(is_alphanumeric, 2) & ~np.roll(is_alphanumeric, -2),
        ),
        (_DOUBLED_CHAR_COST, is_doubled),
        (_REPEATED_CHAR_COST, is_doubled & (equals_two_back | equals_next)),
        (
            _REPEATED_CHAR_COST,
            equals_two_back & is_alphanumeric & ~np.roll(is_alphanumeric, 1),
        ),
    ]
    min_cost_indices = np.full(len(codes), _DELETION_COSTS.index(None), np.int16)
    for cost, mask in deletion_rules:
        np.minimum(
            min_cost_indices,
            _DELETION_COSTS.index(cost),
            out=min_cost_indices,
            where=mask,
        )
    return (2 * codes + has_literal_cost) * len(_DELETION_COSTS) + min_cost_indices


def _lowercase_utf8(text: bytes) -> bytes:
    return text.decode(errors="replace").lower().replace(_GAP_MARKER, " ").encode()


def _join_spaced_characters(words: Words) -> list[bytes]:
    """Return the texts with runs of three or more single characters joined into one word. Punctuation may end a run."""
    data = np.frombuffer(words.data, np.uint8).copy()
    lead_bytes = data[words.starts[:-1]]
    last_bytes = data[words.starts[1:] - 2]
    char_widths = 1 + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0)
    is_single_char = words.lengths == char_widths
    can_end_run = is_single_char | (words.lengths == char_widths + 1) & np.isin(
        last_bytes, list(b"!,.:;?")
    )
    is_joinable = (
        is_single_char[:-1] & can_end_run[1:] & ~run_start_mask(words.owners)[1:]
    )
    in_run = (
        is_joinable
        & (np.append(is_joinable[1:], False) | np.append(False, is_joinable[:-1]))[
            : len(is_joinable)
        ]
    )
    data[words.starts[1:-1][in_run] - 1] = ord(_GAP_MARKER)
    text_offsets = words.starts[words.first].tolist()
    return [
        data[start:end].tobytes() for start, end in zip(text_offsets, text_offsets[1:])
    ]


def _encode_characters(
    words: Words,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the UTF-8 lead byte, word index, symbol and n-gram index of each character, including spaces."""
    data = np.frombuffer(words.data, np.uint8)
    lead_bytes = data[data & 0xC0 != 0x80]
    symbols = _BYTE_TO_SYMBOL[lead_bytes]
    ngram_ids = symbols.copy()
    in_word = np.ones(len(lead_bytes), bool)
    for offset in range(1, ORDER):
        lagged_symbols = _lag(symbols, offset)
        in_word &= lagged_symbols != END
        ngram_ids += lagged_symbols * in_word * SYMBOLS**offset
    return lead_bytes, offsets(lead_bytes == ord(" "))[:-1], symbols, ngram_ids


def _lag(values: np.ndarray, offset: int) -> np.ndarray:
    return np.append(np.zeros(offset, values.dtype), values)[: len(values)]


def _repeated_letter_mask(symbols: np.ndarray, run_length: int) -> np.ndarray:
    """Flag positions where a letter from a to z has occurred at least ``run_length`` times in a row."""
    lag_matches = [symbols == _lag(symbols, offset) for offset in range(1, run_length)]
    return np.logical_and.reduce([symbols != END, symbols != FOREIGN, *lag_matches])


def _obfuscation_mask(lead_bytes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Flag letters that follow a homoglyph or separator, and non-punctuation homoglyphs that follow a letter."""
    is_letter = symbols != END
    return is_letter & _lag(
        _IS_OBFUSCATION_BYTE[lead_bytes], 1
    ) | _IS_WORD_FINAL_HOMOGLYPH[lead_bytes] & _lag(is_letter, 1)


def _count_char_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**ORDER)
    for block in blocks(batches, "text"):
        unique_words, inverse = Words(
            _join_spaced_characters(
                Words(list(map(_lowercase_utf8, block["text"].to_pylist())))
            )
        ).distinct()
        lead_bytes, word_ids, symbols, ngram_ids = _encode_characters(unique_words)
        word_counts = np.bincount(inverse, minlength=len(unique_words))
        word_counts[
            word_ids[
                _obfuscation_mask(lead_bytes, symbols)
                | _repeated_letter_mask(symbols, 3)
            ]
        ] = 0
        counts += np.bincount(ngram_ids, word_counts[word_ids], len(counts))
    observed_ids = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch(
        {"cell": observed_ids, "count": counts[observed_ids].astype(np.int64)}
    )


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return the probabilities of the last axis given the others, interpolating each order with the next lower one."""
    lower_order_probs = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / SYMBOLS
    )
    n_continuations = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_continuations * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_continuations
    )
