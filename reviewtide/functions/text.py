"""Word tokenization shared by all models and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    unhex,
)

from reviewtide.functions.values import as_column

_LETTER = r"\p{L}"


def _normalize_text(text: Column | str, separator_pattern: str) -> Column:
    """Replace each match of ``separator_pattern`` with a space and lowercase the text.

    Separators are replaced first because lowercasing a Greek sigma depends on what follows it. The dotted
    capital I is handled separately because its lowercase form ends in a combining mark, which is not a letter.
    """
    spaced_text = regexp_replace(coalesce(text, lit("")), separator_pattern, " ")
    return lower(replace(spaced_text, lit("İ"), lit("i")))


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercased maximal runs of Unicode letters, in order. Null yields an empty array."""
    return array_remove(split(normalize_words(text), " "), "")


def normalize_words(text: Column | str) -> Column:
    """Return the words as a string delimited by one or more spaces, which is far cheaper to transfer than an array."""
    return _normalize_text(text, f"[^{_LETTER} ]")


def distinct_words(text: Column | str) -> Column:
    return array_distinct(words(text))


def distinct_tokens(spaced_text: Column | str) -> Column:
    """Return the distinct tokens of a space-delimited string."""
    return array_distinct(array_remove(split(spaced_text, " "), ""))


def word_bigrams(text: Column | str) -> Column:
    """Return the word bigrams of ``text``, each joined by a space regardless of the original separator."""
    single_spaced = _normalize_text(text, f"[^{_LETTER}]+")
    # The lookahead captures two words while the match consumes only one, so the bigrams overlap.
    return regexp_extract_all(
        single_spaced, lit("(?<![^ ])(?=([^ ]++ [^ ]++))[^ ]++"), 1
    )


def has_letter(text: Column | str) -> Column:
    return coalesce(as_column(text).rlike(_LETTER), lit(False))


def text_length(text: Column | str) -> Column:
    """Return the number of code points, including whitespace."""
    return length(text).cast("long")


def digest(value: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest, to reduce shuffle or state size when only equality matters."""
    return unhex(sha2(value, 256))
