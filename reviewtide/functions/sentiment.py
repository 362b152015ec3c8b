"""Column expressions for labels, ratings, class probabilities, sentiment bands and polarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, exp, get, greatest, lit, struct, when

from reviewtide.functions.values import as_column, finite_or_null
from reviewtide.schemas import CLASSES

# A class probability must exceed these thresholds for the "very" band and the regular band, respectively.
STRONG_SENTIMENT_THRESHOLD = 0.7
WEAK_SENTIMENT_THRESHOLD = 0.5


def is_valid_label(label: Column | str = "sentiment_bias") -> Column:
    """Return whether ``label`` exactly matches one of the three class names."""
    return as_column(label).isin(*CLASSES)


def class_index(label: Column | str = "sentiment_bias") -> Column:
    """Return the index of ``label`` in ``CLASSES``, or null for an unknown label."""
    return coalesce(
        *[when(as_column(label) == name, index) for index, name in enumerate(CLASSES)]
    )


def valid_rating_or_null(rating: Column | str = "rating") -> Column:
    """Return the rating if it is between 1 and 5 inclusive, otherwise null."""
    return when(as_column(rating).between(1, 5), as_column(rating))


def rating_to_label(rating: Column | str = "rating") -> Column:
    """Map a rating to a sentiment label, or to null if the rating is invalid."""
    value = valid_rating_or_null(rating)
    return (
        when(value < 3, "negative")
        .when(value == 3, "neutral")
        .when(value > 3, "positive")
    )


def softmax(logits: Sequence[Column]) -> list[Column]:
    """Convert logits to probabilities, subtracting the maximum logit to avoid overflow."""
    max_logit = greatest(*logits)
    exp_logits = [exp(logit - max_logit) for logit in logits]
    total = sum(exp_logits[1:], exp_logits[0])
    return [value / total for value in exp_logits]


def argmax_class(logits: Sequence[Column]) -> Column:
    """Return the class with the largest logit, breaking ties by order in ``CLASSES``."""
    max_logit = greatest(*logits)
    return coalesce(
        *[when(logit == max_logit, name) for name, logit in zip(CLASSES, logits)]
    )


def pack_probabilities(probabilities: Sequence[Column]) -> Column:
    """Pack per-class probabilities into the array of ``(label, prob)`` structs stored as ``probs``."""
    entries = zip(CLASSES, probabilities)
    return array(
        *[
            struct(lit(name).alias("label"), value.alias("prob"))
            for name, value in entries
        ]
    )


def get_class_probability(label: str, probs: Column | str = "probs") -> Column:
    """Look up a class probability by position in ``probs``, returning null if it is missing or not finite."""
    return finite_or_null(get(probs, CLASSES.index(label))["prob"])


def probability_columns(labels: Sequence[str] = CLASSES) -> list[Column]:
    """Unpack ``probs`` into ``p_negative``, ``p_positive`` and ``p_neutral`` columns."""
    return [get_class_probability(label).alias(f"p_{label}") for label in labels]


def classify_sentiment_band(p_negative: Column, p_positive: Column) -> Column:
    """Assign one of five sentiment bands, defaulting to neutral if neither probability exceeds a threshold."""
    return (
        when(p_negative > STRONG_SENTIMENT_THRESHOLD, "very negative")
        .when(p_negative > WEAK_SENTIMENT_THRESHOLD, "negative")
        .when(p_positive > STRONG_SENTIMENT_THRESHOLD, "very positive")
        .when(p_positive > WEAK_SENTIMENT_THRESHOLD, "positive")
        .otherwise("neutral")
    )


def polarity(p_negative: Column, p_positive: Column) -> Column:
    """Return the sentiment score in the range [-1, 1]."""
    return p_positive - p_negative


def is_negative_band(sentiment_category: Column | str = "sentiment_category") -> Column:
    """Return true for the two negative bands and false for anything else, including null."""
    return coalesce(
        as_column(sentiment_category).isin("negative", "very negative"), lit(False)
    )
