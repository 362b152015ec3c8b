"""The sentiment model, a three-class linear classifier stored as a table of weights.

A class's logit is the sum of weight times value over the model's features, and the probabilities are
the softmax of the three logits. Each feature name defines how its value is computed, so the table fully
describes the model, including the feature encoding:

==================  =====================================================================
``_intercept``      1
``_rating``         the rating; null defaults to 3
``_length``         the review length; null defaults to 0
``_stars_<n>``      1 if the rating is n, from 1 to 5; ``_stars_none`` otherwise
``_size_<n>``       1 if the length has n binary digits; ``_size_none`` if it is missing
a word              1 if the text contains the word, regardless of frequency
``_hash_<n>``       1 if the text has an out-of-vocabulary word with CRC-32 mod 2^17 = n
==================  =====================================================================
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    when,
)

from reviewtide.functions.sentiment import (
    classify_sentiment_band,
    argmax_class,
    polarity,
    pack_probabilities,
    get_class_probability,
    softmax,
    valid_rating_or_null,
)
from reviewtide.functions.text import normalize_words
from reviewtide.operators.lexicon import MAX_INLINE_ENTRIES, Lexicon
from reviewtide.schemas import CLASSES, WEIGHT_COLUMNS, WEIGHTS

INTERCEPT = "_intercept"
RATING = "_rating"
LENGTH = "_length"

# Column holding the space-separated names of a row's active binary features.
TOKENS = "_tokens"


def with_tokens(df: DataFrame, text_only: bool = False) -> DataFrame:
    """Add the ``TOKENS`` column. Rating and length are encoded as categories so outliers cannot dominate a row."""
    tokens = [lit(INTERCEPT), normalize_words("review_text")]
    if not text_only:
        length_bucket = when(col("review_length") >= 0, length(F.bin("review_length")))
        for prefix, value in (
            ("_stars_", valid_rating_or_null()),
            ("_size_", length_bucket),
        ):
            tokens.append(
                concat(lit(prefix), coalesce(value.cast("string"), lit("none")))
            )
    return df.withColumn(TOKENS, concat_ws(" ", *tokens))


def get_logit_columns(column: str, first: int = 0) -> list[Column]:
    """Return the three logits that ``LinearModel.with_logits`` stored in ``column``."""
    return [col(column)[first + index] for index in range(len(CLASSES))]


class LinearModel:
    """A single model version, with one weight per feature and class."""

    def __init__(
        self,
        weights: DataFrame,
        version: int | None = None,
        max_inline: int = MAX_INLINE_ENTRIES,
    ):
        self.weights = weights.select(*WEIGHTS.names)
        self.version = version
        self.lexicon = Lexicon(self.weights, max_inline=max_inline, hashed=True)

    @classmethod
    def from_matrix(
        cls, spark: SparkSession, features: pa.Array, weights: np.ndarray
    ) -> LinearModel:
        """Build a model from a ``weights`` matrix with one row per class and one column per feature."""
        return cls(
            spark.createDataFrame(
                pa.table([features, *weights], WEIGHTS.names), WEIGHTS
            )
        )

    @cached_property
    def numeric_logits(self) -> list[Column]:
        """The contribution of ``_rating`` and ``_length`` to each class's logit."""
        values = {
            RATING: coalesce("rating", lit(3)),
            LENGTH: coalesce("review_length", lit(0)),
        }
        if self.lexicon.inline is None:
            entries = self.weights.filter(col("feature").isin(*values)).collect()
        else:
            entries = self.lexicon.inline.filter(
                pc.field("feature").isin(list(values))
            ).to_pylist()
        terms = [
            [values[entry["feature"]] * entry[weight_col] for entry in entries]
            for weight_col in WEIGHT_COLUMNS
        ]
        return [sum(class_terms, lit(0.0)) for class_terms in terms]

    def with_logits(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the three logits as an array column. Requires the ``TOKENS`` column."""
        logits = [
            token_sum + numeric
            for token_sum, numeric in zip(
                get_logit_columns(output_col), self.numeric_logits
            )
        ]
        return self.lexicon.with_sums(
            df, TOKENS, WEIGHT_COLUMNS, output_col
        ).withColumn(output_col, array(*logits))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_sentiment_bias`` and ``probs`` to every row, labelled or not, without a join."""
        logits = get_logit_columns("_logits")
        prediction = {
            "predicted_sentiment_bias": argmax_class(logits),
            "probs": pack_probabilities(softmax(logits)),
        }
        return (
            self.with_logits(with_tokens(df), "_logits")
            .withColumns(prediction)
            .drop(TOKENS, "_logits")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction and derived sentiment columns to feature rows."""
        return with_sentiment(self.predict(df))


def with_sentiment(predictions: DataFrame) -> DataFrame:
    """Derive the sentiment band, polarity and match flag from predictions.

    The match flag compares the label with the predicted class, not with the band, and is null if either is null.
    """
    p_negative = get_class_probability("negative")
    p_positive = get_class_probability("positive")
    return predictions.withColumns(
        {
            "sentiment_category": classify_sentiment_band(p_negative, p_positive),
            "sentiment_score": polarity(p_negative, p_positive),
            "sentiment_match": col("sentiment_bias") == col("predicted_sentiment_bias"),
        }
    )
