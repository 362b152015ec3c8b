"""Training for the logistic regression sentiment model. Each text is tokenised only once.

Small models are fitted with MLlib, using vectors built in the JVM. Large models use ``sliced_regression``,
which produces the same weights with more overhead per iteration but does not collect gradients to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, transform, when

from reviewtide.functions.sentiment import class_index, is_valid_label
from reviewtide.functions.text import distinct_tokens
from reviewtide.models.linear import INTERCEPT, TOKENS, LinearModel, with_tokens
from reviewtide.models.sliced_regression import fit_sliced
from reviewtide.operators.layout import cached, pin, repartition_small_input
from reviewtide.operators.vocabulary import (
    BUCKET_PREFIX,
    HASH_BUCKETS,
    get_bucket_name,
    bucket_of,
    compute_document_frequencies,
)
from reviewtide.schemas import CLASSES
from reviewtide.session import map_concurrently

MAX_ITERATIONS = 20
DEFAULT_PENALTY = 0.001

# The solver holds all weights in memory on every executor, so the vocabulary is capped, but no word is dropped.
# The most frequent words that meet the minimum document frequency get their own weights; the rest share hash buckets.
MIN_TOKEN_ROWS = 5
MAX_VOCABULARY_SIZE = 100_000

# MLlib sends the driver 24 bytes per feature roughly 30 times per fit, or about 35 MB at this limit.
_MOST_FEATURES_FOR_MLLIB = 50_000

# Above this row count, the cost of building and storing MLlib's vectors outweighs its faster iterations.
_MOST_ROWS_FOR_MLLIB = 1_000_000

# The intercept, 6 rating categories and 64 length buckets.
_MAX_CATEGORIES = 71

# Every iteration is a Spark job, and task overhead dominates below this many rows per task.
MIN_ROWS_PER_TASK = 40_000

# Approximate maximum fan-in for the tree aggregation of gradients, which determines its depth.
_GRADIENTS_PER_SUM = 100

_SATURATED_LOGIT = 40.0

# Tells MLlib that there are three classes, even if one is missing from the training data.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(CLASSES)}}


class NoTrainingRowsError(ValueError):
    """Raised when there are no labelled rows to train on."""


def select_training_set(features: DataFrame) -> DataFrame:
    """Select the labelled rows and training columns, keeping duplicates and rows with null features."""
    return features.filter(is_valid_label()).select(
        "review_text", "rating", "review_length", "sentiment_bias"
    )


def train(
    features: DataFrame, penalty: float = DEFAULT_PENALTY, text_only: bool = False
) -> LinearModel:
    """Train on all labelled rows, with L2 regularisation strength ``penalty``."""
    (model,) = fit_models(
        with_tokens(repartition_small_input(select_training_set(features)), text_only),
        [penalty],
    )
    return model


def fit_models(
    examples: DataFrame,
    penalties: Sequence[float],
    own_weights: int = MAX_VOCABULARY_SIZE,
) -> list[LinearModel]:
    """Fit one model per penalty on labelled, tokenised rows. No other data influences the models."""
    label = class_index().cast("double").alias("label", metadata=_LABEL_METADATA)
    with cached(examples.select(TOKENS, label)) as tokenised:
        row_count, features = _select_features(tokenised, own_weights)
        if len(features) > _MOST_FEATURES_FOR_MLLIB or row_count > _MOST_ROWS_FOR_MLLIB:
            weight_matrices = fit_sliced(tokenised, features, penalties, MAX_ITERATIONS)
            return [
                _to_linear_model(examples.sparkSession, weights, features)
                for weights in weight_matrices
            ]
        df = tokenised.withColumn(TOKENS, distinct_tokens(TOKENS))
        # Truncate the lineage so the vocabulary is not serialised into every task of every iteration.
        vectors = pin(with_vectors(df, features).select("features", "label"))
    return _fit_vectors(vectors, row_count, features, penalties)


def with_vectors(df: DataFrame, features: list[str]) -> DataFrame:
    """Encode the ``TOKENS`` array as a binary ``features`` vector, hashing out-of-vocabulary tokens into buckets."""
    vocabulary = [name for name in features if not name.startswith(BUCKET_PREFIX)]
    df = StopWordsRemover(
        inputCol=TOKENS, outputCol="_rare", stopWords=vocabulary, caseSensitive=True
    ).transform(df)
    df = df.withColumn("_names", concat(TOKENS, transform("_rare", bucket_of)))
    # ``from_vocabulary`` would make one JVM call per feature name.
    jvm = df.sparkSession._jvm
    java_names = jvm.java.util.regex.Pattern.compile(" ").split(" ".join(features))
    encoder = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_names)
    )
    encoded = (
        encoder.setInputCol("_names")
        .setOutputCol("features")
        .setBinary(True)
        .transform(df)
    )
    return encoded.withMetadata(
        "features", {"ml_attr": {"num_attrs": len(features)}}
    ).drop("_rare", "_names")


def _fit_vectors(
    vectors: DataFrame, row_count: int, features: list[str], penalties: Sequence[float]
) -> list[LinearModel]:
    spark = vectors.sparkSession
    num_partitions = math.ceil(row_count / MIN_ROWS_PER_TASK)
    depth = max(2, math.ceil(math.log(num_partitions, _GRADIENTS_PER_SUM)))

    def fit(penalty: float) -> LinearModel:
        # Without standardisation the penalty applies to the unscaled weights, which limits overfitting to rare words.
        estimator = LogisticRegression(
            family="multinomial",
            maxIter=MAX_ITERATIONS,
            regParam=penalty,
            standardization=False,
            aggregationDepth=depth,
        )
        mllib_model = estimator.fit(vectors.coalesce(num_partitions))
        weights = np.array(mllib_model.coefficientMatrix.toArray())
        weights[:, 0] += mllib_model.interceptVector.toArray()
        return _to_linear_model(spark, weights, features)

    return map_concurrently(spark, fit, penalties)


def _select_features(examples: DataFrame, own_weights: int) -> tuple[int, list[str]]:
    """Return the row count and feature names: the intercept, vocabulary tokens, and hash buckets for other words."""
    token, doc_freq = col("token"), col("count")
    is_word = ~token.startswith("_")
    # Count each word towards its bucket too, so one job finds both the most frequent words and the buckets in use.
    names = array(
        when(~is_word | (doc_freq >= MIN_TOKEN_ROWS), token),
        when(is_word, bucket_of(token)),
    )
    counts = (
        compute_document_frequencies(examples, TOKENS)
        .select(explode(names).alias("token"), doc_freq)
        .dropna()
    )
    ranked = (
        counts.groupBy(token)
        .agg(F.sum(doc_freq).alias("count"))
        .orderBy(is_word, doc_freq.desc(), token)
    )
    top_tokens = ranked.limit(_MAX_CATEGORIES + HASH_BUCKETS + own_weights).toArrow()
    frequencies = dict(
        zip(top_tokens["token"].to_pylist(), top_tokens["count"].to_pylist())
    )
    if not frequencies:
        raise NoTrainingRowsError(
            f"Cannot train: no row is labelled exactly as one of {', '.join(CLASSES)}."
        )

    selected = Counter(
        {name: count for name, count in frequencies.items() if name.startswith("_")}
    )
    for word in sorted(
        frequencies.keys() - selected.keys(),
        key=lambda word: (-frequencies[word], word),
    )[:own_weights]:
        selected[word] = frequencies[word]
        selected[get_bucket_name(word)] -= frequencies[word]
    return frequencies[INTERCEPT], sorted(
        +selected, key=lambda name: (name != INTERCEPT, -selected[name], name)
    )


def _to_linear_model(
    spark: SparkSession, weights: np.ndarray, features: list[str]
) -> LinearModel:
    # If all rows share a label, that class gets an infinite intercept.
    finite_weights = np.nan_to_num(weights, posinf=_SATURATED_LOGIT)
    return LinearModel.from_matrix(
        spark, pa.array(features, pa.string()), finite_weights
    )
