"""Encode reviews as numeric features, for trainers that need word ids and scaled values instead of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    inline,
    lit,
    stddev_pop,
    struct,
)

from reviewtide.functions.text import normalize_words
from reviewtide.models.linear import LENGTH, RATING
from reviewtide.models.training import MIN_TOKEN_ROWS, select_training_set
from reviewtide.operators.layout import repartition_small_input
from reviewtide.operators.lexicon import MAX_INLINE_ENTRIES, Lexicon
from reviewtide.operators.running import with_row_index
from reviewtide.operators.vocabulary import compute_document_frequencies
from reviewtide.schemas import BIGINT, DOUBLE, STRING, columns
from reviewtide.sources.datasets import create_scratch_warehouse
from reviewtide.sources.warehouse import Warehouse

# Words have an id, and the two numeric features have a mean and standard deviation. They share one table
# so that readers never see the vocabulary from one run with the scaling statistics from another.
FEATURE_ENCODING = columns(
    feature=STRING, word_id=BIGINT, mean=DOUBLE, deviation=DOUBLE
)

_SCALED_COLUMNS = {RATING: "rating", LENGTH: "review_length"}


def learn_encoding(features: DataFrame) -> DataFrame:
    """Fit the encoding on the labelled rows. Words in at least five rows get an id, most frequent first."""
    training_set = select_training_set(features)
    doc_frequencies = compute_document_frequencies(
        repartition_small_input(training_set.select("review_text")),
        normalize_words("review_text"),
    )
    doc_frequencies = doc_frequencies.filter(
        col("count") >= MIN_TOKEN_ROWS
    ).withColumnRenamed("token", "feature")
    vocabulary = with_row_index(
        doc_frequencies, [desc("count"), "feature"], "word_id"
    ).drop("count")
    moments = [
        struct(
            lit(feature).alias("feature"),
            avg(name).alias("mean"),
            stddev_pop(name).alias("deviation"),
        )
        for feature, name in _SCALED_COLUMNS.items()
    ]
    scaling_stats = training_set.agg(array(*moments).alias("moments")).select(
        inline("moments")
    )
    return vocabulary.unionByName(scaling_stats, allowMissingColumns=True)


def save_encoding(warehouse: Warehouse) -> DataFrame:
    """Fit an encoding on the current feature table and overwrite ``feature_encoding`` with it."""
    table = warehouse.table("feature_encoding", FEATURE_ENCODING)
    table.replace(learn_encoding(warehouse.read("reviews_for_ml")))
    return table.read()


def encode(
    features: DataFrame, encoding: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> DataFrame:
    """Encode each input row as its distinct word ids and the z-scores of its rating and length."""
    scaling_stats = {
        row.feature: row
        for row in encoding.filter(col("feature").isin(*_SCALED_COLUMNS)).collect()
    }

    def standardize(feature: str) -> Column:
        mean = scaling_stats[feature].mean
        stddev = scaling_stats[feature].deviation
        return (
            coalesce((col(_SCALED_COLUMNS[feature]) - mean) / stddev, lit(0.0))
            if stddev
            else lit(0.0)
        )

    vocabulary = Lexicon(
        encoding.select("feature", "word_id").dropna(), "word_id", max_inline
    )
    tokenized = repartition_small_input(features).withColumn(
        "words", normalize_words("review_text")
    )
    return vocabulary.with_list(tokenized, "words", "word_id", "word_ids").select(
        "review_id",
        "word_ids",
        standardize(RATING).alias("rating_z"),
        standardize(LENGTH).alias("length_z"),
    )


def encode_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoding, then apply it to every feature row, labelled or not."""
    warehouse = create_scratch_warehouse(spark, data_dir, "reviews_for_ml")
    return encode(warehouse.read("reviews_for_ml"), save_encoding(warehouse))
