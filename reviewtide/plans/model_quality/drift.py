"""Drift metrics that detect when incoming reviews diverge from the model's training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from reviewtide.functions.sentiment import class_index, valid_rating_or_null
from reviewtide.functions.text import words
from reviewtide.functions.times import utc_week_start
from reviewtide.functions.values import floor_div
from reviewtide.models.linear import LinearModel
from reviewtide.models.store import MODEL_TABLE, load_model
from reviewtide.operators.joins import lookup_join
from reviewtide.operators.layout import pin, repartition_small_input
from reviewtide.operators.ranking import top_n_per_group
from reviewtide.schemas import CLASSES
from reviewtide.sources.datasets import read_table, read_tables

LENGTH_BIN_WIDTH = 50
LENGTH_BINS = 10

# Additive smoothing applied to every bin count, so empty bins don't cause log(0) or division by zero.
SMOOTHING = 0.5


def _binned_features() -> dict[str, tuple[Column, int]]:
    """Map each feature to (bin index, number of regular bins). Invalid values yield null and go in an extra bin."""
    length = col("review_length")
    length_bin = when(
        length >= 0, least(floor_div(length, LENGTH_BIN_WIDTH), lit(LENGTH_BINS - 1))
    )
    return {
        "rating": (valid_rating_or_null() - 1, 5),
        "review_length": (length_bin, LENGTH_BINS),
        "sentiment_bias": (class_index(), len(CLASSES)),
    }


def _with_week_start(features_df: DataFrame) -> DataFrame:
    return features_df.filter(col("processed_at").isNotNull()).withColumn(
        "week_start", utc_week_start("processed_at")
    )


def feature_drift(features_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature and week, using all prior weeks as the baseline."""
    bin_counts = [
        struct(
            lit(feature).alias("feature"),
            lit(index).alias("bin"),
            lit(num_bins + 1).alias("bins"),
            count_if(coalesce(bin_col, lit(num_bins)) == index).alias("in_week"),
        )
        for feature, (bin_col, num_bins) in _binned_features().items()
        for index in range(num_bins + 1)
    ]
    prior_weeks = (
        Window.partitionBy("feature", "bin")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def smoothed_share(count_col: str, total_col: str) -> Column:
        return (col(count_col) + SMOOTHING) / (col(total_col) + SMOOTHING * col("bins"))

    actual = smoothed_share("in_week", "week_rows")
    expected = smoothed_share("in_earlier", "earlier_rows")
    return (
        _with_week_start(features_df)
        .groupBy("week_start")
        .agg(count("*").alias("week_rows"), array(*bin_counts).alias("counts"))
        .select("week_start", "week_rows", inline("counts"))
        .withColumns(
            {
                "in_earlier": F.sum("in_week").over(prior_weeks),
                "earlier_rows": F.sum("week_rows").over(prior_weeks),
            }
        )
        .filter(col("earlier_rows").isNotNull())
        .groupBy("week_start", "feature", "week_rows", "earlier_rows")
        .agg(F.sum((actual - expected) * log(actual / expected)).alias("psi"))
    )


def out_of_vocabulary_words(
    features_df: DataFrame, model: LinearModel, top_n: int = 5
) -> DataFrame:
    """Compute the weekly out-of-vocabulary (OOV) rate for ``model`` and list the most frequent OOV words."""
    word_counts_df = (
        repartition_small_input(
            _with_week_start(features_df).select("week_start", "review_text")
        )
        .select("week_start", explode(words("review_text")).alias("feature"))
        .groupBy("week_start", "feature")
        .count()
    )
    vocabulary_df = model.weights.select("feature", lit(True).alias("is_known"))
    is_oov = col("is_known").isNull()
    flagged_df = pin(lookup_join(word_counts_df, vocabulary_df, ["feature"], "left"))
    totals_df = flagged_df.groupBy("week_start").agg(
        F.sum("count").alias("word_count"),
        F.sum(when(is_oov, col("count")).otherwise(0)).alias("unknown_count"),
        count_if(is_oov).alias("distinct_unknown"),
    )
    top_oov_df = (
        top_n_per_group(
            flagged_df.filter(is_oov),
            ["week_start"],
            [desc("count"), "feature"],
            top_n,
            "rank",
        )
        .groupBy("week_start")
        .agg(
            sort_array(collect_list(struct("rank", "feature")))["feature"].alias(
                "top_unknown"
            )
        )
    )
    return totals_df.join(top_oov_df, "week_start", "left").select(
        "week_start",
        "word_count",
        "unknown_count",
        (col("unknown_count") / col("word_count")).alias("unknown_share"),
        "distinct_unknown",
        coalesce("top_unknown", array().cast("array<string>")).alias("top_unknown"),
    )


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly drift in ratings, review lengths and labels relative to all prior weeks."""
    return feature_drift(read_table(spark, data_dir, "reviews_for_ml"))


def weekly_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest model's weekly out-of-vocabulary rate, a signal for retraining."""
    features_df, weights_df = read_tables(
        spark, data_dir, "reviews_for_ml", MODEL_TABLE
    )
    return out_of_vocabulary_words(features_df, load_model(weights_df))
