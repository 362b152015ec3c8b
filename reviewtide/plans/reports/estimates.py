"""Approximate aggregates that use single-pass sketches to avoid a full-table sort or exact distinct count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from reviewtide.functions.text import words
from reviewtide.functions.times import seconds_between, utc_date, utc_week_start
from reviewtide.functions.values import is_finite
from reviewtide.operators.layout import (
    coalesce_for_aggregation,
    repartition_small_input,
)
from reviewtide.sources.datasets import read_table, read_tables

# 2^14 HyperLogLog registers give a standard error of 0.8% and near-exact counts at low cardinality.
DISTINCT_SKETCH_BITS = 14

# A quantile's rank error is at most row count / accuracy.
SCORE_ACCURACY = 1_000
DELAY_ACCURACY = 5_000

LATE_THRESHOLD_SECONDS = 3600

# The count error per word is at most 3.5 / TRACKED_WORDS of the total (under 0.05%). A 0.45% threshold
# therefore includes every word with a share of at least 0.5% and none below 0.4%.
TRACKED_WORDS = 8_192
MIN_REPORTED_WORD_SHARE = 0.0045
# At most this many words can each have a 0.4% share, so the top-k list includes every qualifying word.
_LISTED_WORDS = 250


def _quantile_sketch(
    value_col: str, percentiles: Sequence[int], accuracy: int
) -> Column:
    return percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], accuracy
    ).alias("quantiles")


def _quantile_columns(percentiles: Sequence[int]) -> list[Column]:
    return [
        col("quantiles")[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]


def distinct_users_by_location(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per location and week, per location, and overall.

    HyperLogLog sketches are built once per location and week, then merged to produce the rollups.
    """
    # Hash the username because the sketch ignores empty strings.
    user_hash = xxhash64("username")
    weekly_df = (
        coalesce_for_aggregation(
            raw_df.dropna(subset=["location", "username", "created_at"])
        )
        .groupBy("location", utc_week_start("created_at").alias("week_start"))
        .agg(
            count("*").alias("review_count"),
            hll_sketch_agg(user_hash, DISTINCT_SKETCH_BITS).alias("people"),
        )
    )
    rollup_aggs = [
        F.sum("review_count").alias("review_count"),
        hll_union_agg("people").alias("people"),
    ]
    locations_df = weekly_df.groupBy("location").agg(*rollup_aggs)
    rollups_df = locations_df.unionByName(
        weekly_df.agg(*rollup_aggs), allowMissingColumns=True
    )
    all_levels_df = weekly_df.unionByName(rollups_df, allowMissingColumns=True)
    return all_levels_df.select(
        "location",
        "week_start",
        coalesce("review_count", lit(0)).alias("review_count"),
        hll_sketch_estimate("people").alias("reviewers"),
    )


def score_quantiles(scored_df: DataFrame) -> DataFrame:
    """Estimate quantiles of the finite polarity scores, per category and overall."""
    percentiles = (5, 25, 50, 75, 95)
    return (
        coalesce_for_aggregation(scored_df.filter(is_finite("sentiment_score")))
        .rollup("category")
        .agg(
            (grouping("category") == 1).alias("is_total"),
            count("*").alias("score_count"),
            _quantile_sketch("sentiment_score", percentiles, SCORE_ACCURACY),
        )
        .select("is_total", "category", "score_count", *_quantile_columns(percentiles))
    )


def ingest_delays(raw_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Summarize the delay in seconds from review creation to ingestion, per target table and ingestion date."""

    def compute_delays(
        df: DataFrame, target: str, event_time_col: str, ingest_time_col: str
    ) -> DataFrame:
        return df.dropna(subset=[event_time_col, ingest_time_col]).select(
            lit(target).alias("target"),
            utc_date(ingest_time_col).alias("stored_date"),
            seconds_between(event_time_col, ingest_time_col).alias("delay"),
        )

    percentiles = (50, 95, 99)
    raw_delays_df = compute_delays(raw_df, "raw", "created_at", "ingested_at")
    feature_delays_df = compute_delays(
        features_df, "features", "timestamp", "processed_at"
    )
    return (
        coalesce_for_aggregation(raw_delays_df.union(feature_delays_df))
        .groupBy("target", "stored_date")
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") > LATE_THRESHOLD_SECONDS).alias("late_rows"),
            F.max("delay").alias("max_delay"),
            _quantile_sketch("delay", percentiles, DELAY_ACCURACY),
        )
        .select(
            "target",
            "stored_date",
            "row_count",
            "late_rows",
            "max_delay",
            *_quantile_columns(percentiles),
        )
    )


def frequent_words(scored_df: DataFrame) -> DataFrame:
    """Find words that make up roughly 0.5% or more of each sentiment band's text, without shuffling the vocabulary."""
    texts_df = repartition_small_input(
        scored_df.filter(col("sentiment_category").isNotNull()).select(
            "sentiment_category", "review_text"
        )
    )
    top_words = call_function(
        "approx_top_k", col("word"), lit(_LISTED_WORDS), lit(TRACKED_WORDS)
    )
    return (
        coalesce_for_aggregation(texts_df)
        .select("sentiment_category", explode(words("review_text")).alias("word"))
        .groupBy("sentiment_category")
        .agg(count("*").alias("total_words"), top_words.alias("commonest"))
        .select(
            "sentiment_category",
            inline("commonest").alias("word", "occurrences"),
            "total_words",
        )
        .filter(col("occurrences") >= MIN_REPORTED_WORD_SHARE * col("total_words"))
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct reviewer counts per location, weekly and all-time."""
    return distinct_users_by_location(read_table(spark, data_dir, "raw_reviews"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate polarity score quantiles, per category and overall."""
    return score_quantiles(read_table(spark, data_dir, "processed_reviews"))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate ingestion delay quantiles per target table and day."""
    return ingest_delays(*read_tables(spark, data_dir, "raw_reviews", "reviews_for_ml"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent words in each sentiment band, for word clouds."""
    return frequent_words(read_table(spark, data_dir, "processed_reviews"))
