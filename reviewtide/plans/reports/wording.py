"""Reports on the words and phrases associated with each sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    log,
    posexplode,
    struct,
)

from reviewtide.functions.sentiment import is_valid_label, is_negative_band
from reviewtide.functions.text import distinct_words, word_bigrams
from reviewtide.operators.joins import salted_lookup_join
from reviewtide.operators.layout import materialize_with_stats, repartition_small_input
from reviewtide.operators.ranking import top_n_per_group
from reviewtide.schemas import CLASSES
from reviewtide.sources.datasets import read_table

MIN_LABEL_ROWS = 5

MIN_NEGATIVE_REVIEWS = 2
# Smooth a phrase's strength as if it appeared in this many additional non-negative reviews.
PHRASE_DAMPING = 5


def _log_odds(count_column: str, total: Column) -> Column:
    return log((col(count_column) + 0.5) / (total - col(count_column) + 0.5))


def top_words_by_label(features_df: DataFrame, top_n: int = 25) -> DataFrame:
    """Return each label's top words by log odds ratio against the other two labels."""
    labelled_df = features_df.filter(is_valid_label()).select(
        "sentiment_bias", "review_text"
    )
    label_counts = array(
        *[count_if(col("sentiment_bias") == label) for label in CLASSES]
    ).alias("per_label")
    totals = labelled_df.agg(struct(label_counts, count("*").alias("rows"))).scalar()
    counts_df = (
        repartition_small_input(labelled_df)
        .select("sentiment_bias", explode(distinct_words("review_text")).alias("word"))
        .groupBy("word")
        .agg(label_counts, count("*").alias("rows"))
        .select("word", "rows", posexplode("per_label").alias("index", "label_rows"))
        .filter(col("label_rows") >= MIN_LABEL_ROWS)
        .withColumns(
            {
                "label": get(lit(list(CLASSES)), "index"),
                "other_rows": col("rows") - col("label_rows"),
                "totals": totals,
            }
        )
    )
    label_total = get("totals.per_label", "index")
    other_total = col("totals.rows") - label_total
    odds_df = counts_df.withColumn(
        "log_odds",
        _log_odds("label_rows", label_total) - _log_odds("other_rows", other_total),
    )
    return top_n_per_group(
        odds_df, ["label"], [desc("log_odds"), "word"], top_n, "word_rank"
    ).select("label", "word_rank", "word", "label_rows", "other_rows", "log_odds")


def top_complaint_phrases(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's top bigrams by smoothed share of negative reviews, counting each review ID once.

    A distinct count of IDs per phrase would shuffle one row per phrase and review. Nearly all IDs are
    unique, so their phrases are counted directly. Only IDs with multiple rows are deduplicated.
    """
    review_keys = ["category", "review_id"]
    reviews_df = scored_df.filter(col("category").isNotNull())
    duplicates_df = materialize_with_stats(
        reviews_df.groupBy(*review_keys)
        .count()
        .filter(col("count") > 1)
        .select(*review_keys)
    )
    reviews_df = repartition_small_input(
        reviews_df.select(
            *review_keys, "review_text", is_negative_band().alias("is_negative")
        )
    )
    flagged_df = salted_lookup_join(
        reviews_df,
        duplicates_df.withColumn("is_repeated", lit(True)),
        review_keys,
        "left",
    )

    def explode_phrases(df: DataFrame) -> DataFrame:
        bigrams = array_distinct(word_bigrams("review_text"))
        return df.select(*review_keys, "is_negative", explode(bigrams).alias("phrase"))

    unique_id_phrases_df = explode_phrases(
        flagged_df.filter(col("is_repeated").isNull())
    )
    deduplicated_phrases_df = (
        explode_phrases(flagged_df.filter("is_repeated").distinct())
        .groupBy(*review_keys, "phrase")
        .agg(bool_or("is_negative").alias("is_negative"))
    )
    strengths_df = (
        unique_id_phrases_df.unionByName(deduplicated_phrases_df)
        .groupBy("category", "phrase")
        .agg(
            count_if("is_negative").alias("negative_reviews"),
            count("*").alias("all_reviews"),
        )
        .filter(col("negative_reviews") >= MIN_NEGATIVE_REVIEWS)
        .withColumn(
            "strength", col("negative_reviews") / (col("all_reviews") + PHRASE_DAMPING)
        )
    )
    return top_n_per_group(
        strengths_df, ["category"], [desc("strength"), "phrase"], top_n, "phrase_rank"
    ).select(
        "category",
        "phrase_rank",
        "phrase",
        "negative_reviews",
        "all_reviews",
        "strength",
    )


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 25 most distinctive words for each label."""
    return top_words_by_label(read_table(spark, data_dir, "reviews_for_ml"))


def complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten phrases most associated with negatively scored reviews in each category."""
    return top_complaint_phrases(read_table(spark, data_dir, "processed_reviews"))
