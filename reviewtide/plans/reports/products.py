"""Product-level reports built from the scored table.

The data can be heavily skewed towards one product. Every step therefore aggregates before the shuffle,
limits the rows per group before the shuffle, or runs its window over daily or weekly aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    sqrt,
    unix_date,
    when,
)

from reviewtide.functions.sentiment import is_negative_band, valid_rating_or_null
from reviewtide.functions.times import utc_date, utc_week_start
from reviewtide.functions.values import finite_or_null, is_finite, true_fraction
from reviewtide.operators.joins import lookup_join
from reviewtide.operators.ranking import first_per_group, top_n_per_group
from reviewtide.operators.running import exact_median
from reviewtide.sources.datasets import read_table

# Round scores to this many decimals before ranking, so floating-point summation order doesn't affect ranks.
TIE_DECIMALS = 9

# Prior weight, in reviews, used to shrink a product's score towards its location's mean.
DAMPING_REVIEWS = 10

MIN_WEEKLY_REVIEWS = 3

SPIKE_BASELINE_DAYS = 14
SPIKE_MIN_NEGATIVE = 3
# One-sided critical value of the standard normal distribution at the 1% significance level.
SPIKE_Z_SCORE = 2.326


def _drop_null_products(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(col("product").isNotNull())


def scorecards(scored_df: DataFrame) -> DataFrame:
    """Return one row per product with review and reviewer counts, mean rating, median sentiment and top location."""
    reviews_df = _drop_null_products(scored_df)
    totals_df = reviews_df.groupBy("product").agg(
        count("*").alias("row_count"),
        count_distinct("review_id").alias("review_count"),
        avg(valid_rating_or_null()).alias("mean_rating"),
        true_fraction(is_negative_band()).alias("negative_share"),
        F.min("timestamp").alias("first_review_at"),
        F.max("timestamp").alias("last_review_at"),
    )
    reviewer_counts_df = reviews_df.groupBy("product").agg(
        count_distinct("username").alias("reviewer_count")
    )
    sentiment_df = reviews_df.select(
        "product", finite_or_null("sentiment_score").alias("score")
    )
    locations_df = reviews_df.select(
        "product", col("location").alias("main_location")
    ).dropna()
    locations_df = locations_df.groupBy("product", "main_location").count()
    metric_dfs = [
        reviewer_counts_df,
        exact_median(sentiment_df, ["product"], "score", "median_score"),
        first_per_group(locations_df, ["product"], [desc("count"), "main_location"]),
    ]
    return reduce(
        lambda acc, df: acc.join(df, "product", "left"), metric_dfs, totals_df
    ).select(
        "product",
        "row_count",
        "review_count",
        "reviewer_count",
        "mean_rating",
        "median_score",
        "negative_share",
        "main_location",
        "first_review_at",
        "last_review_at",
    )


def top_products_by_location(scored_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top products per location by damped mean score, so a few high scores can't dominate the ranking."""
    products_df = (
        _drop_null_products(scored_df)
        .filter(col("location").isNotNull() & is_finite("sentiment_score"))
        .groupBy("location", "product")
        .agg(
            count("*").alias("review_count"),
            F.sum("sentiment_score").alias("score_sum"),
        )
    )
    location_means_df = products_df.groupBy("location").agg(
        (F.sum("score_sum") / F.sum("review_count")).alias("place_mean")
    )
    score_sum = col("score_sum")
    review_count = col("review_count")
    damped_df = lookup_join(products_df, location_means_df, ["location"]).withColumns(
        {
            "mean_score": score_sum / review_count,
            "damped_score": (score_sum + DAMPING_REVIEWS * col("place_mean"))
            / (review_count + DAMPING_REVIEWS),
        }
    )
    order_by = [F.round("damped_score", TIE_DECIMALS).desc(), "product"]
    return top_n_per_group(
        damped_df, ["location"], order_by, top_n, "product_rank"
    ).select(
        "location",
        "product_rank",
        "product",
        "review_count",
        "mean_score",
        "damped_score",
    )


def weekly_movers(scored_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each week's products with the largest week-over-week increases and decreases in mean score."""
    previous_week = (
        Window.partitionBy("product")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    change = F.round("score_change", TIE_DECIMALS)
    changes_df = (
        _drop_null_products(scored_df)
        .filter(col("timestamp").isNotNull() & is_finite("sentiment_score"))
        .groupBy("product", utc_week_start("timestamp").alias("week_start"))
        .agg(
            count("*").alias("review_count"), avg("sentiment_score").alias("mean_score")
        )
        .filter(col("review_count") >= MIN_WEEKLY_REVIEWS)
        .withColumn("previous_mean", F.max("mean_score").over(previous_week))
        .withColumn("score_change", col("mean_score") - col("previous_mean"))
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
    )
    group_cols = ["week_start", "direction"]
    return top_n_per_group(
        changes_df, group_cols, [F.abs(change).desc(), "product"], top_n, "mover_rank"
    ).select(
        *group_cols,
        "mover_rank",
        "product",
        "review_count",
        "mean_score",
        "previous_mean",
        "score_change",
    )


def negative_spikes(scored_df: DataFrame) -> DataFrame:
    """Detect days when a product's negative review rate is significantly above its trailing two-week baseline."""
    baseline_window = (
        Window.partitionBy("product")
        .orderBy(unix_date("review_date"))
        .rangeBetween(-SPIKE_BASELINE_DAYS, -1)
    )
    baseline_negatives, baseline_total = (
        coalesce(F.sum(name).over(baseline_window), lit(0))
        for name in ("negative_count", "review_count")
    )
    total = col("review_count")
    negatives = col("negative_count")
    expected_share = col("expected_share")
    return (
        _drop_null_products(scored_df)
        .filter(col("timestamp").isNotNull())
        .groupBy("product", utc_date("timestamp").alias("review_date"))
        .agg(
            count("*").alias("review_count"),
            count_if(is_negative_band()).alias("negative_count"),
        )
        .withColumn("expected_share", (baseline_negatives + 1) / (baseline_total + 2))
        .withColumn(
            "z_score",
            (negatives - total * expected_share)
            / sqrt(total * expected_share * (1 - expected_share)),
        )
        .filter((negatives >= SPIKE_MIN_NEGATIVE) & (col("z_score") > SPIKE_Z_SCORE))
    )


def most_negative_reviews(scored_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each product's most negative reviews, deduplicated by review ID to the lowest-scoring row."""
    negative_df = _drop_null_products(scored_df).filter(
        is_finite("sentiment_score") & (col("sentiment_score") < 0)
    )
    deduped_df = first_per_group(
        negative_df.select("product", "review_id", "sentiment_score", "review_text"),
        ["product", "review_id"],
        ["sentiment_score", asc_nulls_last("review_text")],
    )
    return top_n_per_group(
        deduped_df, ["product"], ["sentiment_score", "review_id"], top_n, "review_rank"
    ).select("product", "review_rank", "review_id", "sentiment_score", "review_text")


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review and reviewer counts, mean rating, median sentiment and top location per product."""
    return scorecards(read_table(spark, data_dir, "processed_reviews"))


def best_products_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three products by sentiment in each location."""
    return top_products_by_location(read_table(spark, data_dir, "processed_reviews"))


def weekly_product_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's five largest increases and five largest decreases in mean product score."""
    return weekly_movers(read_table(spark, data_dir, "processed_reviews"))


def negative_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days when a product had a spike in negative reviews."""
    return negative_spikes(read_table(spark, data_dir, "processed_reviews"))


def worst_reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's three most negative reviews for follow-up by the product owner."""
    return most_negative_reviews(read_table(spark, data_dir, "processed_reviews"))
