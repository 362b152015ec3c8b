"""Average product ratings computed from the feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from reviewtide.functions.sentiment import valid_rating_or_null
from reviewtide.functions.text import digest
from reviewtide.functions.times import WEEK
from reviewtide.operators.joins import lookup_join, salted_lookup_join
from reviewtide.operators.layout import cached, materialize_with_stats, pin
from reviewtide.operators.running import with_running_totals
from reviewtide.sources.datasets import read_table

ADJUSTMENT_PASSES = 10

# Regularization: shrink each effect towards 0 as if it had this many extra ratings with zero residual.
SHRINKAGE_RATINGS = 5

# Broadcast product effects, keyed by a hash of the name, up to this many products. Above it, use a shuffle join.
MAX_BROADCAST_PRODUCTS = 1_000_000


def prior_rating_stats(features_df: DataFrame) -> DataFrame:
    """For each review, compute the all-time and trailing-week count and mean of its product's strictly earlier ratings.

    Each rating is added to the weekly totals at its timestamp and subtracted a week later. Both windows
    then become per-product running totals, which are computed in parallel even for a skewed product key.
    """
    reviews_df = features_df.filter(
        col("product").isNotNull() & col("timestamp").isNotNull()
    ).select(
        "review_id",
        "product",
        "timestamp",
        "rating",
        unix_micros("timestamp").alias("at"),
    )
    sum_cols = ["all_count", "all_stars", "week_count", "week_stars"]

    def build_delta(offset_micros: int, all_time_sign: int, week_sign: int) -> Column:
        values = [
            lit(all_time_sign),
            all_time_sign * valid_rating_or_null(),
            lit(week_sign),
            week_sign * valid_rating_or_null(),
        ]
        delta_cols = [
            when(valid_rating_or_null().isNotNull(), value).alias(name)
            for name, value in zip(sum_cols, values)
        ]
        return struct(
            (col("at") + offset_micros).alias("at"),
            lit(offset_micros == 0).alias("has_review"),
            *delta_cols,
        )

    deltas_df = (
        reviews_df.select(
            "product", inline(array(build_delta(0, 1, 1), build_delta(WEEK, 0, -1)))
        )
        .groupBy("product", "at")
        .agg(
            bool_or("has_review").alias("has_review"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
    prior_stats_df = (
        with_running_totals(deltas_df, ["product"], ["at"], sum_cols)
        .filter("has_review")
        .select(
            "product",
            "at",
            col("all_count_before").alias("earlier_count"),
            try_divide("all_stars_before", "all_count_before").alias("earlier_mean"),
            col("week_count_before").alias("week_count"),
            try_divide("week_stars_before", "week_count_before").alias("week_mean"),
        )
    )
    return salted_lookup_join(reviews_df, prior_stats_df, ["product", "at"]).drop("at")


def adjusted_ratings(
    features_df: DataFrame,
    num_iterations: int = ADJUSTMENT_PASSES,
    max_broadcast: int = MAX_BROADCAST_PRODUCTS,
) -> DataFrame:
    """Compute each product's rating adjusted for reviewer bias.

    A rating is modelled as global mean + product effect + user effect. The effects are fitted by
    alternating least squares, each on the other's residuals. Each iteration reads one aggregated row per
    (product, user) pair and materializes its result, so losing an executor costs at most one iteration.
    """
    pairs_df = (
        features_df.filter(
            col("product").isNotNull()
            & col("username").isNotNull()
            & valid_rating_or_null().isNotNull()
        )
        .groupBy("product", "username")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("stars"))
    )
    pairs_df = materialize_with_stats(pairs_df.withColumn("key", digest("product")))
    global_stats = pairs_df.agg(
        try_divide(F.sum("stars"), F.sum("ratings")), count_distinct("product")
    ).first()
    global_mean = lit(global_stats[0]).cast("double")
    can_broadcast = global_stats[1] <= max_broadcast
    residual_sum = F.sum(col("stars") - col("ratings") * (global_mean + col("effect")))
    rating_count = F.sum("ratings")
    effect = (residual_sum / (rating_count + SHRINKAGE_RATINGS)).alias("effect")
    product_aggs = [
        rating_count.alias("rating_count"),
        (F.sum("stars") / rating_count).alias("mean_rating"),
        effect,
    ]

    def with_user_effects(product_effects_df: DataFrame) -> DataFrame:
        """Fit user effects given the product effects and join them to the pairs. Map-side sums handle user skew."""
        lookup_df = product_effects_df.select(digest("product").alias("key"), "effect")
        user_effects_df = (
            lookup_join(
                pairs_df, broadcast(lookup_df) if can_broadcast else lookup_df, ["key"]
            )
            .groupBy("username")
            .agg(effect)
        )
        return lookup_join(pairs_df, user_effects_df, ["username"])

    with cached(pairs_df):
        products_df = pin(
            pairs_df.withColumn("effect", lit(0.0))
            .groupBy("product")
            .agg(*product_aggs)
        )
        for _ in range(num_iterations - 1):
            products_df = pin(
                with_user_effects(products_df).groupBy("product").agg(*product_aggs)
            )
    return products_df.select(
        "product",
        "rating_count",
        "mean_rating",
        (global_mean + col("effect")).alias("adjusted_rating"),
    )


def product_standing_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product's all-time and trailing-week average rating as of each review."""
    return prior_rating_stats(read_table(spark, data_dir, "reviews_for_ml"))


def adjusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product ratings adjusted for reviewer bias."""
    return adjusted_ratings(read_table(spark, data_dir, "reviews_for_ml"))
