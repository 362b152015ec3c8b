"""Sentiment reports by category, rating, location, time and review length, built from the scored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    grouping,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from reviewtide.functions.sentiment import is_negative_band, valid_rating_or_null
from reviewtide.functions.times import utc_date, utc_hour, utc_weekday
from reviewtide.functions.values import (
    finite_or_null,
    floor_div,
    is_finite,
    true_fraction,
)
from reviewtide.schemas import BANDS
from reviewtide.sources.datasets import read_table

TREND_DAYS = 7
LENGTH_BIN_WIDTH = 50
LAST_LENGTH_BIN = 500

_ROLLUP_COLUMNS = ("category", "location", "product")


def band_shares(scored_df: DataFrame) -> DataFrame:
    """Return five rows per category with each sentiment band's count, share of the category and overall share."""
    band = col("sentiment_category")
    counts_df = (
        scored_df.filter(band.isin(*BANDS))
        .groupBy("category")
        .agg(
            count("*").alias("total"),
            array(*[count_if(band == name) for name in BANDS]).alias("counts"),
        )
    )
    overall_df = counts_df.agg(
        array(
            *[
                F.sum(col("counts")[index]) / F.sum("total")
                for index in range(len(BANDS))
            ]
        )
    )
    return counts_df.select(
        "category", "total", posexplode("counts").alias("index", "review_count")
    ).select(
        "category",
        get(lit(list(BANDS)), "index").alias("sentiment_category"),
        "review_count",
        (col("review_count") / col("total")).alias("share"),
        get(overall_df.scalar(), "index").alias("overall_share"),
    )


def bands_by_rating(scored_df: DataFrame) -> DataFrame:
    """Return one row per rating, including invalid ratings, with a count for each sentiment band."""
    return scored_df.groupBy("rating").agg(
        count("*").alias("review_count"),
        *[
            count_if(col("sentiment_category") == name).alias(name.replace(" ", "_"))
            for name in BANDS
        ],
        true_fraction("sentiment_match").alias("match_rate"),
    )


def drill_down(scored_df: DataFrame) -> DataFrame:
    """Return the grand total (depth 0) and subtotals by category (1), location (2) and product (3).

    Rows are pre-aggregated at the finest grain, so the rollup expands the aggregates rather than the full table.
    """
    mean_inputs = {
        "mean_score": finite_or_null("sentiment_score"),
        "mean_rating": valid_rating_or_null(),
        "match_rate": col("sentiment_match").cast("long"),
    }
    preaggregated_df = scored_df.groupBy(*_ROLLUP_COLUMNS).agg(
        count("*").alias("review_count"),
        count_if(is_negative_band()).alias("negative_count"),
        *[F.sum(value).alias(f"{name}_sum") for name, value in mean_inputs.items()],
        *[count(value).alias(f"{name}_count") for name, value in mean_inputs.items()],
    )
    # A rollup of empty input has no grand total, so add a row of zeros that only appears in that total.
    zero_row_df = scored_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        "0 AS review_count", "0 AS negative_count"
    )
    return (
        preaggregated_df.unionByName(zero_row_df, allowMissingColumns=True)
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            sum(1 - grouping(level) for level in _ROLLUP_COLUMNS)
            .cast("long")
            .alias("depth"),
            F.sum("review_count").alias("review_count"),
            F.sum("negative_count").alias("negative_count"),
            *[
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in mean_inputs
            ],
        )
        .select(
            "depth", *_ROLLUP_COLUMNS, "review_count", "negative_count", *mean_inputs
        )
        .filter((col("depth") == 0) | (col("review_count") > 0))
    )


def daily_trend(scored_df: DataFrame) -> DataFrame:
    """Return each category's daily and trailing seven-day mean score for every date from its first to its last.

    The windows run on one row per category and day, so their partition size is bounded by the date range.
    """
    date_window = Window.partitionBy("category").orderBy("day_with_reviews")
    fill_end_date = coalesce(
        date_sub(lead("day_with_reviews").over(date_window), 1), "day_with_reviews"
    )
    has_reviews = col("review_date") == col("day_with_reviews")
    gap_filled_df = (
        scored_df.filter(col("timestamp").isNotNull() & is_finite("sentiment_score"))
        .groupBy("category", utc_date("timestamp").alias("day_with_reviews"))
        .agg(
            count("*").alias("review_count"),
            F.sum("sentiment_score").alias("score_sum"),
        )
        .withColumn("until_next", fill_end_date)
        .withColumn(
            "days_after",
            explode(sequence(lit(0), datediff("until_next", "day_with_reviews"))),
        )
        .withColumn("review_date", date_add("day_with_reviews", col("days_after")))
        .withColumns(
            {
                name: when(has_reviews, col(name)).otherwise(0)
                for name in ("review_count", "score_sum")
            }
        )
    )
    rolling_window = (
        Window.partitionBy("category")
        .orderBy("review_date")
        .rowsBetween(1 - TREND_DAYS, 0)
    )
    return gap_filled_df.select(
        "category",
        "review_date",
        "review_count",
        try_divide("score_sum", "review_count").alias("mean_score"),
        F.sum("review_count").over(rolling_window).alias("count_7d"),
        try_divide(
            F.sum("score_sum").over(rolling_window),
            F.sum("review_count").over(rolling_window),
        ).alias("mean_score_7d"),
    )


def sentiment_by_hour_of_week(scored_df: DataFrame) -> DataFrame:
    """Return review volume and sentiment for all 168 hours of the week, including hours with no reviews."""
    reviews_df = scored_df.filter(col("timestamp").isNotNull()).select(
        utc_weekday("timestamp").alias("day_of_week"),
        utc_hour("timestamp").alias("hour_of_day"),
        finite_or_null("sentiment_score").alias("score"),
        is_negative_band().alias("is_negative"),
    )
    all_hours_df = scored_df.sparkSession.range(0, 7 * 24, 1, 1).select(
        (floor_div("id", 24) + 1).alias("day_of_week"),
        (col("id") % 24).alias("hour_of_day"),
    )
    return (
        reviews_df.unionByName(all_hours_df, allowMissingColumns=True)
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            count("is_negative").alias("review_count"),
            avg("score").alias("mean_score"),
            true_fraction("is_negative").alias("negative_share"),
        )
    )


def lengths_by_band(scored_df: DataFrame) -> DataFrame:
    """Return a histogram of review length per sentiment band, with the model's match rate in each bin."""
    length = col("review_length")
    bin_start = least(length - length % LENGTH_BIN_WIDTH, lit(LAST_LENGTH_BIN))
    band_window = Window.partitionBy("sentiment_category")
    review_total = F.sum("review_count")
    return (
        scored_df.filter(length >= 0)
        .groupBy("sentiment_category", bin_start.alias("length_from"))
        .agg(
            count("*").alias("review_count"),
            true_fraction("sentiment_match").alias("match_rate"),
        )
        .withColumn(
            "cumulative_share",
            review_total.over(band_window.orderBy("length_from"))
            / review_total.over(band_window),
        )
        .select(
            "sentiment_category",
            "length_from",
            "review_count",
            "cumulative_share",
            "match_rate",
        )
    )


def category_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's distribution over the five sentiment bands with the overall distribution."""
    return band_shares(read_table(spark, data_dir, "processed_reviews"))


def rating_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate ratings and sentiment bands to show where they disagree."""
    return bands_by_rating(read_table(spark, data_dir, "processed_reviews"))


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overall sentiment totals with subtotals by category, location and product."""
    return drill_down(read_table(spark, data_dir, "processed_reviews"))


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sentiment per category, with missing dates filled in and a seven-day moving average."""
    return daily_trend(read_table(spark, data_dir, "processed_reviews"))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review volume and sentiment for each hour of the week."""
    return sentiment_by_hour_of_week(read_table(spark, data_dir, "processed_reviews"))


def review_length_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of review lengths in each sentiment band."""
    return lengths_by_band(read_table(spark, data_dir, "processed_reviews"))
