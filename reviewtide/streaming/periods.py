"""Event-time window aggregations over a stream of feature rows.

Both jobs are streaming aggregations in update mode: each batch is partially aggregated per task and merged into
the state store, and only updated groups are written. Late rows are always counted unless ``max_lateness``
(such as ``"60 days"``) sets a watermark, which lets Spark evict the state of older windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from reviewtide.functions.sentiment import valid_rating_or_null
from reviewtide.schemas import BIGINT, CLASSES, DOUBLE, STRING, TIMESTAMP, columns
from reviewtide.sources.datasets import create_scratch_warehouse, stream_table
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.runner import start_query, make_upsert_handler

HOURLY_SENTIMENT = columns(
    hour_start=TIMESTAMP,
    category=STRING,
    review_count=BIGINT,
    **{f"{label}_count": BIGINT for label in CLASSES},
    mean_rating=DOUBLE,
)

NEGATIVE_ALERTS = columns(
    product=STRING, period_start=TIMESTAMP, review_count=BIGINT, low_count=BIGINT
)
MIN_LOW_REVIEWS = 5


def _with_event_time(features: DataFrame, max_lateness: str | None) -> DataFrame:
    timestamped = features.filter(col("timestamp").isNotNull())
    return (
        timestamped.withWatermark("timestamp", max_lateness)
        if max_lateness
        else timestamped
    )


def start_hourly_sentiment(
    warehouse: Warehouse,
    features: DataFrame,
    interval_seconds: float | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain ``hourly_sentiment``: review count, label counts and mean rating per UTC hour and category."""
    table = warehouse.keyed_table(
        "hourly_sentiment", HOURLY_SENTIMENT, ["hour_start", "category"]
    )
    hourly_stats = (
        _with_event_time(features, max_lateness)
        .groupBy(window("timestamp", "1 hour"), "category")
        .agg(
            count("*").alias("review_count"),
            *[
                count_if(col("sentiment_bias") == label).alias(f"{label}_count")
                for label in CLASSES
            ],
            avg(valid_rating_or_null()).alias("mean_rating"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    checkpoint = warehouse.checkpoint("hourly_sentiment")
    return start_query(
        hourly_stats, checkpoint, make_upsert_handler(table), interval_seconds, "update"
    )


def start_negative_alerts(
    warehouse: Warehouse,
    features: DataFrame,
    interval_seconds: float | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain ``negative_alerts``: one-hour windows, sliding by 15 minutes, where most of a product's ratings are low.

    An alert requires at least five ratings of 1 or 2, and is deleted if they are no longer the majority. The
    low-rating count never decreases, so windows below five have no alert to delete and are not written.
    """
    table = warehouse.keyed_table(
        "negative_alerts", NEGATIVE_ALERTS, ["product", "period_start"]
    )
    candidates = (
        _with_event_time(features, max_lateness)
        .filter(col("product").isNotNull() & valid_rating_or_null().isNotNull())
        .groupBy("product", window("timestamp", "60 minutes", "15 minutes"))
        .agg(
            count("*").alias("review_count"),
            count_if(col("rating") <= 2).alias("low_count"),
        )
        .filter(col("low_count") >= MIN_LOW_REVIEWS)
        .withColumn("period_start", col("window.start"))
    )
    upsert_batch = make_upsert_handler(
        table, delete_if=2 * col("low_count") <= col("review_count")
    )
    return start_query(
        candidates,
        warehouse.checkpoint("negative_alerts"),
        upsert_batch,
        interval_seconds,
        "update",
    )


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feature table and return hourly counts and mean ratings per category."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_hourly_sentiment(
        warehouse, stream_table(spark, data_dir, "reviews_for_ml")
    ).awaitTermination()
    return warehouse.read("hourly_sentiment")


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feature table and return the low-rating alerts that remain active."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_negative_alerts(
        warehouse, stream_table(spark, data_dir, "reviews_for_ml")
    ).awaitTermination()
    return warehouse.read("negative_alerts")
