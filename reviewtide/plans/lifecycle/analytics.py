"""The reporting view and the end-to-end pipeline that populates it from the topic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reviewtide.plans.lifecycle.scoring import refresh
from reviewtide.sources.datasets import (
    REPLAY_CLOCK,
    open_recorded_topic,
    create_scratch_warehouse,
)
from reviewtide.sources.topics import Topic
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.ingest import FEATURE_READER, RAW_READER, run_readers
from reviewtide.streaming.runner import RESTART_PAUSE_SECONDS

VIEW_NAME = "sentiment_analytics"

# Build a TIMESTAMP_NTZ from the epoch offset so the view reports UTC regardless of the session time zone.
_VIEW_QUERY = """
SELECT category, rating, sentiment_category, sentiment_score, sentiment_match, location, product, review_length,
       CAST(utc_time AS DATE) AS review_date,
       CAST(dayofweek(utc_time) AS BIGINT) AS day_of_week,
       CAST(hour(utc_time) AS BIGINT) AS hour_of_day,
       count(*) AS review_count
FROM (
    SELECT *, timestampadd(MICROSECOND, unix_micros(`timestamp`), TIMESTAMP_NTZ '1970-01-01 00:00:00') AS utc_time
    FROM {processed_reviews}
)
GROUP BY ALL
"""


def create_analytics_view(warehouse: Warehouse) -> DataFrame:
    """Create or replace ``sentiment_analytics``. It reads the scored table by name, so new scores appear immediately."""
    return warehouse.create_view(VIEW_NAME, _VIEW_QUERY, ["processed_reviews"])


def run_pipeline(
    warehouse: Warehouse,
    topic: Topic,
    clock: datetime | None = None,
    pause_seconds: float = RESTART_PAUSE_SECONDS,
) -> DataFrame:
    """Ingest the topic into both tables, retrain, rescore, and return the view. Reruns ingest only new messages."""
    readers = [replace(reader, clock=clock) for reader in (RAW_READER, FEATURE_READER)]
    run_readers(warehouse, topic, *readers, pause_seconds=pause_seconds)
    refresh(warehouse)
    return create_analytics_view(warehouse)


def daily_totals(view: DataFrame) -> DataFrame:
    """Aggregate the view by category, rating and date."""
    review_count = col("review_count")
    return view.groupBy("category", "rating", "review_date").agg(
        F.sum(review_count).alias("review_count"),
        F.sum(when(col("sentiment_match"), review_count).otherwise(0)).alias(
            "match_count"
        ),
        (F.sum(col("sentiment_score") * review_count) / F.sum(review_count)).alias(
            "mean_score"
        ),
    )


def sentiment_analytics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting view over the dataset's scored table."""
    return create_analytics_view(
        create_scratch_warehouse(spark, data_dir, "processed_reviews")
    )


def topic_to_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the topic into an empty warehouse, and return totals by category, rating and date."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    topic = open_recorded_topic(spark, data_dir)
    return daily_totals(run_pipeline(warehouse, topic, REPLAY_CLOCK, pause_seconds=0))
