"""Publish reviews to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object
from pyspark.sql.streaming import StreamingQuery

from reviewtide.operators.layout import repartition_small_input
from reviewtide.operators.messages import raw_to_reviews, encode_reviews
from reviewtide.session import scratch_path
from reviewtide.sources.datasets import read_table
from reviewtide.sources.folders import Folder
from reviewtide.sources.topics import FolderTopic, Topic
from reviewtide.streaming.runner import start_query


def publish(reviews: DataFrame, topic: Topic, batch_id: str | None = None) -> None:
    """Publish each row's nine review fields as an unkeyed JSON message. Fails unless all are acknowledged."""
    topic.publish(encode_reviews(repartition_small_input(reviews)), batch_id)


def replay_archive(raw_reviews: DataFrame, topic: Topic) -> None:
    """Republish the raw archive, for example to backfill a new feature table."""
    publish(raw_to_reviews(raw_reviews), topic)


def start_publishing(
    reviews: DataFrame,
    topic: Topic,
    checkpoint: Folder,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``publish`` on each micro-batch of reviews."""
    return start_query(
        reviews,
        checkpoint,
        lambda batch_df, batch_id: publish(batch_df, topic, batch_id),
        interval_seconds,
    )


def publish_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw archive to a new folder topic, and return its messages as strings."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    replay_archive(read_table(spark, data_dir, "raw_reviews"), topic)
    value = col("value").cast("string")
    return topic.read(spark).select(
        get_json_object(value, "$.review_id").alias("review_id"), value.alias("value")
    )
