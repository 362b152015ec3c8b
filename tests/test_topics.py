"""Test topic reads and writes. No broker is available, so Kafka tests cover only options and column mapping."""

import json
import time

from pyspark.sql.functions import col, collect_list, lit, sort_array

from reviewtide.plans.lifecycle.publishing import (
    publish,
    publish_reviews,
    start_publishing,
)
from reviewtide.schemas import MESSAGES, REVIEW
from reviewtide.sources.datasets import read_table
from reviewtide.sources.parquet import BatchLimits, stream_parquet
from reviewtide.sources.topics import FolderTopic, KafkaTopic
from reviewtide.streaming.ingest import RAW_READER
from tests.support import (
    assert_same_rows,
    make_payload,
    collect_rows,
    measure_rows_read,
    publish_messages,
    utc,
)
from tests.synthesis import sample_reviews, stream_sample_reviews

KAFKA = KafkaTopic("broker:9092", "reviews", partitions=3)


def test_kafka_reader_waits_for_ten_messages_or_a_minute_and_tolerates_lost_offsets():
    assert KAFKA.read_options(RAW_READER.start, RAW_READER.limits) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "reviews",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "250000",
        "startingOffsets": "earliest",
        "minOffsetsPerTrigger": "10",
        "maxTriggerDelay": "60s",
    }


def test_kafka_start_positions():
    limits = BatchLimits(max_rows=100)
    assert KAFKA.read_options("latest", limits)["startingOffsets"] == "latest"
    assert KAFKA.read_options("latest", limits)["maxOffsetsPerTrigger"] == "100"
    assert (
        KAFKA.read_options(utc("1970-01-01T00:00:01.0005"), limits)["startingTimestamp"]
        == "1001"
    )
    offsets = json.loads(KAFKA.read_options({1: 40}, limits)["startingOffsets"])
    assert offsets == {"reviews": {"0": -2, "1": 40, "2": -2}}


def test_only_unset_batch_limits_scale_with_cluster_size():
    small, large = (RAW_READER.limits.sized_for(cores) for cores in (2, 2000))
    assert (large.max_rows, large.max_bytes) == (
        1000 * small.max_rows,
        1000 * small.max_bytes,
    )
    assert BatchLimits(max_rows=5, max_bytes=7).sized_for(2000) == BatchLimits(
        max_rows=5, max_bytes=7
    )


def test_kafka_writes_wait_for_all_replicas():
    assert (
        KAFKA.write_options().items()
        >= {"topic": "reviews", "kafka.acks": "all", "kafka.retries": "5"}.items()
    )


def test_kafka_records_map_to_message_schema(spark):
    records_df = spark.createDataFrame(
        [],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert KafkaTopic.as_messages(records_df).schema == MESSAGES


def test_published_messages_match_raw_reviews(spark, awkward_dir):
    expected = []
    for row in collect_rows(read_table(spark, awkward_dir, "raw_reviews")):
        row |= {
            "sentiment_bias": row["original_sentiment_bias"],
            "timestamp": row["created_at"],
        }
        expected.append({name: row[name] for name in REVIEW.names})
    published = []
    for message in publish_reviews(spark, awkward_dir).collect():
        payload = json.loads(message.value)
        assert payload["review_id"] == message.review_id
        published.append(
            payload | {"timestamp": payload["timestamp"] and utc(payload["timestamp"])}
        )
    assert_same_rows(published, expected)


def test_offsets_are_contiguous_across_published_batches(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for batch_id in ("first", "second", "second"):
        publish(sample_reviews(spark, 50, seed=1), topic, batch_id)
    offsets = sort_array(collect_list("msg_offset")).alias("offsets")
    partitions = topic.read(spark).groupBy("partition_id").agg(offsets).collect()
    assert all(
        partition.offsets == list(range(len(partition.offsets)))
        for partition in partitions
    )
    assert sum(len(partition.offsets) for partition in partitions) == 100


def test_publish_does_not_scan_existing_messages(spark, tmp_path):
    def make_messages(count):
        return spark.range(0, count, 1, 2).select(
            col("id").cast("string").cast("binary").alias("value")
        )

    path = str(tmp_path / "topic")
    FolderTopic(path).publish(make_messages(50_000))
    topic = FolderTopic(path)
    # Each publish reads the ten new messages plus one footer row per file this publisher has not seen yet.
    assert [
        measure_rows_read(spark, lambda: topic.publish(make_messages(10)))
        for _ in range(2)
    ] == [12, 12]
    assert (
        topic.end_offsets(spark)
        == FolderTopic(path).end_offsets(spark)
        == {0: 25_010, 1: 25_010}
    )


def test_publish_resumes_from_existing_end_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_messages(tmp_path / "topic", [make_payload()], first_offset=40)
    publish_messages(
        tmp_path / "topic", [make_payload()], first_offset=7, partition_id=5
    )
    for _ in range(2):
        topic.publish(
            spark.range(0, 2, 1, 2).select(lit(make_payload()).alias("value"))
        )
    assert topic.end_offsets(spark) == {0: 43, 1: 2, 5: 8}


def test_review_stream_is_not_republished_after_restart(spark, warehouse, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    source_path = str(tmp_path / "reviews")
    sample_reviews(spark, 30, seed=1).write.parquet(source_path)
    for _ in range(2):
        reviews_df = stream_parquet(spark, [source_path], REVIEW)
        start_publishing(
            reviews_df, topic, warehouse.checkpoint("publisher")
        ).awaitTermination()
    assert topic.read(spark).count() == 30


def test_sample_stream_emits_unique_reviews_until_stopped(spark, warehouse, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    reviews_df = stream_sample_reviews(spark, per_batch=3, seed=1)
    query = start_publishing(
        reviews_df, topic, warehouse.checkpoint("publisher"), interval_seconds=0.1
    )
    deadline = time.monotonic() + 120
    while (
        len(query.recentProgress) < 2 and query.isActive and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    query.stop()
    ids = [
        json.loads(message.value)["review_id"]
        for message in topic.read(spark).collect()
    ]
    assert len(set(ids)) == len(ids) >= 6 and len(ids) % 3 == 0
