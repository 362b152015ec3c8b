"""Additional topic consumers: traffic metrics, message deduplication, and the latest version of each review."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from reviewtide.functions.text import digest
from reviewtide.functions.times import SECOND, to_epoch_micros
from reviewtide.operators.layout import repartition_small_input
from reviewtide.operators.messages import (
    decode_for_features,
    is_accepted,
    with_review_id,
)
from reviewtide.operators.ranking import max_row_per_group
from reviewtide.schemas import BIGINT, BINARY, STRING, TIMESTAMP, columns
from reviewtide.sources.datasets import open_recorded_topic, create_scratch_warehouse
from reviewtide.sources.parquet import BatchLimits
from reviewtide.sources.topics import StartPosition, Topic
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.runner import (
    make_append_handler,
    start_query,
    make_upsert_handler,
)

TRAFFIC_LOG = columns(
    batch_start=TIMESTAMP,
    message_count=BIGINT,
    accepted_count=BIGINT,
    payload_bytes=BIGINT,
)
TRAFFIC_PERIOD_SECONDS = 20

# Simulated subscription time when replaying a recorded topic.
TAIL_FROM = datetime(2024, 1, 28, tzinfo=timezone.utc)

UNIQUE_MESSAGES = columns(review_id=STRING, value=BINARY)

CURRENT_REVIEWS = columns(
    review_id=STRING,
    product=STRING,
    rating=BIGINT,
    review_text=STRING,
    sentiment_bias=STRING,
    timestamp=TIMESTAMP,
    arrived_at=TIMESTAMP,
)

# Ordering columns for selecting the latest version of a review. The last four are only deterministic tie-breakers.
NEWEST_BY = (
    "timestamp",
    "arrived_at",
    "review_text",
    "rating",
    "sentiment_bias",
    "product",
)


def start_traffic_log(
    warehouse: Warehouse,
    topic: Topic,
    start: StartPosition = "latest",
    interval_seconds: float | None = None,
    limits: BatchLimits = BatchLimits(),
) -> StreamingQuery:
    """Upsert message and byte counts into ``topic_traffic`` for each non-empty 20-second window.

    Windows use broker timestamps, so results do not depend on how the topic is read. They are aligned to
    ``start`` if it is a timestamp, and to the epoch otherwise. ``start`` applies to the first run only.
    """
    table = warehouse.keyed_table("topic_traffic", TRAFFIC_LOG, ["batch_start"])
    checkpoint = warehouse.checkpoint("topic_traffic")
    duration = f"{TRAFFIC_PERIOD_SECONDS} seconds"
    origin = warehouse.checkpoint("topic_traffic_origin")
    if not origin.exists():
        micros = to_epoch_micros(start) if isinstance(start, datetime) else 0
        origin.publish(
            lambda staged: staged.write_note(
                "micros", str(micros % (TRAFFIC_PERIOD_SECONDS * SECOND))
            )
        )
    traffic_df = (
        with_review_id(topic.stream(checkpoint, start, limits))
        .groupBy(
            window(
                "received_at",
                duration,
                duration,
                f"{origin.read_note('micros')} microseconds",
            )
        )
        .agg(
            count("*").alias("message_count"),
            count("review_id").alias("accepted_count"),
            F.sum(coalesce(octet_length("value"), lit(0))).alias("payload_bytes"),
        )
        .withColumn("batch_start", col("window.start"))
    )
    return start_query(
        traffic_df, checkpoint, make_upsert_handler(table), interval_seconds, "update"
    )


def start_dropping_redeliveries(
    warehouse: Warehouse,
    topic: Topic,
    interval_seconds: float | None = None,
    limits: BatchLimits = BatchLimits(),
) -> StreamingQuery:
    """Deduplicate messages by payload and append the parseable ones to ``unique_messages``.

    State holds one digest per distinct payload and never expires, since a redelivery can arrive at any time.
    """

    # Spark shuffles every row to its key's state partition. Deduplicating within each task first keeps
    # a retry storm from skewing one partition. Only the digests are sent to Python for this step.
    def is_first_in_batch(digests: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(digests, digests), np.arange(len(digests)))

    table = warehouse.table("unique_messages", UNIQUE_MESSAGES)
    checkpoint = warehouse.checkpoint("unique_messages")
    deduplicated_df = (
        topic.stream(checkpoint, "earliest", limits)
        .select("value")
        .dropna()
        .withColumn("digest", digest("value"))
        .filter(arrow_udf(is_first_in_batch, "boolean").asNondeterministic()("digest"))
        .dropDuplicates(["digest"])
    )
    append_batch = make_append_handler(table)

    def append_valid_messages(messages_df: DataFrame, batch_id: str) -> None:
        append_batch(
            with_review_id(messages_df).filter(col("review_id").isNotNull()), batch_id
        )

    return start_query(
        deduplicated_df, checkpoint, append_valid_messages, interval_seconds
    )


def start_current_reviews(
    warehouse: Warehouse,
    topic: Topic,
    interval_seconds: float | None = None,
    limits: BatchLimits = BatchLimits(),
) -> StreamingQuery:
    """Upsert the latest version of each review into ``current_reviews``, bootstrapping from the feature table.

    Versions are ranked by their column values, not by processing order. A batch can therefore
    be upserted without reading the table, and the upsert is idempotent.
    """
    table = warehouse.keyed_table(
        "current_reviews", CURRENT_REVIEWS, ["review_id"], NEWEST_BY
    )

    def upsert_latest(df: DataFrame, batch_id: str) -> None:
        table.upsert(
            max_row_per_group(
                df.select(*CURRENT_REVIEWS.names), ["review_id"], NEWEST_BY
            ),
            batch_id,
        )

    def upsert_messages(messages_df: DataFrame, batch_id: str) -> None:
        accepted_df = decode_for_features(repartition_small_input(messages_df)).filter(
            is_accepted()
        )
        upsert_latest(
            accepted_df.withColumnRenamed("received_at", "arrived_at"), batch_id
        )

    if table.is_new():
        upsert_latest(
            warehouse.read("reviews_for_ml").withColumnRenamed(
                "processed_at", "arrived_at"
            ),
            "history",
        )
    checkpoint = warehouse.checkpoint("current_reviews")
    return start_query(
        topic.stream(checkpoint, "earliest", limits),
        checkpoint,
        upsert_messages,
        interval_seconds,
    )


def tail_topic_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic log for a consumer that starts reading the topic at ``TAIL_FROM``."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_traffic_log(
        warehouse, open_recorded_topic(spark, data_dir), TAIL_FROM
    ).awaitTermination()
    return warehouse.read("topic_traffic")


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's parseable messages, deduplicated by payload."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_dropping_redeliveries(
        warehouse, open_recorded_topic(spark, data_dir)
    ).awaitTermination()
    return warehouse.read("unique_messages")


def upsert_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review across the feature table and the topic's messages."""
    warehouse = create_scratch_warehouse(spark, data_dir, "reviews_for_ml")
    start_current_reviews(
        warehouse, open_recorded_topic(spark, data_dir)
    ).awaitTermination()
    return warehouse.read("current_reviews")
