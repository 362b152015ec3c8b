"""Streaming ingestion from the topic into the raw archive and the feature table.

Each reader has its own checkpoint and validation rules. For every batch it writes, in this order, the
accepted rows, the rejected messages, and one row per partition to ``consumer_commits``. Only then does
Spark commit the offsets. A failure at any point replays the batch, and the writes are idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewtide.functions.times import timestamp_literal
from reviewtide.operators.layout import cached, repartition_small_input
from reviewtide.operators.messages import (
    decode_for_archive,
    decode_for_features,
    is_accepted,
)
from reviewtide.operators.ranking import first_per_group
from reviewtide.schemas import FEATURES, POSITION, RAW_REVIEWS, columns
from reviewtide.sources.datasets import (
    REPLAY_CLOCK,
    read_table,
    open_recorded_topic,
    create_scratch_warehouse,
)
from reviewtide.sources.parquet import BatchLimits
from reviewtide.sources.topics import StartPosition, Topic
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.runner import (
    MAX_ATTEMPTS,
    RESTART_PAUSE_SECONDS,
    start_query,
    supervise_queries,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    group_id: str
    batch: str
    stored_rows: int
    rejected_rows: int


def log_report(report: BatchReport) -> None:
    log.info(
        "%(group_id)s stored %(stored_rows)d rows and refused %(rejected_rows)d in %(batch)s",
        asdict(report),
    )


@dataclass(frozen=True)
class Reader:
    """Configuration for a topic consumer. Derive variants of the two below with ``dataclasses.replace``."""

    group_id: str
    target: str
    table: str
    schema: StructType
    decode: Callable[[DataFrame], DataFrame]
    stamp_column: str
    # Applies only when the reader has no checkpointed offsets.
    start: StartPosition = "earliest"
    interval_seconds: float = 0
    limits: BatchLimits = BatchLimits()
    # Fixed processing timestamp for output rows. Defaults to each batch's start time.
    clock: datetime | None = None
    # Optional transformation applied to each batch's accepted rows.
    enrich: Callable[[DataFrame], DataFrame] | None = None
    # Called after a batch's rows are written, before its offsets are committed.
    report: Callable[[BatchReport], None] = log_report

    def keeping_position(self) -> Reader:
        """Return a copy of this reader that also stores each message's partition and offset."""
        return replace(self, schema=columns(POSITION, self.schema))


RAW_READER = Reader(
    group_id="raw_archive",
    target="raw",
    table="raw_reviews",
    schema=RAW_REVIEWS,
    decode=decode_for_archive,
    stamp_column="ingested_at",
    limits=BatchLimits(min_rows=10, max_wait_seconds=60),
)
FEATURE_READER = Reader(
    group_id="feature_stream",
    target="features",
    table="reviews_for_ml",
    schema=FEATURES,
    decode=decode_for_features,
    stamp_column="processed_at",
    interval_seconds=20,
)


class _BatchWriter:
    """Writes a reader's micro-batches to the warehouse."""

    def __init__(self, warehouse: Warehouse, reader: Reader):
        self._reader = reader
        self._table = warehouse.table(reader.table, reader.schema)
        self._rejects = warehouse.table("rejected_messages")
        self._commits = warehouse.table("consumer_commits")

    def __call__(self, messages: DataFrame, batch: str) -> None:
        reader = self._reader
        now = timestamp_literal(self._reader.clock)
        # Keep the raw payload only for rejected messages, which halves the cache size.
        decoded = reader.decode(repartition_small_input(messages)).withColumn(
            "value", when(~is_accepted(), col("value"))
        )
        with cached(decoded):
            partition_stats = _collect_partition_stats(decoded)
            stored_count, rejected_count = (
                sum(partition_stats[name].to_pylist())
                for name in ("stored_rows", "rejected_rows")
            )
            if stored_count:
                accepted = decoded.filter(is_accepted()).withColumn(
                    reader.stamp_column, now
                )
                self._table.append(
                    reader.enrich(accepted) if reader.enrich else accepted, batch
                )
            if rejected_count:
                audit_columns = {"target": lit(reader.target), "rejected_at": now}
                self._rejects.append(
                    decoded.filter(~is_accepted())
                    .withColumns(audit_columns)
                    .hint("rebalance"),
                    batch,
                )
        if stored_count or rejected_count:
            reader.report(
                BatchReport(reader.group_id, batch, stored_count, rejected_count)
            )
            self._commit(partition_stats, batch)

    def _commit(self, partition_stats: pa.Table, batch: str) -> None:
        identifiers = {
            "group_id": self._reader.group_id,
            "target": self._reader.target,
            "batch": batch,
        }
        audit_columns = {
            column: lit(value) for column, value in identifiers.items()
        } | {"committed_at": timestamp_literal()}
        self._commits.append(
            self._commits.spark.createDataFrame(partition_stats)
            .withColumns(audit_columns)
            .coalesce(1),
            batch,
        )


def _collect_partition_stats(decoded: DataFrame) -> pa.Table:
    """Collect the stored count, rejected count and next offset for each topic partition in a batch."""
    per_partition = decoded.groupBy("partition_id").agg(
        count_if(is_accepted()).alias("stored_rows"),
        count_if(~is_accepted()).alias("rejected_rows"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )
    return per_partition.toArrow()


def start_reader(
    warehouse: Warehouse, topic: Topic, reader: Reader, follow: bool = False
) -> StreamingQuery:
    """Start ``reader``, creating its tables if needed. It stops once caught up unless ``follow`` is set.

    Each batch is cached between writes, so a large backlog is split into batches that fit on the executors.
    """
    checkpoint = warehouse.checkpoint(reader.group_id)
    limits = reader.limits.sized_for(warehouse.spark.sparkContext.defaultParallelism)
    messages = topic.stream(checkpoint, reader.start, limits)
    interval_seconds = reader.interval_seconds if follow else None
    return start_query(
        messages, checkpoint, _BatchWriter(warehouse, reader), interval_seconds
    )


def run_readers(
    warehouse: Warehouse,
    topic: Topic,
    *readers: Reader,
    follow: bool = False,
    max_attempts: int = MAX_ATTEMPTS,
    pause_seconds: float = RESTART_PAUSE_SECONDS,
) -> None:
    """Run ``readers`` concurrently until they catch up or are stopped, restarting any that fail."""
    query_factories = [
        partial(start_reader, warehouse, topic, reader, follow) for reader in readers
    ]
    supervise_queries(
        *query_factories, max_attempts=max_attempts, pause_seconds=pause_seconds
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition, even if an earlier one is higher.

    A reader may have been rewound on purpose. Ties on commit time resolve to the lowest offset, since
    reprocessing a message is better than skipping it.
    """
    latest = first_per_group(
        commits, ["group_id", "partition_id"], [desc("committed_at"), "next_offset"]
    )
    return latest.select("group_id", "partition_id", "next_offset")


def resume_from_commits(reader: Reader, commits: DataFrame) -> Reader:
    """Return a copy of ``reader`` that starts from its consumer group's latest committed offsets."""
    offsets = get_latest_commits(commits.filter(col("group_id") == reader.group_id))
    return replace(
        reader, start=dict(offsets.select("partition_id", "next_offset").collect())
    )


def summarize_message_counts(commits: DataFrame) -> DataFrame:
    """Aggregate the commit log into stored and rejected counts and the last offset per target and partition."""
    return commits.groupBy("target", "partition_id").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
        (F.max("next_offset") - 1).alias("last_offset"),
    )


def replay_topic(spark: SparkSession, data_dir: str, *readers: Reader) -> Warehouse:
    """Replay a dataset's recorded topic through ``readers`` into a new warehouse."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_readers = [replace(reader, clock=REPLAY_CLOCK) for reader in readers]
    run_readers(
        warehouse,
        open_recorded_topic(spark, data_dir),
        *replay_readers,
        pause_seconds=0,
    )
    return warehouse


def ingest_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full topic into an empty raw archive and return the result."""
    return replay_topic(spark, data_dir, RAW_READER).read("raw_reviews")


def ingest_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full topic into an empty feature table and return the result."""
    return replay_topic(spark, data_dir, FEATURE_READER).read("reviews_for_ml")


def ingest_both_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into both tables and return message counts per target and partition."""
    return summarize_message_counts(
        replay_topic(spark, data_dir, RAW_READER, FEATURE_READER).read(
            "consumer_commits"
        )
    )


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message rejected by either reader, with its rejection reason and raw payload."""
    rejected = replay_topic(spark, data_dir, RAW_READER, FEATURE_READER).read(
        "rejected_messages"
    )
    return rejected.select("target", *POSITION.names, "reject_reason", "value")


def resume_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume raw ingestion from the committed offsets and report whether each consumed message was stored."""
    reader = resume_from_commits(
        RAW_READER.keeping_position(), read_table(spark, data_dir, "consumer_commits")
    )
    warehouse = replay_topic(spark, data_dir, reader)
    stored = warehouse.read("raw_reviews").select(
        *POSITION.names, lit(True).alias("stored"), "review_id"
    )
    rejected = warehouse.read("rejected_messages").select(
        *POSITION.names, lit(False).alias("stored")
    )
    return stored.unionByName(rejected, allowMissingColumns=True)
