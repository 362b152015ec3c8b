"""Kafka-backed and file-backed implementations of the review topic.

Both stream ``partition_id, msg_offset, received_at, value`` and publish rows with a binary ``value``
column, so jobs can use them interchangeably.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_micros,
)

from reviewtide.functions.times import to_epoch_micros, timestamp_literal
from reviewtide.functions.values import collection_literal
from reviewtide.schemas import BIGINT, MESSAGES, columns
from reviewtide.session import default_settings
from reviewtide.sources.folders import Folder
from reviewtide.sources.parquet import BatchLimits, read_parquet, stream_parquet

# Starting position for a consumer with no checkpoint: earliest, latest, a timestamp, or per-partition
# offsets. Partitions without an offset start from their earliest message.
StartPosition = Literal["earliest", "latest"] | datetime | Mapping[int, int]

_KAFKA_EARLIEST = -2
# The connector uses one task per topic partition unless it is configured to split large partitions.
_MESSAGES_PER_TASK = 250_000
_ROW_INDEX_MASK = (1 << 33) - 1

# Published batches have one subdirectory per partition, since footer statistics can only be grouped by directory.
_PUBLISHED = "published-"
_PARTITION_FOLDER = "partition"

# Each task writes to a single partition directory, so Spark's sort before writing is unnecessary.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# Only the DataSource V2 Parquet reader can push MAX down to footer statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def _offset_for_partition(offsets: Mapping[int | str, int]) -> Column:
    return collection_literal(dict(offsets), "map<string, long>")[
        col("partition_id").cast("string")
    ]


def _read_end_offsets_from_footers(
    spark: SparkSession, root: str, batch_paths: list[str]
) -> list[tuple[int, int]]:
    session = spark.newSession()
    for key, value in _AGGREGATE_PUSHDOWN_SETTINGS.items():
        session.conf.set(key, value)
    reader = session.read.options(basePath=root, ignoreInvalidPartitionPaths=True)
    # Spark resolves footer columns by position, so the full schema is required.
    messages_df = reader.schema(
        columns(MESSAGES, **{_PARTITION_FOLDER: BIGINT})
    ).parquet(*batch_paths)
    max_offsets = messages_df.groupBy(_PARTITION_FOLDER).max("msg_offset").collect()
    return [(partition, offset + 1) for partition, offset in max_offsets]


def _max_end_offsets(*end_offsets: Iterable[tuple[int, int]]) -> dict[int, int]:
    return dict(sorted(chain(*end_offsets)))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``partitions`` is the topic's partition count. It is only needed when the starting offsets omit a partition,
    since Kafka requires an offset for each one. ``options`` are passed to the connector unchanged.
    """

    servers: str
    name: str
    partitions: int = 0
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, start: StartPosition, limits: BatchLimits) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(-(-to_epoch_micros(start) // 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        elif isinstance(start, Mapping):
            offsets = dict.fromkeys(range(self.partitions), _KAFKA_EARLIEST) | dict(
                start
            )
            options["startingOffsets"] = (
                json.dumps({self.name: offsets}) if offsets else "earliest"
            )
        else:
            options["startingOffsets"] = start
        if limits.min_rows:
            options["minOffsetsPerTrigger"] = str(limits.min_rows)
        if limits.max_wait_seconds:
            options["maxTriggerDelay"] = f"{limits.max_wait_seconds}s"
        if limits.max_rows:
            options["maxOffsetsPerTrigger"] = str(limits.max_rows)
        return options | dict(self.options)

    def write_options(self) -> dict[str, str]:
        """Return producer options that require acks from all in-sync replicas. An unacknowledged send fails the job."""
        delivery_options = {"kafka.acks": "all", "kafka.retries": "5"}
        return (
            {"kafka.bootstrap.servers": self.servers, "topic": self.name}
            | delivery_options
            | dict(self.options)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently retained in the topic."""
        options = self.read_options("earliest", BatchLimits())
        return self.as_messages(spark.read.format("kafka").options(**options).load())

    def stream(
        self,
        checkpoint: Folder,
        start: StartPosition = "earliest",
        limits: BatchLimits = BatchLimits(),
    ) -> DataFrame:
        """Stream messages from the topic. Spark ignores ``start`` when resuming from ``checkpoint``."""
        kafka_df = (
            checkpoint.spark.readStream.format("kafka")
            .options(**self.read_options(start, limits))
            .load()
        )
        return self.as_messages(kafka_df)

    def publish(self, messages_df: DataFrame, batch: str | None = None) -> None:
        """Publish each ``value`` without a key. Delivery is at-least-once, so retries may produce duplicates."""
        messages_df.select("value").write.format("kafka").options(
            **self.write_options()
        ).save()

    @staticmethod
    def as_messages(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("received_at"),
            "value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, used to replay a recorded Kafka topic or as a substitute for one."""

    path: str
    # Published batches are immutable, so their footers only need to be read once.
    _counted: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _published_ends: dict[int, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return read_parquet(
            spark, [self.path] if Folder(spark, self.path).exists() else [], MESSAGES
        )

    def end_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the next offset to be assigned in each partition.

        For batches written by ``publish``, only Parquet footers are read. Recorded data mixes partitions within
        a file, so its ``partition_id`` and ``msg_offset`` columns are scanned.
        """
        root = Folder(spark, self.path)
        names = root.names()
        published = {name for name in names if name.startswith(_PUBLISHED)}
        if new_batches := published - self._counted:
            new_offsets = _read_end_offsets_from_footers(
                spark, root.path, [(root / name).path for name in new_batches]
            )
            self._published_ends.update(
                _max_end_offsets(self._published_ends.items(), new_offsets)
            )
            self._counted.update(new_batches)
        if len(published) == len(names):
            return dict(self._published_ends)
        recorded_paths = (
            [(root / name).path for name in names if name not in published]
            if published
            else [root.path]
        )
        offsets_df = (
            read_parquet(spark, recorded_paths, MESSAGES)
            .groupBy("partition_id")
            .agg(F.max("msg_offset") + 1)
        )
        return _max_end_offsets(self._published_ends.items(), offsets_df.collect())

    def stream(
        self,
        checkpoint: Folder,
        start: StartPosition = "earliest",
        limits: BatchLimits = BatchLimits(),
    ) -> DataFrame:
        """Stream messages. The first run saves ``start`` in ``checkpoint``; later runs always use the saved value."""
        spark = checkpoint.spark
        if not Folder(spark, self.path).exists():
            Folder(spark, self.path).create()
        start_dir = checkpoint / "start"
        if not start_dir.exists():
            start_dir.publish(
                lambda staging: staging.write_note(
                    "position.json", json.dumps(self._resolve(spark, start))
                )
            )
        position = json.loads(start_dir.read_note("position.json"))

        messages_df = stream_parquet(spark, [self.path], MESSAGES, limits)
        if "micros" in position:
            return messages_df.filter(
                col("received_at") >= timestamp_micros(lit(position["micros"]))
            )
        if position["offsets"]:
            start_offset = _offset_for_partition(position["offsets"])
            return messages_df.filter(
                coalesce(col("msg_offset") >= start_offset, lit(True))
            )
        return messages_df

    def publish(self, messages_df: DataFrame, batch: str | None = None) -> None:
        """Atomically publish a batch with one message per ``value``, unless ``batch`` already exists.

        Each task writes its own partition, continuing from its end offset. Only one job may publish at a time.
        """
        spark = messages_df.sparkSession
        batch_dir = (
            Folder(spark, self.path) / f"{_PUBLISHED}{batch or uuid.uuid4().hex}"
        )
        if batch_dir.exists():
            return
        start_offset = coalesce(_offset_for_partition(self.end_offsets(spark)), lit(0))
        output_df = messages_df.withColumn(
            "partition_id", spark_partition_id().cast("long")
        ).select(
            "partition_id",
            (
                start_offset + monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
            ).alias("msg_offset"),
            timestamp_literal().alias("received_at"),
            "value",
            col("partition_id").alias(_PARTITION_FOLDER),
        )
        with default_settings(spark, _CONCURRENT_WRITER_SETTINGS):
            batch_dir.publish(
                lambda staging: output_df.write.partitionBy(_PARTITION_FOLDER).parquet(
                    staging.path
                )
            )

    def _resolve(self, spark: SparkSession, start: StartPosition) -> dict:
        if isinstance(start, datetime):
            return {"micros": to_epoch_micros(start)}
        if isinstance(start, Mapping):
            return {"offsets": dict(start)}
        if start not in ("earliest", "latest"):
            raise ValueError(f"Cannot start a reader at {start!r}.")
        return {"offsets": self.end_offsets(spark) if start == "latest" else {}}


Topic = KafkaTopic | FolderTopic
