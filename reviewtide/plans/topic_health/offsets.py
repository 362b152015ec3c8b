"""Offset diagnostics: consumer lag, offset rewinds, missing offsets and write batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from reviewtide.functions.times import DAY
from reviewtide.functions.values import floor_div
from reviewtide.operators.flushes import compute_flush_batches
from reviewtide.operators.gaps import find_gaps
from reviewtide.operators.layout import materialize_with_stats
from reviewtide.sources.datasets import read_table, read_tables
from reviewtide.streaming.ingest import RAW_READER, get_latest_commits

_OFFSETS_PER_BLOCK = 16_384


def reader_lag(
    messages: DataFrame, commits: DataFrame, block_width: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the lag per consumer group and partition. Without a commit, all of the partition's messages are pending.

    An offset block with no committed position in it is either fully pending or fully consumed. Such blocks are
    pre-aggregated map-side, so only their aggregates need to be compared with each group's position.
    """
    latest_commits_df = materialize_with_stats(get_latest_commits(commits))
    commit_blocks_df = latest_commits_df.select(
        "partition_id", floor_div("next_offset", block_width).alias("block")
    ).distinct()
    offset_ranges_df = (
        messages.withColumn("block", floor_div("msg_offset", block_width))
        .join(
            commit_blocks_df.withColumn("has_reader", lit(True)),
            ["partition_id", "block"],
            "left",
        )
        .groupBy("partition_id", "block", when(col("has_reader"), col("msg_offset")))
        .agg(
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("messages"),
            F.min("received_at").alias("oldest_at"),
        )
    )
    group_ids = latest_commits_df.agg(collect_set("group_id")).scalar()
    is_pending = coalesce(col("last_offset") >= col("next_offset"), lit(True))
    return (
        offset_ranges_df.withColumn("group_id", explode(group_ids))
        .join(latest_commits_df, ["group_id", "partition_id"], "left")
        .groupBy("group_id", "partition_id", "next_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.sum(when(is_pending, col("messages")).otherwise(0)).alias(
                "pending_messages"
            ),
            F.min(when(is_pending, col("oldest_at"))).alias("oldest_pending_at"),
        )
    )


def find_offset_rewinds(commits: DataFrame, block_micros: int = DAY) -> DataFrame:
    """Return each commit with a lower offset than the previous one. Simultaneous commits use the lowest offset.

    Messages between the two offsets were consumed again, which causes runs of duplicate rows.
    """
    consumer_keys = ["group_id", "partition_id"]
    offsets_df = commits.groupBy(
        *consumer_keys, unix_micros("committed_at").alias("at")
    ).agg(F.min("next_offset").alias("next_offset"))
    from_offset = col("before.next_offset")
    to_offset = col("after.next_offset")
    return (
        find_gaps(offsets_df, consumer_keys, "at", 0, block_micros)
        .filter(to_offset < from_offset)
        .select(
            *consumer_keys,
            timestamp_micros("after.at").alias("set_back_at"),
            from_offset.alias("from_offset"),
            to_offset.alias("to_offset"),
            (from_offset - to_offset).alias("offsets_back"),
        )
    )


def find_missing_offsets(
    messages: DataFrame, block_width: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return one row per range of missing offsets between consecutive messages in a partition."""
    offsets_df = messages.select("partition_id", "msg_offset", "received_at")
    prev_offset = col("before.msg_offset")
    next_offset = col("after.msg_offset")
    return find_gaps(offsets_df, ["partition_id"], "msg_offset", 1, block_width).select(
        "partition_id",
        (prev_offset + 1).alias("first_lost"),
        (next_offset - 1).alias("last_lost"),
        (next_offset - prev_offset - 1).alias("lost_count"),
        col("before.received_at").alias("before_at"),
        col("after.received_at").alias("after_at"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition."""
    return reader_lag(
        *read_tables(spark, data_dir, "review_messages", "consumer_commits")
    )


def reader_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time and size of each consumer offset rewind."""
    return find_offset_rewinds(read_table(spark, data_dir, "consumer_commits"))


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing offset ranges that a consumer tolerating data loss silently skips."""
    return find_missing_offsets(read_table(spark, data_dir, "review_messages"))


def size_or_age_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each partition into write batches using the raw reader's size and age flush thresholds."""
    limits = RAW_READER.limits
    return compute_flush_batches(
        read_table(spark, data_dir, "review_messages"),
        limits.min_rows,
        limits.max_wait_seconds,
    )
