"""Helpers for starting and supervising streaming queries."""

from __future__ import annotations

import json
import logging
import time
from collections import Counter
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from reviewtide.session import default_settings
from reviewtide.sources.folders import Folder
from reviewtide.sources.keyed_tables import KeyedTable
from reviewtide.sources.tables import Table

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 5
RESTART_PAUSE_SECONDS = 60

# Date partitions are closed nightly, and a stream on a date-partitioned table stops listing them after a restart.
RENEW_SECONDS = 24 * 3600

# Late rows are always counted, so state is never evicted. Keep it on disk rather than on the heap.
# A cached batch is read only once or twice, so compression is not worth the cost.
_QUERY_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Spark rejects chained stateful operators in update mode for two reasons: a watermark might drop rows emitted by the
# first, and the second might treat an updated row as a new one. The operators in ``state`` have no watermark and
# emit changes designed to be consumed as new rows. The same check rejects ranking because it sees only one batch at
# a time, which is exactly what ``track_max_changes`` needs.
_CHAINED_QUERY_SETTINGS = {"spark.sql.streaming.unsupportedOperationCheck": "false"}

# By default each stateful operator shuffles by all its keys, even if the rows are already co-located. With this
# setting, its state follows the upstream shuffle's partitioning. That shuffle's keys and partition count must
# therefore stay the same for the lifetime of the checkpoint.
_SHUFFLE_REUSE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.useStrictDistribution": "false"
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_POLL_SECONDS = 1

BatchHandler = Callable[[DataFrame, str], None]


def start_query(
    stream: DataFrame,
    checkpoint: Folder,
    handler: BatchHandler,
    interval_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(df, batch)`` for each micro-batch and commits after it returns.

    With ``interval_seconds`` the query runs on a processing-time trigger; otherwise it catches up and stops.

    ``batch`` is a unique ID that is stable across replays. Spark's batch IDs alone are not enough: they
    reset with a new checkpoint, so new batches would be mistaken for replays.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "Batches cannot be named: PySpark's pinned thread mode is switched off."
            )
        handler(df, f"{query_id}-{batch_id:010d}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )
    with default_settings(stream.sparkSession, _QUERY_SETTINGS):
        return writer.option("checkpointLocation", checkpoint.path).start()


def start_chained_query(
    stream: DataFrame,
    checkpoint: Folder,
    handler: BatchHandler,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Like ``start_query``, but for chained ``state`` operators, which share one checkpoint and commit together.

    The shuffle partition count is pinned to that of the first run, regardless of later session settings.
    """
    spark = stream.sparkSession
    session_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        _read_state_partition_count(checkpoint) or session_partitions,
    )
    try:
        with default_settings(spark, _CHAINED_QUERY_SETTINGS | _SHUFFLE_REUSE_SETTINGS):
            return start_query(stream, checkpoint, handler, interval_seconds, "update")
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, session_partitions)


def _read_state_partition_count(checkpoint: Folder) -> str | None:
    """Read the state partition count from the checkpoint's offset log. Return None before the first batch."""
    offsets_dir = checkpoint / "offsets"
    batch_ids = offsets_dir.names()
    if not batch_ids:
        return None
    _version, metadata, *_ = offsets_dir.read_note(max(batch_ids, key=int)).splitlines()
    return json.loads(metadata)["conf"][_SHUFFLE_PARTITIONS_KEY]


def _rebuild_state(df: DataFrame) -> None:
    """Write a replayed batch to the noop sink. A stateful query saves its state only when its output is consumed."""
    df.write.format("noop").mode("append").save()


def make_append_handler(table: Table) -> BatchHandler:
    """Return a batch handler that appends the output of a stateful query."""

    def append_batch(df: DataFrame, batch: str) -> None:
        if not table.append(df, batch):
            _rebuild_state(df)

    return append_batch


def make_upsert_handler(
    table: KeyedTable, delete_if: Column | None = None
) -> BatchHandler:
    """Return a batch handler that upserts the changed rows of a stateful query in update mode."""

    def upsert_batch(df: DataFrame, batch: str) -> None:
        if not table.upsert(df, batch, delete_if):
            _rebuild_state(df)

    return upsert_batch


def supervise_queries(
    *query_factories: Callable[[], StreamingQuery],
    max_attempts: int = MAX_ATTEMPTS,
    pause_seconds: float = RESTART_PAUSE_SECONDS,
    renew_seconds: float | None = None,
) -> None:
    """Start each query and block until all have terminated.

    A query that fails, or fails to start, is restarted from its checkpoint while the others keep running.
    If one fails ``max_attempts`` times without making progress, or on an interrupt, all queries are
    stopped and the error is raised. A query that has run for ``renew_seconds`` is stopped and restarted.
    """
    active_queries = {}
    started_at = {}
    failure_counts = Counter()

    def back_off_or_raise(
        factory: Callable[[], StreamingQuery], error: Exception
    ) -> None:
        failure_counts[factory] += 1
        if failure_counts[factory] >= max_attempts:
            raise error
        log.warning(
            "A query will be started again after failure %d: %s",
            failure_counts[factory],
            error,
        )
        time.sleep(pause_seconds)

    def start_with_retry(factory: Callable[[], StreamingQuery]) -> None:
        while factory not in active_queries:
            try:
                active_queries[factory], started_at[factory] = (
                    factory(),
                    time.monotonic(),
                )
            except (OSError, Py4JJavaError, PySparkException) as error:
                back_off_or_raise(factory, error)

    try:
        for factory in query_factories:
            start_with_retry(factory)
        while active_queries:
            for factory, query in list(active_queries.items()):
                try:
                    if query.awaitTermination(_POLL_SECONDS):
                        del active_queries[factory]
                    elif (
                        renew_seconds
                        and time.monotonic() - started_at[factory] > renew_seconds
                    ):
                        active_queries.pop(factory).stop()
                        start_with_retry(factory)
                except StreamingQueryException as error:
                    if active_queries.pop(factory).lastProgress:
                        failure_counts[factory] = 0
                    back_off_or_raise(factory, error)
                    start_with_retry(factory)
    finally:
        for query in active_queries.values():
            query.stop()
