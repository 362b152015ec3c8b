"""Replay of quarantined messages after a reader's validation rules have changed.

Messages that now pass validation are first appended to ``released_messages`` as one batch. Each of its batches
is then written to the readers' tables under the same batch ID, which a table accepts only once. A run that fails
at any point is therefore completed by the next, and no message is stored twice. The quarantine table is never
modified, because live readers keep appending to it; the remaining messages are written to ``still_rejected``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reviewtide.functions.times import timestamp_literal
from reviewtide.operators.joins import anti_join
from reviewtide.operators.layout import materialize_with_stats
from reviewtide.operators.messages import is_accepted
from reviewtide.schemas import MESSAGES, POSITION, REJECTED_MESSAGES, STRING, columns
from reviewtide.sources.datasets import REPLAY_CLOCK, create_scratch_warehouse
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.ingest import FEATURE_READER, RAW_READER, Reader

RELEASED_MESSAGES = columns(columns(target=STRING), MESSAGES)

_KEY = ["target", *POSITION.names]


def replay_rejected(
    warehouse: Warehouse,
    readers: Sequence[Reader] = (RAW_READER, FEATURE_READER),
    quarantine_name: str = "rejected_messages",
) -> DataFrame:
    """Revalidate quarantined messages with their reader's current rules, store the valid ones, and return all results."""
    quarantined_df = (
        warehouse.table(quarantine_name, REJECTED_MESSAGES)
        .read()
        .select(*RELEASED_MESSAGES.names)
    )
    messages_df = quarantined_df.dropDuplicates(_KEY)
    decoded_dfs = [
        _decode_for_reader(reader, messages_df).select(
            *RELEASED_MESSAGES.names, "reject_reason", "review_id", "rating"
        )
        for reader in readers
    ]
    results_df = materialize_with_stats(reduce(DataFrame.union, decoded_dfs))

    released_table = warehouse.table("released_messages", RELEASED_MESSAGES)
    newly_accepted_df = materialize_with_stats(
        anti_join(results_df.filter(is_accepted()), released_table.read(), _KEY)
    )
    if not newly_accepted_df.isEmpty():
        released_table.append(
            newly_accepted_df, f"released-{len(released_table.batches()):010d}"
        )
    for reader in readers:
        target_table = warehouse.table(reader.table, reader.schema)
        for batch_id in filterfalse(target_table.has_batch, released_table.batches()):
            accepted_df = _decode_for_reader(
                reader, released_table.read_batch(batch_id)
            ).filter(is_accepted())
            target_table.append(
                accepted_df.withColumn(
                    reader.stamp_column, timestamp_literal(reader.clock)
                ),
                batch_id,
            )

    rejected_df = anti_join(
        results_df.filter(~is_accepted()), released_table.read(), _KEY
    )
    warehouse.table("still_rejected", REJECTED_MESSAGES).replace(
        rejected_df.withColumn("rejected_at", timestamp_literal())
    )
    return results_df


def _decode_for_reader(reader: Reader, messages_df: DataFrame) -> DataFrame:
    return reader.decode(messages_df.filter(col("target") == reader.target))


def replay_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dataset's quarantined messages into empty tables and report the outcome of each."""
    readers = [
        replace(reader, clock=REPLAY_CLOCK) for reader in (RAW_READER, FEATURE_READER)
    ]
    results_df = replay_rejected(
        create_scratch_warehouse(spark, data_dir, "rejected_messages"), readers
    )
    decoded_columns = [
        when(is_accepted(), col(name)).alias(name) for name in ("review_id", "rating")
    ]
    return results_df.select(
        *_KEY, is_accepted().alias("stored"), "reject_reason", *decoded_columns
    )
