"""Streaming sessionization of each user's reviews, to detect accounts that post in bulk.

Spark's session windows require a watermark, which would drop late rows, and would send all of a hot account's rows
to one task. Instead, time is bucketed into slots the length of the session gap, so all of a user's rows in one
slot belong to the same session.

A late row can merge two sessions, whose distinct reviews and products must not be double-counted. So each slot in
which a user has a value contributes +1, and each *link* from one such slot to the next contributes -1, but only
once both are in the same session. The state store holds the slots for each user and value, and each user's sessions
along with the pending links that span two of them. No state entry holds a user's rows or values, so a long-running
session costs no more than a new one.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery

from reviewtide.functions.times import MINUTE, time_bucket_index
from reviewtide.schemas import BIGINT, STRING, TIMESTAMP, columns
from reviewtide.sources.datasets import create_scratch_warehouse, stream_table
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.runner import start_chained_query, make_upsert_handler
from reviewtide.streaming.state import (
    NumericRow,
    deduplicate_stream,
    track_set_additions,
    update_per_key,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SESSION_GAP = 30 * MINUTE

USER_SESSIONS = columns(
    username=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    row_count=BIGINT,
    review_count=BIGINT,
    product_count=BIGINT,
)

# Maps each distinct-count column to its source column.
_DISTINCT_COUNT_COLUMNS = {"review_count": "review_id", "product_count": "product"}
_COUNTER_COLUMNS = ("row_count", *_DISTINCT_COUNT_COLUMNS)

# A delta updates the counters of the session containing both its slots. Deltas for new rows also carry timestamps.
_SLOT_COLUMNS = ("from_slot", "to_slot")
_DELTA_AGGREGATIONS = {"session_start": "min", "session_end": "max"} | dict.fromkeys(
    _COUNTER_COLUMNS, "sum"
)


def start_user_sessions(
    warehouse: Warehouse, features: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """Maintain ``user_sessions``. Late rows are always assigned to a session and may merge two sessions."""
    table = warehouse.keyed_table(
        "user_sessions", USER_SESSIONS, ["username", "session_start"]
    )
    valid_reviews = features.filter(
        col("username").isNotNull() & col("timestamp").isNotNull()
    )
    slotted_reviews = valid_reviews.withColumn(
        "slot", time_bucket_index("timestamp", SESSION_GAP)
    )
    deltas = (
        _compute_row_deltas(slotted_reviews)
        .unionByName(
            _compute_distinct_deltas(slotted_reviews), allowMissingColumns=True
        )
        .fillna(0, list(_COUNTER_COLUMNS))
    )
    deltas = deltas.mapInArrow(_preaggregate_deltas, deltas.schema)

    sessions = update_per_key(
        deltas,
        "username",
        [*_SLOT_COLUMNS, *_DELTA_AGGREGATIONS],
        _apply_session_deltas,
        list(_DELTA_AGGREGATIONS),
    )
    sessions = sessions.withColumns(
        {name: timestamp_micros(name) for name in ("session_start", "session_end")}
    )
    upsert_batch = make_upsert_handler(table, delete_if=col("row_count") == 0)
    return start_chained_query(
        sessions, warehouse.checkpoint("user_sessions"), upsert_batch, interval_seconds
    )


def _compute_row_deltas(df: DataFrame) -> DataFrame:
    timestamp_columns = [
        unix_micros("timestamp").alias(name)
        for name in ("session_start", "session_end")
    ]
    slot_columns = [col("slot").alias(name) for name in _SLOT_COLUMNS]
    return df.select(
        "username",
        *slot_columns,
        *timestamp_columns,
        lit(1).cast("long").alias("row_count"),
    )


def _compute_distinct_deltas(df: DataFrame) -> DataFrame:
    """Emit deltas when a user's value appears in a new slot: +1 for the slot, -1 per new link, +1 per retracted link."""

    def make_delta(from_slot: Column, to_slot: Column, amount: int) -> Column:
        return struct(
            from_slot.alias("from_slot"),
            to_slot.alias("to_slot"),
            lit(amount).cast("long").alias("amount"),
        )

    def make_link_deltas(slots: Column, amount: int) -> Column:
        link_count = greatest(size(slots) - 1, lit(0))
        from_slots, to_slots = (
            F.slice(sort_array(slots), start, link_count) for start in (1, 2)
        )
        return zip_with(
            from_slots,
            to_slots,
            lambda from_slot, to_slot: make_delta(from_slot, to_slot, amount),
        )

    values = [
        struct(lit(name).alias("counter"), col(column).alias("value"))
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    keys = ["username", "counter", "value"]
    deduplicated = deduplicate_stream(
        df.select("username", inline(array(*values)), "slot").dropna(), keys
    )
    slot_sets = track_set_additions(deduplicated, keys, col("slot"))

    # Links that end before the first new slot are unaffected.
    known = col("known")
    added = col("added")
    first_new = col("first_new")
    slot_sets = (
        slot_sets.withColumn("first_new", array_min(added))
        .withColumn(
            "since",
            coalesce(
                array_max(F.filter(known, lambda slot: slot < first_new)), first_new
            ),
        )
        .select(
            "username", "counter", known, added, explode(array("since")).alias("since")
        )
        .withColumn("known", F.filter(known, lambda slot: slot >= col("since")))
    )
    new_slot_deltas = transform(added, lambda slot: make_delta(slot, slot, 1))
    deltas = inline(
        concat(
            new_slot_deltas,
            make_link_deltas(concat(known, added), -1),
            make_link_deltas(known, 1),
        )
    )
    counters = [
        when(col("counter") == name, col("amount")).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return slot_sets.select("username", "counter", deltas).select(
        "username", *_SLOT_COLUMNS, *counters
    )


def _preaggregate_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate deltas map-side before the shuffle, so a hot account receives a few rather than one per row."""
    column_renames = {
        f"{name}_{function}": name for name, function in _DELTA_AGGREGATIONS.items()
    }
    for batch in batches:
        grouped = pa.table(batch).group_by(
            ["username", *_SLOT_COLUMNS], use_threads=False
        )
        aggregated = grouped.aggregate(
            list(_DELTA_AGGREGATIONS.items())
        ).rename_columns(column_renames)
        yield from aggregated.select(batch.schema.names).to_batches()


def _apply_session_deltas(
    state: list[list[NumericRow]] | None, moves: list[NumericRow]
) -> tuple[list[list[NumericRow]], list[NumericRow]]:
    """Apply the deltas in ``moves`` to a user's sessions and pending links.

    Return the new state and the changed sessions. Removed sessions are emitted as tombstones with zero counts.
    """
    old_sessions, pending_links = state or ([], [])
    zero_counts = [0] * len(_COUNTER_COLUMNS)
    intervals: list[NumericRow] = []
    for start, end in sorted(
        [
            *(session[:2] for session in old_sessions),
            *(delta[2:4] for delta in moves if delta[4]),
        ]
    ):
        if intervals and start - intervals[-1][1] <= SESSION_GAP:
            intervals[-1][1] = max(intervals[-1][1], end)
        else:
            intervals.append([start, end])

    start_slots = [start // SESSION_GAP for start, _ in intervals]
    existing_counts = [
        [start // SESSION_GAP] * 2 + counts for start, _, *counts in old_sessions
    ]
    totals = defaultdict(lambda: zero_counts)
    for from_slot, to_slot, *counts in (
        *existing_counts,
        *pending_links,
        *(delta[:2] + delta[4:] for delta in moves),
    ):
        session_pair = (
            start_slots[bisect_right(start_slots, from_slot) - 1],
            start_slots[bisect_right(start_slots, to_slot) - 1],
        )
        totals[session_pair] = [
            total + count for total, count in zip(totals[session_pair], counts)
        ]

    new_sessions = [
        interval + totals.pop((start_slot, start_slot))
        for interval, start_slot in zip(intervals, start_slots)
    ]
    unmatched_sessions = {session[0]: session for session in old_sessions}
    changed_sessions = [
        session
        for session in new_sessions
        if unmatched_sessions.pop(session[0], None) != session
    ]
    remaining_links = [
        [*session_pair, *counts]
        for session_pair, counts in totals.items()
        if any(counts)
    ]
    return [new_sessions, remaining_links], changed_sessions + [
        [start, start, *zero_counts] for start in unmatched_sessions
    ]


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feature table and return every user's sessions."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_user_sessions(
        warehouse, stream_table(spark, data_dir, "reviews_for_ml")
    ).awaitTermination()
    return warehouse.read("user_sessions")
