"""Parallel evaluation of a size-or-age flush policy over whole topic partitions.

The policy appears sequential: whether a message triggers a flush depends on the previous flush. But a
flush resets the buffer state, and the first flush in any range of messages must occur within its first
``size`` messages. Each partition is therefore split into chunks and processed in three stages:

1. compute each chunk's end state for every possible first flush;
2. scan these summaries in one lightweight pass to resolve each chunk's actual entry state;
3. generate each chunk's batches from its entry state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, timestamp_micros, unix_micros, when

from reviewtide.functions.times import SECOND
from reviewtide.functions.values import floor_div

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_OFFSETS = 65_536

_SUMMARY_SCHEMA = (
    "partition_id long, chunk long, first_offset long, head_times array<long>, "
    "end_flushes array<long>, end_held array<long>, end_flushed_at array<long>, end_held_from array<long>"
)
_ENTRY_STATE_SCHEMA = "partition_id long, chunk long, is_last boolean, flushes long, held long, flushed_at long, held_from long"
_BATCH_SCHEMA = "partition_id long, batch_no long, first_offset long, next_offset long, message_count long, flushed_at long"


def _sort_by_offset(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_chunk = chunk.sort_by("msg_offset")
    return sorted_chunk["msg_offset"].to_numpy(), sorted_chunk["at"].to_numpy()


@dataclass(frozen=True)
class _FlushPolicy:
    size: int
    max_age: int

    def first_flush(
        self, times: list[int], buffered_count: int, flushed_at: int
    ) -> int | None:
        """Return the index of the first message to trigger a flush given the buffer state, or None."""
        for index, timestamp in enumerate(times):
            if (
                buffered_count + index + 1 == self.size
                or timestamp - flushed_at > self.max_age
            ):
                return index
        return None

    def successors(self, times: np.ndarray) -> list[int]:
        """Return the index of the next flush after a flush at each message. It may lie beyond the chunk."""
        distances = np.full(len(times), self.size)
        for step in range(min(self.size, len(times)) - 1, 0, -1):
            distances[:-step][times[step:] - times[:-step] > self.max_age] = step
        return (np.arange(len(times)) + distances).tolist()

    @staticmethod
    def flushes_from(index: int | None, successors: list[int]) -> list[int]:
        flush_indices = []
        while index is not None and index < len(successors):
            flush_indices.append(index)
            index = successors[index]
        return flush_indices

    def summarise(self, chunk: pa.Table) -> pa.Table:
        offsets, times = _sort_by_offset(chunk)
        successors = self.successors(times)
        paths = [
            self.flushes_from(first_index, successors)
            for first_index in range(min(self.size, len(times)))
        ]
        last_indices = np.array([path[-1] for path in paths])
        return pa.table(
            {
                "partition_id": chunk["partition_id"][:1],
                "chunk": chunk["chunk"][:1],
                "first_offset": offsets[:1],
                "head_times": [times[: self.size]],
                "end_flushes": [[len(path) for path in paths]],
                "end_held": [len(times) - 1 - last_indices],
                "end_flushed_at": [times[last_indices]],
                "end_held_from": [
                    offsets[np.minimum(last_indices + 1, len(times) - 1)]
                ],
            }
        )

    def chain(self, summaries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Propagate the buffer state across chunks. Summaries must be sorted by partition and chunk."""
        state = None
        for batch in summaries:
            entry_states = []
            for summary in batch.to_pylist():
                head_times = summary["head_times"]
                state = state or {
                    "flushes": 0,
                    "held": 0,
                    "flushed_at": head_times[0],
                    "held_from": 0,
                }
                if not state["held"]:
                    state["held_from"] = summary["first_offset"]
                entry_states.append(
                    {
                        name: summary[name]
                        for name in ("partition_id", "chunk", "is_last")
                    }
                    | state
                )

                first_index = self.first_flush(
                    head_times, state["held"], state["flushed_at"]
                )
                if summary["is_last"]:
                    state = None
                elif first_index is None:
                    state["held"] += len(head_times)
                else:
                    state["flushes"] += summary["end_flushes"][first_index]
                    state |= {
                        name: summary[f"end_{name}"][first_index]
                        for name in ("held", "flushed_at", "held_from")
                    }
            if entry_states:
                yield pa.RecordBatch.from_pylist(entry_states)

    def list_batches(self, chunk: pa.Table, entry_states: pa.Table) -> pa.Table:
        offsets, times = _sort_by_offset(chunk)
        (state,) = entry_states.to_pylist()
        first_index = self.first_flush(
            times[: self.size].tolist(), state["held"], state["flushed_at"]
        )
        flush_indices = self.flushes_from(first_index, self.successors(times))
        open_batch_end = (
            [len(times) - 1]
            if state["is_last"] and flush_indices[-1:] != [len(times) - 1]
            else []
        )
        batch_ends = np.array(flush_indices + open_batch_end, dtype=np.int64)
        batch_indices = np.arange(len(batch_ends))
        return pa.table(
            {
                "partition_id": np.full(len(batch_ends), state["partition_id"]),
                "batch_no": state["flushes"] + 1 + batch_indices,
                "first_offset": np.append(
                    state["held_from"], offsets[batch_ends[:-1] + 1]
                )[: len(batch_ends)],
                "next_offset": offsets[batch_ends] + 1,
                "message_count": np.diff(batch_ends, prepend=-1 - state["held"]),
                "flushed_at": pa.array(
                    times[batch_ends], mask=batch_indices >= len(flush_indices)
                ),
            }
        )


def compute_flush_batches(
    messages: DataFrame,
    size: int = 10,
    max_age_seconds: int = 60,
    chunk_offsets: int = CHUNK_OFFSETS,
) -> DataFrame:
    """Return one row per batch that a size-or-age buffer would write, with the offset to commit after it.

    Each partition is processed in offset order, with ``received_at`` as the clock. A message triggers a
    flush if it fills the buffer to ``size`` or arrives more than ``max_age_seconds`` after the last flush.
    Messages still buffered at the end form an ``open`` batch.
    """
    policy = _FlushPolicy(size, max_age_seconds * SECOND)
    chunks = messages.select(
        "partition_id",
        floor_div("msg_offset", chunk_offsets).alias("chunk"),
        "msg_offset",
        unix_micros("received_at").alias("at"),
    ).groupBy("partition_id", "chunk")

    entry_states = (
        chunks.applyInArrow(lambda chunk: policy.summarise(chunk), _SUMMARY_SCHEMA)
        .repartition("partition_id")
        .withColumn(
            "is_last",
            lead("chunk")
            .over(Window.partitionBy("partition_id").orderBy("chunk"))
            .isNull(),
        )
        .sortWithinPartitions("partition_id", "chunk")
        .mapInArrow(lambda summaries: policy.chain(summaries), _ENTRY_STATE_SCHEMA)
    )
    batches = chunks.cogroup(
        entry_states.groupBy("partition_id", "chunk")
    ).applyInArrow(
        lambda chunk, entry_state: policy.list_batches(chunk, entry_state),
        _BATCH_SCHEMA,
    )
    reason = (
        when(col("flushed_at").isNull(), "open")
        .when(col("message_count") == size, "size")
        .otherwise("age")
    )
    return batches.select(
        *batches.columns[:-1],
        reason.alias("reason"),
        timestamp_micros("flushed_at").alias("flushed_at"),
    )
