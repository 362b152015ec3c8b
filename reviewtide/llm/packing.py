"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

Each sequence has three limits: total tokens, segments (which size the attention metadata), and loss tokens
(which size the logits). The packer greedily selects the example that fits and whose demand vector has the
largest dot product with the remaining capacity, with both vectors normalized by the limits. A sequence with
spare loss-token capacity therefore favors long completions, while one with little left favors long prompts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from reviewtide.llm.tasks import blocks, map_batches, encode_utf8
from reviewtide.llm.tokenizing import TOKEN_ID, encoder_for, read_tokenizer
from reviewtide.operators.layout import repartition_small_input

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _INTEGER_COLUMNS], ("ids", pa.binary())]
)
_SEQUENCE_BITS = 33
_SEQUENCES_PER_BATCH = 500

# Small enough for the tokenizer's working arrays to fit in the CPU cache.
_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence. If ``loss_tokens`` is None, every token may contribute to the loss."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int | None = None

    def vector(self) -> np.ndarray:
        limits = np.array(
            [
                self.tokens,
                self.segments,
                self.tokens if self.loss_tokens is None else self.loss_tokens,
            ]
        )
        if limits.min() < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")
        return limits


class Segment(NamedTuple):
    """A contiguous span of an example's token ids. The last ``loss_tokens`` contribute to the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    loss_tokens: int

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.loss_tokens

    def cut(self, capacity: np.ndarray) -> tuple[Segment, Segment]:
        """Split into the longest prefix that fits ``capacity`` and the remainder."""
        prompt_tokens = len(self.ids) - self.loss_tokens
        length = int(min(capacity[0], prompt_tokens + capacity[2]))
        head_loss_tokens = max(length - prompt_tokens, 0)
        tail = self._replace(
            start=self.start + length,
            ids=self.ids[length:],
            loss_tokens=self.loss_tokens - head_loss_tokens,
        )
        return self._replace(ids=self.ids[:length], loss_tokens=head_loss_tokens), tail


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_padding: int | None = None,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    pool_size: int = 2_048,
) -> DataFrame:
    """Tokenize the examples and assign every token to exactly one sequence. Return one row per segment.

    An example consists of the optional ``prompt`` column, followed by ``text`` and ``end_id``. Prompt tokens are
    excluded from the loss. An example is split only if it exceeds a limit on its own or, when ``max_padding`` is
    set, to fill a sequence that would otherwise need more than ``max_padding`` padding tokens.

    Each segment has ``doc_id``, its ``start`` and ``length`` within the example's ``doc_tokens``, ``loss_tokens``,
    ``sequence_id``, its ``offset`` in that sequence, and ``ids`` as little-endian 32-bit integers. Each task packs
    its own partition, ``pool_size`` segments at a time, so packing needs no shuffle and failed tasks can be retried.

    Null or empty text produces only the end token. Text is never truncated. Every row is treated as an example,
    including duplicates and rows with a null id. Ties go to the earliest segment. Other columns are
    ignored, and empty input produces empty output.
    """
    definition = examples.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    texts_df = repartition_small_input(
        examples.select(
            "doc_id", "text", (col(prompt) if prompt else lit("")).alias("prompt")
        )
    )
    prompt_utf8 = encode_utf8("prompt")
    completion_utf8 = encode_utf8("text")
    concatenated_df = texts_df.select(
        col("doc_id").cast("long"),
        F.length(prompt_utf8).alias("prompt_bytes"),
        concat(prompt_utf8, completion_utf8).alias("text"),
    )
    pack_fn = partial(
        _pack_partition, definition, limits.vector(), max_padding, end_id, pool_size
    )
    return map_batches(
        concatenated_df,
        pack_fn,
        ", ".join([*[f"{name} long" for name in _INTEGER_COLUMNS], "ids binary"]),
    )


def fill_sequences(
    pool: list[Segment], limits: np.ndarray, max_padding: int | None = None
) -> list[list[Segment]]:
    """Pack segments into sequences using the dot-product heuristic. Each segment must fit an empty sequence."""
    pool = list(pool)
    demands = (
        np.array([segment.demand() for segment in pool], float).reshape(-1, 3).T.copy()
    )
    weights = 1 / limits**2
    sequences, n_pending = [], len(pool)
    while n_pending:
        sequence, capacity = [], limits.astype(float)
        while n_pending and capacity[0] and capacity[1]:
            scores = (capacity * weights) @ demands
            feasible_scores = scores * (
                (demands[0] <= capacity[0]) & (demands[2] <= capacity[2])
            )
            best_idx = int(feasible_scores.argmax())
            if feasible_scores[best_idx]:
                segment, demands[:, best_idx], n_pending = (
                    pool[best_idx],
                    0,
                    n_pending - 1,
                )
            elif max_padding is not None and capacity[0] > max_padding and capacity[2]:
                best_idx = int(scores.argmax())
                segment, pool[best_idx] = pool[best_idx].cut(capacity)
                demands[:, best_idx] = pool[best_idx].demand()
            else:
                break
            sequence.append(segment)
            capacity -= segment.demand()
        sequences.append(sequence)
    return sequences


def _pack_partition(
    definition: Broadcast[str],
    limits: np.ndarray,
    max_padding: int | None,
    end_id: int,
    pool_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = (
        segment
        for example in _tokenize_examples(definition, end_id, batches)
        for segment in _split_to_fit(example, limits)
    )
    first_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    indexed_sequences = enumerate(
        _iter_packed_sequences(segments, limits, max_padding, pool_size),
        first_sequence_id,
    )
    while chunk := list(islice(indexed_sequences, _SEQUENCES_PER_BATCH)):
        rows = []
        for sequence_id, sequence in chunk:
            offset = 0
            for doc_id, doc_tokens, start, ids, loss_tokens in sequence:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids),
                        loss_tokens,
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids.tobytes(),
                    )
                )
                offset += len(ids)
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_SCHEMA)


def _tokenize_examples(
    definition: Broadcast[str], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Segment]:
    end_token = np.array([end_id], TOKEN_ID)
    for block in blocks(batches, "text", _BLOCK_BYTES):
        rows = zip(block["text"].to_pylist(), block["prompt_bytes"].to_pylist())
        encoded = encoder_for(definition.value).encode(
            [
                part
                for text, prompt_end in rows
                for part in (text[:prompt_end], text[prompt_end:])
            ]
        )
        for doc_id, prompt_ids, completion_ids in zip(
            block["doc_id"].to_pylist(), encoded[::2], encoded[1::2]
        ):
            ids = np.concatenate([prompt_ids, completion_ids, end_token])
            yield Segment(doc_id, len(ids), 0, ids, len(completion_ids) + 1)


def _split_to_fit(segment: Segment, limits: np.ndarray) -> Iterator[Segment]:
    """Split a segment into parts that each fit an empty sequence."""
    while len(segment.ids) > limits[0] or segment.loss_tokens > limits[2]:
        head, segment = segment.cut(limits)
        yield head
    yield segment._replace(ids=segment.ids.copy())


def _iter_packed_sequences(
    segments: Iterator[Segment],
    limits: np.ndarray,
    max_padding: int | None,
    pool_size: int,
) -> Iterator[list[Segment]]:
    """Pack a stream of segments. A pool's last sequence is rarely full, so its segments carry over to the next pool."""
    pool = []
    for segment in segments:
        if len(segment.ids) == limits[0]:
            yield [segment]
            continue
        pool.append(segment)
        if len(pool) >= pool_size:
            *completed, pool = fill_sequences(pool, limits, max_padding)
            yield from completed
    yield from fill_sequences(pool, limits, max_padding)
