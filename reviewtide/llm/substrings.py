"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

A window's minimiser is the minimum hash of its short word n-grams. Identical windows have the same minimiser,
and adjacent windows usually share one. Each segment of consecutive windows with the same minimiser is therefore
shuffled to that minimiser's bucket as one string, costing about three words per window instead of all twenty.
Hashes only determine the bucket: within it, windows are compared exactly by sorting their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, collect_set, flatten

from reviewtide.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    unnest_columns,
    nest_columns,
    build_document_key,
)
from reviewtide.llm.hash_marks import SparseHashBitmap, split_by_key_membership
from reviewtide.llm.tasks import (
    iter_block_slices,
    blocks,
    map_batches,
    prepare_workers,
    release_memory,
    settle,
    encode_utf8,
)
from reviewtide.llm.words import (
    Words,
    hash_ngrams,
    combine_hashes,
    mix64,
    ragged_indices,
    run_start_mask,
    sort_with_indices,
)
from reviewtide.operators.joins import lookup_join
from reviewtide.operators.layout import repartition_small_input

_MINIMISER_WORDS = 5

# Hash bits used by the broadcast bitmap of skewed minimisers, which takes at most 64 MB. False positives are
# split like skewed minimisers, which does not affect the result.
_CROWDED_BITS = 28

_SEGMENT_SCHEMA = "bucket long, doc_order long, doc_variant long, start int, windows int, periodic boolean, packed binary"
_SPAN_SCHEMA = "doc_order long, doc_variant long, start int, end int"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 20,
    passes: int = 3,
    bucket_size: int = 2_000,
) -> DataFrame:
    """Remove from ``text`` all words in windows that duplicate an earlier one; add ``n_words`` and ``n_removed``.

    Windows are ordered by document id, then by position. Duplicates are detected on the original input, so the
    first occurrence of a passage is preserved. Retained words keep their trailing whitespace.
    ``passes`` and ``bucket_size`` do not affect the result; see ``find_duplicate_spans``. The spans to remove are
    materialized, and documents without any can bypass the join shuffle.

    All rows and other columns are preserved; existing output columns are overwritten. Null text stays null and
    has zero words, and text shorter than a window is unchanged. Long texts are never truncated.
    Rows with the same id and text are treated as one document and get the same result. Null ids sort last,
    and different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    spans = find_duplicate_spans(documents, window_words, passes, bucket_size)
    bounds = flatten(collect_set(array("start", "end")))
    spans_by_doc = settle(
        spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(bounds.alias("bounds"))
    )
    unmatched, candidates = split_by_key_membership(
        nest_columns(documents, *build_document_key()),
        spans_by_doc,
        DOCUMENT_KEY_COLUMNS,
    )
    joined = lookup_join(
        candidates, spans_by_doc, DOCUMENT_KEY_COLUMNS, "left"
    ).unionByName(unmatched, allowMissingColumns=True)

    prepare_workers(documents.sparkSession)
    remove_spans_udf = arrow_udf(
        _remove_spans_from_batches, "n_words long, n_removed long, rest binary"
    ).asNondeterministic()
    results = joined.select(
        "row", remove_spans_udf(encode_utf8("row.text"), "bounds").alias("cut")
    )
    text = coalesce(col("cut.rest").cast("string"), col("row.text"))
    return unnest_columns(
        results,
        {
            "text": text,
            "n_words": col("cut.n_words"),
            "n_removed": col("cut.n_removed"),
        },
    )


def find_duplicate_spans(
    documents: DataFrame,
    window_words: int = 20,
    passes: int = 3,
    bucket_size: int = 2_000,
) -> DataFrame:
    """Return the word spans ``[start, end)`` covered by duplicate windows in each document. Spans may overlap.

    Buckets are processed in ``passes`` shards, each materialized before the next starts. This limits peak
    shuffle disk usage and the work lost on failure.

    Two measures limit bucket skew. Duplicate segments within a block of texts are resolved before the shuffle.
    If a minimiser has more than ``bucket_size`` segments, such as a common phrase in many different contexts,
    each of its windows is bucketed separately by a hash of all its words.
    """
    texts = repartition_small_input(documents.select("doc_id", "text")).select(
        *build_document_key(), encode_utf8("text").alias("text")
    )
    counts = map_batches(
        texts, partial(_count_segments, window_words), "minimiser long, stretches long"
    )
    totals = counts.groupBy("minimiser").agg(F.sum("stretches").alias("stretches"))
    skewed_minimisers = settle(totals.filter(col("stretches") > bucket_size))
    skew_bitmap = documents.sparkSession.sparkContext.broadcast(
        SparseHashBitmap.of(skewed_minimisers, "minimiser", _CROWDED_BITS)
    )

    def run_pass(share: int) -> DataFrame:
        segments = map_batches(
            texts,
            partial(_pack_segments, window_words, skew_bitmap, share, passes),
            _SEGMENT_SCHEMA,
        )
        buckets = segments.repartition("bucket").sortWithinPartitions(
            "bucket", *DOCUMENT_KEY_COLUMNS, "start"
        )
        return settle(
            map_batches(
                buckets, partial(_find_duplicate_windows, window_words), _SPAN_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(passes)))


@dataclass
class _WindowBlock:
    """Sliding windows over a block of deduplicated documents, in corpus order."""

    documents: pa.RecordBatch
    words: Words
    runs: np.ndarray
    starts: np.ndarray
    minimisers: np.ndarray

    @classmethod
    def of(cls, documents: pa.RecordBatch, window_words: int) -> _WindowBlock:
        documents = documents.sort_by(
            [(name, "ascending") for name in DOCUMENT_KEY_COLUMNS]
        )
        documents = documents.filter(
            run_start_mask(
                *[documents[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS]
            )
        )
        words = Words(documents["text"].to_pylist())
        covered_words = min(_MINIMISER_WORDS, window_words)
        min_hashes = ngram_hashes = hash_ngrams(words.hashes, covered_words).view(
            np.int64
        )
        width = 1
        while covered_words < window_words:
            step = min(width, window_words - covered_words)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
            covered_words = covered_words + step
        starts = words.window_starts(window_words)
        return cls(documents, words, ngram_hashes, starts, min_hashes[starts])

    def stretch_heads(self) -> np.ndarray:
        """Return a mask of the windows that start a segment, where the document or the minimiser changes."""
        return run_start_mask(self.minimisers, self.words.owners[self.starts])

    def holds_twice(
        self, minimisers: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Flag word spans ``[start, end)`` whose minimiser repeats, meaning they may contain identical windows."""
        segment_idx, offset = ragged_indices(np.minimum(end, len(self.runs)) - start)
        is_match = self.runs[start[segment_idx] + offset] == minimisers[segment_idx]
        return np.bincount(segment_idx[is_match], minlength=len(start)) > 1


def _count_segments(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the distinct segments per minimiser in each block."""
    for documents in blocks(batches, "text"):
        block = _WindowBlock.of(documents, window_words)
        first_windows = np.flatnonzero(block.stretch_heads())
        start = block.starts[first_windows]
        end = (
            start + np.diff(first_windows, append=len(block.starts)) + window_words - 1
        )
        _, unique_idx = np.unique(
            _hash_phrases(block.words, start, end), return_index=True
        )
        minimisers, counts = np.unique(
            block.minimisers[first_windows[unique_idx]], return_counts=True
        )
        yield pa.record_batch({"minimiser": minimisers, "stretches": counts})


def _hash_phrases(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Cheaply hash each span ``[start, end)`` by combining its first, last and summed word hashes."""
    prefix_sums = np.append(np.uint64(0), np.cumsum(words.hashes))
    return combine_hashes(
        words.hashes[start],
        words.hashes[end - 1],
        prefix_sums[end] - prefix_sums[start],
    )


def _pack_segments(
    window_words: int,
    crowded: Broadcast[SparseHashBitmap],
    share: int,
    passes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the segments for one shard of the buckets. Known duplicates are emitted without their text."""
    for documents in blocks(batches, "text"):
        block = _WindowBlock.of(documents, window_words)
        words = block.words
        is_segment_start = block.stretch_heads()
        is_skewed_segment = crowded.value.may_hold(block.minimisers[is_segment_start])
        is_skewed_window = is_skewed_segment[np.cumsum(is_segment_start) - 1]

        first_windows = np.flatnonzero(is_segment_start | is_skewed_window)
        start = block.starts[first_windows]
        n_windows = np.diff(first_windows, append=len(block.starts))
        end = start + n_windows + window_words - 1
        bucket = np.where(
            is_skewed_window[first_windows],
            _hash_phrases(words, start, end),
            mix64(block.minimisers[first_windows]),
        )
        in_shard = bucket % passes == share
        first_windows = first_windows[in_shard]
        start = start[in_shard]
        end = end[in_shard]
        n_windows = n_windows[in_shard]
        bucket = bucket[in_shard]

        packed = pa.array(words.phrases(start, end), pa.binary())
        is_duplicate = _duplicate_mask(packed.dictionary_encode().indices.to_numpy())
        doc_idx = words.owners[start]
        order, variant = (
            block.documents[name].to_numpy()[doc_idx] for name in DOCUMENT_KEY_COLUMNS
        )
        bucket = np.where(
            is_duplicate,
            combine_hashes(variant, order, start - words.first[doc_idx]),
            bucket,
        )
        yield pa.record_batch(
            {
                "bucket": bucket.view(np.int64),
                "doc_order": order,
                "doc_variant": variant,
                "start": (start - words.first[doc_idx]).astype(np.int32),
                "windows": n_windows.astype(np.int32),
                "periodic": block.holds_twice(
                    block.minimisers[first_windows], start, end
                ),
                "packed": pc.if_else(is_duplicate, None, packed),
            }
        )


def _find_duplicate_windows(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows from segments sorted by bucket, then corpus order.

    A segment alone in its bucket can only have internal duplicates, so it is unpacked only if it might have some.
    A block's last bucket may continue in the next block, so its segments with a first-seen window are carried over.
    """
    carryover = []
    for block in blocks(batches, "packed"):
        duplicates = block.filter(block["packed"].is_null())
        yield _build_span_batch(
            duplicates, 0, duplicates["windows"].to_numpy() + window_words - 1
        )

        segments = pa.concat_batches(
            [*carryover, block.filter(block["packed"].is_valid())]
        )
        segments = segments.filter(
            run_start_mask(
                *[
                    segments[name].to_numpy()
                    for name in ("bucket", *DOCUMENT_KEY_COLUMNS, "start")
                ]
            )
        )
        if not segments.num_rows:
            continue
        bucket = segments["bucket"].to_numpy()
        shares_bucket = ~(run_start_mask(bucket) & run_start_mask(bucket[::-1])[::-1])
        segments = segments.filter(
            shares_bucket
            | segments["periodic"].to_numpy(zero_copy_only=False)
            | (bucket == bucket[-1])
        )

        words = Words(segments["packed"].to_pylist())
        segment_idx, offset = ragged_indices(segments["windows"].to_numpy())
        is_duplicate = _duplicate_mask(
            words.window_ranks(window_words)[words.first[segment_idx] + offset]
        )
        run_starts = np.flatnonzero(run_start_mask(segment_idx, is_duplicate))
        run_lengths = np.diff(run_starts, append=len(segment_idx))[
            is_duplicate[run_starts]
        ]
        run_starts = run_starts[is_duplicate[run_starts]]
        yield _build_span_batch(
            segments.take(segment_idx[run_starts]),
            offset[run_starts],
            run_lengths + window_words - 1,
        )

        has_new_window = (
            np.bincount(segment_idx[~is_duplicate], minlength=segments.num_rows) > 0
        )
        carryover = [
            segments.filter(
                has_new_window & (segments["bucket"].to_numpy() == bucket[-1])
            )
        ]


def _duplicate_mask(ranks: np.ndarray) -> np.ndarray:
    ranks, order = sort_with_indices(ranks.astype(np.int64))
    is_duplicate = np.ones(len(ranks), bool)
    is_duplicate[order[run_start_mask(ranks)]] = False
    return is_duplicate


def _build_span_batch(
    rows: pa.RecordBatch, offset: np.ndarray | int, lengths: np.ndarray
) -> pa.RecordBatch:
    start = rows["start"].to_numpy() + offset
    bounds = {
        "start": start.astype(np.int32),
        "end": (start + lengths).astype(np.int32),
    }
    return pa.record_batch({name: rows[name] for name in DOCUMENT_KEY_COLUMNS} | bounds)


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, bounds in batches:
        for block_slice in iter_block_slices(texts):
            results = map(
                _remove_spans,
                texts[block_slice].to_pylist(),
                bounds[block_slice].to_numpy(zero_copy_only=False),
            )
            n_words, n_removed, remaining = zip(*results)
            columns = [
                pa.array(n_words, pa.int64()),
                pa.array(n_removed, pa.int64()),
                pa.array(remaining, pa.binary()),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "rest"])
    release_memory()


def _remove_spans(
    text: bytes, bounds: np.ndarray | None
) -> tuple[int, int, bytes | None]:
    """Return the total word count, the removed word count and the remaining text (None if nothing was removed).

    ``bounds`` is a flat array of alternating start and end word offsets.
    """
    if bounds is None:
        return len(text.split()), 0, None
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(run_start_mask(in_word) & in_word)
    spans_opened, spans_closed = (
        np.bincount(bounds[side::2], minlength=len(starts) + 1) for side in (0, 1)
    )
    is_removed = np.cumsum(spans_opened - spans_closed)[:-1] > 0
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(starts, prepend=0, append=len(text))
    )
    return len(starts), int(is_removed.sum()), data[keep_mask].tobytes().rstrip()
