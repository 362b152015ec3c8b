"""Detect benchmark passages in a corpus, to keep evaluation data out of the training set."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from reviewtide.functions.text import digest
from reviewtide.llm.documents import unnest_columns, nest_columns
from reviewtide.llm.tasks import map_texts, settle, encode_utf8
from reviewtide.llm.words import (
    NO_PUNCTUATION,
    Words,
    downcast_ints,
    run_start_mask,
    slices,
    sort_with_indices,
)
from reviewtide.llm.wu_manber import WuManberMatcher
from reviewtide.operators.joins import lookup_join
from reviewtide.operators.layout import repartition_small_input

_SPAN_ARROW_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_MATCH_ARROW_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_ARROW_TYPE)),
        ("items", pa.list_(pa.string())),
    ]
)
_MATCH_SPARK_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, items array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    benchmark_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to the documents.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. The search patterns are
    all n-grams of ``window_words`` words in a benchmark item's ``text``; a shorter item is a single pattern.
    ``n_hit`` counts the words covered by a match, and ``hit_spans`` holds their spans. ``item_ids`` lists the
    matched items, sorted as strings. A document is contaminated if at least ``min_percent`` percent of its
    words are matched.

    The search index is broadcast, so the scan needs no shuffle; the index is about eight times the size of the
    benchmark text. A larger benchmark is split into shards of about ``benchmark_bytes``. Each additional shard
    costs one more scan, from which only the matches are materialized and joined back to the documents.

    All rows and columns are preserved, except that columns named like an output are overwritten. Null and blank
    texts have no words, in both documents and items. Texts are never truncated, and duplicate rows yield duplicate
    results. Item ids are deduplicated; an item with a null id still matches but is not listed. An empty
    benchmark flags nothing, and an empty corpus yields an empty result.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(length("text") + coalesce(octet_length("item_id"), lit(0)))
    ).first()[0]
    n_shards = max(math.ceil((total_bytes or 0) / benchmark_bytes), 1)

    def search_shard(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        ).toArrow()
        index = spark.sparkContext.broadcast(_BenchmarkIndex(shard_items, window_words))
        return map_texts(
            spark,
            lambda texts: index.value.search(texts),
            _MATCH_SPARK_SCHEMA,
            "row.text",
        )

    nested_df = nest_columns(repartition_small_input(documents))
    extra_matches = [
        _materialize_matches(nested_df, search_shard(shard))
        for shard in range(1, n_shards)
    ]
    nested_df = nested_df.withColumn("found", search_shard(0))
    if extra_matches:
        nested_df = _merge_matches(nested_df, reduce(DataFrame.union, extra_matches))

    n_words = col("found.n_words")
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    output_columns = {
        "n_words": n_words,
        "n_hit": n_hit,
        "hit_spans": col("found.spans"),
        "item_ids": array_sort("found.items"),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * n_words),
    }
    return unnest_columns(nested_df, output_columns)


class _BenchmarkIndex:
    """Index of distinct benchmark patterns, stored as offsets into the item text and mapped to their source items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words(items["text"].to_pylist(), NO_PUNCTUATION)
        window_starts = words.window_starts(window_words)
        short_items = np.flatnonzero((words.counts > 0) & (words.counts < window_words))
        item_ranks = (
            slices(words.data, words.starts[words.first])
            .dictionary_encode()
            .indices.to_numpy()
        )
        ranks = np.append(
            words.window_ranks(window_words)[window_starts],
            len(words) + item_ranks[short_items],
        )
        ranks, order = sort_with_indices(ranks)
        pattern_starts = np.append(window_starts, words.first[short_items])[order]
        run_starts = np.flatnonzero(run_start_mask(ranks))

        sources = words.owners[pattern_starts]
        self._search = WuManberMatcher(
            words,
            pattern_starts[run_starts],
            np.minimum(words.counts[sources[run_starts]], window_words),
        )
        self._ids = np.array(items["item_id"].to_pylist(), object)
        self._sources = downcast_ints(sources)
        self._first_source = downcast_ints(np.append(run_starts, len(sources)))

    def _items_with(self, pattern_id: int) -> set[str]:
        start, end = self._first_source[pattern_id : pattern_id + 2]
        return set(self._ids[self._sources[start:end]]) - {None}

    def search(self, texts: list[bytes]) -> pa.Array:
        words = Words(texts, NO_PUNCTUATION)
        match_starts, pattern_ids = self._search.find(words)
        results = [
            {"n_words": count, "spans": [], "items": set()}
            for count in words.counts.tolist()
        ]
        for text_id, pattern_id in np.unique(
            np.stack([words.owners[match_starts], pattern_ids]), axis=1
        ).T.tolist():
            results[text_id]["items"].update(self._items_with(pattern_id))

        end = match_starts + self._search.lengths[pattern_ids]
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(words) + 1)
            for positions in (match_starts, end)
        )
        is_matched = np.cumsum(start_counts - end_counts)[:-1] > 0
        run_offsets = np.append(
            np.flatnonzero(run_start_mask(is_matched, words.owners)), len(words)
        )
        for run in np.flatnonzero(is_matched[run_offsets[:-1]]):
            text_id = words.owners[run_offsets[run]]
            start, end = (run_offsets[run : run + 2] - words.first[text_id]).tolist()
            results[text_id]["spans"].append((start, end))
        return pa.array(results, _MATCH_ARROW_TYPE)


def _materialize_matches(df: DataFrame, match_column: Column) -> DataFrame:
    """Materialize one shard's matched ``spans`` and ``items``, with one row per distinct matching text."""
    matches_df = df.select("row.text", match_column.alias("found")).filter(
        size("found.spans") > 0
    )
    return settle(
        matches_df.select(
            digest(encode_utf8("text")).alias("text_key"), "found.spans", "found.items"
        ).distinct()
    )


def _merge_matches(df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Merge materialized matches into ``found``.

    Matches are few and the planner knows their size, so the join rarely shuffles the documents.
    """
    aggregations = [
        flatten(collect_list(name)).alias(name) for name in ("spans", "items")
    ]
    matches_by_text = settle(matches_df.groupBy("text_key").agg(*aggregations))
    joined_df = lookup_join(
        df.withColumn("text_key", digest(encode_utf8("row.text"))),
        matches_by_text,
        ["text_key"],
        "left",
    )
    spans = _merge_overlapping_spans(concat("found.spans", "spans"))
    items = array_union("found.items", "items")
    merged = struct("found.n_words", spans.alias("spans"), items.alias("items"))
    return joined_df.select(
        "row",
        when(col("spans").isNotNull(), merged).otherwise(col("found")).alias("found"),
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Sort the spans and merge overlapping or adjacent ones."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = array(last.withField("end", greatest(last.end, span.end)))
        merged = concat(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.start <= last.end, merged).otherwise(array_append(acc, span))

    return aggregate(
        array_sort(spans),
        array().cast("array<struct<start: long, end: long>>"),
        merge_span,
    )
