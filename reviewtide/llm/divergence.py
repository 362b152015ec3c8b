"""Vocabulary divergence between each source and the other sources of the same language.

A *group* is one source within one language. Its term counts are hash-partitioned into slices of bounded size, each
stored as a sparse vector: sorted term ids and their counts. For each unordered pair of a language's groups and each
slice, one task receives both vectors and intersects them by galloping search. It then sums the L1 distance over the
terms in both groups, the terms in only one, and, in closed form, the terms in neither. Vectors are therefore never
densified, and no task has to hold an entire group in memory, however large it is.

All arithmetic uses integers. A term's share is its smoothed relative frequency in parts per billion:
1 + floor(10^9 * (count + 5) / (N + 5 * V)), where V is the size of the language's vocabulary and N is the total
count of those terms in the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from reviewtide.llm.galloping import intersect
from reviewtide.llm.tasks import blocks, map_batches, settle, encode_utf8
from reviewtide.llm.words import LOWER_CASE, Words, run_start_mask, slices
from reviewtide.operators.joins import lookup_join
from reviewtide.operators.layout import repartition_small_input
from reviewtide.operators.ranking import top_n_per_group

_SMOOTHING_COUNT = 5

# 10^9 split into three factors, so that multiplying a remainder by one of them cannot overflow 64 bits.
_FACTORS = (1000, 1000, 1000)

# Lowercases A-Z and replaces every non-letter ASCII character with a space.
_LETTER_TRANSLATION_TABLE = bytes(
    LOWER_CASE[byte] if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

_COUNTS_AT_ONCE = 1_500_000
_GROUP_COLUMNS = ["lang", "source"]
_PAIR_TASK_COLUMNS = ["lang", "low", "high", "slice"]
_PAIR_DIRECTIONS = [("one", "other"), ("other", "one")]


@dataclass(frozen=True)
class TermCounts:
    """Corpus statistics for the source audit, materialized in the shared folder.

    ``groups`` has one row per group, with the share denominators for the group and for its language.
    ``terms`` has one row per retained term of each group, with its count in the group and in the language.
    """

    groups: DataFrame
    terms: DataFrame


def audit_sources(
    documents: DataFrame,
    min_documents: int = 30,
    top_terms: int = 50,
    slice_terms: int = 60_000,
) -> DataFrame:
    """Return two rankings of ``item`` and ``value`` for each ``lang`` and ``source``, identified by ``part``.

    ``pair`` ranks every other source of the language by the L1 distance between the two sources' term shares.
    ``term`` ranks the ``top_terms`` most overrepresented terms in the group relative to its language. A term is a run
    of ASCII letters and non-ASCII characters, with A-Z lowercased, that occurs in at least ``min_documents`` of the
    language's documents.

    A null text, language or source is treated as an empty string. A group without terms still gets its pairs, whose
    distance is 0 if the language's vocabulary is empty. Texts are not truncated and rows are not deduplicated. Ties
    are broken by the item's UTF-8 bytes. Other columns are ignored regardless of name. Empty input gives empty output.
    ``slice_terms`` bounds the array size per task and does not affect the result.
    """
    counts = count_terms(documents, min_documents)
    order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(*_GROUP_COLUMNS).orderBy(*order))
    rankings = {
        "pair": compute_source_distances(counts, slice_terms).withColumn("rank", rank),
        "term": top_n_per_group(
            find_overrepresented_terms(counts), _GROUP_COLUMNS, order, top_terms, "rank"
        ),
    }
    pairs, terms = (
        df.select(
            *_GROUP_COLUMNS,
            lit(part).alias("part"),
            "item",
            "value",
            col("rank").cast("int"),
        )
        for part, df in rankings.items()
    )
    return pairs.union(terms)


def count_terms(documents: DataFrame, min_documents: int) -> TermCounts:
    """Count terms in one pass over the texts. Map-side aggregation limits a frequent term to a few rows per task."""
    group_cols = [
        encode_utf8(name).cast("string").alias(name) for name in _GROUP_COLUMNS
    ]
    texts = repartition_small_input(documents.select(*_GROUP_COLUMNS, "text")).select(
        *group_cols, encode_utf8("text").alias("text")
    )
    partial_counts = map_batches(
        texts,
        _count_partition_terms,
        "lang string, source string, term binary, count long, documents long",
    )

    term_window = Window.partitionBy("lang", "term")
    terms = settle(
        partial_counts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .select(
            *_GROUP_COLUMNS,
            col("term").cast("string"),
            "count",
            F.sum("count").over(term_window).alias("lang_count"),
            F.sum("documents").over(term_window).alias("documents"),
        )
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )

    languages = terms.groupBy("lang").agg(
        count_distinct("term").alias("n_terms"), F.sum("count").alias("lang_total")
    )
    totals = terms.select(*_GROUP_COLUMNS, "count").union(
        documents.select(*group_cols, lit(0))
    )
    groups = lookup_join(
        totals.groupBy(*_GROUP_COLUMNS).agg(F.sum("count").alias("total")),
        languages,
        ["lang"],
        "left",
    ).fillna(0)
    smoothing_total = _SMOOTHING_COUNT * col("n_terms")
    lang_window = Window.partitionBy("lang")
    groups = groups.select(
        *_GROUP_COLUMNS,
        "n_terms",
        (col("total") + smoothing_total).alias("denominator"),
        (col("lang_total") + smoothing_total).alias("lang_denominator"),
        row_number().over(lang_window.orderBy("source")).alias("number"),
        count("*").over(lang_window).cast("int").alias("n_sources"),
    )
    return TermCounts(settle(groups), terms)


def find_overrepresented_terms(counts: TermCounts) -> DataFrame:
    """Return each term (``item``) whose group share exceeds its language share, with the difference as ``value``."""

    def smoothed_share(count_col: str, denominator_col: str) -> Column:
        scaled = (col(count_col) + _SMOOTHING_COUNT).cast("decimal(20)") * int(
            np.prod(_FACTORS)
        )
        return 1 + call_function("div", scaled, nullif(col(denominator_col), lit(0)))

    excess = smoothed_share("count", "denominator") - smoothed_share(
        "lang_count", "lang_denominator"
    )
    joined = lookup_join(counts.terms, counts.groups, _GROUP_COLUMNS)
    return joined.select(
        *_GROUP_COLUMNS, col("term").alias("item"), excess.alias("value")
    ).filter(col("value") > 0)


def compute_source_distances(counts: TermCounts, slice_terms: int) -> DataFrame:
    """Return the L1 distance (``value``) from each group to every other source (``item``) of its language.

    Each unordered pair is computed once and emitted in both directions.
    """
    arrays = settle(_build_slice_arrays(counts, slice_terms))
    source_number = col("number")

    def replicate_to_pairs(
        source_col: str, other: str, first: Column, last: Column
    ) -> DataFrame:
        other_numbers = explode(sequence(first, last)).alias(other)
        passthrough_cols = [col(name).alias(name) for name in arrays.columns]
        return arrays.filter(first <= last).select(
            *passthrough_cols, source_number.alias(source_col), other_numbers
        )

    lower = replicate_to_pairs(
        "low", "high", source_number + 1, col("n_sources")
    ).groupBy(*_PAIR_TASK_COLUMNS)
    higher = replicate_to_pairs("high", "low", lit(1), source_number - 1).groupBy(
        *_PAIR_TASK_COLUMNS
    )
    slice_distances = lower.cogroup(higher).applyInArrow(
        _compute_pair_divergence, "lang string, one string, other string, value long"
    )
    pairs = slice_distances.groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value")
    )
    directions = [
        struct(col(src).alias("source"), col(dst).alias("item"))
        for src, dst in _PAIR_DIRECTIONS
    ]
    return pairs.select("lang", inline(array(*directions)), "value")


def _build_slice_arrays(counts: TermCounts, slice_terms: int) -> DataFrame:
    """Return one row per group and vocabulary slice, with the slice's ``width`` and the group's arrays, if any."""
    n_slices = counts.groups.groupBy("lang").agg(
        ceil(F.max("n_terms") / slice_terms).alias("n_slices")
    )
    vocabulary = settle(
        lookup_join(counts.terms.select("lang", "term").distinct(), n_slices, ["lang"])
        .select("lang", "term", pmod(xxhash64("term"), "n_slices").alias("slice"))
        .withColumn(
            "term_id",
            row_number().over(Window.partitionBy("lang", "slice").orderBy("term")),
        )
    )
    indexed_terms = lookup_join(counts.terms, vocabulary, ["lang", "term"]).select(
        *_GROUP_COLUMNS, "slice", "term_id", "count"
    )
    schema = "lang string, source string, slice long, ids binary, counts binary"
    packed = indexed_terms.groupBy(*_GROUP_COLUMNS, "slice").applyInArrow(
        _pack_slice, schema
    )

    widths = vocabulary.groupBy("lang", "slice").agg(count("*").alias("width"))
    group_slices = counts.groups.join(widths, "lang", "left").fillna(
        0, ["slice", "width"]
    )
    group_slices = group_slices.select(
        *_GROUP_COLUMNS, "number", "n_sources", "denominator", "slice", "width"
    )
    return lookup_join(
        group_slices, packed.hint("merge"), [*_GROUP_COLUMNS, "slice"], "left"
    )


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies per group and term, pre-aggregated across blocks."""

    def merge_counts(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        combined = pa.concat_tables(tables).unify_dictionaries().combine_chunks()
        terms = combined["term"].chunk(0)
        encoded = pa.table(
            [
                combined["group"],
                terms.indices,
                combined["count"],
                combined["documents"],
            ],
            combined.column_names,
        )
        sums = encoded.group_by(["group", "term"], use_threads=False).aggregate(
            [("count", "sum"), ("documents", "sum")]
        )
        langs, sources = (
            pa.array(names, pa.binary()).view(pa.string())
            for names in zip(*group_index)
        )
        term_bytes = pc.binary_slice(terms.dictionary, 0, -1).cast(pa.binary())
        for batch in sums.to_batches(100_000):
            key_columns = [
                langs.take(batch["group"]),
                sources.take(batch["group"]),
                term_bytes.take(batch["term"]),
            ]
            columns = [*key_columns, batch["count_sum"], batch["documents_sum"]]
            yield pa.record_batch(
                columns, [*_GROUP_COLUMNS, "term", "count", "documents"]
            )

    group_index: dict[tuple[bytes, bytes], int] = {}
    buffered: list[pa.Table] = []
    for block in blocks(batches, "text"):
        group_keys = zip(
            *[block[name].view(pa.binary()).to_pylist() for name in _GROUP_COLUMNS]
        )
        group_ids = np.array(
            [group_index.setdefault(key, len(group_index)) for key in group_keys],
            np.int32,
        )
        order = np.argsort(group_ids, kind="stable")
        words = Words(block["text"].take(order).to_pylist(), _LETTER_TRANSLATION_TABLE)
        buffered += [_count_block_terms(words, group_ids[order])] if len(words) else []
        if sum(map(len, buffered)) >= _COUNTS_AT_ONCE:
            yield from merge_counts(buffered)
            group_index, buffered = {}, []
    if buffered:
        yield from merge_counts(buffered)


def _count_block_terms(words: Words, group_ids: np.ndarray) -> pa.Table:
    """Count the terms in a block whose texts are sorted by ``group_ids``. Terms keep their trailing space."""
    encoded = slices(words.data, words.starts).dictionary_encode()
    text_bits = len(group_ids).bit_length()
    occurrences = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << text_bits | words.owners
    )
    doc_starts = np.flatnonzero(run_start_mask(occurrences))
    term = occurrences[doc_starts] >> text_bits
    group = group_ids[occurrences[doc_starts] & (1 << text_bits) - 1]
    group_starts = np.flatnonzero(run_start_mask(term, group))
    return pa.table(
        {
            "group": group[group_starts],
            "term": pa.DictionaryArray.from_arrays(
                term[group_starts].astype(np.int32), encoded.dictionary
            ),
            "count": np.diff(doc_starts[group_starts], append=len(occurrences)),
            "documents": np.diff(group_starts, append=len(doc_starts)),
        }
    )


def _pack_slice(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("term_id")
    ids = rows["term_id"].to_numpy()
    counts = rows["count"].to_numpy()
    key_columns = {name: rows[name][:1] for name in (*_GROUP_COLUMNS, "slice")}
    arrays = {
        "ids": [_pack_integers(np.diff(ids, prepend=0))],
        "counts": [_pack_integers(counts)],
    }
    return pa.table(key_columns | arrays)


def _pack_integers(values: np.ndarray) -> bytes:
    """Serialize non-negative integers in the smallest unsigned type that fits, prefixed by a one-byte item size."""
    item_size = np.min_scalar_type(int(values.max())).itemsize
    return bytes([item_size]) + values.astype(f"<u{item_size}").tobytes()


def _unpack_integers(packed: bytes | None) -> np.ndarray:
    return (
        np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype(np.int64)
        if packed
        else np.zeros(0, np.int64)
    )


def shares(counts: np.ndarray, denominator: int) -> np.ndarray:
    """Convert counts to smoothed shares by long division, which is exact for up to 9 * 10^15 occurrences per group."""
    quotients = np.zeros_like(counts)
    remainders = counts + _SMOOTHING_COUNT
    for factor in _FACTORS:
        digits, remainders = np.divmod(remainders * factor, max(denominator, 1))
        quotients = quotients * factor + digits
    return 1 + quotients


class _DistributionSlice:
    """One slice of a group's term distribution: term ids, their shares, and the smoothed share of an absent term."""

    def __init__(self, rows: pa.Table):
        (row,) = rows.select(["ids", "counts", "denominator", "width"]).to_pylist()
        self.width = row["width"]
        self.ids = np.cumsum(_unpack_integers(row["ids"]))
        term_shares = shares(
            np.append(_unpack_integers(row["counts"]), 0), row["denominator"]
        )
        self.shares = term_shares[:-1]
        self.absent = int(term_shares[-1])

    def alone_against(
        self, other: _DistributionSlice, common_indices: np.ndarray
    ) -> int:
        return int(np.abs(np.delete(self.shares, common_indices) - other.absent).sum())


def _compute_pair_divergence(lower: pa.Table, higher: pa.Table) -> pa.Table:
    left = _DistributionSlice(lower)
    right = _DistributionSlice(higher)
    left_indices, right_indices = intersect(left.ids, right.ids)
    common_distance = int(
        np.abs(left.shares[left_indices] - right.shares[right_indices]).sum()
    )
    exclusive_distance = left.alone_against(right, left_indices) + right.alone_against(
        left, right_indices
    )
    absent_distance = (
        left.width - len(left.ids) - len(right.ids) + len(left_indices)
    ) * abs(left.absent - right.absent)
    key_columns = {
        "lang": lower["lang"],
        "one": lower["source"],
        "other": higher["source"],
    }
    return pa.table(
        key_columns
        | {"value": [common_distance + exclusive_distance + absent_distance]}
    )
