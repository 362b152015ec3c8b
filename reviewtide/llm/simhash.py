"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code keys.

Exact duplicates are reduced to one fingerprint before the search. Fingerprints that share a key (see ``golay``)
are bucketed together and verified by Hamming distance. Tasks emit only a spanning forest of the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    log2,
    struct,
)
from xxhash import xxh64_intdigest

from reviewtide.llm import golay
from reviewtide.llm.components import connected_components, find_local_roots
from reviewtide.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    unnest_columns,
    nest_columns,
    build_document_key,
)
from reviewtide.llm.hash_marks import split_by_key_membership
from reviewtide.llm.tasks import map_batches, map_texts, settle
from reviewtide.llm.words import ragged_indices
from reviewtide.operators.joins import lookup_join, shuffle_lookup_join
from reviewtide.operators.layout import repartition_small_input

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_EDGES_PER_BATCH = 1 << 20
_ROWS_PER_BATCH = 1 << 10


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    slice_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` (long) and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is
    the smallest id in the connected component. ``slice_size`` limits the work per task without affecting results.

    Null and blank texts have fingerprint 0 and are matched like any other text. Text is never truncated.
    Duplicate rows produce duplicate results. Rows with a null id are matched as usual, and ``component_id`` is null
    only if every id in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    clustered_df = _group_near_duplicates(
        documents, shingle_words, max_distance, slice_size
    )
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each ``near_duplicates`` component.

    Ties on id are broken by a hash of the text, and only one copy of a duplicate row is kept. Rows are selected
    using document keys alone, and unaffected documents pass through without a shuffle.
    """
    key_counts_df = settle(
        _group_near_duplicates(documents, shingle_words, max_distance)
        .groupBy("root", *DOCUMENT_KEY_COLUMNS)
        .count()
    )
    canonical_df = key_counts_df.groupBy("root").agg(
        F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("first")
    )
    flagged_df = shuffle_lookup_join(key_counts_df, canonical_df, ["root"]).withColumn(
        "stays", struct(*DOCUMENT_KEY_COLUMNS) == col("first")
    )
    duplicate_keys_df = settle(
        flagged_df.filter(~col("stays") | (col("count") > 1)).select(
            *DOCUMENT_KEY_COLUMNS, "stays"
        )
    )

    unaffected_df, candidates_df = split_by_key_membership(
        nest_columns(documents, *build_document_key()),
        duplicate_keys_df,
        DOCUMENT_KEY_COLUMNS,
    )
    deduplicated_df = lookup_join(
        candidates_df,
        duplicate_keys_df.filter(~col("stays")),
        DOCUMENT_KEY_COLUMNS,
        "left_anti",
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return unnest_columns(unaffected_df.unionByName(deduplicated_df), {})


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(), "little"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, slice_size: int = 1024
) -> DataFrame:
    """Return (``left``, ``right``) edges between distinct fingerprints, with the same connectivity as all matching pairs.

    Skewed buckets with more than ``slice_size`` members, such as large near-duplicate clusters, are split into
    slices by fingerprint parity bits. Each differing bit flips one parity bit, so only slices whose parities are
    within ``max_distance`` are compared. No matches are missed, and no single task processes the whole bucket.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys find distances from 0 to {golay.MAX_DISTANCE}, not {max_distance}."
        )
    keyed_df = map_batches(
        fingerprints.select("fingerprint"),
        _explode_fuzzy_keys,
        "key long, fingerprint long",
    )
    n_parity_bits = greatest(ceil(log2(col("count") / slice_size)), lit(0))
    shared_keys_df = (
        keyed_df.groupBy("key")
        .count()
        .filter(col("count") > 1)
        .select("key", n_parity_bits.alias("parities"))
    )
    members_df = shuffle_lookup_join(keyed_df, shared_keys_df, ["key"])
    tile_assignments_df = map_batches(
        members_df,
        partial(_assign_tiles, max_distance),
        "key long, tile long, fingerprint long",
    )
    tiles_df = (
        tile_assignments_df.groupBy("key", "tile")
        .agg(collect_list("fingerprint").alias("members"))
        .select("members")
    )
    return map_batches(
        tiles_df, partial(_find_verified_edges, max_distance), "left long, right long"
    )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int, slice_size: int = 1024
) -> DataFrame:
    """Return each row's id, document key and fingerprint, with the minimum fingerprint and id in its component."""

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            ).view(np.int64)
        )

    fingerprint_col = map_texts(
        documents.sparkSession, fingerprint_batch, "long"
    ).alias("fingerprint")
    fingerprinted_df = settle(
        repartition_small_input(documents.select("doc_id", "text")).select(
            "doc_id", *build_document_key(), fingerprint_col
        )
    )
    distinct_df = settle(
        fingerprinted_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, slice_size)
    )
    roots_df = shuffle_lookup_join(
        distinct_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    roots_df = roots_df.withColumn("root", coalesce("root", "fingerprint"))
    component_ids_df = roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return shuffle_lookup_join(
        fingerprinted_df,
        shuffle_lookup_join(roots_df, component_ids_df, ["root"]),
        ["fingerprint"],
    )


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = golay.fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _assign_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each fingerprint to every tile that pairs its slice with one that could contain a match."""
    for batch in batches:
        keys, fingerprints, parity_widths = (
            batch[name].to_numpy() for name in ("key", "fingerprint", "parities")
        )
        for width in np.unique(parity_widths).tolist():
            group_keys = keys[parity_widths == width]
            group_fingerprints = fingerprints[parity_widths == width]
            slice_ids = np.zeros(len(group_fingerprints), np.int64)
            for shift in range(0, 64, width) if width else ():
                slice_ids ^= (group_fingerprints.view(np.uint64) >> shift).view(
                    np.int64
                ) & ((1 << width) - 1)
            bit_flips = [
                bits
                for n_flips in range(1, max_distance + 1)
                for bits in combinations(range(width), n_flips)
            ]
            for bits in bit_flips or [()]:
                paired_slice_ids = slice_ids ^ sum(1 << bit for bit in bits)
                tile_ids = np.minimum(
                    slice_ids, paired_slice_ids
                ) << width | np.maximum(slice_ids, paired_slice_ids)
                yield pa.record_batch(
                    {
                        "key": group_keys,
                        "tile": tile_ids,
                        "fingerprint": group_fingerprints,
                    }
                )


def _find_verified_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            tiles = batch["members"].slice(start, _ROWS_PER_BATCH)
            yield _build_spanning_edges(
                tiles.flatten().to_numpy(),
                tiles.value_lengths().to_numpy(),
                max_distance,
            )


def _build_spanning_edges(
    values: np.ndarray, sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each tile and connect each fingerprint to the smallest one in its component."""
    unique_values, nodes = np.unique(values, return_inverse=True)
    tile_idx, position = ragged_indices(sizes)
    n_following = sizes[tile_idx] - position - 1
    all_nodes = roots = np.arange(len(unique_values))
    left, right, n_buffered = [], [], 0
    active, lag = np.flatnonzero(n_following), 1
    while len(active):
        matches = active[
            np.bitwise_count((values[active] ^ values[active + lag]).view(np.uint64))
            <= max_distance
        ]
        left.append(nodes[matches])
        right.append(nodes[matches + lag])
        n_buffered += len(matches)
        active = active[n_following[active] > lag]
        lag = lag + 1
        if n_buffered > _EDGES_PER_BATCH or not len(active):
            roots = find_local_roots(
                len(unique_values),
                np.concatenate([all_nodes, *left]),
                np.concatenate([roots, *right]),
            )
            left, right, n_buffered = [], [], 0
    is_non_root = roots != all_nodes
    return pa.record_batch(
        {"left": unique_values[is_non_root], "right": unique_values[roots[is_non_root]]}
    )
