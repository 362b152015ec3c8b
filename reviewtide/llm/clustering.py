"""Exact k-means over embeddings, using integer arithmetic so the result is independent of partitioning.

Vectors are packed once and never shuffled. Each iteration scans them with their distance bounds (see ``shallot``)
and aggregates only the tasks' partial sums per centroid. Each iteration's output is cached for the next and
periodically checkpointed to shared storage instead, so losing an executor only recomputes a few iterations of
its partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, size

from reviewtide.llm.shallot import (
    Bounds,
    Centroids,
    update_assignments,
    to_exact_integers,
    squared_distances,
)
from reviewtide.llm.tasks import map_batches, settle
from reviewtide.llm.words import concat_bytes, slices

# Far above the float32 range. Beyond this limit, squaring a scaled double risks overflowing to infinity.
_MAX_COMPONENT = 2.0**480

_CHECKPOINT_INTERVAL = 6

# Partial sums are encoded as digits of this many bits, so they stay exact at any magnitude.
_DIGIT_BITS = 62

_BOUNDS_COLUMNS = [field.name for field in fields(Bounds)]

# Each task emits its vector rows, then one row per digit of its partial sums: index (``place``) and value (``digit``).
_ROW_ARROW_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "packed": pa.binary(),
        **dict(
            zip(_BOUNDS_COLUMNS, [pa.int32(), pa.int32(), pa.float64(), pa.float64()])
        ),
        **dict.fromkeys(["distance", "place", "digit"], pa.int64()),
    }
)
_ROW_SPARK_SCHEMA = (
    "vec_id long, packed binary, nearest int, second int, upper double, lower double, "
    "distance long, place long, digit long"
)


@dataclass(frozen=True)
class ClusteringResult:
    """Per-vector assignments (``vec_id``, ``cluster``, squared ``distance``) and per-cluster statistics."""

    assignments: DataFrame
    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]


def cluster_embeddings(
    embeddings: DataFrame,
    clusters: int,
    dimensions: int,
    max_iterations: int = 10,
    scale: int = 1024,
    seed: int = 0,
) -> ClusteringResult:
    """Run k-means on ``embedding``, quantizing each component x to the integer floor(``scale`` * x).

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration, up to
    ``max_iterations``, assigns all vectors and moves each non-empty cluster's centroid to the floor of its mean.
    A final pass then reassigns all vectors. The centroids and their neighbour lists are broadcast to every task;
    the lists take 12 bytes per pair of ``clusters``.

    A vector is dropped if it is null, its length is not ``dimensions``, or it has a null or non-finite component.
    Ties go to the lowest centroid index. Duplicate rows are kept: each is counted, returned and eligible as an
    initial centroid. Null ids are clustered normally but sort last for initialization. Too few vectors yield fewer
    centroids, and empty input yields an empty result. Other columns are ignored, regardless of name. The
    arithmetic is exact for all float32 inputs; a ``distance`` that overflows 64 bits is reported as null.
    """
    if min(clusters, dimensions) < 1 or max_iterations < 0:
        raise ValueError(
            "There must be at least one cluster and one dimension, and no negative number of rounds."
        )
    spark = embeddings.sparkSession
    input_df = embeddings.select(col("vec_id").cast("long"), "embedding").filter(
        size("embedding") == dimensions
    )
    state_df = settle(
        map_batches(
            input_df,
            partial(_pack_vectors, dimensions, scale),
            "vec_id long, packed binary",
        )
    )

    init_order = sha2(
        concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256
    ).asc_nulls_last()
    initial_vectors = (
        state_df.orderBy(init_order, "packed")
        .limit(clusters)
        .toArrow()["packed"]
        .combine_chunks()
    )
    if not len(initial_vectors):
        null_columns = [
            lit(None).cast("int").alias("cluster"),
            lit(None).cast("long").alias("distance"),
        ]
        return ClusteringResult(state_df.select("vec_id", *null_columns), [], [], [])

    def assign_clusters(
        df: DataFrame, centroids: Centroids, is_final: bool
    ) -> DataFrame:
        assign_batches = partial(
            _assign_vectors, spark.sparkContext.broadcast(centroids), is_final
        )
        return map_batches(
            df.filter(col("packed").isNotNull()), assign_batches, _ROW_SPARK_SCHEMA
        )

    centroids = Centroids(_unpack_vectors(initial_vectors, dimensions))
    try:
        for iteration in range(1, max_iterations + 1):
            previous_df, state_df = state_df, assign_clusters(
                state_df, centroids, is_final=False
            )
            state_df = (
                state_df.persist()
                if iteration % _CHECKPOINT_INTERVAL
                else settle(state_df)
            )
            sizes, sums = np.hsplit(
                _added_up(state_df, len(centroids), 1 + dimensions), [1]
            )
            previous_df.unpersist()
            centroids = Centroids(
                np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids.points),
                centroids,
            )
            if not centroids.moves.any():
                break
        final_df = settle(assign_clusters(state_df, centroids, is_final=True))
    finally:
        state_df.unpersist()

    sizes, inertias = _added_up(final_df, len(centroids), 2).T.tolist()
    assignments = final_df.filter(col("place").isNull()).select(
        "vec_id", col("nearest").alias("cluster"), "distance"
    )
    return ClusteringResult(assignments, centroids.points.tolist(), sizes, inertias)


def _pack_vectors(
    dimensions: int, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Quantize each valid vector and pack it as int16, or as integer-valued doubles if it exceeds that range."""
    for batch in batches:
        components = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            vectors = np.floor(components.astype(float).reshape(-1, dimensions) * scale)
        max_abs = np.abs(vectors).max(axis=1)
        fits_int16 = max_abs <= np.iinfo(np.int16).max
        for mask, dtype in (
            (fits_int16, "<i2"),
            (~fits_int16 & (max_abs < _MAX_COMPONENT), "<f8"),
        ):
            selected = vectors[mask].astype(dtype)
            packed = slices(
                selected.tobytes(),
                np.arange(len(selected) + 1) * selected.itemsize * dimensions,
            ).cast(pa.binary())
            yield pa.record_batch(
                {"vec_id": batch["vec_id"].filter(mask), "packed": packed}
            )


def _unpack_vectors(packed: pa.Array, dimensions: int) -> np.ndarray:
    is_int16 = pc.binary_length(packed).to_numpy() == 2 * dimensions
    vectors = np.empty((len(packed), dimensions), np.int16 if is_int16.all() else float)
    for mask, dtype in ((is_int16, "<i2"), (~is_int16, "<f8")):
        vectors[mask] = np.frombuffer(concat_bytes(packed.filter(mask)), dtype).reshape(
            -1, dimensions
        )
    return to_exact_integers(vectors)


def _assign_vectors(
    shared: Broadcast[Centroids], is_final: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the vectors with updated bounds, followed by each centroid's vector count and component sums.

    The final pass yields per-vector distances instead of bounds, and distance sums instead of component sums.
    """
    centroids = shared.value
    dimensions = centroids.points.shape[1]
    totals = np.zeros((len(centroids), 2 if is_final else 1 + dimensions), object)
    for batch in batches:
        vectors = _unpack_vectors(batch["packed"], dimensions)
        bounds = Bounds.unknown(batch.num_rows)
        if "nearest" in batch.schema.names:
            bounds = Bounds(
                *[batch[name].to_numpy().copy() for name in _BOUNDS_COLUMNS]
            )
        update_assignments(vectors, bounds, centroids)
        if is_final:
            values = squared_distances(
                vectors, centroids.points[bounds.nearest]
            ).astype(object)[:, None]
            yield _rows(
                vec_id=batch["vec_id"],
                nearest=bounds.nearest,
                distance=list(map(as_long, values[:, 0])),
            )
        else:
            values = vectors
            yield _rows(vec_id=batch["vec_id"], packed=batch["packed"], **vars(bounds))
        order = np.argsort(bounds.nearest, kind="stable")
        cluster_ids, run_starts, counts = np.unique(
            bounds.nearest[order], return_index=True, return_counts=True
        )
        totals[cluster_ids] += np.column_stack(
            [counts, np.add.reduceat(values[order], run_starts)]
        ).astype(object)

    signs = np.sign(totals.ravel())
    remaining = np.abs(totals.ravel())
    offset = 0
    while len(indices := np.flatnonzero(remaining)):
        yield _rows(
            place=offset + indices,
            digit=(signs * (remaining % (1 << _DIGIT_BITS)))[indices].astype(np.int64),
        )
        remaining = remaining >> _DIGIT_BITS
        offset = offset + totals.size


def _added_up(rows: DataFrame, n_centroids: int, width: int) -> np.ndarray:
    """Aggregate the partial sums from all tasks into one row of Python integers per centroid."""
    digit_sums = (
        rows.filter(col("place").isNotNull())
        .groupBy("place")
        .agg(F.sum(col("digit").cast("decimal(28)")))
    )
    totals = np.zeros(n_centroids * width, object)
    for index, digit_sum in zip(
        *[column.to_pylist() for column in digit_sums.toArrow().columns]
    ):
        totals[index % totals.size] += int(digit_sum) << _DIGIT_BITS * (
            index // totals.size
        )
    return totals.reshape(n_centroids, width)


def _rows(**columns: np.ndarray | pa.Array | list) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _ROW_ARROW_SCHEMA
        ],
        _ROW_ARROW_SCHEMA,
    )


def as_long(value: int) -> int | None:
    """Return a distance or sum of distances unchanged, or None if it overflows a signed 64-bit integer."""
    return value if value < 1 << 63 else None
