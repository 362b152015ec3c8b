"""Three-class logistic regression that keeps weights and gradients on the executors.

MLlib sends the full gradient to the driver on every iteration of every fit. Here the features are partitioned into
slices, each holding its part of the solver's vectors, so the driver only collects a few inner products per iteration
and the final weights. The objective, initialisation and scaling match MLlib's solver with standardisation disabled,
so both produce the same model.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import add
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from reviewtide.models.lbfgs import minimise
from reviewtide.operators.vocabulary import Vocabulary
from reviewtide.session import map_concurrently, ensure_checkpoint_dir

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEATURES_PER_SLICE = 1 << 16

# Each step's slices derive from the previous step's, so checkpoint periodically to truncate the lineage.
_STEPS_PER_CHECKPOINT = 16

# A feature's three weights sum to zero, so they can be stored as two coordinates in this orthonormal basis.
_CLASS_BASIS = np.array([[1, -1, 0], [1, 1, -2]]) / np.sqrt([[2], [6]])

# A block of sparse rows: labels, feature count per row, and flattened feature indices.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_sliced(
    examples: DataFrame,
    features: list[str],
    penalties: Sequence[float],
    max_iterations: int,
) -> list[np.ndarray]:
    """Fit one class-by-feature weight matrix per penalty from rows of space-separated tokens and a class index.

    The first feature is the intercept, present in every row. If all rows share a label, its intercept is infinite.
    """
    spark = examples.sparkSession
    width = len(features)
    ensure_checkpoint_dir(spark)
    vocabulary = Vocabulary(pa.array(features, pa.string()), hashed=True)
    encoded = examples.mapInArrow(
        partial(_encode_blocks, vocabulary),
        "labels binary, sizes binary, positions binary",
    )
    blocks = (
        encoded.hint("rebalance")
        .rdd.map(_decode_block)
        .glom()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        label_counts = (
            blocks.flatMap(iter)
            .map(lambda block: np.bincount(block[0], minlength=3))
            .treeReduce(add)
        )
        if np.count_nonzero(label_counts) == 1:
            return [
                np.where(np.outer(label_counts, np.eye(1, width)) > 0, np.inf, 0.0)
                for _ in penalties
            ]
        feature_counts = _sum_by_slice(
            blocks.flatMap(partial(_count_features, width)), width
        )
        initial_slices = feature_counts.map(partial(_init_slice, label_counts))

        def fit(penalty: float) -> np.ndarray:
            objective = _Objective(
                blocks,
                initial_slices.map(lambda part: part),
                int(label_counts.sum()),
                width,
                penalty,
            )
            try:
                return objective.weights(minimise(objective, max_iterations))
            finally:
                objective.slices.unpersist()

        return map_concurrently(spark, fit, penalties)
    finally:
        blocks.unpersist()


class _Objective:
    """Mean log loss plus L2 penalty, evaluated at linear combinations of the vectors in ``slices``."""

    def __init__(self, blocks: RDD, slices: RDD, rows: int, width: int, penalty: float):
        self.slices = slices.persist(StorageLevel.MEMORY_AND_DISK)
        self._blocks = blocks
        self._rows = rows
        self._width = width
        self._penalty = penalty

    def __call__(self, coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        parts = self.slices.map(partial(_compute_slice_weights, coefficients))
        weights = (
            parts.keyBy(lambda part: 0)
            .partitionBy(1)
            .values()
            .glom()
            .map(_assemble_weights)
        )
        sums = _sum_by_slice(
            self._blocks.cartesian(weights).flatMap(_compute_gradient), self._width
        )
        updated = self.slices.zip(sums).map(
            partial(_with_gradient, coefficients, self._rows, self._penalty)
        )
        previous, self.slices = self.slices, updated.persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if len(coefficients) % _STEPS_PER_CHECKPOINT == 0:
            updated.checkpoint()
        try:
            totals = sum(updated.map(lambda part: part.report).collect())
        finally:
            previous.unpersist()
        return totals[0], totals[1:]

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        return _CLASS_BASIS.T @ _assemble_weights(
            self.slices.map(partial(_compute_slice_weights, coefficients)).collect()
        )


def _encode_blocks(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, feature_indices = vocabulary.find(batch.column(0))
        arrays = {
            "labels": batch.column(1).to_numpy(),
            "sizes": np.bincount(row_indices),
            "positions": feature_indices,
        }
        yield pa.record_batch(
            {
                name: [values.astype(np.int32).tobytes()]
                for name, values in arrays.items()
            }
        )


def _decode_block(row: Sequence[bytes]) -> _Block:
    return tuple(np.frombuffer(values, np.int32) for values in row)


def _split_by_slice(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return enumerate(
        np.split(
            values,
            range(_FEATURES_PER_SLICE, values.shape[-1], _FEATURES_PER_SLICE),
            axis=-1,
        )
    )


def _sum_by_slice(parts: RDD, width: int) -> RDD:
    """Sum partial results by slice, returning one partition per slice with its ID and total."""

    def sum_partition(
        slice_id: int, records: Iterable[tuple[int, np.ndarray]]
    ) -> list[tuple[int, np.ndarray]]:
        return [(slice_id, sum(values for _, values in records))]

    return parts.partitionBy(
        -(-width // _FEATURES_PER_SLICE), int
    ).mapPartitionsWithIndex(sum_partition)


def _count_features(
    width: int, blocks: list[_Block]
) -> Iterator[tuple[int, np.ndarray]]:
    return _split_by_slice(
        sum(
            (np.bincount(block[2], minlength=width) for block in blocks),
            np.zeros(width),
        )
    )


def _init_slice(labels: np.ndarray, counted: tuple[int, np.ndarray]) -> SimpleNamespace:
    """Initialise a slice: scale features to zero mean and unit variance, and set the intercept from class priors."""
    (slice_id, counts), row_count = counted, labels.sum()
    mean = counts / row_count
    std = np.sqrt(mean * (row_count - counts) / (row_count - 1))
    scale = np.divide(1, std, out=np.zeros(len(counts)), where=std > 0)
    vectors = np.zeros((1, len(_CLASS_BASIS), len(counts)))
    is_penalised = np.ones(len(counts), bool)
    if slice_id == 0:
        # As in MLlib, classes above the highest observed label are initialised to zero.
        log_counts = np.log1p(np.trim_zeros(labels, "b"))
        vectors[0, :, 0] = _CLASS_BASIS[:, : len(log_counts)] @ (
            log_counts - log_counts.mean()
        )
        mean[0], scale[0], is_penalised[0] = 0, 1, False
    return SimpleNamespace(
        number=slice_id,
        mean=mean,
        scale=scale,
        is_penalised=is_penalised,
        vectors=vectors,
    )


def _compute_slice_weights(
    coefficients: np.ndarray, part: SimpleNamespace
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the slice ID, its weights for unscaled binary features, and the intercept offset due to centring."""
    weights = np.einsum("v,vaf->af", coefficients, part.vectors) * part.scale
    return part.number, weights, (weights * part.mean).sum(axis=1)


def _assemble_weights(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    _, slice_weights, intercept_offsets = zip(*sorted(parts, key=lambda part: part[0]))
    weights = np.hstack(slice_weights)
    weights[:, 0] -= sum(intercept_offsets)
    return weights


def _compute_gradient(
    task: tuple[list[_Block], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """For each slice, yield the partition's loss, intercept gradient and slice gradient packed into one array."""
    blocks, weights = task
    loss, gradient = 0.0, np.zeros(weights.shape)
    for labels, sizes, indices in blocks:
        indices, offsets, label_index = (
            indices.astype(np.intp),
            sizes.cumsum() - sizes,
            (labels, np.arange(len(labels))),
        )
        logits = sum(
            np.outer(axis, np.add.reduceat(w.take(indices), offsets))
            for axis, w in zip(_CLASS_BASIS, weights)
        )
        logits -= logits.max(axis=0)
        errors = np.exp(logits)
        sum_exp = errors.sum(axis=0)
        loss += (np.log(sum_exp) - logits[label_index]).sum()
        errors /= sum_exp
        errors[label_index] -= 1
        for axis_gradient, axis_errors in zip(
            gradient, np.einsum("ac,cr->ar", _CLASS_BASIS, errors)
        ):
            axis_gradient += np.bincount(
                indices, axis_errors.repeat(sizes), len(axis_gradient)
            )
    for slice_id, values in _split_by_slice(gradient):
        yield slice_id, np.concatenate([[loss], gradient[:, 0], values.ravel()])


def _with_gradient(
    coefficients: np.ndarray,
    rows: int,
    penalty: float,
    pair: tuple[SimpleNamespace, tuple[int, np.ndarray]],
) -> SimpleNamespace:
    """Return the slice with the gradient appended, and its partial objective and inner products in ``report``."""
    part, (slice_id, sums) = pair
    loss, intercept_grad, grad = np.split(sums / rows, [1, 1 + len(_CLASS_BASIS)])
    penalised = _compute_slice_weights(coefficients, part)[1] * part.is_penalised
    scaled_grad = (
        grad.reshape(len(_CLASS_BASIS), -1)
        - np.outer(intercept_grad, part.mean)
        + penalty * penalised
    ) * part.scale
    vectors = np.concatenate([part.vectors, [scaled_grad]])
    partial_objective = penalty / 2 * np.square(penalised).sum() + (
        loss[0] if slice_id == 0 else 0
    )
    report = np.append(partial_objective, np.einsum("vaf,af->v", vectors, scaled_grad))
    return SimpleNamespace(**vars(part) | {"vectors": vectors, "report": report})
