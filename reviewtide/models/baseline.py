"""An interpretable logistic regression baseline on rating and review length, fitted to its exact optimum.

Rows with the same rating and length are interchangeable, so Spark first aggregates the table into label
counts per (rating, length) cell. Newton's method then needs only sums over the cells. It is used instead of
MLlib's solver because a single extreme rating makes the problem too ill-conditioned for that solver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit

from reviewtide.functions.sentiment import is_valid_label
from reviewtide.operators.layout import cached, create_local_df
from reviewtide.schemas import BIGINT, CLASSES, DOUBLE, STRING, columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASELINE_WEIGHTS = columns(
    label=STRING,
    training_rows=BIGINT,
    intercept=DOUBLE,
    rating_weight=DOUBLE,
    length_weight=DOUBLE,
)

# Maximum number of cells to collect to the driver. Above this, every loss evaluation runs as a Spark job.
MAX_INLINE_CELLS = 100_000

# Softmax is invariant to adding a constant to all three logits, so weights are constrained to sum to
# zero over the classes. These two orthonormal columns span that subspace, leaving six free parameters.
_BASIS = np.array([[1, 1], [-1, 1], [0, -2]]) / np.sqrt([2, 6])
_NUM_PARAMS = 6
_IS_SLOPE = np.array([0, 1, 1, 0, 1, 1])

# Inputs are clipped to each of these magnitudes in turn, so that outliers only adjust a warm-started fit.
# At the last magnitude an input acts as a hard constraint, as any larger one would.
_MAGNITUDES = (1e3, 1e5, 1e7, 1e9, 1e11, 1e13)
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-14

_LossAggregator = Callable[[np.ndarray, float], np.ndarray]


def fit_baseline(
    features: DataFrame, penalty: float = 0.005, max_inline: int = MAX_INLINE_CELLS
) -> DataFrame:
    """Return one row of weights per label, minimising mean log loss plus ``penalty`` times the squared slopes.

    The inputs are ``rating - 3`` and ``review_length / 100``, each 0 when null. If a label has no
    rows, its intercept has no optimum and the result is empty.
    """
    spark = features.sparkSession
    cells = (
        features.filter(is_valid_label())
        .groupBy("rating", "review_length")
        .agg(
            *[
                count_if(col("sentiment_bias") == label).alias(label)
                for label in CLASSES
            ]
        )
        .select(
            coalesce(col("rating").cast("double") - 3, lit(0.0)).alias("x"),
            coalesce(col("review_length") / 100, lit(0.0)).alias("y"),
            *CLASSES,
        )
    )
    with cached(cells):
        stats = cells.agg(
            F.max(greatest(F.abs("x"), F.abs("y"))),
            *[F.sum(label) for label in CLASSES],
        ).first()
        max_magnitude, *label_counts = stats
        if not all(label_counts):
            return create_local_df(spark, [], BASELINE_WEIGHTS)
        aggregate_loss = _make_loss_aggregator(cells, max_inline)
        params = np.zeros(_NUM_PARAMS)
        for magnitude in _MAGNITUDES:
            params = _minimise(
                lambda point: aggregate_loss(point, magnitude) / sum(label_counts),
                params,
                penalty,
            )
            if magnitude >= max_magnitude:
                break

    weights = (_BASIS @ params.reshape(2, 3)).tolist()
    rows = [
        dict(zip(BASELINE_WEIGHTS.names, [*meta, *coefs]))
        for *meta, coefs in zip(CLASSES, label_counts, weights)
    ]
    return create_local_df(spark, rows, BASELINE_WEIGHTS)


def _compute_loss_terms(
    cells: pa.Table | pa.RecordBatch, params: np.ndarray, magnitude: float
) -> np.ndarray:
    """Return the log loss, gradient and Hessian over ``cells``, concatenated into one flat array.

    The derivatives are summed over class pairs to avoid losing tiny probabilities to catastrophic cancellation.
    """
    features = np.column_stack([cells["x"], cells["y"]])
    features /= np.maximum(1, np.abs(features).max(axis=1, keepdims=True) / magnitude)
    inputs = np.column_stack([np.ones(len(cells)), features])
    counts = np.column_stack([cells[label] for label in CLASSES])
    logits = inputs @ (_BASIS @ params.reshape(2, 3)).T
    logits -= logits.max(axis=1, keepdims=True)
    log_probs = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
    probs = np.exp(log_probs)

    gradient = np.zeros(_NUM_PARAMS)
    hessian = np.zeros((_NUM_PARAMS, _NUM_PARAMS))
    for a, b in combinations(range(len(CLASSES)), 2):
        direction = np.kron(_BASIS[a] - _BASIS[b], inputs)
        gradient += (
            counts[:, b] * probs[:, a] - counts[:, a] * probs[:, b]
        ) @ direction
        hessian += (
            direction.T * (counts.sum(axis=1) * probs[:, a] * probs[:, b]) @ direction
        )
    return np.concatenate([[-(counts * log_probs).sum()], gradient, hessian.ravel()])


def _make_loss_aggregator(cells: DataFrame, max_inline: int) -> _LossAggregator:
    local_cells = cells.limit(max_inline + 1).toArrow()
    if local_cells.num_rows <= max_inline:
        return lambda params, magnitude: _compute_loss_terms(
            local_cells, params, magnitude
        )

    def aggregate_on_executors(params: np.ndarray, magnitude: float) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = _compute_loss_terms(batch, params, magnitude)
                yield pa.record_batch({"slot": np.arange(len(sums)), "part": sums})

        totals_df = (
            cells.mapInArrow(compute_partial_sums, "slot long, part double")
            .groupBy("slot")
            .sum("part")
        )
        return np.array(sorted(totals_df.collect()))[:, 1]

    return aggregate_on_executors


def _minimise(
    mean_loss_terms: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise the L2-regularised loss with Newton's method, halving each step until the objective decreases."""

    def objective(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        (loss,), gradient, hessian = np.split(mean_loss_terms(x), [1, 1 + _NUM_PARAMS])
        ridge = 2 * penalty * _IS_SLOPE
        return (
            loss + ridge @ x**2 / 2,
            gradient + ridge * x,
            hessian.reshape(_NUM_PARAMS, -1) + np.diag(ridge),
        )

    value, gradient, hessian = objective(params)
    for _ in range(_MAX_ITERATIONS):
        # Scale the Hessian to a unit diagonal so that an outlier's curvature does not dominate the other weights'.
        scale = (np.diag(hessian) + _TOLERANCE) ** -0.5
        step = (
            scale
            * np.linalg.lstsq(
                hessian * np.outer(scale, scale),
                scale * gradient,
                rcond=np.finfo(float).eps,
            )[0]
        )
        while (
            gradient @ step > _TOLERANCE
            and (trial := objective(params - step))[0] >= value
        ):
            step /= 2
        if gradient @ step <= _TOLERANCE:
            return params
        params = params - step
        value, gradient, hessian = trial
    raise ArithmeticError(
        f"The baseline model did not converge in {_MAX_ITERATIONS} steps."
    )
