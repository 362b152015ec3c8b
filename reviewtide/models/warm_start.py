"""Warm-start training of a saved model using full-batch gradient descent.

MLlib supports neither initial weights nor frozen weights, so gradient descent is implemented here.
Each step is one pass over all labelled rows. The rating and length weights are frozen: these features
are on a different scale, and a learning rate suited to word features would make their updates overshoot.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from reviewtide.functions.sentiment import class_index, softmax
from reviewtide.functions.text import digest
from reviewtide.models.linear import TOKENS, LinearModel, get_logit_columns, with_tokens
from reviewtide.models.training import MIN_ROWS_PER_TASK, select_training_set
from reviewtide.operators.joins import lookup_join
from reviewtide.operators.layout import cached, pin, repartition_small_input
from reviewtide.operators.vocabulary import Vocabulary
from reviewtide.schemas import WEIGHT_COLUMNS

STEPS = 20
LEARNING_RATE = 0.5

_GRADIENT_SCHEMA = "position long, " + ", ".join(
    f"{name} double" for name in WEIGHT_COLUMNS
)


def continue_training(
    model: LinearModel,
    features: DataFrame,
    steps: int = STEPS,
    learning_rate: float = LEARNING_RATE,
) -> LinearModel:
    """Return the model after ``steps`` gradient descent steps on the labelled rows. The feature set is unchanged."""
    examples = with_tokens(repartition_small_input(select_training_set(features)))
    run_descent = (
        _descend_by_join if model.lexicon.inline is None else _descend_in_memory
    )
    return run_descent(model, examples, steps, learning_rate)


def _descend_in_memory(
    model: LinearModel, examples: DataFrame, steps: int, learning_rate: float
) -> LinearModel:
    """Train a model that fits in task memory. Rows are encoded once, and each step shuffles only gradient sums."""
    entries = model.lexicon.inline
    weights = np.array([entries[name] for name in WEIGHT_COLUMNS])
    frozen_logits = [
        logit.alias(name) for name, logit in zip(WEIGHT_COLUMNS, model.numeric_logits)
    ]
    df = examples.select(TOKENS, class_index().alias("label"), *frozen_logits)
    with cached(_encode_blocks(df, model.lexicon.vocabulary)) as blocks:
        row_count = blocks.agg(F.sum("rows")).first()[0]
        if row_count:
            blocks = blocks.coalesce(math.ceil(row_count / MIN_ROWS_PER_TASK))
            for _ in range(steps):
                weights = (
                    weights
                    - learning_rate * _sum_gradients(blocks, weights) / row_count
                )
    return LinearModel.from_matrix(examples.sparkSession, entries["feature"], weights)


def _encode_blocks(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Serialise each batch into one binary block to avoid row-by-row conversion on every step.

    A block holds the known-token count per row, the flattened feature indices, the labels and the frozen logits.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids, indices = vocabulary.find(batch.column(0))
            labels, *frozen_logits = (column.to_numpy() for column in batch.columns[1:])
            block = io.BytesIO()
            np.savez(
                block,
                np.bincount(row_ids, minlength=len(batch)),
                indices.astype(np.int32),
                labels,
                frozen_logits,
            )
            yield pa.record_batch({"rows": [len(batch)], "block": [block.getvalue()]})

    return df.mapInArrow(encode_batches, "rows long, block binary")


def _sum_gradients(blocks: DataFrame, weights: np.ndarray) -> np.ndarray:
    """For each class and feature, sum the prediction errors of the rows containing that feature."""

    def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(lengths))
        is_nonempty = lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            values, (np.cumsum(lengths) - lengths)[is_nonempty]
        )
        return sums

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(weights.shape)
        for block in chain.from_iterable(batch["block"] for batch in batches):
            lengths, indices, labels, logits = np.load(
                io.BytesIO(block.as_py())
            ).values()
            indices = indices.astype(np.intp)
            logits = logits + [
                sum_segments(class_weights.take(indices), lengths)
                for class_weights in weights
            ]
            errors = np.exp(logits - logits.max(axis=0))
            errors /= errors.sum(axis=0)
            errors[labels, np.arange(len(labels))] -= 1
            sums += [
                np.bincount(indices, class_errors.repeat(lengths), weights.shape[1])
                for class_errors in errors
            ]
        yield pa.record_batch(
            [np.arange(weights.shape[1]), *sums], ["position", *WEIGHT_COLUMNS]
        )

    totals = (
        blocks.mapInArrow(sum_partition, _GRADIENT_SCHEMA)
        .groupBy("position")
        .sum(*WEIGHT_COLUMNS)
        .toArrow()
    )
    return np.array(totals.sort_by("position").columns[1:])


def _descend_by_join(
    model: LinearModel, examples: DataFrame, steps: int, learning_rate: float
) -> LinearModel:
    """Train a model of any size using joins. The weights stay in a DataFrame, materialised after each step."""
    probabilities = softmax(get_logit_columns("_logits"))
    errors = [
        prob - (class_index() == index).cast("double")
        for index, prob in enumerate(probabilities)
    ]
    with cached(examples):
        row_count = examples.count()
        for _ in range(steps if row_count else 0):
            errors_by_text = (
                model.with_logits(examples, "_logits")
                .groupBy(digest(TOKENS).alias("_text"))
                .agg(array(*[F.sum(error) for error in errors]).alias("errors"))
            )
            gradient = (
                lookup_join(
                    model.lexicon.tokens_by_text(examples, TOKENS),
                    errors_by_text,
                    ["_text"],
                )
                .groupBy("feature")
                .agg(
                    array(
                        *[F.sum(error) for error in get_logit_columns("errors")]
                    ).alias("gradient")
                )
            )
            updates = {
                name: col(name) - learning_rate * coalesce(total, lit(0.0)) / row_count
                for name, total in zip(WEIGHT_COLUMNS, get_logit_columns("gradient"))
            }
            weights = (
                lookup_join(model.weights, gradient, ["feature"], "left")
                .withColumns(updates)
                .drop("gradient")
            )
            model = LinearModel(pin(weights), max_inline=0)
    return model
