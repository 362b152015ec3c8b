"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample of each
language: in every epoch, several tasks run follow-the-regularised-leader (FTRL), each on one partition, and their
states are averaged. A fifth of the sample is held out to calibrate the probabilities by temperature scaling.
Only the model, whose size depends on the number of features and languages, is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from reviewtide.functions.values import collection_literal
from reviewtide.llm.character_grams import SparseRows, count_ngrams, tf_idf
from reviewtide.llm.documents import unnest_columns, nest_columns
from reviewtide.llm.ftrl import Ftrl, SparseWeights, log_softmax
from reviewtide.llm.tasks import (
    iter_block_slices,
    blocks,
    map_batches,
    map_texts,
    settle,
    encode_utf8,
)
from reviewtide.llm.words import concat_bytes, offsets, slices
from reviewtide.operators.layout import cached, repartition_small_input
from reviewtide.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Each training task stores eight bytes per (feature, language) pair.
MAX_WEIGHTS = 1 << 25

_NUM_LEARNERS = 4
_EXAMPLES_PER_STEP = 8
_CALIBRATION_MODULUS = 5
_TEMPERATURES = np.geomspace(1 / 16, 16, 129)
_BLOCK_BYTES = 200_000

# Flat index and value of each nonzero entry in a task's array.
_SPARSE_ENTRY_SCHEMA = "place long, value double"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over the supported ``languages``. Features not seen in training have an ``idf`` of 0."""

    languages: list[str]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float = 1.0

    def vectors(self, texts: list[bytes]) -> SparseRows:
        return tf_idf(count_ngrams(texts, len(self.idf).bit_length() - 1), self.idf)

    def identify(self, texts: list[bytes]) -> pa.StructArray:
        """Return the most likely language and its probability for each text."""
        vectors = self.vectors(texts)
        predicted_labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.diff(vectors.first) > 0
            probabilities = np.exp(
                log_softmax(self.weights.logits(vectors)[has_letter] / self.temperature)
            )
            predicted_labels[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(
            predicted_labels
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, scores], ["lang_pred", "score"]
        )


def train_language_identifier(
    documents: DataFrame,
    max_examples: int = 2_500,
    feature_bits: int = 18,
    epochs: int = 3,
    optimiser: Ftrl = Ftrl(),
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``, fitting on at most ``max_examples`` distinct texts per language.

    Texts are sampled by hash and are not truncated. A rare language with ``max_examples`` distinct texts therefore has
    the same weight as a common one. Rows with a null language or no letters are skipped, and empty input produces a
    model with no languages. Duplicate rows all count towards document frequencies but are deduplicated as training
    examples. Other columns are ignored. The number of features times languages must not exceed ``MAX_WEIGHTS``.
    """
    spark = documents.sparkSession
    valid_documents = documents.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    examples = valid_documents.select(
        col("lang").cast("string"), encode_utf8("text").alias("text")
    )
    examples = examples.withColumn("key", xxhash64("text"))

    languages, sampled_keys = _sample_keys_by_language(
        examples, max_examples, MAX_WEIGHTS >> feature_bits
    )
    state = np.zeros((2, 1 << feature_bits, len(languages)), np.float32)
    model = LanguageIdentifier(
        languages, _compute_idf(valid_documents, feature_bits), SparseWeights(state[0])
    )
    if not languages:
        return model

    sample = examples.join(broadcast(sampled_keys), ["lang", "key"]).dropDuplicates(
        ["lang", "key"]
    )
    partitioned = sample.repartitionById(
        _NUM_LEARNERS, (col("rank") % _NUM_LEARNERS).cast("int")
    )
    vectorise_batches = partial(_vectorise, spark.sparkContext.broadcast(model))
    schema = "label int, rank long, features binary, values binary"
    with cached(
        map_batches(
            partitioned.sortWithinPartitions("rank", "lang"), vectorise_batches, schema
        )
    ) as vectors:
        is_calibration_row = col("rank") % _CALIBRATION_MODULUS == 0
        for _ in range(epochs):
            state = _train_epoch(vectors.filter(~is_calibration_row), optimiser, state)
        model = replace(model, weights=SparseWeights(optimiser.weights(state)))
        return replace(
            model,
            temperature=_fit_temperature(
                vectors.filter(is_calibration_row), model.weights
            ),
        )


def identify_languages(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, the most likely language based only on ``text``, and ``score``, its probability.

    All rows and other columns are preserved; existing ``lang_pred`` and ``score`` columns are overwritten. Texts that
    are null or have no letters get ``und`` with a score of 0, as do all texts if the model has no languages. Texts are
    never truncated. Identical texts get identical results, and ties go to the language that sorts first. Empty input
    produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_block(texts: list[bytes]) -> pa.Array:
        block_slices = iter_block_slices(
            pa.array(texts, pa.large_binary()), _BLOCK_BYTES
        )
        return pa.concat_arrays(
            [
                broadcast_model.value.identify(texts[block_slice])
                for block_slice in block_slices
            ]
        )

    prediction = map_texts(
        documents.sparkSession, predict_block, "lang_pred string, score double"
    )
    output_cols = {name: col("found")[name] for name in ("lang_pred", "score")}
    return unnest_columns(
        nest_columns(repartition_small_input(documents), prediction.alias("found")),
        output_cols,
    )


def _sample_keys_by_language(
    examples: DataFrame, max_examples: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and the ``max_examples`` smallest distinct keys per language with their ``rank``."""
    keys = settle(examples.select("lang", "key").distinct())
    key_counts = dict(keys.groupBy("lang").count().limit(max_languages + 1).collect())
    if len(key_counts) > max_languages:
        raise ValueError(
            f"With more than {max_languages} languages, choose fewer feature bits."
        )
    # Hash keys are uniformly distributed, so only slightly more than max_examples need ranking, even for common languages.
    estimated_rank = (col("key") / 2.0**64 + 0.5) * collection_literal(
        key_counts, "map<string, long>"
    )[col("lang")]
    candidate_keys = keys.filter(
        estimated_rank <= max_examples + 8 * max_examples**0.5 + 30
    )
    return sorted(key_counts), top_n_per_group(
        candidate_keys, ["lang"], ["key"], max_examples, "rank"
    )


def _compute_idf(documents: DataFrame, feature_bits: int) -> np.ndarray:
    """Compute each feature's smoothed IDF, 1 + ln((1 + document count) / (1 + document frequency)), or 0 if unseen."""
    n_features = 1 << feature_bits

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features + 1, np.int64)
        for block in blocks(batches, "text", _BLOCK_BYTES):
            np.add.at(
                counts,
                count_ngrams(block["text"].to_pylist(), feature_bits).features,
                1,
            )
            counts[n_features] += block.num_rows
        yield _to_sparse_batch(counts)

    texts = repartition_small_input(documents.select("text")).select(
        encode_utf8("text").alias("text")
    )
    doc_freqs, n_documents = np.split(
        _added_up(
            map_batches(texts, count_document_frequencies, _SPARSE_ENTRY_SCHEMA),
            n_features + 1,
        ),
        [n_features],
    )
    return np.where(
        doc_freqs > 0, 1 + np.log((1 + n_documents) / (1 + doc_freqs)), 0
    ).astype(np.float32)


def _vectorise(
    model: Broadcast[LanguageIdentifier], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", _BLOCK_BYTES):
        rows = model.value.vectors(block["text"].to_pylist())
        binary_cols = [
            slices(array.tobytes(), 4 * rows.first).cast(pa.binary())
            for array in (rows.features, rows.values)
        ]
        labels = pc.index_in(block["lang"], pa.array(model.value.languages))
        yield pa.record_batch(
            [labels, block["rank"], *binary_cols],
            ["label", "rank", "features", "values"],
        )


def _iter_minibatches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Deserialise the stored vectors and yield them in minibatches with their labels."""
    for batch in batches:
        for start in range(0, batch.num_rows, _EXAMPLES_PER_STEP):
            minibatch = batch.slice(start, _EXAMPLES_PER_STEP)
            row_lengths = pc.binary_length(minibatch["features"]).to_numpy() // 4
            features = concat_bytes(minibatch["features"])
            values = concat_bytes(minibatch["values"])
            rows = SparseRows(
                offsets(row_lengths),
                np.frombuffer(features, np.int32),
                np.frombuffer(values, np.float32),
            )
            yield rows, minibatch["label"].to_numpy()


def _train_epoch(vectors: DataFrame, optimiser: Ftrl, state: np.ndarray) -> np.ndarray:
    """Train on each partition independently, starting from ``state``, and return the average optimiser state."""
    broadcast_state = vectors.sparkSession.sparkContext.broadcast(
        (state.shape, _to_sparse_batch(state))
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape, entries = broadcast_state.value
        indices = entries["place"].to_numpy()
        initial_values = entries["value"].to_numpy()
        local_state = np.zeros(shape, np.float32)
        local_state.flat[indices] = initial_values
        for rows, labels in _iter_minibatches(batches):
            optimiser.learn(local_state, rows, labels)
        local_state.flat[indices] -= initial_values
        yield _to_sparse_batch(local_state)

    total_delta = _added_up(
        map_batches(vectors, train_partition, _SPARSE_ENTRY_SCHEMA),
        state.size,
        np.float32,
    )
    broadcast_state.unpersist()
    return state + total_delta.reshape(state.shape) / _NUM_LEARNERS


def _fit_temperature(vectors: DataFrame, weights: SparseWeights) -> float:
    """Return the temperature that minimises log loss on ``vectors``, or 1 if there are none.

    As in Platt scaling, the targets are smoothed with one extra example of unknown language. Otherwise, a sample with
    no misclassifications would push the predicted probabilities towards 1.
    """
    broadcast_weights = vectors.sparkSession.sparkContext.broadcast(weights)

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(_TEMPERATURES)))
        for rows, labels in _iter_minibatches(batches):
            neg_log_probs = -log_softmax(
                broadcast_weights.value.logits(rows) / _TEMPERATURES[:, None, None]
            )
            sums[0] += len(rows)
            sums[1] += neg_log_probs[:, np.arange(len(rows)), labels].sum(axis=1)
            sums[2] += neg_log_probs.mean(axis=2).sum(axis=1)
        yield _to_sparse_batch(sums)

    n_examples, label_loss, uniform_loss = _added_up(
        map_batches(vectors, sum_losses, _SPARSE_ENTRY_SCHEMA), 3 * len(_TEMPERATURES)
    ).reshape(3, -1)
    return (
        float(_TEMPERATURES[np.argmin(n_examples * label_loss + uniform_loss)])
        if n_examples.any()
        else 1.0
    )


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(values)
    return pa.record_batch(
        {"place": indices, "value": values.flat[indices].astype(float)}
    )


def _added_up(entries: DataFrame, size: int, dtype: type = float) -> np.ndarray:
    """Sum the sparse entries from all tasks into a dense array of length ``size``."""
    sums = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(size, dtype)
    totals[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return totals
