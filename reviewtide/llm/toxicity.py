"""Toxicity scoring of deobfuscated text (see ``deobfuscation``).

A single insult makes a text toxic, however long and harmless the rest is, so the classifier is a noisy-OR: each
feature occurrence has an independent probability of making the text toxic, and the text is clean only if none does.
Features are whole words and word prefixes; prefixes let the model generalize to unseen suffixes.
Weak features would accumulate in any long text, even a clean one, so a text gets its maximum passage score. Weights
are fitted on whole examples, so the passage length is a high quantile of the toxic examples' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    lit,
    log,
    percentile,
    regexp_count,
    when,
)

from reviewtide.llm.deobfuscation import Deobfuscator
from reviewtide.llm.documents import (
    WORD_PATTERN,
    sample_labelled_documents,
    with_prediction,
)
from reviewtide.llm.tasks import BLOCK_BYTES, blocks, map_batches, map_texts, settle
from reviewtide.llm.words import (
    NO_PUNCTUATION,
    Words,
    find_sorted,
    hash_spans,
    offsets,
    run_start_mask,
)
from reviewtide.operators.layout import repartition_small_input

_PASSAGE_LENGTH_QUANTILE = 0.9
_PREFIX_LENGTHS = range(4, 11)

# A selected feature must be more frequent in toxic texts, with at least this G statistic (p is about 0.005).
_MIN_G_STATISTIC = 8.0

# Pseudocount added to each feature's occurrences in clean texts.
_SHRINKAGE = 2.5
_ITERATIONS = 200
_STEP_SIZE = 0.25

# Weights are summed in fixed point so that a text's score does not depend on the other texts in its batch.
_FIXED_POINT_SCALE = 1e9


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model where ``P(clean) = exp(-base - sum of feature weights in the highest-scoring passage)``."""

    restorer: Deobfuscator
    cues: np.ndarray
    weights: np.ndarray
    base: float
    passage_words: int

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        words = Words(self.restorer.restore(texts), NO_PUNCTUATION)
        unique_words, inverse = words.distinct()
        word_idx, features = _extract_features(unique_words)
        weights = np.append(self.weights, 0)[find_sorted(self.cues, features)]
        word_weights = np.bincount(word_idx, weights, len(unique_words))
        return -np.expm1(
            -self.base
            - _max_passage_scores(words, word_weights[inverse], self.passage_words)
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all documents and the feature weights on up to ``max_examples`` labelled ones.

    Null labels and ids with conflicting labels are ignored. Without toxic examples, all scores are low.
    """
    deobfuscator = Deobfuscator.fit(documents)
    deobfuscator_bc = documents.sparkSession.sparkContext.broadcast(deobfuscator)
    examples = settle(
        sample_labelled_documents(documents, labels, label_col, max_examples)
    )
    is_toxic = col("label") == 1
    toxic_length = when(
        is_toxic, regexp_count(col("text").cast("string"), lit(WORD_PATTERN))
    )
    length_quantile = ceil(percentile(toxic_length, _PASSAGE_LENGTH_QUANTILE))
    n_clean, n_toxic, passage_words = examples.agg(
        count_if(~is_toxic), count_if(is_toxic), length_quantile
    ).first()

    def extract_occurrences(df: DataFrame) -> DataFrame:
        return map_batches(
            repartition_small_input(df),
            partial(_extract_feature_occurrences, deobfuscator_bc),
            "doc_id long, label int, cue long, uses long",
        )

    counts = extract_occurrences(examples).groupBy("cue")
    counts = counts.agg(
        F.sum("label").alias("toxic"),
        F.sum(1 - col("label")).alias("clean"),
        F.sum((1 - col("label")) * col("uses")).alias("clean_uses"),
    )
    is_toxic_feature = col("toxic") * n_clean > col("clean") * n_toxic
    selected_features = counts.filter(
        is_toxic_feature & (_g_statistic(n_toxic, n_clean) >= _MIN_G_STATISTIC)
    )
    occurrences = extract_occurrences(examples.filter(is_toxic)).join(
        settle(selected_features.select("cue", "clean_uses")), "cue"
    )
    occurrences = occurrences.toArrow().sort_by(
        [("doc_id", "ascending"), ("cue", "ascending")]
    )

    features, first_idx, feature_idx = np.unique(
        occurrences["cue"].to_numpy(), return_index=True, return_inverse=True
    )
    _, example_idx = np.unique(occurrences["doc_id"].to_numpy(), return_inverse=True)
    clean_counts = occurrences["clean_uses"].to_numpy()[first_idx]
    weights, bias = _fit_noisy_or(
        example_idx,
        feature_idx,
        occurrences["uses"].to_numpy(),
        clean_counts,
        n_toxic,
        n_clean,
    )
    return ToxicityModel(deobfuscator, features, weights, bias, passage_words or 1)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``). Only ``text`` is read.

    All rows and other columns are preserved; existing output columns are overwritten. Null or empty text gets
    the base rate of toxicity that no feature explains. Long texts are never truncated, identical texts get
    identical scores, and empty input produces empty output.
    """
    spark = documents.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score = map_texts(
        spark,
        lambda texts: pa.array(model_bc.value.score(texts), pa.float64()),
        "double",
    )
    return with_prediction(repartition_small_input(documents), score, threshold)


def _max_passage_scores(
    words: Words, weights: np.ndarray, passage_words: int
) -> np.ndarray:
    """Return each text's maximum sum of ``weights`` over a sliding window of ``passage_words`` words."""
    nonzero_idx = np.flatnonzero(weights)
    doc_idx = words.owners[nonzero_idx]
    max_scores = np.zeros(len(words.counts), np.int64)
    prefix_sums = offsets(
        np.rint(weights[nonzero_idx] * _FIXED_POINT_SCALE).astype(np.int64)
    )
    ends = np.searchsorted(
        nonzero_idx, np.minimum(nonzero_idx + passage_words, words.first[doc_idx + 1])
    )
    np.maximum.at(max_scores, doc_idx, prefix_sums[ends] - prefix_sums[:-1])
    return max_scores / _FIXED_POINT_SCALE


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned word indices and feature hashes. Unlike prefixes, whole words include their trailing space."""
    word_idx = [
        np.arange(len(words)),
        *[np.flatnonzero(words.lengths >= size) for size in _PREFIX_LENGTHS],
    ]
    lengths = [
        words.lengths + 1,
        *[
            np.full(len(indices), size)
            for indices, size in zip(word_idx[1:], _PREFIX_LENGTHS)
        ],
    ]
    word_idx = np.concatenate(word_idx)
    return word_idx, hash_spans(
        words.data, words.starts[word_idx], np.concatenate(lengths)
    ).view(np.int64)


def _extract_feature_occurrences(
    restorer: Broadcast[Deobfuscator], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", BLOCK_BYTES // len(_PREFIX_LENGTHS)):
        words = Words(restorer.value.restore(block["text"].to_pylist()), NO_PUNCTUATION)
        word_idx, features = _extract_features(words)
        order = np.lexsort([features, words.owners[word_idx]])
        doc_idx, features = words.owners[word_idx][order], features[order]
        run_starts = np.flatnonzero(run_start_mask(doc_idx, features))
        doc_columns = {
            name: block[name].take(doc_idx[run_starts]) for name in ("doc_id", "label")
        }
        yield pa.record_batch(
            doc_columns
            | {
                "cue": features[run_starts],
                "uses": np.diff(run_starts, append=len(features)),
            }
        )


def _g_statistic(n_toxic: int, n_clean: int) -> Column:
    """Compute the G-test statistic of independence from a feature's ``toxic`` and ``clean`` counts."""

    def log_likelihood(successes: Column, trials: int) -> Column:
        terms = [
            when(count > 0, count * log(count / trials)).otherwise(0.0)
            for count in (successes, trials - successes)
        ]
        return terms[0] + terms[1]

    toxic, clean = col("toxic"), col("clean")
    alt_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(clean, n_clean)
    return 2 * (alt_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean))


def _fit_noisy_or(
    example_idx: np.ndarray,
    feature_idx: np.ndarray,
    counts: np.ndarray,
    clean_counts: np.ndarray,
    n_toxic: int,
    n_clean: int,
) -> tuple[np.ndarray, float]:
    """Maximize the likelihood with multiplicative updates. Clean examples contribute only per-feature totals.

    Each toxic example is attributed to its features in proportion to their weights, so the weight of a feature
    that only co-occurs with a more predictive one decays towards zero.
    """
    weights = np.full(len(clean_counts), 0.01)
    bias = 0.01
    for _ in range(_ITERATIONS):
        evidence = np.minimum(
            bias + np.bincount(example_idx, weights[feature_idx] * counts, n_toxic), 50
        )
        gradient = 1 / np.expm1(evidence)
        update_ratio = np.bincount(
            feature_idx, counts * gradient[example_idx], len(weights)
        ) / (clean_counts + _SHRINKAGE)
        weights = weights * np.clip(update_ratio, 0.01, 100) ** _STEP_SIZE
        bias *= ((gradient.sum() + 0.01 / bias) / (n_clean + 1)) ** _STEP_SIZE
    return weights, float(bias)
