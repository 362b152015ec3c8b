"""Score document quality from passages using only document-level labels (multiple-instance learning).

Low-quality pages often begin and end with well-formed prose, which dilutes features averaged over the whole text.
Each passage is therefore encoded separately, and attention pooling (see ``attention``) learns how to weight them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length

from reviewtide.llm.attention import Bags, GatedAttention
from reviewtide.llm.documents import sample_labelled_documents, with_prediction
from reviewtide.llm.tasks import map_texts, settle
from reviewtide.llm.words import (
    Words,
    hash_ngrams,
    combine_hashes,
    offsets,
    ragged_indices,
)
from reviewtide.operators.layout import repartition_small_input

_PASSAGE_WORDS = 64

# Character classes whose frequencies are used as passage features. All other bytes form one additional class.
_CHARACTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    " ",
    ".",
    ",:;",
    "!?",
    "\"'()[]{}",
    "#$%&*",
    "<>|",
    "+-/=@\\^_`~",
)
_BYTE_TO_CHARACTER_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_WORD_LENGTH_BINS = (2, 3, 4, 6, 9, 13, 20)
_WORD_BUCKETS = 32
_NUM_FEATURES = (
    len(_CHARACTER_CLASSES) + 1 + len(_WORD_LENGTH_BINS) + 1 + _WORD_BUCKETS + 5
)
_STORAGE_DTYPE = np.dtype("<f4")


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8_000,
    max_passages: int = 200_000,
) -> GatedAttention:
    """Train the classifier on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    If the sample exceeds ``max_passages`` in total, the longest documents are dropped.
    Null labels and ids with conflicting labels are skipped. With no training examples, every score is 0.5.
    """

    def serialize_bags(texts: list[bytes]) -> pa.Array:
        bags = encode_passages(texts)
        doc_features = np.split(
            bags.instances.astype(_STORAGE_DTYPE), offsets(bags.sizes)[1:-1]
        )
        return pa.array([features.tobytes() for features in doc_features], pa.binary())

    sample_df = sample_labelled_documents(documents, labels, label_col, max_examples)
    encoded_df = settle(
        sample_df.select(
            "doc_id",
            "label",
            map_texts(sample_df.sparkSession, serialize_bags, "binary").alias("bag"),
        )
    )
    passage_counts_df = encoded_df.select(
        "doc_id",
        (length("bag") / (_NUM_FEATURES * _STORAGE_DTYPE.itemsize)).alias("passages"),
    )
    running_total = F.sum("passages").over(Window.orderBy("passages", "doc_id"))
    within_limit_df = passage_counts_df.withColumn("so_far", running_total).filter(
        col("so_far") <= max_passages
    )
    examples = (
        encoded_df.join(broadcast(within_limit_df), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )

    instances = np.frombuffer(
        b"".join(examples["bag"].to_pylist()), _STORAGE_DTYPE
    ).reshape(-1, _NUM_FEATURES)
    bags = _build_bags(instances, examples["passages"].to_numpy().astype(np.int64))
    return GatedAttention.fit(bags, examples["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: GatedAttention, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``), based only on ``text``.

    All rows and other columns are preserved; columns with an output name are overwritten. Null or blank text
    is scored as a single empty passage. Text is never truncated. Identical texts get identical
    scores, and empty input produces empty output.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(model.predict(encode_passages(texts))[0].round(9), pa.float64())

    return with_prediction(
        repartition_small_input(documents),
        map_texts(documents.sparkSession, score_batch, "double"),
        threshold,
    )


def encode_passages(texts: Sequence[bytes]) -> Bags:
    """Encode each text as a bag of passage feature vectors. Passages are non-blank lines, split every 64 words.

    Features include the frequencies of character classes, word lengths and hashed words, repetition rates
    within the passage and across its document, and the lengths of the passage and the document.
    """
    lines_by_doc = [
        [line for line in text.split(b"\n") if line and not line.isspace()] or [b""]
        for text in texts
    ]
    words = Words([line for doc_lines in lines_by_doc for line in doc_lines])
    passages_per_line = np.maximum(-(-words.counts // _PASSAGE_WORDS), 1)
    line_idx, word_pos = ragged_indices(words.counts)
    passage_idx = offsets(passages_per_line)[line_idx] + word_pos // _PASSAGE_WORDS
    n_passages = passages_per_line.sum()
    bag_sizes = np.add.reduceat(
        passages_per_line, offsets([len(doc_lines) for doc_lines in lines_by_doc])[:-1]
    )
    passage_to_doc = np.repeat(np.arange(len(texts)), bag_sizes)
    doc_idx = passage_to_doc[passage_idx]
    n_words = np.bincount(passage_idx, minlength=n_passages)

    def sqrt_frequencies(
        passage_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bin_ids, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def word_fraction(selected_words: np.ndarray) -> np.ndarray:
        return np.bincount(
            passage_idx[selected_words], minlength=n_passages
        ) / np.maximum(n_words, 1)

    char_classes = _BYTE_TO_CHARACTER_CLASS[np.frombuffer(words.data, np.uint8)]
    adjacent_repeats = np.flatnonzero(
        (words.hashes[1:] == words.hashes[:-1]) & (passage_idx[1:] == passage_idx[:-1])
    )
    trigram_starts = np.flatnonzero(doc_idx[2:] == doc_idx[:-2])
    features = [
        sqrt_frequencies(
            np.repeat(passage_idx, words.lengths + 1),
            char_classes,
            len(_CHARACTER_CLASSES) + 1,
        ),
        sqrt_frequencies(
            passage_idx,
            np.digitize(words.lengths, _WORD_LENGTH_BINS),
            len(_WORD_LENGTH_BINS) + 1,
        ),
        sqrt_frequencies(
            passage_idx, words.hashes.view(np.int64) % _WORD_BUCKETS, _WORD_BUCKETS
        )
        / 4,
        word_fraction(adjacent_repeats),
        word_fraction(_duplicate_mask(combine_hashes(passage_idx, words.hashes))),
        word_fraction(
            trigram_starts[
                _duplicate_mask(
                    combine_hashes(
                        doc_idx[trigram_starts],
                        hash_ngrams(words.hashes, 3)[trigram_starts],
                    )
                )
            ]
        ),
        np.log1p(np.bincount(doc_idx, minlength=len(texts)))[passage_to_doc],
        np.log1p(n_words),
    ]
    return _build_bags(np.column_stack(features), bag_sizes)


def _build_bags(instances: np.ndarray, sizes: np.ndarray) -> Bags:
    """Build bags with the last feature (log length) as the prior, since longer passages are more informative."""
    return Bags(instances, instances[:, -1], sizes)


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
