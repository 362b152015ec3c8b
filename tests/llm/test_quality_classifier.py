import math
from collections import Counter

import numpy as np
import pytest

from reviewtide.llm.attention import Bags, GatedAttention
from reviewtide.llm.quality_classifier import (
    encode_passages,
    score_quality,
    train_quality_classifier,
)
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, edge_case_documents, generate_prose


def generate_junk_text(seed):
    """Generate a low-quality line with excess symbols, repeated words or all caps."""
    words = generate_prose(seed, 30).split()
    variants = [
        [f"{word}###" for word in words],
        [word for word in words[:4] for _ in range(8)],
        map(str.upper, words),
    ]
    return " ".join(variants[seed // 3 % 3])


def example(doc_id):
    """Return a (doc_id, text) row of prose. Every third document contains one junk line."""
    lines = [
        " ".join(generate_prose(100 * doc_id + line, 30).split())
        for line in range(3 + doc_id % 7)
    ]
    lines[1] = generate_junk_text(doc_id) if doc_id % 3 == 0 else lines[1]
    return doc_id, "\n".join(lines)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100, 500)]
    edge_case_labels = [
        (100, 0),
        (101, 1),
        (102, None),
        (None, 1),
        (1, 0),
        (6, 1),
        (7, 1),
        (9_999, 1),
    ]
    documents_df = corpora.with_conflicting_columns(
        make_documents_df(
            spark, [*map(example, range(100, 500)), *edge_case_documents()]
        )
    )
    return train_quality_classifier(
        documents_df, make_labels_df(spark, labels + edge_case_labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(7, 4)), rng.normal(size=7), np.array([1, 4, 2]))
    labels = np.array([1, 0, 1])
    network = GatedAttention(np.zeros(4), np.ones(4), rng)
    network.weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in network.weights.items()
    }

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.predict(bags)[0])).mean()

    for name, gradient in network.gradients(bags, labels).items():
        direction = rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += 1e-7 * direction
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3, abs=1e-6
        )


def test_classifies_held_out_documents(spark, model):
    scored = score_quality(
        make_documents_df(spark, list(map(example, range(1_000, 1_300)))), model
    ).collect()
    assert sum(row.predicted == (row.doc_id % 3 > 0) for row in scored) >= 294


def test_junk_passage_gets_highest_attention_weight(model):
    for doc_id in range(1_002, 1_032, 3):
        _, attention_weights = model.predict(
            encode_passages([example(doc_id)[1].encode()])
        )
        assert (
            attention_weights.argmax() == 1
            and attention_weights.sum() == pytest.approx(1)
        )


def test_passages_cover_all_words_and_are_independent_of_batching():
    texts = [b"", b"one\n\n two  three\n", b"word " * 130, b" \n "]
    bags = encode_passages(texts)
    assert bags.sizes.tolist() == [1, 2, 3, 1]
    assert np.expm1(bags.priors).round().tolist() == [0, 1, 2, 64, 64, 2, 0]
    assert np.array_equal(
        bags.instances, np.vstack([encode_passages([text]).instances for text in texts])
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    result_df = score_quality(
        corpora.with_conflicting_columns(
            make_documents_df(spark, edge_case_documents())
        ),
        model,
    ).cache()
    rows = result_df.select("doc_id", "score", "predicted").collect()
    assert len(rows) == len(edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert len({row.score for row in rows if row.doc_id == 6}) == 1
    corpora.assert_columns_preserved(result_df, {"score", "predicted"})


def test_handles_empty_input(spark):
    untrained = train_quality_classifier(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert [
        row.score
        for row in score_quality(
            make_documents_df(spark, [(1, "text")]), untrained
        ).collect()
    ] == [0.5]
    assert score_quality(make_documents_df(spark, []), untrained).collect() == []


def test_passage_features_match_reference_counts():
    text = f"{example(3)[1]}\n \n{' '.join(generate_prose(1, 150).split())}\n{example(3)[1][:90]}"
    passages = [
        words[i : i + 64]
        for words in map(str.split, text.split("\n"))
        for i in range(0, len(words), 64)
    ]
    all_words, offset = text.split(), 0
    trigram_counts = Counter(zip(all_words, all_words[1:], all_words[2:]))
    for words, features in zip(
        passages, encode_passages([text.encode()]).instances, strict=True
    ):
        passage_text = "".join(f"{word} " for word in words)
        assert features[1] ** 2 == pytest.approx(
            sum(char in "aeiou" for char in passage_text) / len(passage_text)
        )
        assert features[14] ** 2 == pytest.approx(
            sum(len(word) == 2 for word in words) / len(words)
        )
        repeat_counts = [
            sum(word == next_word for word, next_word in zip(words, words[1:])),
            sum(words.count(word) > 1 for word in words),
            sum(
                trigram_counts[tuple(all_words[i : i + 3])] > 1
                for i in range(offset, offset + len(words))
            ),
        ]
        log_lengths = [math.log1p(len(all_words)), math.log1p(len(words))]
        assert features[-5:] == pytest.approx(
            [*(count / len(words) for count in repeat_counts), *log_lengths]
        )
        offset += len(words)


def test_bag_scores_match_published_gated_attention_formulas():
    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    texts = [example(doc_id)[1].encode() for doc_id in range(12)]
    model = GatedAttention.fit(encode_passages(texts), np.arange(12) % 3 > 0, steps=30)
    weights = model.weights
    for text, score in zip(texts, model.predict(encode_passages(texts))[0]):
        pooled, total = 0, 0
        for instance in encode_passages([text]).instances:
            encoded = np.tanh(
                (instance - model.centre) / model.scale @ weights["encoder"]
                + weights["shift"]
            )
            gated = np.tanh(encoded @ weights["content"]) * sigmoid(
                encoded @ weights["gate"]
            )
            attention = math.exp(gated @ weights["attention"] + instance[-1])
            pooled = pooled + attention * encoded
            total = total + attention
        assert score == pytest.approx(
            sigmoid(pooled / total @ weights["output"] + weights["bias"][0])
        )
