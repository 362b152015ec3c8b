"""Tests for language identification, using synthetic languages."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtide.llm import character_grams
from reviewtide.llm.character_grams import SparseRows, count_ngrams
from reviewtide.llm.ftrl import Ftrl, SparseWeights
from reviewtide.llm.jobs import language_predictions
from reviewtide.llm.language_id import identify_languages, train_language_identifier
from tests.llm import corpora

SYLLABLES = {
    "aa": "ka ki ku ta ti na ni ma ra".split(),
    "bb": "ka ki sch ung ei na en ä ß".split(),
    "cc": "ка ни то ст ов ая".split(),
    "rare": "ka eau ç é ou ti".split(),
}
BITS = 14


def generate_text(lang, seed, n_words):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


TRAINING_ROWS = [
    *[
        (lang, generate_text(lang, seed, 1 + seed % 12))
        for lang in ("aa", "bb", "cc")
        for seed in range(700)
    ],
    *[("rare", generate_text("rare", seed, 12)) for seed in range(30)],
    *[("aa", "ka ki")] * 1_000,
    *[(None, "unlabelled"), ("letterless", "12 34"), ("aa", None), ("aa", "")],
]


@pytest.fixture(scope="module")
def model(spark):
    train_df = corpora.with_conflicting_columns(
        spark.createDataFrame(TRAINING_ROWS, "lang string, text string")
    )
    return train_language_identifier(train_df, max_examples=600, feature_bits=BITS)


def reference_counts(text, bits):
    if not any(map(str.isalpha, text)):
        return Counter()
    words = regex.findall(r"[\p{L}\p{M}]+", text)
    normalized = "".join(character.lower()[0] for character in f" {' '.join(words)} ")
    counts = Counter()
    for ngram in (
        normalized[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(normalized) - size + 1)
    ):
        hash_value = 0
        for character in ngram:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            )
        counts[hash_value >> 32 - bits] += 1
    return counts


def as_dicts(rows):
    spans = map(slice, rows.first, rows.first[1:])
    return [
        dict(zip(rows.features[span].tolist(), rows.values[span].tolist()))
        for span in spans
    ]


@given(
    st.lists(st.text("aB İßя漢́🙂1.\n\x00", max_size=30), max_size=6),
    st.sampled_from([1, 2, 7, 1_000]),
    st.sampled_from([8, 31]),
)
@settings(max_examples=300, deadline=None)
def test_ngram_counts_match_reference_for_any_chunk_size(texts, chunk_size, bits):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(character_grams, "PIECE_CHARACTERS", chunk_size)
        actual = count_ngrams([text.encode() for text in texts], bits)
    assert as_dicts(actual) == [reference_counts(text, bits) for text in texts]


def test_vectors_are_tf_idf_over_all_labelled_documents(model):
    doc_counts = [
        counts
        for lang, text in TRAINING_ROWS
        if lang and (counts := reference_counts(text or "", BITS))
    ]
    doc_frequencies = Counter(feature for counts in doc_counts for feature in counts)
    text = "kaki kaki schung qqq"
    weights = {
        feature: (1 + math.log(count))
        * (1 + math.log((1 + len(doc_counts)) / (1 + doc_frequencies[feature])))
        for feature, count in reference_counts(text, BITS).items()
        if doc_frequencies[feature]
    }
    (actual,) = as_dicts(model.vectors([text.encode()]))
    expected = {
        feature: weight / math.hypot(*weights.values())
        for feature, weight in weights.items()
    }
    assert {
        feature: value for feature, value in actual.items() if value
    } == pytest.approx(expected, rel=1e-5)


def test_ftrl_matches_published_update_rule():
    rng = random.Random(0)
    learner = Ftrl(alpha=0.5, beta=1, l1=0.4, l2=0.1)
    state = np.zeros((2, 10, 3))
    z = Counter()
    n = Counter()

    def compute_weight(key):
        if abs(z[key]) <= learner.l1:
            return 0.0
        denominator = (learner.beta + math.sqrt(n[key])) / learner.alpha + learner.l2
        return -(z[key] - math.copysign(learner.l1, z[key])) / denominator

    for _ in range(60):
        example, label = {
            feature: rng.random() for feature in sorted(rng.sample(range(10), 3))
        }, rng.randrange(3)
        rows = SparseRows(
            np.array([0, 3]), np.array(list(example)), np.array(list(example.values()))
        )
        logits = [
            sum(
                value * compute_weight((feature, class_id))
                for feature, value in example.items()
            )
            for class_id in range(3)
        ]
        assert SparseWeights(learner.weights(state)).logits(rows)[0] == pytest.approx(
            logits
        )
        learner.learn(state, rows, np.array([label]))
        for key in (
            (feature, class_id) for feature in example for class_id in range(3)
        ):
            probability = math.exp(logits[key[1]]) / sum(map(math.exp, logits))
            gradient = (probability - (key[1] == label)) * example[key[0]]
            sigma = (
                math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
            ) / learner.alpha
            z[key] += gradient - sigma * compute_weight(key)
            n[key] += gradient**2
    assert 0 < len(SparseWeights(learner.weights(state))) < 30


def evaluate_model(model, langs, lengths):
    rows = [
        (lang, generate_text(lang, -seed, lengths[seed % len(lengths)]))
        for lang in langs
        for seed in range(1, 601)
    ]
    predictions = model.identify([text.encode() for _, text in rows]).to_pylist()
    return np.array(
        [
            (pred["lang_pred"] == lang, pred["score"])
            for (lang, _), pred in zip(rows, predictions)
        ]
    ).T


def test_classifies_unseen_texts_including_rare_language(model):
    assert model.languages == list(SYLLABLES)
    assert all(
        evaluate_model(model, [lang], [12])[0].mean() > 0.98 for lang in SYLLABLES
    )


def test_confidence_scores_are_calibrated(model):
    is_correct, scores = evaluate_model(model, ["aa", "bb", "cc"], range(1, 13))
    assert model.temperature != 1 and abs(scores.mean() - is_correct.mean()) < 0.02
    assert scores[is_correct == 0].mean() < 0.9 < scores[is_correct == 1].mean()


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    digit_prefixed_text = "1234 " * 200_000 + generate_text("cc", 0, 9)
    documents = [
        *corpora.edge_case_documents(),
        (20, digit_prefixed_text),
        (21, "12 ?! 🙂 ́"),
        (22, generate_text("bb", 0, 100_000)),
    ]
    result_df = identify_languages(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, documents)),
        model,
    ).cache()
    rows = result_df.select("doc_id", "text", "lang_pred", "score").collect()
    assert corpora.sorted_rows(row[:2] for row in rows) == corpora.sorted_rows(
        documents
    )
    for row in rows:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
        (expected,) = model.identify([(row.text or "").encode()]).to_pylist()
        assert 0 <= row.score <= 1 and (row.lang_pred, row.score) == (
            expected["lang_pred"],
            pytest.approx(expected["score"]),
        )
    assert {row.doc_id: row.lang_pred for row in rows}.items() >= {
        20: "cc",
        21: "und",
        22: "bb",
    }.items()
    corpora.assert_columns_preserved(result_df, {"score"})
    assert (
        identify_languages(corpora.make_documents_df(spark, []), model).collect() == []
    )


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], ("und", 0)),
        ([("aa", "word")], ("aa", 1)),
        ([("bb", "word"), ("aa", "word")], ("aa", 0.5)),
    ],
)
def test_handles_empty_training_set_single_language_and_tie(spark, training, expected):
    model = train_language_identifier(
        spark.createDataFrame(training, "lang string, text string"), epochs=1
    )
    assert (
        identify_languages(
            corpora.make_documents_df(spark, [(1, "word")]), model
        ).first()[2:]
        == expected
    )


def test_job_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )
