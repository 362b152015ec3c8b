import math
import pickle
import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtide.llm import elias_fano, language_model
from reviewtide.llm.array_files import memory_map_arrays, write_arrays
from reviewtide.llm.language_model import score_texts, train_language_model
from reviewtide.llm.trigram_trie import TrigramTrie, build_trie
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, edge_case_documents

END_TOKEN = " end"


def tokenize(text):
    return [*corpora.split_words(corpora.lower(text)), END_TOKEN]


def extract_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *tokenize(text)]
    return zip(tokens, tokens[1:], tokens[2:])


def reference_kneser_ney(trigram_counts, unigram_prob):
    """Return a dictionary-based Kneser-Ney function for P(word | previous two words)."""

    def smooth(counts, lower_order_prob):
        count_of_counts = Counter(counts.values())
        discount = min(
            max(
                count_of_counts[1]
                / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                0.5,
            ),
            0.98,
        )
        context_totals = Counter()
        successor_counts = Counter(ngram[:-1] for ngram in counts)
        for ngram, count in counts.items():
            context_totals[ngram[:-1]] += count

        def probability(*ngram):
            if ngram[:-1] not in context_totals:
                return lower_order_prob(*ngram[1:])
            backoff_mass = (
                discount * successor_counts[ngram[:-1]] * lower_order_prob(*ngram[1:])
            )
            return (max(counts[ngram] - discount, 0) + backoff_mass) / context_totals[
                ngram[:-1]
            ]

        return probability

    return smooth(
        trigram_counts,
        smooth(Counter(ngram[1:] for ngram in trigram_counts), unigram_prob),
    )


def count_populated_shards(model):
    paths = [
        f"{model.vocabulary.folder}/trigrams-{shard}.arrow"
        for shard in range(model.sharding.n_shards)
    ]
    return sum("trigram_ids" in memory_map_arrays(path) for path in paths)


def generate_markov_text(seed, length):
    """Generate text from a noisy second-order Markov chain, heavily skewed towards one fixed bigram."""
    rng, words = random.Random(seed), [0, 1]
    while len(words) < length:
        next_word = (
            (3 * words[-1] + words[-2]) % 40
            if rng.random() < 0.8
            else rng.randrange(40)
        )
        words += [0, 1, next_word] if rng.random() < 0.3 else [next_word]
    return " ".join(f"w{word}" for word in words)


@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**40), min_size=1, max_size=80),
    st.lists(st.integers(0, 2**45)),
)
@settings(max_examples=300, deadline=None)
def test_elias_fano_lookup_and_search_match_uncompressed_array(gaps, extra_targets):
    values = np.cumsum(gaps)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    targets = np.array(
        [*values, *(values + 1), *np.maximum(values - 1, 0), *extra_targets]
    )
    indices, is_match = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_memory_mapped_trie_is_compact_and_returns_normalized_kneser_ney_probabilities(
    tmp_path,
):
    def uniform_prob(ids):
        return np.full(len(ids), 1 / 300)

    words = np.random.default_rng(0).zipf(1.3, 30_000) % 290
    counts = Counter(zip(words.tolist(), words[1:].tolist(), words[2:].tolist()))
    path = f"file:{tmp_path}/a trie"
    write_arrays(
        path,
        build_trie(
            *np.array(list(counts)).T, np.array(list(counts.values())), uniform_prob
        ),
    )
    arrays = memory_map_arrays(path)
    assert sum(array.nbytes for array in arrays.values()) < 6 * len(counts)
    assert not any(array.flags.owndata for array in arrays.values())

    reference = reference_kneser_ney(counts, lambda word: 1 / 300)
    trie = TrigramTrie(arrays)
    word_ids = np.arange(300)
    for first, second in [(1, 1), (2, 1), (17, 5), (299, 1), (1, 299), (289, 289)]:
        scores = trie.score(
            np.full(300, first), np.full(300, second), word_ids, uniform_prob
        )
        assert scores == pytest.approx(
            [math.log10(reference(first, second, word)) for word in range(300)],
            abs=0.03,
        )
        assert (10**scores).sum() == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize(
    "options",
    [{}, {"common_words": 0}, {"common_words": 9, "shard_tokens": 900, "fan_out": 4}],
)
def test_edge_case_scores_match_reference_model(spark, options):
    documents = [
        *edge_case_documents(),
        *[(100 + seed, generate_markov_text(seed, 50)) for seed in range(30)],
    ]
    training = documents[4:-10]
    counts = Counter(token for _, text in training for token in tokenize(text))
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    reference = reference_kneser_ney(
        Counter(ngram for _, text in training for ngram in extract_trigrams(text)),
        lambda word: (counts[word] + 0.1) / total,
    )
    model = train_language_model(make_documents_df(spark, training), **options)
    assert (model.vocabulary.n_tokens, model.vocabulary.n_distinct) == (
        sum(counts.values()),
        len(counts),
    )

    result_df = score_texts(
        corpora.with_conflicting_columns(make_documents_df(spark, documents)), model
    ).cache()
    rows = result_df.select(
        "doc_id", "text", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(documents)
    for row in rows:
        tokens = tokenize(row.text)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        )
        expected = sum(
            math.log10(reference(*ngram)) for ngram in extract_trigrams(row.text)
        )
        assert row.score == pytest.approx(expected, abs=0.02 * len(tokens) + 0.02)
    corpora.assert_columns_preserved(result_df, {"score"})


def test_sharded_model_with_skewed_contexts_beats_unigram_baseline_on_unseen_texts(
    spark,
):
    train_df = make_documents_df(
        spark, [(seed, generate_markov_text(seed, 300)) for seed in range(400)]
    )
    unseen_df = make_documents_df(
        spark, [(seed, generate_markov_text(seed, 300)) for seed in range(1_000, 1_040)]
    )
    unsharded = train_language_model(train_df)
    sharded = train_language_model(train_df, shard_tokens=20_000)
    assert (
        count_populated_shards(unsharded) == 1
        and count_populated_shards(sharded) > 4
        and len(sharded.smoothing.words.keys) > 0
    )

    def score_per_token(model, passes):
        totals = (
            score_texts(unseen_df, model, passes)
            .groupBy()
            .sum("n_tokens", "base_score", "score")
            .first()
        )
        return totals[1] / totals[0], totals[2] / totals[0]

    base_score, score = score_per_token(sharded, 3)
    assert score > base_score + 0.3
    assert score == pytest.approx(score_per_token(unsharded, 1)[1], abs=0.08)


@pytest.mark.parametrize(
    "sharding",
    [
        {"shard_tokens": 40},
        {"shard_tokens": 1_200},
        {"shard_tokens": 40, "common_words": 6, "fan_out": 5},
    ],
)
def test_sharded_scores_match_unsharded_and_reference_models(spark, sharding):
    # Synthetic texts. "always" is frequent but has only one successor, so most of its slices are empty.
    training = [
        *[generate_markov_text(seed, 12) for seed in range(200)],
        *["always this"] * 200,
        "",
        None,
    ]
    unseen = [
        *[generate_markov_text(seed, 6) for seed in range(900, 930)],
        *[f"always w{word}" for word in range(20)],
        "new w0 w1",
    ]
    counts = Counter(token for text in training for token in tokenize(text))
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    reference = reference_kneser_ney(
        Counter(ngram for text in training for ngram in extract_trigrams(text)),
        lambda word: (counts[word] + 0.1) / total,
    )
    texts = [*training[:30], *training[-3:], *unseen]

    def train_and_score(**options):
        model = train_language_model(
            make_documents_df(spark, list(enumerate(training))), **options
        )
        rows = (
            score_texts(
                make_documents_df(spark, list(enumerate(texts))), model, passes=1
            )
            .orderBy("doc_id")
            .collect()
        )
        return [row.score for row in rows]

    for text, sharded, unsharded in zip(
        texts, train_and_score(**sharding), train_and_score(), strict=True
    ):
        tolerance = 0.01 * len(tokenize(text)) + 0.01
        assert sharded == pytest.approx(unsharded, abs=tolerance)
        assert sharded == pytest.approx(
            sum(math.log10(reference(*ngram)) for ngram in extract_trigrams(text)),
            abs=tolerance,
        )


def test_broadcast_model_stays_small_as_vocabulary_grows(spark):
    def measure_model_bytes(n_texts):
        texts = [
            (
                seed,
                f"{generate_markov_text(seed, 8)} "
                + " ".join(f"u{seed}x{n}" for n in range(8)),
            )
            for seed in range(n_texts)
        ]
        model = train_language_model(
            make_documents_df(spark, texts), shard_tokens=400, common_words=10
        )
        assert (
            model.vocabulary.n_distinct > 8 * n_texts
            and len(model.smoothing.words.keys) <= 11
        )
        assert (
            len(memory_map_arrays(f"{model.vocabulary.folder}/words-0.arrow")["hashes"])
            <= 11
        )
        return len(pickle.dumps(model))

    assert measure_model_bytes(2_000) < 1.5 * measure_model_bytes(100)


def test_shuffle_payload_count_and_size_stay_bounded_as_shard_count_grows(spark):
    words = np.random.default_rng(0).zipf(1.2, 200_000) % 20_000
    text = " ".join(f"w{word}" for word in words)
    model = train_language_model(make_documents_df(spark, [(0, text)]))

    def measure_payload_bytes(n_shards):
        sharding = replace(model.sharding, n_shards=n_shards, quota=100, fan_out=200)
        broadcast_stub = SimpleNamespace(value=replace(model, sharding=sharding))
        batch = pa.record_batch({"text": [text.encode()]})
        (payloads,) = language_model._build_training_payloads(
            broadcast_stub, sharding.spans[0], [batch]
        )
        assert payloads.num_rows <= 200
        return payloads.nbytes

    assert max(
        measure_payload_bytes(20_000), measure_payload_bytes(2_000_000)
    ) < 1.1 * measure_payload_bytes(200)


def test_64_bit_ids_score_the_same_as_32_bit_ids(spark, monkeypatch):
    documents_df = make_documents_df(
        spark, [(seed, generate_markov_text(seed, 30)) for seed in range(60)]
    )

    def train_and_score(id_bytes):
        model = train_language_model(
            documents_df.filter("doc_id < 50"), shard_tokens=400
        )
        assert model.vocabulary.id_bytes == id_bytes and (
            model.vocabulary.end >= 1 << 32
        ) == (id_bytes > 4)
        return [
            row.score
            for row in score_texts(documents_df, model, passes=1)
            .orderBy("doc_id")
            .collect()
        ]

    scores_32_bit = train_and_score(4)
    # Force enough partitions that this small vocabulary gets IDs as large as a 100-billion-word vocabulary would.
    monkeypatch.setattr(language_model, "_WORDS_PER_PART", Fraction(1, 1 << 30))
    assert train_and_score(8) == pytest.approx(scores_32_bit, abs=0.1)


def test_trie_scores_are_unchanged_when_ids_are_too_wide_for_packed_key():
    words = np.random.default_rng(0).integers(1, 40, 3_000)
    trigrams = np.stack([words[:-2], words[1:-1], words[2:]])
    trigrams[2, 0] = 40

    def build_and_score(ids):
        def uniform_prob(word_ids):
            return np.full(len(word_ids), 1 / 40)

        return TrigramTrie(build_trie(*ids, np.ones(ids.shape[1]), uniform_prob)).score(
            *ids, uniform_prob
        )

    assert (
        build_and_score(np.where(trigrams == 40, 1 << 53, trigrams)).tolist()
        == build_and_score(trigrams).tolist()
    )


def test_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []))
    (row,) = score_texts(make_documents_df(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert score_texts(make_documents_df(spark, []), model).collect() == []
