"""Tests for toxicity scoring and deobfuscation. All insults and their obfuscated forms are synthetic test data."""

import math
import pickle
import random
import re
import string
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from reviewtide.llm.deobfuscation import (
    HOMOGLYPHS,
    SEPARATORS,
    Deobfuscator,
    deobfuscate_texts,
)
from reviewtide.llm.toxicity import score_toxicity, train_toxicity
from reviewtide.llm.viterbi import ViterbiDecoder
from reviewtide.llm.words import hash_spans
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, edge_case_documents, generate_prose

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d,": "stupid,",
    "st*pid": "stupid",
    "L0S3R!": "loser!",
    "i d i o t": "idiot",
    "l o s e r,": "loser,",
    "s.t.u.p.i.d": "stupid",
    "w-0-r-t-h-l-e-s-s": "worthless",
    "stuuuupid": "stupid",
    "stuupid": "stupid",
    "worthlessssss": "worthless",
    "l 0 0 0 s 3 r": "loser",
}


def example(doc_id):
    rng = random.Random(doc_id)
    words = generate_prose(doc_id, 30 + doc_id % 90).split()
    if doc_id % 4 == 0:
        for _ in range(2):
            words.insert(
                rng.randrange(len(words)),
                rng.choice([*INSULTS, f"grubwy{generate_prose(rng.random(), 1)}"]),
            )
    return doc_id, " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 700)]
    edge_case_labels = [
        (100, 1),
        (101, 1),
        (102, None),
        (None, 1),
        (1, 0),
        (6, 0),
        (7, 0),
        (9_999, 1),
        (103, 7),
    ]
    documents_df = corpora.with_conflicting_columns(
        make_documents_df(
            spark, [*map(example, range(100, 700)), *edge_case_documents()]
        )
    )
    return train_toxicity(
        documents_df, make_labels_df(spark, labels + edge_case_labels)
    )


@pytest.mark.parametrize("written", OBFUSCATIONS)
def test_restores_obfuscated_words(model, written):
    assert model.restorer.restore([f"Mare {written} tola".encode()]) == [
        f"mare {OBFUSCATIONS[written]} tola".encode()
    ]


def test_long_words_are_fully_decoded_and_not_cached(model):
    long_words = [f"{i}-{'1d10t,' * 300}".encode() for i in range(5)]
    size_before = len(pickle.dumps(model.restorer))
    assert all(
        text.count(b"idiot") == 300 for text in model.restorer.restore(long_words)
    )
    assert len(pickle.dumps(model.restorer)) == size_before


def test_plain_text_only_has_case_and_whitespace_normalised(spark, model):
    texts = [
        generate_prose(1, 300),
        "In 2024, worthless!  Ünï\n漢字 3.14 (ma-re)",
        "",
        None,
    ]
    restored = deobfuscate_texts(
        make_documents_df(spark, list(enumerate(texts))), model.restorer
    ).collect()
    assert {row.doc_id: row.restored_text for row in restored} == {
        doc_id: " ".join((text or "").lower().split())
        for doc_id, text in enumerate(texts)
    }


def reference_lattice(word):
    """Yield each character's candidate arcs as (output text, model symbol or None if deleted, penalty)."""
    padded = f"  {word}  "
    for i, char in enumerate(word):
        second_prev, prev_char, _, next_char, second_next = padded[i : i + 5]
        symbol = 27 if char > "\x7f" else string.ascii_lowercase.find(char) + 1
        penalise_literal = char in HOMOGLYPHS and (char.isdigit() or next_char != " ")
        arcs = [(char, symbol, 4.0 if penalise_literal else 0.0)]
        arcs += [
            (letter, ord(letter) - ord("a") + 1, 2.0)
            for letter in HOMOGLYPHS.get(char, "")
        ]
        if char in SEPARATORS:
            arcs.append(
                (
                    "",
                    None,
                    5.0 if second_prev.isalnum() or second_next.isalnum() else 0.5,
                )
            )
        if char == prev_char:
            arcs.append(("", None, 1.0 if char in (second_prev, next_char) else 6.0))
        elif char == second_prev and char.isalnum() and not prev_char.isalnum():
            arcs.append(("", None, 1.0))
        yield arcs


def reference_cost(costs, word, target=None):
    """Return the minimum path cost without pruning. If ``target`` is given, consider only paths that decode to it."""
    best_costs = {(0, 0): 0.0}
    for arcs in [*reference_lattice(word), [("", 0, 0.0)]]:
        next_costs = {}
        for ((context, offset), cost), (output, symbol, penalty) in product(
            best_costs.items(), arcs
        ):
            if target is None or target.startswith(output, offset):
                if symbol is not None:
                    ngram_index = context * 28 + symbol
                    context, cost = (
                        ngram_index % 28**3 if symbol else 0
                    ), cost + costs[ngram_index]
                state = context, 0 if target is None else offset + len(output)
                next_costs[state] = min(cost + penalty, next_costs.get(state, math.inf))
        best_costs = next_costs
    return min(
        cost for (_, offset), cost in best_costs.items() if offset == len(target or "")
    )


def test_batch_decoding_is_optimal_and_matches_single_word_decoding(model):
    rng = random.Random(0)
    costs = model.restorer._costs.tolist()
    alphabets = [
        "0123456789abcdef",
        "stupid*1$.-",
        "ao0*|+é漢\0",
        string.ascii_lowercase + string.punctuation,
    ]
    words = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 25)))
        for alphabet in alphabets * 100
    ]
    words += [
        f"st{run}pid"
        for run in ("*" * 70, "u" * 1_100, "-" * 400, "*+" * 30, "u." * 60)
    ]
    words += [
        "".join(rng.choices(alphabet, k=1_100))
        for alphabet in (alphabets[0], string.digits)
    ]
    for word, decoded in zip(
        words, model.restorer.decode([word.encode() for word in words]), strict=True
    ):
        assert reference_cost(costs, word, decoded.decode()) == pytest.approx(
            reference_cost(costs, word), abs=1e-3
        )
        assert model.restorer.decode([word.encode()]) == [decoded]
    assert model.restorer.decode([]) == []


@pytest.mark.parametrize("unit", ["*", "u", "-", "*+"])
def test_viterbi_step_count_does_not_grow_with_run_length(model, monkeypatch, unit):
    steps = []
    original_advance = ViterbiDecoder._advance
    monkeypatch.setattr(
        ViterbiDecoder,
        "_advance",
        lambda *args: steps.append(1) or original_advance(*args),
    )

    def count_steps(length):
        steps.clear()
        model.restorer.decode([f"st{unit * length}pid".encode()])
        return len(steps)

    assert 0 < count_steps(100_000) == count_steps(1_000) < 500


@pytest.mark.parametrize("written", ["1d1*t", "l.0$3rr", "m4|33.", "7e-5t!"])
def test_viterbi_finds_minimum_cost_path(model, written):
    costs, best_costs = model.restorer._costs, {}
    for path in product(*reference_lattice(written)):
        context = 0
        total = sum(penalty for *_, penalty in path)
        for symbol in [*(symbol for _, symbol, _ in path if symbol is not None), 0]:
            total += costs[context * 28 + symbol]
            context = (context * 28 + symbol) % 28**3 if symbol else 0
        candidate = "".join(output for output, *_ in path)
        best_costs[candidate] = min(total, best_costs.get(candidate, math.inf))
    (actual,) = model.restorer.decode([written.encode()])
    assert best_costs[actual.decode()] == pytest.approx(
        min(best_costs.values()), abs=1e-3
    )


def test_classifies_held_out_documents(spark, model):
    scored = score_toxicity(
        make_documents_df(spark, list(map(example, range(1_000, 1_400)))), model
    ).collect()
    assert sum(row.predicted == (row.doc_id % 4 == 0) for row in scored) >= 396


def test_detects_obfuscated_insult_in_long_text(model):
    filler = generate_prose(7, 20_000)
    assert model.score([filler.encode()])[0] < 0.2
    assert (
        min(
            model.score(
                [f"{filler} {obfuscated} tola".encode() for obfuscated in OBFUSCATIONS]
            )
        )
        > 0.5
    )


def with_cues(model, weights):
    """Return a copy of the model with the given cues. A trailing space marks a whole word; other cues are prefixes."""
    hashes = np.array(
        [
            hash_spans(cue.encode(), np.array([0]), np.array([len(cue)]))[0]
            for cue in weights
        ]
    )
    order = np.argsort(hashes.view(np.int64))
    return replace(
        model,
        cues=hashes.view(np.int64)[order],
        weights=np.array(list(weights.values()))[order],
    )


def test_document_score_is_max_passage_score(model):
    weights = {"ma ": 0.02, "lali": 0.3, "idiot ": 1.5, "idio": 0.25}
    texts = [
        b"",
        *[example(doc_id)[1].encode() for doc_id in range(8)],
        generate_prose(1, 3_000).encode(),
        b"ma " * 201,
    ]
    for text, score in zip(
        model.restorer.restore(texts), with_cues(model, weights).score(texts)
    ):
        words = re.findall("[a-z0-9]+", text.decode())
        word_weights = [
            sum(weight for cue, weight in weights.items() if f"{word} ".startswith(cue))
            for word in words
        ]
        max_weight = max(
            (
                sum(word_weights[i : i + model.passage_words])
                for i in range(len(word_weights))
            ),
            default=0,
        )
        assert score == pytest.approx(1 - math.exp(-model.base - max_weight))


def test_long_document_is_flagged_by_one_insult_but_not_by_many_weak_cues(model):
    long_text = generate_prose(3, 300_000)
    texts = [
        long_text.encode(),
        f"{long_text[:500_000]} 1d10t {long_text[500_000:]}".encode(),
    ]
    clean_score, toxic_score = with_cues(model, {"ma ": 0.02, "idiot ": 1.5}).score(
        texts
    )
    assert long_text.count(" ma ") > 1_000 and clean_score < 0.5 < toxic_score


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    result_df = score_toxicity(
        corpora.with_conflicting_columns(
            make_documents_df(spark, edge_case_documents())
        ),
        model,
    ).cache()
    rows = result_df.select("doc_id", "score", "predicted").collect()
    assert len(rows) == len(edge_case_documents()) and all(
        0 <= row.score < 0.5 and row.predicted == 0 for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    corpora.assert_columns_preserved(result_df, {"score", "predicted"})


@pytest.mark.parametrize("known", [[], [(104, 0)], [(104, 1)]])
def test_trains_with_zero_or_one_label(spark, known):
    documents_df = make_documents_df(spark, [example(104)] if known else [])
    trained = train_toxicity(documents_df, make_labels_df(spark, known))
    assert 0 <= trained.score([b"anything"])[0] <= (0.1 if known != [(104, 1)] else 1)
    assert score_toxicity(make_documents_df(spark, []), trained).collect() == []


def test_character_model_does_not_learn_obfuscated_spellings(spark):
    deobfuscator = Deobfuscator.fit(
        make_documents_df(
            spark, [(1, "stupid " * 50 + "stuuupid s t u p i d 5tupid " * 500)]
        )
    )
    assert deobfuscator.restore([b"stuuupid s t u p i d 5tupid"]) == [
        b"stupid stupid stupid"
    ]
