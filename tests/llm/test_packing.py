from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from reviewtide.llm.packing import (
    Segment,
    SequenceLimits,
    fill_sequences,
    pack_examples,
)
from reviewtide.llm.tokenizing import Encoder, read_tokenizer
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, edge_case_documents, generate_prose

TOKENIZER = Tokenizer.from_str(read_tokenizer())
ENCODER = Encoder(Tokenizer.from_str(read_tokenizer()))
PARTS = [
    "a",
    "Word",
    "'s",
    "'",
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    " ",
    "\u0085",
    " ",
    "é",
    "漢",
    "1",
    ".",
    "<|endoftext|>",
]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def check_sequences(segments, limits):
    """Assert that every sequence is contiguous and within the limits, and return the sequence lengths."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        assert segment.length == len(segment.ids) // 4 > 0
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        usage = [
            sum(segment.length for segment in sequence),
            len(sequence),
            sum(segment.loss_tokens for segment in sequence),
        ]
        assert all(usage <= limits.vector())
    return [
        sum(segment.length for segment in sequence) for sequence in sequences.values()
    ]


def placed_tokens(segments):
    return Counter(
        (segment.doc_id, segment.doc_tokens, segment.start + offset, token)
        for segment in segments
        for offset, token in enumerate(np.frombuffer(segment.ids, "<u4").tolist())
    )


def expected_tokens(examples):
    return Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in examples
        for position, token in enumerate(ids)
    )


@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=25).map("".join), max_size=4))
@settings(max_examples=500, deadline=None)
def test_per_word_encoding_matches_tokenizer_ids(texts):
    assert [
        ids.tolist() for ids in ENCODER.encode([text.encode() for text in texts])
    ] == list(map(ids_of, texts))


def test_encodes_full_text_when_normalizer_spans_words():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.normalizer = normalizers.Replace("new york", "NYC")
    assert Encoder(tokenizer).encode([b"in new york"])[0].tolist() == ids_of("in NYC")


def test_packs_every_token_once_with_little_padding(spark):
    documents = [
        *edge_case_documents(),
        *[(100 + seed, generate_prose(seed, 20 + 7 * seed)) for seed in range(150)],
    ]
    df = corpora.with_conflicting_columns(make_documents_df(spark, documents))
    segments = pack_examples(df, max_padding=8, pool_size=16).collect()
    assert placed_tokens(segments) == expected_tokens(
        (doc_id, [*ids_of(text), 0]) for doc_id, text in documents
    )
    assert (
        sum(length < 1024 - 8 for length in check_sequences(segments, SequenceLimits()))
        <= 8
    )


def test_splits_equal_length_texts_only_when_max_padding_is_set(spark):
    df = make_documents_df(spark, [(doc_id, " word" * 599) for doc_id in range(100)], 1)
    assert check_sequences(pack_examples(df).collect(), SequenceLimits()) == [600] * 100
    assert (
        len(
            check_sequences(
                pack_examples(df, max_padding=8).collect(), SequenceLimits()
            )
        )
        == 59
    )


def test_instruction_packing_respects_token_segment_and_loss_limits(spark):
    # Synthetic prompt/answer lengths: long/short, short/long, tiny, plus one oversized prompt and one oversized answer.
    sizes = [(60, 3), (3, 30), (1, 1)] * 30 + [(400, 2), (2, 400)]
    examples = [
        (i, generate_prose(i, prompt_len), generate_prose(-i, answer_len))
        for i, (prompt_len, answer_len) in enumerate(sizes)
    ]
    examples.append((None, None, None))
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=96)
    df = spark.createDataFrame(
        examples, "doc_id long, request string, text string"
    ).coalesce(1)
    segments = pack_examples(df, limits, prompt="request").collect()

    check_sequences(segments, limits)
    tokenized = [
        (doc_id, [*ids_of(request), *ids_of(text), 0])
        for doc_id, request, text in examples
    ]
    assert placed_tokens(segments) == expected_tokens(tokenized)
    assert sum(segment.loss_tokens for segment in segments) == sum(
        len(ids_of(text)) + 1 for *_, text in examples
    )
    assert {segment.doc_id for segment in segments if segment.start} == {90, 91}


def test_dot_product_heuristic_pairs_long_prompts_with_long_answers():
    pool = [
        Segment(doc_id, 50, 0, np.zeros(50), loss_tokens)
        for doc_id, loss_tokens in enumerate([45] * 10 + [5] * 10)
    ]
    sequences = fill_sequences(pool, np.array([100, 8, 50]))
    assert [[segment.doc_id for segment in sequence] for sequence in sequences] == [
        [i, i + 10] for i in range(10)
    ]


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert pack_examples(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        pack_examples(make_documents_df(spark, []), SequenceLimits(loss_tokens=0))


def reference_packing(demands, limits):
    """Return the example indices in each sequence, packing greedily with a full scan at every step."""
    pending, sequences = dict(enumerate(demands)), []
    while pending:
        capacity = list(limits)
        sequences.append([])
        while candidates := [
            i for i, demand in pending.items() if all(map(int.__le__, demand, capacity))
        ]:
            best = max(
                candidates,
                key=lambda i: sum(
                    a * b / c**2 for a, b, c in zip(pending[i], capacity, limits)
                ),
            )
            capacity = [
                available - required
                for available, required in zip(capacity, pending.pop(best))
            ]
            sequences[-1].append(best)
    return sequences


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 16)), max_size=40))
@settings(max_examples=200, deadline=None)
def test_packing_matches_greedy_reference(examples):
    demands = [
        (prompt_len + answer_len, 1, answer_len) for prompt_len, answer_len in examples
    ]
    pool = [
        Segment(doc_id, size, 0, np.zeros(size), loss_tokens)
        for doc_id, (size, _, loss_tokens) in enumerate(demands)
    ]
    actual = [
        [segment.doc_id for segment in sequence]
        for sequence in fill_sequences(pool, np.array([64, 4, 16]))
    ]
    assert actual == reference_packing(demands, (64, 4, 16))
