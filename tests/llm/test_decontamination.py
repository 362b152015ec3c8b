import pickle
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtide.llm.decontamination import find_contamination
from reviewtide.llm.words import Words
from reviewtide.llm.wu_manber import WuManberMatcher
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents_df,
    sorted_rows,
    edge_case_documents,
    generate_prose,
)

BENCHMARK_ITEMS = [
    (2, generate_prose(20, 40)),
    (2, generate_prose(20, 40)),
    (10, generate_prose(20, 40)[30:]),
    (3, "Only FIVE words, no more!"),
    (4, "漢字"),
    (5, None),
    (6, " ... "),
    (None, generate_prose(21, 13)),
    (7, "same " * 13),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.lower(text))


def reference_contamination(doc_id, text):
    words = tokenize(text)
    hit_indices = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize(item_text)
        n = min(len(item_words), 13)
        ngrams = (
            {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
            if item_words
            else set()
        )
        first_words = {ngram[0] for ngram in ngrams}
        for start, word in enumerate(words):
            if word in first_words and tuple(words[start : start + n]) in ngrams:
                hit_indices.update(range(start, start + n))
                item_ids |= {str(item_id)} - {"None"}
    return (
        doc_id,
        len(words),
        len(hit_indices),
        sorted(item_ids),
        bool(hit_indices) and 20 * len(hit_indices) >= len(words),
    )


@given(
    st.sets(
        st.lists(st.sampled_from("abc"), min_size=1, max_size=14).map(tuple), max_size=6
    ),
    st.lists(st.lists(st.sampled_from("abc"), max_size=40), max_size=4),
    st.integers(1, 40),
)
@settings(max_examples=200, deadline=None)
def test_wu_manber_matches_brute_force_search(patterns, texts, repeats):
    patterns, texts = sorted(patterns), [text * repeats for text in texts]
    words = Words([" ".join(text).encode() for text in texts])
    pattern_words = Words([" ".join(pattern).encode() for pattern in patterns])
    starts, pattern_ids = WuManberMatcher(
        pattern_words, pattern_words.first[:-1], pattern_words.counts
    ).find(words)
    expected = [
        (words.first[text_index] + start, pattern_id)
        for text_index, text in enumerate(texts)
        for start in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if tuple(text[start : start + len(pattern)]) == pattern
    ]
    assert sorted(zip(starts, pattern_ids)) == expected


@pytest.mark.parametrize("benchmark_bytes", [1 << 20, 150])
def test_hits_match_reference_regardless_of_benchmark_sharding(spark, benchmark_bytes):
    passage = generate_prose(20, 40).split()
    documents = [
        *edge_case_documents(),
        (20, "--".join(passage).upper()),
        (21, " ".join(passage[:12])),
        (22, " ".join(passage[12:24])),
        (23, f"{generate_prose(30, 95)} only five words no more"),
        (24, f"{generate_prose(30, 96)} only five words no more"),
        (
            25,
            f"{generate_prose(21, 13)} {' '.join(passage[:14])} gap only five\nwords no more only five words",
        ),
    ]
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    documents_df = corpora.with_conflicting_columns(make_documents_df(spark, documents))
    result_df = find_contamination(
        documents_df, benchmark_df, benchmark_bytes=benchmark_bytes
    ).cache()
    actual = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        reference_contamination(*row) for row in documents
    )
    assert [
        row.contaminated
        for row in sorted(row for row in actual if row.doc_id in (23, 24))
    ] == [True, False]
    assert list(map(tuple, result_df.filter("doc_id = 25").first().hit_spans)) == [
        (0, 27),
        (28, 33),
    ]
    corpora.assert_columns_preserved(result_df, {"n_words", "contaminated"})


def test_shared_ngram_reports_all_matching_items(spark):
    template = generate_prose(40, 13)
    items = [(i, f"{template} {generate_prose(i, 5)}") for i in range(300)] + [
        (300, "a b"),
        (301, "A, b!"),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    actual = (
        find_contamination(
            make_documents_df(spark, [(1, template), (2, "b a b")]), benchmark_df
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_hit, row.item_ids) for row in actual] == [
        (13, sorted(map(str, range(300)))),
        (2, ["300", "301"]),
    ]


def test_additional_shards_materialize_hits_but_not_the_corpus(spark):
    documents = [
        (1, BENCHMARK_ITEMS[0][1]),
        *[(doc_id, generate_prose(doc_id, 2_000)) for doc_id in range(100, 200)],
    ]
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    result_df = find_contamination(
        make_documents_df(spark, documents), benchmark_df, benchmark_bytes=300
    )
    assert [row.doc_id for row in result_df.filter("contaminated").collect()] == [1]
    assert result_df.inputFiles()
    assert spark.read.parquet(*result_df.inputFiles()).count() <= 1


def test_serialized_matcher_size_is_small_multiple_of_input_size():
    words = Words([generate_prose(1, 50_000).encode()])
    starts = words.window_starts(13)
    assert len(
        pickle.dumps(WuManberMatcher(words, starts, np.full(len(starts), 13)))
    ) < 8 * len(words.data)


def test_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], "item_id long, text string")
    (row,) = find_contamination(
        make_documents_df(spark, [(1, "some words")]), empty_benchmark_df
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
    assert (
        find_contamination(make_documents_df(spark, []), empty_benchmark_df).collect()
        == []
    )
