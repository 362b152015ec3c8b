import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reviewtide.llm import substrings
from reviewtide.llm.hash_marks import SparseHashBitmap
from reviewtide.llm.substrings import remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents_df,
    sorted_rows,
    edge_case_documents,
    generate_prose,
    split_words,
)


def reference_deduplicate(documents, window_size=20):
    """Return (doc_id, n_words, n_removed, kept words) per row. Distinct texts with one ID must not share a window."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        kept_words = [word for i, word in enumerate(words) if i not in removed]
        results[doc_id, text] = (doc_id, len(words), len(removed), kept_words)
    return sorted_rows(results[row] for row in documents)


def collect_results(result_df):
    rows = result_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return sorted_rows((*row[:3], split_words(row.text)) for row in rows)


def generate_overlapping_texts(seed, count):
    """Generate documents mixing overlapping excerpts of one source, repeated phrases, boilerplate and unique prose."""
    rng = random.Random(seed)
    source = generate_prose(99, 600).split()

    def sample_fragment():
        start = rng.randrange(550)
        repeated = generate_prose(
            rng.random(), rng.randint(1, 25)
        ).split() * rng.randint(1, 30)
        boilerplate = "all rights are reserved by the owner of this page".split()
        unique = generate_prose(rng.random(), 12).split()
        return rng.choice(
            [
                source[start : start + rng.randint(15, 60)],
                repeated[:70],
                boilerplate,
                unique,
            ]
        )

    return [
        (100 + i, " ".join(word for _ in range(6) for word in sample_fragment()))
        for i in range(count)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = [*edge_case_documents(), *generate_overlapping_texts(0, 40)]
    result_df = remove_repeated_passages(
        corpora.with_conflicting_columns(make_documents_df(spark, documents))
    ).cache()
    assert collect_results(result_df) == reference_deduplicate(documents)
    corpora.assert_columns_preserved(result_df, {"n_words", "n_removed"})
    assert result_df.filter(col("text").isNull()).count() == 2


@pytest.mark.parametrize(
    ("size", "passes", "bucket_size"),
    [(20, 1, 2), (20, 2, 2_000), (3, 1, 5), (7, 2, 1)],
)
def test_results_are_independent_of_pass_count_and_bucket_size(
    spark, size, passes, bucket_size
):
    documents = generate_overlapping_texts(size + passes, 120)
    documents += documents[:10] * 2
    result_df = remove_repeated_passages(
        make_documents_df(spark, documents, 5), size, passes, bucket_size
    )
    assert collect_results(result_df) == reference_deduplicate(documents, size)


def test_splits_all_skewed_minimisers_with_undersized_bitmap(spark, monkeypatch):
    build_bitmap, captured = SparseHashBitmap.of, []

    def build_bitmap_spy(df, column, bits):
        captured.extend(
            [df.toArrow()[column].to_numpy(), build_bitmap(df, column, bits)]
        )
        return captured[-1]

    monkeypatch.setattr(substrings, "_CROWDED_BITS", 7)
    monkeypatch.setattr(SparseHashBitmap, "of", build_bitmap_spy)
    documents = generate_overlapping_texts(0, 120)
    assert collect_results(
        remove_repeated_passages(
            make_documents_df(spark, documents), passes=1, bucket_size=1
        )
    ) == reference_deduplicate(documents)
    skewed_keys, bitmap = captured
    assert (
        len(bitmap.words) == 2
        and len(skewed_keys) > 50
        and bitmap.may_hold(skewed_keys).all()
    )
    assert not bitmap.may_hold(skewed_keys + 1).all()


def test_bucket_can_span_multiple_batches():
    passage = generate_prose(1, 25).encode()
    rows = [
        (1, 1, passage),
        (1, 1, passage),
        (1, 2, b"other " * 25),
        (1, 3, passage),
        (2, 4, b"last " * 20),
    ]
    batches = [
        pa.record_batch(
            {"bucket": [bucket], "doc_order": [doc], "doc_variant": [0], "start": [0]}
        )
        .append_column("windows", [len(packed.split()) - 19])
        .append_column("periodic", [False])
        .append_column("packed", [packed])
        for bucket, doc, packed in rows
    ]
    spans = pa.Table.from_batches(
        substrings._find_duplicate_windows(20, iter(batches))
    ).to_pylist()
    assert {(span["doc_order"], span["start"], span["end"]) for span in spans} == {
        (2, 1, 25),
        (3, 0, 25),
    }


def test_preserves_whitespace_of_remaining_words(spark):
    passage = generate_prose(1, 30)
    result_df = remove_repeated_passages(
        make_documents_df(
            spark, [(1, f"  {passage} \n"), (2, f"Head\n\n{passage} tail\tend")]
        )
    )
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        1: f"  {passage} \n",
        2: "Head\n\ntail\tend",
    }


def test_deduplicates_passage_shared_by_texts_with_same_id(spark):
    result_df = remove_repeated_passages(
        make_documents_df(
            spark,
            [(1, f"a {generate_prose(1, 30)}"), (1, f"b {generate_prose(1, 30)}")],
        )
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 30]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
