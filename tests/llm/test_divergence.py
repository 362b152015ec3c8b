import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewtide.llm import divergence
from reviewtide.llm.divergence import audit_sources, shares
from reviewtide.llm.galloping import intersect
from reviewtide.llm.jobs import source_divergence
from reviewtide.stated_sql import load_reference_sql
from tests.llm import corpora
from tests.llm.corpora import sorted_rows, lower, generate_prose
from tests.support import assert_same_rows, run_sql


def extract_terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def reference_audit(rows, min_documents, top_terms):
    """Compute the audit by comparing dense, smoothed term distributions for all source pairs in each language."""
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    results = []
    for lang, source, text in rows:
        term_counts[lang or "", source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))
    for (lang, source), source_counts in term_counts.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        by_source = {
            group[1]: counts
            for group, counts in term_counts.items()
            if group[0] == lang
        }

        def normalize(counts):
            total = sum(counts[term] + 5 for term in vocabulary)
            return [1 + 10**9 * (counts[term] + 5) // total for term in vocabulary]

        distances = {
            name: sum(
                abs(p - q) for p, q in zip(normalize(source_counts), normalize(counts))
            )
            for name, counts in by_source.items()
        }
        del distances[source]
        baseline = normalize(sum(by_source.values(), Counter()))
        term_scores = {
            term: p - q
            for term, p, q in zip(vocabulary, normalize(source_counts), baseline)
            if source_counts[term] and p > q
        }
        for part, values, limit in (
            ("pair", distances, None),
            ("term", term_scores, top_terms),
        ):
            ranked = sorted(
                values.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )[:limit]
            results += [
                (lang, source, part, *entry, rank)
                for rank, entry in enumerate(ranked, 1)
            ]
    return results


def table(rows):
    columns = zip(*rows) if rows else [()] * 3
    return pa.table(
        [pa.array(column, pa.string()) for column in columns],
        ["lang", "source", "text"],
    )


ROWS = [
    *[
        (
            "en",
            "hot" if seed % 3 == 0 else f"site {seed % 5}",
            generate_prose(seed, 5 + seed % 40),
        )
        for seed in range(90)
    ],
    *[("en", "odd", text) for _, text in corpora.edge_case_documents()],
    *[("en", "silent", None), ("en", None, "12 34"), ("en", "", "BA_be[ca`ba")],
    *[(None, "a", "É é ～ 🙂 z"), ("", "a", "É é ～ 🙂 z"), (None, "b", "other")],
    *[("", "～", "other"), ("", "🙂", "other")],
    *[
        ("sparse", "a", "once"),
        ("sparse", "b", "only"),
        ("alone", "a", "word"),
        ("alone", "a", "word"),
    ],
]


@pytest.mark.parametrize("slice_terms", [400, 60_000])
def test_audit_matches_dense_reference_on_edge_cases(spark, slice_terms):
    documents_df = corpora.with_conflicting_columns(
        spark.createDataFrame(table(ROWS)).repartition(3)
    )
    result_df = audit_sources(
        documents_df, min_documents=2, top_terms=4, slice_terms=slice_terms
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(reference_audit(ROWS, 2, 4))


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)], [("en", "a", ""), ("en", "b", "too rare")]]
)
def test_handles_empty_vocabulary(spark, rows):
    assert sorted_rows(
        audit_sources(spark.createDataFrame(table(rows))).collect()
    ) == reference_audit(rows, 30, 50)


def test_early_flush_preserves_term_counts(monkeypatch):
    monkeypatch.setattr(divergence, "_COUNTS_AT_ONCE", 200)
    rows, actual = ROWS[:90], Counter()
    arrow_table = table(rows).cast(
        pa.schema({"lang": pa.string(), "source": pa.string(), "text": pa.binary()})
    )
    for batch in divergence._count_partition_terms(arrow_table.to_batches(7)):
        actual.update(
            {
                (row["source"], row["term"].decode()): row["count"]
                for row in batch.to_pylist()
            }
        )
    assert actual == Counter(
        (source, term) for _, source, text in rows for term in extract_terms(text)
    )


sorted_unique_arrays = st.sets(st.integers(0, 300), max_size=200).map(
    lambda values: np.array(sorted(values), np.int64)
)


@given(sorted_unique_arrays, sorted_unique_arrays)
def test_galloping_matches_set_intersection(left, right):
    left_indices, right_indices = intersect(left, right)
    assert (
        left[left_indices].tolist()
        == right[right_indices].tolist()
        == sorted(set(left) & set(right))
    )


def test_galloping_reads_few_elements_of_large_array():
    class AccessCountingArray(np.ndarray):
        looks = 0

        def __getitem__(self, indices):
            AccessCountingArray.looks += len(indices)
            return np.asarray(self)[indices]

    targets = np.arange(0, 1_000_000, 10_000)
    assert (
        intersect(targets, np.arange(1_000_000).view(AccessCountingArray))[1].tolist()
        == targets.tolist()
    )
    assert 0 < AccessCountingArray.looks < 40 * len(targets)


@given(st.integers(0, 9 * 10**15 - 5), st.integers(0, 9 * 10**15 - 5))
def test_shares_are_exact_for_very_large_counts(a, b):
    count, total = sorted([a, b])
    assert shares(np.array([count]), total + 5).tolist() == [
        1 + 10**9 * (count + 5) // (total + 5)
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(load_reference_sql("source_divergence"), sample_dir)
    assert {row["part"] for row in expected} == {"pair", "term"}
    assert_same_rows(source_divergence(spark, sample_dir), expected)
