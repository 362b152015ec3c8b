"""Test the jobs on the sample dataset against reference implementations and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reviewtide.llm import jobs
from tests.llm import test_packing, test_quality_rules, test_simhash, test_substrings


@pytest.fixture(scope="module")
def table(sample_dir):
    def read_rows(name, *columns):
        return list(
            zip(
                *pq.read_table(f"{sample_dir}/{name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="module")
def documents(table):
    return table("documents", "doc_id", "text")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_url_verdicts(spark, sample_dir, table):
    rows = jobs.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page_id for (page_id,) in table("pages", "page_id")
    )
    unmatched_rows = [row for row in rows if row.rule is None]
    assert {
        row.verdict
        for row in unmatched_rows
        if re.search("casino|pills|adult", row.host)
    } == {"block"}
    assert sum(row.verdict == "block" for row in unmatched_rows) < 0.1 * len(
        unmatched_rows
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, documents
):
    rows = jobs.language_model_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: assign_fold(i, 10) == 0 for i, _ in documents
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_near_duplicate_classes(spark, sample_dir, documents):
    fingerprints = {
        doc_id: test_simhash.reference_fingerprint(text) for doc_id, text in documents
    }
    roots = test_simhash.reference_component_roots(
        set(fingerprints.values()),
        test_simhash.find_close_pairs(set(fingerprints.values())),
    )
    min_doc_ids = {
        roots[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[roots[value]])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert sorted(jobs.near_duplicate_classes(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.quality_scores, "quality", 3, 1), (jobs.toxicity_scores, "toxic", 5, 0)],
)
def test_classifiers_predict_held_out_labels(
    spark, sample_dir, table, documents, job, label, folds, fold
):
    rows = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    assert {i: row.held_out for i, row in rows.items()} == {
        i: assign_fold(i, folds) == fold for i, _ in documents
    }
    labels = table("labels", "doc_id", label)
    confusion = Counter(
        (expected, rows[i].predicted) for i, expected in labels if rows[i].held_out
    )
    assert confusion[0, 0] + confusion[1, 1] >= 0.95 * confusion.total()
    assert confusion[0, 0] > confusion[0, 1] and confusion[1, 1] > confusion[1, 0]


def test_benchmark_overlap(spark, sample_dir, table, documents):
    def extract_ngrams(text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text),
        )
        return len(words), list(zip(*[words[offset:] for offset in range(13)]))

    items = {
        str(item_id): set(extract_ngrams(text)[1])
        for item_id, text in table("benchmark", "item_id", "text")
    }
    benchmark_ngrams = set().union(*items.values())
    expected = []
    for doc_id, text in sorted(documents):
        n_words, doc_ngrams = extract_ngrams(text)
        covered = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if ngram in benchmark_ngrams
            for offset in range(13)
        }
        ids = sorted(
            item_id
            for item_id, ngrams in items.items()
            if covered and ngrams.intersection(doc_ngrams)
        )
        expected.append(
            (
                doc_id,
                n_words,
                len(covered),
                len(ids),
                sha256(",".join(ids)),
                0 < n_words <= 20 * len(covered),
            )
        )
    assert sorted(jobs.benchmark_overlap(spark, sample_dir).collect()) == expected
    assert any(row[-1] for row in expected)


def test_quality_rules_match_reference_metrics_and_labels(
    spark, sample_dir, table, documents
):
    rows = sorted(jobs.quality_rule_report(spark, sample_dir).collect())
    assert [row[:6] for row in rows] == [
        test_quality_rules.reference_metrics(*row) for row in sorted(documents)
    ]
    assert all(
        row.base_failed
        == (row.n_words < 20 or 10 * row.n_repeat_words > 3 * row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    labels = dict(table("labels", "doc_id", "quality"))
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_packed_pieces(spark, sample_dir, documents):
    ids = {
        doc_id: np.array([*test_packing.ids_of(text), 0], "<u4")
        for doc_id, text in documents
    }
    segments = sorted(jobs.packed_pieces(spark, sample_dir).collect())
    packed_counts = Counter()
    for segment in segments:
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][
                segment.start : segment.start + segment.length
            ].tobytes()
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert packed_counts.total() > 0.99 * 1024 * len(
        {segment.sequence_id for segment in segments}
    )


def test_page_texts_match_article_content(spark, sample_dir, table):
    expected = []
    for page_id, url, source in sorted(table("pages", "page_id", "url", "html")):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(jobs.page_texts(spark, sample_dir).collect()) == expected


def test_repeated_passage_removal(spark, sample_dir, documents):
    expected = sorted(
        (*counts, sha256(" ".join(words)))
        for *counts, words in test_substrings.reference_deduplicate(documents)
    )
    assert (
        sorted(jobs.repeated_passage_removal(spark, sample_dir).collect()) == expected
    )
