"""End-to-end pipeline tests on a synthetic corpus with one planted case for each stage."""

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from reviewtide.llm.tasks import settle
from tests.llm import corpora, test_packing, test_toxicity
from tests.llm.corpora import make_documents_df, edge_case_documents, generate_prose

PASSAGE = generate_prose(50, 60)
ITEM = generate_prose(51, 30)
PLANTED_DOCUMENTS = {
    "toxic": (
        1_000,
        f"{generate_prose(52, 80)} you 1d10t {generate_prose(53, 20)} l o s e r",
    ),
    "original": (1_001, generate_prose(54, 3_000)),
    "near copy": (1_002, generate_prose(54, 3_000) + " addendum"),
    "first with passage": (1_003, f"{generate_prose(55, 90)} {PASSAGE}"),
    "second with passage": (1_004, f"{PASSAGE}\n{generate_prose(56, 90)}"),
    "nothing but passage": (1_005, PASSAGE),
    "contaminated": (1_006, f"{generate_prose(57, 90)} {ITEM}"),
}


def write_data_set(spark, data_dir, documents, labels, benchmark_items):
    df = make_documents_df(spark, documents).withColumn(
        "n_chars", length("text").cast("long")
    )
    corpora.with_conflicting_columns(df).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's input DataFrame keyed by stage name, followed by the final output under "result"."""
    labelled_ids = range(100, 400)
    documents = [
        *edge_case_documents(),
        *map(test_toxicity.example, labelled_ids),
        *PLANTED_DOCUMENTS.values(),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in labelled_ids]
    data_dir = write_data_set(
        spark, tmp_path_factory.mktemp("corpus"), documents, labels, [(1, ITEM)]
    )
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_inputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_inputs[name], df = df, settle(stage(spark, df, data_dir))
    return stage_inputs | {"result": df}


def planted_in(rows):
    ids = {row.doc_id for row in rows.select("doc_id").collect()}
    return {case for case, (doc_id, _) in PLANTED_DOCUMENTS.items() if doc_id in ids}


def test_each_stage_drops_only_its_target_case(stages):
    cases_by_stage = list(map(planted_in, stages.values()))
    dropped = [
        before - after for before, after in zip(cases_by_stage, cases_by_stage[1:])
    ]
    assert dropped == [
        {"toxic"},
        {"near copy"},
        {"nothing but passage"},
        {"contaminated"},
        set(),
    ]


def test_preserves_clean_documents_and_deduplicates_repeated_passage(stages):
    texts = {row.doc_id: (row.text, row.n_chars) for row in stages["packing"].collect()}
    clean_docs = [
        *map(test_toxicity.example, range(101, 400, 2)),
        PLANTED_DOCUMENTS["original"],
        PLANTED_DOCUMENTS["first with passage"],
    ]
    assert all(texts[doc_id] == (text, len(text)) for doc_id, text in clean_docs)
    assert texts[1_004] == (
        generate_prose(56, 90).rstrip(),
        len(generate_prose(56, 90).rstrip()),
    )
    assert texts[1] == (None, None) and not {2, 3, 8} & set(texts)


def test_preserves_schema_and_conflicting_columns(stages):
    *stage_inputs, _ = stages.values()
    assert all(df.dtypes == stage_inputs[0].dtypes for df in stage_inputs)
    corpora.assert_columns_preserved(stage_inputs[-1], set())


def test_packed_tokens_match_retained_documents(stages):
    retained_docs = stages["packing"].select("doc_id", "text").collect()
    segments = stages["result"].collect()
    expected = test_packing.expected_tokens(
        (doc_id, [*test_packing.ids_of(text), 0]) for doc_id, text in retained_docs
    )
    assert test_packing.placed_tokens(segments) == expected
    assert (
        np.mean(test_packing.check_sequences(segments, corpus_pipeline.SEQUENCE_LIMITS))
        > 1_000
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_set(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
