from collections import Counter

import pytest
from pyspark.sql.functions import lit, nullif

from reviewtide.llm import hash_marks
from reviewtide.llm.hash_marks import split_by_key_membership
from reviewtide.llm.simhash import drop_near_duplicates
from reviewtide.llm.substrings import remove_repeated_passages
from tests.llm.corpora import make_documents_df, generate_prose


@pytest.mark.parametrize(("bits", "most_doubtful"), [(28, 102), (9, 1_500), (2, 5_000)])
def test_splits_rows_without_shuffle_or_false_negatives(
    spark, monkeypatch, bits, most_doubtful
):
    monkeypatch.setattr(hash_marks, "_PARTING_BITS", bits)
    df = spark.range(5_000).select("id", nullif("id", lit(0)).alias("key"))
    splits = split_by_key_membership(df, df.filter("id % 50 = 0"), ["key"])
    unmatched_ids, candidate_ids = (
        [row.id for row in split.collect()] for split in splits
    )
    assert sorted(unmatched_ids + candidate_ids) == list(range(5_000))
    assert (
        set(range(0, 5_000, 50)) <= set(candidate_ids)
        and len(candidate_ids) <= most_doubtful
    )
    assert not any(
        "partitioning" in split._jdf.queryExecution().executedPlan().toString()
        for split in splits
    )


@pytest.mark.parametrize("operator", [drop_near_duplicates, remove_repeated_passages])
def test_saturated_bitmap_does_not_change_results(spark, monkeypatch, operator):
    rows = [(doc_id, generate_prose(doc_id % 25, 40)) for doc_id in range(40)]
    documents_df = make_documents_df(
        spark, [*rows, rows[3], rows[30], (None, generate_prose(2, 40)), (50, None)]
    )
    sparse_bitmap_result = Counter(operator(documents_df).collect())
    monkeypatch.setattr(hash_marks, "_PARTING_BITS", 1)
    assert (
        Counter(operator(documents_df).collect())
        == sparse_bitmap_result
        != Counter(documents_df.collect())
    )
