import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from reviewtide.schemas import CATEGORIES, REVIEW
from tests.support import assert_same_rows, collect_rows, run_sql
from tests.synthesis import replace_first, synthesize, synthesize_reviews


def make_keyed_df(spark, num_rows: int, num_partitions: int = 4):
    return spark.range(0, num_rows, 1, num_partitions).withColumn(
        "at", timestamp_seconds("id")
    )


def test_reviews_follow_expected_distribution(spark):
    df = synthesize(make_keyed_df(spark, 20_000), "id", "at")
    reviews = collect_rows(df)
    assert df.dtypes == spark.createDataFrame([], REVIEW).dtypes
    assert all(value is not None for review in reviews for value in review.values())
    assert len({uuid.UUID(review["review_id"]) for review in reviews}) == len(reviews)

    def compute_shares(*column_names):
        counts = Counter(
            tuple(review[name] for name in column_names) for review in reviews
        )
        return {key: count / len(reviews) for key, count in counts.items()}

    expected_shares = {
        ("positive", 5): 0.25,
        ("positive", 4): 0.25,
        ("neutral", 3): 0.2,
        ("negative", 2): 0.15,
        ("negative", 1): 0.15,
    }
    assert compute_shares("sentiment_bias", "rating") == pytest.approx(
        expected_shares, abs=0.015
    )
    assert compute_shares("category") == pytest.approx(
        {(name,): 0.1 for name in CATEGORIES}, abs=0.015
    )
    assert all(
        review["location"] in review["product"] in review["review_text"]
        for review in reviews
    )


def test_reviews_depend_on_seed_but_not_partitioning(spark):
    assert_same_rows(
        synthesize(make_keyed_df(spark, 300, 1), "id", "at"),
        synthesize(make_keyed_df(spark, 300, 7), "id", "at"),
    )
    first_df, second_df = (
        synthesize(make_keyed_df(spark, 300), "id", "at", seed).select("review_id")
        for seed in (1, 2)
    )
    assert first_df.intersect(second_df).isEmpty()


@pytest.mark.parametrize(
    "text, expected",
    [("an old bold café", "an NEW bold café"), ("é bold", "é bNEW"), ("none", "none")],
)
def test_only_the_first_occurrence_is_replaced(spark, text, expected):
    assert (
        spark.range(1)
        .select(replace_first(lit(text), lit("old"), lit("NEW")))
        .first()[0]
        == expected
    )


def test_generates_one_review_per_event_with_matching_timestamp(spark, sample_dir):
    event_timestamps = run_sql(
        """SELECT ts AT TIME ZONE 'UTC' AS "timestamp" FROM events""", sample_dir
    )
    assert_same_rows(
        synthesize_reviews(spark, sample_dir).select("timestamp"), event_timestamps
    )
