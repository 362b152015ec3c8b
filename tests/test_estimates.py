"""Compare approximate aggregates with exact results, using enough rows to make the sketches lossy."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pytest
import regex
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
    xxhash64,
)

from reviewtide.plans.reports import estimates
from reviewtide.sources.datasets import read_table
from tests.support import collect_rows


def generated_reviews(spark):
    """Generate skewed rows with the columns of all three review tables. One hot key holds a third of the rows."""
    row_id = col("id")
    noise = pmod(xxhash64("id"), lit(1_000_000))
    group_key = when(row_id % 3 == 0, "hot").otherwise((row_id % 5).cast("string"))
    ingest_time = timestamp_seconds(1_704_067_200 + row_id * 12)
    event_time = timestamp_micros(unix_micros(ingest_time) - noise * 5000)
    rare_word = translate(row_id.cast("string"), "0123456789", "abcdefghij")
    common_word = translate(
        floor(1_000_000 / (noise + 1)).cast("string"), "0123456789", "KLMNOPQRST"
    )
    return spark.range(0, 120_000, 1, 6).select(
        *[
            group_key.alias(name)
            for name in ("location", "category", "sentiment_category")
        ],
        (noise % 90_000).cast("string").alias("username"),
        (noise / 1e6).alias("sentiment_score"),
        concat_ws(" ", rare_word, common_word).alias("review_text"),
        *[event_time.alias(name) for name in ("created_at", "timestamp")],
        *[ingest_time.alias(name) for name in ("ingested_at", "processed_at")],
    )


@pytest.fixture(params=["generated", "awkward_dir", "empty_dir"])
def table(spark, request):
    if request.param == "generated":
        return lambda name: generated_reviews(spark)
    return lambda name: read_table(spark, request.getfixturevalue(request.param), name)


def assert_near_quantiles(
    row: dict, values: list[float], percentiles: list[int], tolerance: float
) -> None:
    values.sort()
    for pct in percentiles:
        estimate = row[f"p{pct:02d}"]
        target_rank = pct / 100 * len(values)
        max_error = tolerance * len(values) + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - max_error <= target_rank <= max_rank + max_error
        )


def test_distinct_user_counts_are_within_five_percent(table):
    users_by_group = defaultdict(list, {(None, None): []})
    for row in collect_rows(
        table("raw_reviews").select("location", "username", "created_at").dropna()
    ):
        day = row["created_at"].astimezone(timezone.utc).date()
        for key in (
            (row["location"], day - timedelta(days=day.weekday())),
            (row["location"], None),
            (None, None),
        ):
            users_by_group[key].append(row["username"])
    estimated = collect_rows(estimates.distinct_users_by_location(table("raw_reviews")))
    assert len(estimated) == len(users_by_group)
    for row in estimated:
        usernames = users_by_group[row["location"], row["week_start"]]
        assert row["review_count"] == len(usernames)
        assert row["reviewers"] == pytest.approx(len(set(usernames)), rel=0.05)


def test_score_quantiles_are_within_rank_tolerance(table):
    scores = defaultdict(list)
    for row in collect_rows(
        table("processed_reviews").select("category", "sentiment_score")
    ):
        if row["sentiment_score"] is not None and abs(row["sentiment_score"]) <= 1:
            scores[False, row["category"]].append(row["sentiment_score"])
            scores[True, None].append(row["sentiment_score"])
    estimated = collect_rows(estimates.score_quantiles(table("processed_reviews")))
    assert len(estimated) == len(scores)
    for row in estimated:
        values = scores[row["is_total"], row["category"]]
        assert row["score_count"] == len(values)
        assert_near_quantiles(row, values, [5, 25, 50, 75, 95], 0.01)


def test_delay_quantiles_are_within_rank_tolerance(table):
    delays = defaultdict(list)
    targets = {
        "raw": ("raw_reviews", "created_at", "ingested_at"),
        "features": ("reviews_for_ml", "timestamp", "processed_at"),
    }
    for target, (table_name, event_time_col, ingest_time_col) in targets.items():
        for row in collect_rows(
            table(table_name).select(event_time_col, ingest_time_col).dropna()
        ):
            start, end = (
                row[column].astimezone(timezone.utc)
                for column in (event_time_col, ingest_time_col)
            )
            delays[target, end.date()].append((end - start).total_seconds())
    estimated = collect_rows(
        estimates.ingest_delays(table("raw_reviews"), table("reviews_for_ml"))
    )
    assert len(estimated) == len(delays)
    for row in estimated:
        values = delays[row["target"], row["stored_date"]]
        assert (row["row_count"], row["late_rows"], row["max_delay"]) == (
            len(values),
            sum(v > 3600 for v in values),
            max(values),
        )
        assert_near_quantiles(row, values, [50, 95, 99], 0.002)


def test_frequent_words_includes_all_heavy_hitters_and_excludes_rare_words(table):
    counts_by_band = defaultdict(Counter)
    for row in collect_rows(
        table("processed_reviews").select("sentiment_category", "review_text").dropna()
    ):
        counts_by_band[row["sentiment_category"]].update(
            regex.findall(r"\p{L}+", row["review_text"].replace("İ", "i").lower())
        )
    estimated = collect_rows(estimates.frequent_words(table("processed_reviews")))
    expected_frequent = {
        (band, word)
        for band, word_counts in counts_by_band.items()
        for word, n in word_counts.most_common(200)
        if n >= 0.005 * word_counts.total()
    }
    assert expected_frequent <= {
        (row["sentiment_category"], row["word"]) for row in estimated
    }
    for row in estimated:
        word_counts = counts_by_band[row["sentiment_category"]]
        assert row["total_words"] == word_counts.total()
        assert word_counts[row["word"]] >= 0.004 * word_counts.total()
        assert (
            abs(row["occurrences"] - word_counts[row["word"]])
            <= 0.001 * word_counts.total()
        )
