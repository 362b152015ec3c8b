"""Tests that live tables are correct after every batch, despite out-of-order rows, failures and compaction.

The edge-case rows are written in three chunks. Each chunk is processed in a separate run, so all state must
survive a restart, and a failure is injected partway through the second run. After each run, the table must
match the job's reference SQL over the rows written so far.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, md5, timestamp_seconds, when

from reviewtide.plans.upkeep.nightly import run_upkeep
from reviewtide.schemas import FEATURES, TABLES
from reviewtide.sources.datasets import open_recorded_topic, stream_table
from reviewtide.sources.warehouse import Warehouse
from reviewtide.stated_sql import load_reference_sql
from reviewtide.streaming import (
    periods,
    prediction_wait,
    product_totals,
    sessions,
    topic_jobs,
)
from reviewtide.streaming.runner import supervise_queries
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    FaultInjector,
    assert_same_rows,
    collect_rows,
    count_rows_read,
    count_rows_shuffled,
    run_sql,
    utc,
    write_rows,
)

NUM_CHUNKS = 3


@dataclass
class LiveTableCase:
    name: str
    sql: str
    start: Callable
    sources: list[str] = field(default_factory=lambda: ["reviews_for_ml"])


TOPIC = ["review_messages"]
LIVE_TABLE_CASES = [
    LiveTableCase(
        "hourly_sentiment", "stream_hourly_sentiment", periods.start_hourly_sentiment
    ),
    LiveTableCase(
        "negative_alerts", "stream_negative_alerts", periods.start_negative_alerts
    ),
    LiveTableCase(
        "product_totals", "stream_product_totals", product_totals.start_product_totals
    ),
    LiveTableCase(
        "user_sessions", "stream_reviewer_sessions", sessions.start_user_sessions
    ),
    LiveTableCase(
        "prediction_waits",
        "stream_prediction_wait",
        prediction_wait.start_prediction_waits,
        ["reviews_for_ml", "review_predictions"],
    ),
    LiveTableCase(
        "topic_traffic",
        "tail_topic_batches",
        partial(topic_jobs.start_traffic_log, start=topic_jobs.TAIL_FROM),
        TOPIC,
    ),
    LiveTableCase(
        "unique_messages",
        "stream_drop_redeliveries",
        topic_jobs.start_dropping_redeliveries,
        TOPIC,
    ),
    LiveTableCase(
        "current_reviews",
        "upsert_latest_reviews",
        topic_jobs.start_current_reviews,
        TOPIC,
    ),
]


@pytest.mark.parametrize("moment", ["before", "after"])
@pytest.mark.parametrize("live", LIVE_TABLE_CASES, ids=lambda live: live.name)
def test_table_matches_reference_sql_after_every_batch(
    spark, warehouse, tmp_path, live, moment
):
    tables = generate_edge_case_tables(seed=len(moment))
    data_dir = tmp_path / "data"
    if live.sources == TOPIC:
        history_path = write_rows(
            data_dir / "reviews_for_ml.parquet", tables["reviews_for_ml"], FEATURES
        )
        warehouse.adopt("reviews_for_ml", history_path)

    def start_query():
        if live.sources == TOPIC:
            return live.start(warehouse, open_recorded_topic(spark, str(data_dir)))
        return live.start(
            warehouse,
            *[stream_table(spark, str(data_dir), name) for name in live.sources],
        )

    for chunk in range(NUM_CHUNKS):
        for name in live.sources:
            write_rows(
                data_dir / f"{name}.parquet" / f"{chunk}.parquet",
                tables[name][chunk::NUM_CHUNKS],
                TABLES[name],
            )
        supervise_queries(
            start_query, max_attempts=2 if chunk == 1 else 1, pause_seconds=0
        )
        expected = run_sql(load_reference_sql(live.sql), str(data_dir))
        assert_same_rows(warehouse.read(live.name), expected)

        if chunk == 0:
            fault = FaultInjector(warehouse.opened[live.name], "append", moment)
        if chunk == 1:
            run_upkeep(warehouse, keep=1)
    assert fault.happened and expected
    assert_same_rows(spark.table(warehouse.qualified(live.name)), expected)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that writes a new file of feature rows, runs a streaming job and collects its output table."""
    files = []

    def run_batch(start_job, table: str, *rows: dict) -> list[dict]:
        files.append(
            write_rows(
                tmp_path / "reviews_for_ml.parquet" / f"{len(files)}.parquet",
                rows,
                FEATURES,
            )
        )
        start_job(
            warehouse, stream_table(spark, str(tmp_path), "reviews_for_ml")
        ).awaitTermination()
        return collect_rows(warehouse.read(table))

    return run_batch


def make_review_row(time_of_day: str, **overrides) -> dict:
    return {
        "review_id": "r",
        "username": "ann",
        "product": "Inn",
        "rating": 1,
        "timestamp": utc(f"2024-01-01T{time_of_day}"),
    } | overrides


def test_alert_is_retracted_when_later_rows_invalidate_it(feed):
    run_batch = partial(feed, periods.start_negative_alerts, "negative_alerts")
    assert len(run_batch(*[make_review_row("10:00")] * 5)) == 4
    assert [
        row["period_start"]
        for row in run_batch(*[make_review_row("10:15", rating=5)] * 5)
    ] == [utc("2024-01-01T09:15")]


def test_late_row_merges_two_sessions(feed):
    run_batch = partial(feed, sessions.start_user_sessions, "user_sessions")
    assert (
        len(
            run_batch(make_review_row("10:00"), make_review_row("11:00", review_id="s"))
        )
        == 2
    )
    assert len(run_batch(make_review_row("10:30:00.000001"))) == 2
    (session,) = run_batch(make_review_row("10:30"))
    assert (session["session_end"], session["row_count"], session["review_count"]) == (
        utc("2024-01-01T11:00"),
        4,
        2,
    )


def test_updated_review_is_retracted_from_previous_product_totals(feed):
    run_batch = partial(feed, product_totals.start_product_totals, "product_totals")
    run_batch(
        make_review_row("09:00", review_id="early", rating=5),
        make_review_row("10:00"),
        make_review_row("10:00", review_id="only", product="Hut"),
    )
    totals = run_batch(
        make_review_row("11:00", product="Spa"),
        make_review_row("12:00", review_id="only", product=None),
    )
    assert {
        row["product"]: (row["review_count"], row["mean_rating"], row["last_review_at"])
        for row in totals
    } == {
        "Inn": (1, 5.0, utc("2024-01-01T09:00")),
        "Spa": (1, 1.0, utc("2024-01-01T11:00")),
    }


def test_watermark_drops_late_rows_for_closed_windows(feed):
    run_batch = partial(
        feed,
        partial(periods.start_hourly_sentiment, max_lateness="1 hour"),
        "hourly_sentiment",
    )
    run_batch(make_review_row("10:00"), make_review_row("20:00"))
    counts = {
        row["hour_start"].astimezone(utc("2024-01-01").tzinfo).hour: row["review_count"]
        for row in run_batch(make_review_row("10:30"), make_review_row("20:30"))
    }
    assert counts == {10: 1, 20: 2}


STATEFUL_CASES = [
    live
    for live in LIVE_TABLE_CASES
    if live.name in ("product_totals", "user_sessions", "prediction_waits")
]


@pytest.mark.parametrize("live", STATEFUL_CASES, ids=lambda live: live.name)
def test_batch_cost_does_not_grow_with_history(spark, tmp_path, live):
    def write_reviews(data_dir, ids_df):
        """Write reviews five seconds apart, skewed so one user session and one product each have a third of them."""
        row_id = col("id")
        timestamp = timestamp_seconds(5 * row_id)
        reviews_df = ids_df.select(
            md5(row_id.cast("string")).alias("review_id"),
            when(row_id % 3 == 0, "guest")
            .otherwise((row_id / 200).cast("int").cast("string"))
            .alias("username"),
            when(row_id % 3 == 1, "Inn")
            .otherwise((row_id % 50).cast("string"))
            .alias("product"),
            *[
                timestamp.alias(name)
                for name in ("timestamp", "processed_at", "predicted_at")
            ],
            lit("neutral").alias("predicted_sentiment_bias"),
        )
        for name in live.sources:
            reviews_df.write.mode("append").parquet(str(data_dir / f"{name}.parquet"))

    def measure_batch_cost(history_size):
        """Return the second batch's counts of rows read from files, state rows updated and rows appended."""
        data_dir = tmp_path / str(history_size)
        warehouse = Warehouse(
            spark, str(data_dir / "warehouse"), f"test_{uuid.uuid4().hex}"
        )
        for ids_df in (
            spark.range(history_size),
            spark.range(history_size - 1_000, history_size + 9_000),
        ):
            write_reviews(data_dir, ids_df)
            query = live.start(
                warehouse,
                *[stream_table(spark, str(data_dir), name) for name in live.sources],
            )
            query.awaitTermination()
        assert list(warehouse.opened) == [live.name]
        rows_appended = (
            warehouse.opened[live.name].changes().filter("_sequence = 2").count()
        )
        state_rows_updated = sum(
            op.numRowsUpdated for op in query.lastProgress.stateOperators
        )
        return count_rows_read(spark, query.runId), state_rows_updated, rows_appended

    baseline_cost = measure_batch_cost(10_000)
    scaled_cost = measure_batch_cost(100_000)
    assert all(
        0 < scaled <= 1.1 * baseline
        for baseline, scaled in zip(baseline_cost, scaled_cost)
    )
    assert scaled_cost[0] <= 20_000 and scaled_cost[2] <= 9_000


def test_duplicate_and_stale_rows_write_no_changes(feed, warehouse):
    run_batch = partial(feed, product_totals.start_product_totals, "product_totals")
    run_batch(make_review_row("10:00"))
    assert (
        len(
            run_batch(make_review_row("10:00"), make_review_row("09:00", product="Hut"))
        )
        == 1
    )
    assert warehouse.opened["product_totals"].changes().count() == 1


def test_batch_is_statelessly_deduplicated_to_latest_versions_before_shuffle(
    spark, warehouse, tmp_path
):
    versions = [make_review_row(f"10:{minute:02d}") for minute in range(60)]
    write_rows(tmp_path / "reviews_for_ml.parquet", versions * 2, FEATURES)
    query = product_totals.start_product_totals(
        warehouse, stream_table(spark, str(tmp_path), "reviews_for_ml")
    )
    query.awaitTermination()
    assert count_rows_shuffled(spark, query.runId) == [1, 1, 1]
    assert [op.numRowsUpdated for op in query.lastProgress.stateOperators] == [
        1,
        1,
        1,
        1,
    ]


def test_totals_treat_null_ids_as_one_review_and_rank_null_fields_lowest(
    feed, tmp_path
):
    null_fields = dict.fromkeys(("timestamp", "rating", "product"))
    batches = [
        [
            make_review_row("10:00", review_id=None),
            make_review_row("10:00", review_id=None, rating=None),
            make_review_row("10:00", **null_fields),
        ],
        [],
        [make_review_row("10:00", timestamp=None, product="")] * 2
        + [make_review_row("10:00", **null_fields)],
        [
            make_review_row("10:00", review_id=None, product=None),
            make_review_row("10:00", review_id=None, product="Spa"),
        ],
    ]
    for rows in batches:
        totals = feed(product_totals.start_product_totals, "product_totals", *rows)
        assert_same_rows(
            totals, run_sql(load_reference_sql("stream_product_totals"), str(tmp_path))
        )
    assert sorted(row["product"] for row in totals) == ["", "Spa"]


def test_sessions_shuffle_deduplicated_values_once(spark, warehouse, tmp_path):
    write_rows(
        tmp_path / "reviews_for_ml.parquet",
        [make_review_row(f"10:{minute:02d}") for minute in range(30)],
        FEATURES,
    )
    query = sessions.start_user_sessions(
        warehouse, stream_table(spark, str(tmp_path), "reviews_for_ml")
    )
    query.awaitTermination()
    values_shuffled, updates_shuffled = count_rows_shuffled(spark, query.runId)
    assert values_shuffled == 2 and updates_shuffled <= 3


def test_sessions_count_duplicate_rows_and_ignore_null_values(feed, tmp_path):
    invalid_rows = [
        make_review_row("10:00", username=None),
        make_review_row("10:00", timestamp=None),
    ]
    batches = [
        [
            *invalid_rows,
            make_review_row("10:00", review_id=None, product=None),
            make_review_row("11:00"),
            make_review_row("11:00"),
        ],
        [],
        [
            make_review_row("11:00"),
            make_review_row("10:30", product="r"),
            make_review_row("10:30", username="", product=""),
        ],
    ]
    for rows in batches:
        actual = feed(sessions.start_user_sessions, "user_sessions", *rows)
        assert_same_rows(
            actual,
            run_sql(load_reference_sql("stream_reviewer_sessions"), str(tmp_path)),
        )
    counts = {
        row["username"]: (row["row_count"], row["review_count"], row["product_count"])
        for row in actual
    }
    assert counts == {"ann": (5, 1, 2), "": (1, 1, 1)}
