"""Tests for streaming readers across stops, failures and restarts, using synthetic valid and malformed messages."""

import os
import random
import time
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from reviewtide.models.store import NoModelError, save_model
from reviewtide.operators.layout import create_local_df
from reviewtide.schemas import COMMITS
from reviewtide.sources.parquet import BatchLimits
from reviewtide.sources.topics import FolderTopic
from reviewtide.streaming.ingest import (
    FEATURE_READER,
    RAW_READER,
    get_latest_commits,
    summarize_message_counts,
    resume_from_commits,
    run_readers,
    start_reader,
)
from reviewtide.streaming.scoring import build_scoring_reader
from tests.support import (
    FaultInjector,
    make_model,
    overriding,
    make_payload,
    collect_rows,
    count_rows_shuffled,
    publish_messages,
    utc,
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "topic"


@pytest.fixture
def topic(folder):
    return FolderTopic(str(folder))


def make_review_payloads(*review_ids: str) -> list[bytes]:
    return [make_payload(review_id=review_id) for review_id in review_ids]


def stored_ids(warehouse, table: str = "reviews_for_ml") -> list[str]:
    return sorted(row.review_id for row in warehouse.read(table).collect())


def test_restarts_ingest_only_new_messages_and_report_each_batch(
    warehouse, folder, topic
):
    reports = []
    reader = replace(
        FEATURE_READER, limits=BatchLimits(max_files=1), report=reports.append
    )
    publish_messages(folder, [*make_review_payloads("a", "a"), b"{"])
    publish_messages(folder, [], first_offset=3)
    publish_messages(folder, [None], first_offset=4)
    run_readers(warehouse, topic, reader)
    run_readers(warehouse, topic, reader)
    publish_messages(
        folder,
        [make_payload(review_id="late", timestamp="2020-01-01T00:00:00")],
        first_offset=9,
    )
    run_readers(warehouse, topic, reader)

    assert stored_ids(warehouse) == ["a", "a", "late"]
    assert sorted((report.stored_rows, report.rejected_rows) for report in reports) == [
        (0, 1),
        (1, 0),
        (2, 1),
    ]
    assert len(warehouse.table("reviews_for_ml").batches()) == 2


@pytest.mark.parametrize(
    "table", ["raw_reviews", "rejected_messages", "consumer_commits"]
)
@pytest.mark.parametrize("moment", ["before", "after"])
def test_ingestion_is_exactly_once_after_any_write_failure(
    warehouse, folder, topic, table, moment
):
    publish_messages(folder, [*make_review_payloads("a", "b"), b"\xff"])
    fault = FaultInjector(warehouse.table(table), "append", moment)
    run_readers(warehouse, topic, RAW_READER, pause_seconds=0)

    assert fault.happened
    assert stored_ids(warehouse, "raw_reviews") == ["a", "b"]
    assert [row.value for row in warehouse.read("rejected_messages").collect()] == [
        b"\xff"
    ]
    expected = {
        "target": "raw",
        "partition_id": 0,
        "stored_rows": 2,
        "rejected_rows": 1,
        "last_offset": 2,
    }
    assert collect_rows(
        summarize_message_counts(warehouse.read("consumer_commits"))
    ) == [expected]


def test_reader_fails_after_five_attempts_without_committing_offsets(
    spark, warehouse, folder, topic
):
    attempts = []

    def always_fail(report):
        attempts.append(report.batch)
        raise OSError("disk full")

    publish_messages(folder, make_review_payloads("a"))
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_readers(
            warehouse,
            topic,
            replace(FEATURE_READER, report=always_fail),
            pause_seconds=0,
        )
    assert len(attempts) == 5 and len(set(attempts)) == 1
    assert stored_ids(warehouse) == ["a"]
    assert warehouse.read("consumer_commits").isEmpty()
    assert not spark.streams.active


def test_retry_count_resets_after_progress(warehouse, folder, topic):
    failed_batches = set()

    def fail_each_batch_once(report):
        if report.batch not in failed_batches:
            failed_batches.add(report.batch)
            raise OSError("connection lost")

    for offset, review_id in enumerate("abc"):
        publish_messages(folder, make_review_payloads(review_id), first_offset=offset)
    reader = replace(
        FEATURE_READER, limits=BatchLimits(max_files=1), report=fail_each_batch_once
    )
    run_readers(warehouse, topic, reader, max_attempts=2, pause_seconds=0)
    assert len(failed_batches) == 3 and stored_ids(warehouse) == ["a", "b", "c"]


def test_backlog_exceeding_batch_limit_is_fully_consumed(warehouse, folder, topic):
    for offset, review_id in enumerate("abc"):
        publish_messages(folder, make_review_payloads(review_id), first_offset=offset)
    run_readers(
        warehouse, topic, replace(FEATURE_READER, limits=BatchLimits(max_bytes=1))
    )
    assert len(warehouse.table("reviews_for_ml").batches()) == 3 and stored_ids(
        warehouse
    ) == ["a", "b", "c"]


def make_large_payloads(count: int) -> list[bytes]:
    """Return payloads of about 4 kB each that compress poorly."""
    return [
        make_payload(review_text=random.Random(seed).randbytes(2_000).hex())
        for seed in range(count)
    ]


def largest_shuffle(warehouse, topic, reader) -> int:
    query = start_reader(warehouse, topic, reader)
    query.awaitTermination()
    return max(count_rows_shuffled(warehouse.spark, query.runId))


@pytest.mark.parametrize(
    "reader", [RAW_READER, FEATURE_READER], ids=lambda reader: reader.target
)
def test_evenly_sized_files_are_decoded_without_repartitioning(
    spark, warehouse, folder, topic, reader
):
    num_files = spark.sparkContext.defaultParallelism
    payloads = [
        *make_large_payloads(100),
        make_payload(review_text=None),
        make_payload(review_id=None),
        None,
        b"",
        b"\xff",
    ]
    for i in range(num_files):
        publish_messages(folder, payloads, first_offset=i * len(payloads))
    publish_messages(folder, [], partition_id=1)

    assert largest_shuffle(warehouse, topic, reader) == 4 * num_files
    (summary,) = collect_rows(
        summarize_message_counts(warehouse.read("consumer_commits"))
    )
    assert list(summary.values()) == [
        reader.target,
        0,
        101 * num_files,
        4 * num_files,
        105 * num_files - 1,
    ]
    assert stored_ids(warehouse, reader.table) == ["r-1"] * 101 * num_files
    assert warehouse.read("rejected_messages").count() == 4 * num_files


def test_batch_with_skewed_file_sizes_is_repartitioned(spark, warehouse, folder, topic):
    num_cores = spark.sparkContext.defaultParallelism
    if num_cores < 3:
        pytest.skip("Two cores cannot halve the largest task.")
    publish_messages(folder, make_large_payloads(500))
    for offset in range(num_cores):
        publish_messages(
            folder, make_review_payloads("short"), first_offset=offset, partition_id=1
        )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        assert largest_shuffle(warehouse, topic, FEATURE_READER) == 500 + num_cores


def test_restored_file_is_ingested_regardless_of_modification_time(
    warehouse, folder, topic
):
    publish_messages(folder, make_review_payloads("recent"), first_offset=1)
    run_readers(warehouse, topic, FEATURE_READER)
    existing_files = set(folder.iterdir())
    publish_messages(folder, make_review_payloads("restored"))
    (restored_file,) = set(folder.iterdir()) - existing_files
    os.utime(restored_file, (0, utc("2020-01-01").timestamp()))
    run_readers(warehouse, topic, FEATURE_READER)
    assert stored_ids(warehouse) == ["recent", "restored"]


def test_readers_track_offsets_independently(warehouse, folder, topic):
    publish_messages(folder, make_review_payloads("a"))
    run_readers(warehouse, topic, RAW_READER)
    publish_messages(
        folder, [make_payload(review_id="b", username=...)], first_offset=1
    )
    run_readers(warehouse, topic, RAW_READER, FEATURE_READER)
    assert stored_ids(warehouse, "raw_reviews") == ["a"]
    assert stored_ids(warehouse) == ["a", "b"]
    latest_commits = get_latest_commits(warehouse.read("consumer_commits")).collect()
    assert {row.group_id: row.next_offset for row in latest_commits} == {
        "raw_archive": 2,
        "feature_stream": 2,
    }


def test_new_consumer_group_on_same_table_is_not_treated_as_replay(
    warehouse, folder, topic
):
    publish_messages(folder, make_review_payloads("a"))
    run_readers(warehouse, topic, FEATURE_READER)
    run_readers(warehouse, topic, replace(FEATURE_READER, group_id="another"))
    assert stored_ids(warehouse) == ["a", "a"]


def test_starting_offsets_apply_only_to_first_run(warehouse, folder, topic):
    publish_messages(folder, make_review_payloads("old"))
    run_readers(warehouse, topic, replace(FEATURE_READER, start="latest"))
    publish_messages(folder, make_review_payloads("sent while stopped"), first_offset=1)
    publish_messages(folder, make_review_payloads("new partition"), partition_id=1)
    run_readers(warehouse, topic, replace(FEATURE_READER, start=utc("2030-01-01")))
    assert stored_ids(warehouse) == ["new partition", "sent while stopped"]


def test_resumes_from_latest_commit_even_if_offset_is_lower(
    spark, warehouse, folder, topic
):
    publish_messages(folder, make_review_payloads("a", "b", "c"))
    publish_messages(folder, make_review_payloads("uncommitted"), partition_id=1)
    commit_log = [
        ("raw_archive", 0, 3, "2024-01-01"),
        ("raw_archive", 0, 1, "2024-01-02"),
        ("other", 1, 9, "2024-01-03"),
    ]
    commits_df = create_local_df(
        spark,
        [dict(zip(COMMITS.names, [*fields, utc(ts)])) for *fields, ts in commit_log],
        COMMITS,
    )
    for _ in range(2):
        run_readers(warehouse, topic, resume_from_commits(RAW_READER, commits_df))
    assert stored_ids(warehouse, "raw_reviews") == ["b", "c", "uncommitted"]


def test_each_batch_has_distinct_processing_timestamp(warehouse, folder, topic):
    start_time = datetime.now(timezone.utc)
    for offset in (0, 2):
        publish_messages(folder, make_review_payloads("a", "b"), first_offset=offset)
    run_readers(
        warehouse, topic, replace(FEATURE_READER, limits=BatchLimits(max_files=1))
    )
    timestamps = {
        row["processed_at"] for row in collect_rows(warehouse.read("reviews_for_ml"))
    }
    assert len(timestamps) == 2 and min(timestamps) > start_time


def test_scoring_reader_requires_model(warehouse):
    with pytest.raises(NoModelError):
        build_scoring_reader(warehouse)


def test_scoring_stream_loads_new_model_without_restart(
    spark, warehouse, folder, topic
):
    save_model(warehouse, make_model(spark, superb=(0, 5, 0)))
    query = start_reader(
        warehouse,
        topic,
        replace(build_scoring_reader(warehouse), interval_seconds=0.1),
        follow=True,
    )
    try:
        publish_messages(folder, make_review_payloads("before"))
        query.processAllAvailable()
        save_model(warehouse, make_model(spark, superb=(5, 0, 0)))
        publish_messages(folder, make_review_payloads("after"), first_offset=1)
        deadline = time.monotonic() + 120
        while (
            len(stored_ids(warehouse, "live_scores")) < 2
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    scores_by_id = {
        row.review_id: (row.model_version, row.sentiment_category)
        for row in warehouse.read("live_scores").collect()
    }
    assert scores_by_id == {
        "before": (1, "very positive"),
        "after": (2, "very negative"),
    }
