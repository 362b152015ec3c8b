"""Tests for state persistence and recovery across process restarts and retries."""

import pytest

from reviewtide.operators.layout import create_local_df
from reviewtide.plans.lifecycle.provisioning import (
    build_inventory,
    provision,
    provision_warehouse,
)
from reviewtide.plans.upkeep.quarantine import replay_rejected
from reviewtide.schemas import MESSAGES, REJECTED_MESSAGES, SCORED
from reviewtide.sources.topics import FolderTopic
from reviewtide.streaming import ingest
from reviewtide.streaming.runner import supervise_queries
from reviewtide.streaming.topic_jobs import start_traffic_log
from tests.support import (
    FaultInjector,
    as_messages,
    make_payload,
    reopen_warehouse,
    run_sql,
    publish_messages,
    utc,
    write_rows,
)


def test_view_in_new_catalog_reflects_latest_rescoring(spark, warehouse):
    provision(warehouse)
    for count in (1, 3):
        job_warehouse = reopen_warehouse(warehouse, f"job_{count}")
        job_warehouse.table("processed_reviews").replace(
            create_local_df(spark, [{"review_id": "r"}] * count, SCORED)
        )
        provision(job_warehouse)
        view = reopen_warehouse(warehouse, f"reader_{count}").qualified(
            "sentiment_analytics"
        )
        assert spark.sql(f"SELECT review_count FROM {view}").collect() == [(count,)]


def test_inventory_lists_all_columns_of_empty_warehouse(warehouse):
    provision(warehouse)
    column_counts_df = (
        build_inventory(reopen_warehouse(warehouse, "later"))
        .groupBy("object_name", "object_kind", "row_count")
        .count()
    )
    assert sorted(column_counts_df.collect()) == [
        ("processed_reviews", "table", 0, len(SCORED)),
        ("raw_reviews", "table", 0, 10),
        ("reviews_for_ml", "table", 0, 11),
        ("sentiment_analytics", "view", 0, 12),
    ]


def test_provisioned_warehouse_inventory_matches_source_dataset(spark, sample_dir):
    inventory = provision_warehouse(spark, sample_dir).collect()
    for table in ("raw_reviews", "reviews_for_ml", "processed_reviews"):
        rows = run_sql(f"SELECT COLUMNS(*) IS NULL FROM {table}", sample_dir)
        expected = [
            (ordinal, name, len(rows), sum(row[name] for row in rows))
            for ordinal, name in enumerate(rows[0], 1)
        ]
        column_stats = [row for row in inventory if row.object_name == table]
        assert (
            sorted(
                (row.column_no, row.column_name, row.row_count, row.null_count)
                for row in column_stats
            )
            == expected
        )


def test_query_is_retried_after_startup_failure(warehouse, tmp_path):
    publish_messages(tmp_path / "topic", [make_payload()])
    failures = [OSError("The store is away."), OSError("It still is.")]

    def start_query():
        if failures:
            raise failures.pop()
        return ingest.start_reader(
            warehouse, FolderTopic(str(tmp_path / "topic")), ingest.FEATURE_READER
        )

    with pytest.raises(OSError):
        supervise_queries(start_query, max_attempts=1, pause_seconds=0)
    failures.append(OSError("Again."))
    supervise_queries(start_query, max_attempts=3, pause_seconds=0)
    assert warehouse.read("reviews_for_ml").count() == 1


@pytest.mark.parametrize(
    ("table", "moment"), [("raw_reviews", "after"), ("reviews_for_ml", "before")]
)
def test_failed_replay_resumes_without_duplicate_writes(
    spark, warehouse, table, moment
):
    def quarantine_payloads(first_offset, *payloads):
        rows = [
            row | {"target": target}
            for row in as_messages(payloads, first_offset)
            for target in ("raw", "features")
        ]
        warehouse.table("rejected_messages").append(
            create_local_df(spark, rows * 2, REJECTED_MESSAGES)
        )

    # The malformed message is synthetic test data.
    quarantine_payloads(
        0, make_payload(), make_payload(), make_payload(rating="five"), b"{cut"
    )
    FaultInjector(warehouse.table(table), "append", moment)
    with pytest.raises(OSError):
        replay_rejected(warehouse)
    quarantine_payloads(10, make_payload())
    for _ in range(2):
        replay_rejected(warehouse)
        assert (
            warehouse.read("raw_reviews").count(),
            warehouse.read("reviews_for_ml").count(),
        ) == (3, 4)
    assert sorted(
        warehouse.read("still_rejected")
        .select("target", "msg_offset", "reject_reason")
        .collect()
    ) == [
        ("features", 3, "malformed_json"),
        ("raw", 2, "bad_type"),
        ("raw", 3, "malformed_json"),
    ]


def test_traffic_windows_stay_aligned_to_initial_start_time_after_restart(
    warehouse, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    for offset, (received_time, start_time) in enumerate(
        [("00:00:26", utc("2024-01-01T00:00:07")), ("00:00:27", "latest")]
    ):
        messages = as_messages(
            [make_payload()], offset, received_at=utc(f"2024-01-01T{received_time}")
        )
        write_rows(tmp_path / "topic" / f"{offset}.parquet", messages, MESSAGES)
        start_traffic_log(warehouse, topic, start_time).awaitTermination()
    assert sorted(
        row.batch_start.second for row in warehouse.read("topic_traffic").collect()
    ) == [7, 27]


def test_only_older_versions_of_replaced_tables_are_superseded(spark, warehouse):
    provision(warehouse)
    for run in range(3):
        scored_table = reopen_warehouse(warehouse, f"run_{run}").table(
            "processed_reviews"
        )
        scored_table.replace(create_local_df(spark, [{"review_id": "r"}], SCORED))
    assert [path.split("/")[-2:] for path in warehouse.superseded(keep=2)] == [
        ["processed_reviews", "v000000"],
        ["processed_reviews", "v000001"],
    ]
    with pytest.raises(ValueError, match="current version"):
        warehouse.superseded(keep=0)
