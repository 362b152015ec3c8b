import re
import shlex
from collections import Counter
from pathlib import Path

import pytest

from reviewtide.cli import build_parser, main
from reviewtide.plans.lifecycle.publishing import publish
from reviewtide.sources.topics import FolderTopic
from reviewtide.sources.warehouse import Warehouse
from tests.support import make_payload, run_sql, publish_messages
from tests.synthesis import sample_reviews


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a CLI runner that expands the WAREHOUSE and TOPIC placeholders into their command-line options."""
    options = {
        "WAREHOUSE": [
            "--warehouse",
            warehouse.root.path,
            "--namespace",
            warehouse.namespace,
        ],
        "TOPIC": ["--topic-folder", str(tmp_path / "topic")],
    }
    return lambda line: main(
        [arg for token in shlex.split(line) for arg in options.get(token, [token])],
        spark,
    )


def test_end_to_end_from_sample_reviews_to_report(spark, warehouse, tmp_path, run):
    publish(sample_reviews(spark, 300, seed=0), FolderTopic(str(tmp_path / "topic")))
    run("ingest WAREHOUSE TOPIC")
    run("retrain WAREHOUSE --penalty 0.01")
    run("restore-model 1 WAREHOUSE")
    run("rescore WAREHOUSE")
    run("create-view WAREHOUSE")
    run("keep hourly_sentiment WAREHOUSE")
    run(
        f"report confusion_matrix --data {warehouse.root.path} --output {tmp_path / 'report'}"
    )

    for name in ("sentiment_analytics", "hourly_sentiment"):
        assert (
            spark.table(warehouse.qualified(name))
            .groupBy()
            .sum("review_count")
            .first()[0]
            == 300
        )
    correct_df = spark.read.parquet(str(tmp_path / "report")).filter(
        "label = predicted"
    )
    assert correct_df.groupBy().sum("review_count").first()[0] == 300


def test_publish_reviews_writes_dataset_to_topic(spark, sample_dir, tmp_path, run):
    run(f"publish-reviews --data {sample_dir} TOPIC")
    messages_df = FolderTopic(str(tmp_path / "topic")).read(spark)
    published_ids = messages_df.selectExpr(
        "get_json_object(CAST(value AS STRING), '$.review_id')"
    ).collect()
    source_ids = (
        spark.read.parquet(f"{sample_dir}/raw_reviews.parquet")
        .select("review_id")
        .collect()
    )
    assert published_ids and Counter(published_ids) == Counter(source_ids)


def test_cli_options_are_passed_to_reader(spark, warehouse, tmp_path, run):
    for offset in range(3):
        publish_messages(
            tmp_path / "topic",
            [make_payload(review_id=str(offset))],
            first_offset=offset,
        )
    run(
        """ingest-raw WAREHOUSE TOPIC --table archive --start '{"0": 1}' --max-files 1"""
    )
    assert sorted(
        row.review_id for row in spark.table(warehouse.qualified("archive")).collect()
    ) == ["1", "2"]

    run(f"publish WAREHOUSE --table archive --topic-folder {tmp_path / 'replayed'}")
    run(f"ingest-features WAREHOUSE --topic-folder {tmp_path / 'replayed'}")
    reopened = Warehouse(spark, warehouse.root.path, warehouse.namespace)
    assert sorted(
        row.review_id for row in reopened.read("reviews_for_ml").collect()
    ) == ["1", "2"]


@pytest.mark.parametrize(
    "line, message",
    [
        ("rescore WAREHOUSE", "No sentiment model"),
        ("retrain WAREHOUSE", "Cannot train"),
        ("ingest WAREHOUSE", "Name the topic"),
    ],
)
def test_expected_failures_exit_with_error_message(run, line, message):
    with pytest.raises(SystemExit, match=message):
        run(line)


def test_check_topic_reports_consumer_lag_and_lost_offsets(spark, tmp_path, run):
    publish_messages(tmp_path / "topic", [make_payload()])
    run("ingest-raw WAREHOUSE TOPIC")
    publish_messages(
        tmp_path / "topic", [make_payload(), make_payload()], first_offset=5
    )
    for name, column, expected in (
        ("consumer_lag", "pending_messages", 2),
        ("lost_offset_ranges", "lost_count", 4),
    ):
        run(f"check-topic {name} WAREHOUSE TOPIC --output {tmp_path / name}")
        assert [
            row[column] for row in spark.read.parquet(str(tmp_path / name)).collect()
        ] == [expected]


def test_text_only_model_is_evaluated_on_rows_after_cutoff(
    spark, sample_dir, tmp_path, run
):
    run(
        f"text-only --cutoff 2024-01-20T00:00:00 --data {sample_dir} --output {tmp_path / 'trial'}"
    )
    holdout_rows = run_sql(
        "FROM reviews_for_ml WHERE processed_at >= TIMESTAMPTZ '2024-01-20 00:00:00Z'",
        sample_dir,
    )
    assert spark.read.parquet(str(tmp_path / "trial")).count() == len(holdout_rows) > 0


def test_help_lists_jobs():
    assert "ingest-features" in build_parser().format_help()


def test_parser_accepts_every_report_in_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    section, _, _ = readme[readme.index("**Reports**") :].partition("\n## ")
    report_names = re.findall(r"`(\w+)`", section)
    assert len(report_names) > 30
    for name in report_names:
        assert (
            build_parser().parse_args(["report", name, "--data", "anywhere"]).name
            == name
        )
