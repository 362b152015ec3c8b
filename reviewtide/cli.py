"""The command line: one subcommand per job, for a scheduler or a supervisor to call."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewtide.models.store import NoModelError, restore_model
from reviewtide.models.training import DEFAULT_PENALTY, NoTrainingRowsError
from reviewtide.operators.flushes import compute_flush_batches
from reviewtide.plans.lifecycle import (
    analytics,
    encoding,
    provisioning,
    publishing,
    retraining,
    scoring,
)
from reviewtide.plans.model_quality import drift, experiments, metrics, versions
from reviewtide.plans.reports import (
    estimates,
    products,
    ratings,
    sentiment,
    themes,
    wording,
)
from reviewtide.plans.topic_health import fields, offsets
from reviewtide.plans.upkeep import (
    audits,
    compaction,
    daily,
    nightly,
    quarantine,
    repair,
    retention,
)
from reviewtide.schemas import COMMITS, RAW_REVIEWS, TABLES
from reviewtide.session import build_session
from reviewtide.sources.datasets import read_table
from reviewtide.sources.parquet import BatchLimits, read_parquet
from reviewtide.sources.tables import RETAINED_VERSIONS
from reviewtide.sources.topics import FolderTopic, KafkaTopic, StartPosition, Topic
from reviewtide.sources.warehouse import DEFAULT_NAMESPACE, Warehouse
from reviewtide.streaming import (
    ingest,
    periods,
    prediction_wait,
    product_totals,
    sessions,
    topic_jobs,
)
from reviewtide.streaming.runner import (
    MAX_ATTEMPTS,
    RENEW_SECONDS,
    RESTART_PAUSE_SECONDS,
    supervise_queries,
)
from reviewtide.streaming.scoring import build_scoring_reader

log = logging.getLogger(__name__)

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], None]

# Jobs that need nothing but the warehouse.
_BATCH_JOB_SPECS = (
    (
        "rescore",
        "The hourly job: score all reviews and replace the scored table.",
        scoring.rescore,
    ),
    ("refresh", "Retrain, and then rescore.", scoring.refresh),
    (
        "score-missing",
        "Score only the rows that the scored table lacks.",
        scoring.score_missing,
    ),
    (
        "predict-missing",
        "Store a prediction for each review that has none.",
        scoring.predict_missing,
    ),
    (
        "adopt-predictions",
        "Build the scored table from stored predictions.",
        scoring.adopt_stored_predictions,
    ),
    (
        "warm-start",
        "Train the served model further and save the result.",
        retraining.warm_start,
    ),
    (
        "tune",
        "Choose the penalty by cross-validation and save that model.",
        experiments.tune,
    ),
    (
        "export-training-set",
        "Write out what the model trains on.",
        retraining.write_training_set,
    ),
    (
        "learn-encoding",
        "Save word numbers and scaling values for other trainers.",
        encoding.save_encoding,
    ),
    (
        "provision",
        "Create the three tables and the view, where absent.",
        provisioning.provision,
    ),
    (
        "create-view",
        "Create or replace the reporting view.",
        analytics.create_analytics_view,
    ),
    (
        "backfill",
        "Add to the feature table the reviews that it missed.",
        repair.backfill,
    ),
    (
        "compact-archive",
        "Copy the raw archive by date, without repeats.",
        compaction.compact_archive,
    ),
    (
        "update-daily-summary",
        "Merge newly stored reviews into the daily summary.",
        daily.update_daily_summary,
    ),
)

# Live tables that follow the topic, and live tables that follow the named tables.
_TOPIC_STREAMS = {
    "topic_traffic": topic_jobs.start_traffic_log,
    "unique_messages": topic_jobs.start_dropping_redeliveries,
    "current_reviews": topic_jobs.start_current_reviews,
}
_TABLE_STREAMS = {
    "hourly_sentiment": (periods.start_hourly_sentiment, ["reviews_for_ml"]),
    "negative_alerts": (periods.start_negative_alerts, ["reviews_for_ml"]),
    "product_totals": (product_totals.start_product_totals, ["reviews_for_ml"]),
    "user_sessions": (sessions.start_user_sessions, ["reviews_for_ml"]),
    "prediction_waits": (
        prediction_wait.start_prediction_waits,
        ["reviews_for_ml", "review_predictions"],
    ),
}

# Reports on the messages that a topic holds now, from those messages and the readers' commit log.
_TOPIC_CHECKS = {
    "message_field_profile": lambda messages, _: fields.profile_fields(messages),
    "consumer_lag": offsets.reader_lag,
    "lost_offset_ranges": lambda messages, _: offsets.find_missing_offsets(messages),
    "size_or_age_batches": lambda messages, _: compute_flush_batches(messages),
}

_REPORTS = (
    analytics.sentiment_analytics_view,
    sentiment.category_band_shares,
    sentiment.rating_band_crosstab,
    sentiment.sentiment_rollup,
    sentiment.daily_sentiment_trend,
    sentiment.weekday_hour_heatmap,
    sentiment.review_length_by_band,
    products.product_scorecard,
    products.best_products_by_location,
    products.weekly_product_movers,
    products.negative_spike_days,
    products.worst_reviews_per_product,
    ratings.product_standing_at_review,
    ratings.adjusted_product_ratings,
    wording.distinctive_words,
    wording.complaint_phrases,
    themes.complaint_topics,
    estimates.approx_distinct_reviewers,
    estimates.approx_score_quantiles,
    estimates.approx_ingest_delay,
    estimates.approx_frequent_words,
    metrics.confusion_matrix,
    metrics.weekly_class_metrics,
    metrics.probability_calibration,
    metrics.class_auc,
    metrics.uncertain_predictions,
    versions.choose_model_version,
    versions.model_version_shift,
    versions.explain_predictions,
    drift.weekly_feature_drift,
    drift.weekly_unknown_words,
    experiments.retrain_backtest,
    experiments.fit_numeric_weights,
    repair.feature_outage_periods,
    repair.reconcile_raw_and_features,
    daily.daily_feature_checks,
    audits.daily_review_funnel,
    audits.scored_table_audit,
    fields.message_field_profile,
    offsets.consumer_lag,
    offsets.reader_setbacks,
    offsets.lost_offset_ranges,
    offsets.size_or_age_batches,
)


def _start_position(text: str) -> StartPosition:
    if text in ("earliest", "latest"):
        return text
    if text.startswith("{"):
        return {
            int(partition): offset for partition, offset in json.loads(text).items()
        }
    return datetime.fromisoformat(text)


def _warehouse(spark: SparkSession, args: Args) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _build_topic(args: Args) -> Topic:
    if args.topic_folder:
        return FolderTopic(args.topic_folder)
    if not args.kafka_servers:
        raise SystemExit("Name the topic with --kafka-servers or --topic-folder.")
    return KafkaTopic(args.kafka_servers, args.kafka_topic, args.kafka_partitions)


def _apply_reader_overrides(reader: ingest.Reader, args: Args) -> ingest.Reader:
    """``reader`` with those of its settings replaced that the command line gives."""

    def given(*names: str) -> dict:
        return {
            name: getattr(args, name)
            for name in names
            if getattr(args, name, None) is not None
        }

    limits = replace(
        reader.limits, **given("min_rows", "max_wait_seconds", "max_rows", "max_files")
    )
    return replace(reader, limits=limits, **given("table", "start", "interval_seconds"))


def _validate_row_limit_args(args: Args, reads_folder: object) -> None:
    if reads_folder and any(
        getattr(args, name, None)
        for name in ("min_rows", "max_wait_seconds", "max_rows")
    ):
        raise SystemExit(
            "A folder is read in whole files. Limit its batches with --max-files, not by rows or time."
        )


def _restart_policy(args: Args) -> dict:
    return {"max_attempts": args.attempts, "pause_seconds": args.pause_seconds}


def _run_readers(
    choose: Callable[[Warehouse], Sequence[ingest.Reader]],
    spark: SparkSession,
    args: Args,
) -> None:
    _validate_row_limit_args(args, args.topic_folder)
    warehouse = _warehouse(spark, args)
    readers = [_apply_reader_overrides(reader, args) for reader in choose(warehouse)]
    if args.resume_from:
        commits = read_parquet(spark, [args.resume_from], COMMITS)
        readers = [ingest.resume_from_commits(reader, commits) for reader in readers]
    ingest.run_readers(
        warehouse,
        _build_topic(args),
        *readers,
        follow=args.follow,
        **_restart_policy(args),
    )


def _follow_tables(
    warehouse: Warehouse, live: str, limits: BatchLimits, interval_seconds: float | None
) -> StreamingQuery:
    """The sources are opened anew at each start, which moves their positions past the dates closed since."""
    job, sources = _TABLE_STREAMS[live]
    return job(
        warehouse,
        *[warehouse.stream(name, live, limits) for name in sources],
        interval_seconds,
    )


def _keep_live_table(spark: SparkSession, args: Args) -> None:
    warehouse = _warehouse(spark, args)
    interval_seconds = args.interval_seconds if args.follow else None
    limits = BatchLimits(max_rows=args.max_rows, max_files=args.max_files)
    limits = limits.sized_for(spark.sparkContext.defaultParallelism)
    _validate_row_limit_args(args, args.table in _TABLE_STREAMS or args.topic_folder)
    if args.table in _TOPIC_STREAMS:
        start = partial(
            _TOPIC_STREAMS[args.table], warehouse, _build_topic(args), limits=limits
        )
    else:
        start = partial(_follow_tables, warehouse, args.table, limits)
    renew_seconds = (
        RENEW_SECONDS if args.follow and args.table in _TABLE_STREAMS else None
    )
    supervise_queries(
        partial(start, interval_seconds=interval_seconds),
        renew_seconds=renew_seconds,
        **_restart_policy(args),
    )


def _run_batch_job(
    job: Callable[[Warehouse], object], spark: SparkSession, args: Args
) -> None:
    job(_warehouse(spark, args))


def _adopt(spark: SparkSession, args: Args) -> None:
    _warehouse(spark, args).adopt(args.table, args.path)


def _retrain(spark: SparkSession, args: Args) -> None:
    log.info(
        "Saved model version %d",
        retraining.retrain(_warehouse(spark, args), args.penalty).version,
    )


def _restore_model(spark: SparkSession, args: Args) -> None:
    restored = restore_model(_warehouse(spark, args), args.version)
    log.info("Serving version %d again, as version %d", args.version, restored.version)


def _replay_rejected(spark: SparkSession, args: Args) -> None:
    readers = [
        replace(ingest.RAW_READER, table=args.raw),
        replace(ingest.FEATURE_READER, table=args.features),
    ]
    quarantine.replay_rejected(_warehouse(spark, args), readers, args.quarantine)


def _list_superseded(spark: SparkSession, args: Args) -> None:
    for path in _warehouse(spark, args).superseded(args.keep):
        print(path)


def _upkeep(spark: SparkSession, args: Args) -> None:
    report = nightly.run_upkeep(_warehouse(spark, args), args.now, args.keep)
    for table, dates in report.merged_dates.items():
        log.info("Merged the files of %d dates in %s", len(dates), table)
    for table, buckets in report.compacted_buckets.items():
        log.info("Rewrote %d buckets of %s", buckets, table)
    for path in report.superseded:
        print(path)


def _expire(spark: SparkSession, args: Args) -> None:
    report = retention.expire_reviews(
        _warehouse(spark, args), args.now, args.days, args.keep
    )
    for table in report.changed_tables:
        log.info("%s now begins with the rows stored on %s", table, report.kept_from)
    for path in report.superseded:
        print(path)


def _text_only(spark: SparkSession, args: Args) -> None:
    _write_or_show(
        experiments.predict_from_text(
            read_table(spark, args.data, "reviews_for_ml"), args.cutoff
        ),
        args,
    )


def _run_all(spark: SparkSession, args: Args) -> None:
    analytics.run_pipeline(_warehouse(spark, args), _build_topic(args))


def _publish(spark: SparkSession, args: Args) -> None:
    publishing.replay_archive(
        _warehouse(spark, args).table(args.table, RAW_REVIEWS).read(),
        _build_topic(args),
    )


def _publish_reviews(spark: SparkSession, args: Args) -> None:
    publishing.replay_archive(
        read_table(spark, args.data, "raw_reviews"), _build_topic(args)
    )


def _report(spark: SparkSession, args: Args) -> None:
    (report,) = (report for report in _REPORTS if report.__name__ == args.name)
    _write_or_show(report(spark, args.data), args)


def _check_topic(spark: SparkSession, args: Args) -> None:
    commits = _warehouse(spark, args).read("consumer_commits")
    _write_or_show(
        _TOPIC_CHECKS[args.name](_build_topic(args).read(spark), commits), args
    )


def _write_or_show(result: DataFrame, args: Args) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)


def _warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder of the tables, models and saved progress",
    )
    parser.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="database in Spark's catalog"
    )


def _topic_options(parser: argparse.ArgumentParser) -> None:
    kinds = parser.add_mutually_exclusive_group()
    kinds.add_argument("--kafka-servers", help="bootstrap servers of the broker")
    kinds.add_argument("--topic-folder", help="folder that stands in for the topic")
    parser.add_argument("--kafka-topic", default="reviews")
    parser.add_argument(
        "--kafka-partitions",
        type=int,
        default=0,
        help="needed only to start from given offsets",
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping once caught up",
    )
    parser.add_argument(
        "--interval-seconds", type=float, help="time between batches when following"
    )
    parser.add_argument(
        "--max-rows", type=int, help="most messages in a batch from Kafka"
    )
    parser.add_argument(
        "--max-files", type=int, help="most files in a batch from a folder"
    )
    parser.add_argument(
        "--attempts",
        type=int,
        default=MAX_ATTEMPTS,
        help="how often a failing query is started",
    )
    parser.add_argument(
        "--pause-seconds",
        type=float,
        default=RESTART_PAUSE_SECONDS,
        help="wait before a restart",
    )


def _reader_options(parser: argparse.ArgumentParser) -> None:
    first_run = parser.add_mutually_exclusive_group()
    first_run.add_argument(
        "--start",
        type=_start_position,
        help='first run only: earliest, latest, an ISO time, or {"partition": offset}',
    )
    first_run.add_argument(
        "--resume-from",
        metavar="PATH",
        help="first run only: a commit log to take positions from",
    )
    parser.add_argument(
        "--min-rows",
        type=int,
        help="messages that a Kafka batch waits for (raw reader: 10)",
    )
    parser.add_argument(
        "--max-wait-seconds",
        type=int,
        help="how long it waits for them (raw reader: 60)",
    )


def _retention_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep",
        type=int,
        default=RETAINED_VERSIONS,
        help="newest states of a table whose files must stay",
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the result as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="a warehouse, or a folder with one <table>.parquet per table",
    )
    _output_options(parser)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reviewtide", description="Review ingestion, sentiment scoring and reporting."
    )
    parser.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def command(
        name: str, summary: str, run: Command, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    streaming = (_warehouse_options, _topic_options, _stream_options)
    both = partial(_run_readers, lambda _: [ingest.RAW_READER, ingest.FEATURE_READER])
    command(
        "ingest",
        "Stream the topic into the raw archive and the feature table.",
        both,
        *streaming,
        _reader_options,
    )
    for name, summary, choose in (
        (
            "ingest-raw",
            "Stream the topic into the raw archive.",
            lambda _: [ingest.RAW_READER],
        ),
        (
            "ingest-features",
            "Stream the topic into the feature table.",
            lambda _: [ingest.FEATURE_READER],
        ),
        (
            "score-stream",
            "Score messages on arrival.",
            lambda warehouse: [build_scoring_reader(warehouse)],
        ),
    ):
        single = command(
            name, summary, partial(_run_readers, choose), *streaming, _reader_options
        )
        single.add_argument("--table", help="name of the table to append to")

    live = command("keep", "Keep a live table current.", _keep_live_table, *streaming)
    live.add_argument("table", choices=[*_TOPIC_STREAMS, *_TABLE_STREAMS])
    live.set_defaults(interval_seconds=ingest.FEATURE_READER.interval_seconds)

    daily_job = command(
        "retrain",
        "The daily job: train a new model and serve it.",
        _retrain,
        _warehouse_options,
    )
    daily_job.add_argument(
        "--penalty", type=float, default=DEFAULT_PENALTY, help="L2 strength"
    )
    restore = command(
        "restore-model",
        "Serve an older model version again.",
        _restore_model,
        _warehouse_options,
    )
    restore.add_argument("version", type=int)
    for name, summary, job in _BATCH_JOB_SPECS:
        command(name, summary, partial(_run_batch_job, job), _warehouse_options)
    command(
        "run-all",
        "Ingest, retrain, rescore and create the view.",
        _run_all,
        _warehouse_options,
        _topic_options,
    )

    again = command(
        "replay-rejected",
        "Store refused messages that now pass.",
        _replay_rejected,
        _warehouse_options,
    )
    again.add_argument(
        "--quarantine", default="rejected_messages", help="table of refused messages"
    )
    again.add_argument(
        "--raw", default=ingest.RAW_READER.table, help="table that the raw reader fills"
    )
    again.add_argument(
        "--features",
        default=ingest.FEATURE_READER.table,
        help="table that the feature reader fills",
    )

    clearing = (_warehouse_options, _retention_options)
    command(
        "list-superseded", "Print the folders that may go.", _list_superseded, *clearing
    )
    expire = command(
        "expire",
        "The daily job: take out old reviews, and print what may go.",
        _expire,
        *clearing,
    )
    expire.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="ISO time to count back from (default: now)",
    )
    expire.add_argument(
        "--days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="days for which a review is kept",
    )
    upkeep = command(
        "upkeep",
        "The nightly job: merge small files, and print what may go.",
        _upkeep,
        *clearing,
    )
    upkeep.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="ISO time whose date stays open (default: now)",
    )

    adopt = command(
        "adopt",
        "Start a new table from existing Parquet data, in place.",
        _adopt,
        _warehouse_options,
    )
    adopt.add_argument("table", choices=TABLES)
    adopt.add_argument("path")

    replay = command(
        "publish",
        "Replay the raw archive onto a topic.",
        _publish,
        _warehouse_options,
        _topic_options,
    )
    replay.add_argument(
        "--table", default="raw_reviews", help="a table with the raw archive's columns"
    )
    reviews = command(
        "publish-reviews",
        "Put a data set's raw reviews on a topic.",
        _publish_reviews,
        _topic_options,
    )
    reviews.add_argument(
        "--data",
        required=True,
        help="a warehouse, or a folder with raw_reviews.parquet",
    )

    report = command(
        "report",
        "Show a report, or write it to a new folder.",
        _report,
        _report_options,
    )
    report.add_argument(
        "name",
        choices=[job.__name__ for job in _REPORTS],
        metavar="NAME",
        help="one of those below",
    )
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "reports:\n" + "\n".join(
        f"  {job.__name__:28}{job.__doc__}" for job in _REPORTS
    )
    checking = (_warehouse_options, _topic_options, _output_options)
    check = command(
        "check-topic",
        "Report on the messages that a topic holds now.",
        _check_topic,
        *checking,
    )
    check.add_argument(
        "name", choices=_TOPIC_CHECKS, metavar="NAME", help="%(choices)s"
    )
    trial = command(
        "text-only",
        "Train on earlier texts alone and predict later ones.",
        _text_only,
        _report_options,
    )
    trial.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="ISO time at which training ends",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reviewtide").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(args.master), args)
    except (
        NoModelError,
        NoTrainingRowsError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        raise SystemExit(str(error)) from error
