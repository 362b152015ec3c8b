"""Tests for idempotency and failure recovery of jobs that write tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds

from reviewtide.models.store import (
    NoModelError,
    load_current_model,
    load_model,
    restore_model,
    save_model,
)
from reviewtide.models.training import NoTrainingRowsError
from reviewtide.operators.layout import create_local_df
from reviewtide.plans.lifecycle import analytics, retraining, scoring
from reviewtide.plans.upkeep import compaction, daily, repair
from reviewtide.schemas import FEATURES, PREDICTIONS, SCORED
from reviewtide.sources.datasets import (
    read_table,
    open_recorded_topic,
    create_scratch_warehouse,
)
from reviewtide.stated_sql import load_reference_sql
from tests.support import (
    FaultInjector,
    assert_same_rows,
    make_model,
    collect_rows,
    measure_rows_read,
    run_sql,
    utc,
)


def add_features(warehouse, *rows: dict) -> None:
    warehouse.table("reviews_for_ml").append(
        create_local_df(
            warehouse.spark, [{"review_id": "r"} | row for row in rows], FEATURES
        )
    )


def test_analytics_view_reflects_only_latest_rescoring(spark, warehouse):
    add_features(warehouse, {}, {})
    analytics.create_analytics_view(warehouse)

    def get_band_counts():
        return spark.sql(
            f"SELECT sentiment_category, review_count FROM {warehouse.qualified('sentiment_analytics')}"
        ).collect()

    assert get_band_counts() == []
    for weights, band in (((0, 9, 0), "very positive"), ((9, 0, 0), "very negative")):
        save_model(warehouse, make_model(spark, _intercept=weights))
        assert scoring.rescore(warehouse).schema == SCORED
        assert get_band_counts() == [(band, 2)]


def test_rescore_without_model_raises_clear_error(warehouse):
    with pytest.raises(NoModelError, match="Train one before scoring"):
        scoring.rescore(warehouse)


def test_failed_refresh_preserves_latest_model_and_table(spark, warehouse):
    add_features(warehouse, {"sentiment_bias": "mixed"})
    save_model(warehouse, make_model(spark, _intercept=(0, 9, 0)))
    original_rows = collect_rows(scoring.rescore(warehouse))
    with pytest.raises(NoTrainingRowsError):
        scoring.refresh(warehouse)
    assert load_current_model(warehouse).version == 1

    add_features(warehouse, {"sentiment_bias": "negative"})
    FaultInjector(warehouse.table("processed_reviews"), "replace", "before")
    with pytest.raises(OSError):
        scoring.refresh(warehouse)
    assert collect_rows(warehouse.read("processed_reviews")) == original_rows
    assert {
        row.predicted_sentiment_bias for row in scoring.rescore(warehouse).collect()
    } == {"negative"}


def test_retraining_fits_sample_reviews(spark, sample_dir):
    report = collect_rows(retraining.retrain_sentiment_model(spark, sample_dir))
    counts = run_sql(
        f"SELECT sentiment_bias, count(*) AS n FROM ({load_reference_sql('export_training_set')}) GROUP BY 1",
        sample_dir,
    )
    assert {row["label"]: row["training_rows"] for row in report} == {
        row["sentiment_bias"]: row["n"] for row in counts
    }
    total = sum(row["n"] for row in counts)
    assert sum(row["predicted_rows"] for row in report) == total
    assert sum(row["correct_rows"] for row in report) > 0.9 * total
    assert all(row["mean_own_prob"] > 0.8 for row in report)


def test_retrained_model_scores_every_row_once(spark, awkward_dir):
    scored_df = scoring.retrain_and_rescore(spark, awkward_dir)
    input_cols = scored_df.columns[:5]
    assert_same_rows(
        scored_df.select(*input_cols),
        read_table(spark, awkward_dir, "reviews_for_ml").select(*input_cols),
    )
    for row in scored_df.collect():
        assert row.p_negative + row.p_positive + row.p_neutral == pytest.approx(1)
        assert row[f"p_{row.predicted_sentiment_bias}"] == max(
            row.p_negative, row.p_positive, row.p_neutral
        )


def test_full_pipeline_is_idempotent(spark, warehouse, sample_dir):
    expected = run_sql(
        f"""SELECT category, rating, ("timestamp" AT TIME ZONE 'UTC')::DATE AS review_date, count(*) AS review_count
            FROM ({load_reference_sql('ingest_review_features')}) GROUP BY ALL""",
        sample_dir,
    )
    for _ in range(2):
        totals_df = analytics.daily_totals(
            analytics.run_pipeline(warehouse, open_recorded_topic(spark, sample_dir))
        )
        assert_same_rows(totals_df.drop("match_count", "mean_score"), expected)
    assert warehouse.read("raw_reviews").count() == len(
        run_sql(load_reference_sql("ingest_raw_reviews"), sample_dir)
    )
    assert totals_df.agg(F.sum("match_count") / F.sum("review_count")).first()[0] > 0.85
    score_by_rating = dict(totals_df.groupBy("rating").avg("mean_score").collect())
    assert score_by_rating[1] < -0.5 and score_by_rating[5] > 0.5


@pytest.mark.parametrize(
    "job, table",
    [(repair.backfill, "reviews_for_ml"), (scoring.score_missing, "processed_reviews")],
)
def test_backfill_preserves_existing_rows_and_is_idempotent(
    spark, awkward_dir, job, table
):
    warehouse = create_scratch_warehouse(
        spark,
        awkward_dir,
        "raw_reviews",
        "reviews_for_ml",
        "processed_reviews",
        "model_weights",
    )
    inserted_df = job(warehouse)
    assert not inserted_df.isEmpty() and job(warehouse).isEmpty()
    assert_same_rows(
        warehouse.read(table).drop("probs"),
        read_table(spark, awkward_dir, table).union(inserted_df).drop("probs"),
    )


def test_predict_missing_covers_all_reviews_and_is_idempotent(spark, awkward_dir):
    warehouse = create_scratch_warehouse(
        spark, awkward_dir, "reviews_for_ml", "review_predictions", "model_weights"
    )
    assert (
        not scoring.predict_missing(warehouse).isEmpty()
        and scoring.predict_missing(warehouse).isEmpty()
    )
    predictions_df = warehouse.read("review_predictions").filter(
        "predicted_sentiment_bias IS NOT NULL"
    )
    assert (
        warehouse.read("reviews_for_ml")
        .join(predictions_df, "review_id", "anti")
        .isEmpty()
    )


def test_prediction_with_null_label_is_treated_as_missing(spark, warehouse):
    add_features(warehouse, {})
    warehouse.table("review_predictions").append(
        create_local_df(spark, [{"review_id": "r"}], PREDICTIONS)
    )
    save_model(warehouse, make_model(spark, _intercept=(0, 9, 0)))
    assert [
        row.predicted_sentiment_bias
        for row in scoring.predict_missing(warehouse).collect()
    ] == ["positive"]


@pytest.mark.parametrize(
    "job", [compaction.compact_archive, retraining.write_training_set]
)
def test_rerun_overwrites_previous_output(spark, awkward_dir, job):
    warehouse = create_scratch_warehouse(
        spark, awkward_dir, "raw_reviews", "reviews_for_ml"
    )
    assert_same_rows(job(warehouse), job(warehouse))


def test_warm_start_adds_version_and_preserves_previous_versions(spark, awkward_dir):
    warehouse = create_scratch_warehouse(
        spark, awkward_dir, "reviews_for_ml", "model_weights"
    )
    original_df = read_table(spark, awkward_dir, "model_weights")
    assert (
        retraining.warm_start(warehouse).version == load_model(original_df).version + 1
    )
    assert_same_rows(
        warehouse.read("model_weights").filter(
            col("model_version") <= load_model(original_df).version
        ),
        original_df,
    )


def test_restore_model_republishes_previous_version(spark, warehouse):
    first_model = save_model(warehouse, make_model(spark, _intercept=(0, 9, 0)))
    save_model(warehouse, make_model(spark, _intercept=(9, 0, 0)))
    with pytest.raises(NoModelError, match="no model version 7"):
        restore_model(warehouse, 7)
    assert (
        restore_model(warehouse, 1).version
        == load_current_model(warehouse).version
        == 3
    )
    assert_same_rows(load_current_model(warehouse).weights, first_model.weights)


def make_feature_row(event_time: str, processed_at: str | None, rating: int) -> dict:
    return {
        "timestamp": utc(event_time),
        "processed_at": processed_at and utc(processed_at),
        "rating": rating,
    }


def test_summary_merge_upserts_only_affected_groups_and_is_idempotent(spark, warehouse):
    old_rows = [
        make_feature_row("2024-01-01", None, 1),
        make_feature_row("2024-01-02", "2024-01-02", 2),
    ]
    new_rows = [
        make_feature_row("2024-01-01", "2024-01-09", 5),
        make_feature_row("2024-01-09", "2024-01-09", 0),
    ]
    batch_df = create_local_df(spark, new_rows, FEATURES)
    full_df = create_local_df(spark, old_rows + new_rows, FEATURES)
    daily.merge_into_summary(
        warehouse, *[create_local_df(spark, old_rows, FEATURES)] * 2, "first"
    )
    for batch_id in ("later", "later", "under another name"):
        daily.merge_into_summary(warehouse, batch_df, full_df, batch_id)

    summary = {
        row.review_date.day: tuple(row[2:])
        for row in daily.read_summary_with_changes(warehouse, "later").collect()
    }
    assert summary == {
        1: (2, 1, 3.0, "restated"),
        2: (1, 0, 2.0, "unchanged"),
        9: (1, 1, None, "new"),
    }
    assert warehouse.opened["daily_summary"].changes().count() == 2 + 2

    rows_before_compaction = collect_rows(warehouse.read("daily_summary"))
    warehouse.opened["daily_summary"].compact()
    daily.merge_into_summary(warehouse, full_df, full_df, "first")
    assert_same_rows(warehouse.read("daily_summary"), rows_before_compaction)


def test_summary_counts_each_row_once_regardless_of_processing_time(warehouse):
    for processed_at in ("2024-01-09", "2024-01-02", None):
        add_features(warehouse, make_feature_row("2024-01-01", processed_at, 4))
        daily.update_daily_summary(warehouse)
    daily.update_daily_summary(warehouse)
    assert [
        (row.review_count, row.star_sum)
        for row in warehouse.read("daily_summary").collect()
    ] == [(3, 12)]


def test_rows_read_by_daily_merge_do_not_grow_with_history(spark, warehouse):
    def append_days(start_day, end_day):
        timestamp = timestamp_seconds(col("id") * 864)
        df = spark.range(100 * start_day, 100 * end_day, 1, 1).select(
            timestamp.alias("timestamp"), timestamp.alias("processed_at")
        )
        df = df.unionByName(
            create_local_df(spark, [], FEATURES), allowMissingColumns=True
        )
        return warehouse.table("reviews_for_ml").append_and_read(df)

    def measure_merge_reads(batch_df, batch_id):
        features_df = warehouse.read("reviews_for_ml")
        return measure_rows_read(
            spark,
            lambda: daily.merge_into_summary(
                warehouse, batch_df, features_df, batch_id
            ),
        )

    append_days(0, 4)
    baseline = measure_merge_reads(append_days(4, 5), "early")
    append_days(5, 49)
    assert (
        100
        <= baseline
        <= measure_merge_reads(append_days(49, 50), "late")
        <= baseline + 1
        < 400
    )


def test_merge_of_many_non_contiguous_dates_aggregates_only_those_dates(
    spark, warehouse
):
    df = spark.range(-300, 300).select(
        timestamp_seconds(col("id") * 86_400).alias("timestamp"), "id"
    )
    df = df.unionByName(create_local_df(spark, [], FEATURES), allowMissingColumns=True)
    daily.merge_into_summary(warehouse, df.filter("id % 3 = 0"), df, "scattered")
    assert warehouse.read("daily_summary").count() == 200
