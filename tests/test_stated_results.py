"""Check that every job with a reference SQL query matches it on sample, edge-case and empty data."""

import pytest

from reviewtide.plans.lifecycle import analytics, encoding, retraining, scoring
from reviewtide.plans.model_quality import drift, metrics, versions
from reviewtide.plans.reports import products, ratings, sentiment, wording
from reviewtide.plans.topic_health import fields, offsets
from reviewtide.plans.upkeep import (
    audits,
    compaction,
    daily,
    quarantine,
    repair,
    retention,
)
from reviewtide.stated_sql import load_reference_sql
from reviewtide.streaming import (
    ingest,
    periods,
    prediction_wait,
    product_totals,
    sessions,
    topic_jobs,
)
from reviewtide.streaming.scoring import score_review_stream
from tests.support import assert_same_rows, run_sql

JOBS = [
    ingest.ingest_raw_reviews,
    ingest.ingest_review_features,
    ingest.ingest_both_tables,
    ingest.resume_raw_ingest,
    ingest.quarantine_rejected_messages,
    quarantine.replay_rejected_messages,
    score_review_stream,
    topic_jobs.tail_topic_batches,
    topic_jobs.stream_drop_redeliveries,
    topic_jobs.upsert_latest_reviews,
    periods.stream_hourly_sentiment,
    periods.stream_negative_alerts,
    product_totals.stream_product_totals,
    sessions.stream_reviewer_sessions,
    prediction_wait.stream_prediction_wait,
    analytics.sentiment_analytics_view,
    encoding.encode_review_features,
    retraining.export_training_set,
    retraining.warm_start_retrain,
    scoring.rescore_reviews,
    scoring.score_new_reviews,
    scoring.predict_missing_reviews,
    scoring.join_stored_predictions,
    fields.message_field_profile,
    offsets.consumer_lag,
    offsets.reader_setbacks,
    offsets.lost_offset_ranges,
    offsets.size_or_age_batches,
    repair.feature_outage_periods,
    repair.backfill_features_from_raw,
    repair.reconcile_raw_and_features,
    compaction.compact_raw_archive,
    retention.expire_old_reviews,
    daily.restate_daily_summary,
    daily.daily_feature_checks,
    audits.daily_review_funnel,
    audits.scored_table_audit,
    sentiment.category_band_shares,
    sentiment.rating_band_crosstab,
    sentiment.sentiment_rollup,
    sentiment.daily_sentiment_trend,
    sentiment.weekday_hour_heatmap,
    sentiment.review_length_by_band,
    wording.distinctive_words,
    wording.complaint_phrases,
    products.product_scorecard,
    products.best_products_by_location,
    products.weekly_product_movers,
    products.negative_spike_days,
    products.worst_reviews_per_product,
    ratings.product_standing_at_review,
    ratings.adjusted_product_ratings,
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
]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(load_reference_sql(job.__name__), data_dir)
    assert expected or data == "empty_dir"
    assert_same_rows(job(spark, data_dir), expected)
