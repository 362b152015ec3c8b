"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from reviewtide.models.store import load_model
from reviewtide.operators.messages import (
    decode_for_archive,
    decode_for_features,
    is_accepted,
)
from reviewtide.plans.lifecycle.analytics import sentiment_analytics_view
from reviewtide.plans.model_quality import metrics
from reviewtide.plans.reports import products, ratings, wording
from reviewtide.plans.topic_health import offsets
from reviewtide.plans.upkeep import repair
from reviewtide.sources.datasets import read_table
from tests.support import executed_plan, overriding


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with overriding(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        yield


def columns_read(plan: str) -> set[str]:
    return {
        name
        for scan in re.findall(r"FileScan parquet \S*?\[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", scan)
    }


def test_scoring_runs_in_single_pass_without_shuffle_or_join(spark, awkward_dir):
    model = load_model(read_table(spark, awkward_dir, "model_weights"))
    plan = executed_plan(model.score(read_table(spark, awkward_dir, "reviews_for_ml")))
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("regexp_replace"),
    ) == (1, 1, 1)
    assert (
        "Exchange" not in plan and "Join" not in plan and "BatchEvalPython" not in plan
    )


@pytest.mark.parametrize("decode", [decode_for_archive, decode_for_features])
def test_json_is_parsed_once_with_downstream_filter(spark, awkward_dir, decode):
    plan = executed_plan(
        decode(read_table(spark, awkward_dir, "review_messages")).filter(is_accepted())
    )
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_analytics_view_shuffles_once_and_prunes_review_text(spark, awkward_dir):
    plan = executed_plan(sentiment_analytics_view(spark, awkward_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "product" in columns_read(plan) and "review_text" not in columns_read(plan)


@pytest.mark.parametrize(
    "report",
    [
        products.worst_reviews_per_product,
        products.best_products_by_location,
        products.weekly_product_movers,
        wording.distinctive_words,
        wording.complaint_phrases,
        metrics.uncertain_predictions,
    ],
)
def test_top_n_reports_apply_window_group_limit_before_shuffle(
    spark, awkward_dir, report
):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert re.search(
            r"WindowGroupLimit .* Partial", executed_plan(report(spark, awkward_dir))
        )


@pytest.mark.parametrize(
    "report, unread",
    [
        (products.product_scorecard, "review_text"),
        (ratings.product_standing_at_review, "review_text"),
        (metrics.probability_calibration, "review_text"),
        (repair.feature_outage_periods, "review_text"),
        (offsets.consumer_lag, "value"),
        (offsets.lost_offset_ranges, "value"),
        (offsets.size_or_age_batches, "value"),
    ],
)
def test_reports_prune_wide_column_and_use_only_equi_joins(
    spark, awkward_dir, report, unread
):
    plan = executed_plan(report(spark, awkward_dir))
    assert columns_read(plan) and unread not in columns_read(plan)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
