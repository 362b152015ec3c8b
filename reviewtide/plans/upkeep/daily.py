"""Daily aggregates of the feature table: an incrementally updated summary and data quality counts."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_micros,
    try_divide,
    when,
)

from reviewtide.functions.sentiment import (
    is_valid_label,
    rating_to_label,
    valid_rating_or_null,
)
from reviewtide.functions.text import has_letter
from reviewtide.functions.times import (
    DAY,
    timestamp_literal,
    time_bucket_index,
    utc_date,
)
from reviewtide.operators.joins import semi_join, lookup_join
from reviewtide.schemas import BIGINT, CATEGORIES, DATE, STRING, columns
from reviewtide.sources.datasets import read_table, create_scratch_warehouse
from reviewtide.sources.keyed_tables import KeyedTable
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.runner import start_query

# last_batch identifies the latest merge that changed a group, and added_count is the number of reviews it added.
DAILY_SUMMARY = columns(
    review_date=DATE,
    category=STRING,
    review_count=BIGINT,
    rated_count=BIGINT,
    star_sum=BIGINT,
    last_batch=STRING,
    added_count=BIGINT,
)

# Cutoff that splits a dataset's rows into the initial load and the incremental merge.
INITIAL_SUMMARY_CUTOFF = datetime(2024, 1, 15, 12, tzinfo=timezone.utc)

_GROUP_KEYS = ["review_date", "category"]

# Maximum number of time ranges in a scan filter. Above this, ranges are merged across the shortest gaps.
_TIME_RANGES = 64


def _summary_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("daily_summary", DAILY_SUMMARY, _GROUP_KEYS)


def _build_date_pushdown_filter(batch_df: DataFrame) -> Column:
    """Build a ``timestamp`` filter that covers the dates in ``batch_df`` and supports Parquet predicate pushdown."""
    timestamp = col("timestamp")
    distinct_days = (
        batch_df.select(time_bucket_index(timestamp, DAY).alias("day"))
        .distinct()
        .toArrow()["day"]
    )
    days = sorted(distinct_days.drop_null().to_pylist())
    gaps = [(days[index] - days[index - 1], index) for index in range(1, len(days))]
    split_indices = sorted(
        index
        for gap, index in sorted(gaps, reverse=True)[: _TIME_RANGES - 1]
        if gap > 1
    )
    range_filters = [
        timestamp.between(
            *[
                timestamp_micros(lit(bound))
                for bound in (days[start] * DAY, (days[end - 1] + 1) * DAY - 1)
            ]
        )
        for start, end in zip([0, *split_indices], [*split_indices, len(days)])
        if days
    ]
    return reduce(
        or_,
        range_filters,
        timestamp.isNull() if distinct_days.null_count else lit(False),
    )


def merge_into_summary(
    warehouse: Warehouse, batch_df: DataFrame, features_df: DataFrame, batch_id: str
) -> None:
    """Update ``daily_summary`` for the new rows in ``batch_df``, a subset of all stored rows in ``features_df``.

    Affected dates are recomputed and changed groups are upserted. Stored counters are never incremented, so the
    merge is idempotent, even under a different batch ID. Most reviews are stored soon after they are written,
    so file statistics let the scan skip files for other dates.
    """
    table = _summary_table(warehouse)
    review_date = utc_date("timestamp").alias("review_date")
    pruned_df = features_df.filter(_build_date_pushdown_filter(batch_df))
    counts_df = pruned_df.groupBy(review_date, "category").agg(
        count("*").alias("review_count"),
        count(valid_rating_or_null()).alias("rated_count"),
        coalesce(F.sum(valid_rating_or_null()), lit(0)).alias("star_sum"),
    )
    affected_df = semi_join(counts_df, batch_df.select(review_date), ["review_date"])
    existing_df = table.read().select(*_GROUP_KEYS, col("review_count").alias("before"))
    audit_columns = {
        "last_batch": lit(batch_id),
        "added_count": col("review_count") - coalesce("before", lit(0)),
    }
    table.upsert(
        lookup_join(affected_df, existing_df, _GROUP_KEYS, "left")
        .withColumns(audit_columns)
        .filter(col("added_count") != 0),
        batch_id,
    )


def update_daily_summary(warehouse: Warehouse) -> None:
    """Merge the rows added to the feature table since the last update, or all rows on the first run.

    New rows are detected by file rather than by storage timestamp, because a slow writer such as a backfill
    can finish after rows with later timestamps have been merged.
    """

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        merge_into_summary(
            warehouse, batch_df, warehouse.read("reviews_for_ml"), batch_id
        )

    stream_df = warehouse.stream("reviews_for_ml", "daily_summary")
    start_query(
        stream_df, warehouse.checkpoint("daily_summary"), merge_batch
    ).awaitTermination()


def read_summary_with_changes(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Return the summary with each group's change status from the latest merge, identified by ``batch_id``."""
    summary_df = _summary_table(warehouse).read()
    added_count = when(col("last_batch") == batch_id, col("added_count")).otherwise(0)
    status = (
        when(added_count == 0, "unchanged")
        .when(added_count == col("review_count"), "new")
        .otherwise("restated")
    )
    return summary_df.select(
        *_GROUP_KEYS,
        "review_count",
        added_count.alias("added_count"),
        try_divide("star_sum", "rated_count").alias("mean_rating"),
        status.alias("status"),
    )


def _quality_checks() -> dict[str, Column]:
    """Return the failure condition of each data quality check. A null result does not count as a failure."""
    timestamp = col("timestamp")
    return {
        "no_text": ~has_letter("review_text"),
        "bad_rating": valid_rating_or_null().isNull(),
        "no_label": col("sentiment_bias").isNull() | ~is_valid_label(),
        "label_conflicts": is_valid_label()
        & (col("sentiment_bias") != rating_to_label()),
        "bad_category": col("category").isNull() | ~col("category").isin(*CATEGORIES),
        "bad_time": timestamp.isNull() | (timestamp > col("processed_at")),
    }


def check_features(features_df: DataFrame) -> DataFrame:
    """Count rows with duplicate IDs and failures of each data quality check, per storage date."""
    return features_df.groupBy(utc_date("processed_at").alias("processed_date")).agg(
        count("*").alias("row_count"),
        (count("*") - count_distinct("review_id")).alias("repeated_rows"),
        *[
            count_if(condition).alias(name)
            for name, condition in _quality_checks().items()
        ],
    )


def restate_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the rows stored before ``INITIAL_SUMMARY_CUTOFF``, merge in the rest, and report the changes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    features_df = read_table(spark, data_dir, "reviews_for_ml")
    is_incremental = col("processed_at") >= timestamp_literal(INITIAL_SUMMARY_CUTOFF)
    initial_df = features_df.filter(col("processed_at").isNull() | ~is_incremental)
    merge_into_summary(warehouse, initial_df, initial_df, "first")
    merge_into_summary(
        warehouse, features_df.filter(is_incremental), features_df, "later"
    )
    return read_summary_with_changes(warehouse, "later")


def daily_feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of feature rows with data quality issues that would distort training or reporting."""
    return check_features(read_table(spark, data_dir, "reviews_for_ml"))
