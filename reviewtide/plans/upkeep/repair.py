"""Reconcile and backfill the feature table against the raw archive, which consumes the same topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    nullif,
    sequence,
    unix_micros,
    when,
)

from reviewtide.functions.text import digest, text_length
from reviewtide.functions.times import (
    DAY,
    MINUTE,
    timestamp_literal,
    seconds_between,
    time_bucket_index,
)
from reviewtide.operators.gaps import find_gaps
from reviewtide.operators.joins import anti_join, salted_lookup_join
from reviewtide.operators.layout import materialize_with_stats
from reviewtide.operators.messages import raw_to_reviews
from reviewtide.schemas import UNKNOWN_LABEL, UNKNOWN_LOCATION
from reviewtide.sources.datasets import (
    REPLAY_CLOCK,
    read_tables,
    create_scratch_warehouse,
)
from reviewtide.sources.warehouse import Warehouse

# Any longer interval between writes to the feature table counts as an ingestion gap.
MAX_INGESTION_GAP = 10 * MINUTE


def find_ingestion_gaps(features: DataFrame) -> DataFrame:
    """Return the gaps between consecutive ``processed_at`` values that exceed ``MAX_INGESTION_GAP``.

    No such gap fits inside a time bucket of that size, so only each bucket's min and max timestamps are needed.
    """
    bucket_bounds = (
        features.filter(col("processed_at").isNotNull())
        .groupBy(time_bucket_index("processed_at", MAX_INGESTION_GAP))
        .agg(
            array_distinct(array(F.min("processed_at"), F.max("processed_at"))).alias(
                "ends"
            )
        )
        .select(explode("ends").alias("time"))
    )
    gaps = find_gaps(
        bucket_bounds.withColumn("micros", unix_micros("time")),
        [],
        "micros",
        MAX_INGESTION_GAP,
        30 * DAY,
    )
    return gaps.select(
        col("before.time").alias("silent_from"), col("after.time").alias("silent_until")
    )


def find_outages(features: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the ingestion gaps during which the raw archive received reviews missing from the feature table.

    Raw rows are equi-joined to gaps on the day, so each row is only compared with that day's few gaps.
    """
    gap_columns = ["silent_from", "silent_until"]
    days = explode(
        sequence(
            time_bucket_index("silent_from", DAY),
            time_bucket_index("silent_until", DAY),
        )
    )
    reviews_in_gaps = (
        raw.select(
            "review_id",
            "ingested_at",
            time_bucket_index("ingested_at", DAY).alias("day"),
        )
        .join(
            materialize_with_stats(
                find_ingestion_gaps(features).withColumn("day", days)
            ),
            "day",
        )
        .filter(
            (col("ingested_at") > col("silent_from"))
            & (col("ingested_at") < col("silent_until"))
        )
        .groupBy(*gap_columns, "review_id")
        .count()
    )
    return (
        anti_join(reviews_in_gaps, features, ["review_id"])
        .groupBy(*gap_columns)
        .agg(F.sum("count").alias("missed_rows"), count("*").alias("missed_reviews"))
        .select(
            *gap_columns,
            seconds_between(*gap_columns).alias("silent_seconds"),
            "missed_rows",
            "missed_reviews",
        )
    )


def build_missing_features(
    raw: DataFrame, features: DataFrame, processed_at: Column
) -> DataFrame:
    """Build a feature row for each distinct version of the raw reviews whose id is not in the feature table.

    The missing ids are computed first, from the id column alone. They are usually few enough to broadcast,
    in which case only the matching rows are shuffled.
    """
    missing_ids = materialize_with_stats(
        anti_join(raw.select("review_id").distinct(), features, ["review_id"])
    )
    return (
        salted_lookup_join(raw_to_reviews(raw), missing_ids, ["review_id"], "left_semi")
        .distinct()
        .withColumns(
            {
                "location": nullif("location", lit(UNKNOWN_LOCATION)),
                "sentiment_bias": nullif("sentiment_bias", lit(UNKNOWN_LABEL)),
                "review_length": text_length("review_text"),
                "processed_at": processed_at,
            }
        )
    )


def backfill(warehouse: Warehouse, clock: datetime | None = None) -> DataFrame:
    """Append missing reviews to the feature table and return the appended rows.

    Run this only while the feature consumer is caught up or stopped, or it will duplicate in-flight rows.
    """
    features = warehouse.table("reviews_for_ml")
    return features.append_and_read(
        build_missing_features(
            warehouse.read("raw_reviews"), features.read(), timestamp_literal(clock)
        )
    )


def find_mismatches(raw: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per review id on which the raw and feature tables differ.

    Location and label are excluded because the archive fills in defaults for them. Text is compared by digest
    to avoid shuffling it. The tables are unioned and aggregated instead of joined, so duplicates cannot fan out.
    """
    compared_columns = [
        "review_id",
        "username",
        "product",
        "category",
        "rating",
        "timestamp",
        "text_digest",
    ]

    def prepare_for_comparison(reviews: DataFrame, is_raw: bool) -> DataFrame:
        return reviews.withColumn("text_digest", digest("review_text")).select(
            *compared_columns, lit(is_raw).alias("is_raw")
        )

    raw_count = col("raw_rows")
    feature_count = col("feature_rows")
    status = (
        when(feature_count == 0, "raw_only")
        .when(raw_count == 0, "features_only")
        .when(col("has_one_sided_content"), "content_differs")
        .when(raw_count != feature_count, "count_differs")
    )
    return (
        prepare_for_comparison(raw_to_reviews(raw), True)
        .unionByName(prepare_for_comparison(features, False))
        .groupBy(*compared_columns)
        .agg(
            count_if("is_raw").alias("in_raw"),
            count_if(~col("is_raw")).alias("in_features"),
        )
        .groupBy("review_id")
        .agg(
            F.sum("in_raw").alias("raw_rows"),
            F.sum("in_features").alias("feature_rows"),
            bool_or(least("in_raw", "in_features") == 0).alias("has_one_sided_content"),
        )
        .select("review_id", status.alias("status"), raw_count, feature_count)
        .filter(col("status").isNotNull())
    )


def feature_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature ingestion outages and the number of reviews missed during each."""
    return find_outages(*read_tables(spark, data_dir, "reviews_for_ml", "raw_reviews"))


def backfill_features_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a scratch copy of the feature table and return the appended rows."""
    return backfill(
        create_scratch_warehouse(spark, data_dir, "raw_reviews", "reviews_for_ml"),
        REPLAY_CLOCK,
    )


def reconcile_raw_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that differ between the raw archive and the feature table, with the mismatch type."""
    return find_mismatches(
        *read_tables(spark, data_dir, "raw_reviews", "reviews_for_ml")
    )
