"""Audits that reconcile the stored data with the report.

Both audits union and aggregate the tables instead of joining them. Only IDs and timestamps are shuffled,
and IDs duplicated in several tables cause no join fan-out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, least, lit

from reviewtide.functions.times import utc_date
from reviewtide.sources.datasets import read_tables


def _union_with_source(**tables: DataFrame) -> DataFrame:
    """Union all ``tables``, adding a ``source`` column with each row's table name."""
    tagged_dfs = [df.withColumn("source", lit(name)) for name, df in tables.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def funnel(
    raw_df: DataFrame,
    features_df: DataFrame,
    predictions_df: DataFrame,
    scored_df: DataFrame,
) -> DataFrame:
    """Count the reviews present in each table and in all four, by the date they were first stored.

    Reviews are counted by distinct ID. IDs with no storage timestamp, such as orphaned predictions, get a null date.
    """
    stages = {
        "archived": raw_df.select("review_id", col("ingested_at").alias("stored_at")),
        "featured": features_df.select(
            "review_id", col("processed_at").alias("stored_at")
        ),
        "predicted": predictions_df.filter(
            col("predicted_sentiment_bias").isNotNull()
        ).select("review_id"),
        "reported": scored_df.select("review_id"),
    }
    stage_flags = [bool_or(col("source") == stage).alias(stage) for stage in stages]
    return (
        _union_with_source(**stages)
        .groupBy("review_id")
        .agg(utc_date(F.min("stored_at")).alias("stored_date"), *stage_flags)
        .groupBy("stored_date")
        .agg(
            count("*").alias("review_count"),
            *[count_if(stage).alias(f"{stage}_count") for stage in stages],
            count_if(least(*stages)).alias("complete_count"),
        )
    )


def audit_scores(features_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Reconcile row counts per storage date, expecting exactly one scored row per feature row.

    Rows are matched on ID and storage timestamp. Unscored rows are missing from the report because the scored
    table is stale. Surplus rows inflate it and come from joining duplicate IDs to their predictions.
    """
    row_keys = ["review_id", "processed_at"]
    count_diff = col("scored_rows") - col("feature_rows")
    return (
        _union_with_source(
            feature=features_df.select(*row_keys), scored=scored_df.select(*row_keys)
        )
        .groupBy(*row_keys)
        .agg(
            *[
                count_if(col("source") == name).alias(f"{name}_rows")
                for name in ("feature", "scored")
            ]
        )
        .groupBy(utc_date("processed_at").alias("processed_date"))
        .agg(
            F.sum("feature_rows").alias("feature_rows"),
            F.sum("scored_rows").alias("scored_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("unscored_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus_rows"),
        )
    )


def daily_review_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each day's reviews reached each pipeline stage, from the archive to the report."""
    tables = (
        "raw_reviews",
        "reviews_for_ml",
        "review_predictions",
        "processed_reviews",
    )
    return funnel(*read_tables(spark, data_dir, *tables))


def scored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of unscored feature rows and surplus scored rows."""
    return audit_scores(
        *read_tables(spark, data_dir, "reviews_for_ml", "processed_reviews")
    )
