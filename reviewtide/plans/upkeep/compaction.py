"""Compaction of the raw archive into a deduplicated, date-partitioned copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reviewtide.functions.times import utc_date
from reviewtide.schemas import BIGINT, DATE, RAW_REVIEWS, columns
from reviewtide.sources.datasets import create_scratch_warehouse
from reviewtide.sources.warehouse import Warehouse

COMPACTED_ARCHIVE = columns(RAW_REVIEWS, copies=BIGINT, created_date=DATE)


def deduplicate_archive(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``ingested_at``, keeping distinct versions of a review."""
    return (
        raw_df.groupBy(*[name for name in RAW_REVIEWS.names if name != "ingested_at"])
        .agg(F.min("ingested_at").alias("ingested_at"), count("*").alias("copies"))
        .withColumn("created_date", utc_date("created_at"))
    )


def compact_archive(warehouse: Warehouse) -> DataFrame:
    """Overwrite the date-partitioned ``raw_reviews_compacted`` table. The source archive is not modified."""
    table = warehouse.partitioned_table(
        "raw_reviews_compacted", COMPACTED_ARCHIVE, "created_date"
    )
    table.replace(deduplicate_archive(warehouse.read("raw_reviews")))
    return table.read()


def compact_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw archive partitioned by date, without the duplicates caused by retries and replays."""
    return compact_archive(create_scratch_warehouse(spark, data_dir, "raw_reviews"))
