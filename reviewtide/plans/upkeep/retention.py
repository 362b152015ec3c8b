"""Daily job that deletes reviews older than the retention period.

Age is based on a row's storage timestamp, not the review's event time. Rows with a null storage timestamp are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from reviewtide.functions.times import get_utc_date, timestamp_literal, utc_date
from reviewtide.session import map_concurrently
from reviewtide.sources.datasets import (
    REPLAY_CLOCK,
    read_table,
    create_scratch_warehouse,
)
from reviewtide.sources.dated_tables import STORED_DATE, DatePartitionedTable
from reviewtide.sources.parquet import read_parquet
from reviewtide.sources.tables import RETAINED_VERSIONS
from reviewtide.sources.warehouse import Warehouse

RETENTION_DAYS = 30


@dataclass(frozen=True)
class _RetentionTarget:
    target: str
    table: str
    stored_at: str


_RETENTION_TARGETS = (
    _RetentionTarget("raw", "raw_reviews", "ingested_at"),
    _RetentionTarget("features", "reviews_for_ml", "processed_at"),
    _RetentionTarget("scored", "processed_reviews", "processed_at"),
)


@dataclass(frozen=True)
class RetentionReport:
    """The earliest retained storage date, the changed tables, and the superseded folders pending deletion."""

    kept_from: date
    changed_tables: list[str]
    superseded: list[str]


def expire_reviews(
    warehouse: Warehouse,
    now: datetime | None = None,
    retention_days: int = RETENTION_DAYS,
    keep: int = RETAINED_VERSIONS,
) -> RetentionReport:
    """Delete raw, feature and scored rows stored on UTC dates that ended at least ``retention_days`` before ``now``.

    The raw and feature tables are date-partitioned, so whole partitions are dropped without a scan and concurrent
    appends are safe. The scored table is overwritten if it has expired rows, so this must not overlap with rescoring.
    Each table is updated atomically, so a failure leaves all of them readable. The job is idempotent.

    Storage is then reclaimed as in ``Warehouse.free``. ``keep=1`` may delete files that active readers still need.
    """
    if retention_days < 0:
        raise ValueError("The period of retention cannot be negative.")
    cutoff_date = get_utc_date(now) - timedelta(retention_days)

    def apply_retention(target: _RetentionTarget) -> bool:
        table = warehouse.table(target.table)
        if isinstance(table, DatePartitionedTable):
            return table.expire_dates(cutoff_date)
        df = table.read()
        stored_at = col(target.stored_at)
        cutoff = timestamp_literal(datetime.combine(cutoff_date, time()))
        if df.filter(stored_at < cutoff).isEmpty():
            return False
        table.replace(df.filter(stored_at.isNull() | (stored_at >= cutoff)))
        return True

    existing_targets = [
        target
        for target in _RETENTION_TARGETS
        if (warehouse.root / target.table).exists()
    ]
    changed_tables = [
        target.table for target in existing_targets if apply_retention(target)
    ]
    superseded_paths = [
        path
        for target in existing_targets
        for path in warehouse.table(target.table).free(keep)
    ]
    return RetentionReport(cutoff_date, changed_tables, superseded_paths)


def _count_rows_by_date(
    warehouse: Warehouse,
    target: _RetentionTarget,
    source_df: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Count, per storage date, the rows of ``source_df`` that were removed, are still readable, and remain on disk."""
    table = warehouse.table(target.table)
    on_disk_df = read_parquet(warehouse.spark, [table.folder.path], table.schema)
    tagged_dfs = [
        df.select(
            utc_date(target.stored_at).alias(STORED_DATE), lit(side).alias("side")
        )
        for side, df in enumerate([source_df, table.read(), on_disk_df])
    ]
    source_count, retained_count, on_disk_count = (
        count_if(col("side") == side) for side in range(len(tagged_dfs))
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(lit(target.target).alias("target"), STORED_DATE)
        .agg(
            coalesce(col(STORED_DATE) < cutoff_date, lit(False)).alias("expired"),
            (source_count - retained_count).alias("removed_rows"),
            retained_count.alias("kept_rows"),
            on_disk_count.alias("rows_on_disk"),
        )
    )


def expire_old_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to copies of the three review tables and return removed and retained row counts per date."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    source_dfs = {
        target: read_table(spark, data_dir, target.table)
        for target in _RETENTION_TARGETS
    }
    map_concurrently(
        spark,
        lambda target: warehouse.table(target.table).append(source_dfs[target]),
        _RETENTION_TARGETS,
    )
    cutoff_date = expire_reviews(warehouse, REPLAY_CLOCK, keep=1).kept_from
    return reduce(
        DataFrame.union,
        [
            _count_rows_by_date(warehouse, target, df, cutoff_date)
            for target, df in source_dfs.items()
        ],
    )
