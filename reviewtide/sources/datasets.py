"""Helpers for running jobs on a dataset: a folder with one ``<table>.parquet`` per table, or a warehouse root.

Every job has a ``(spark, data_dir)`` entry point that runs it on a dataset and returns the result. The
dataset is read-only. All writes go to a new warehouse in the shared scratch directory.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reviewtide.schemas import TABLES
from reviewtide.session import scratch_path
from reviewtide.sources.dated_tables import DatePartitionedTable, open_table
from reviewtide.sources.folders import Folder
from reviewtide.sources.parquet import BatchLimits, read_parquet, stream_parquet
from reviewtide.sources.tables import Table
from reviewtide.sources.topics import FolderTopic
from reviewtide.sources.warehouse import Warehouse

# Fixed processing time for jobs that run on a dataset, so that reruns are deterministic.
REPLAY_CLOCK = datetime(2024, 2, 1, tzinfo=timezone.utc)


def _find_warehouse_table(
    spark: SparkSession, data_dir: str, name: str
) -> Table | None:
    """Return the warehouse table ``name``, or None if the dataset stores it as plain Parquet."""
    root = Folder(spark, data_dir)
    if (root / f"{name}.parquet").exists():
        return None
    if not (root / name).exists():
        raise FileNotFoundError(f"{data_dir} has no table {name}.")
    return open_table(spark, root / name, TABLES[name])


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the files and folders that hold the current rows of the table ``name``."""
    table = _find_warehouse_table(spark, data_dir, name)
    return table.locations() if table else [f"{data_dir}/{name}.parquet"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = _find_warehouse_table(spark, data_dir, name)
    return (
        table.read()
        if table
        else read_parquet(spark, [f"{data_dir}/{name}.parquet"], TABLES[name])
    )


def read_stored_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table, selecting only the declared columns that are present in its files."""
    file_columns = (
        spark.read.option("recursiveFileLookup", True)
        .parquet(*table_paths(spark, data_dir, name))
        .columns
    )
    return read_table(spark, data_dir, name).select(
        *[column for column in file_columns if column in TABLES[name].names]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limits = BatchLimits().sized_for(spark.sparkContext.defaultParallelism)
    if table := _find_warehouse_table(spark, data_dir, name):
        return table.stream(None, limits)
    return stream_parquet(spark, [f"{data_dir}/{name}.parquet"], TABLES[name], limits)


def open_recorded_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the dataset's ``review_messages.parquet`` as a topic."""
    (path,) = table_paths(spark, data_dir, "review_messages")
    return FolderTopic(path)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a scratch warehouse with ``tables`` seeded from the dataset and all other tables empty."""
    warehouse = Warehouse(
        spark, scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:12]}"
    )
    for name in tables:
        warehouse.adopt(name, *table_paths(spark, data_dir, name))
        source_table = _find_warehouse_table(spark, data_dir, name)
        if isinstance(source_table, DatePartitionedTable) and (
            cutoff_date := source_table.history_kept_from()
        ):
            warehouse.table(name).expire_dates(cutoff_date)
    return warehouse
