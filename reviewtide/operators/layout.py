"""Partitioning, caching and materialization helpers that control how Spark evaluates a plan."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewtide.session import scratch_path, ensure_checkpoint_dir

_MIN_BYTES_PER_TASK = 128 * 1024
_MAX_REPARTITION_BYTES = 1024 * 1024 * 1024


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work, such as parsing.

    A Parquet row group is read by one task, so an input with few files can leave most cores idle. Large
    inputs already split well and are returned unchanged, without a shuffle.
    """
    if rows.isStreaming:
        return rows
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    if (
        size_bytes >= _MAX_REPARTITION_BYTES
        or num_partitions <= max(1, len(rows.inputFiles()))
        or _is_balanced_micro_batch(rows, num_partitions)
    ):
        return rows
    return rows.repartition(num_partitions)


def _is_balanced_micro_batch(rows: DataFrame, num_partitions: int) -> bool:
    """Return whether ``rows`` is a file micro-batch whose largest partition would not be halved by repartitioning.

    A micro-batch has no ``inputFiles``, so the files are taken from its partitions. A file split counts as the
    whole file, because the file may be a single row group.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() != "LogicalRDD":
        return False
    partition_splits = [
        partition.files()
        for partition in plan.rdd().partitions()
        if partition.getClass().getSimpleName() == "FilePartition"
    ]
    total_bytes = sum(split.length() for splits in partition_splits for split in splits)
    max_partition_bytes = max(
        (sum(split.fileSize() for split in splits) for splits in partition_splits),
        default=0,
    )
    return max_partition_bytes < 2 * total_bytes / num_partitions


def coalesce_for_aggregation(rows: DataFrame) -> DataFrame:
    """Coalesce partitions before computing a sketch or another fixed-size aggregate.

    All partial aggregates for a group are merged in one task, so the partition count should scale with
    cluster size rather than table size.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.coalesce(
        max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)
    )


def with_column_once(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown copies a regular column's expression into any filter on it. Filters are not
    pushed through a generator, so the expression is wrapped in a single-row ``explode``.
    """
    return rows.withColumn(output_col, explode(array(expr)))


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to storage that survives executor loss, truncating the lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``pin``, but as Parquet, so the planner has accurate size statistics.

    The planner can then choose between a broadcast join and a shuffle join before the other side
    has been shuffled.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
