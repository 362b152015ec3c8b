"""Running totals, ranks and medians over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
)

from reviewtide.operators.joins import lookup_join
from reviewtide.operators.layout import pin


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before`` and ``<col>_total`` for each integer column in ``value_cols``.

    ``<col>_before`` sums the preceding rows in the group, and ``<col>_total`` sums the whole group.
    ``order_by`` must be unique within a group, so aggregate ties first.

    A window over ``keys`` would put a whole group into one task. Instead, rows are range-partitioned
    evenly, regardless of skew, and the window runs within each partition. Groups that span multiple
    partitions then have the other partitions' subtotals added. Range boundaries are sampled, so the
    partitioned data is checkpointed before it is read twice.
    """
    partitioned = pin(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]

    group_window = Window.partitionBy(*keys)
    preceding_partitions = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *partition_keys,
            count("*").over(group_window).alias("_ranges"),
            *[
                F.sum(name).over(preceding_partitions).alias(f"_{name}_carried")
                for name in value_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"_{name}_total")
                for name in value_cols
            ],
        )
        .filter(col("_ranges") > 1)
    )

    partition_window = Window.partitionBy(*partition_keys)
    preceding_rows = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = {}
    for name in value_cols:
        offset = coalesce(f"_{name}_carried", lit(0))
        totals[f"{name}_before"] = offset + coalesce(
            F.sum(name).over(preceding_rows), lit(0)
        )
        totals[f"{name}_total"] = coalesce(
            f"_{name}_total", F.sum(name).over(partition_window)
        )

    # Only a partition's first and last groups can span its boundaries, so at most two rows per partition are broadcast.
    return (
        lookup_join(partitioned, broadcast(partition_offsets), partition_keys, "left")
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row index ordered by ``order_by``, which must be unique across rows."""
    counted = with_running_totals(df.withColumn("_one", lit(1)), [], order_by, ["_one"])
    return counted.select(*df.columns, col("_one_before").alias(output_col))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of ``value_col`` per group, averaging the middle two values for an even count."""
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    preceding_count = col("copies_before")
    value_count = col("copies")
    total_count = col("copies_total")
    return (
        with_running_totals(counts, keys, [value_col], ["copies"])
        .filter(
            total_count.between(
                2 * preceding_count, 2 * (preceding_count + value_count)
            )
        )
        .groupBy(*keys)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col))
    )
