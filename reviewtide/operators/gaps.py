"""Gap detection in ordered sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, struct

from reviewtide.functions.values import floor_div


def find_gaps(
    df: DataFrame, keys: Sequence[str], order_col: str, threshold: int, block_width: int
) -> DataFrame:
    """Return each pair of consecutive rows in a group whose integer ``order_col`` differs by more than ``threshold``.

    The ``before`` and ``after`` structs hold the two rows. Rows are paired within blocks spanning
    ``block_width`` positions and then across block boundaries, so each window partition holds at most
    one block of a group, or two rows for each of its blocks.
    """
    value_cols = [name for name in df.columns if name != order_col and name not in keys]
    block_window = Window.partitionBy(*keys, "block").orderBy(order_col)
    row_struct = struct(order_col, *value_cols)
    block_pairs = df.withColumn("block", floor_div(order_col, block_width)).select(
        *keys,
        "block",
        lag(row_struct).over(block_window).alias("before"),
        row_struct.alias("after"),
        lead(order_col).over(block_window).isNull().alias("ends_block"),
    )

    is_block_start = col("before").isNull()
    boundary_pairs = (
        block_pairs.filter(is_block_start | col("ends_block"))
        .withColumn(
            "previous_end",
            lag("after").over(
                Window.partitionBy(*keys).orderBy(col("after")[order_col])
            ),
        )
        .filter(is_block_start)
        .select(*keys, col("previous_end").alias("before"), "after")
    )
    pairs = block_pairs.select(*keys, "before", "after").unionByName(boundary_pairs)
    return pairs.filter(col("after")[order_col] - col("before")[order_col] > threshold)
