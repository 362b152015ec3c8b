"""Top-N rows per group.

Spark rewrites a filter on ``row_number`` as a per-group limit that runs both before and after the
shuffle. Each task therefore shuffles at most ``n`` rows per group, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per group, sorted by ``order_by``, with a 1-based rank in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values in each group, treating nulls as lowest."""
    return first_per_group(df, keys, [desc_nulls_last(name) for name in order_by])
