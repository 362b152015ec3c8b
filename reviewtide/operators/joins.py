"""Skew-resistant joins that spread hot keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# In a salted join, a key with more rows than this on one side is split into salt buckets of about this size.
ROWS_PER_SALT = 10_000

# Maximum number of hot keys to broadcast. If exceeded, the bucket size is raised so at most this many need salting.
_HOT_KEYS_TO_BROADCAST = 1_000_000


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    ``table`` is usually an aggregation on the same keys. A plain join would reuse that partitioning,
    and adaptive query execution (AQE) cannot split a hot key unless both sides were shuffled for the
    join itself. A null-safe join hashes on different expressions, which forces both sides to shuffle
    and lets AQE spread a hot key's rows across tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def shuffle_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` as a sort-merge join, preventing a broadcast when both sides grow with the input.

    The planner estimates Python UDF output from its input size, and stored data from its compressed file size.
    Without the hint, it may collect a side many times larger than the estimate to the driver.
    """
    return lookup_join(rows, table.hint("merge"), keys, how)


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, which may contain duplicate keys."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_anti")


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run ``lookup_join`` with salted hot keys, for stored data that may contain many exact duplicates.

    AQE detects skew from compressed sizes, and duplicates compress to almost nothing. So the keys are
    counted first, rows with hot keys are salted, and their lookup rows are replicated for each salt.
    """
    key_hash = xxhash64(*[col(name).cast(rows.schema[name].dataType) for name in keys])
    hot_keys = _find_hot_keys(rows, key_hash, rows_per_slice)
    if hot_keys is None:
        return lookup_join(rows, table, keys, how)
    rows, table = _with_salt(rows, key_hash, hot_keys, "_slice"), _explode_salts(
        table, key_hash, hot_keys, "_slice"
    )
    return lookup_join(rows, table, [*keys, "_slice"], how).drop("_slice")


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SALT
) -> DataFrame:
    """Inner join on a string ``key`` that may repeat on both sides: k and m matching rows produce k * m rows.

    AQE only measures a join's input, but here it is the output that explodes. So hot keys are salted
    on both sides, and each pair of salt buckets is joined independently.
    """
    key_hash, salt_cols = xxhash64(key), []
    left, right = (side.filter(col(key).isNotNull()) for side in (left, right))
    left_hot_keys, right_hot_keys = (
        _find_hot_keys(side, key_hash, rows_per_slice) for side in (left, right)
    )
    if left_hot_keys is not None:
        left = _with_salt(left, key_hash, left_hot_keys, "_left")
        right = _explode_salts(right, key_hash, left_hot_keys, "_left")
        salt_cols.append("_left")
    if right_hot_keys is not None:
        left = _explode_salts(left, key_hash, right_hot_keys, "_right")
        right = _with_salt(right, key_hash, right_hot_keys, "_right")
        salt_cols.append("_right")
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


def _find_hot_keys(
    rows: DataFrame, key: Column, rows_per_slice: int
) -> DataFrame | None:
    """Return each hot ``_key`` with its salt count in ``_slices``, or None if there are none. Reads only the key.

    The result is embedded in the query plan, so broadcasting it does not recompute the counts.
    """
    counts = (
        rows.groupBy(key.alias("_key")).count().filter(col("count") > rows_per_slice)
    )
    bucket_size = rows_per_slice
    hot_keys = counts.limit(_HOT_KEYS_TO_BROADCAST + 1).toArrow()
    if len(hot_keys) > _HOT_KEYS_TO_BROADCAST:
        bucket_size = counts.agg(F.sum("count")).first()[0] // _HOT_KEYS_TO_BROADCAST
        hot_keys = counts.filter(col("count") > bucket_size).toArrow()
    if not len(hot_keys):
        return None
    return rows.sparkSession.createDataFrame(hot_keys).select(
        "_key", ceil(col("count") / bucket_size).alias("_slices")
    )


def _with_salt_count(rows: DataFrame, key: Column, hot_keys: DataFrame) -> DataFrame:
    return (
        rows.withColumn("_key", key)
        .join(broadcast(hot_keys), "_key", "left")
        .drop("_key")
    )


def _with_salt(
    rows: DataFrame, key: Column, hot_keys: DataFrame, name: str
) -> DataFrame:
    """Assign salts to each hot key's rows round-robin, which spreads even exact duplicates within one file.

    Each partition is first sorted by row hash, so salt assignment is deterministic even if a retried
    task receives its rows in a different order.
    """
    row_hash = when(col("_slices").isNotNull(), xxhash64(*rows.columns))
    sorted_rows = _with_salt_count(rows, key, hot_keys).sortWithinPartitions(row_hash)
    row_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    return sorted_rows.withColumn(
        name, pmod(row_index, coalesce("_slices", lit(1)))
    ).drop("_slices")


def _explode_salts(
    rows: DataFrame, key: Column, hot_keys: DataFrame, name: str
) -> DataFrame:
    salts = sequence(lit(0), coalesce("_slices", lit(1)) - 1)
    return (
        _with_salt_count(rows, key, hot_keys)
        .withColumn(name, explode(salts))
        .drop("_slices")
    )
