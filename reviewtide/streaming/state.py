"""Stateful operators that emit the changes made by each micro-batch. All state lives in Spark's state store.

A batch looks up only the keys it contains, so its cost does not grow with history. Operators that process every
row keep their state in the JVM and reduce hot keys map-side before the shuffle. Python is called per key only on
that reduced output, for results that an aggregation cannot express.

The operators are designed to be chained in update mode, where each emits its updated groups once per batch. None
uses a watermark, so late rows are never dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    collect_set,
    count,
    current_timestamp,
    explode,
    from_json,
    greatest,
    least,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reviewtide.operators.ranking import max_row_per_group

NumericRow = list[int | None]

# Takes a key's state (initially None) and its rows in a batch. Returns the new state and the rows to emit.
StateUpdateFn = Callable[[Any, list[NumericRow]], tuple[Any, list[NumericRow]]]


def track_max_changes(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Emit the ``new`` and ``old`` maximum for each key whose maximum ``value`` increased. ``old`` is initially null.

    An aggregation exposes only its updated state. So the batches that update a key are counted, with separate maxima
    for the even and odd ones. One of the two is then the current value, and the other is the value before this batch.

    To count batches, each is first reduced to one row per key by ranking, which needs no state of its own.
    """
    batch_max = max_row_per_group(
        df.select(*keys, value.alias("value")), keys, ["value"]
    )
    running_max = batch_max.groupBy(*keys).agg(
        F.max("value").alias("value"), count("*").alias("turn")
    )
    even_max, odd_max = (
        F.max(when(col("turn") % 2 == parity, col("value"))) for parity in (0, 1)
    )
    previous_max = when(F.max("turn") > 1, least(even_max, odd_max))
    changes = running_max.groupBy(*keys).agg(
        greatest(even_max, odd_max).alias("new"), previous_max.alias("old")
    )
    return changes.where(~col("new").eqNullSafe(col("old")))


def deduplicate_stream(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Emit each distinct row once, when first seen. Unlike ``dropDuplicates``, this also deduplicates map-side.

    If ``keys`` is given, rows are partitioned by those alone, so a downstream operator on them avoids another shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema)
        .repartition(*(keys or df.columns))
        .dropDuplicates()
    )


def track_set_additions(
    df: DataFrame, keys: Sequence[str], element: Column
) -> DataFrame:
    """Emit the previously ``known`` and newly ``added`` elements for each key whose ``element`` set grew in this batch.

    Elements are numeric and are stored once per batch they appear in. Apply ``deduplicate_stream`` to store each once.
    """
    entry = struct(element.alias("element"), "batch")
    entry_sets = _with_batch_timestamp(
        _with_batch_timestamp(df)
        .groupBy(*keys)
        .agg(collect_set(entry).alias("entries"))
    )
    known = array_distinct(
        F.filter("entries", lambda entry: entry["batch"] != col("batch"))["element"]
    )
    added = array_except("entries.element", "known")
    return (
        entry_sets.withColumn("known", known)
        .select(*keys, "known", added.alias("added"))
        .where(size("added") > 0)
    )


def update_per_key(
    df: DataFrame,
    key: str,
    input_columns: Sequence[Column | str],
    update_fn: StateUpdateFn,
    output_columns: Sequence[str],
) -> DataFrame:
    """Call ``update_fn`` on the ``input_columns`` of each ``key`` in a batch and emit its rows as ``output_columns``.

    Values must be integers or null, and the state must be JSON-serializable. A key's rows and state must fit in
    memory, so aggregate first.
    """
    column_index = pd.Index([key, "rows"])

    # Read and build pandas frames as plain arrays. Label lookups and type inference would cost more than the update.
    def update_group_state(
        keys: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        json_chunks = (",".join(pdf.to_numpy()[:, 1]) for pdf in pdf_iter)
        input_rows = [row for chunk in json_chunks for row in json.loads(f"[{chunk}]")]
        new_state, output_rows = update_fn(
            json.loads(state.get[0]) if state.exists else None, input_rows
        )
        state.update((json.dumps(new_state, separators=",:"),))
        if output_rows:
            yield pd.DataFrame(
                np.array([[*keys, json.dumps(output_rows)]], object),
                columns=column_index,
                dtype=object,
            )

    # Serialize to JSON to preserve precision, since pandas converts integer columns with nulls to floats.
    grouped = df.select(key, to_json(array(*input_columns)).alias("numbers")).groupBy(
        key
    )
    updated = grouped.applyInPandasWithState(
        update_group_state,
        f"{key} string, rows string",
        "kept string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    exploded = updated.select(
        key, explode(from_json("rows", "array<array<long>>")).alias("row")
    )
    return exploded.select(
        key,
        *[col("row")[index].alias(name) for index, name in enumerate(output_columns)],
    )


def _with_batch_timestamp(df: DataFrame) -> DataFrame:
    """Add a ``batch`` timestamp. In a stream, ``current_timestamp`` is fixed per batch and stable across replays."""
    return df.withColumn("batch", current_timestamp())
