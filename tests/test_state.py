"""Test stateful operators and incremental session and total updates against plain Python reference results."""

import json
import random
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock, patch

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import GroupedData
from pyspark.sql.functions import col, lit, sort_array

from reviewtide.schemas import BIGINT, STRING, columns
from reviewtide.sources.parquet import BatchLimits, stream_parquet
from reviewtide.streaming.runner import start_chained_query
from reviewtide.streaming.sessions import SESSION_GAP, _apply_session_deltas
from reviewtide.streaming.state import (
    deduplicate_stream,
    track_set_additions,
    track_max_changes,
    update_per_key,
)
from tests.support import overriding, write_rows

PAIRS = columns(key=STRING, number=BIGINT)

_draw = random.Random(0)
INPUT_BATCHES = [
    [(_draw.choice("abcde"), _draw.randrange(4 + 2 * i)) for _ in range(6)]
    for i in range(5)
]


def collect_batch_outputs(warehouse, tmp_path, transform, batches=INPUT_BATCHES):
    """Stream ``batches`` through ``transform`` and return the sorted output of each micro-batch."""
    for i, rows in enumerate(batches):
        write_rows(
            tmp_path / "rows" / f"{i}.parquet",
            [dict(zip(PAIRS.names, row)) for row in rows],
            PAIRS,
            i,
        )
    rows, outputs = (
        stream_parquet(
            warehouse.spark, [str(tmp_path / "rows")], PAIRS, BatchLimits(max_files=1)
        ),
        [],
    )
    checkpoint = warehouse.checkpoint("step")
    start_chained_query(
        transform(rows), checkpoint, lambda df, _: outputs.append(sorted(df.collect()))
    ).awaitTermination()
    return outputs


def test_track_max_changes_emits_new_and_previous_max(warehouse, tmp_path):
    max_by_key, expected = {}, []
    for rows in INPUT_BATCHES:
        updates = {
            key: number
            for key, number in sorted(rows)
            if number > max_by_key.get(key, -1)
        }
        expected.append(
            [(key, number, max_by_key.get(key)) for key, number in updates.items()]
        )
        max_by_key |= updates
    assert (
        collect_batch_outputs(
            warehouse,
            tmp_path,
            lambda df: track_max_changes(df, ["key"], col("number")),
        )
        == expected
    )


def test_track_set_additions_emits_known_and_added_values(warehouse, tmp_path):
    sets, expected = {key: set() for key in "abcde"}, []
    for rows in INPUT_BATCHES:
        added = {
            key: {number for row_key, number in rows if row_key == key} - known
            for key, known in sets.items()
        }
        expected.append(
            [(key, sorted(sets[key]), sorted(new)) for key, new in added.items() if new]
        )
        sets = {key: known | added[key] for key, known in sets.items()}

    def transform(df):
        additions_df = track_set_additions(
            deduplicate_stream(df), ["key"], col("number")
        )
        return additions_df.select("key", sort_array("known"), sort_array("added"))

    assert collect_batch_outputs(warehouse, tmp_path, transform) == expected


def test_deduplicates_rows_with_nulls_across_arrow_batches_and_micro_batches(
    spark, warehouse, tmp_path
):
    def transform(df):
        return deduplicate_stream(df, ["key"]).fillna({"key": "<null>", "number": -1})

    null_rows = [(None, None), (None, 1), ("", None)]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        outputs = collect_batch_outputs(
            warehouse, tmp_path, transform, [null_rows * 3, [], [*null_rows, ("", 1)]]
        )
    assert outputs == [[("", -1), ("<null>", -1), ("<null>", 1)], [], [("", 1)]]


def test_deduplication_state_survives_restart_with_different_shuffle_partitions(
    spark, warehouse, tmp_path
):
    def run(partitions, numbers):
        pairs = [{"key": str(number % 7), "number": number} for number in numbers]
        write_rows(tmp_path / "rows" / f"{partitions}.parquet", pairs, PAIRS)
        with overriding(spark, {"spark.sql.shuffle.partitions": partitions}):
            (output,) = collect_batch_outputs(
                warehouse, tmp_path, lambda df: deduplicate_stream(df, ["key"]), []
            )
            assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
        return sorted(number for _, number in output)

    assert run("5", range(50)) == list(range(50))
    assert run("3", range(51)) == [50]


def test_large_integers_and_nulls_round_trip_through_state(warehouse, tmp_path):
    def transform(df):
        return update_per_key(
            df,
            "key",
            ["number", lit(None)],
            lambda old, new: (new, old or []),
            ["one", "two"],
        )

    batches = [[("a", 2**63 - 1)], [("a", None), ("b", 1)], [("a", 0)]]
    assert collect_batch_outputs(warehouse, tmp_path, transform, batches) == [
        [],
        [("a", 2**63 - 1, None)],
        [("a", None, None)],
    ]


def test_edge_case_keys_receive_all_rows_across_arrow_batches(
    spark, warehouse, tmp_path
):
    def transform(df):
        output_df = update_per_key(
            df, "key", ["number"], lambda _, new: (None, new), ["number"]
        )
        return output_df.fillna({"key": "<null>", "number": -1})

    keys = [None, "", "2024-01-01", "NaN", '"],[']
    numbers = [1, 1, None, 2, 3]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        (output,) = collect_batch_outputs(
            warehouse,
            tmp_path,
            transform,
            [[(key, number) for key in keys for number in numbers]],
        )
    assert output == sorted(
        (key, number or -1) for key in ["<null>", *keys[1:]] for number in numbers
    )


def test_rows_for_a_key_are_parsed_in_one_json_call(spark):
    df = spark.createDataFrame([], columns(PAIRS, rows=STRING))
    with patch.object(
        GroupedData, "applyInPandasWithState", return_value=df
    ) as mock_apply:
        update_per_key(
            df, "key", ["number"], lambda _, new: (None, [[len(new)]]), ["count"]
        )
    state_func = mock_apply.call_args.args[0]
    input_pdf = pd.DataFrame({"key": "a", "numbers": ["[1]"] * 100})
    with patch.object(json, "loads", wraps=json.loads) as mock_loads:
        (output_pdf,) = state_func(("a",), iter([input_pdf]), Mock(exists=False))
    assert output_pdf.to_dict("records") == [{"key": "a", "rows": "[[100]]"}]
    assert mock_loads.call_count == 1


def reference_sessions(rows):
    sessions = []
    for row in sorted(rows):
        if not sessions or row[0] - sessions[-1][-1][0] > SESSION_GAP:
            sessions.append([])
        sessions[-1].append(row)
    return {
        session[0][0]: [
            session[-1][0],
            len(session),
            len({value for _, value in session}),
            0,
        ]
        for session in sessions
    }


def reference_distinct_deltas(rows):
    deltas = Counter()
    for value in {value for _, value in rows}:
        slots = sorted(
            {time // SESSION_GAP for time, row_value in rows if row_value == value}
        )
        deltas.update(zip(slots, slots))
        deltas.subtract(pairwise(slots))
    return deltas


times = st.tuples(st.integers(-12, 12), st.integers(-1, 1)).map(
    lambda pair: pair[0] * SESSION_GAP // 2 + pair[1]
)


@given(
    st.lists(
        st.lists(st.tuples(times, st.sampled_from("abc")), min_size=1, max_size=5),
        max_size=8,
    )
)
def test_incremental_sessions_match_full_recomputation(batches):
    state, table, rows = None, {}, []
    for batch in batches:
        distinct_deltas = reference_distinct_deltas(rows + batch)
        distinct_deltas.subtract(reference_distinct_deltas(rows))
        row_deltas = [
            [time // SESSION_GAP, time // SESSION_GAP, time, time, 1, 0, 0]
            for time, _ in batch
        ]
        state, changed = _apply_session_deltas(
            state,
            row_deltas
            + [
                [*slots, None, None, 0, delta, 0]
                for slots, delta in distinct_deltas.items()
            ],
        )
        assert all(table.get(start) != rest for start, *rest in changed)
        table = {
            start: rest
            for start, rest in (
                table | {start: rest for start, *rest in changed}
            ).items()
            if rest[1]
        }
        rows += batch
        assert table == reference_sessions(rows)
