"""Tests for building and packing instruction examples, using synthetic chat turns."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from reviewtide.llm.conversations import build_instruction_examples
from reviewtide.llm.jobs import INSTRUCTION_LIMITS, packed_conversations
from tests.llm.test_packing import ids_of


def test_handles_edge_case_turns_and_conflicting_columns(spark):
    rows = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Why?"),
            (1, 1, "user", "How?"),
            (1, 2, "assistant", "So."),
        ],
        *[
            (1, 2, "assistant", "So."),
            (1, 3, "system", "Again."),
            (1, 4, "assistant", None),
            (1, 5, "user", "Bye"),
        ],
        *[
            (2, 0, "user", None),
            (2, 1, "assistant", ""),
            (2, None, "user", "Lost"),
            (2, None, "assistant", "Found"),
        ],
        *[
            (None, 0, "user", "Who?"),
            (None, 1, "assistant", "Me."),
            (3, 0, None, "Hm"),
            (3, 1, "tool", "42"),
        ],
    ]
    turns_df = (
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
        .coalesce(1)
        .cache()
    )
    turns_df = turns_df.withColumns(
        dict.fromkeys(["doc_id", "prompt", "brief", "question"], lit("clash"))
    )
    examples = build_instruction_examples(turns_df).collect()
    assert Counter(row[1:] for row in examples) == {
        (1, 2, "Be brief.\n\nHow?\n\n", "So."): 2,
        (1, 4, "Be brief.\n\n", None): 1,
        (2, 1, "", ""): 1,
        (2, None, "", "Found"): 1,
        (None, 1, "Who?\n\n", "Me."): 1,
    }
    assert len({row.doc_id for row in examples}) == 5
    assert build_instruction_examples(turns_df.limit(0)).collect() == []


def test_packs_answers_without_splitting_and_saturates_all_three_limits(
    spark, sample_dir
):
    turns = pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    text_by_turn = {
        (row["conv_id"], row["turn"], row["role"]): row["text"] for row in turns
    }
    expected = {}
    for (conv_id, turn, role), text in text_by_turn.items():
        if role == "assistant":
            context = [
                text_by_turn.get((conv_id, 0, "system")),
                text_by_turn.get((conv_id, turn - 1, "user")),
            ]
            prompt = ids_of(
                "".join(f"{part}\n\n" for part in context if part is not None)
            )
            answer = [*ids_of(text), 0]
            expected[conv_id, turn] = len(answer), zlib.crc32(
                np.array(prompt + answer, "<u4")
            )

    segments = packed_conversations(spark, sample_dir).collect()
    assert len(segments) == len(expected)
    assert {
        (row.conv_id, row.turn): (row.loss_tokens, row.ids_crc32) for row in segments
    } == expected
    usage = defaultdict(lambda: np.zeros(3))
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == usage[segment.sequence_id][0]
        usage[segment.sequence_id] += segment.length, 1, segment.loss_tokens
    assert all(
        0.98 <= ratio <= 1
        for ratio in np.max(list(usage.values()), axis=0) / INSTRUCTION_LIMITS.vector()
    )
