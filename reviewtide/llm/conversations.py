"""Convert conversation turns into instruction examples for ``packing``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, try_add, xxhash64

from reviewtide.operators.joins import lookup_join

_TURN_KEY_COLUMNS = ["conv_id", "turn"]


def build_instruction_examples(conversations: DataFrame) -> DataFrame:
    """Build one example per assistant turn, with ``doc_id``, ``conv_id``, ``turn``, ``prompt`` and ``text``.

    The prompt is the conversation's first system turn plus the immediately preceding user turn, each followed by a
    blank line; missing or null parts are skipped. No task has to collect a whole conversation, however long it is.
    ``doc_id`` is a hash of ``conv_id`` and ``turn``.

    Texts are never truncated. Duplicate assistant turns yield duplicate examples; if several prompts share a turn,
    the one that sorts first is used. An assistant row with a null turn gets no user prompt, and all rows with a null
    ``conv_id`` form one conversation. Other roles and columns are ignored, and empty input yields an empty result.
    """
    turns = conversations.select("conv_id", col("turn").cast("long"), "role", "text")
    role = col("role")
    valid_turns = turns.dropna(subset=["turn", "text"])
    first_text = F.min(struct("turn", "text"))["text"]
    system_prompts = (
        valid_turns.filter(role == "system")
        .groupBy("conv_id")
        .agg(first_text.alias("brief"))
    )
    shifted_user_turns = (
        valid_turns.filter(role == "user")
        .withColumn("turn", try_add("turn", lit(1)))
        .dropna(subset="turn")
    )
    user_prompts = shifted_user_turns.groupBy(*_TURN_KEY_COLUMNS).agg(
        F.min("text").alias("question")
    )

    responses = lookup_join(
        lookup_join(
            turns.filter(role == "assistant"), user_prompts, _TURN_KEY_COLUMNS, "left"
        ),
        system_prompts,
        ["conv_id"],
        "left",
    )
    prompt = concat_ws(
        "", *[concat(part, lit("\n\n")) for part in ("brief", "question")]
    )
    doc_id = xxhash64("conv_id", col("turn").isNull(), "turn")
    return responses.select(
        doc_id.alias("doc_id"), *_TURN_KEY_COLUMNS, prompt.alias("prompt"), "text"
    )
