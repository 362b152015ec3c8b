"""Test distributed operators against sequential references, using small blocks so every group spans many of them."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    floor,
    least,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from reviewtide.operators import joins
from reviewtide.operators.flushes import compute_flush_batches
from reviewtide.operators.joins import (
    semi_join,
    salted_many_to_many_join,
    anti_join,
    lookup_join,
    salted_lookup_join,
)
from reviewtide.operators.layout import create_local_df
from reviewtide.operators.lexicon import Lexicon
from reviewtide.operators.running import (
    exact_median,
    with_row_index,
    with_running_totals,
)
from reviewtide.operators.vocabulary import compute_document_frequencies
from reviewtide.plans.topic_health.offsets import (
    find_missing_offsets,
    reader_lag,
    find_offset_rewinds,
)
from reviewtide.schemas import BIGINT, DOUBLE, MESSAGES, STRING, columns
from reviewtide.sources.datasets import read_table, read_tables
from reviewtide.stated_sql import load_reference_sql
from tests.support import (
    assert_same_rows,
    executed_plan,
    overriding,
    collect_rows,
    run_sql,
    utc,
)

KEYS = ["hot"] * 6 + ["a", "b", "", None]


@pytest.fixture
def many_ranges(spark):
    with overriding(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        },
    ):
        yield


def test_running_totals_accumulate_across_range_partitions(spark, many_ranges):
    rng = random.Random(0)
    rows = [
        {"key": rng.choice(KEYS), "at": i, "amount": rng.choice([None, -2, 1, 5])}
        for i in range(400)
    ]
    expected, totals = [], Counter()
    for row in rows:
        expected.append(row | {"amount_before": totals[row["key"]]})
        totals[row["key"]] += row["amount"] or 0
    df = create_local_df(
        spark,
        rng.sample(rows, len(rows)),
        columns(key=STRING, at=BIGINT, amount=BIGINT),
    )
    actual_df = with_running_totals(df, ["key"], ["at"], ["amount"])
    assert_same_rows(
        actual_df, [row | {"amount_total": totals[row["key"]]} for row in expected]
    )


def test_row_index_is_contiguous(spark, many_ranges):
    indexed_df = with_row_index(spark.range(500), [desc("id")], "number")
    assert_same_rows(
        indexed_df, [{"id": value, "number": 499 - value} for value in range(500)]
    )


def test_median_is_exact(spark, many_ranges):
    rng = random.Random(0)
    groups = defaultdict(
        list,
        {
            "one": [3.0],
            "two": [1.0, 2.0],
            "huge": [1.7e308, 1.7e308],
            "nothing": [None],
        },
    )
    for _ in range(600):
        groups[rng.choice(KEYS)].append(rng.choice([None, 0.5, rng.random()]))
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    non_null = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected = {
        key: statistics.median(values) for key, values in non_null.items() if values
    } | {"huge": 1.7e308}
    actual_df = exact_median(
        create_local_df(spark, rows, columns(key=STRING, value=DOUBLE)),
        ["key"],
        "value",
        "median",
    )
    assert_same_rows(
        actual_df, [{"key": key, "median": median} for key, median in expected.items()]
    )


@pytest.mark.parametrize("block_width", [1, 2, 7])
def test_missing_offsets_are_independent_of_block_size(spark, awkward_dir, block_width):
    gaps_df = find_missing_offsets(
        read_table(spark, awkward_dir, "review_messages"), block_width
    )
    assert_same_rows(
        gaps_df, run_sql(load_reference_sql("lost_offset_ranges"), awkward_dir)
    )


@pytest.mark.parametrize("block_width", [1, 2, 7])
def test_consumer_lag_is_independent_of_block_size(spark, awkward_dir, block_width):
    lag_df = reader_lag(
        *read_tables(spark, awkward_dir, "review_messages", "consumer_commits"),
        block_width,
    )
    assert_same_rows(lag_df, run_sql(load_reference_sql("consumer_lag"), awkward_dir))


@pytest.mark.parametrize("block_micros", [1, 10**18])
def test_offset_rewinds_are_independent_of_block_size(spark, awkward_dir, block_micros):
    rewinds_df = find_offset_rewinds(
        read_table(spark, awkward_dir, "consumer_commits"), block_micros
    )
    assert_same_rows(
        rewinds_df, run_sql(load_reference_sql("reader_setbacks"), awkward_dir)
    )


def buffered_batches(
    messages: list[dict], batch_size: int, max_age: timedelta
) -> list[dict]:
    """Compute the expected batches for one partition by buffering messages in order and flushing on size or age."""
    batches = []
    buffer = []
    last_flush = messages[0]["received_at"]

    def flush(reason, flushed_at):
        first, last = buffer[0], buffer[-1]
        batch = {
            "partition_id": first["partition_id"],
            "batch_no": len(batches) + 1,
            "first_offset": first["msg_offset"],
        }
        batches.append(
            batch
            | {
                "next_offset": last["msg_offset"] + 1,
                "message_count": len(buffer),
                "reason": reason,
                "flushed_at": flushed_at,
            }
        )
        buffer.clear()

    for message in messages:
        buffer.append(message)
        if len(buffer) == batch_size or message["received_at"] - last_flush > max_age:
            last_flush = message["received_at"]
            flush("size" if len(buffer) == batch_size else "age", last_flush)
    if buffer:
        flush("open", None)
    return batches


@pytest.mark.parametrize(
    "size, chunk_offsets", [(10, 1), (10, 4), (10, 16), (10, 101), (3, 8), (1, 5)]
)
def test_flush_batches_are_independent_of_chunk_size(spark, size, chunk_offsets):
    rng = random.Random(chunk_offsets)
    delays_by_partition = [[0], [0, 1, 5], [0, 2, 30, 60, 61, -45], [61], [1]]
    partitions = []
    for partition_id, (delays, count) in enumerate(
        zip(delays_by_partition, [200, 203, 300, 40, 1])
    ):
        offset, received_at, messages = -7, utc("2024-01-25"), []
        for _ in range(count):
            offset += rng.choice([1] * 9 + [2, 40])
            received_at += timedelta(seconds=rng.choice(delays))
            messages.append(
                {
                    "partition_id": partition_id,
                    "msg_offset": offset,
                    "received_at": received_at,
                }
            )
        partitions.append(messages)
    all_messages = [message for messages in partitions for message in messages]
    messages_df = create_local_df(
        spark, rng.sample(all_messages, len(all_messages)), MESSAGES
    )
    expected = [
        batch
        for messages in partitions
        for batch in buffered_batches(messages, size, timedelta(seconds=60))
    ]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            compute_flush_batches(messages_df, size, 60, chunk_offsets), expected
        )


TEXTS = ["b a  b", "", " ", "zzz", "c é a b", "b a  b", " a"]


@pytest.mark.parametrize("max_inline", [100, 0], ids=["in memory", "by join"])
def test_lexicon_inline_and_join_lookups_are_equivalent(spark, max_inline):
    weights = {"a": 1.0, "b": -2.0, "c": 1.0, "é": 0.5, "": 100.0, "b a": 100.0}
    entries_df = create_local_df(
        spark,
        [{"word": w, "weight": x} for w, x in weights.items()],
        columns(word=STRING, weight=DOUBLE),
    )
    lexicon = Lexicon(entries_df, "weight", max_inline)
    df = create_local_df(
        spark, [{"text": text} for text in TEXTS], columns(text=STRING)
    )
    df = lexicon.with_sums(df, "text", ["weight"], "sums")
    df = lexicon.with_list(
        lexicon.with_list(df, "text", "word", "known"), "text", "word", "first", limit=2
    )

    expected = []
    for text in TEXTS:
        matches = sorted(
            set(text.split()) & set(weights), key=lambda word: (weights[word], word)
        )
        expected.append(
            {
                "text": text,
                "sums": [sum(map(weights.get, matches), 0.0)],
                "known": matches,
                "first": matches[:2],
            }
        )
    assert_same_rows(df, expected)


def test_empty_lexicon_matches_no_tokens(spark):
    lexicon = Lexicon(create_local_df(spark, [], columns(word=STRING, weight=DOUBLE)))
    df = lexicon.with_sums(
        spark.range(1).select(lit("a").alias("text")), "text", ["weight"], "sums"
    )
    assert collect_rows(lexicon.with_list(df, "text", "word", "known")) == [
        {"text": "a", "sums": [0.0], "known": []}
    ]


def test_document_frequency_counts_each_token_once_per_row(spark):
    counts_df = compute_document_frequencies(
        create_local_df(
            spark, [{"text": text} for text in TEXTS], columns(text=STRING)
        ),
        "text",
    )
    assert dict(counts_df.collect()) == Counter(
        word for text in TEXTS for word in set(text.split())
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = create_local_df(
        spark, [{"key": key} for key in ["a", "a", "", None]], columns(key=STRING)
    )
    right_df = create_local_df(
        spark, [{"key": key} for key in [None, None, "a"]], columns(key=STRING)
    )
    assert_same_rows(
        semi_join(left_df, right_df, ["key"]),
        [{"key": "a"}, {"key": "a"}, {"key": None}],
    )
    assert_same_rows(anti_join(left_df, right_df, ["key"]), [{"key": ""}])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_to_own_aggregate_uses_aqe_skew_join(spark, how):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    skewed_df = spark.range(0, 30_000, 1, 8).select(
        "id", when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    with overriding(spark, conf):
        assert "skew=true" in executed_plan(
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
        )


@pytest.mark.parametrize("rows_per_slice", [10, 1000], ids=["sliced", "plain"])
def test_salted_many_to_many_join_matches_unsalted_join(spark, rows_per_slice):
    def make_join_input(value_col, **key_counts):
        keys = [key for key, count in key_counts.items() for _ in range(count)] + [
            None
        ] * 30
        rows = [{"key": key, value_col: i // 2} for i, key in enumerate(keys)]
        return create_local_df(spark, rows, columns(key=STRING, **{value_col: BIGINT}))

    left_df = make_join_input("x", both=90, left=50, right=2, cold=3, lone=40)
    right_df = make_join_input("y", both=70, left=2, right=60, cold=2)
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_many_to_many_join(left_df, right_df, "key", rows_per_slice)
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        num_partitions = (
            joined_df.filter("key = 'both'")
            .select(spark_partition_id())
            .distinct()
            .count()
        )
    assert (num_partitions > 4) == (rows_per_slice == 10)


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 400, 1, 1).select(lit("hot").alias("key"))
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_many_to_many_join(
            duplicates_df,
            spark.range(2).withColumn("key", lit("hot")),
            "key",
            rows_per_slice=10,
        )
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert sum(partition_sizes.values()) == 800 and len(partition_sizes) > 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_spreads_duplicates_and_matches_unsalted_join(spark, how):
    # Three hot keys: one present in the lookup table, one containing a null, and one with no match.
    skewed_key = when(col("id") % 4 < 3, col("id") % 4).otherwise(col("id"))
    df = spark.range(0, 800, 1, 1).select(
        nullif(skewed_key, lit(1)).alias("number"), lit("a").alias("text")
    )
    lookup_rows = [(0, "a", 1), (None, "a", 2), (7, "a", 3), (2, "b", 4)]
    lookup_df = spark.createDataFrame(
        lookup_rows, "number int, text string, entry long"
    )
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_lookup_join(
            df, lookup_df, ["number", "text"], how, rows_per_slice=10
        )
        assert_same_rows(joined_df, lookup_join(df, lookup_df, ["number", "text"], how))
        joined_rows = joined_df.withColumn("task", spark_partition_id()).collect()
    hot_key = 2 if how == "left_anti" else 0
    assert len({row.task for row in joined_rows if row.number == hot_key}) > 4


def test_all_hot_keys_are_salted_when_input_is_a_single_file(spark, tmp_path):
    for side, rows_per_key in (("left", 40), ("right", 30)):
        keys_df = spark.range(0, 150 * rows_per_key, 1, 1).select(
            (col("id") % 150).cast("string").alias("key")
        )
        keys_df.write.parquet(str(tmp_path / side))
    left_df, right_df = (
        spark.read.parquet(str(tmp_path / side)) for side in ("left", "right")
    )
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_many_to_many_join(
            left_df, right_df, "key", rows_per_slice=10
        ).withColumn("task", spark_partition_id())
        key_stats = (
            joined_df.groupBy("key")
            .agg(F.count("*").alias("rows"), count_distinct("task").alias("tasks"))
            .collect()
        )
    assert len(key_stats) == 150 and all(
        row.rows == 40 * 30 and row.tasks >= 3 for row in key_stats
    )


def test_salt_bucket_size_grows_until_hot_keys_fit_broadcast_limit(spark, monkeypatch):
    df = spark.range(0, 130, 1, 1).select(
        least(floor(col("id") / 10), lit(3)).alias("key")
    )
    assert dict(joins._find_hot_keys(df, col("key"), 5).collect()) == {
        0: 2,
        1: 2,
        2: 2,
        3: 20,
    }
    monkeypatch.setattr(joins, "_HOT_KEYS_TO_BROADCAST", 2)
    hot_keys_df = joins._find_hot_keys(df, col("key"), 5)
    assert dict(hot_keys_df.collect()) == {3: 2}
    assert "Exchange" not in hot_keys_df._jdf.queryExecution().executedPlan().toString()
