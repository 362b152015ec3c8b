import hashlib
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, timestamp_seconds, when

from reviewtide.operators.layout import create_local_df
from reviewtide.schemas import BIGINT, COMMITS, DATE, STRING, TABLES, TIMESTAMP, columns
from reviewtide.session import scratch_path, ensure_checkpoint_dir
from reviewtide.sources import keyed_tables
from reviewtide.sources.datasets import read_table
from reviewtide.sources.folders import Folder
from reviewtide.sources.warehouse import Warehouse
from tests.support import reopen_warehouse, measure_rows_read, write_rows

NUMBERS = columns(id=BIGINT)
PAIRS = columns(key=STRING, value=BIGINT)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def pairs(spark, **values):
    return create_local_df(
        spark, [{"key": key, "value": value} for key, value in values.items()], PAIRS
    )


def make_failing_df(spark):
    """Return a DataFrame whose write fails in one task while the other tasks write their rows."""
    return spark.range(0, 40, 1, 4).select(
        when(col("id") < 39, col("id")).otherwise(raise_error("boom")).alias("id")
    )


def test_standard_tables_are_created_empty_with_expected_schemas(spark, warehouse):
    for name, schema in TABLES.items():
        assert warehouse.read(name).count() == 0
        assert spark.table(warehouse.qualified(name)).schema == schema


def test_append_is_idempotent_per_batch(spark, warehouse):
    table = warehouse.table("numbers", NUMBERS)
    assert table.append(spark.range(2), "first")
    assert ids(spark.table(table.name)) == [0, 1]
    assert not table.append(spark.range(5), "first")
    table.append(spark.range(1))
    assert ids(table.read()) == ids(spark.table(table.name)) == [0, 0, 1]


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, warehouse):
    table = warehouse.table("numbers", NUMBERS)
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().select((col("id") + 10).alias("id")))
    assert ids(table.read()) == ids(spark.table(table.name)) == [10, 11]
    assert ids(snapshot_df) == [0, 1]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("numbers", NUMBERS)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="boom"):
        getattr(table, write)(make_failing_df(spark))
    assert ids(table.read()) == ids(spark.table(table.name)) == [0, 1]


def test_uncommitted_files_from_interrupted_writer_are_ignored(spark, warehouse):
    table = warehouse.table("numbers", NUMBERS)

    def write_then_fail(staging_dir):
        spark.range(3).write.parquet(staging_dir.path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        (Folder(spark, table.locations()[0]) / "batch").publish(write_then_fail)
    assert ids(table.read()) == []
    assert table.append(spark.range(1), "batch")


def test_concurrent_publish_fails_for_second_committer(spark, tmp_path):
    target = Folder(spark, str(tmp_path / "version"))

    def write_with_concurrent_publish(staging_dir):
        staging_dir.write_note("by", "slow")
        target.publish(lambda other_dir: other_dir.write_note("by", "fast"))

    with pytest.raises(FileExistsError):
        target.publish(write_with_concurrent_publish)
    assert target.read_note("by") == "fast"


def test_new_catalog_recovers_tables_from_storage(spark, warehouse):
    table = warehouse.table("numbers", NUMBERS)
    table.replace(spark.range(1))
    table.replace(spark.range(3))
    reopened = Warehouse(spark, warehouse.root.path, warehouse.namespace + "_again")
    assert ids(spark.table(reopened.table("numbers", NUMBERS).name)) == [0, 1, 2]


def test_external_data_is_read_in_place_until_table_is_replaced(
    spark, warehouse, tmp_path
):
    external_path = tmp_path / "it's old" / "commits.parquet"
    write_rows(external_path, [{"next_offset": 7}], COMMITS)
    original_bytes = external_path.read_bytes()
    warehouse.adopt("consumer_commits", str(external_path))
    table = Warehouse(spark, warehouse.root.path, warehouse.namespace).table(
        "consumer_commits"
    )

    def assert_offsets(*expected):
        for df in (
            table.read(),
            spark.table(table.name),
            read_table(spark, warehouse.root.path, "consumer_commits"),
        ):
            assert sorted(row.next_offset for row in df.collect()) == list(expected)

    assert_offsets(7)
    table.append(table.read().withColumn("next_offset", lit(8)))
    assert_offsets(7, 8)
    table.replace(table.read().filter("next_offset = 8"))
    assert_offsets(8)
    assert external_path.read_bytes() == original_bytes


def test_adopt_rejects_existing_table(warehouse, tmp_path):
    warehouse.table("raw_reviews")
    with pytest.raises(FileExistsError, match="only a new table"):
        warehouse.adopt("raw_reviews", str(tmp_path))


def test_rejects_namespace_registered_at_another_location(spark, warehouse, tmp_path):
    Warehouse(
        spark, str(tmp_path / "with space") + "/", warehouse.namespace + "_spaced"
    )
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.namespace)


def test_replace_partitions_by_column_and_overwrites_all_partitions(
    spark, warehouse, tmp_path
):
    schema = columns(id=BIGINT, day=DATE)
    table = warehouse.partitioned_table("dated", schema, "day")
    table.replace(create_local_df(spark, [{"id": 1, "day": date(2024, 1, 1)}], schema))
    table.replace(
        create_local_df(
            spark, [{"id": 2, "day": date(2024, 1, 2)}, {"id": 3, "day": None}], schema
        )
    )
    assert ids(table.read()) == ids(spark.table(table.name)) == [2, 3]
    assert len(list((tmp_path / "warehouse/dated/v000002/base").glob("day=*"))) == 2


def test_upserts_insert_update_and_delete_across_compactions(spark, warehouse):
    table = warehouse.keyed_table("pairs", PAIRS, ["key"])
    expected = {}
    for step, changes in enumerate(
        [
            {"a": 1, "b": 1},
            {"a": 2},
            {"b": None, "c": 3},
            {"b": 4},
            {"a": None},
            {"c": 0},
        ]
    ):
        for _ in range(2):
            table.upsert(
                pairs(spark, **changes),
                f"step-{9 - step}",
                delete_if=col("value").isNull(),
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert (
            dict(table.read().collect())
            == dict(spark.table(table.name).collect())
            == expected
        )
        if step % 2:
            assert (
                reopen_warehouse(warehouse, f"night_{step}")
                .keyed_tables()["pairs"]
                .compact()
            )
            assert (
                dict(table.read().collect())
                == dict(table.changes().select(*PAIRS.names).collect())
                == expected
            )


def test_upsert_is_append_only_and_compaction_rewrites_only_changed_buckets(
    spark, warehouse
):
    schema = columns(hour=TIMESTAMP, id=BIGINT)
    table = warehouse.keyed_table("hours", schema, ["hour"])
    table.upsert(
        spark.range(10 * 24).withColumn("hour", timestamp_seconds(col("id") * 3600))
    )
    assert (table.compact(), table.compact()) == (10, 0)
    initial_files = set(table.read().inputFiles())
    single_row_df = spark.range(7, 8).withColumn("hour", timestamp_seconds("id"))
    assert measure_rows_read(spark, lambda: table.upsert(single_row_df)) == 1
    assert initial_files < set(table.read().inputFiles())
    assert (
        table.compact() == 1
        and len(initial_files - set(table.read().inputFiles())) == 1
    )
    assert (
        ids(table.read())
        == ids(spark.table(table.name))
        == sorted([7, *range(10 * 24)])
    )


def test_large_buckets_are_not_rewritten_until_enough_changes_accumulate(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "_HASH_BUCKETS", 2)
    table = warehouse.keyed_table("pairs", PAIRS, ["key"])
    expected = {}

    def upsert_and_compact(key_ids, value):
        """Upsert the keys (or delete them if ``value`` is None) and return the number of rows read by compaction."""
        changes = {
            hashlib.md5(str(key_id).encode()).hexdigest(): value for key_id in key_ids
        }
        table.upsert(pairs(spark, **changes), delete_if=col("value").isNull())
        rows_read = measure_rows_read(spark, lambda: table.compact(small_part_bytes=0))
        expected.update(changes)
        live_rows = sorted(
            (key, value) for key, value in expected.items() if value is not None
        )
        assert (
            sorted(table.read().collect())
            == sorted(spark.table(table.name).collect())
            == live_rows
        )
        return rows_read

    upsert_and_compact(range(4_000), 0)
    initial_files = set(table.read().inputFiles())
    for key_ids, value in [
        (range(40), 1),
        (range(20, 60), None),
        (range(30, 35), 2),
        (range(5_000, 5_040), 3),
    ]:
        assert upsert_and_compact(key_ids, value) < 400
    assert (
        initial_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= 8
    )

    upsert_and_compact(range(1_000, 4_000), 4)
    upsert_and_compact(range(100, 140), 5)
    assert initial_files.isdisjoint(table.read().inputFiles())
    assert table.changes().count() == table.read().count()


def test_upsert_during_compaction_takes_precedence(spark, warehouse, monkeypatch):
    table = warehouse.keyed_table("pairs", PAIRS, ["key"])
    table.upsert(pairs(spark, a=1, b=1, c=1))
    original_write_note = Folder.write_note

    def upsert_then_write_note(*args):
        table.upsert(pairs(spark, a=0, b=None), delete_if=col("value").isNull())
        original_write_note(*args)

    monkeypatch.setattr(Folder, "write_note", upsert_then_write_note)
    reopen_warehouse(warehouse, "night").keyed_tables()["pairs"].compact()
    assert dict(table.read().collect()) == {"a": 0, "c": 1}


def test_stale_updates_are_ignored_when_newest_by_is_set(spark, warehouse):
    table = warehouse.keyed_table("pairs", PAIRS, ["key"], newest_by=["value"])
    table.upsert(pairs(spark, a=5, b=None))
    table.compact()
    table.upsert(pairs(spark, a=4, b=1))
    assert dict(table.read().collect()) == {"a": 5, "b": 1}


def test_rejects_invalid_table_identifier(warehouse):
    with pytest.raises(ValueError, match="not a usable name"):
        warehouse.table("../elsewhere", NUMBERS)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_reviews"):
        read_table(spark, str(tmp_path), "raw_reviews")


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
