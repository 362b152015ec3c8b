import json
import os
import shutil
import time
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from reviewtide.cli import main
from reviewtide.operators.layout import create_local_df
from reviewtide.plans.upkeep.nightly import run_upkeep
from reviewtide.schemas import FEATURES
from reviewtide.session import map_concurrently
from reviewtide.sources import dated_tables
from reviewtide.sources.batched_tables import batch_folder, batch_globs_after
from reviewtide.sources.datasets import read_table
from reviewtide.sources.folders import Folder
from reviewtide.sources.parquet import BatchLimits
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.ingest import FEATURE_READER
from reviewtide.streaming.runner import start_query, supervise_queries
from tests.support import count_files_read, reopen_warehouse, utc, write_rows

NAME = "reviews_for_ml"


def make_stored_rows(**days):
    """Build rows from keyword arguments that map each review ID to its processing day in January 2024."""
    return [
        {"review_id": id, "processed_at": day and utc(f"2024-01-{day:02d}T23:30:00")}
        for id, day in days.items()
    ]


def append(warehouse, number, **days):
    """Append rows as micro-batch ``number`` of a single stream, or as an unnamed batch if ``number`` is None."""
    df = create_local_df(warehouse.spark, make_stored_rows(**days), FEATURES).coalesce(
        1
    )
    return warehouse.table(NAME).append(
        df, None if number is None else f"in-{number:010d}"
    )


def ids(df):
    return "".join(sorted(row.review_id for row in df.collect()))


def assert_stored_ids(warehouse, expected):
    assert ids(warehouse.read(NAME)) == expected
    assert ids(warehouse.spark.table(warehouse.qualified(NAME))) == expected
    assert ids(read_table(warehouse.spark, warehouse.root.path, NAME)) == expected


def glob_paths(spark, pattern):
    folder = Folder(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in folder._files.globStatus(folder._path) or []
    )


def drain_stream(warehouse, reader, limits=BatchLimits(), batches=None):
    """Return the streamed IDs and the folders each trigger lists. Fail after ``batches`` micro-batches, if set."""
    seen = []

    def process_batch(batch_df, _):
        if len(seen) == batches:
            raise OSError("planned failure")
        seen.append(ids(batch_df))

    query = start_query(
        warehouse.stream(NAME, reader, limits),
        warehouse.checkpoint(reader),
        process_batch,
    )
    query.awaitTermination()
    patterns = [
        source.description.removeprefix("FileStreamSource[")[:-1]
        for source in query.lastProgress.sources
    ]
    return "".join(sorted("".join(seen))), [
        path for glob in patterns for path in glob_paths(warehouse.spark, glob)
    ]


def read_new_ids(warehouse, reader):
    return drain_stream(warehouse, reader)[0]


def to_relative_paths(paths):
    return [path.split("/v000000/")[1] for path in paths]


def files_on_disk(warehouse):
    return set(Path(urlparse(warehouse.root.path).path, NAME).rglob("*.parquet"))


def test_close_dates_is_idempotent_and_compacts_late_rows_later(warehouse):
    append(warehouse, 0, a=1, b=2)
    append(warehouse, 1, c=1, d=3, e=None)
    table = warehouse.table(NAME)
    assert table.close_dates(date(2024, 1, 3)) == [date(2024, 1, 1), date(2024, 1, 2)]
    compacted_files = {path for path in table.read().inputFiles() if "/merges/" in path}
    assert len(compacted_files) == 2 and len(table.read().inputFiles()) == 4
    assert (
        table.close_dates(date(2024, 1, 3)) == table.close_dates(date(2024, 1, 1)) == []
    )
    assert_stored_ids(warehouse, "abcde")

    append(warehouse, 2, f=1, g=4)
    assert_stored_ids(warehouse, "abcdefg")
    assert table.close_dates(date(2024, 1, 4)) == [date(2024, 1, 1), date(2024, 1, 3)]
    assert compacted_files < set(table.read().inputFiles())
    assert table.closed_dates() == [date(2024, 1, day) for day in (1, 2, 3)]
    assert_stored_ids(warehouse, "abcdefg")


def test_date_filter_prunes_partitions(spark, warehouse):
    for number, (first, second, third) in enumerate(["abc", "def", "ghi"]):
        append(warehouse, number, **{first: 1, second: 2, third: 3})

    def assert_reads(day, expected_ids, expected_file_count):
        for df in (
            warehouse.read(NAME),
            spark.table(f"{warehouse.qualified(NAME)}_by_date"),
        ):
            day_df = df.filter(f"stored_date = DATE '2024-01-0{day}'")
            assert (ids(day_df), count_files_read(day_df)) == (
                expected_ids,
                expected_file_count,
            )

    assert (
        warehouse.read(NAME).schema == FEATURES
        and count_files_read(warehouse.read(NAME)) == 9
    )
    assert_reads(2, "beh", 3)
    warehouse.table(NAME).close_dates(date(2024, 1, 3))
    assert_reads(2, "beh", 1)
    assert_reads(3, "cfi", 3)


def test_snapshot_size_and_file_count_do_not_grow_with_compacted_batches(
    spark, tmp_path, warehouse
):
    def compact_and_measure(batches):
        isolated = Warehouse(
            spark, str(tmp_path / str(batches)), f"{warehouse.namespace}_{batches}"
        )
        for number in range(batches):
            append(isolated, number if number % 2 else None, a=1)
        append(isolated, batches, b=2)
        run_upkeep(isolated, utc("2024-01-02T01:00:00"))
        (snapshot,) = (tmp_path / str(batches)).rglob("_snapshot.json")
        entry_counts = {
            key: len(value)
            for key, value in json.loads(snapshot.read_text()).items()
            if key.endswith("s")
        }
        catalog_dfs = [
            spark.table(wh.table(NAME).name)
            for wh in (isolated, reopen_warehouse(isolated, "later"))
        ]
        assert [df.count() for df in catalog_dfs] == [batches + 1] * 2
        return entry_counts, [
            len(df.inputFiles()) for df in (isolated.read(NAME), *catalog_dfs)
        ]

    assert (
        compact_and_measure(2)
        == compact_and_measure(12)
        == ({"parts": 2, "writers": 1}, [2, 2, 2])
    )


def test_streams_and_replays_work_after_compaction_and_retention(warehouse):
    def run_maintenance(day, keep=2):
        """Simulate the nightly job in a separate process, then a retention job that deletes the superseded paths."""
        report = run_upkeep(
            reopen_warehouse(warehouse, f"night_{day}_{keep}"),
            utc(f"2024-01-0{day}T01:00:00"),
            keep,
        )
        for path in report.superseded:
            shutil.rmtree(urlparse(path).path)
        return report

    append(warehouse, 0, a=1)
    assert read_new_ids(warehouse, "old") == "a"
    append(warehouse, 1, b=1, c=2)
    first_report = run_maintenance(2)
    assert (
        first_report.merged_dates == {NAME: [date(2024, 1, 1)]}
        and first_report.superseded == []
    )
    assert read_new_ids(warehouse, "old") == "bc"
    assert read_new_ids(warehouse, "young") == "abc"

    append(warehouse, 2, d=2)
    assert to_relative_paths(run_maintenance(3).superseded) == [
        batch_folder(1),
        f"{batch_folder(2)}/stored_date=2024-01-01",
    ]
    assert read_new_ids(warehouse, "old") == read_new_ids(warehouse, "young") == "d"

    run_maintenance(3, keep=1)
    reopened = reopen_warehouse(warehouse, "again")
    assert reopened.table(NAME).batches() == [] and not reopened.table(NAME).is_new()
    assert not append(reopened, 2, d=2) and append(reopened, 3, e=3)
    assert_stored_ids(reopened, "abcde")
    assert read_new_ids(reopened, "old") == "e"
    assert read_new_ids(reopened, "newest") == "abcde"


def test_trigger_lists_only_open_date_partitions(warehouse, tmp_path):
    warehouse.adopt(
        NAME,
        write_rows(
            tmp_path / "the past" / "rows.parquet", make_stored_rows(h=1), FEATURES
        ),
    )
    expected = "h"
    for day in range(1, 4):
        for number in range(3):
            append(warehouse, 3 * day + number, a=day)
        streamed_ids, listed_paths = drain_stream(warehouse, "daily")
        assert streamed_ids == f"aaa{expected}" and len(listed_paths) == len(
            streamed_ids
        )
        run_upkeep(
            reopen_warehouse(warehouse, f"night_{day}"),
            utc(f"2024-01-0{day + 1}T01:00:00"),
        )
        warehouse = reopen_warehouse(warehouse, f"day_{day}")
        expected = ""
    assert len(warehouse.table(NAME).batches()) == 9


def test_unread_batches_are_retained_for_lagging_stream(warehouse):
    for number, review_id in enumerate("abc"):
        append(warehouse, number, **{review_id: 1})
    with pytest.raises(Exception, match="planned failure"):
        drain_stream(warehouse, "slow", BatchLimits(max_files=1), batches=1)
    run_upkeep(warehouse, utc("2024-01-02T01:00:00"), keep=1)
    assert warehouse.table(NAME).batches() == [batch_folder(2), batch_folder(3)]

    append(warehouse, 3, d=1)
    assert read_new_ids(warehouse, "slow") == "bcd"
    assert run_upkeep(warehouse, utc("2024-01-02T01:00:00"), keep=1).superseded == []
    assert warehouse.table(NAME).batches() == [] and len(files_on_disk(warehouse)) == 2
    assert read_new_ids(warehouse, "slow") == ""
    assert_stored_ids(warehouse, "abcd")


def test_max_file_age_does_not_skip_slowly_written_batch(warehouse, monkeypatch):
    monkeypatch.setattr(dated_tables, "_REMEMBERED_SECONDS", 0)
    append(warehouse, 0, a=1)
    append(warehouse, 1, b=1)
    assert read_new_ids(warehouse, "forgetful") == "ab"
    touch_files = Folder.touch_files

    def backdate_then_touch(folder):
        for path in Path(urlparse(folder.path).path).rglob("*.parquet"):
            os.utime(path, (0, 0))
        touch_files(folder)

    monkeypatch.setattr(Folder, "touch_files", backdate_then_touch)
    append(warehouse, 2, c=1)
    assert read_new_ids(warehouse, "forgetful") == "c"


def test_periodically_restarted_stream_reads_each_row_exactly_once(warehouse):
    seen, start_times = {}, []

    def start_stream():
        start_times.append(time.monotonic())
        append(
            warehouse,
            len(start_times),
            **{"xyz"[len(start_times) - 1]: len(start_times)},
        )
        run_upkeep(warehouse, utc(f"2024-01-0{len(start_times)}T01:00:00"), keep=1)
        stream_df = warehouse.stream(NAME, "renewed")
        checkpoint = warehouse.checkpoint("renewed")
        interval = 0.1 if len(start_times) < 3 else None
        return start_query(
            stream_df,
            checkpoint,
            lambda df, batch_id: seen.update({batch_id: ids(df)}),
            interval,
        )

    supervise_queries(start_stream, renew_seconds=4)
    assert len(start_times) == 3 and "".join(sorted("".join(seen.values()))) == "xyz"


@pytest.mark.parametrize("number", [0, 9, 998, 999, 1_000, 19_999, 123_456])
def test_batch_globs_match_exactly_the_later_batches(spark, tmp_path, number):
    batch_numbers = sorted(
        {
            1,
            10,
            100,
            999,
            1_000,
            1_001,
            20_000,
            123_460,
            9_876_543_210,
            number + 1,
            number or 1,
        }
    )
    for n in batch_numbers:
        (tmp_path / batch_folder(n)).mkdir(parents=True)
    matched_paths = glob_paths(
        spark, f"{tmp_path}/{{{','.join(batch_globs_after(number))}}}"
    )
    assert matched_paths == [
        f"file:{tmp_path}/{batch_folder(n)}" for n in batch_numbers if n > number
    ]


def test_concurrent_writers_get_unique_batch_numbers(spark, warehouse):
    writers = {name: reopen_warehouse(warehouse, name) for name in "abcd"}
    map_concurrently(
        spark,
        lambda name: [append(writers[name], None, **{name: 1}) for _ in range(2)],
        writers,
    )
    assert warehouse.table(NAME).batches() == [
        batch_folder(number) for number in range(1, 9)
    ]
    assert_stored_ids(warehouse, "aabbccdd")


def test_writer_deletes_only_its_own_compacted_batches(warehouse):
    append(reopen_warehouse(warehouse, "other"), None, a=1)
    append(warehouse, 0, b=1)
    for day in (2, 3):
        assert len(
            run_upkeep(
                reopen_warehouse(warehouse, f"night_{day}"), utc(f"2024-01-0{day}")
            ).superseded
        ) == 2 * (day - 2)
        append(warehouse, day, c=day)
    assert warehouse.table(NAME).batches() == [
        batch_folder(number) for number in (1, 3, 4)
    ]
    assert_stored_ids(warehouse, "abcc")


def test_failed_compaction_leaves_table_unchanged(warehouse, monkeypatch):
    append(warehouse, 0, a=1)

    def fail_write(*_):
        raise OSError("the disk is full")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "write_note", fail_write)
        warehouse.table(NAME).close_dates(date(2024, 1, 2))
    assert (
        warehouse.table(NAME).closed_dates() == []
        and warehouse.superseded(keep=1) == []
    )
    assert_stored_ids(warehouse, "a")
    assert warehouse.table(NAME).close_dates(date(2024, 1, 2)) == [date(2024, 1, 1)]
    assert_stored_ids(warehouse, "a")


def test_batch_appended_during_compaction_is_preserved(warehouse, monkeypatch):
    append(warehouse, 0, a=1)
    write_note = Folder.write_note

    def append_before_commit(*args):
        append(warehouse, None, b=1)
        write_note(*args)

    monkeypatch.setattr(Folder, "write_note", append_before_commit)
    warehouse.table(NAME).close_dates(date(2024, 1, 2))
    assert to_relative_paths(warehouse.superseded(keep=1)) == [batch_folder(1)]
    assert_stored_ids(warehouse, "ab")


def test_compaction_preserves_extra_columns_in_writer_schema(spark, warehouse):
    schema = FEATURE_READER.keeping_position().schema
    df = create_local_df(
        spark,
        [
            {
                "review_id": "a",
                "msg_offset": 7,
                "processed_at": utc("2024-01-01T00:00:00"),
            }
        ],
        schema,
    )
    warehouse.table(NAME, schema).append(df)
    run_upkeep(reopen_warehouse(warehouse, "nightly"), utc("2024-01-02T00:00:00"))
    assert warehouse.free(keep=1) == [] and warehouse.table(NAME).batches() == []
    assert [row.msg_offset for row in warehouse.read(NAME).collect()] == [7]


def test_upkeep_command_accepts_now_option_and_prints_superseded_paths(
    spark, warehouse, capsys
):
    append(warehouse, 0, a=1)
    append(warehouse, 1, b=2)
    before = files_on_disk(warehouse)
    warehouse_args = [
        "--warehouse",
        warehouse.root.path,
        "--namespace",
        warehouse.namespace,
    ]
    main(
        [
            "upkeep",
            *warehouse_args,
            "--now",
            "2024-01-03T01:00:00+02:00",
            "--keep",
            "1",
        ],
        spark,
    )
    assert to_relative_paths(capsys.readouterr().out.split()) == [
        batch_folder(1)
    ] and before < files_on_disk(warehouse)
    assert_stored_ids(warehouse, "ab")
