"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewtide.models.linear import LinearModel
from reviewtide.operators.layout import create_local_df
from reviewtide.schemas import MESSAGES, WEIGHTS
from reviewtide.sources.warehouse import Warehouse


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_rows(
    path: Path, rows: Iterable[Mapping], schema: StructType, mtime: int | None = None
) -> str:
    """Write one Parquet file via an atomic rename, so a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), temp_path)
    if mtime is not None:
        os.utime(temp_path, (mtime + 1, mtime + 1))
    return str(temp_path.rename(path))


def reopen_warehouse(warehouse: Warehouse, suffix: str) -> Warehouse:
    """Simulate a new process by reopening the warehouse under a namespace that is not yet in the catalog."""
    return Warehouse(
        warehouse.spark, warehouse.root.path, f"{warehouse.namespace}_{suffix}"
    )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def review(**overrides) -> dict:
    """Build a sample review as a producer would send it. Fields set to ``...`` are omitted."""
    defaults = {
        "review_id": "r-1",
        "username": "user_8",
        "product": "Lakeside Old Café",
        "category": "Restaurants",
        "location": "Lakeside",
        "rating": 5,
        "review_text": "Superb café.",
        "sentiment_bias": "positive",
        "timestamp": "2024-01-07T23:59:59.123456",
    }
    return {
        key: value for key, value in (defaults | overrides).items() if value is not ...
    }


def make_payload(**overrides) -> bytes:
    return json.dumps(review(**overrides), ensure_ascii=False).encode()


def as_messages(
    values: Iterable[bytes | None],
    first_offset: int = 0,
    partition_id: int = 0,
    **fields,
) -> list[dict]:
    return [
        {
            "partition_id": partition_id,
            "msg_offset": offset,
            "received_at": utc("2024-01-28T10:00"),
            "value": value,
        }
        | fields
        for offset, value in enumerate(values, first_offset)
    ]


def publish_messages(
    topic_folder: Path,
    values: Iterable[bytes | None],
    first_offset: int = 0,
    partition_id: int = 0,
    **fields,
) -> None:
    """Add one file of messages to a folder topic."""
    messages = as_messages(values, first_offset, partition_id, **fields)
    write_rows(
        topic_folder / f"{partition_id}-{first_offset:06d}.parquet", messages, MESSAGES
    )


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement in DuckDB, with each table in the dataset registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def _sort_key(row: Mapping) -> list:
    """Build a sort key with non-float values first, so floating-point error cannot change the row order."""

    def to_str(value) -> str:
        return (
            str(value.astimezone(timezone.utc))
            if isinstance(value, datetime)
            else repr(value)
        )

    exact = [
        to_str(value)
        for value in row.values()
        if not isinstance(value, float) and value is not None
    ]
    return [
        exact,
        [
            to_str(round(value, 7) + 0.0 if isinstance(value, float) else value)
            for value in row.values()
        ],
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order. Float tolerance is 1e-9."""
    actual, expected = (
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(left) == list(right)
        assert all(
            _values_equal(left[name], right[name]) for name in left
        ), f"{left} != {right}"


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_files_read(df: DataFrame) -> int:
    """Execute ``df`` and count the files scanned. The plan must not contain a shuffle."""
    query_df = df.select("*")
    query_df.collect()
    scans = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numFiles").value()
        for index in range(scans.size())
    )


def _get_stages(spark: SparkSession, job_group: str) -> list:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    # Long-running sessions evict skipped stages first. They read no data, so they are safe to ignore.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def count_rows_read(spark: SparkSession, job_group: str) -> int:
    """Return the number of rows a job group has read from files."""
    return sum(stage.inputRecords() for stage in _get_stages(spark, job_group))


def count_rows_shuffled(spark: SparkSession, job_group: str) -> list[int]:
    """Return the number of rows written by each shuffle in a job group, in stage order."""
    stages = sorted(_get_stages(spark, job_group), key=lambda stage: stage.stageId())
    return [row_count for stage in stages if (row_count := stage.shuffleWriteRecords())]


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    return count_rows_read(spark, _run_in_job_group(spark, action))


def measure_driver_result_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    return sum(
        stage.resultSize()
        for stage in _get_stages(spark, _run_in_job_group(spark, action))
    )


def _run_in_job_group(spark: SparkSession, action: Callable[[], object]) -> str:
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return job_group


def make_model(
    spark: SparkSession, **weights: tuple[float, float, float]
) -> LinearModel:
    rows = [
        dict(zip(WEIGHTS.names, [feature, *map(float, values)]))
        for feature, values in weights.items()
    ]
    return LinearModel(create_local_df(spark, rows, WEIGHTS))


class FaultInjector:
    """Patch a method so that its next call fails, either ``before`` or ``after`` the original method runs."""

    def __init__(self, target: object, method_name: str, when: str):
        self.happened = False
        self._original = getattr(target, method_name)
        self._moment = when
        setattr(target, method_name, self)

    def __call__(self, *args, **kwargs):
        if self.happened:
            return self._original(*args, **kwargs)
        self.happened = True
        if self._moment == "after":
            self._original(*args, **kwargs)
        raise OSError("planned failure")
