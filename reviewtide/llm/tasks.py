"""Helpers for running vectorized code in Spark's Python workers, on blocks small enough for any executor."""

from __future__ import annotations

import ctypes
import io
import os
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from reviewtide.llm.words import offsets, run_start_mask
from reviewtide.operators.layout import materialize_with_stats
from reviewtide.session import default_settings, scratch_path
from reviewtide.sources.folders import Folder

# A block's intermediate arrays take about 30x the size of its text. A text over this size gets its own block.
BLOCK_BYTES = 2 << 20

# By default Spark sends Arrow batches of up to 64 MB, and both the JVM and the worker hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * BLOCK_BYTES

_MALLOC_RETENTION_ENV = {
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(192 << 20),
}

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def encode_utf8(text_col: Column | str) -> Column:
    """Encode a text column as UTF-8, mapping null to empty bytes."""
    column = col(text_col) if isinstance(text_col, str) else text_col
    return coalesce(column.cast("string"), lit("")).cast("binary")


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return slices that group ``texts`` into blocks of about ``block_bytes``. Individual texts are never split."""
    starts = offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // block_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def blocks(
    batches: Iterable[pa.RecordBatch], text_col: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in iter_block_slices(batch[text_col], block_bytes):
            yield batch[block_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the workers."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Return a column with the result of ``func`` for each text. Only the text is sent to Python, and only once."""
    prepare_workers(spark)

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in iter_block_slices(texts):
                yield func(texts[block_slice].to_pylist())
        release_memory()

    # Mark the UDF nondeterministic so Spark does not inline it into every filter that uses its result.
    return arrow_udf(process_blocks, result_type).asNondeterministic()(
        encode_utf8(text_col)
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, cleaning up its upstream shuffle files."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_with_stats(df)


def release_memory() -> None:
    """Return freed memory to the OS at the end of a task, unless the worker is configured to retain it.

    Spark reuses workers, so an idle one would otherwise hold its last task's peak memory while others are running.
    """
    if _MALLOC_RETENTION_ENV.items() <= os.environ.items():
        return
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


@contextmanager
def retaining_memory(spark: SparkSession) -> Iterator[None]:
    """Run Python UDFs defined in this context on workers that retain freed memory for reuse.

    By default, malloc returns each multi-megabyte array to the OS, so the next allocation incurs page faults.
    """
    sc = spark.sparkContext
    original_env = spark.sparkContext.environment
    sc.environment = _MALLOC_RETENTION_ENV | original_env
    try:
        yield
    finally:
        sc.environment = original_env


def prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and ship this library to the executors.

    Executors do not need it installed. When run from an archive, it has already been shipped by ``spark-submit``.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(path, path.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, scratch_path(spark, "library"))
    archive_name = f"{_PACKAGE_DIR.name}.zip"
    folder.write_bytes(archive_name, zip_buffer.getvalue())
    sc.addPyFile((folder / archive_name).path)
    _prepared_contexts.add(sc)
