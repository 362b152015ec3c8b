"""Batch and streaming Parquet readers."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from pathlib import PurePosixPath
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reviewtide.sources.folders import Folder

# Micro-batch capacity per core, in messages or in bytes of compressed files.
ROWS_PER_CORE = 1_000_000
BYTES_PER_CORE = 64 * 1024 * 1024

# By default, Spark ignores new files dated over a week before the newest file, which can skip restored files.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class BatchLimits:
    """Limits on how much data a micro-batch reads from its source.

    Kafka sources wait up to ``max_wait_seconds`` for ``min_rows`` messages and read at most ``max_rows``.
    File sources read whole files as they arrive, up to ``max_files`` per batch or, if that is unset,
    about ``max_bytes``. Remaining data is deferred to the next batch.
    """

    min_rows: int | None = None
    max_wait_seconds: int | None = None
    max_rows: int | None = None
    max_files: int | None = None
    max_bytes: int | None = None

    def sized_for(self, cores: int) -> BatchLimits:
        """Return a copy with unset ``max_rows`` and ``max_bytes`` derived from the number of ``cores``."""
        max_rows = self.max_rows or cores * ROWS_PER_CORE
        max_bytes = self.max_bytes or cores * BYTES_PER_CORE
        return replace(self, max_rows=max_rows, max_bytes=max_bytes)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files and directories recursively."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def stream_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    limits: BatchLimits = BatchLimits(),
    max_file_age: str = _UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream Parquet files and directories recursively, picking up new files as they arrive.

    Files more than ``max_file_age`` older than the newest file read are ignored and no longer tracked.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=max_file_age
    )
    if limits.max_files:
        reader = reader.option("maxFilesPerTrigger", limits.max_files)
    elif limits.max_bytes:
        reader = reader.option("maxBytesPerTrigger", limits.max_bytes)
    # The file source requires a directory or glob, so convert each file path to a glob matching only that file.
    patterns = [
        f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path
        for path in paths
    ]
    return reduce(DataFrame.union, [reader.parquet(pattern) for pattern in patterns])


def find_paths_with_unread_files(checkpoint: Folder, paths: Sequence[str]) -> set[str]:
    """Return the ``paths`` containing files that are not in any batch committed to ``checkpoint``.

    Reads the query's file source log. Files missing from the log are treated as unread.
    """
    spark = checkpoint.spark
    existing_paths = [path for path in paths if Folder(spark, path).exists()]
    commits = (checkpoint / "commits").names()
    if not existing_paths or not commits:
        return set(existing_paths)
    files = pa.array(
        read_parquet(spark, existing_paths, StructType()).inputFiles(), pa.string()
    )
    unread_df = spark.createDataFrame(pa.table({"path": files}))
    _version, _metadata, *offsets = (
        (checkpoint / "offsets").read_note(max(commits, key=int)).splitlines()
    )
    for source_id, offset in enumerate(offsets):
        if "logOffset" in offset:
            reader = spark.read.schema("path string, batchId long").option(
                "ignoreMissingFiles", True
            )
            log_df = reader.json(f"{checkpoint.path}/sources/{source_id}")
            unread_df = unread_df.join(
                log_df.filter(col("batchId") <= json.loads(offset)["logOffset"]),
                "path",
                "left_anti",
            )
    unread_files = [
        _strip_scheme(unquote(path)) for path in unread_df.toArrow()["path"].to_pylist()
    ]
    files_and_parents = {
        entry for file in unread_files for entry in (file, *file.parents)
    }
    return {path for path in existing_paths if _strip_scheme(path) in files_and_parents}


def _strip_scheme(path: str) -> PurePosixPath:
    return PurePosixPath(re.sub("^[^:/]+:(//[^/]*)?", "", path))
