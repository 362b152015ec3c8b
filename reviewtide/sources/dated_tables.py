"""Append-only tables partitioned by the date on which each row was stored.

Batches and merges (see ``batched_tables``) hold one folder per ``stored_date``. Filtering on that column prunes
partitions, both through ``read`` and through the ``<table>_by_date`` view. The ``<table>`` view exposes only the
declared columns. Closing a date compacts its small files, and expiring a date drops its partitions from the table.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewtide.functions.times import utc_date
from reviewtide.schemas import DATE, columns
from reviewtide.sources.batched_tables import (
    BatchedTable,
    Snapshot,
    batch_folder,
    batch_globs_after,
    is_merged,
)
from reviewtide.sources.folders import Folder
from reviewtide.sources.parquet import (
    BatchLimits,
    find_paths_with_unread_files,
    stream_parquet,
)
from reviewtide.sources.tables import Table, column_list, sql_string

# Maps each append-only table to its storage timestamp column.
STORED_AT_COLUMNS = {
    "raw_reviews": "ingested_at",
    "reviews_for_ml": "processed_at",
    "live_scores": "processed_at",
    "review_predictions": "predicted_at",
    "rejected_messages": "rejected_at",
    "consumer_commits": "committed_at",
}
STORED_DATE = "stored_date"

# The streaming checkpoint directory, located next to the table folders.
CHECKPOINTS = "_checkpoints"

# Max file age: a stream stops tracking files this much older than its newest file, and skips new ones of that age.
# If a batch takes more than half this long to write, its files' modification times are refreshed.
_REMEMBERED_SECONDS = 2 * 24 * 3600

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_POSITION_FILE = "position.json"


@dataclass(frozen=True)
class _StreamPosition:
    """The paths a stream still lists: adopted ``history``, older ``parts``, and the batches after ``last_batch``."""

    history: list[str]
    parts: list[str]
    last_batch: int


def _parse_partition_date(part: str) -> date:
    """Return a part's partition date, or ``date.max`` if it has none, so it is never compacted or expired."""
    match = re.search("=([0-9]{4}-[0-9]{2}-[0-9]{2})$", part)
    return (
        date.fromisoformat(max(match[1], date.min.isoformat())) if match else date.max
    )


class DatePartitionedTable(BatchedTable):
    """A table partitioned by the UTC date of its ``stored_at`` column."""

    _partition_columns = f"{STORED_DATE} date, {BatchedTable._partition_columns}"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        stored_at: str,
        name: str | None = None,
    ):
        super().__init__(spark, path, schema, name)
        self.stored_at = stored_at

    def read(self) -> DataFrame:
        """Read the current rows. ``stored_date`` is dropped from the output but can still be used in filters."""
        snapshot = self._merge()
        history = self._shown_history()
        dfs = []
        if managed_paths := self._own_locations(snapshot):
            reader = self.spark.read.options(
                basePath=self._current().path, ignoreInvalidPartitionPaths=True
            )
            dfs.append(
                reader.schema(columns(self.schema, **{STORED_DATE: DATE})).parquet(
                    *managed_paths
                )
            )
        if history or not managed_paths:
            dfs.append(
                self._with_date(self._scan(*history).filter(self._unexpired(snapshot)))
            )
        return reduce(DataFrame.union, dfs).drop(STORED_DATE)

    def stream(self, checkpoint: Folder | None, limits: BatchLimits) -> DataFrame:
        """Stream the initial snapshot and then only new batches, so that compaction never causes duplicate reads.

        On each start, the position advances past the fully read paths of closed dates, which are never listed again.
        """
        snapshot = self._merge()
        history = self._shown_history()
        version_path = self._current().path
        position = _StreamPosition(history, snapshot.parts, snapshot.last_batch)
        if checkpoint:
            saved_position = self._saved_position(checkpoint)
            positions_dir = self._positions(checkpoint)
            position = (
                self._moved_on(checkpoint, saved_position, snapshot)
                if saved_position
                else position
            )
            if position != saved_position:
                next_entry = positions_dir / f"{len(positions_dir.names()) + 1:06d}"
                next_entry.publish(
                    lambda staging_dir: staging_dir.write_note(
                        _POSITION_FILE, json.dumps(asdict(position))
                    )
                )

        patterns = ",".join([*position.parts, *batch_globs_after(position.last_batch)])
        rows = stream_parquet(
            self.spark,
            [f"{version_path}/{{{patterns}}}"],
            self.schema,
            limits,
            f"{_REMEMBERED_SECONDS}s",
        )
        if not history:
            return rows
        # A query's number of sources cannot change, so fully read history is replaced by a glob that matches nothing.
        history_paths = [
            path if path in position.history else f"{version_path}/{{none}}"
            for path in history
        ]
        return (
            stream_parquet(self.spark, history_paths, self.schema, limits)
            .filter(self._unexpired(snapshot))
            .union(rows)
        )

    def close_dates(self, before: date) -> list[date]:
        """Compact the new files in partitions dated earlier than ``before``, and return the affected dates.

        Compacted files are not rewritten, and rows with a null storage timestamp are never compacted.
        Concurrent appends and streams are safe. A failure leaves the table unchanged.
        """
        snapshot = self._snapshot()
        parts_to_compact = [
            part
            for part in snapshot.parts
            if _parse_partition_date(part) < before and not is_merged(part)
        ]
        if parts_to_compact:
            # Infer the schema from the files, since a writer may have added columns that this job does not know about.
            rows = self.spark.read.options(
                mergeSchema=True, recursiveFileLookup=True
            ).parquet(*self._paths_of(parts_to_compact))
            self._exchange(
                snapshot, parts_to_compact, self._with_date(rows), STORED_DATE
            )
        return sorted(set(map(_parse_partition_date, parts_to_compact)))

    def closed_dates(self) -> list[date]:
        """Return the dates that have compacted files."""
        return sorted(
            {
                _parse_partition_date(part)
                for part in self._merge().parts
                if is_merged(part)
            }
        )

    def expire_dates(self, before: date) -> bool:
        """Drop the partitions dated earlier than ``before`` without a scan, and return whether the table changed.

        Their folders become superseded. The table does not own adopted files, so those rows are only filtered out.
        """
        snapshot = self._snapshot()
        expired_parts = [
            part for part in snapshot.parts if _parse_partition_date(part) < before
        ]
        cutoff_date = (
            max(before.isoformat(), snapshot.kept_from or "")
            if self._shown_history()
            else None
        )
        if not expired_parts and cutoff_date == snapshot.kept_from:
            return False
        self._exchange(replace(snapshot, kept_from=cutoff_date), expired_parts)
        return True

    def history_kept_from(self) -> date | None:
        """Return the storage date before which adopted rows are filtered out, or None if there is no cutoff."""
        cutoff_date = self._merge().kept_from
        return date.fromisoformat(cutoff_date) if cutoff_date else None

    def _needed_parts(self, snapshot: Snapshot) -> set[str]:
        """Return the snapshot's parts plus any that a stream has not read yet, regardless of its lag."""
        required_parts = set(snapshot.parts)
        checkpoints_dir = self.folder.parent / CHECKPOINTS
        for checkpoint in (checkpoints_dir / name for name in checkpoints_dir.names()):
            if position := self._saved_position(checkpoint):
                required_parts.update(
                    self._moved_on(checkpoint, position, snapshot).parts
                )
        return required_parts

    def _positions(self, checkpoint: Folder) -> Folder:
        return checkpoint / f"position-{self.folder.name}"

    def _saved_position(self, checkpoint: Folder) -> _StreamPosition | None:
        positions_dir = self._positions(checkpoint)
        entries = positions_dir.names()
        return (
            _StreamPosition(
                **json.loads((positions_dir / entries[-1]).read_note(_POSITION_FILE))
            )
            if entries
            else None
        )

    def _moved_on(
        self, checkpoint: Folder, position: _StreamPosition, snapshot: Snapshot
    ) -> _StreamPosition:
        """Advance ``position`` past the batches in ``snapshot``, keeping only the older paths with unread files."""
        covered_batches = map(
            batch_folder, range(position.last_batch + 1, snapshot.last_batch + 1)
        )
        parts = [*position.parts, *self._parts_in(covered_batches)]
        paths = self._paths_of(parts)
        unread_paths = find_paths_with_unread_files(
            checkpoint, [*position.history, *paths]
        )
        return _StreamPosition(
            [path for path in position.history if path in unread_paths],
            [part for part, path in zip(parts, paths) if path in unread_paths],
            max(position.last_batch, snapshot.last_batch),
        )

    def _parts_in(self, batches: Iterable[str]) -> list[str]:
        version_dir = self._current()
        return [
            f"{batch}/{partition}"
            for batch in batches
            for partition in (version_dir / batch).names()
        ]

    def _partition_of(self, part: str) -> str:
        date_value = part.rpartition("=")[2]
        return f"{STORED_DATE} = {'NULL' if date_value == _NULL_PARTITION else sql_string(date_value)}, {super()._partition_of(part)}"

    def _register_views(self, catalog_table: str, snapshot: Snapshot) -> None:
        select_list = column_list(self.schema.names)
        date_expr = f"date(timestampadd(MICROSECOND, unix_micros({self.stored_at}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
        queries = [f"SELECT {select_list}, {STORED_DATE} FROM {catalog_table}"]
        queries += [
            f"SELECT *, {date_expr} FROM {history_table} WHERE {self._unexpired(snapshot)}"
            for history_table in self._register_history()
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name}_by_date AS {' UNION ALL '.join(queries)}"
        )
        self._register_view(f"SELECT {select_list} FROM {self.name}_by_date")

    def _unexpired(self, snapshot: Snapshot) -> str:
        if not snapshot.kept_from:
            return "true"
        return f"{self.stored_at} IS NULL OR {self.stored_at} >= TIMESTAMP '{snapshot.kept_from} 00:00:00Z'"

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        start_time = time.monotonic()
        self._with_date(self._conform(rows)).write.partitionBy(STORED_DATE).parquet(
            folder.path
        )
        if time.monotonic() - start_time > _REMEMBERED_SECONDS / 2:
            folder.touch_files()

    def _with_date(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(STORED_DATE, utc_date(self.stored_at))


def open_table(
    spark: SparkSession, folder: Folder, schema: StructType, name: str | None = None
) -> Table:
    """Open the table in ``folder``, as a date-partitioned table if the folder name is in ``STORED_AT_COLUMNS``."""
    if folder.name in STORED_AT_COLUMNS:
        return DatePartitionedTable(
            spark, folder.path, schema, STORED_AT_COLUMNS[folder.name], name
        )
    return Table(spark, folder.path, schema, name)
