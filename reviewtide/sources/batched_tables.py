"""Tables that are written in streaming micro-batches and compacted concurrently by a separate job.

Batches are numbered consecutively on commit, across all writers, so a single high-water mark identifies the batches
that a merge (compaction) covers. A merge atomically commits its files together with a snapshot listing the *parts*,
the folders that now hold the rows of those batches::

    <table>/v000000/batches/0000004/321/...      batch 4,321
    <table>/v000000/merges/000012/...

Readers list only those parts and any later batches, never superseded files. In the Spark catalog, each
part is a partition with its own location. Only one job may merge a table at a time.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewtide.sources.folders import Folder
from reviewtide.sources.tables import RETAINED_VERSIONS, Table, column_types, sql_string

_SNAPSHOT, _BATCH_NAME = "_snapshot.json", "_name"


@dataclass(frozen=True)
class Snapshot:
    """Table state after merge ``number``, where ``parts`` hold all live rows of the batches up to ``last_batch``.

    ``writers`` maps each writer to the name of its latest batch in that range, and is used to detect replays.
    Adopted rows stored before the date ``kept_from`` have expired.
    """

    number: int = 0
    last_batch: int = 0
    parts: list[str] = field(default_factory=list)
    writers: dict[str, str] = field(default_factory=dict)
    kept_from: str | None = None


def batch_folder(number: int) -> str:
    """Return a batch's relative path. Batches are grouped by the thousand so recent ones can be listed separately."""
    return f"batches/{number // 1000:07d}/{number % 1000:03d}"


def batch_globs_after(number: int) -> list[str]:
    """Return glob patterns matching all existing and future batch folders after batch ``number``."""

    def glob_greater_than(digits: str) -> str:
        patterns = [
            f"{digits[:index]}[{int(digit) + 1}-9]*"
            for index, digit in enumerate(digits)
            if digit != "9"
        ]
        return "{" + ",".join(patterns) + "}"

    _, group, suffix = batch_folder(number).split("/")
    return [
        f"batches/{group}/{glob_greater_than(suffix)}",
        f"batches/{glob_greater_than(group)}/*",
    ]


def is_merged(part: str) -> bool:
    return part.startswith("merges/")


def _merge_folder(number: int) -> str:
    return f"merges/{number:06d}"


def _get_writer_id(batch: str) -> str:
    """Return the writer id by stripping the sequence number from a batch name.

    A stream's batches are committed in sequence order. A batch without a sequence number is its own writer.
    """
    return re.sub("-[0-9]{10}$", "", batch)


class BatchedTable(Table):
    """Base class for date-partitioned and keyed tables. Subclasses define the merge logic and catalog views."""

    _first_batch = batch_folder(1)
    _partition_columns = "_part string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        name: str | None = None,
    ):
        super().__init__(spark, path, schema, name)
        self._counted: Counter[str] = Counter()
        self._merges_seen = 0

    def append(self, rows: DataFrame, batch: str | None = None) -> bool:
        if batch and self.has_batch(batch):
            return False
        self._add(rows, batch)
        return True

    def append_and_read(self, rows: DataFrame) -> DataFrame:
        return self.read_parts([self._add(rows, None)])

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name was ever committed, even if its files were merged and deleted."""
        snapshot = self._merge()
        writer_id = _get_writer_id(batch)
        names_newest_first = map(
            self._name_of, range(self.last_batch(), snapshot.last_batch, -1)
        )
        return batch <= next(
            (name for name in names_newest_first if _get_writer_id(name) == writer_id),
            snapshot.writers.get(writer_id, ""),
        )

    def last_batch(self) -> int:
        return self._count(batch_folder, self._merge().last_batch)

    def is_new(self) -> bool:
        return not self.last_batch()

    def batches(self) -> list[str]:
        """List the batch folders that are still on disk."""
        root = self._current() / "batches"
        return [
            f"batches/{group}/{suffix}"
            for group in root.names()
            for suffix in (root / group).names()
        ]

    def locations(self) -> list[str]:
        return self._shown_history() + self._own_locations(self._merge())

    def read_parts(self, parts: Iterable[str]) -> DataFrame:
        return self._scan(*self._paths_of(parts))

    def superseded(self, keep: int = RETAINED_VERSIONS) -> list[str]:
        """Return superseded versions, plus the batches and parts that none of the latest ``keep`` snapshots need."""
        versions = super().superseded(keep)
        oldest_retained = self._merge(max(self._merge().number - keep + 1, 0))
        version_dir = self._current()
        if not oldest_retained.number:
            return versions
        required_parts = self._needed_parts(oldest_retained)
        in_use = required_parts | {part.rpartition("/")[0] for part in required_parts}
        batches = [
            batch
            for batch in self.batches()
            if batch <= batch_folder(oldest_retained.last_batch)
        ]
        parts = self._parts_in(batch for batch in batches if batch in in_use)
        for merge_dir in map(_merge_folder, range(1, oldest_retained.number + 1)):
            parts += [
                f"{merge_dir}/{name}" for name in (version_dir / merge_dir).names()
            ]
        unreferenced = [batch for batch in batches if batch not in in_use] + [
            part for part in parts if part not in required_parts
        ]
        return versions + self._paths_of(sorted(unreferenced))

    def register(self) -> None:
        """Register the latest snapshot as its own catalog table, so views switch to the merged files atomically."""
        snapshot = self._merge()
        self._merges_seen = snapshot.number
        if not self.name:
            return
        catalog_table = self._catalog_table(snapshot.number)
        version_dir = self._current()
        self._own.create(version_dir)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {catalog_table} ({column_types(self.schema)}) USING parquet "
            f"PARTITIONED BY ({self._partition_columns}) LOCATION {sql_string(version_dir.path)}"
        )
        self._add_partitions(
            [*snapshot.parts, *self._parts_in(self._batches_since(snapshot))]
        )
        self._register_views(catalog_table, snapshot)
        if snapshot.number >= RETAINED_VERSIONS:
            # Dropping an external table does not delete its files.
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self._catalog_table(snapshot.number - RETAINED_VERSIONS)}"
            )

    def _register_views(self, catalog_table: str, snapshot: Snapshot) -> None:
        raise NotImplementedError

    def _parts_in(self, batches: Iterable[str]) -> list[str]:
        return list(batches)

    def _partition_of(self, part: str) -> str:
        return f"_part = {sql_string(part)}"

    def _needed_parts(self, snapshot: Snapshot) -> set[str]:
        return set(snapshot.parts)

    def _add(self, rows: DataFrame, batch: str | None) -> str:
        """Commit ``rows`` under the next available batch number and return the batch's relative path."""
        version_dir = self._current()

        def write(staging_dir: Folder) -> None:
            self._write(rows, staging_dir)
            if batch:
                staging_dir.write_note(_BATCH_NAME, batch)

        def iter_destinations() -> Iterator[Folder]:
            while True:
                destination = version_dir / batch_folder(self.last_batch() + 1)
                if batch and self.has_batch(batch):
                    return
                self._own.create(destination.parent)
                yield destination

        self._own.create(version_dir)
        published_dir = version_dir.publish_at_first_of(iter_destinations(), write)
        self._own.add(published_dir)
        relative_path = published_dir.path.removeprefix(f"{version_dir.path}/")
        if self._merge().number != self._merges_seen:
            self.register()
            self.free()
        elif self.name:
            self._add_partitions(self._parts_in([relative_path]))
        return relative_path

    def _snapshot(self) -> Snapshot:
        """Build a snapshot of the current table state as the starting point for the next merge."""
        previous = self._merge()
        batch_numbers = range(previous.last_batch + 1, self.last_batch() + 1)
        return replace(
            previous,
            number=previous.number + 1,
            last_batch=batch_numbers.stop - 1,
            parts=[*previous.parts, *self._parts_in(map(batch_folder, batch_numbers))],
            writers=previous.writers
            | {
                _get_writer_id(name): name
                for name in map(self._name_of, batch_numbers)
                if name
            },
        )

    def _exchange(
        self,
        snapshot: Snapshot,
        parts: list[str],
        rows: DataFrame | None = None,
        partition_by: str = "",
    ) -> None:
        """Atomically replace ``parts`` with ``rows``, partitioned by ``partition_by``. A failure changes nothing."""
        merge_dir = _merge_folder(snapshot.number)

        def write(staging_dir: Folder) -> None:
            if rows is not None:
                # Rebalancing writes a small partition as one file and splits a large one across tasks.
                rows.hint("rebalance", partition_by).write.partitionBy(
                    partition_by
                ).parquet(staging_dir.path)
            live_parts = {
                *snapshot.parts,
                *[f"{merge_dir}/{name}" for name in staging_dir.names()],
            } - set(parts)
            staging_dir.write_note(
                _SNAPSHOT,
                json.dumps(asdict(replace(snapshot, parts=sorted(live_parts)))),
            )

        (self._current() / merge_dir).publish(write)
        self._own.add(self._current() / merge_dir)
        self.register()

    def _merge(self, number: int | None = None) -> Snapshot:
        """Load the snapshot of merge ``number``, defaulting to the latest. Number 0 is the empty snapshot."""
        number = self._count(_merge_folder) if number is None else number
        if not number:
            return Snapshot()
        return Snapshot(
            **json.loads((self._current() / _merge_folder(number)).read_note(_SNAPSHOT))
        )

    def _count(self, get_folder: Callable[[int], str], lower_bound: int = 0) -> int:
        """Return the highest sequence number that has a folder, probing upward from the last known value."""
        version_dir = self._current()
        cache_key = f"{version_dir.path}/{get_folder(0)}"
        number = max(self._counted[cache_key], lower_bound)
        while (version_dir / get_folder(number + 1)).exists():
            number += 1
        self._counted[cache_key] = number
        return number

    def _batches_since(self, snapshot: Snapshot) -> list[str]:
        return [
            batch_folder(number + 1)
            for number in range(snapshot.last_batch, self.last_batch())
        ]

    def _own_locations(self, snapshot: Snapshot) -> list[str]:
        return self._paths_of([*snapshot.parts, *self._batches_since(snapshot)])

    def _name_of(self, number: int) -> str:
        folder = self._current() / batch_folder(number)
        return folder.read_note(_BATCH_NAME) if (folder / _BATCH_NAME).exists() else ""

    def _paths_of(self, folders: Iterable[str]) -> list[str]:
        version_path = self._current().path
        return [f"{version_path}/{folder}" for folder in folders]

    def _catalog_table(self, merge_number: int) -> str:
        return f"{self.name}_files_{self.version()}_{merge_number}"

    def _add_partitions(self, parts: list[str]) -> None:
        if parts:
            partitions = zip(
                map(self._partition_of, parts), map(sql_string, self._paths_of(parts))
            )
            clauses = " ".join(
                f"PARTITION ({spec}) LOCATION {location}"
                for spec, location in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {self._catalog_table(self._merges_seen)} ADD IF NOT EXISTS {clauses}"
            )
