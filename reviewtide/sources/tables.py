"""Versioned Parquet tables with atomic, retry-safe writes.

A table is a directory of versions, and each version is a directory of batches::

    processed_reviews/v000002/base/part-...parquet
    processed_reviews/v000002/<batch>/part-...parquet

Readers see the latest version. An append commits one batch directory and a replace commits one version
directory, so both are atomic. The previous version is retained so that in-flight reads can finish. Each run
deletes only the older versions that it wrote; ``superseded`` lists the rest.

Concurrent appends are supported. Replacing or upserting requires a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewtide.sources.folders import Folder, ManagedFolders
from reviewtide.sources.parquet import BatchLimits, read_parquet, stream_parquet

# Retain the current version, plus the previous one for in-flight reads.
RETAINED_VERSIONS = 2

_VERSION_PATTERN = re.compile(r"v(\d{6,})")
_BASE = "base"
_HISTORY, _PATHS = "_history", "paths.json"


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_list(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def column_types(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


class Table:
    """A table that supports appends and full overwrites, exposed in the Spark catalog under ``name`` if given."""

    _first_batch = _BASE

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        name: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.name = name
        self._own = ManagedFolders()
        history_dir = self.folder / _HISTORY
        self._history: list[str] = (
            json.loads(history_dir.read_note(_PATHS)) if history_dir.exists() else []
        )

    def adopt(self, *paths: str) -> None:
        """Initialize a new table from existing Parquet data, which is read in place and never modified."""
        if self._history or self._current().exists():
            raise FileExistsError(
                f"{self.folder.path} is in use already; only a new table can adopt data."
            )
        history_paths = [Folder(self.spark, path).path for path in paths]
        (self.folder / _HISTORY).publish(
            lambda staging: staging.write_note(_PATHS, json.dumps(history_paths))
        )
        self._history = history_paths

    def version(self) -> int:
        """Return the current version, which is the number of times the table has been replaced."""
        return max(
            (
                int(match[1])
                for match in map(_VERSION_PATTERN.fullmatch, self.folder.names())
                if match
            ),
            default=0,
        )

    def locations(self) -> list[str]:
        """Return the data paths for the current version."""
        version_dir = self._current()
        return self._shown_history() + (
            [version_dir.path] if version_dir.exists() else []
        )

    def superseded(self, keep: int = RETAINED_VERSIONS) -> list[str]:
        """List the directories of all but the latest ``keep`` versions, safe to delete once their readers finish."""
        if keep < 1:
            raise ValueError("The current version must be kept.")
        versions = sorted(
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, self.folder.names())
            if match
        )
        return [self._version_folder(version).path for version in versions[:-keep]]

    def free(self, keep: int = RETAINED_VERSIONS) -> list[str]:
        """Delete the superseded directories written by this instance, and return the remaining ones."""
        return [
            path
            for path in self.superseded(keep)
            if not self._own.remove(Folder(self.spark, path))
        ]

    def batches(self) -> list[str]:
        return self._current().names()

    def has_batch(self, batch: str) -> bool:
        return (self._current() / batch).exists()

    def is_new(self) -> bool:
        """Return True if the table has never been written to."""
        return self.version() == 0 and not self.batches()

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the result."""
        return self._scan(*self.locations())

    def stream(self, checkpoint: Folder | None, limits: BatchLimits) -> DataFrame:
        """Stream existing and newly appended rows for the query that uses ``checkpoint``."""
        return stream_parquet(self.spark, self.locations(), self.schema, limits)

    def read_batch(self, batch: str) -> DataFrame:
        return self._scan((self._current() / batch).path)

    def append(self, rows: DataFrame, batch: str | None = None) -> bool:
        """Append ``rows`` unless ``batch`` already exists, and return whether they were written."""
        if batch and self.has_batch(batch):
            return False
        batch_dir = self._current() / (batch or uuid.uuid4().hex)
        self._own.create(batch_dir.parent)
        batch_dir.publish(lambda staging: self._write(rows, staging))
        self._own.add(batch_dir)
        if self.name:
            self.spark.catalog.refreshTable(self.name)
        return True

    def append_and_read(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as a new batch and read them back from storage."""
        batch = uuid.uuid4().hex
        self.append(rows, batch)
        return self.read_batch(batch)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may derive from it, and delete this run's superseded versions."""
        version_dir = self._version_folder(self.version() + 1)
        version_dir.publish(
            lambda staging: self._write(rows, staging / self._first_batch)
        )
        self._own.add(version_dir / self._first_batch, within=version_dir)
        self.register()
        self.free()

    def register(self) -> None:
        """Create the catalog entry if it is absent, and point it at the current version."""
        if not self.name:
            return
        if not self._history:
            self._register_files(self.name)
            return
        # A catalog table has a single location, so expose multiple locations as a UNION ALL view.
        self._register_files(f"{self.name}_added")
        table_names = [f"{self.name}_added", *self._register_history()]
        self._register_view(
            " UNION ALL ".join(
                f"SELECT * FROM {table_name}" for table_name in table_names
            )
        )

    def _register_history(self) -> list[str]:
        """Register each adopted path as a catalog table, and return the table names."""
        paths = {
            f"{self.name}_history_{index}": path
            for index, path in enumerate(self._shown_history())
        }
        for name, path in paths.items():
            self._register_folder(name, Folder(self.spark, path))
        return list(paths)

    def _version_folder(self, version: int) -> Folder:
        return self.folder / f"v{version:06d}"

    def _current(self) -> Folder:
        return self._version_folder(self.version())

    def _shown_history(self) -> list[str]:
        return self._history if self.version() == 0 else []

    def _scan(self, *paths: str) -> DataFrame:
        return read_parquet(self.spark, paths, self.schema)

    def _conform(self, rows: DataFrame) -> DataFrame:
        casts = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]
        return rows.selectExpr(*casts)

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        self._conform(rows).write.parquet(folder.path)

    def _register_files(self, name: str) -> None:
        version_dir = self._current()
        self._own.create(version_dir)
        self._register_folder(name, version_dir)

    def _register_folder(self, name: str, folder: Folder) -> None:
        location = sql_string(folder.path)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({column_types(self.schema)}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {location}"
            )

    def _register_view(self, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")


class PartitionedTable(Table):
    """A table partitioned by the ``partition_by`` column to enable partition pruning."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str,
        name: str | None = None,
    ):
        super().__init__(spark, path, schema, name)
        self.partition_by = partition_by

    def append(self, rows: DataFrame, batch: str | None = None) -> bool:
        raise TypeError("A partitioned table can only be replaced whole.")

    def register(self) -> None:
        """Register each version as its own table behind a view, since the catalog stores a location per partition."""
        if not self.name:
            return
        version_table = f"{self.name}_v{self.version()}"
        base_dir = self._current() / _BASE
        if not self.spark.catalog.tableExists(version_table):
            self._own.create(base_dir)
            self.spark.sql(
                f"CREATE TABLE {version_table} ({column_types(self.schema)}) USING parquet "
                f"PARTITIONED BY (`{self.partition_by}`) LOCATION {sql_string(base_dir.path)}"
            )
        self.spark.catalog.recoverPartitions(version_table)
        self._register_view(
            f"SELECT {column_list(self.schema.names)} FROM {version_table}"
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{path}/{_BASE}" for path in paths]
        )

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        # Rebalance so that each small partition produces one file and skewed partitions are split across tasks.
        rebalanced_df = self._conform(rows).hint("rebalance", self.partition_by)
        rebalanced_df.write.partitionBy(self.partition_by).parquet(folder.path)
