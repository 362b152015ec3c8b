"""The warehouse: a Spark catalog namespace whose tables and checkpoints share one root directory."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewtide.schemas import TABLES
from reviewtide.sources.dated_tables import CHECKPOINTS, open_table
from reviewtide.sources.folders import Folder
from reviewtide.sources.keyed_tables import KeyedTable
from reviewtide.sources.parquet import BatchLimits
from reviewtide.sources.tables import (
    RETAINED_VERSIONS,
    PartitionedTable,
    Table,
    sql_string,
)

DEFAULT_NAMESPACE = "reviews"

_DEFINITION_FILE = "definition.json"

_AnyTable = TypeVar("_AnyTable", bound=Table)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a usable name: use letters, digits and underscores."
        )
    return name


class Warehouse:
    """Provides access to tables by name, creating the namespace and tables if they do not exist.

    The root directory is the source of truth, so a new process can restore the warehouse with or without
    a persistent metastore. Definitions of views and declared tables are persisted there and registered
    in the catalog when the warehouse is opened.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.namespace = _validate_identifier(namespace)
        self.opened: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {sql_string(self.root.path)}"
        )
        location = spark.catalog.getDatabase(namespace).locationUri
        if Folder(spark, unquote(location)).path != unquote(self.root.path):
            raise ValueError(
                f"The namespace {namespace} belongs to {location}. Choose another for {root}."
            )
        self._definitions = self.root / "_definitions"
        for name in self.defined():
            self._enter(name, self._definition(name))

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified name of a table or view."""
        return f"{self.namespace}.{_validate_identifier(name)}"

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Open the table ``name``. ``schema`` is optional for standard tables."""
        return self._open(
            name,
            lambda _, full_name: open_table(
                self.spark, self.root / name, schema or TABLES[name], full_name
            ),
        )

    def adopt(self, name: str, *paths: str) -> None:
        """Initialize the standard table ``name`` from existing Parquet data without copying it."""
        Table(
            self.spark, (self.root / _validate_identifier(name)).path, TABLES[name]
        ).adopt(*paths)

    def partitioned_table(
        self, name: str, schema: StructType, partition_by: str
    ) -> PartitionedTable:
        return self._open(
            name,
            lambda path, full_name: PartitionedTable(
                self.spark, path, schema, partition_by, full_name
            ),
        )

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> KeyedTable:
        return self._open(
            name,
            lambda path, full_name: KeyedTable(
                self.spark, path, schema, keys, newest_by, full_name
            ),
        )

    def keyed_tables(self) -> dict[str, KeyedTable]:
        """Open all keyed tables in the warehouse, including those written by other jobs."""
        names = [
            name for name in self.root.names() if KeyedTable.is_in(self.root / name)
        ]
        return {
            name: self.keyed_table(name, **KeyedTable.layout_in(self.root / name))
            for name in names
        }

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a standard or previously opened table."""
        return (self.opened.get(name) or self.table(name)).read()

    def stream(
        self, name: str, job_name: str, limits: BatchLimits = BatchLimits()
    ) -> DataFrame:
        """Stream existing and new rows from an append-only table for the job ``job_name``.

        A large backlog is split into micro-batches sized to fit the executors.
        """
        cores = self.spark.sparkContext.defaultParallelism
        return self.table(name).stream(
            self.checkpoint(job_name), limits.sized_for(cores)
        )

    def declare(self, name: str, schema: StructType | None = None) -> Table:
        """Create a table and persist its definition for later processes. An existing table is left unchanged."""
        if name not in self.defined():
            self._define(name, {"schema": (schema or TABLES[name]).jsonValue()})
        return self.table(name)

    def create_view(self, name: str, query: str, tables: Sequence[str]) -> DataFrame:
        """Create or replace a persistent view and return its rows. ``query`` references ``tables`` as ``{name}``."""
        self._define(name, {"query": query, "tables": list(tables)})
        return self.spark.table(self.qualified(name))

    def defined(self) -> list[str]:
        """List the names of declared tables and views."""
        return [
            name
            for name in self._definitions.names()
            if (self._definitions / name).names()
        ]

    def superseded(self, keep: int = RETAINED_VERSIONS) -> list[str]:
        """List directories no longer needed by any stream or by the latest ``keep`` versions of their table."""
        return [path for table in self._stored() for path in table.superseded(keep)]

    def free(self, keep: int = RETAINED_VERSIONS) -> list[str]:
        """Delete the superseded directories written by this instance, and return the remaining ones."""
        return [path for table in self._stored() for path in table.free(keep)]

    def checkpoint(self, job_name: str) -> Folder:
        """Return the checkpoint directory for a streaming job. The location is stable across restarts."""
        return self.root / CHECKPOINTS / _validate_identifier(job_name)

    def _stored(self) -> list[Table]:
        tables = self.keyed_tables() | self.opened
        return [
            tables.get(name) or open_table(self.spark, self.root / name, StructType())
            for name in self.root.names()
        ]

    def _definition(self, name: str) -> dict | None:
        history_dir = self._definitions / name
        versions = history_dir.names()
        return (
            json.loads((history_dir / versions[-1]).read_note(_DEFINITION_FILE))
            if versions
            else None
        )

    def _define(self, name: str, definition: dict) -> None:
        """Register a definition and, once Spark accepts it, persist it as a new version if it has changed."""
        self._enter(name, definition)
        if definition != self._definition(name):
            history_dir = self._definitions / name
            version_dir = history_dir / f"{len(history_dir.names()) + 1:06d}"
            version_dir.publish(
                lambda staging: staging.write_note(
                    _DEFINITION_FILE, json.dumps(definition)
                )
            )

    def _enter(self, name: str, definition: dict) -> None:
        if "schema" in definition:
            self.table(name, StructType.fromJson(definition["schema"]))
            return
        query = definition["query"]
        for table in definition["tables"]:
            if table not in self.opened and (
                table_definition := self._definition(table)
            ):
                self._enter(table, table_definition)
            query = query.replace(f"{{{table}}}", self.table(table).name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _open(
        self, name: str, table_factory: Callable[[str, str], _AnyTable]
    ) -> _AnyTable:
        if name not in self.opened:
            table = table_factory((self.root / name).path, self.qualified(name))
            table.register()
            self.opened[name] = table
        return self.opened[name]
