"""Keyed tables that store the output of streaming jobs, with one row per key.

Parquet cannot be updated in place, so these tables are merge-on-read: jobs append changed rows, and reads
deduplicate by key. Micro-batches never rewrite data. The nightly job compacts changes into the affected buckets
while the stream keeps running. Compaction cost scales with the volume of changes, because a large bucket's older
rows are only rewritten once enough changes have accumulated. These tables hold results only; jobs keep their
state in Spark's state store.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reviewtide.functions.times import DAY, time_bucket_index
from reviewtide.operators.ranking import max_row_per_group
from reviewtide.schemas import BIGINT, BOOLEAN, TIMESTAMP, columns
from reviewtide.sources.batched_tables import BatchedTable, Snapshot, is_merged
from reviewtide.sources.folders import Folder
from reviewtide.sources.tables import column_list

# Tables with a timestamp key are bucketed by day, so changes only affect recent buckets. Others are hash-bucketed.
_DAY_BUCKETS, _HASH_BUCKETS = 4096, 64
_BUCKET_COLUMN = "key_bucket"

# Rewrite a compacted part if it is at most this size, or once newer parts in its bucket total this fraction of it.
SMALL_PART_BYTES = 32 << 20
_REWRITE_THRESHOLD_RATIO = 0.5

_LAYOUT, _LAYOUT_NOTE = "_layout", "layout.json"


def _group_parts_by_bucket(parts: Iterable[str]) -> dict[int, list[str]]:
    """Group compacted parts by bucket, oldest first."""
    buckets = defaultdict(list)
    for part in sorted(filter(is_merged, parts)):
        buckets[int(part.rpartition("=")[2])].append(part)
    return buckets


class KeyedTable(BatchedTable):
    """A table that exposes the latest row per key, ordered by ``newest_by`` and then by write order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        name: str | None = None,
    ):
        super().__init__(
            spark, path, columns(schema, _sequence=BIGINT, _deleted=BOOLEAN), name
        )
        self.keys = list(keys)
        self._shown = schema.names
        self._precedence = [*newest_by, "_sequence"]
        if not self.is_in(self.folder):
            layout = json.dumps(
                {
                    "schema": schema.jsonValue(),
                    "keys": self.keys,
                    "newest_by": list(newest_by),
                }
            )
            (self.folder / _LAYOUT).publish(
                lambda staging: staging.write_note(_LAYOUT_NOTE, layout)
            )

    @staticmethod
    def is_in(folder: Folder) -> bool:
        return (folder / _LAYOUT).exists()

    @staticmethod
    def layout_in(folder: Folder) -> dict:
        """Load a stored table's ``schema``, ``keys`` and ``newest_by`` so that another job can open it."""
        layout = json.loads((folder / _LAYOUT).read_note(_LAYOUT_NOTE))
        return layout | {"schema": StructType.fromJson(layout["schema"])}

    def changes(self) -> DataFrame:
        """Return all stored rows, including superseded rows and tombstones."""
        return super().read()

    def read(self) -> DataFrame:
        compacted_snapshot = self._merge()
        batches = self._batches_since(compacted_snapshot)
        df = self.read_parts([*compacted_snapshot.parts, *batches])
        if (
            len(batches)
            + max(
                map(len, _group_parts_by_bucket(compacted_snapshot.parts).values()),
                default=0,
            )
            > 1
        ):
            df = max_row_per_group(df, self.keys, self._precedence)
        return df.filter(~col("_deleted")).select(*self._shown)

    def upsert(
        self, rows: DataFrame, batch: str | None = None, delete_if: Column | None = None
    ) -> bool:
        """Upsert ``rows``, which must have unique keys, and delete the keys where ``delete_if`` is true.

        Does not read existing data, and skips a batch that is already stored. Returns whether the rows were written.
        """
        is_deleted = lit(False) if delete_if is None else delete_if
        return self.append(
            rows.withColumns(
                {"_sequence": lit(self.last_batch() + 1), "_deleted": is_deleted}
            ),
            batch,
        )

    def compact(self, small_part_bytes: int = SMALL_PART_BYTES) -> int:
        """Compact new batches, keeping the latest row per key, and return the number of affected buckets.

        Parts that are not selected for rewriting stay in place, and tombstones are retained to mask their deleted
        rows. Both the number of parts per bucket and write amplification grow logarithmically with bucket size.
        """
        snapshot = self._snapshot()
        uncompacted_parts = [part for part in snapshot.parts if not is_merged(part)]
        if not uncompacted_parts:
            return 0
        affected_buckets = (
            self.read_parts(uncompacted_parts)
            .select(self._bucket())
            .distinct()
            .collect()
        )
        compacted = _group_parts_by_bucket(snapshot.parts)
        rewrites = {
            bucket: self._worth_rewriting(compacted[bucket], small_part_bytes)
            for (bucket,) in affected_buckets
        }
        parts = uncompacted_parts + [
            part for bucket_parts in rewrites.values() for part in bucket_parts
        ]
        has_older_rows = col(_BUCKET_COLUMN).isin(
            [bucket for bucket in rewrites if rewrites[bucket] != compacted[bucket]]
        )
        latest_df = max_row_per_group(
            self.read_parts(parts), self.keys, self._precedence
        )
        latest_df = latest_df.withColumn(_BUCKET_COLUMN, self._bucket()).filter(
            ~col("_deleted") | has_older_rows
        )
        self._exchange(snapshot, parts, latest_df, _BUCKET_COLUMN)
        return len(rewrites)

    def _worth_rewriting(self, parts: list[str], small_part_bytes: int) -> list[str]:
        """Return the oldest part that is small in absolute terms or relative to newer parts, plus all newer parts."""
        sizes = [Folder(self.spark, path).size() for path in self._paths_of(parts)]
        for index, size in enumerate(sizes):
            if (
                size <= small_part_bytes
                or sum(sizes[index + 1 :]) >= _REWRITE_THRESHOLD_RATIO * size
            ):
                return parts[index:]
        return []

    def _bucket(self) -> Column:
        for key in self.keys:
            if self.schema[key].dataType == TIMESTAMP:
                return pmod(
                    coalesce(time_bucket_index(key, DAY), lit(0)), lit(_DAY_BUCKETS)
                )
        return pmod(xxhash64(*self.keys), lit(_HASH_BUCKETS))

    def _register_views(self, files_table: str, compacted_snapshot: Snapshot) -> None:
        order_by = ", ".join(f"`{name}` DESC NULLS LAST" for name in self._precedence)
        self._register_view(
            f"SELECT {column_list(self._shown)} FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY {column_list(self.keys)} ORDER BY {order_by}) AS _rank "
            f"FROM {files_table}) WHERE _rank = 1 AND NOT _deleted"
        )
