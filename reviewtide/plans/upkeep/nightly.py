"""Nightly maintenance that keeps reads of the live tables fast while ingestion and streams continue to run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from reviewtide.functions.times import get_utc_date
from reviewtide.session import map_concurrently
from reviewtide.sources.dated_tables import STORED_AT_COLUMNS
from reviewtide.sources.tables import RETAINED_VERSIONS
from reviewtide.sources.warehouse import Warehouse


@dataclass(frozen=True)
class UpkeepReport:
    """Maintenance results: merged dates and compacted bucket counts per table, and superseded data not yet deleted."""

    merged_dates: dict[str, list[date]]
    compacted_buckets: dict[str, int]
    superseded: list[str]


def run_upkeep(
    warehouse: Warehouse, now: datetime | None = None, keep: int = RETAINED_VERSIONS
) -> UpkeepReport:
    """Close all storage dates before the UTC date of ``now`` and compact the keyed tables, without changing any rows.

    Then clean up merged batches and old table versions not needed by a stream or by a table's latest ``keep``
    versions. Only data written by this run is deleted. Data from other writers is listed in the report and left in place.
    """
    dated_tables = {
        name: warehouse.table(name)
        for name in warehouse.root.names()
        if name in STORED_AT_COLUMNS
    }
    keyed_tables = warehouse.keyed_tables()
    merged_dates = map_concurrently(
        warehouse.spark,
        lambda table: table.close_dates(get_utc_date(now)),
        dated_tables.values(),
    )
    bucket_counts = map_concurrently(
        warehouse.spark, lambda table: table.compact(), keyed_tables.values()
    )
    return UpkeepReport(
        dict(zip(dated_tables, merged_dates)),
        dict(zip(keyed_tables, bucket_counts)),
        warehouse.free(keep),
    )
