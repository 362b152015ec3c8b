"""Running totals per product, where a redelivered or edited review replaces its previous version.

State is kept at three levels, all in Spark's state store:

1. Per review: the current version. A newer version retracts the old one from the totals and adds itself.
2. Per product and 15-minute period: the sums of those deltas, and the added and retracted timestamps. Sums support
   retraction but a maximum does not, so the latest timestamp is recomputed here when its review is retracted.
3. Per product: four aggregates for each period. The product is emitted whenever its overall totals change.

As a result, no state entry holds all the reviews of a hot product, and a batch never reads a table.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery

from reviewtide.functions.sentiment import valid_rating_or_null
from reviewtide.functions.times import MINUTE, time_bucket_index
from reviewtide.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, columns
from reviewtide.sources.datasets import create_scratch_warehouse, stream_table
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.runner import start_chained_query, make_upsert_handler
from reviewtide.streaming.state import NumericRow, track_max_changes, update_per_key

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCT_TOTALS = columns(
    product=STRING,
    review_count=BIGINT,
    rated_count=BIGINT,
    mean_rating=DOUBLE,
    last_review_at=TIMESTAMP,
)

# Versions are compared by these columns in order, with nulls lowest.
_VERSION_COLUMNS = ("timestamp", "processed_at", "rating", "product")
_TOTAL_COLUMNS = ("review_count", "rated_count", "star_sum", "latest")
_PERIOD = 15 * MINUTE


def start_product_totals(
    warehouse: Warehouse, features: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """Keep ``product_totals``, counting each review once, under the product of its current version."""
    table = warehouse.keyed_table("product_totals", PRODUCT_TOTALS, ["product"])
    periods = _aggregate_period_totals(
        track_max_changes(features, ["review_id"], struct(*_VERSION_COLUMNS))
    )
    totals = update_per_key(
        periods,
        "product",
        ["period", *_TOTAL_COLUMNS],
        _update_product_state,
        _TOTAL_COLUMNS,
    ).withColumns(
        {
            "mean_rating": try_divide("star_sum", "rated_count"),
            "last_review_at": timestamp_micros("latest"),
        }
    )
    upsert_batch = make_upsert_handler(table, delete_if=col("review_count") == 0)
    return start_chained_query(
        totals, warehouse.checkpoint("product_totals"), upsert_batch, interval_seconds
    )


def _aggregate_period_totals(changes: DataFrame) -> DataFrame:
    """Return current totals for each product and period in which a review version was added or retracted."""

    def make_delta(version: str, sign: int) -> Column:
        return struct(
            f"{version}.product",
            f"{version}.rating",
            f"{version}.timestamp",
            lit(sign).alias("sign"),
        )

    def collect_timestamps_desc(condition: Column) -> Column:
        return sort_array(
            collect_list(when(condition, unix_micros("timestamp"))), asc=False
        )

    sign = col("sign")
    added = collect_timestamps_desc(sign > 0)
    retracted = collect_timestamps_desc(sign < 0)
    # Every retracted timestamp was added earlier, so in descending order the first mismatch is the latest remaining.
    latest_added = F.slice(added, 1, size(retracted) + 1)
    remaining = zip_with(
        latest_added,
        retracted,
        lambda added_ts, retracted_ts: when(
            ~added_ts.eqNullSafe(retracted_ts), added_ts
        ),
    )
    return (
        changes.select(inline(array(make_delta("new", 1), make_delta("old", -1))))
        .filter(col("product").isNotNull())
        .groupBy("product", time_bucket_index("timestamp", _PERIOD).alias("period"))
        .agg(
            F.sum(sign).alias("review_count"),
            F.sum(when(valid_rating_or_null().isNotNull(), sign).otherwise(0)).alias(
                "rated_count"
            ),
            F.sum(sign * coalesce(valid_rating_or_null(), lit(0))).alias("star_sum"),
            array_max(remaining).alias("latest"),
        )
    )


def _update_product_state(
    periods: list[NumericRow] | None, changed: list[NumericRow]
) -> tuple[list[NumericRow], list[NumericRow]]:
    """Merge the ``changed`` periods into a product's state. Return the new state, and the totals if they changed."""
    periods = periods or []
    totals_by_period = {period: totals for period, *totals in (*periods, *changed)}
    updated_periods = [
        [period, *totals] for period, totals in totals_by_period.items() if totals[0]
    ]
    old_totals = _added_up(periods)
    new_totals = _added_up(updated_periods)
    return updated_periods, [] if new_totals == old_totals else [new_totals]


def _added_up(periods: list[NumericRow]) -> NumericRow:
    _, *counters, timestamps = (
        zip(*periods) if periods else [()] * (1 + len(_TOTAL_COLUMNS))
    )
    return [
        *map(sum, counters),
        max((ts for ts in timestamps if ts is not None), default=None),
    ]


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's count and star average over current versions, after streaming the whole feature table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_product_totals(
        warehouse, stream_table(spark, data_dir, "reviews_for_ml")
    ).awaitTermination()
    return warehouse.read("product_totals")
