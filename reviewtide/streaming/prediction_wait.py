"""Prediction latency for each stored review, computed from the feature and prediction streams.

A stream-stream outer join requires watermarks, which would drop rows when one stream runs far ahead, and it would
pair every review of a hot key with every prediction. Instead, the state store holds each review ID's distinct
processing and prediction timestamps in two-hour buckets (slots). Both are assigned once per batch or job, so a slot
holds a few hundred at most, however often the ID repeats. Each review's next prediction is then a running minimum
within the slots that a batch updated, and only reviews whose result changed are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reviewtide.functions.times import HOUR, seconds_between, time_bucket_index
from reviewtide.schemas import DOUBLE, STRING, TIMESTAMP, columns
from reviewtide.sources.datasets import create_scratch_warehouse, stream_table
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.runner import start_query, make_upsert_handler
from reviewtide.streaming.state import track_set_additions

# A prediction matches a review if it is made between zero and this long after the review is stored, inclusive.
MAX_WAIT = 2 * HOUR

PREDICTION_WAITS = columns(
    review_id=STRING,
    processed_at=TIMESTAMP,
    predicted_at=TIMESTAMP,
    wait_seconds=DOUBLE,
)

_SLOT_KEY = ["review_id", "slot"]


def start_prediction_waits(
    warehouse: Warehouse,
    features: DataFrame,
    predictions: DataFrame,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain ``prediction_waits``. Reviews are inserted immediately and updated when a matching prediction arrives."""
    upsert_batch = make_upsert_handler(
        warehouse.keyed_table(
            "prediction_waits", PREDICTION_WAITS, ["review_id", "processed_at"]
        )
    )

    def process_batch(slots: DataFrame, batch: str) -> None:
        upsert_batch(_get_changed_waits(slots), batch)

    # Encode each event as 2 * its offset within the slot, plus 1 for predictions so they sort after reviews on ties.
    encoded_event = 2 * (unix_micros("at") - col("slot") * MAX_WAIT) + col(
        "is_prediction"
    ).cast("long")
    slots = track_set_additions(
        _as_events(features, predictions), _SLOT_KEY, encoded_event
    )
    return start_query(
        slots,
        warehouse.checkpoint("prediction_waits"),
        process_batch,
        interval_seconds,
        "update",
    )


def _as_events(features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Union both streams as events. Slots span ``MAX_WAIT``, so a prediction goes in its own and the previous slot."""
    slot = time_bucket_index("at", MAX_WAIT)
    review_events = features.select(
        "review_id", col("processed_at").alias("at"), lit(False).alias("is_prediction")
    )
    prediction_events = predictions.filter(
        col("predicted_sentiment_bias").isNotNull()
    ).select(
        "review_id", col("predicted_at").alias("at"), lit(True).alias("is_prediction")
    )
    events = review_events.withColumn("slot", slot).unionByName(
        prediction_events.withColumn("slot", explode(array(slot, slot - 1)))
    )
    return events.filter(col("at").isNotNull())


def _get_changed_waits(slots: DataFrame) -> DataFrame:
    """Return wait times for reviews in ``slots`` that are new or have a new earliest matching prediction."""

    def decode_timestamp(event: Column) -> Column:
        return timestamp_micros(col("slot") * MAX_WAIT + shiftright(event, 1))

    event = col("event")
    is_new = col("is_new")
    next_prediction = col("following")
    exploded_events = posexplode(concat("known", "added")).alias("place", "event")
    events = slots.select(*_SLOT_KEY, size("known").alias("n_known"), exploded_events)
    events = events.select(
        *_SLOT_KEY, event, (col("place") >= col("n_known")).alias("is_new")
    )

    is_prediction = event % 2 == 1
    latest_first_window = (
        Window.partitionBy(*_SLOT_KEY)
        .orderBy(event.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.withColumn(
            "following",
            F.min(when(is_prediction, struct(event, is_new))).over(latest_first_window),
        )
        .withColumn(
            "following",
            when(next_prediction["event"] - event <= 2 * MAX_WAIT + 1, next_prediction),
        )
        .filter(~is_prediction & (is_new | next_prediction["is_new"]))
        .withColumns(
            {
                "processed_at": decode_timestamp(event),
                "predicted_at": decode_timestamp(next_prediction["event"]),
            }
        )
        .withColumn("wait_seconds", seconds_between("processed_at", "predicted_at"))
    )


def stream_prediction_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both tables in full and return each stored review with its first prediction within ``MAX_WAIT``."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("reviews_for_ml", "review_predictions")
    ]
    start_prediction_waits(warehouse, *streams).awaitTermination()
    return warehouse.read("prediction_waits")
