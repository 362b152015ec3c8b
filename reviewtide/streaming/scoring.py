"""Streaming inference: score reviews as they arrive instead of waiting for the hourly batch job."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewtide.models.store import MODEL_TABLE, load_current_model
from reviewtide.schemas import BIGINT, POSITION, SCORED, columns
from reviewtide.sources.datasets import (
    REPLAY_CLOCK,
    open_recorded_topic,
    create_scratch_warehouse,
)
from reviewtide.sources.warehouse import Warehouse
from reviewtide.streaming.ingest import FEATURE_READER, Reader, run_readers

log = logging.getLogger(__name__)

LIVE_SCORES = columns(POSITION, SCORED, model_version=BIGINT)


class LiveScorer:
    """Scores each batch with the latest saved model and records the model version.

    Before each batch it lists the model table's directories and reloads the model only if they have
    changed. A retrained model therefore takes effect on the next batch without a restart, and each
    batch is scored by a single version.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._listing = self._list_saved()
        self._model = load_current_model(warehouse)

    def __call__(self, features: DataFrame) -> DataFrame:
        listing = self._list_saved()
        if listing != self._listing:
            self._model, self._listing = load_current_model(self._warehouse), listing
            log.info("Scoring with model version %d from now on", self._model.version)
        return self._model.score(features).withColumn(
            "model_version", lit(self._model.version)
        )

    def _list_saved(self) -> tuple[int, list[str]]:
        table = self._warehouse.table(MODEL_TABLE)
        return table.version(), table.batches()


def build_scoring_reader(warehouse: Warehouse) -> Reader:
    """Build a reader that appends scored reviews to ``live_scores``. Fail fast if no model has been saved."""
    return replace(
        FEATURE_READER,
        group_id="live_scoring",
        target="scores",
        table="live_scores",
        schema=LIVE_SCORES,
        enrich=LiveScorer(warehouse),
    )


def score_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each valid message scored by the latest saved model."""
    warehouse = create_scratch_warehouse(spark, data_dir, MODEL_TABLE)
    reader = replace(build_scoring_reader(warehouse), clock=REPLAY_CLOCK)
    run_readers(
        warehouse, open_recorded_topic(spark, data_dir), reader, pause_seconds=0
    )
    return warehouse.read(reader.table).select(
        *POSITION.names,
        "review_id",
        "predicted_sentiment_bias",
        "sentiment_category",
        "sentiment_score",
    )
