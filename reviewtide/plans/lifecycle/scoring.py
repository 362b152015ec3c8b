"""Jobs that populate ``processed_reviews`` (the scored table used by reports) and ``review_predictions``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewtide.functions.sentiment import probability_columns
from reviewtide.functions.times import timestamp_literal
from reviewtide.models.linear import with_sentiment
from reviewtide.models.store import MODEL_TABLE, load_current_model
from reviewtide.operators.joins import (
    salted_many_to_many_join,
    anti_join,
    salted_lookup_join,
)
from reviewtide.operators.layout import materialize_with_stats, repartition_small_input
from reviewtide.plans.lifecycle.retraining import retrain
from reviewtide.schemas import FEATURES
from reviewtide.sources.datasets import REPLAY_CLOCK, create_scratch_warehouse
from reviewtide.sources.warehouse import Warehouse

_PREDICTION_COLUMN = "predicted_sentiment_bias"
_SENTIMENT_COLUMNS = ("sentiment_category", "sentiment_score", "sentiment_match")
_ROW_KEY_COLUMNS = ["review_id", "processed_at"]


def rescore(warehouse: Warehouse) -> DataFrame:
    """Score the full history with the serving model and overwrite the scored table. Runs hourly.

    A full refresh is needed because a new model changes old scores. The job is a single scan with no join, so it
    emits one row per feature row even with duplicate ids. Readers see the previous table until the write completes.
    """
    model = load_current_model(warehouse)
    scored_table = warehouse.table("processed_reviews")
    scored_table.replace(
        model.score(repartition_small_input(warehouse.read("reviews_for_ml")))
    )
    return scored_table.read()


def refresh(warehouse: Warehouse) -> DataFrame:
    """Retrain and save the model, then rescore with it."""
    retrain(warehouse)
    return rescore(warehouse)


def score_missing(warehouse: Warehouse) -> DataFrame:
    """Append scores for feature rows missing from the scored table, and return the appended rows.

    The missing keys are computed first from two narrow columns. They are usually few enough to broadcast,
    which avoids shuffling the review text.
    """
    model = load_current_model(warehouse)
    features = warehouse.read("reviews_for_ml")
    scored_table = warehouse.table("processed_reviews")
    missing_keys = materialize_with_stats(
        anti_join(
            features.select(*_ROW_KEY_COLUMNS).distinct(),
            scored_table.read(),
            _ROW_KEY_COLUMNS,
        )
    )
    return scored_table.append_and_read(
        model.score(
            salted_lookup_join(features, missing_keys, _ROW_KEY_COLUMNS, "left_semi")
        )
    )


def predict_missing(warehouse: Warehouse, clock: datetime | None = None) -> DataFrame:
    """Append predictions for ids that have none in ``review_predictions``, and return the appended rows.

    Unlike the scored table, this table is append-only, so it preserves historical predictions.
    A stored row with a null predicted class is treated as missing.
    Duplicate reviews share one prediction, while versions with different model inputs each get their own.
    """
    model = load_current_model(warehouse)
    features = warehouse.read("reviews_for_ml")
    predictions_table = warehouse.table("review_predictions")
    existing_predictions = predictions_table.read().filter(
        col(_PREDICTION_COLUMN).isNotNull()
    )
    missing_ids = materialize_with_stats(
        anti_join(
            features.select("review_id").distinct(), existing_predictions, ["review_id"]
        )
    )
    inputs = features.select("review_id", "review_text", "rating", "review_length")
    pending_inputs = salted_lookup_join(
        inputs, missing_ids, ["review_id"], "left_semi"
    ).distinct()
    return predictions_table.append_and_read(
        model.predict(pending_inputs).withColumn(
            "predicted_at", timestamp_literal(clock)
        )
    )


def with_stored_predictions(features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join reviews to separately stored predictions, many-to-many on ``review_id``."""
    predictions = predictions.select("review_id", _PREDICTION_COLUMN, "probs")
    return with_sentiment(salted_many_to_many_join(features, predictions, "review_id"))


def adopt_stored_predictions(warehouse: Warehouse) -> DataFrame:
    """Overwrite the scored table with the reviews that have a row in ``review_predictions``."""
    scored_table = warehouse.table("processed_reviews")
    scored_table.replace(
        with_stored_predictions(
            warehouse.read("reviews_for_ml"), warehouse.read("review_predictions")
        )
    )
    return scored_table.read()


def rescore_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the scored table with the latest saved model, and return it with one column per class probability."""
    scored = rescore(
        create_scratch_warehouse(spark, data_dir, "reviews_for_ml", MODEL_TABLE)
    )
    return scored.select(
        *FEATURES.names, _PREDICTION_COLUMN, *probability_columns(), *_SENTIMENT_COLUMNS
    )


def retrain_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model and score every review with it."""
    scored = refresh(create_scratch_warehouse(spark, data_dir, "reviews_for_ml"))
    passthrough_cols = (
        "review_id",
        "rating",
        "review_length",
        "sentiment_bias",
        "timestamp",
    )
    return scored.select(
        *passthrough_cols,
        _PREDICTION_COLUMN,
        *probability_columns(),
        *_SENTIMENT_COLUMNS,
    )


def score_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a copy of the scored table and return the appended rows."""
    appended = score_missing(
        create_scratch_warehouse(
            spark, data_dir, "reviews_for_ml", "processed_reviews", MODEL_TABLE
        )
    )
    return appended.select(*_ROW_KEY_COLUMNS, _PREDICTION_COLUMN, *_SENTIMENT_COLUMNS)


def predict_missing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored predictions, and return the appended rows with one column per class probability."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "reviews_for_ml", "review_predictions", MODEL_TABLE
    )
    appended = predict_missing(warehouse, REPLAY_CLOCK)
    return appended.select(
        "review_id", _PREDICTION_COLUMN, *probability_columns(), "predicted_at"
    )


def join_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the scored table from the stored predictions and return it."""
    scored = adopt_stored_predictions(
        create_scratch_warehouse(
            spark, data_dir, "reviews_for_ml", "review_predictions"
        )
    )
    return scored.select(
        *FEATURES.names,
        _PREDICTION_COLUMN,
        *probability_columns(["negative", "positive"]),
        *_SENTIMENT_COLUMNS,
    )
