"""Schemas and allowed column values for the tables shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sentiment classes, in the order in which probabilities are stored and ties are broken.
CLASSES = ("negative", "positive", "neutral")

# The sentiment bands, from worst to best.
BANDS = ("very negative", "negative", "neutral", "positive", "very positive")

# The venue categories that a review can belong to.
CATEGORIES = (
    "Hotels",
    "Restaurants",
    "Attractions",
    "Tours",
    "Transportation",
    "Beaches",
    "Museums",
    "Adventure",
    "Cruises",
    "Resorts",
)

# Defaults written to the raw archive when a message has no location key or no label key.
UNKNOWN_LOCATION = "Unknown"
UNKNOWN_LABEL = "unknown"

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
BINARY = BinaryType()


def columns(*parents: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``parents``, followed by the named columns."""
    inherited = [field for parent in parents for field in parent.fields]
    return StructType(
        inherited + [StructField(name, data_type) for name, data_type in types.items()]
    )


POSITION = columns(partition_id=BIGINT, msg_offset=BIGINT)
MESSAGES = columns(POSITION, received_at=TIMESTAMP, value=BINARY)
REJECTED_MESSAGES = columns(
    columns(target=STRING), MESSAGES, reject_reason=STRING, rejected_at=TIMESTAMP
)
COMMITS = columns(
    group_id=STRING, partition_id=BIGINT, next_offset=BIGINT, committed_at=TIMESTAMP
)
COMMIT_LOG = columns(
    COMMITS, target=STRING, batch=STRING, stored_rows=BIGINT, rejected_rows=BIGINT
)

_REVIEW_BODY = columns(
    review_id=STRING,
    username=STRING,
    product=STRING,
    category=STRING,
    location=STRING,
    rating=BIGINT,
    review_text=STRING,
)
REVIEW = columns(_REVIEW_BODY, sentiment_bias=STRING, timestamp=TIMESTAMP)
RAW_REVIEWS = columns(
    _REVIEW_BODY,
    original_sentiment_bias=STRING,
    created_at=TIMESTAMP,
    ingested_at=TIMESTAMP,
)
FEATURES = columns(REVIEW, review_length=BIGINT, processed_at=TIMESTAMP)

_PREDICTION = columns(
    predicted_sentiment_bias=STRING, probs=ArrayType(columns(label=STRING, prob=DOUBLE))
)
PREDICTIONS = columns(columns(review_id=STRING), _PREDICTION, predicted_at=TIMESTAMP)
SCORED = columns(
    FEATURES,
    _PREDICTION,
    sentiment_category=STRING,
    sentiment_score=DOUBLE,
    sentiment_match=BOOLEAN,
)

WEIGHT_COLUMNS = tuple(f"weight_{label}" for label in CLASSES)
WEIGHTS = columns(feature=STRING, **dict.fromkeys(WEIGHT_COLUMNS, DOUBLE))
MODEL_WEIGHTS = columns(columns(model_version=BIGINT), WEIGHTS)

TABLES = {
    "review_messages": MESSAGES,
    "rejected_messages": REJECTED_MESSAGES,
    "consumer_commits": COMMIT_LOG,
    "raw_reviews": RAW_REVIEWS,
    "reviews_for_ml": FEATURES,
    "review_predictions": PREDICTIONS,
    "processed_reviews": SCORED,
    "model_weights": MODEL_WEIGHTS,
}
