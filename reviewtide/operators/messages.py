"""Serialize reviews to JSON messages, and decode messages into rows of the two review tables.

The two decoders differ by design. The archive decoder validates keys and types strictly and fills in
defaults; the feature decoder parses any message that has an id on a best-effort basis. Both keep every
message and flag rejected ones in ``reject_reason``, so callers can account for all of them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_contains_key,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from reviewtide.functions.text import text_length
from reviewtide.functions.times import parse_iso_time
from reviewtide.operators.layout import with_column_once
from reviewtide.schemas import REVIEW, STRING, UNKNOWN_LABEL, UNKNOWN_LOCATION, columns

WIRE_KEYS = tuple(REVIEW.names)

# Keys required by the archive decoder. Their values may be null.
REQUIRED_KEYS = (
    "review_id",
    "username",
    "product",
    "category",
    "rating",
    "review_text",
    "timestamp",
)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

STRING_MAP = MapType(STRING, STRING)
VARIANT_MAP = MapType(STRING, VariantType())
WIRE_SCHEMA = columns(**dict.fromkeys(WIRE_KEYS, STRING))

# Sentinel that does not occur in any message: it is randomly generated per process and never stored.
_MARKER = secrets.token_hex(8)

# From the end of the previous match, capture whole strings and punctuation up to the next number, then the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"0-9]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_WIRE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_reviews(reviews: DataFrame) -> DataFrame:
    """Serialize the nine review fields to UTF-8 JSON message values, including null fields."""
    return reviews.select(
        to_json(struct(*WIRE_KEYS), _WIRE_JSON_OPTIONS).cast("binary").alias("value")
    )


def with_json_object(
    messages: DataFrame,
    output_col: str,
    schema: DataType,
    numbers_as_written: bool = True,
) -> DataFrame:
    """Add ``value`` parsed by ``schema``, or null unless it is exactly one JSON object in valid UTF-8.

    Spark's parser is lenient in two ways. It ignores what follows the first value, so the message is
    parsed as the middle of an array, and counts only if the marks on either side come out intact.
    And it may carry on after an error, so a message counts only if the parser noted none. For that reason
    ``schema`` must fit any JSON object: its values are text or variants.

    The parser would also spell numbers in its own way, making ``1.1`` of ``1.10`` and ``"Infinity"`` of ``1e999``.
    With ``numbers_as_written``, it gets each number as a marked string, and so finds each field's extent and depth
    without touching their digits. Read the fields with ``json_text`` and ``json_number``.
    """
    text = col("value").cast("string")
    body = (
        regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_MARKER}$2"')
        if numbers_as_written
        else text
    )
    sentinel = f'{{"review_id":"{_MARKER}"}}'
    wrapped = concat(lit(f'{{"parts":[{sentinel},'), body, lit(f",{sentinel}]}}"))
    parsed = from_json(
        wrapped, columns(parts=ArrayType(schema), damage=STRING), _STRICT_JSON_OPTIONS
    )

    parts = col(output_col)["parts"]
    first_id, last_id = (
        get(parts, index)["review_id"].try_cast("string") for index in (0, 2)
    )
    is_valid = (
        col(output_col)["damage"].isNull()
        & (size(parts) == 3)
        & (first_id == _MARKER)
        & (last_id == _MARKER)
    )
    messages = with_column_once(messages, output_col, when(is_valid_utf8(text), parsed))
    return messages.withColumn(output_col, when(is_valid, get(parts, 1)))


def json_text(field: Column) -> Column:
    """Return a field's string value, or compact JSON for other types. Number literals are preserved at any depth."""
    unmarked = regexp_replace(field, rf'\A{_MARKER}|"{_MARKER}([^"]*+)"', "$1")
    return when(field.contains(_MARKER), unmarked).otherwise(field)


def json_number(field: Column) -> Column:
    """Return a field's text if it is a JSON number, or null for anything else, including a string of digits."""
    return when(field.startswith(_MARKER), substr(field, lit(len(_MARKER) + 1)))


def _parse_failure_reason(fields: Column) -> Column:
    """Return the reject reason for an unparseable message, as a ``when`` chain that callers can extend."""
    invalid_utf8 = fields.isNull() & ~is_valid_utf8(col("value").cast("string"))
    return when(invalid_utf8, "invalid_utf8").when(fields.isNull(), "malformed_json")


def decode_for_archive(messages: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the ``raw_reviews`` columns, except the ingestion timestamp, to each message.

    Defaults apply only to missing keys; an explicit null stays null. A rating may be a string of
    digits.
    """
    fields = col("_fields")
    rating = coalesce(json_number(fields["rating"]), fields["rating"])

    def get_text_or_default(key: str, default: str) -> Column:
        return when(map_contains_key(fields, key), json_text(fields[key])).otherwise(
            default
        )

    decoded = with_json_object(messages, "_fields", STRING_MAP).withColumns(
        {
            **{
                key: json_text(fields[key])
                for key in ("review_id", "username", "product", "category")
            },
            "location": get_text_or_default("location", UNKNOWN_LOCATION),
            "rating": when(rating.rlike(INTEGER_PATTERN), rating.try_cast("long")),
            "review_text": json_text(fields["review_text"]),
            "original_sentiment_bias": get_text_or_default(
                "sentiment_bias", UNKNOWN_LABEL
            ),
            "created_at": parse_iso_time(fields["timestamp"]),
        }
    )
    missing_key = array_contains(
        array(*[map_contains_key(fields, key) for key in REQUIRED_KEYS]), False
    )
    invalid_rating = fields["rating"].isNotNull() & col("rating").isNull()
    invalid_timestamp = fields["timestamp"].isNotNull() & col("created_at").isNull()
    reason = (
        _parse_failure_reason(fields)
        .when(missing_key, "missing_key")
        .when(col("review_id").isNull(), "null_review_id")
        .when(invalid_rating | invalid_timestamp, "bad_type")
    )
    return decoded.withColumn("reject_reason", reason).drop("_fields")


def decode_for_features(messages: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the ``reviews_for_ml`` columns, except the ingestion timestamp, to each message.

    A field that is missing or does not match the fixed schema becomes null without affecting other fields.
    A rating must be a 32-bit JSON integer.
    """
    fields = col("_fields")
    decoded_cols = {
        **{key: json_text(fields[key]) for key in WIRE_KEYS},
        "rating": json_number(fields["rating"]).try_cast("int").cast("long"),
        "timestamp": parse_iso_time(fields["timestamp"]),
        "review_length": text_length(json_text(fields["review_text"])),
        "reject_reason": _parse_failure_reason(fields).when(
            fields["review_id"].isNull(), "null_review_id"
        ),
    }
    return (
        with_json_object(messages, "_fields", WIRE_SCHEMA)
        .withColumns(decoded_cols)
        .drop("_fields")
    )


def is_accepted() -> Column:
    return col("reject_reason").isNull()


def with_review_id(messages: DataFrame) -> DataFrame:
    """Add only ``review_id``, skipping the other fields. It is null for messages the feature decoder rejects."""
    parsed = with_json_object(messages, "_fields", columns(review_id=STRING))
    return parsed.withColumn("review_id", json_text(col("_fields.review_id"))).drop(
        "_fields"
    )


def raw_to_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Select the nine review fields from ``raw_reviews``, using their wire format names."""
    renamed = raw_reviews.withColumnsRenamed(
        {"original_sentiment_bias": "sentiment_bias", "created_at": "timestamp"}
    )
    return renamed.select(*WIRE_KEYS)
