"""Tests for message encoding and decoding. All messages are synthetic, and many are deliberately corrupted."""

import json
import random
from datetime import datetime, timezone
from functools import partial

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewtide.operators.layout import create_local_df
from reviewtide.operators.messages import (
    decode_for_archive,
    decode_for_features,
    encode_reviews,
    with_review_id,
)
from reviewtide.plans.topic_health.fields import profile_fields
from reviewtide.schemas import MESSAGES, REVIEW
from tests.support import as_messages, assert_same_rows, make_payload, collect_rows, utc

MALFORMED = {"reject_reason": "malformed_json"}
ACCEPTED = {"reject_reason": None}

# Case name -> (payload, expected archive fields, expected feature fields).
CASES = {
    "intact": (
        make_payload(),
        ACCEPTED
        | {
            "rating": 5,
            "original_sentiment_bias": "positive",
            "created_at": utc("2024-01-07T23:59:59.123456"),
        },
        ACCEPTED
        | {
            "rating": 5,
            "review_length": 12,
            "timestamp": utc("2024-01-07T23:59:59.123456"),
        },
    ),
    "location absent": (
        make_payload(location=...),
        ACCEPTED | {"location": "Unknown"},
        ACCEPTED | {"location": None},
    ),
    "location null": (
        make_payload(location=None),
        ACCEPTED | {"location": None},
        ACCEPTED | {"location": None},
    ),
    "location capitalised": (
        make_payload(location=..., Location="X"),
        {"location": "Unknown"},
        {"location": None},
    ),
    "label absent": (
        make_payload(sentiment_bias=...),
        {"original_sentiment_bias": "unknown"},
        {"sentiment_bias": None},
    ),
    "text absent": (
        make_payload(review_text=...),
        {"reject_reason": "missing_key"},
        ACCEPTED | {"review_length": None},
    ),
    "text null": (
        make_payload(review_text=None),
        ACCEPTED,
        ACCEPTED | {"review_length": None},
    ),
    "id absent": (
        make_payload(review_id=...),
        {"reject_reason": "missing_key"},
        {"reject_reason": "null_review_id"},
    ),
    "id null": (
        make_payload(review_id=None),
        {"reject_reason": "null_review_id"},
        {"reject_reason": "null_review_id"},
    ),
    "rating quoted": (
        make_payload(rating="5"),
        ACCEPTED | {"rating": 5},
        ACCEPTED | {"rating": None, "review_length": 12},
    ),
    "rating fractional": (
        make_payload(rating=4.5),
        {"reject_reason": "bad_type"},
        ACCEPTED | {"rating": None},
    ),
    "rating 5.0": (
        make_payload(rating=5.0),
        {"reject_reason": "bad_type"},
        ACCEPTED | {"rating": None},
    ),
    "rating out of range": (
        make_payload(rating=9),
        ACCEPTED | {"rating": 9},
        ACCEPTED | {"rating": 9},
    ),
    "rating of 33 bits": (
        make_payload(rating=2**32),
        ACCEPTED | {"rating": 2**32},
        ACCEPTED | {"rating": None},
    ),
    "rating of 65 bits": (
        make_payload(rating=2**64),
        {"reject_reason": "bad_type"},
        ACCEPTED | {"rating": None},
    ),
    "rating nested": (
        make_payload(rating={"review_id": "x"}),
        {"reject_reason": "bad_type"},
        ACCEPTED | {"review_id": "r-1"},
    ),
    "time unreadable": (
        make_payload(timestamp="nope"),
        {"reject_reason": "bad_type"},
        ACCEPTED | {"timestamp": None},
    ),
    "number as text": (
        make_payload(username=40417),
        ACCEPTED | {"username": "40417"},
        ACCEPTED | {"username": "40417"},
    ),
    "object as text": (
        make_payload(product={"b": [1]}),
        {"product": '{"b":[1]}'},
        {"product": '{"b":[1]}'},
    ),
    "text key within an object": (
        make_payload(product={"category": 7, "rating": 1.5}),
        ACCEPTED
        | {"product": '{"category":7,"rating":1.5}', "category": "Restaurants"},
        ACCEPTED | {"product": '{"category":7,"rating":1.5}', "rating": 5},
    ),
    "rating minus zero": (
        make_payload(rating="?").replace(b'"?"', b"-0"),
        ACCEPTED | {"rating": 0},
        ACCEPTED | {"rating": 0},
    ),
    "number as key": (
        make_payload(device={"?": 1}).replace(b'"?"', b"7"),
        MALFORMED,
        MALFORMED,
    ),
    "extra keys": (
        make_payload(device={"rating": 1}),
        ACCEPTED | {"rating": 5},
        ACCEPTED | {"rating": 5},
    ),
    "padded": (b" \n" + make_payload() + b"\r\n", ACCEPTED, ACCEPTED),
    "cut off": (make_payload()[:-9], MALFORMED, MALFORMED),
    "in an array": (b"[" + make_payload() + b"]", MALFORMED, MALFORMED),
    "followed by text": (make_payload() + b" x", MALFORMED, MALFORMED),
    "two objects": (make_payload() + b"," + make_payload(), MALFORMED, MALFORMED),
    "closing an array": (make_payload() + b',{"review_id":"0"}]', MALFORMED, MALFORMED),
    "reopening the wrapper": (
        b'{}],"parts":[{},' + make_payload(),
        MALFORMED,
        MALFORMED,
    ),
    "bad escape": (
        b'{"review_id": "r", "username": "\\q, "rating": 1}',
        MALFORMED,
        MALFORMED,
    ),
    "not a number": (make_payload(rating=float("nan")), MALFORMED, MALFORMED),
    "empty": (b"", MALFORMED, MALFORMED),
    "null": (None, MALFORMED, MALFORMED),
    "invalid UTF-8": (
        make_payload().replace(b"Superb", b"\xff"),
        {"reject_reason": "invalid_utf8"},
        {"reject_reason": "invalid_utf8"},
    ),
}


def decode_payloads(spark, decode, values) -> list[dict]:
    return collect_rows(
        decode(create_local_df(spark, as_messages(values), MESSAGES)).orderBy(
            "msg_offset"
        )
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    payloads = [payload for payload, _, _ in CASES.values()]
    return dict(
        zip(
            CASES,
            zip(
                decode_payloads(spark, decode_for_archive, payloads),
                decode_payloads(spark, decode_for_features, payloads),
            ),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_archive_and_feature_decoders_return_expected_fields(outcomes, case):
    for row, expected in zip(outcomes[case], CASES[case][1:]):
        assert {name: row[name] for name in expected} == expected


def is_json_object(payload: bytes) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(
            json.loads(payload.decode(), parse_constant=reject_constant), dict
        )
    except ValueError:
        return False


def test_decoders_match_strict_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    payloads = []
    for _ in range(6000):
        payload = bytearray(
            make_payload(review_text='say "hi"\n', device={"tags": ["a", 1.5]})
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(payload))
            payload[pos : pos + rng.randint(0, 2)] = bytes(
                rng.choices(b'{}[]",:\\ 0-e.n\n\xc3', k=rng.randint(0, 2))
            )
        payloads.append(bytes(payload))
    is_parseable = [is_json_object(payload) for payload in payloads]
    assert 1000 < sum(is_parseable) < 5000

    parse_errors = ("invalid_utf8", "malformed_json")
    archive_rows, feature_rows = (
        decode_payloads(spark, decode, payloads)
        for decode in (decode_for_archive, decode_for_features)
    )
    for rows in (archive_rows, feature_rows):
        assert [
            row["value"]
            for row, valid in zip(rows, is_parseable)
            if (row["reject_reason"] in parse_errors) == valid
        ] == []
    extracted_ids = [
        row["review_id"] for row in decode_payloads(spark, with_review_id, payloads)
    ]
    assert extracted_ids == [row["review_id"] for row in feature_rows]


texts = st.none() | st.text()
reviews = st.fixed_dictionaries(
    dict.fromkeys(REVIEW.names, texts)
    | {
        "review_id": st.text(),
        "rating": st.none() | st.integers(-(2**31), 2**31 - 1),
        "timestamp": st.none()
        | st.datetimes(datetime(1000, 1, 1), timezones=st.just(timezone.utc)),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(reviews, min_size=20, max_size=40))
def test_encode_decode_round_trip_is_lossless(spark, rows):
    reviews_df = create_local_df(spark, rows, REVIEW)
    assert_same_rows(
        decode_for_features(encode_reviews(reviews_df)).select(*REVIEW.names),
        reviews_df,
    )


def test_long_text_is_not_truncated(spark):
    (row,) = decode_payloads(
        spark, decode_for_features, [make_payload(review_text="é " * 1_000_000)]
    )
    assert row["review_length"] == 2_000_000


def test_profile_infers_integer_or_number_from_literal_syntax(spark):
    payload = (
        b'{"a": 5, "b": 5.0, "c": 1e2, "d": '
        + b"9" * 25
        + b', "e": '
        + b"9" * 50
        + b', "f": -0, "g": "5", "": []}'
    )
    rows = collect_rows(
        profile_fields(create_local_df(spark, as_messages([payload]), MESSAGES)).filter(
            "NOT declared"
        )
    )
    assert {row["field"]: row["json_type"] for row in rows} == {
        **dict.fromkeys("adef", "integer"),
        **dict.fromkeys("bc", "number"),
        "g": "string",
        "": "array",
    }


def test_duplicate_keys_and_deep_nesting_do_not_raise(spark):
    payloads = [
        b'{"review_id": "a", "review_id": "b", "rating": {"x": 1, "x": 2}}',
        b'{"a":' * 5000 + b"1" + b"}" * 5000,
    ]
    for decode in (decode_for_archive, decode_for_features):
        assert len(decode_payloads(spark, decode, payloads)) == 2
    messages_df = create_local_df(
        spark, as_messages([*payloads, b'{"a": 1, "a": "x"}']), MESSAGES
    )
    assert {
        row["json_type"]
        for row in collect_rows(profile_fields(messages_df).filter("field = 'a'"))
    } == {"integer", "string"}


@pytest.mark.parametrize("decode", [decode_for_archive, decode_for_features])
def test_numeric_literal_in_string_field_is_preserved_verbatim(spark, decode):
    literals = ["12345678901234567890.5", "1.10", "1e999", "-0", "7"]
    payloads = [
        make_payload(username="?", review_text='"product": 1.10,').replace(
            b'"?"', literal.encode()
        )
        for literal in literals
    ]
    rows = (
        decode(create_local_df(spark, as_messages(payloads), MESSAGES))
        .orderBy("msg_offset")
        .collect()
    )
    assert [(row.username, row.review_text, row.reject_reason) for row in rows] == [
        (literal, '"product": 1.10,', None) for literal in literals
    ]


def test_oversized_rating_does_not_affect_other_fields(spark):
    messages_df = create_local_df(
        spark, as_messages([make_payload(rating=10**1200, username="ann")]), MESSAGES
    )
    assert decode_for_features(messages_df).select(
        "rating", "username", "reject_reason"
    ).first() == (None, "ann", None)
    assert decode_for_archive(messages_df).first().reject_reason == "bad_type"


# Strategies for JSON values as token lists, covering every numeric literal form and strings containing JSON syntax.
numbers = st.from_regex(
    r"-?(0|[1-9][0-9]{0,30})(\.[0-9]{1,25})?([eE][+-]?[0-9]{1,4})?", fullmatch=True
)
strings = (st.sampled_from(REVIEW.names) | st.text('"\\{}[],: 1.0eé\n')).map(
    partial(json.dumps, ensure_ascii=False)
)


def enclose_members(opening: str, members: list[list[str]], closing: str) -> list[str]:
    return [
        opening,
        *[token for member in members for token in (",", *member)][1:],
        closing,
    ]


def containers(values):
    arrays = st.lists(values, max_size=4).map(
        lambda elements: enclose_members("[", elements, "]")
    )
    objects = st.dictionaries(strings, values, max_size=4)
    return arrays | objects.map(
        lambda obj: enclose_members(
            "{", [[key, ":", *value] for key, value in obj.items()], "}"
        )
    )


leaves = (numbers | strings | st.sampled_from(["true", "false", "null"])).map(
    lambda token: [token]
)
nested = containers(st.recursive(leaves, containers, max_leaves=8))


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(nested, st.sampled_from(["", " ", "\r\n\t"])),
        min_size=15,
        max_size=25,
    )
)
def test_both_decoders_preserve_nested_objects_and_arrays(spark, values):
    template = make_payload(review_id="?", product="?", review_text="?", device="?")
    payloads = [
        template.replace(b'"?"', whitespace.join(tokens).encode())
        for tokens, whitespace in values
    ]
    for decode in (decode_for_archive, decode_for_features):
        for row, (tokens, _) in zip(decode_payloads(spark, decode, payloads), values):
            assert (
                row["review_id"]
                == row["product"]
                == row["review_text"]
                == "".join(tokens)
            )
            assert (row["reject_reason"], row["category"], row["rating"]) == (
                None,
                "Restaurants",
                5,
            )


def test_payload_with_many_numbers_and_escapes_is_decoded_intact(spark):
    float_values = [1.5] * 200_000
    text = '"7",\\' * 200_000
    (row,) = decode_payloads(
        spark,
        decode_for_features,
        [make_payload(product=float_values, review_text=text)],
    )
    assert (json.loads(row["product"]), row["review_text"]) == (float_values, text)
