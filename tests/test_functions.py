import math
from datetime import date

import pytest
from pyspark.sql.functions import array, lit, struct

from reviewtide.functions import sentiment, text, times
from reviewtide.functions.values import finite_or_null, floor_div
from tests.support import collect_rows, utc


def evaluate(spark, expression):
    return collect_rows(spark.range(1).select(expression.alias("value")))[0]["value"]


@pytest.mark.parametrize(
    "written, day, weekday, hour, monday",
    [
        ("2024-01-06T00:00:00", date(2024, 1, 6), 7, 0, date(2024, 1, 1)),
        ("2024-01-07T23:59:59.999999", date(2024, 1, 7), 1, 23, date(2024, 1, 1)),
        ("2024-01-08T01:00:00+07:00", date(2024, 1, 7), 1, 18, date(2024, 1, 1)),
        ("2024-02-29T12:00:00Z", date(2024, 2, 29), 5, 12, date(2024, 2, 26)),
        ("1969-12-31T23:59:59.5", date(1969, 12, 31), 4, 23, date(1969, 12, 29)),
    ],
)
def test_date_parts_use_utc(spark, written, day, weekday, hour, monday):
    ts = times.parse_iso_time(lit(written))
    parts = struct(
        times.utc_date(ts),
        times.utc_weekday(ts),
        times.utc_hour(ts),
        times.utc_week_start(ts),
    )
    assert list(evaluate(spark, parts).values()) == [day, weekday, hour, monday]


@pytest.mark.parametrize(
    "written",
    [
        "2024-02-30T00:00:00",
        "2024-01-01T25:00:00",
        "2024",
        "10:00:00",
        "2024-01-01",
        "2024-01-01T10:00:00 UTC",
        "now",
        "",
    ],
)
def test_invalid_timestamps_parse_to_null(spark, written):
    assert evaluate(spark, times.parse_iso_time(lit(written))) is None


def test_timestamps_are_truncated_to_microseconds(spark):
    parsed = times.parse_iso_time(lit("2024-01-01T10:00:00.123456789"))
    assert evaluate(spark, parsed) == utc("2024-01-01T10:00:00.123456")


@pytest.mark.parametrize(
    "written, expected",
    [
        (None, []),
        (" 12 ", []),
        ("It's GOOD,good\ngood", ["it", "s", "good", "good", "good"]),
        ("CAFÉ cafés İzmir", ["café", "cafe", "s", "izmir"]),
        ("ДОМ 山川😀a_b", ["дом", "山川", "a", "b"]),
    ],
)
def test_words_and_normalize_words_produce_same_tokens(spark, written, expected):
    value = lit(written).cast("string")
    assert evaluate(spark, text.words(value)) == expected
    assert [
        word for word in evaluate(spark, text.normalize_words(value)).split(" ") if word
    ] == expected


@pytest.mark.parametrize(
    "written, expected", [("", []), ("one", []), (" ab, B. 1 c!", ["ab b", "b c"])]
)
def test_word_bigrams(spark, written, expected):
    assert evaluate(spark, text.word_bigrams(lit(written))) == expected


@pytest.mark.parametrize(
    "written, length", [("", 0), ("a  ", 3), ("Café", 4), ("Café", 5), ("ok 😀", 4)]
)
def test_length_counts_code_points(spark, written, length):
    assert evaluate(spark, text.text_length(lit(written))) == length


@pytest.mark.parametrize(
    "p_negative, p_positive, expected",
    [
        (0.71, 0.10, "very negative"),
        (0.70, 0.10, "negative"),
        (0.51, 0.40, "negative"),
        (0.50, 0.50, "neutral"),
        (0.40, 0.51, "positive"),
        (0.10, 0.70, "positive"),
        (0.10, 0.71, "very positive"),
        (None, 0.9, "very positive"),
        (None, None, "neutral"),
    ],
)
def test_band_thresholds_are_exclusive(spark, p_negative, p_positive, expected):
    band = sentiment.classify_sentiment_band(
        lit(p_negative).cast("double"), lit(p_positive).cast("double")
    )
    assert evaluate(spark, band) == expected


def test_softmax_is_numerically_stable_for_large_logits(spark):
    assert evaluate(
        spark, array(*sentiment.softmax([lit(1e300), lit(-1e300), lit(1e300)]))
    ) == [0.5, 0.0, 0.5]


@pytest.mark.parametrize(
    "logits, expected",
    [((1, 1, 1), "negative"), ((0, 1, 1), "positive"), ((0, 1, 2), "neutral")],
)
def test_argmax_breaks_ties_by_class_order(spark, logits, expected):
    assert (
        evaluate(spark, sentiment.argmax_class([lit(logit) for logit in logits]))
        == expected
    )


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf]
    assert evaluate(
        spark, array(*[finite_or_null(lit(value)) for value in values])
    ) == [1.5, None, None, None]


@pytest.mark.parametrize("value", [-11, -10, -1, 0, 9, 2**63 - 1])
def test_floor_division_is_exact(spark, value):
    assert evaluate(spark, floor_div(lit(value), 10)) == value // 10
