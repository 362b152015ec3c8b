import random
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, format_string, lit, translate

from reviewtide.operators.layout import create_local_df
from reviewtide.plans.reports.themes import complaint_topics, theme_distribution
from reviewtide.schemas import SCORED
from tests.support import collect_rows, run_sql

WORDS_BY_CATEGORY = {
    "Hotels": ["bed", "pillow", "shower", "lobby", "towel", "lift"],
    "Tours": ["guide", "bus", "route", "pace", "map", "stop"],
}


def test_recovers_synthetic_themes_and_ignores_filler_text(spark):
    rng, rows = random.Random(0), []
    for i in range(1200):
        category, is_negative = rng.choice(list(WORDS_BY_CATEGORY)), i % 2 == 0
        opinions = ["awful", "dirty"] if is_negative else ["lovely", "clean"]
        sentences = [
            f"The {subject} was {rng.choice(opinions)}."
            for subject in rng.sample(WORDS_BY_CATEGORY[category], 3)
        ]
        text = " ".join([*sentences, "We came by train with friends."])
        rows.append(
            {
                "review_id": "r",
                "category": category,
                "review_text": text,
                "sentiment_category": "negative" if is_negative else "positive",
            }
        )
    rows.append(
        {"review_id": "r", "category": "Tours", "sentiment_category": "very negative"}
    )

    distribution = collect_rows(
        theme_distribution(create_local_df(spark, rows, SCORED), themes=2)
    )
    for category, subjects in WORDS_BY_CATEGORY.items():
        top_theme = max(
            (row for row in distribution if row["category"] == category),
            key=lambda row: row["share"],
        )
        assert top_theme["share"] > 0.95 and set(top_theme["theme_words"]) == set(
            subjects
        )
    assert [
        (row["category"], row["review_count"])
        for row in distribution
        if row["theme_id"] is None
    ] == [("Tours", 1)]


def test_theme_words_include_only_complaint_subjects(spark):
    # Templates are written as negative reviews. Swapping the opinion words makes them positive.
    templates = [
        "The bed was {bad}.",
        "Honestly the bed seemed {bad}!",
        "The soup wasn't {good}. It was {bad}.",
        "The view was {good}. The tea was not {bad}.",
        "The bed was {bad}.",
    ]
    opinions_by_band = {
        "negative": {"bad": "awful", "good": "lovely"},
        "positive": {"bad": "lovely", "good": "awful"},
    }
    texts = [
        (template.format(**opinions), band)
        for band, opinions in opinions_by_band.items()
        for template in templates
    ] * 20
    rows = [
        {"review_id": "r", "review_text": text, "sentiment_category": band}
        for text, band in texts
    ]
    distribution = collect_rows(
        theme_distribution(create_local_df(spark, rows, SCORED), themes=2)
    )
    assert {word for row in distribution for word in row["theme_words"] or []} == {
        "bed",
        "soup",
    }
    assert [row["review_count"] for row in distribution if row["theme_id"] is None] == [
        20
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_negative_review_is_counted_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = Counter()
    for row in complaint_topics(spark, data_dir).collect():
        counts[row.category] += row.review_count
    negative_reviews = run_sql(
        "SELECT category FROM processed_reviews WHERE sentiment_category IN ('negative', 'very negative')",
        data_dir,
    )
    assert counts == Counter(row["category"] for row in negative_reviews)


def test_rare_subject_and_opinion_words_are_retained_in_large_vocabulary(spark):
    # Synthetic vocabulary: 5,100 opinion words and 10,200 subjects, all more frequent than "vile" and "zither".
    def make_word(prefix, word_id):
        return concat(
            lit(prefix), translate(word_id.cast("string"), "0123456789", "bcdfghjklm")
        )

    row_id = col("id")
    complaint_text = format_string(
        "The %s was %s.",
        make_word("s", row_id % 10_200),
        make_word("o", row_id % 5_100),
    )
    neutral_text = format_string("The %s was here.", make_word("s", row_id % 10_200))
    review_specs = [
        (61_200, complaint_text, "Hotels", "negative"),
        (61_200, neutral_text, "Hotels", "positive"),
        (2, lit("The zither was vile."), "Tours", "negative"),
        (2, lit("The zither was here."), "Tours", "positive"),
        (8, lit("It was vile."), "Hotels", "negative"),
    ]
    column_names = ["review_text", "category", "sentiment_category", "product"]
    dfs = [
        spark.range(size).select(text, *map(lit, [*rest, "venue"])).toDF(*column_names)
        for size, text, *rest in review_specs
    ]
    distribution = collect_rows(
        theme_distribution(reduce(DataFrame.union, dfs), themes=2, features=500)
    )
    assert [
        (row["category"], row["review_count"])
        for row in distribution
        if row["theme_id"] is None
    ] == [("Hotels", 8)]
    assert (
        sum(row["review_count"] for row in distribution if row["category"] == "Tours")
        == 2
    )


def test_subject_words_are_preserved_on_feature_collision(spark):
    opinion_by_band = {"negative": "awful", "positive": "lovely"}
    mentions = {"bed": 40, "soup": 30, "zither": 20, "yurt": 15}
    rows = [
        {
            "review_id": "r",
            "category": word,
            "review_text": f"The {word} was {opinion}.",
            "sentiment_category": band,
        }
        for band, opinion in opinion_by_band.items()
        for word, count in mentions.items()
        for _ in range(count)
    ]
    distribution = collect_rows(
        theme_distribution(create_local_df(spark, rows, SCORED), themes=2, features=2)
    )
    assert len(distribution) == len(mentions) and all(
        row["category"] in row["theme_words"] for row in distribution
    )


def test_sample_themes_include_subjects_and_exclude_opinion_words(spark, sample_dir):
    theme_words = {
        word
        for row in complaint_topics(spark, sample_dir).collect()
        for word in row.theme_words or []
    }
    assert {"staff", "room"} & theme_words and not theme_words & {
        "quite",
        "delightful",
        "thought",
        "tolerable",
        "rather",
    }
