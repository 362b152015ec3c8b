"""Tests for URL filtering. All URLs are synthetic test data."""

import math
import random
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, floor

from reviewtide.llm import url_filter
from reviewtide.llm.boosting import fit_boosted_trees
from reviewtide.llm.jobs import DEFAULT_URL_RULES, read_corpus_table, url_verdicts
from reviewtide.llm.url_filter import (
    UrlRule,
    classify_urls,
    label_by_host_words,
    train_url_model,
    augment_with_host_variants,
)
from tests.llm import corpora
from tests.llm.corpora import sorted_rows, generate_prose

# (url, expected host, expected path, expected matching rule)
URL_PARSE_CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.org/es/1", "", "", None),
    ("://", "", "", None),
    ("http://Example.ORG", "example.org", "", None),
    ("http://org/", "org", "/", "org/"),
    ("http://notorg/x", "notorg", "/x", None),
    ("http://A.example.org/es/Ñ?q=1#top", "a.example.org", "/es/Ñ", "example.org/es/"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://example.org/en/123", "example.org", "/en/123", "example.org/en/1"),
    ("http://example.org/en/123", "example.org", "/en/123", "example.org/en/1"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("http://x.com?to=ftp://y.com/de/", "x.com", "", None),
    ("http://x.com#/de/", "x.com", "", None),
    ("\nhttp://É.com/de/\na", "É.com", "/de/\na", "com/de/"),
    (
        "http://casino-77.com/fr/" + "a" * 100_000,
        "casino-77.com",
        "/fr/" + "a" * 100_000,
        "com/fr/",
    ),
]


def example(seed):
    """Return a (url, blocked) row. One in five is blocked, for random host digits, many query parameters or its TLD."""
    rng = random.Random(seed)
    name = generate_prose(seed, 1).strip(",.\n")
    host = f"www.{name}.{rng.choice(['com', 'net', 'org'])}"
    query = "?page=2" * rng.randrange(2)
    if seed % 15 == 0:
        host = f"{name}{rng.getrandbits(40)}.com"
    elif seed % 15 == 5:
        query = "?" + "&".join(f"{key}=1" for key in "abcde"[: rng.randint(4, 5)])
    elif seed % 15 == 10:
        host = f"www.{name}.top"
    return (
        f"https://{host}/{'/'.join(generate_prose(seed, rng.randint(1, 4)).split())}{query}",
        seed % 5 == 0,
    )


def make_labelled_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(example, range(1_500)),
        (None, True),
        ("http://x.com/", None),
        *[example(1)] * 500,
    ]
    return train_url_model(
        corpora.with_conflicting_columns(make_labelled_urls_df(spark, rows))
    )


def test_boosted_trees_learn_feature_interaction(spark):
    grid_df = spark.range(400).select(
        (col("id") % 20).alias("x"), floor(col("id") / 20).alias("y")
    )
    grid_df = grid_df.withColumn(
        "inside", (col("x").between(5, 11) & (col("y") > 8)).cast("int")
    )
    fitted = fit_boosted_trees(grid_df, ["x", "y"], "inside", trees=4)
    assert (
        grid_df.filter((fitted.probability() >= 0.5) != (col("inside") == 1)).count()
        == 0
    )


def test_classifies_held_out_urls(spark, model):
    predictions = classify_urls(
        make_labelled_urls_df(spark, list(map(example, range(2_000, 2_600)))), model
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in predictions) >= 594


def test_training_sample_deduplicates_urls(spark):
    # Each URL has a unique suffix, so the model's suffix count equals the number of distinct URLs sampled.
    rows = [(f"http://host.s{i}/", i % 2 == 0) for i in range(30)]
    assert (
        train_url_model(
            make_labelled_urls_df(spark, rows * 50), max_examples=20, trees=1
        ).suffixes.count()
        == 20
    )


def test_handles_edge_case_urls_rules_and_conflicting_columns(spark, model):
    pages_df = corpora.with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in URL_PARSE_CASES], "url string")
    )
    result_df = classify_urls(pages_df, model, DEFAULT_URL_RULES).cache()
    assert sorted_rows(
        result_df.select("url", "host", "path", "rule").collect()
    ) == sorted_rows(URL_PARSE_CASES)
    verdict_by_rule = {rule.pattern: rule.verdict for rule in DEFAULT_URL_RULES}
    for row in result_df.select("rule", "block_probability", "verdict").collect():
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_probability >= 0.5 else "allow"
        )
    corpora.assert_columns_preserved(result_df, {"host", "verdict"})


def test_first_rule_takes_precedence_when_pattern_lengths_tie(spark, model):
    rules = [UrlRule("block", "a.com/"), UrlRule("allow", "com/xy")]
    pages_df = make_labelled_urls_df(spark, [("http://a.com/xy", None)])
    assert [
        classify_urls(pages_df, model, order).first().verdict
        for order in (rules, rules[::-1])
    ] == ["block", "allow"]


def test_weak_labels_match_whole_host_words(spark):
    urls = {
        "http://Best-Casino.net/": True,
        "http://sussex.org/casino": False,
        "http://ads7.x.com": True,
        None: False,
    }
    assert (
        dict(
            label_by_host_words(
                make_labelled_urls_df(spark, list(urls.items()))
            ).collect()
        )
        == urls
    )


def test_host_variants_differ_only_in_host_separators(spark):
    variants = {
        "http://a-b-c.com/x-y.z": "http://a.b.c.com/x-y.z",
        "https://www.é.org?to=a.b.c": "https://www-é.org?to=a.b.c",
        "http://short.org/a.b": "http://short.org/a.b",
        "no.scheme.here": "no.scheme.here",
        "": "",
        None: None,
    }
    actual = augment_with_host_variants(
        make_labelled_urls_df(spark, [(url, True) for url in variants])
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (url, True) for pair in variants.items() for url in pair
    )


def test_weakly_supervised_model_learns_host_words_not_hyphens(spark, sample_dir):
    trained = train_url_model(
        augment_with_host_variants(
            label_by_host_words(read_corpus_table(spark, sample_dir, "pages"))
        )
    )
    hosts = {
        "t-harbour.example": False,
        "www.uni-town.example.com": False,
        "casino.example.net": True,
    }
    result_df = classify_urls(
        make_labelled_urls_df(
            spark, [(f"https://{host}/en/7", None) for host in hosts]
        ),
        trained,
    )
    assert {row.host: row.verdict == "block" for row in result_df.collect()} == hosts


def test_job_trains_on_verified_labels_when_available(spark, tmp_path):
    rows = [
        (f"http://casino.{suffix}/{i}", suffix == "top")
        for suffix in ("net", "top")
        for i in range(20)
    ]
    make_labelled_urls_df(spark, rows).coalesce(1).write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    pages_df = spark.createDataFrame(
        [(1, "http://casino.net/"), (2, "http://quiet.top/")],
        "page_id long, url string",
    )
    pages_df.coalesce(1).write.parquet(f"{tmp_path}/pages.parquet")
    assert dict(
        url_verdicts(spark, str(tmp_path)).select("page_id", "verdict").collect()
    ) == {1: "allow", 2: "block"}


def test_handles_empty_input(spark):
    untrained = train_url_model(make_labelled_urls_df(spark, []))
    assert (
        classify_urls(make_labelled_urls_df(spark, [example(0)]), untrained)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(make_labelled_urls_df(spark, []), untrained).collect() == []


def reference_features(url):
    def entropy(text):
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    def digit_ratio(text):
        return sum(map(str.isdigit, text)) / max(len(text), 1)

    _, host, path, query, _ = urlsplit(url)
    filename = path.rpartition("/")[2]
    return {
        "url_length": len(url),
        "host_length": len(host),
        "path_length": len(path),
        "path_depth": sum(map(bool, path.split("/"))),
        "host_depth": sum(map(bool, host.split("."))),
        "host_hyphens": host.count("-"),
        "host_digit_ratio": digit_ratio(host),
        "url_digit_ratio": digit_ratio(url),
        "host_entropy": entropy(host.lower()),
        "url_entropy": entropy(url),
        "parameters": sum(map(bool, query.split("&"))),
        "query_length": len(query),
        "suffix_length": len(host.rpartition(".")[2]),
        "extension_length": len(filename.rpartition(".")[2]) if "." in filename else 0,
    }


def test_lexical_features_match_reference(spark):
    urls = [
        "",
        "https://A-1.b-c.example//x.y/🙂é.html?a=1&&b=22#top",
        *[example(seed)[0] for seed in range(30)],
    ]
    for row in url_filter._with_lexical_features(
        spark.createDataFrame(zip(urls), "url string")
    ).collect():
        assert {
            name: row[name] for name in url_filter._lexical_features()
        } == pytest.approx(reference_features(row.url))


def reference_boosting(rows, num_trees, max_depth):
    """Return each row's probability from Newton boosting with a learning rate of 0.5 and exhaustive split search."""
    num_positives = sum(row[-1] for row in rows)
    logits = [math.log((num_positives + 0.5) / (len(rows) - num_positives + 1))] * len(
        rows
    )

    def newton_step(indices):
        neg_gradient = sum(rows[i][-1] - probabilities[i] for i in indices)
        hessian = sum(probabilities[i] * (1 - probabilities[i]) for i in indices) + 1
        return neg_gradient / hessian, neg_gradient**2 / hessian

    def build_leaves(indices, depth):
        splits = [
            [
                [i for i in indices if (rows[i][feature] <= threshold) == is_left]
                for is_left in (True, False)
            ]
            for feature in range(len(rows[0]) - 1)
            for threshold in sorted({rows[i][feature] for i in indices})
        ]
        best_split = max(
            splits, key=lambda split: sum(newton_step(child)[1] for child in split)
        )
        if (
            not depth
            or sum(newton_step(child)[1] for child in best_split)
            - newton_step(indices)[1]
            < 1
        ):
            return [indices]
        return [leaf for child in best_split for leaf in build_leaves(child, depth - 1)]

    for _ in range(num_trees):
        probabilities = [1 / (1 + math.exp(-logit)) for logit in logits]
        for leaf in build_leaves(range(len(rows)), max_depth):
            for i in leaf:
                logits[i] += newton_step(leaf)[0] / 2
    return [1 / (1 + math.exp(-logit)) for logit in logits]


def test_boosted_trees_match_reference(spark):
    rng = random.Random(0)
    points = [(float(rng.randrange(6)), float(rng.randrange(5))) for _ in range(300)]
    rows = [
        (x, y, int(((x > 2) != (y > 3)) != (rng.random() < 0.1))) for x, y in points
    ]
    train_df = (
        spark.createDataFrame(rows, "x double, y double, label int").coalesce(1).cache()
    )
    model = fit_boosted_trees(train_df, ["x", "y"], "label", trees=2, depth=2)
    assert [
        row[0] for row in train_df.select(model.probability()).collect()
    ] == pytest.approx(reference_boosting(rows, 2, 2))
