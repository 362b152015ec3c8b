"""Tests for vocabularies that require feature hashing and models too large to fit in a single task."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    pmod,
    translate,
    udf,
    when,
    xxhash64,
)

from reviewtide.functions.text import distinct_tokens, words
from reviewtide.models import sliced_regression
from reviewtide.models.evaluation import evaluate
from reviewtide.models.linear import TOKENS, LinearModel, with_tokens
from reviewtide.models.store import load_model
from reviewtide.models.training import fit_models, select_training_set, with_vectors
from reviewtide.models.warm_start import continue_training
from reviewtide.operators.vocabulary import Vocabulary, get_bucket_name
from reviewtide.plans.model_quality.experiments import backtest
from reviewtide.plans.model_quality.versions import explain, band_shifts_between_models
from reviewtide.sources.datasets import read_table
from tests.support import assert_same_rows, measure_driver_result_bytes, executed_plan


def number_to_word(prefix, number):
    return concat(
        lit(prefix), translate(number.cast("string"), "0123456789", "bcdfghjklm")
    )


def generate_reviews(spark, num_rows, common_words, rare_words):
    """Generate synthetic reviews with twenty common noise words and one rare word that determines the label."""
    row_id = col("id")
    rare_word_id = col("id") % rare_words
    noise_words = [
        number_to_word("c", pmod(xxhash64(row_id, lit(i)), lit(common_words)))
        for i in range(20)
    ]
    return spark.range(num_rows).select(
        concat_ws(" ", *noise_words, number_to_word("r", rare_word_id)).alias(
            "review_text"
        ),
        lit(3).cast("long").alias("rating"),
        lit(100).cast("long").alias("review_length"),
        when(rare_word_id % 2 == 0, "positive")
        .otherwise("negative")
        .alias("sentiment_bias"),
    )


def count_text_scans(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum(
        "Relation" in line and "review_text" in line for line in plan.splitlines()
    )


def test_hashed_words_remain_predictive(spark):
    reviews_df = generate_reviews(
        spark, 120_000, common_words=65_000, rare_words=10_000
    )
    train_df = reviews_df.limit(110_000)
    test_df = reviews_df.offset(110_000)
    (model,) = fit_models(with_tokens(train_df), [1e-5], own_weights=50_000)
    assert model.weights.filter(col("feature").startswith("r")).isEmpty()
    assert evaluate({0: model}, with_tokens(test_df)).first().accuracy > 0.8


def weights_by_feature(model):
    return {
        (row.feature, i): row[i] for row in model.weights.collect() for i in (1, 2, 3)
    }


def test_large_model_training_does_not_collect_gradients_to_driver(spark):
    df = with_tokens(
        generate_reviews(spark, 6_000, common_words=1_000_000, rare_words=150)
    )
    models = []
    result_bytes = measure_driver_result_bytes(
        spark, lambda: models.extend(fit_models(df, [0.001]))
    )
    gradient_bytes = 24 * models[0].weights.count()
    assert gradient_bytes > 1_500_000 and result_bytes < 6 * gradient_bytes


def test_large_vocabulary_backtest_has_bounded_driver_result_size(spark):
    df = generate_reviews(spark, 6_000, common_words=1_000_000, rare_words=150)
    weeks = []
    mondays = explode(
        lit(["2024-01-01 12:00:00Z", "2024-01-08 12:00:00Z"]).cast("array<timestamp>")
    )
    features_df = df.withColumn("processed_at", mondays)
    result_bytes = measure_driver_result_bytes(
        spark, lambda: weeks.extend(backtest(features_df).collect())
    )
    assert [
        (week.train_rows, week.test_rows, week.accuracy > 0.9) for week in weeks
    ] == [(6_000, 6_000, True)]
    assert result_bytes < 20_000_000


@pytest.mark.parametrize(
    "labels",
    [["negative", "positive", "neutral"], ["negative", "neutral"], ["positive"]],
)
def test_sliced_regression_weights_match_mllib(spark, monkeypatch, labels):
    label = get(
        lit(labels), pmod(xxhash64("review_text"), lit(len(labels))).cast("int")
    )
    df = with_tokens(
        generate_reviews(spark, 300, common_words=40, rare_words=150).withColumn(
            "sentiment_bias", label
        )
    )
    mllib_models = fit_models(df, [0.001, 0.1])
    monkeypatch.setattr("reviewtide.models.training._MOST_FEATURES_FOR_MLLIB", 0)
    monkeypatch.setattr(sliced_regression, "_FEATURES_PER_SLICE", 100)
    for actual, expected in zip(fit_models(df, [0.001, 0.1]), mllib_models):
        assert weights_by_feature(actual) == pytest.approx(
            weights_by_feature(expected), abs=1e-7
        )


def test_training_above_mllib_row_limit_does_not_materialize_vectors(
    spark, monkeypatch
):
    df = with_tokens(generate_reviews(spark, 300, common_words=40, rare_words=150))
    (expected,) = fit_models(df, [0.1])
    monkeypatch.setattr("reviewtide.models.training._MOST_ROWS_FOR_MLLIB", 299)
    monkeypatch.setattr(
        "reviewtide.models.training.pin",
        lambda vectors_df: pytest.fail("vectors were stored"),
    )
    (actual,) = fit_models(df, [0.1])
    assert weights_by_feature(actual) == pytest.approx(
        weights_by_feature(expected), abs=1e-7
    )


def test_training_vectors_are_encoded_in_jvm_and_match_scoring_vectors(spark):
    df = with_tokens(generate_reviews(spark, 300, common_words=40, rare_words=150))
    (model,) = fit_models(df, [0.001], own_weights=10)
    feature_names = [row.feature for row in model.weights.collect()]
    encoded_df = with_vectors(
        df.withColumn(TOKENS, distinct_tokens(TOKENS)), feature_names
    ).select("features")
    assert "Python" not in executed_plan(encoded_df) and "Arrow" not in executed_plan(
        encoded_df
    )
    assert (
        encoded_df.collect()
        == df.select(
            Vocabulary(pa.array(feature_names), hashed=True).vector(TOKENS)
        ).collect()
    )


def test_training_reads_each_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: read_count.add(1) or text).asNondeterministic()
    df = generate_reviews(spark, 300, common_words=40, rare_words=150).withColumn(
        "review_text", counting_udf("review_text")
    )
    fit_models(with_tokens(df), [0.001, 0.1])
    assert read_count.value == 300


def test_join_based_scoring_and_training_match_inline_for_hashed_words(spark):
    df = generate_reviews(spark, 300, common_words=40, rare_words=150)
    (inline_model,) = fit_models(with_tokens(df), [0.001], own_weights=10)
    join_model = LinearModel(inline_model.weights, max_inline=2)
    assert inline_model.lexicon.has_buckets
    assert_same_rows(
        join_model.score(df).drop("probs"), inline_model.score(df).drop("probs")
    )
    assert_same_rows(
        *[
            continue_training(model, df, steps=2).weights
            for model in (join_model, inline_model)
        ]
    )


def test_large_models_are_evaluated_and_explained_in_two_scans(spark, awkward_dir):
    features_df, weights_df = (
        read_table(spark, awkward_dir, name)
        for name in ("reviews_for_ml", "model_weights")
    )
    variant_dfs = [
        load_model(weights_df).weights.withColumn("weight_neutral", lit(i / 10))
        for i in range(8)
    ]
    examples_df = with_tokens(select_training_set(features_df))
    metrics_df = evaluate(
        {i: LinearModel(df, max_inline=2) for i, df in enumerate(variant_dfs)},
        examples_df,
    )
    assert (
        count_text_scans(metrics_df)
        == count_text_scans(
            explain(features_df, LinearModel(variant_dfs[0], max_inline=2))
        )
        == 2
    )
    assert_same_rows(
        metrics_df,
        evaluate(dict(enumerate(map(LinearModel, variant_dfs))), examples_df),
    )


def test_band_comparison_of_two_large_models_uses_single_join(spark, awkward_dir):
    features_df, weights_df = (
        read_table(spark, awkward_dir, name)
        for name in ("reviews_for_ml", "model_weights")
    )
    variant_dfs = [
        load_model(weights_df).weights.withColumn("weight_neutral", lit(weight))
        for weight in (0.0, 0.5)
    ]
    shifts_df = band_shifts_between_models(
        features_df, *[LinearModel(df, max_inline=2) for df in variant_dfs]
    )
    assert count_text_scans(shifts_df) == 2
    assert_same_rows(
        shifts_df,
        band_shifts_between_models(features_df, *map(LinearModel, variant_dfs)),
    )


def test_hash_buckets_are_created_only_for_out_of_vocabulary_words(spark):
    texts = ["often mostly"] * 5 + ["often seldom"]
    df = spark.createDataFrame(
        [(text, "positive") for text in texts],
        "review_text string, sentiment_bias string",
    )
    (model,) = fit_models(with_tokens(df, text_only=True), [0.1], own_weights=1)
    feature_names = {row.feature for row in model.weights.collect()}
    assert feature_names == {
        "_intercept",
        "often",
        get_bucket_name("mostly"),
        get_bucket_name("seldom"),
    }


@pytest.mark.parametrize("text", ["ΚΑΛΟΣ", "ΚΑΛΟΣ.ΝΑΙ", "ΚΑΛΟΣ'ΝΑΙ"])
def test_word_lowercasing_is_independent_of_following_text(spark, text):
    assert spark.range(1).select(words(lit(text))).first()[0][0] == "καλος"
