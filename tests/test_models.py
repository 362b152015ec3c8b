import math
import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import avg, col

from reviewtide.functions.sentiment import (
    class_index,
    is_valid_label,
    probability_columns,
)
from reviewtide.models.baseline import fit_baseline
from reviewtide.models.evaluation import evaluate
from reviewtide.models.linear import TOKENS, LinearModel, with_tokens
from reviewtide.models.store import (
    NoModelError,
    load_current_model,
    load_model,
    save_model,
    list_versions,
)
from reviewtide.models.training import NoTrainingRowsError, train, select_training_set
from reviewtide.models.warm_start import continue_training
from reviewtide.operators.layout import create_local_df
from reviewtide.operators.vocabulary import Vocabulary
from reviewtide.plans.lifecycle.encoding import encode, learn_encoding
from reviewtide.plans.model_quality import experiments
from reviewtide.plans.model_quality.versions import (
    band_shifts,
    compare_versions,
    explain,
)
from reviewtide.plans.reports.ratings import adjusted_ratings
from reviewtide.schemas import CLASSES, FEATURES
from reviewtide.sources.datasets import read_table
from reviewtide.stated_sql import load_reference_sql
from tests.support import assert_same_rows, make_model, collect_rows, run_sql, utc

_WORDS_BY_LABEL = {
    "negative": ["awful", "dirty"],
    "positive": ["lovely", "clean"],
    "neutral": ["okay", "plain"],
}
_RATINGS_BY_LABEL = {"negative": [1, 2], "positive": [4, 5], "neutral": [3]}


def labelled_rows(num_rows: int, seed: int = 0, labels=CLASSES) -> list[dict]:
    """Generate three weeks of rows whose text and rating predict the label, with some nulls and outlier ratings."""
    rng, rows = random.Random(seed), []
    for i in range(num_rows):
        label = rng.choice(labels)
        text = (
            f"The room was {rng.choice(_WORDS_BY_LABEL[label])}"
            + " really" * rng.randrange(4)
        )
        rows.append(
            {
                "review_id": f"{seed}-{i}",
                "review_text": None if i % 40 == 0 else text,
                "review_length": None if i % 40 == 0 else len(text),
                "rating": rng.choice(_RATINGS_BY_LABEL[label] * 15 + [None, 2**62]),
                "sentiment_bias": label,
                "processed_at": utc("2024-01-01") + timedelta(days=i % 21),
            }
        )
    return rows


def features(spark, rows):
    return create_local_df(spark, rows, FEATURES)


def accuracy(predictions_df) -> float:
    is_correct = col("sentiment_bias") == col("predicted_sentiment_bias")
    return (
        predictions_df.filter(is_valid_label())
        .agg(avg(is_correct.cast("int")))
        .first()[0]
    )


@pytest.mark.parametrize(
    "rating, length, probabilities, predicted, band",
    [
        (1, 100, (0.812855, 0.022210, 0.164935), "negative", "very negative"),
        (2, 100, (0.600827, 0.099316, 0.299857), "negative", "negative"),
        (None, 100, (0.309835, 0.309835, 0.380330), "neutral", "neutral"),
        (4, 100, (0.099316, 0.600827, 0.299857), "positive", "positive"),
        (5, 100, (0.022210, 0.812855, 0.164935), "positive", "very positive"),
        (3, 250, (0.279534, 0.377331, 0.343135), "positive", "neutral"),
        (2**63 - 1, None, (0, 1, 0), "positive", "very positive"),
    ],
)
def test_fixed_weights_produce_expected_scores(
    spark, rating, length, probabilities, predicted, band
):
    model = make_model(
        spark,
        _intercept=(2.7, -2.9, 0.205),
        _rating=(-0.9, 0.9, 0),
        _length=(0, 0.002, 0),
    )
    row = model.score(
        features(spark, [{"review_id": "r", "rating": rating, "review_length": length}])
    ).first()
    assert [entry.label for entry in row.probs] == list(CLASSES)
    assert [entry.prob for entry in row.probs] == pytest.approx(probabilities, abs=1e-6)
    assert (
        row.predicted_sentiment_bias,
        row.sentiment_category,
        row.sentiment_match,
    ) == (predicted, band, None)
    assert row.sentiment_score == pytest.approx(
        probabilities[1] - probabilities[0], abs=1e-6
    )


def test_scoring_includes_last_token_of_long_text(spark):
    row = {"review_id": "r", "review_text": "filler " * 300_000 + "AWFUL"}
    assert (
        make_model(spark, awful=(9, 0, 0))
        .score(features(spark, [row]))
        .first()
        .sentiment_category
        == "very negative"
    )


@pytest.mark.parametrize("text_only", [False, True])
def test_trained_model_is_accurate_on_holdout_set(spark, text_only):
    model = train(features(spark, labelled_rows(400)), text_only=text_only)
    assert accuracy(model.predict(features(spark, labelled_rows(200, seed=1)))) > 0.95


def test_model_probabilities_match_spark_ml_logistic_regression(spark):
    train_df = features(spark, labelled_rows(200))
    model = train(train_df, penalty=0.01)
    tokens = pa.array([row.feature for row in model.weights.collect()])
    vectors_df = with_tokens(train_df).select(
        "review_id",
        Vocabulary(tokens).vector(TOKENS).alias("features"),
        class_index().alias("label"),
    )
    lr_model = LogisticRegression(
        family="multinomial", maxIter=20, regParam=0.01, standardization=False
    ).fit(vectors_df)
    expected = {
        row.review_id: list(row.probability)
        for row in lr_model.transform(vectors_df).collect()
    }
    for row in (
        model.predict(train_df).select("review_id", *probability_columns()).collect()
    ):
        assert list(row[1:]) == pytest.approx(expected[row.review_id], abs=1e-4)


@pytest.mark.parametrize(
    "labels", [("neutral",), ("negative",), ("positive", "neutral")]
)
def test_class_indices_are_preserved_when_classes_are_missing(spark, labels):
    train_df = features(spark, labelled_rows(60, labels=labels))
    predictions_df = train(train_df).predict(train_df)
    assert accuracy(predictions_df) > 0.95
    assert all(
        math.isclose(sum(entry.prob for entry in row.probs), 1)
        for row in predictions_df.collect()
    )


def test_train_accepts_single_featureless_row_and_raises_without_valid_labels(spark):
    row = {"review_id": "r", "sentiment_bias": "positive"}
    assert accuracy(train(features(spark, [row])).predict(features(spark, [row]))) == 1
    with pytest.raises(NoTrainingRowsError, match="no row is labelled"):
        train(features(spark, [row | {"sentiment_bias": "Positive"}]))


def test_store_loads_latest_version_and_retains_older_versions(spark, warehouse):
    with pytest.raises(NoModelError):
        load_current_model(warehouse)
    model_v1 = make_model(spark, good=(0, 1, 0))
    model_v2 = make_model(spark, bad=(1, 0, 0), _rating=(0, 0.1, 0))
    assert [save_model(warehouse, model).version for model in (model_v1, model_v2)] == [
        1,
        2,
    ]
    assert list_versions(warehouse.read("model_weights")) == [2, 1]
    assert_same_rows(load_current_model(warehouse).weights, model_v2.weights)
    assert_same_rows(
        load_model(warehouse.read("model_weights"), 1).weights, model_v1.weights
    )


@pytest.fixture
def awkward_features(spark, awkward_dir):
    return read_table(spark, awkward_dir, "reviews_for_ml")


def test_model_over_inline_limit_matches_inline_model(
    spark, awkward_dir, awkward_features
):
    inline_model = load_model(read_table(spark, awkward_dir, "model_weights"))
    join_model = LinearModel(inline_model.weights, max_inline=2)
    assert_same_rows(
        join_model.score(awkward_features).drop("probs"),
        inline_model.score(awkward_features).drop("probs"),
    )
    assert_same_rows(
        explain(awkward_features, join_model), explain(awkward_features, inline_model)
    )
    assert_same_rows(
        *[
            continue_training(model, awkward_features, steps=3).weights
            for model in (join_model, inline_model)
        ]
    )


def test_encoding_with_vocabulary_over_inline_limit_matches_reference_sql(
    awkward_dir, awkward_features
):
    encoded_df = encode(
        awkward_features, learn_encoding(awkward_features), max_inline=2
    )
    assert_same_rows(
        encoded_df, run_sql(load_reference_sql("encode_review_features"), awkward_dir)
    )


def test_adjusted_ratings_over_broadcast_limit_match_reference_sql(
    awkward_dir, awkward_features
):
    ratings_df = adjusted_ratings(awkward_features, max_broadcast=2)
    assert_same_rows(
        ratings_df, run_sql(load_reference_sql("adjusted_product_ratings"), awkward_dir)
    )


def test_evaluates_all_models_across_multiple_passes(spark):
    models = {i: make_model(spark, _intercept=(i, 0, 0)) for i in range(10)}
    examples_df = with_tokens(
        select_training_set(
            features(spark, [{"review_id": "r", "sentiment_bias": "negative"}])
        )
    )
    losses = {
        row.model: row.log_loss for row in evaluate(models, examples_df).collect()
    }
    assert losses == pytest.approx({i: math.log(1 + 2 * math.exp(-i)) for i in models})


def test_single_version_has_no_band_shifts_and_tie_selects_newer_version(
    spark, warehouse, awkward_features
):
    save_model(warehouse, make_model(spark, good=(0, 1, 0)))
    assert band_shifts(awkward_features, warehouse.read("model_weights")).isEmpty()
    save_model(warehouse, make_model(spark, good=(0, 1, 0)))
    comparison_df = compare_versions(awkward_features, warehouse.read("model_weights"))
    assert {row.model_version: row.chosen for row in comparison_df.collect()} == {
        1: False,
        2: True,
    }


def exact_baseline(rows: list[dict]) -> np.ndarray:
    """Compute all nine optimal baseline weights using Newton's method with 80-digit precision."""
    example_counts = Counter(
        (
            3 if row["rating"] is None else row["rating"],
            row["review_length"] or 0,
            CLASSES.index(row["sentiment_bias"]),
        )
        for row in rows
    )
    with localcontext(prec=80, Emax=10**17, Emin=-(10**17)):
        ridge = np.diag([Decimal(0), Decimal("0.01"), Decimal("0.01")] * 3)
        ridge[::3, ::3] += 1

        def evaluate_objective(weights):
            loss = weights @ ridge @ weights / 2
            gradient = ridge @ weights
            hessian = ridge.copy()
            for (rating, length, label), count in example_counts.items():
                inputs = np.array(
                    [Decimal(1), Decimal(rating - 3), Decimal(length) / 100]
                )
                sample_weight = Decimal(count) / len(rows)
                logits = weights.reshape(3, 3) @ inputs
                exp_logits = np.exp(logits - logits.max())
                probs = exp_logits / exp_logits.sum()
                loss += sample_weight * (
                    exp_logits.sum().ln() + logits.max() - logits[label]
                )
                gradient = gradient + sample_weight * np.kron(
                    probs - (np.arange(3) == label).astype(int), inputs
                )
                hessian += sample_weight * np.kron(
                    np.diag(probs) - np.outer(probs, probs), np.outer(inputs, inputs)
                )
            return loss, gradient, hessian

        weights = np.array([Decimal(0)] * 9)
        while True:
            loss, gradient, hessian = evaluate_objective(weights)
            augmented = np.column_stack([hessian, gradient])
            for pivot in range(9):
                augmented[pivot] /= augmented[pivot, pivot]
                non_pivot_rows = np.arange(9) != pivot
                augmented[non_pivot_rows] -= np.outer(
                    augmented[non_pivot_rows, pivot], augmented[pivot]
                )
            step = augmented[:, -1]
            if gradient @ step < Decimal("1e-40"):
                return weights.astype(float).reshape(3, 3)
            while evaluate_objective(weights - step)[0] >= loss:
                step = step / 2
            weights = weights - step


@pytest.mark.parametrize(
    "outliers, max_inline",
    [
        ([], 1000),
        ([], 0),
        ([(2**31 - 1, "positive")], 1000),
        ([(2**31 - 1, "negative")], 1000),
        ([(3 * 10**9, "neutral"), (-(2**31), "neutral")], 1000),
        ([(2**63 - 1, "negative")], 1000),
        ([(3 * 10**9, label) for label in CLASSES], 1000),
    ],
)
def test_baseline_converges_to_optimum_with_outlier_ratings(
    spark, outliers, max_inline
):
    rows = [row for row in labelled_rows(150) if row["rating"] != 2**62]
    rows += [
        {
            "review_id": "odd",
            "rating": rating,
            "review_length": 20,
            "sentiment_bias": label,
        }
        for rating, label in outliers
    ]
    baseline_rows = collect_rows(
        fit_baseline(features(spark, rows), max_inline=max_inline)
    )
    assert {row["label"]: row["training_rows"] for row in baseline_rows} == Counter(
        row["sentiment_bias"] for row in rows
    )
    weights = np.array(
        [
            [row["intercept"], row["rating_weight"], row["length_weight"]]
            for row in baseline_rows
        ]
    )
    assert weights == pytest.approx(exact_baseline(rows), rel=1e-4, abs=1e-5)


def test_baseline_is_empty_if_a_label_has_no_rows(spark):
    assert fit_baseline(
        features(spark, labelled_rows(20, labels=CLASSES[:2]))
    ).isEmpty()


def test_text_only_model_ignores_rating_length_and_labels_after_cutoff(spark):
    rows = labelled_rows(300)
    cutoff = utc("2024-01-15")
    masked_rows = [row | {"rating": 1, "review_length": 0} for row in rows]
    relabelled_rows = [
        row | {"sentiment_bias": "negative"} if row["processed_at"] >= cutoff else row
        for row in masked_rows
    ]
    original_df, perturbed_df = (
        experiments.predict_from_text(features(spark, data), cutoff)
        for data in (rows, relabelled_rows)
    )
    assert original_df.count() == sum(row["processed_at"] >= cutoff for row in rows)
    assert_same_rows(
        original_df.drop("sentiment_bias"), perturbed_df.drop("sentiment_bias")
    )


def test_text_only_model_is_accurate_on_later_sample_reviews(spark, sample_dir):
    assert accuracy(experiments.text_only_sentiment(spark, sample_dir)) >= 0.8


def test_backtest_and_tuning_meet_metric_thresholds_on_sample_data(spark, sample_dir):
    weeks = collect_rows(experiments.retrain_backtest(spark, sample_dir))
    eligible_weeks = [
        week
        for week in weeks
        if week["train_rows"] >= 1_000 and week["test_rows"] >= 100
    ]
    assert eligible_weeks and all(week["accuracy"] >= 0.75 for week in eligible_weeks)
    best_model_folds = collect_rows(
        experiments.tune_sentiment_model(spark, sample_dir).filter("chosen")
    )
    assert len(best_model_folds) == 3 and all(
        fold["accuracy"] >= 0.8 and fold["log_loss"] < 0.6 for fold in best_model_folds
    )


def test_backtest_trains_only_on_earlier_weeks(spark):
    rows, rotated_labels = labelled_rows(420), dict(
        zip(CLASSES, CLASSES[1:] + CLASSES[:1])
    )
    last_week_mask = [row["processed_at"] >= utc("2024-01-15") for row in rows]
    rows = [
        (
            row | {"sentiment_bias": rotated_labels[row["sentiment_bias"]]}
            if is_last_week
            else row
        )
        for row, is_last_week in zip(rows, last_week_mask)
    ]
    week_2, week_3 = collect_rows(
        experiments.backtest(
            features(
                spark, rows + [{"review_id": "undated", "sentiment_bias": "neutral"}]
            )
        )
    )
    assert [(week["train_rows"], week["test_rows"]) for week in (week_2, week_3)] == [
        (140, 140),
        (280, 140),
    ]
    assert week_2["accuracy"] > 0.95 and week_3["accuracy"] < 0.05
    train_label_counts = Counter(
        row["sentiment_bias"]
        for row, is_last_week in zip(rows, last_week_mask)
        if not is_last_week
    )
    ((majority_label, _),) = train_label_counts.most_common(1)
    num_correct = sum(
        is_last_week and row["sentiment_bias"] == majority_label
        for row, is_last_week in zip(rows, last_week_mask)
    )
    assert week_3["baseline_accuracy"] == num_correct / 140


def test_tuning_selects_and_saves_lowest_loss_model(spark, warehouse):
    rows = labelled_rows(300) + [
        {"review_id": "", "sentiment_bias": "neutral", "rating": 3},
        {"review_id": "é", "sentiment_bias": None},
    ]
    warehouse.table("reviews_for_ml").append(features(spark, rows))
    results = collect_rows(experiments.tune(warehouse))

    fold_sizes = Counter(ord(row["review_id"][-1:] or "\0") % 3 for row in rows[:-1])
    assert {
        (row["penalty"], row["fold"], row["train_rows"], row["test_rows"])
        for row in results
    } == {
        (penalty, fold, 301 - fold_sizes[fold], fold_sizes[fold])
        for penalty in ("0.001", "0.01", "0.1")
        for fold in range(3)
    }
    loss_by_penalty = Counter()
    for row in results:
        loss_by_penalty[row["penalty"]] += row["log_loss"]
    best_penalty = min(loss_by_penalty, key=loss_by_penalty.get)
    assert all(
        row["chosen"] == (row["penalty"] == best_penalty) and row["accuracy"] > 0.9
        for row in results
    )
    saved_model = load_current_model(warehouse)
    expected_model = train(features(spark, rows), float(best_penalty))
    assert np.array(saved_model.lexicon.inline.columns[1:]) == pytest.approx(
        np.array(expected_model.lexicon.inline.columns[1:]), abs=1e-4
    )
