"""Train/test experiments: holdout evaluation, cross-validation and backtesting.

Each model fits both its vocabulary and its weights on its own training split, which prevents data
leakage from the test split.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime, timezone
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from reviewtide.functions.sentiment import is_valid_label, probability_columns
from reviewtide.functions.times import timestamp_literal, utc_week_start
from reviewtide.models.baseline import fit_baseline
from reviewtide.models.evaluation import evaluate
from reviewtide.models.linear import with_tokens
from reviewtide.models.store import save_model
from reviewtide.models.training import (
    DEFAULT_PENALTY,
    NoTrainingRowsError,
    fit_models,
    train,
)
from reviewtide.operators.layout import cached, create_local_df, repartition_small_input
from reviewtide.schemas import BIGINT, BOOLEAN, CLASSES, DATE, DOUBLE, STRING, columns
from reviewtide.session import map_concurrently
from reviewtide.sources.datasets import read_table, create_scratch_warehouse
from reviewtide.sources.warehouse import Warehouse

# Train/test split timestamp for the text-only model when running against a dataset.
TEXT_ONLY_CUTOFF = datetime(2024, 1, 15, tzinfo=timezone.utc)

PENALTIES = (0.001, 0.01, 0.1)
FOLDS = 3

TUNING_RESULTS = columns(
    penalty=STRING,
    fold=BIGINT,
    train_rows=BIGINT,
    test_rows=BIGINT,
    accuracy=DOUBLE,
    log_loss=DOUBLE,
    chosen=BOOLEAN,
)
BACKTEST_RESULTS = columns(
    week_start=DATE,
    train_rows=BIGINT,
    test_rows=BIGINT,
    baseline_accuracy=DOUBLE,
    accuracy=DOUBLE,
)


def _prepare_examples(labelled_df: DataFrame, split_col: str) -> DataFrame:
    """Select the columns needed for training and evaluation, tokenizing the text once for all models."""
    inputs_df = labelled_df.select(
        "review_text", "rating", "review_length", "sentiment_bias", split_col
    )
    return with_tokens(repartition_small_input(inputs_df)).drop("review_text")


def predict_from_text(features_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train a text-only model on rows processed before ``cutoff`` and score those processed at or after it.

    The rating almost determines the label, so excluding it shows what the model learns from the text.
    """
    is_train = col("processed_at") < timestamp_literal(cutoff)
    model = train(features_df.filter(is_train), text_only=True)
    return model.predict(repartition_small_input(features_df.filter(~is_train))).select(
        "review_id",
        "processed_at",
        "sentiment_bias",
        "predicted_sentiment_bias",
        *probability_columns(),
    )


def tune(warehouse: Warehouse, penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """Select the L2 penalty by cross-validation, then refit on all labelled rows and save the model.

    Folds are assigned by the last character of the review ID, so duplicates always share a fold.
    The penalty with the lowest mean log loss is selected, with ties going to the stronger penalty.
    """
    fold = col("fold")
    labelled_df = warehouse.read("reviews_for_ml").filter(is_valid_label())
    labelled_df = labelled_df.withColumn(
        "fold", F.ascii(substring("review_id", -1, 1)) % FOLDS
    )
    with cached(_prepare_examples(labelled_df, "fold")) as examples_df:
        fold_sizes = Counter(dict(examples_df.groupBy("fold").count().collect()))
        if not fold_sizes:
            raise NoTrainingRowsError("Cannot tune: no row has a usable label.")

        def evaluate_fold(test_fold: int) -> list[dict]:
            counts = {
                "fold": test_fold,
                "train_rows": fold_sizes.total() - fold_sizes[test_fold],
                "test_rows": fold_sizes[test_fold],
            }
            metrics = {}
            if counts["train_rows"] and counts["test_rows"]:
                models = dict(
                    enumerate(
                        fit_models(examples_df.filter(fold != test_fold), penalties)
                    )
                )
                metric_rows = evaluate(
                    models, examples_df.filter(fold == test_fold)
                ).collect()
                metrics = {row.model: row.asDict() for row in metric_rows}
            return [
                {"penalty": penalty, **counts, **metrics.get(index, {})}
                for index, penalty in enumerate(penalties)
            ]

        results = [
            row
            for rows in map_concurrently(warehouse.spark, evaluate_fold, range(FOLDS))
            for row in rows
        ]

        def mean_loss(penalty: float) -> float:
            return fmean(
                [
                    row["log_loss"]
                    for row in results
                    if row["penalty"] == penalty and "log_loss" in row
                ]
                or [0]
            )

        best_penalty = min(
            penalties, key=lambda penalty: (mean_loss(penalty), -penalty)
        )
        save_model(warehouse, *fit_models(examples_df, [best_penalty]))
    rows = [
        row | {"penalty": str(row["penalty"]), "chosen": row["penalty"] == best_penalty}
        for row in results
    ]
    return create_local_df(warehouse.spark, rows, TUNING_RESULTS)


def backtest(features_df: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Run an expanding-window backtest: test each week after the first with a model trained on all prior weeks.

    The baseline always predicts the majority class of the training weeks.
    """
    week = col("week_start")
    labelled_df = features_df.withColumn(
        "week_start", utc_week_start("processed_at")
    ).filter(is_valid_label() & week.isNotNull())
    with cached(_prepare_examples(labelled_df, "week_start")) as examples_df:
        label_counts_by_week: dict[date, Counter] = {}
        for start, label, row_count in (
            examples_df.groupBy("week_start", "sentiment_bias").count().collect()
        ):
            label_counts_by_week.setdefault(start, Counter())[label] = row_count

        def evaluate_week(test_week: date) -> dict:
            train_counts = sum(
                (
                    counts
                    for start, counts in label_counts_by_week.items()
                    if start < test_week
                ),
                Counter(),
            )
            test_counts = label_counts_by_week[test_week]
            (model,) = fit_models(examples_df.filter(week < test_week), [penalty])
            return {
                "week_start": test_week,
                "train_rows": train_counts.total(),
                "test_rows": test_counts.total(),
                "baseline_accuracy": test_counts[
                    max(CLASSES, key=lambda label: train_counts[label])
                ]
                / test_counts.total(),
                "accuracy": evaluate({0: model}, examples_df.filter(week == test_week))
                .first()
                .accuracy,
            }

        results = map_concurrently(
            features_df.sparkSession, evaluate_week, sorted(label_counts_by_week)[1:]
        )
    return create_local_df(features_df.sparkSession, results, BACKTEST_RESULTS)


def text_only_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score later reviews with a text-only model trained on the reviews before ``TEXT_ONLY_CUTOFF``."""
    return predict_from_text(
        read_table(spark, data_dir, "reviews_for_ml"), TEXT_ONLY_CUTOFF
    )


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and log loss per penalty and fold, flagging the selected penalty."""
    return tune(create_scratch_warehouse(spark, data_dir, "reviews_for_ml"))


def retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining on historical data."""
    return backtest(read_table(spark, data_dir, "reviews_for_ml"))


def fit_numeric_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights on rating and review length only, to show how much of the label they explain."""
    return fit_baseline(read_table(spark, data_dir, "reviews_for_ml"))
