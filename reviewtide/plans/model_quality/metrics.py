"""Evaluation metrics for stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from reviewtide.functions.sentiment import is_valid_label
from reviewtide.functions.times import utc_date, utc_week_start
from reviewtide.functions.values import is_finite
from reviewtide.operators.joins import salted_lookup_join
from reviewtide.operators.layout import create_local_df
from reviewtide.operators.ranking import top_n_per_group
from reviewtide.operators.running import with_running_totals
from reviewtide.schemas import CLASSES, STRING, columns
from reviewtide.sources.datasets import read_table, read_tables

CALIBRATION_BINS = 10
MARGIN_DECIMALS = 6


def confusions(scored_df: DataFrame) -> DataFrame:
    """Compute the 3x3 confusion matrix, with one row per (label, predicted class) pair."""
    label = col("sentiment_bias")
    predicted = col("predicted_sentiment_bias")
    cells = [
        struct(
            lit(actual_class).alias("label"),
            lit(predicted_class).alias("predicted"),
            count_if((label == actual_class) & (predicted == predicted_class)).alias(
                "review_count"
            ),
        )
        for actual_class in CLASSES
        for predicted_class in CLASSES
    ]
    counts_df = scored_df.agg(array(*cells).alias("cells")).select(inline("cells"))
    share_cols = {
        f"share_of_{axis}": try_divide(
            "review_count", F.sum("review_count").over(Window.partitionBy(axis))
        )
        for axis in ("label", "predicted")
    }
    return counts_df.withColumns(share_cols)


def class_metrics_by_week(scored_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per class and week. Null or unknown predictions count as incorrect."""
    label = col("sentiment_bias")
    predicted = col("predicted_sentiment_bias")
    class_counts = [
        struct(
            lit(name).alias("label"),
            count_if(label == name).alias("label_rows"),
            count_if(predicted == name).alias("predicted_rows"),
            count_if((label == name) & (predicted == name)).alias("correct_rows"),
        )
        for name in CLASSES
    ]
    return (
        scored_df.filter(is_valid_label() & col("timestamp").isNotNull())
        .groupBy(utc_week_start("timestamp").alias("week_start"))
        .agg(
            array(*class_counts).alias("classes"),
            (count_if(label == predicted) / count("*")).alias("accuracy"),
        )
        .select("week_start", inline("classes"), "accuracy")
        .withColumns(
            {
                "class_precision": try_divide("correct_rows", "predicted_rows"),
                "class_recall": try_divide("correct_rows", "label_rows"),
                "f1": try_divide(
                    2 * col("correct_rows"), col("label_rows") + col("predicted_rows")
                ),
                "week_accuracy": col("accuracy"),
            }
        )
        .drop("accuracy")
    )


def _join_probabilities_with_labels(
    predictions_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Join each valid class probability to its review's counts of matching (hits) and other (misses) labels.

    Every prediction is evaluated against every labelled row with the same review ID. Pre-aggregating
    the labels by ID gives the same result without a many-to-many join.
    """
    class_counts = [
        count_if(col("sentiment_bias") == name).alias(name) for name in CLASSES
    ]
    label_counts_df = (
        features_df.filter(is_valid_label())
        .groupBy("review_id")
        .agg(count("*").alias("labelled"), *class_counts)
    )
    positives = coalesce(*[when(col("label") == name, col(name)) for name in CLASSES])
    return (
        salted_lookup_join(
            predictions_df.select("review_id", "probs"), label_counts_df, ["review_id"]
        )
        .select(inline("probs"), "labelled", *CLASSES)
        .filter(is_valid_label("label") & col("prob").between(0, 1))
        .select(
            "label",
            "prob",
            positives.alias("hits"),
            (col("labelled") - positives).alias("misses"),
        )
    )


def calibration(predictions_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Compute the observed frequency and Brier score per class and equal-width probability bin."""
    prob = col("prob")
    positives = col("hits")
    negatives = col("misses")
    case_count = F.sum(positives + negatives)
    return (
        _join_probabilities_with_labels(predictions_df, features_df)
        .groupBy(
            "label",
            least(floor(CALIBRATION_BINS * prob), lit(CALIBRATION_BINS - 1)).alias(
                "prob_bin"
            ),
        )
        .agg(
            case_count.alias("case_count"),
            (F.sum(prob * (positives + negatives)) / case_count).alias("mean_prob"),
            (F.sum(positives) / case_count).alias("hit_rate"),
            (
                F.sum(positives * (1 - prob) ** 2 + negatives * prob**2) / case_count
            ).alias("brier"),
        )
    )


def roc_auc_by_class(predictions_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class.

    Uses the Mann-Whitney U statistic: each positive counts 1 per negative with a lower probability and
    0.5 per tie. A running total over the distinct probabilities avoids pairwise comparisons.
    """
    probs_df = _join_probabilities_with_labels(predictions_df, features_df)
    counts_df = probs_df.groupBy("label", "prob").agg(
        F.sum("hits").alias("hits"), F.sum("misses").alias("misses")
    )
    u_contribution = col("hits") * (col("misses_before") + col("misses") / 2)
    ranked_df = with_running_totals(
        counts_df, ["label"], ["prob"], ["misses"]
    ).withColumn("wins", u_contribution)
    classes_df = create_local_df(
        predictions_df.sparkSession,
        [{"label": name} for name in CLASSES],
        columns(label=STRING),
    )
    return (
        ranked_df.unionByName(classes_df, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            coalesce(F.sum("hits"), lit(0)).alias("hit_count"),
            coalesce(F.sum("misses"), lit(0)).alias("miss_count"),
            try_divide(
                F.sum("wins"), F.sum("hits").cast("double") * F.sum("misses")
            ).alias("auc"),
        )
    )


def least_confident_predictions(
    predictions_df: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` reviews per day with the smallest margin between their top two class probabilities."""
    sorted_probs = sort_array(
        F.filter("probs.prob", lambda prob: is_finite(prob)), asc=False
    )
    margins_df = (
        predictions_df.filter(col("predicted_at").isNotNull())
        .select(
            "review_id",
            utc_date("predicted_at").alias("predicted_date"),
            sorted_probs.alias("descending"),
        )
        .groupBy("predicted_date", "review_id")
        .agg(
            F.round(
                F.min(get("descending", 0) - get("descending", 1)), MARGIN_DECIMALS
            ).alias("margin")
        )
        .filter(col("margin").isNotNull())
    )
    return top_n_per_group(
        margins_df, ["predicted_date"], ["margin", "review_id"], top_n, "check_rank"
    ).select("predicted_date", "check_rank", "review_id", "margin")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix of the stored predictions."""
    return confusions(read_table(spark, data_dir, "processed_reviews"))


def weekly_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's weekly precision, recall and F1 for each class."""
    return class_metrics_by_week(read_table(spark, data_dir, "processed_reviews"))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calibration of the predicted probabilities, which determine the sentiment bands."""
    return calibration(
        *read_tables(spark, data_dir, "review_predictions", "reviews_for_ml")
    )


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the one-vs-rest ROC AUC for each class."""
    return roc_auc_by_class(
        *read_tables(spark, data_dir, "review_predictions", "reviews_for_ml")
    )


def uncertain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 least confident predictions per day for manual review."""
    return least_confident_predictions(
        read_table(spark, data_dir, "review_predictions")
    )
