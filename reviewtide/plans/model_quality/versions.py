"""Compare saved model versions and explain their predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from reviewtide.functions.sentiment import classify_sentiment_band, polarity, softmax
from reviewtide.functions.text import normalize_words
from reviewtide.models.evaluation import MODELS_PER_PASS, evaluate, with_all_logits
from reviewtide.models.linear import LinearModel, get_logit_columns, with_tokens
from reviewtide.models.store import MODEL_TABLE, load_model, list_versions
from reviewtide.models.training import select_training_set
from reviewtide.operators.layout import create_local_df, repartition_small_input
from reviewtide.operators.lexicon import Lexicon
from reviewtide.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, columns
from reviewtide.sources.datasets import read_tables

VERSION_SCORES = columns(
    model_version=BIGINT,
    labelled_rows=BIGINT,
    accuracy=DOUBLE,
    log_loss=DOUBLE,
    chosen=BOOLEAN,
)
BAND_SHIFTS = columns(
    old_band=STRING, new_band=STRING, review_count=BIGINT, mean_abs_change=DOUBLE
)

# Log losses are rounded to this many decimals before comparison. Ties go to the newer version.
LOSS_DECIMALS = 9


def compare_versions(features_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Compute each version's accuracy and log loss on the labelled rows, flagging the lowest loss as ``chosen``.

    Versions are loaded in batches of ``MODELS_PER_PASS``, regardless of how many are saved.
    """
    versions, examples_df, results = (
        list_versions(weights_df),
        with_tokens(repartition_small_input(select_training_set(features_df))),
        [],
    )
    for offset in range(0, len(versions), MODELS_PER_PASS):
        models = {
            version: load_model(weights_df, version)
            for version in versions[offset : offset + MODELS_PER_PASS]
        }
        results += evaluate(models, examples_df).collect()
    best = min(
        results,
        key=lambda result: (round(result.log_loss, LOSS_DECIMALS), -result.model),
        default=None,
    )
    rows = [
        result.asDict() | {"model_version": result.model, "chosen": result is best}
        for result in results
    ]
    return create_local_df(features_df.sparkSession, rows, VERSION_SCORES)


def band_shifts(features_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Count reviews by sentiment band transition from the previous model version to the latest."""
    versions = list_versions(weights_df)
    if len(versions) < 2:
        return create_local_df(features_df.sparkSession, [], BAND_SHIFTS)
    return band_shifts_between_models(
        features_df,
        load_model(weights_df, versions[1]),
        load_model(weights_df, versions[0]),
    )


def band_shifts_between_models(
    features_df: DataFrame, old_model: LinearModel, new_model: LinearModel
) -> DataFrame:
    """Count reviews by sentiment band transition between two models. If both are large, they share one join."""
    inputs_df = with_tokens(
        repartition_small_input(
            features_df.select("review_text", "rating", "review_length")
        )
    )
    logits_df, logits = with_all_logits({0: old_model, 1: new_model}, inputs_df)
    logits_df = logits_df.select(logits[0].alias("old"), logits[1].alias("new"))
    bands = {}
    scores = {}
    for version in ("old", "new"):
        p_negative, p_positive, _ = softmax(get_logit_columns(version))
        bands[version], scores[version] = classify_sentiment_band(
            p_negative, p_positive
        ), polarity(p_negative, p_positive)
    return logits_df.groupBy(
        bands["old"].alias("old_band"), bands["new"].alias("new_band")
    ).agg(
        count("*").alias("review_count"),
        avg(F.abs(scores["new"] - scores["old"])).alias("mean_abs_change"),
    )


def explain(features_df: DataFrame, model: LinearModel, top_n: int = 3) -> DataFrame:
    """Return the words in each review with the largest positive and negative contributions under ``model``."""
    net_weight = col("weight_positive") - col("weight_negative")
    weights_df = model.weights.select(
        "feature",
        lit(1).alias("one"),
        net_weight.alias("pull"),
        (-net_weight).alias("push"),
    )
    max_inline = model.lexicon.max_inline
    df = repartition_small_input(
        features_df.select("review_id", "review_text")
    ).withColumn("words", normalize_words("review_text"))
    lexicon = Lexicon(weights_df, max_inline=max_inline)
    sort_cols = {"positive_words": "push", "negative_words": "pull"}
    if lexicon.inline is None:
        aggs = {
            name: (_top_contributors(sort_col, top_n), array().cast("array<string>"))
            for name, sort_col in sort_cols.items()
        }
        aggs["sums"] = array(F.sum("one").cast("double"), F.sum("pull")), lit(
            [0.0, 0.0]
        )
        df = lexicon.with_aggregates(df, "words", aggs)
    else:
        df = lexicon.with_sums(df, "words", ["one", "pull"], "sums")
        for name, sort_col in sort_cols.items():
            df = Lexicon(
                weights_df.filter(col(sort_col) < 0), sort_col, max_inline
            ).with_list(df, "words", "feature", name, top_n)
    known_word_count = col("sums")[0].cast("long")
    text_contribution = col("sums")[1]
    return df.select(
        "review_id",
        known_word_count.alias("known_words"),
        text_contribution.alias("text_pull"),
        "positive_words",
        "negative_words",
    )


def _top_contributors(sort_col: str, top_n: int) -> Column:
    """Build an aggregate that collects up to ``top_n`` features with a negative ``sort_col``, lowest first."""
    candidates = collect_list(when(col(sort_col) < 0, struct(sort_col, "feature")))
    return F.slice(sort_array(candidates)["feature"], 1, top_n)


def choose_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved version on the labelled reviews and select the one to serve."""
    return compare_versions(
        *read_tables(spark, data_dir, "reviews_for_ml", MODEL_TABLE)
    )


def model_version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many reviews would change sentiment band if rescored with the latest model."""
    return band_shifts(*read_tables(spark, data_dir, "reviews_for_ml", MODEL_TABLE))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words that contribute most to the latest model's prediction for each review."""
    features_df, weights_df = read_tables(
        spark, data_dir, "reviews_for_ml", MODEL_TABLE
    )
    return explain(features_df, load_model(weights_df))
