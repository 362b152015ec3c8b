"""Model evaluation on labelled data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    get,
    greatest,
    inline,
    lit,
    log,
    struct,
    when,
)

from reviewtide.functions.sentiment import class_index, argmax_class, softmax
from reviewtide.functions.values import true_fraction
from reviewtide.models.linear import TOKENS, LinearModel, get_logit_columns
from reviewtide.operators.lexicon import Lexicon
from reviewtide.schemas import WEIGHT_COLUMNS

# Probability floor that keeps one confident misprediction from making the log loss infinite.
MIN_PROBABILITY = 1e-15

MODELS_PER_PASS = 8


def evaluate(models: Mapping[int, LinearModel], examples: DataFrame) -> DataFrame:
    """Return one row per model with ``labelled_rows``, ``accuracy`` and ``log_loss``.

    ``examples`` are labelled, tokenised rows; if there are none, the result is empty. The ``model`` column holds
    the key in ``models``. Several models are scored in each pass over the data.
    """
    keys = list(models)
    batches = [
        keys[start : start + MODELS_PER_PASS]
        for start in range(0, len(keys), MODELS_PER_PASS)
    ]
    scored_df = reduce(
        DataFrame.unionByName,
        [
            _compute_logits({key: models[key] for key in batch}, examples)
            for batch in batches
        ],
    )

    logits = get_logit_columns("logits")
    label_probability = get(array(*softmax(logits)), class_index())
    return scored_df.groupBy("model").agg(
        count("*").alias("labelled_rows"),
        true_fraction(argmax_class(logits) == F.col("sentiment_bias")).alias(
            "accuracy"
        ),
        avg(-log(greatest(label_probability, lit(MIN_PROBABILITY)))).alias("log_loss"),
    )


def with_all_logits(
    models: Mapping[int, LinearModel], examples: DataFrame
) -> tuple[DataFrame, dict[int, Column]]:
    """Score tokenised rows with several models, returning the DataFrame and each model's logits array column."""
    large_models = {
        key: model for key, model in models.items() if model.lexicon.inline is None
    }
    joined_models = {
        key: model
        for key, model in large_models.items()
        if not model.lexicon.has_buckets
    }
    logits = {}
    if joined_models:
        examples = _with_joined_weight_sums(list(joined_models.values()), examples)
        for index, (key, model) in enumerate(joined_models.items()):
            sums = get_logit_columns("_sums", first=index * len(WEIGHT_COLUMNS))
            logits[key] = array(
                *[
                    token_sum + numeric
                    for token_sum, numeric in zip(sums, model.numeric_logits)
                ]
            )
    for index, (key, model) in enumerate(models.items()):
        if key not in joined_models:
            examples, logits[key] = model.with_logits(
                examples, f"_logits_{index}"
            ), F.col(f"_logits_{index}")
    return examples, logits


def _compute_logits(
    models: Mapping[int, LinearModel], examples: DataFrame
) -> DataFrame:
    """Return one row of logits per example and model."""
    examples, logits = with_all_logits(models, examples)
    structs = [
        struct(lit(key).cast("long").alias("model"), col.alias("logits"))
        for key, col in logits.items()
    ]
    return examples.select("sentiment_bias", inline(array(*structs)))


def _with_joined_weight_sums(
    models: Sequence[LinearModel], examples: DataFrame
) -> DataFrame:
    """Add ``_sums``, with three weight sums per model, using a single join against all models' pivoted weights."""
    weight_dfs = [
        model.weights.withColumn("model", lit(index))
        for index, model in enumerate(models)
    ]
    weights = {
        f"{name}_{index}": F.sum(
            when(F.col("model") == index, F.col(name)).otherwise(0.0)
        )
        for index in range(len(models))
        for name in WEIGHT_COLUMNS
    }
    entries = reduce(DataFrame.union, weight_dfs).groupBy("feature")
    entries = entries.agg(*[weight.alias(name) for name, weight in weights.items()])
    return Lexicon(entries, max_inline=0).with_sums(
        examples, TOKENS, list(weights), "_sums"
    )
