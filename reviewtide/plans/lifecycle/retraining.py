"""The daily job that trains the sentiment model and promotes it to serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from reviewtide.functions.sentiment import class_index
from reviewtide.models.linear import LinearModel
from reviewtide.models.store import MODEL_TABLE, load_current_model, save_model
from reviewtide.models.training import DEFAULT_PENALTY, train, select_training_set
from reviewtide.models.warm_start import continue_training
from reviewtide.operators.layout import repartition_small_input
from reviewtide.schemas import CLASSES, WEIGHT_COLUMNS
from reviewtide.sources.datasets import create_scratch_warehouse
from reviewtide.sources.warehouse import Warehouse


def retrain(warehouse: Warehouse, penalty: float = DEFAULT_PENALTY) -> LinearModel:
    """Train from scratch on the full feature table. On failure, the serving model is unchanged."""
    return save_model(warehouse, train(warehouse.read("reviews_for_ml"), penalty))


def warm_start(warehouse: Warehouse) -> LinearModel:
    """Continue training the serving model on the feature table, and save it as the next version."""
    return save_model(
        warehouse,
        continue_training(
            load_current_model(warehouse), warehouse.read("reviews_for_ml")
        ),
    )


def write_training_set(warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``training_set`` table with the exact rows the model would currently train on."""
    training_set = select_training_set(warehouse.read("reviews_for_ml"))
    table = warehouse.table("training_set", training_set.schema)
    table.replace(training_set)
    return table.read()


def evaluate_by_label(model: LinearModel, features: DataFrame) -> DataFrame:
    """Evaluate ``model`` on the training set and return one row of metrics per label."""
    label = col("sentiment_bias")
    predicted = col("predicted_sentiment_bias")
    true_class_prob = get("probs", class_index())["prob"]
    label_metrics = [
        struct(
            lit(name).alias("label"),
            count_if(label == name).alias("training_rows"),
            count_if(predicted == name).alias("predicted_rows"),
            count_if((label == name) & (predicted == name)).alias("correct_rows"),
            avg(when(label == name, true_class_prob)).alias("mean_own_prob"),
        )
        for name in CLASSES
    ]
    predictions = model.predict(repartition_small_input(select_training_set(features)))
    return predictions.agg(array(*label_metrics).alias("labels")).select(
        inline("labels")
    )


def retrain_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, and return the saved model's training metrics per label."""
    warehouse = create_scratch_warehouse(spark, data_dir, "reviews_for_ml")
    return evaluate_by_label(retrain(warehouse), warehouse.read("reviews_for_ml"))


def warm_start_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the latest saved model and return the new version's weights."""
    model = warm_start(
        create_scratch_warehouse(spark, data_dir, "reviews_for_ml", MODEL_TABLE)
    )
    return model.weights.select(
        "feature",
        lit(model.version).cast("long").alias("model_version"),
        *WEIGHT_COLUMNS,
    )


def export_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set to a table and read it back."""
    return write_training_set(
        create_scratch_warehouse(spark, data_dir, "reviews_for_ml")
    )
