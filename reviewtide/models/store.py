"""Model persistence. The ``model_weights`` table stores every version, and the latest one is served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from reviewtide.models.linear import LinearModel
from reviewtide.sources.warehouse import Warehouse

MODEL_TABLE = "model_weights"


class NoModelError(LookupError):
    """Raised when the requested model has not been saved."""


def list_versions(model_weights: DataFrame) -> list[int]:
    """Return the saved version numbers, newest first."""
    versions = model_weights.select("model_version").distinct().collect()
    return sorted((row.model_version for row in versions), reverse=True)


def _get_latest_version(model_weights: DataFrame) -> int | None:
    latest = (
        model_weights.select("model_version").orderBy(desc("model_version")).first()
    )
    return latest.model_version if latest else None


def load_model(model_weights: DataFrame, version: int | None = None) -> LinearModel:
    """Load the given model version, defaulting to the latest."""
    if version is None:
        version = _get_latest_version(model_weights)
    if version is None:
        raise NoModelError(
            "No sentiment model has been saved yet. Train one before scoring."
        )
    return LinearModel(model_weights.filter(col("model_version") == version), version)


def load_current_model(warehouse: Warehouse) -> LinearModel:
    return load_model(warehouse.read(MODEL_TABLE))


def save_model(warehouse: Warehouse, model: LinearModel) -> LinearModel:
    """Save ``model`` as the new serving version and return the reloaded model.

    The write is atomic, and older versions are retained for comparison and rollback.
    """
    table = warehouse.table(MODEL_TABLE)
    version = (_get_latest_version(table.read()) or 0) + 1
    weights = model.weights.withColumn("model_version", lit(version))
    if model.lexicon.inline is not None:
        weights = weights.coalesce(1)
    if not table.append(weights, f"version-{version:06d}"):
        raise FileExistsError(f"Another job has just saved model version {version}.")
    return load_model(table.read(), version)


def restore_model(warehouse: Warehouse, version: int) -> LinearModel:
    """Roll back to an older version by saving it as the latest, so running scorers pick it up as usual."""
    model_weights = warehouse.read(MODEL_TABLE)
    if version not in list_versions(model_weights):
        raise NoModelError(f"There is no model version {version}.")
    return save_model(warehouse, load_model(model_weights, version))
