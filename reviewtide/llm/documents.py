"""Shared helpers for operators on a corpus: a DataFrame with ``doc_id``, ``text`` and any other columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    struct,
    xxhash64,
)

from reviewtide.llm.tasks import encode_utf8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_COLUMNS = ["doc_order", "doc_variant"]

_MAX_DOC_ID = (1 << 63) - 1


def build_document_key() -> list[Column]:
    """Build a two-column key that identifies and orders documents, even if ``doc_id`` is null or not unique.

    Documents are ordered by id, nulls last. Rows with the same id and text are duplicates of one document.
    Rows with the same id but different texts are distinct documents, ordered by a hash of the text.
    """
    doc_id = col("doc_id").cast("long")
    order = coalesce(doc_id, lit(_MAX_DOC_ID))
    variant = xxhash64(doc_id.isNull(), encode_utf8("text"))
    return [order.alias("doc_order"), variant.alias("doc_variant")]


def nest_columns(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` to avoid name collisions with ``working_cols``."""
    return df.select(struct("*").alias("row"), *working_cols)


def unnest_columns(nested_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the struct ``row`` and add ``results``, replacing any columns with the same names."""
    names = [
        name.lower() if name.lower() in results else name
        for name in nested_df.schema["row"].dataType.names
    ]
    columns = {name: col("row")[name] for name in names} | dict(results)
    return nested_df.select(*[value.alias(name) for name, value in columns.items()])


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns in a generator for ``select``, so later filters and projections do not recompute them."""
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def with_prediction(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 for scores at or above ``threshold`` and 0 for scores below it."""
    return documents.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, returning their ``text`` and binary ``label``.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded. Rows are deduplicated by id.
    """
    label_value = col(label_col).cast("int")
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_value).alias("label"), F.max(label_value).alias("highest"))
        .filter(col("label") == col("highest"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", encode_utf8("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(col("doc_id").cast("long").alias("doc_id"), "label")
        .agg(F.max("text").alias("text"))
    )
