"""Schema drift in the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    schema_of_variant,
    size,
    when,
)

from reviewtide.functions.times import utc_date
from reviewtide.operators.joins import lookup_join
from reviewtide.operators.layout import pin, repartition_small_input
from reviewtide.operators.messages import (
    STRING_MAP,
    VARIANT_MAP,
    INTEGER_PATTERN,
    WIRE_KEYS,
    with_json_object,
)
from reviewtide.sources.datasets import read_table

_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "VOID": "null",
    "BOOLEAN": "boolean",
}


def _infer_json_type() -> Column:
    """Infer the JSON type of a message's ``field`` from the ``spark_type`` of its value.

    Spark parses both ``5.0`` and integers wider than 64 bits as decimals. Only for those values is the
    message parsed a second time, to inspect the original numeric literal.
    """
    spark_type = col("spark_type")
    raw_value = from_json(col("value").cast("string"), STRING_MAP)[col("field")]
    type_expr = when(spark_type.isNull(), "null")
    for spark_type_name, json_type in _JSON_TYPES.items():
        type_expr = type_expr.when(spark_type == spark_type_name, json_type)
    return (
        type_expr.when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(raw_value.rlike(INTEGER_PATTERN), "integer")
        .otherwise("number")
    )


def profile_fields(messages_df: DataFrame) -> DataFrame:
    """Count parseable messages by day, top-level key and JSON type.

    A declared key missing from a message is counted as ``absent``, so each declared key's shares sum to 1.
    """
    parsed_df = with_json_object(
        repartition_small_input(messages_df),
        "fields",
        VARIANT_MAP,
        numbers_as_written=False,
    )
    parsed_df = parsed_df.filter(col("fields").isNotNull())
    missing_keys = array_except(lit(list(WIRE_KEYS)), map_keys("fields"))
    counts_df = pin(
        parsed_df.select(
            utc_date("received_at").alias("received_date"),
            "value",
            map_values("fields").alias("values"),
            posexplode(concat(map_keys("fields"), missing_keys)).alias(
                "index", "field"
            ),
        )
        .withColumn("spark_type", schema_of_variant(get("values", "index")))
        .withColumn(
            "json_type",
            when(col("index") >= size("values"), "absent").otherwise(
                _infer_json_type()
            ),
        )
        .groupBy("received_date", "field", "json_type")
        .agg(count("*").alias("message_count"))
    )
    first_key_counts_df = counts_df.filter(col("field") == WIRE_KEYS[0])
    daily_totals_df = first_key_counts_df.groupBy("received_date").agg(
        F.sum("message_count").alias("messages")
    )
    return lookup_join(counts_df, daily_totals_df, ["received_date"]).select(
        "received_date",
        "field",
        "json_type",
        col("field").isin(*WIRE_KEYS).alias("declared"),
        "message_count",
        (col("message_count") / col("messages")).alias("share"),
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types received each day, and any missing declared keys."""
    return profile_fields(read_table(spark, data_dir, "review_messages"))
