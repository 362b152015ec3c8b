"""One-time warehouse provisioning, so that later processes can resolve its tables and view by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from reviewtide.plans.lifecycle.analytics import create_analytics_view
from reviewtide.sources.datasets import (
    read_stored_columns,
    read_table,
    create_scratch_warehouse,
)
from reviewtide.sources.warehouse import Warehouse

APPENDED_TABLES = ("raw_reviews", "reviews_for_ml")
SCORED_TABLE = "processed_reviews"


def provision(warehouse: Warehouse, scored_schema: StructType | None = None) -> None:
    """Create the two review tables, the scored table and the reporting view. Reruns leave existing data unchanged."""
    for name in APPENDED_TABLES:
        warehouse.declare(name)
    warehouse.declare(SCORED_TABLE, scored_schema)
    create_analytics_view(warehouse)


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return row and null counts for every column of each declared table and view. Each object is read once, by name."""

    def profile_columns(name: str) -> DataFrame:
        df = warehouse.spark.table(warehouse.qualified(name))
        column_stats = [
            struct(
                lit(name).alias("object_name"),
                lit(column).alias("column_name"),
                lit("table" if name in warehouse.opened else "view").alias(
                    "object_kind"
                ),
                lit(position).cast("long").alias("column_no"),
                count("*").alias("row_count"),
                count_if(df[column].isNull()).alias("null_count"),
            )
            for position, column in enumerate(df.columns, 1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return reduce(DataFrame.union, map(profile_columns, warehouse.defined()))


def provision_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision a warehouse, load the dataset, provision again, then reopen it by path and return its inventory."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    scored = read_stored_columns(spark, data_dir, SCORED_TABLE)
    provision(warehouse, scored.schema)
    for name in APPENDED_TABLES:
        warehouse.table(name).append(read_table(spark, data_dir, name))
    warehouse.table(SCORED_TABLE).replace(scored)
    provision(warehouse, scored.schema)
    return build_inventory(
        Warehouse(spark, warehouse.root.path, f"{warehouse.namespace}_reopened")
    )
