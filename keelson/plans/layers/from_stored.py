"""Build one layer at a time from its stored upstream layer, without reading the source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from keelson.functions.money import sum_amount
from keelson.operators.counts import totals_by_layer
from keelson.plans.feed.validation import validate_lines, select_destination_rows
from keelson.plans.layers.raw import build_raw_layer
from keelson.plans.layers.refresh import LAYER_TABLES
from keelson.plans.layers.slim import build_warehouse_layer, warehouse_schema
from keelson.plans.layers.star import DIMENSIONS, build_dimensions, build_fact
from keelson.sources.inputs import (
    Source,
    validate_schema,
    read_all_validated,
    read_validated,
)
from keelson.sources.schemas import EVENT_TABLES, FEED, PURCHASES
from keelson.sources.scratch import Scratch
from keelson.sources.warehouse import (
    BI,
    RAW,
    WAREHOUSE,
    Output,
    Warehouse,
    open_warehouse,
)

DERIVED_LAYERS = (WAREHOUSE, BI)


def build_layer(warehouse: Warehouse, layer: str) -> None:
    """Overwrite the tables of the ``warehouse`` or ``bi`` layer, reading only its upstream layer.

    Nothing is written if an upstream table or column is missing.
    """
    if layer not in DERIVED_LAYERS:
        raise ValueError(
            f"Only these layers are built from another: {', '.join(DERIVED_LAYERS)}"
        )
    if layer == WAREHOUSE:
        build_warehouse_layer(warehouse, warehouse.layer(RAW, EVENT_TABLES))
        return
    tables = warehouse.layer(WAREHOUSE, DIMENSIONS)
    for name, df in tables.items():
        validate_schema(name, df.schema, warehouse_schema(name))
    build_dimensions(warehouse, tables)
    build_fact(warehouse, tables)


def layer_build_from_stored(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load the events and valid feed lines into the raw layer, then build each derived layer.

    Each derived layer is built in a separate run that depends only on the warehouse directory.
    Returns the row count and total cost of each derived table.
    """
    warehouse = open_warehouse(spark, output)
    with Scratch(spark) as scratch:
        feed_lines = scratch.stage(
            validate_lines(read_validated(spark, source, FEED)), "destination"
        )
        events = {
            name: df.union(
                select_destination_rows(feed_lines, name).selectExpr(*df.columns)
            )
            for name, df in read_all_validated(spark, source).items()
        }
        build_raw_layer(warehouse, events)
    for layer in DERIVED_LAYERS:
        build_layer(Warehouse(spark, warehouse.root.path, warehouse.name), layer)
    costs_by_table = {
        (layer, name): df.select(_cost(df))
        for layer in DERIVED_LAYERS
        for name, df in warehouse.layer(layer, LAYER_TABLES[layer]).items()
    }
    return totals_by_layer(
        costs_by_table, ["cost"], sum_amount("cost").alias("revenue")
    )


def _cost(df: DataFrame) -> Column:
    cost_cols = {"usd_cost", DIMENSIONS[PURCHASES].column("usd_cost")}.intersection(
        df.columns
    )
    return coalesce(*cost_cols, lit(None)).alias("cost")
