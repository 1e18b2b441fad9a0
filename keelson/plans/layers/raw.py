"""The raw layer: every event as received, plus its session join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from keelson.functions.columns import constant_map
from keelson.functions.keys import join_key
from keelson.operators.counts import totals_by_table
from keelson.sources.inputs import Source, read_all_validated
from keelson.sources.warehouse import RAW, Output, Warehouse, open_warehouse


def with_join_key(events: DataFrame) -> DataFrame:
    """Add the join key column to an event table."""
    return events.select("*", join_key())


def build_raw_layer(warehouse: Warehouse, source: Source) -> dict[str, DataFrame]:
    """Overwrite the six raw tables. Nothing is written unless all six pass schema validation.

    Rows are copied without a shuffle. This preserves arrival order, which is close enough to
    event-time order for readers to skip old data using Parquet statistics.
    """
    events = read_all_validated(warehouse.spark, source)
    return warehouse.store_all(
        RAW, {name: with_join_key(df) for name, df in events.items()}
    )


def raw_layer_load(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load the raw layer and return each table's size and join key statistics."""
    raw_tables = build_raw_layer(open_warehouse(spark, output), source)
    column_counts = constant_map(
        {name: len(df.columns) for name, df in raw_tables.items()}
    )
    return totals_by_table(
        raw_tables,
        ["join_key"],
        column_counts[col("table_name")].alias("column_count"),
        count("join_key").alias("keyed_rows"),
        count_distinct("join_key").alias("distinct_keys"),
        F.min("join_key").alias("min_key"),
        F.max("join_key").alias("max_key"),
    )
