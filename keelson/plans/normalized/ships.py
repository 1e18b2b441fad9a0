"""Ship dimension built from the denormalized attributes in battle and transaction events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct

from keelson.operators.events import latest_values, union_by_name
from keelson.sources.inputs import Source, read_available_columns
from keelson.sources.schemas import BATTLES, SHIP_TRANSACTIONS
from keelson.sources.warehouse import NORMALIZED, Output, open_warehouse

SHIP_ATTRIBUTES = ("ship_name", "ship_nation", "ship_type", "ship_tier", "ship_premium")


def ship_dimension(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return each ship's latest known attributes and its count of distinct names.

    Null timestamps sort as oldest, and transactions take precedence over battles on timestamp ties.
    Events are pre-aggregated to the few distinct attribute combinations of each ship.
    """
    events_df = union_by_name(
        read_available_columns(spark, source, name).select(
            "ship_id",
            *SHIP_ATTRIBUTES,
            struct("event_timestamp", lit(priority).alias("rank"), "event_id").alias(
                "recency"
            ),
        )
        for priority, name in enumerate([BATTLES, SHIP_TRANSACTIONS])
    )
    ships_df = (
        events_df.filter("ship_id IS NOT NULL")
        .groupBy("ship_id", *SHIP_ATTRIBUTES)
        .agg(F.max("recency").alias("recency"))
        .groupBy("ship_id")
        .agg(
            *latest_values(SHIP_ATTRIBUTES, col("recency")),
            count_distinct("ship_name").alias("name_variants"),
        )
    )
    return open_warehouse(spark, output).store(NORMALIZED, "ship_dimension", ships_df)
