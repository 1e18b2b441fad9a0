"""Ship transactions per user, ship and session day, counted as rows of the wide fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keelson.plans.kpis.folded_fact import build_aggregated_fact
from keelson.sources.inputs import Source


def user_ship_table(spark: SparkSession, source: Source) -> DataFrame:
    """Count ship transactions of all types per user, ship name and session day."""
    return _aggregate_ship_quantities(
        build_aggregated_fact(spark, source, ships_by=["ship_name"])
    )


def daily_ship_table(spark: SparkSession, source: Source) -> DataFrame:
    """Count ship purchases (transactions that cost silver) per user, ship name and session day."""
    ship_group_cols = ["ship_name", (col("sc_amount") < 0).alias("bought")]
    return _aggregate_ship_quantities(
        build_aggregated_fact(spark, source, ships_by=ship_group_cols).filter("bought")
    )


def _aggregate_ship_quantities(fact: DataFrame) -> DataFrame:
    return (
        fact.filter("ship_name IS NOT NULL")
        .groupBy(
            "session_user_id",
            col("ship_name").alias("ship_trans_ship_name"),
            col("session_day").alias("session_event_timestamp"),
        )
        .agg(F.sum("fact_rows").alias("ship_quantity"))
    )
