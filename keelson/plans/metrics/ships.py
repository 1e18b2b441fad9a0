"""Daily ship popularity rankings based on market transactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_distinct, desc, rank, when

from keelson.functions.dates import utc_date
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import SHIP_TRANSACTIONS


def ship_popularity_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Rank ship names by daily transaction count, separately for purchases and sales.

    Ties share a rank. Transactions are aggregated first, so each window partition has at most one
    row per ship name.
    """
    rank_window = Window.partitionBy("event_date", "direction").orderBy(
        desc("transaction_count")
    )
    return (
        read_table(spark, source, SHIP_TRANSACTIONS)
        .filter(
            "ship_name IS NOT NULL AND event_timestamp IS NOT NULL AND sc_amount != 0"
        )
        .groupBy(
            utc_date().alias("event_date"),
            when(col("sc_amount") < 0, "bought").otherwise("sold").alias("direction"),
            "ship_name",
        )
        .agg(count_distinct("event_id").alias("transaction_count"))
        .withColumn("popularity_rank", rank().over(rank_window))
    )
