"""Spending analyses: top spenders, product sales, and the last battle before each purchase."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    row_number,
)

from keelson.functions.dates import utc_date
from keelson.functions.money import share, sum_amount, sum_amount_or_zero
from keelson.functions.text import upper_code
from keelson.operators.events import select_distinct_events
from keelson.operators.periods import Periods
from keelson.operators.timelines import as_of_join
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import BATTLES, PURCHASES

NUM_TOP_SPENDERS = 10


def top_spenders_by_country(
    spark: SparkSession, source: Source, top: int = NUM_TOP_SPENDERS
) -> DataFrame:
    """Return the ``top`` users by revenue in each payment country, with their share of its revenue.

    Spark pushes the rank limit below the window's shuffle, so each task shuffles at most ``top``
    users even for the largest country.
    """
    purchases = read_table(spark, source, PURCHASES).filter(
        "user_id IS NOT NULL AND usd_cost IS NOT NULL"
    )
    user_revenue = (
        select_distinct_events(
            purchases,
            upper_code("payment_country").alias("country"),
            "user_id",
            "usd_cost",
        )
        .groupBy("country", "user_id")
        .agg(sum_amount("usd_cost").alias("revenue"))
    )
    country_revenue = user_revenue.groupBy(col("country").alias("market")).agg(
        F.sum("revenue").alias("takings")
    )
    rank_window = Window.partitionBy("country").orderBy(desc("revenue"), "user_id")
    return (
        user_revenue.withColumn("spender_rank", row_number().over(rank_window))
        .filter(col("spender_rank") <= top)
        .join(country_revenue, equal_null("country", "market"))
        .withColumn("revenue_share", share(col("revenue"), col("takings")))
        .select("country", "spender_rank", "user_id", "revenue", "revenue_share")
    )


def product_sales(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute purchases, refunds, paying users and revenue share for each product and period.

    Window partitions hold one aggregated row per product rather than individual purchases.
    """
    periods = Periods(as_of)
    recent_purchases = periods.recent(read_table(spark, source, PURCHASES))
    purchases = select_distinct_events(
        recent_purchases, "product_name", "user_id", "usd_cost", utc_date().alias("day")
    )
    period_revenue = F.sum("revenue").over(Window.partitionBy("period"))
    return (
        periods.label(purchases, "day")
        .groupBy("period", "product_name")
        .agg(
            count("*").alias("purchase_count"),
            count_if(col("usd_cost") < 0).alias("refund_count"),
            count_distinct("user_id").alias("paying_users"),
            sum_amount_or_zero("usd_cost").alias("revenue"),
        )
        .withColumn("revenue_share", share(col("revenue"), period_revenue))
    )


def last_battle_before_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Join each purchase to the buyer's latest battle at or before it, across all sessions."""
    purchases = select_distinct_events(
        read_table(spark, source, PURCHASES), "user_id", "event_timestamp", "event_id"
    )
    battles = read_table(spark, source, BATTLES).select(
        "user_id", "event_timestamp", "event_id", "ship_id", "multiplayer_battle_mode"
    )
    return as_of_join(
        purchases,
        battles,
        key="user_id",
        time="event_timestamp",
        tie="event_id",
        name="battle",
    ).selectExpr(
        "event_id AS purchase_event_id",
        "user_id",
        "event_timestamp AS purchased_at",
        "battle.event_id AS battle_event_id",
        "battle.event_timestamp AS battle_at",
        "battle.ship_id",
        "battle.multiplayer_battle_mode",
    )
