"""Buyer activity between the first session with a purchase and the first purchase.

These KPIs count rows of the wide fact table. ``keelson.plans.metrics.first_purchase`` counts the
events themselves and measures from registration.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from keelson.functions.columns import only_if
from keelson.functions.dates import utc_date
from keelson.plans.kpis.folded_fact import (
    build_aggregated_fact,
    aggregate_session_purchases,
    aggregate_session_starts,
)
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import PURCHASES, SESSIONS


def battle_amount_reg_to_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Count each buyer's battle fact rows from first purchasing session to first purchase.

    Only sessions with a battle determine the bounds of the date range.
    """
    fact = build_aggregated_fact(
        spark, source, battles_by=[utc_date().alias("battle_day")]
    )
    return _count_rows_in_date_range(
        fact.filter("battle_rows IS NOT NULL"), "battle_day", "battle_amount"
    )


def login_amount_reg_to_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Count each buyer's session fact rows from first purchasing session to first purchase.

    Login attempts are not used.
    """
    return _count_rows_in_date_range(
        build_aggregated_fact(spark, source), "session_day", "login_amount"
    )


def day_amount_reg_to_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Count the calendar days from each buyer's first purchasing session to their first purchase.

    The result is negative if the purchase is dated before its session.
    """
    timestamped_purchases = read_table(spark, source, PURCHASES).filter(
        "event_timestamp IS NOT NULL"
    )
    return (
        aggregate_session_starts(read_table(spark, source, SESSIONS))
        .join(aggregate_session_purchases(timestamped_purchases), "match_key")
        .groupBy("session_user_id")
        .agg(
            datediff(F.min("purchase_day"), F.min("session_day")).alias(
                "period_length_day"
            )
        )
    )


def _count_rows_in_date_range(
    fact: DataFrame, date_column: str, output_column: str
) -> DataFrame:
    """Count the fact rows in each user's date range, pre-aggregating by day before windowing."""
    user_window = Window.partitionBy("session_user_id")
    date_range = F.min("buying_session_day").over(user_window), F.min(
        "purchase_day"
    ).over(user_window)
    return (
        fact.groupBy("session_user_id", date_column)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.min(only_if("purchase_day IS NOT NULL", "session_day")).alias(
                "buying_session_day"
            ),
            F.min("purchase_day").alias("purchase_day"),
        )
        .withColumn("in_span", col(date_column).between(*date_range))
        .filter("in_span")
        .groupBy("session_user_id")
        .agg(F.sum("fact_rows").alias(output_column))
    )
