"""Booked revenue metrics from deduplicated purchases by purchase date, including refunds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from keelson.functions.columns import only_if
from keelson.functions.dates import utc_date
from keelson.functions.money import sum_amount, sum_amount_or_zero
from keelson.operators.events import select_distinct_events
from keelson.operators.periods import Periods
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import PURCHASES


def booked_revenue(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the purchase count, paying users and revenue for each period.

    Purchases with no user or session are included.
    """
    periods = Periods(as_of)
    return periods.totals(
        _read_recent_purchases(spark, source, periods),
        "day",
        count("day").alias("purchase_count"),
        count_distinct("user_id").alias("paying_users"),
        sum_amount("usd_cost").alias("revenue"),
    )


def user_revenue_totals(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each user's purchase count and revenue for the periods in which they purchased."""
    periods = Periods(as_of)
    purchases = _read_recent_purchases(spark, source, periods).filter(
        "user_id IS NOT NULL"
    )
    return (
        periods.label(purchases, "day")
        .groupBy("period", "user_id")
        .agg(
            count("*").alias("purchase_count"), sum_amount("usd_cost").alias("revenue")
        )
    )


def net_revenue_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Break down daily booked revenue into test, unvalidated and net revenue.

    Sandbox and tester purchases count as tests, and app stores do not pay out on unvalidated
    receipts. The remaining sales and refunds make up net revenue. Purchases with no timestamp are
    grouped under a null date.
    """
    purchase_type = (
        when(col("is_sandbox") | (col("user_type") == "tester"), "test")
        .when(col("validated"), "genuine")
        .otherwise("unvalidated")
    )
    purchases = select_distinct_events(
        read_table(spark, source, PURCHASES),
        utc_date().alias("event_date"),
        purchase_type.alias("kind"),
        "usd_cost",
    )
    conditions = {
        "booked_revenue": "true",
        "test_revenue": "kind = 'test'",
        "unvalidated_revenue": "kind = 'unvalidated'",
        "sales": "kind = 'genuine' AND usd_cost > 0",
        "refunds": "kind = 'genuine' AND usd_cost < 0",
        "net_revenue": "kind = 'genuine'",
    }
    return purchases.groupBy("event_date").agg(
        count("*").alias("purchase_count"),
        *(
            sum_amount_or_zero(only_if(condition, "usd_cost")).alias(name)
            for name, condition in conditions.items()
        ),
    )


def _read_recent_purchases(
    spark: SparkSession, source: Source, periods: Periods
) -> DataFrame:
    purchases = periods.recent(read_table(spark, source, PURCHASES))
    return select_distinct_events(
        purchases, "user_id", "usd_cost", utc_date().alias("day")
    )
