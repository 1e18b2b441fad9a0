"""Revenue as defined by the KPI views: summed over the wide fact table by session date.

Join fan-out counts a purchase once per combination of its session's start rows, battles and ship
transactions. ``booked_revenue`` counts it once, and ``fact_fanout_audit`` reports the difference.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from keelson.functions.money import ratio, sum_amount
from keelson.operators.periods import Periods
from keelson.plans.kpis.folded_fact import build_aggregated_fact, compute_recent_revenue
from keelson.sources.inputs import Source


def fact_revenue(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return fact table revenue per period, or null for a period with no priced purchases."""
    periods = Periods(as_of)
    priced_purchases = compute_recent_revenue(spark, source, periods).filter(
        "usd_cost IS NOT NULL"
    )
    return periods.totals(
        priced_purchases, "session_day", sum_amount("revenue").alias("revenue")
    )


def arpu(spark: SparkSession, source: Source, as_of: date | None = None) -> DataFrame:
    """Compute average revenue per active user by period, with its numerator and denominator."""
    periods = Periods(as_of)
    return _compute_revenue_per_user(
        compute_recent_revenue(spark, source, periods), periods, "active_users", "arpu"
    )


def arrpu(spark: SparkSession, source: Source, as_of: date | None = None) -> DataFrame:
    """Compute average revenue per spender by period, using only sessions with the spender flag."""
    periods = Periods(as_of)
    spender_revenue = compute_recent_revenue(spark, source, periods).filter(
        "is_spender"
    )
    return _compute_revenue_per_user(spender_revenue, periods, "spenders", "arrpu")


def average_rev_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each buyer's all-time revenue per active day (a day with a session)."""
    return _compute_revenue_per_active_day(
        build_aggregated_fact(spark, source), [], "average_rev_per_user"
    )


def period_rev_per_user(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute each buyer's revenue per active day, for periods in which they made a purchase."""
    periods = Periods(as_of)
    fact = periods.label(compute_recent_revenue(spark, source, periods), "session_day")
    return _compute_revenue_per_active_day(fact, ["period"], "rev_per_user")


def _compute_revenue_per_user(
    fact: DataFrame, periods: Periods, count_col: str, metric_col: str
) -> DataFrame:
    totals = periods.totals(
        fact,
        "session_day",
        count_distinct("session_user_id").alias(count_col),
        sum_amount("revenue").alias("revenue"),
    )
    return totals.withColumn(metric_col, ratio("revenue", count_col))


def _compute_revenue_per_active_day(
    fact: DataFrame, group_cols: list[str], metric_col: str
) -> DataFrame:
    user_totals = fact.groupBy(*group_cols, "session_user_id").agg(
        F.min("purchase_day").alias("purchase_day"),
        F.sum("revenue").alias("revenue"),
        count_distinct("session_day").alias("active_days"),
    )
    buyers = user_totals.filter("purchase_day IS NOT NULL")
    return buyers.select(
        *group_cols,
        "session_user_id",
        ratio("revenue", "active_days").alias(metric_col)
    )
