"""Historical user and revenue metrics, by reporting day and by calendar period."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    zeroifnull,
)

from keelson.functions.columns import flag_column, only_if
from keelson.functions.dates import resolve_date_range, utc_date
from keelson.functions.money import ratio, sum_amount_or_zero
from keelson.operators.events import (
    filter_attributable,
    select_distinct_events,
    union_by_name,
)
from keelson.operators.merge import replace_where
from keelson.operators.periods import HistoricalPeriods
from keelson.session import get_shuffle_partitions
from keelson.sources.inputs import Source, read_available_columns, read_table
from keelson.sources.schemas import PURCHASES, SESSIONS
from keelson.sources.warehouse import MARTS, Output, open_warehouse

_STACK_GRAINS_SQL = """stack(3,
    'day', day,
    'week', trunc(day, 'week'),
    'month', trunc(day, 'month')
) AS (grain, period_start)"""

_STACK_BREAKDOWNS_SQL = """stack(4,
    'total', NULL, NULL,
    'platform', platform, NULL,
    'region', NULL, user_region,
    'platform_region', platform, user_region
) AS (breakdown, platform, user_region)"""


def kpi_history_backfill(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill and return point-in-time KPIs as of the end of each reporting day.

    Existing rows outside the date range are left unchanged.
    """
    first_day, last_day = resolve_date_range(first_day, last_day)
    periods = HistoricalPeriods(first_day, last_day)
    sessions, purchases = (
        periods.covered(filter_attributable(df)).withColumn("day", utc_date())
        for df in (
            read_available_columns(spark, source, SESSIONS),
            read_available_columns(spark, source, PURCHASES),
        )
    )
    daily_revenue = (
        select_distinct_events(purchases, "day", "usd_cost")
        .groupBy("day")
        .agg(F.sum("usd_cost").alias("usd_cost"))
    )
    metrics = (
        union_by_name(
            [
                periods.label(
                    union_by_name(
                        [_count_users_by_next_active_day(sessions), daily_revenue]
                    ),
                    "day",
                ),
                periods.blanks(spark),
            ]
        )
        .groupBy("as_of", "period")
        .agg(
            _sum_last_active_users("users", "next_day").alias("active_users"),
            _sum_last_active_users("spenders", "next_spender_day").alias("spenders"),
            sum_amount_or_zero("usd_cost").alias("revenue"),
        )
        .withColumn("arpu", ratio("revenue", "active_users"))
    )
    table = open_warehouse(spark, output).table(MARTS, "kpi_history")
    in_range = col("as_of").between(first_day, last_day)
    return replace_where(table, metrics, in_range).read().filter(in_range)


def calendar_kpis_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate users and revenue per calendar day, week and month, broken down by segment.

    The breakdowns are total, platform, region, and platform by region. Events are pre-aggregated to
    one row per user, day and segment, then repartitioned by user. Each row is expanded into the
    twelve grain and breakdown combinations and aggregated within its partition, which avoids
    shuffling the expanded rows.
    """
    key_columns = ["user_id", "platform", "user_region", utc_date().alias("day")]
    sessions = filter_attributable(read_table(spark, source, SESSIONS)).select(
        *key_columns, flag_column("active")
    )
    purchases = select_distinct_events(
        filter_attributable(read_table(spark, source, PURCHASES)),
        *key_columns,
        flag_column("paying"),
        "usd_cost"
    )
    user_aggs = [
        bool_or("active").alias("active"),
        bool_or("paying").alias("paying"),
        F.sum("usd_cost").alias("usd_cost"),
    ]
    segment_keys = ["grain", "period_start", "breakdown", "platform", "user_region"]
    return (
        union_by_name([sessions, purchases])
        .groupBy("user_id", "platform", "user_region", "day")
        .agg(*user_aggs)
        .repartition(get_shuffle_partitions(spark), "user_id")
        .selectExpr("*", _STACK_GRAINS_SQL)
        .selectExpr("* EXCEPT (platform, user_region)", _STACK_BREAKDOWNS_SQL)
        .groupBy(*segment_keys, "user_id")
        .agg(*user_aggs)
        .groupBy(*segment_keys)
        .agg(
            count("active").alias("active_users"),
            count("paying").alias("paying_users"),
            sum_amount_or_zero("usd_cost").alias("revenue"),
        )
    )


def _count_users_by_next_active_day(sessions: DataFrame) -> DataFrame:
    """Count ``users`` and ``spenders`` by day, next active day and next day active as a spender.

    A user is counted once per period, on their last active day in it, so each active day applies
    only to reporting days before their next one. Pre-aggregating by these dates avoids exploding
    user-level rows into every period that contains them.
    """
    later_days_window = (
        Window.partitionBy("user_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("user_id", "day")
        .agg(bool_or("user_is_spender").alias("spender"))
        .withColumn("next_day", F.min("day").over(later_days_window))
        .withColumn(
            "next_spender_day", F.min(only_if("spender", "day")).over(later_days_window)
        )
        .groupBy("day", "next_day", "next_spender_day")
        .agg(count("*").alias("users"), count_if("spender").alias("spenders"))
    )


def _sum_last_active_users(count_column: str, next_day_column: str) -> Column:
    """Sum ``count_column`` over rows with no later activity on or before ``as_of``."""
    is_latest = isnull(next_day_column) | (col(next_day_column) > col("as_of"))
    return zeroifnull(F.sum(only_if(is_latest, count_column)))
