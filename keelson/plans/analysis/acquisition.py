"""User acquisition analyses: cohort retention, campaign revenue, and the onboarding funnel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
)

from keelson.functions.columns import only_if
from keelson.functions.dates import get_reporting_day, until_end_of, utc_date
from keelson.functions.money import ratio, sum_amount_or_zero
from keelson.operators.events import (
    filter_attributable,
    select_distinct_events,
    first_day_per_user,
)
from keelson.operators.skew import HotKeys
from keelson.session import run_concurrently
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import (
    BATTLES,
    PURCHASES,
    REGISTRATIONS,
    SESSIONS,
    SHIP_TRANSACTIONS,
)

COHORT_DAYS = 30
PAYBACK_DAYS = (1, 7, 30)

# Funnel steps after registration, each mapped to its source table and filter condition.
FUNNEL = {
    "session": (SESSIONS, "true"),
    "battle": (BATTLES, "true"),
    "ship_bought": (SHIP_TRANSACTIONS, "sc_amount < 0"),
    "purchase": (PURCHASES, "true"),
}


def cohort_retention(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    days: int = COHORT_DAYS,
) -> DataFrame:
    """Compute day-N retention: the share of each cohort with a session N days after registering.

    Cohorts are defined by first registration date. Offsets run from 0 to ``days``, excluding dates
    after ``as_of``.
    """
    as_of = get_reporting_day(as_of)
    cohorts = first_day_per_user(
        _read_events_as_of(spark, source, REGISTRATIONS, as_of), "cohort_day"
    )
    active_days = (
        _read_events_as_of(spark, source, SESSIONS, as_of)
        .select("user_id", utc_date().alias("day"))
        .distinct()
    )
    retained_counts = (
        cohorts.join(active_days, "user_id")
        .withColumn("day_offset", datediff("day", "cohort_day"))
        .filter(col("day_offset").between(0, days))
        .groupBy("cohort_day", "day_offset")
        .agg(count("*").alias("returned_users"))
    )
    max_offset = least(lit(days), datediff(lit(as_of), "cohort_day"))
    return (
        cohorts.groupBy("cohort_day")
        .agg(count("*").alias("cohort_size"))
        .withColumn("day_offset", explode(sequence(lit(0), max_offset)))
        .join(retained_counts, ["cohort_day", "day_offset"], "left")
        .fillna({"returned_users": 0})
        .withColumn("retention", col("returned_users") / col("cohort_size"))
    )


def campaign_revenue_per_user(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    days: Sequence[int] = PAYBACK_DAYS,
) -> DataFrame:
    """Compute revenue per user by campaign over users' first N days, for each N in ``days``.

    Only windows that are complete by ``as_of`` are included. Users are attributed to the campaign
    of their first registration; organic installs have a null campaign.
    """
    as_of = get_reporting_day(as_of)
    user_windows = (
        _read_events_as_of(spark, source, REGISTRATIONS, as_of)
        .groupBy("user_id")
        .agg(
            F.min(struct("event_timestamp", "event_id", "campaign_instance")).alias(
                "first"
            )
        )
        .select(
            "user_id",
            "first.campaign_instance",
            utc_date("first.event_timestamp").alias("first_day"),
            explode(lit(list(days))).alias("days"),
        )
        .withColumn("last_day", date_add("first_day", col("days") - 1))
        .filter(col("last_day") <= as_of)
    )
    purchases = _read_events_as_of(spark, source, PURCHASES, as_of)
    daily_spend = (
        select_distinct_events(
            purchases, "user_id", "usd_cost", utc_date().alias("day")
        )
        .groupBy(col("user_id").alias("buyer_id"), "day")
        .agg(F.sum("usd_cost").alias("usd_cost"))
    )
    join_condition = expr("user_id = buyer_id AND day BETWEEN first_day AND last_day")
    return (
        user_windows.join(daily_spend, join_condition, "left")
        .groupBy("user_id", "campaign_instance", "days")
        .agg(F.min("day").alias("paid_on"), F.sum("usd_cost").alias("usd_cost"))
        .groupBy("campaign_instance", "days")
        .agg(
            count("*").alias("user_count"),
            count("paid_on").alias("paying_users"),
            sum_amount_or_zero("usd_cost").alias("revenue"),
        )
        .withColumn("revenue_per_user", ratio("revenue", "user_count"))
    )


def onboarding_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count users at each ordered step: registration, session, battle, ship bought, purchase.

    A user reaches a step at their earliest matching event at or after reaching the previous step.
    """
    step_structs, previous_count = [], lit(0)
    for step, name in enumerate(["registered", *FUNNEL], start=1):
        user_count = count_if(col("furthest_step") >= step)
        step_structs.append(
            struct(
                lit(step), lit(name), user_count, try_divide(user_count, previous_count)
            )
        )
        previous_count = user_count
    return (
        _get_furthest_funnel_steps(spark, source)
        .agg(array(*step_structs).alias("steps"))
        .select(
            inline("steps").alias(
                "step", "step_name", "user_count", "share_of_previous"
            )
        )
    )


def _get_furthest_funnel_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's ``furthest_step``.

    Progress is tracked in one row per user, so each table is joined only once.
    """
    step_events = [
        filter_attributable(read_table(spark, source, table))
        .filter(condition)
        .select("user_id", "event_timestamp")
        for table, condition in FUNNEL.values()
    ]
    step_hot_keys = run_concurrently(
        spark, lambda df: HotKeys(df, ["user_id"]), step_events
    )
    progress = (
        filter_attributable(read_table(spark, source, REGISTRATIONS))
        .groupBy("user_id")
        .agg(
            F.min("event_timestamp").alias("reached_at"), lit(1).alias("furthest_step")
        )
    )
    next_event_time = F.min(only_if("event_timestamp >= reached_at", "event_timestamp"))
    updated_step = col("furthest_step") + isnotnull("reached_at").cast("int")
    for events, hot_keys in zip(step_events, step_hot_keys):
        progress = (
            hot_keys.join(events, progress, "right")
            .groupBy("user_id", "furthest_step")
            .agg(next_event_time.alias("reached_at"))
            .withColumn("furthest_step", updated_step)
        )
    return progress


def _read_events_as_of(
    spark: SparkSession, source: Source, table: str, as_of: date
) -> DataFrame:
    return filter_attributable(read_table(spark, source, table)).filter(
        until_end_of(as_of)
    )
