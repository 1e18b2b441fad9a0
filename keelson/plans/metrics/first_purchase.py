"""First-purchase funnel metrics, computed directly from login, battle and registration events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit

from keelson.functions.columns import only_if
from keelson.functions.dates import utc_date
from keelson.operators.events import (
    filter_attributable,
    select_distinct_events,
    first_day_per_user,
)
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import BATTLES, LOGINS, PURCHASES, REGISTRATIONS


def logins_before_first_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Count each buyer's total and successful logins up to and including the first purchase day."""
    conditions = {
        "login_count": lit(True),
        "successful_logins": col("login_successful"),
    }
    return _count_events_until_first_purchase(spark, source, LOGINS, conditions)


def battles_before_first_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Count each buyer's battles up to and including the first purchase day."""
    return _count_events_until_first_purchase(
        spark, source, BATTLES, {"battle_count": lit(True)}
    )


def days_to_first_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar days from first registration to first purchase per registered buyer."""
    registrations = first_day_per_user(
        read_table(spark, source, REGISTRATIONS), "registration_day"
    )
    return registrations.join(
        _get_first_purchase_days(spark, source), "user_id"
    ).withColumn("days_to_purchase", datediff("first_purchase_day", "registration_day"))


def _get_first_purchase_days(spark: SparkSession, source: Source) -> DataFrame:
    return first_day_per_user(
        read_table(spark, source, PURCHASES), "first_purchase_day"
    )


def _count_events_until_first_purchase(
    spark: SparkSession, source: Source, table_name: str, conditions: dict[str, Column]
) -> DataFrame:
    """Count each buyer's events in ``table_name`` up to and including the first purchase day.

    ``conditions`` maps each output column to the predicate an event must match. Events are
    pre-aggregated to one row per user and day, so very active accounts do not skew the join.
    """
    events = filter_attributable(read_table(spark, source, table_name)).withColumns(
        conditions
    )
    daily_counts = (
        select_distinct_events(events, "user_id", utc_date().alias("day"), *conditions)
        .groupBy("user_id", "day")
        .agg(*(count_if(name).alias(name) for name in conditions))
    )
    return (
        _get_first_purchase_days(spark, source)
        .join(daily_counts, "user_id", "left")
        .groupBy("user_id", "first_purchase_day")
        .agg(
            *(
                F.sum(only_if("day <= first_purchase_day", name)).alias(name)
                for name in conditions
            )
        )
        .fillna(0)
    )
