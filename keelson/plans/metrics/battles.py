"""Battle participation metrics, computed from deduplicated battle events by event date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, zeroifnull

from keelson.functions.columns import only_if
from keelson.operators.events import events_per_user_day, first_day_per_user
from keelson.plans.kpis.battles import ONBOARDING_DAYS
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import BATTLES, REGISTRATIONS


def battles_since_registration(
    spark: SparkSession, source: Source, days: Sequence[int] = ONBOARDING_DAYS
) -> DataFrame:
    """Count each registered user's battles in their first ``days``, including registration day."""
    registrations = first_day_per_user(
        read_table(spark, source, REGISTRATIONS), "registration_day"
    )
    daily_battles = events_per_user_day(read_table(spark, source, BATTLES))
    days_since_registration = datediff("event_date", "registration_day")

    def count_battles_within(num_days: int) -> Column:
        return zeroifnull(
            F.sum(only_if(days_since_registration.between(0, num_days - 1), "events"))
        )

    return (
        registrations.join(daily_battles, "user_id", "left")
        .groupBy("user_id", "registration_day")
        .agg(
            *(
                count_battles_within(num_days).alias(f"battles_{num_days}d")
                for num_days in days
            )
        )
    )


def user_battles_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's daily battle count and running total, omitting days with no battles."""
    cumulative_window = Window.partitionBy("user_id").orderBy("event_date")
    return (
        events_per_user_day(read_table(spark, source, BATTLES))
        .withColumnRenamed("events", "battle_count")
        .withColumn("battles_to_date", F.sum("battle_count").over(cumulative_window))
    )
