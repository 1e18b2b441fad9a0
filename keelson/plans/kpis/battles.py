"""Battle participation, as defined by the KPI views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, zeroifnull

from keelson.functions.dates import utc_date
from keelson.operators.events import filter_attributable
from keelson.plans.kpis.folded_fact import (
    build_aggregated_fact,
    aggregate_by_match_key,
    aggregate_session_starts,
)
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import BATTLES, REGISTRATIONS, SESSIONS

# Window lengths for counting new users' battles, in days since their first session.
ONBOARDING_DAYS = (1, 3, 7, 14)


def new_user_battle_count(
    spark: SparkSession, source: Source, days: Sequence[int] = ONBOARDING_DAYS
) -> DataFrame:
    """Count registered users' fact rows with a battle less than ``days`` after their first session.

    The views join the registrations without deduplicating them, so the count is multiplied by the
    user's registration row count. ``battles_since_registration`` counts each battle once.
    """
    registration_counts = (
        read_table(spark, source, REGISTRATIONS)
        .groupBy(col("user_id").alias("session_user_id"))
        .agg(count("*").alias("registrations"))
    )
    battle_days = (
        build_aggregated_fact(
            spark, source, battles_by=[utc_date().alias("battle_day")]
        )
        .groupBy("session_user_id", "battle_day")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.min("session_day").alias("session_day"),
        )
        .withColumn(
            "first_day",
            F.min("session_day").over(Window.partitionBy("session_user_id")),
        )
    )
    return (
        battle_days.join(registration_counts, "session_user_id")
        .withColumn("days", explode(lit(list(days))))
        .filter("datediff(battle_day, first_day) < days")
        .groupBy("days", "session_user_id")
        .agg(
            F.sum(col("fact_rows") * col("registrations")).alias(
                "battle_participation_count"
            )
        )
    )


def battle_participation_active(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct battle events in each user's sessions, over all time.

    Each event has a single join key, so the per-key distinct counts can be summed per user.
    """
    sessions = (
        aggregate_session_starts(
            filter_attributable(read_table(spark, source, SESSIONS))
        )
        .select("match_key", "session_user_id")
        .distinct()
    )
    battles = aggregate_by_match_key(
        read_table(spark, source, BATTLES), count_distinct("event_id").alias("battles")
    )
    return (
        sessions.join(battles, "match_key", "left")
        .groupBy("session_user_id")
        .agg(zeroifnull(F.sum("battles")).alias("active_user_battle_participation"))
    )
