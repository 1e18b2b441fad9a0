"""Streaming job that computes daily user counts from session events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from keelson.functions.dates import utc_date
from keelson.operators.broadcasts import prefilter_for_join
from keelson.operators.events import filter_attributable, first_day_per_user
from keelson.operators.merge import merge_aggregates, insert_new
from keelson.sources.inputs import Source, read_table, stream_table
from keelson.sources.schemas import REGISTRATIONS, SESSIONS
from keelson.sources.warehouse import Output, open_warehouse
from keelson.streaming.runner import Stream

# Maps each daily count to the SQL predicate that a user activity row must match to increment it.
_COUNT_CONDITIONS = {
    "active_users": "role = 'player'",
    "spenders": "role = 'spender'",
    "new_users": "role = 'player' AND registration_day <=> event_date",
}


def stream_daily_active_users(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Maintain exact daily counts of active users, spenders, and users who registered that day.

    Activity is deduplicated by user, date and role: every active user has a player row, and
    spenders also have a spender row. Only newly inserted rows increment their day's counts, however
    late they arrive, so no day is recomputed. Registrations are looked up as of processing time.
    """
    stream = Stream(open_warehouse(spark, output), "daily_active_users")
    activity_table = stream.table("daily_sighting", "event_date")
    counts_table = stream.table("daily_active_users")

    def process_batch(activity: DataFrame, batch_id: str) -> None:
        new_activity = insert_new(
            activity_table, activity.distinct(), activity.columns, batch_id
        ).read_last_batch()
        registrations = prefilter_for_join(
            read_table(spark, source, REGISTRATIONS), new_activity.select("user_id")
        )
        registration_days = first_day_per_user(registrations, "registration_day")
        increments = new_activity.join(registration_days, "user_id", "left").select(
            "event_date",
            *(
                expr(condition).cast("int").alias(name)
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
        merge_aggregates(
            counts_table, increments, ["event_date"], _aggregate_by_day, batch_id
        )

    roles = when(col("user_is_spender"), lit(["player", "spender"])).otherwise(
        lit(["player"])
    )
    activity = filter_attributable(stream_table(spark, source, SESSIONS)).select(
        "user_id", explode(roles).alias("role"), utc_date().alias("event_date")
    )
    stream.run(activity, process_batch, every)
    return counts_table.read()


def _aggregate_by_day(entries: DataFrame) -> DataFrame:
    return entries.groupBy("event_date").agg(
        *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
    )
