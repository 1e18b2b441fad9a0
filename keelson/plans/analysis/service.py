"""Service health analyses: peak concurrency and login failures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    min_by,
    struct,
    timestamp_seconds,
)

from keelson.functions.columns import only_if
from keelson.functions.dates import MINUTE, time_bucket, utc_date
from keelson.operators.events import (
    filter_attributable,
    select_distinct_events,
    filter_session_events,
    union_by_name,
)
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import BATTLES, LOGINS, SESSIONS, SHIP_TRANSACTIONS

# Tables whose events indicate an open session. Purchases are excluded because stores can
# timestamp them days later.
ACTIVITY_TABLES = (SESSIONS, BATTLES, SHIP_TRANSACTIONS)


def peak_concurrent_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each day's session count, peak concurrency, and the first minute at that peak.

    A session is open from the minute of its first event of the day through that of its last. Starts
    and ends are aggregated per minute, so the running sum is over minutes rather than sessions.
    """
    minute = time_bucket("event_timestamp", MINUTE).alias("minute")
    events = union_by_name(
        filter_session_events(
            filter_attributable(read_table(spark, source, table))
        ).select("session_id", "user_id", "event_timestamp")
        for table in ACTIVITY_TABLES
    )
    running_window = Window.partitionBy("event_date").orderBy("minute")
    peak_minute = min_by("minute", struct(-col("open"), "minute"))
    return (
        events.select("session_id", "user_id", utc_date().alias("event_date"), minute)
        .groupBy("session_id", "user_id", "event_date")
        .agg(F.min("minute").alias("opens"), (F.max("minute") + 1).alias("closes"))
        .selectExpr("event_date", "stack(2, opens, 1, closes, -1) AS (minute, change)")
        .groupBy("event_date", "minute")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
        .withColumn("open", F.sum("change").over(running_window))
        .groupBy("event_date")
        .agg(
            F.sum("opened").alias("session_count"),
            F.max("open").alias("peak_sessions"),
            timestamp_seconds(peak_minute * MINUTE).alias("peak_at"),
        )
    )


def login_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count login attempts and failures by day, platform and client version to detect bad releases.

    ``locked_out_users`` counts users with failures and no successful login in that group. Unlike
    the failure rate, it is not skewed by a single account that retries repeatedly.
    """
    group_cols = ["event_date", "platform", "client_version"]
    attempts = (
        read_table(spark, source, LOGINS)
        .filter("event_timestamp IS NOT NULL")
        .withColumn("event_date", utc_date())
    )
    return (
        select_distinct_events(attempts, *group_cols, "user_id", "login_successful")
        .groupBy(*group_cols, "user_id")
        .agg(
            count("*").alias("attempts"),
            count_if(~col("login_successful")).alias("failures"),
            bool_or("login_successful").alias("got_in"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            count("user_id").alias("user_count"),
            count(only_if("NOT got_in", "user_id")).alias("locked_out_users"),
        )
        .withColumn("failure_rate", col("failures") / col("attempts"))
    )
