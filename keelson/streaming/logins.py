"""Streaming job that alerts on bursts of failed logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from keelson.functions.dates import shifted_days, utc_date
from keelson.operators.broadcasts import AffectedKeys
from keelson.operators.events import filter_attributable
from keelson.operators.merge import insert_new
from keelson.sources.inputs import Source, stream_table
from keelson.sources.schemas import LOGINS
from keelson.sources.warehouse import Output, open_warehouse
from keelson.streaming.runner import Stream

ALERT_FAILURE_THRESHOLD = 5
ALERT_WINDOW = "10 minutes"
ALERT_SLIDE = "5 minutes"


def detect_failure_bursts(failures: DataFrame) -> DataFrame:
    """Return the users and sliding windows whose failure count reaches the alert threshold.

    ``failures`` must already be deduplicated.
    """
    return (
        failures.groupBy(
            "user_id", window("event_timestamp", ALERT_WINDOW, ALERT_SLIDE)
        )
        .agg(
            count("*").alias("failure_count"),
            F.max("event_timestamp").alias("last_failure_at"),
        )
        .filter(col("failure_count") >= ALERT_FAILURE_THRESHOLD)
        .selectExpr(
            "user_id",
            "window.start AS window_start",
            "failure_count",
            "last_failure_at",
        )
    )


def stream_login_failure_alerts(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Maintain one alert per user and ten-minute window with at least five failed logins.

    Each micro-batch recomputes alerts only for the affected users and days. Windows can span
    midnight, so it also recomputes the previous day and reads failures from the next day.
    """
    stream = Stream(open_warehouse(spark, output), "login_failure_alerts")
    failures_table = stream.table("login_failure", "event_date")
    alerts_table = stream.table("login_failure_alert", "alert_day")

    def process_batch(failures: DataFrame, batch_id: str) -> None:
        insert_new(failures_table, failures.distinct(), ["event_id"], batch_id)
        affected_days = shifted_days(failures_table.last_batch_partitions(), -1, 0)
        affected_users = AffectedKeys(failures_table.read_last_batch(), ["user_id"])
        recomputed_alerts = (
            detect_failure_bursts(
                affected_users.matching(
                    failures_table.read(shifted_days(affected_days, 0, 1))
                )
            )
            .withColumn("alert_day", utc_date("window_start"))
            .filter(col("alert_day").cast("string").isin(affected_days))
        )
        unaffected_alerts = (
            affected_users.others(alerts_table.read(affected_days))
            if alerts_table.exists()
            else None
        )
        alerts_table.replace(
            recomputed_alerts, affected_days, batch_id, unmoved=unaffected_alerts
        )

    failures = (
        filter_attributable(stream_table(spark, source, LOGINS))
        .filter("NOT login_successful")
        .select(
            "event_id", "user_id", "event_timestamp", utc_date().alias("event_date")
        )
    )
    stream.run(failures, process_batch, every)
    return alerts_table.read().drop("alert_day")
