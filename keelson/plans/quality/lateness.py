"""Latency between event time and arrival at the collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from keelson.functions.dates import DAY, HOUR, seconds_between, utc_date
from keelson.operators.events import select_distinct_events, union_by_name
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import COLLECTED_AT, get_tables_with_column


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count events that are early, late or missing a timestamp, per table and arrival day."""
    events_df = union_by_name(
        read_table(spark, source, name).select(
            lit(name).alias("table_name"), "event_id", "event_timestamp", COLLECTED_AT
        )
        for name in get_tables_with_column(COLLECTED_AT)
    )
    arrivals_df = select_distinct_events(
        events_df,
        "table_name",
        utc_date(COLLECTED_AT).alias("arrival_day"),
        seconds_between("event_timestamp", COLLECTED_AT).alias("delay"),
    )
    delay = col("delay")
    return arrivals_df.groupBy("table_name", "arrival_day").agg(
        count("*").alias("event_count"),
        count_if(delay.isNull()).alias("untimed"),
        count_if(delay < 0).alias("early"),
        count_if(delay > HOUR).alias("over_hour"),
        count_if(delay > DAY).alias("over_day"),
    )
