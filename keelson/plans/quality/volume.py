"""Anomaly detection for each table's daily event volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    when,
)

from keelson.functions.columns import flag_column
from keelson.functions.dates import between_days, resolve_date_range, utc_date
from keelson.operators.events import (
    constant_rows,
    select_distinct_events,
    union_by_name,
)
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import EVENT_TABLES

# An odd window size makes the median a single value, and a week covers each weekday once.
BASELINE_DAYS = 7
ALERT_FACTOR = 2


def event_volume_monitor(
    spark: SparkSession,
    source: Source,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compare each table's daily event count with the median of the previous seven days.

    ``alert`` is ``drop`` below half the median and ``spike`` above twice the median. This catches a
    broken producer or a missed delivery before it affects the KPIs. Days without events are included.
    """
    first_day, last_day = resolve_date_range(first_day, last_day)
    baseline_start = first_day - timedelta(BASELINE_DAYS)
    event_date = utc_date().alias("event_date")
    event_dfs = (
        select_distinct_events(
            read_table(spark, source, name).filter(
                between_days(baseline_start, last_day)
            ),
            event_date,
        ).select("*", lit(name).alias("table_name"), flag_column("event"))
        for name in EVENT_TABLES
    )
    all_dates = explode(sequence(lit(baseline_start), lit(last_day))).alias(
        "event_date"
    )
    date_spine_df = constant_rows(spark, all_dates).withColumn(
        "table_name", explode(lit(list(EVENT_TABLES)))
    )
    window = (
        Window.partitionBy("table_name")
        .orderBy("event_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    median = get(
        sort_array(collect_list("event_count").over(window)), BASELINE_DAYS // 2
    )
    count = col("event_count")
    baseline = col("usual_count")
    alert = when(count * ALERT_FACTOR < baseline, "drop").when(
        count > baseline * ALERT_FACTOR, "spike"
    )
    return (
        union_by_name([*event_dfs, date_spine_df])
        .groupBy("table_name", "event_date")
        .agg(F.count("event").alias("event_count"))
        .withColumn("usual_count", median)
        .withColumn("alert", alert)
        .filter(col("event_date") >= first_day)
    )
