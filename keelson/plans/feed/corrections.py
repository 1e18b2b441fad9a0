"""Upsert helpers for event tables that store one row per event with its latest feed line ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number

from keelson.functions.dates import utc_date
from keelson.functions.keys import join_key
from keelson.operators.broadcasts import prefilter_for_join, deduplicate_stored_events
from keelson.plans.feed.validation import LANDED_DAY, select_destination_rows

EVENT_DAY = "event_date"


def build_initial_rows(events: DataFrame) -> DataFrame:
    """Build the initial load: deduplicated source events with a null ``line_id``."""
    null_line_id = lit(None).cast("bigint").alias("line_id")
    return deduplicate_stored_events(events).select(
        "*", null_line_id, join_key(), utc_date().alias(EVENT_DAY)
    )


def get_latest_corrections(
    existing: DataFrame, validated_lines: DataFrame, table_name: str
) -> DataFrame:
    """Return the validated row with the highest ``line_id`` for each event in ``table_name``.

    Events with a higher ``line_id`` in ``existing`` are skipped, so replayed or out-of-order
    batches cannot overwrite newer data. ``origin`` marks each row as inserted or replaced.
    """
    incoming = (
        select_destination_rows(validated_lines, table_name)
        .drop(LANDED_DAY)
        .withColumn(EVENT_DAY, utc_date())
    )
    existing_versions = existing.selectExpr(
        "event_id", "line_id AS applied_line", "true AS known"
    )
    dedup_window = Window.partitionBy("event_id").orderBy(desc("line_id"))
    return (
        incoming.withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .join(
            prefilter_for_join(existing_versions, incoming.select("event_id")),
            "event_id",
            "left",
        )
        .filter("applied_line IS NULL OR applied_line <= line_id")
        .selectExpr(*incoming.columns, "if(known, 'replaced', 'inserted') AS origin")
    )
