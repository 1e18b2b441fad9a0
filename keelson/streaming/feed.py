"""Streaming ingestion of the JSON feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from keelson.operators.counts import totals_by_table
from keelson.operators.events import union_by_name
from keelson.plans.feed.validation import (
    DESTINATIONS,
    LANDED_DAY,
    QUARANTINE,
    validate_lines,
    select_destination_rows,
)
from keelson.session import run_concurrently
from keelson.sources.inputs import Source, stream_table
from keelson.sources.schemas import EVENT_TABLES, FEED
from keelson.sources.scratch import Scratch
from keelson.sources.warehouse import Output, open_warehouse
from keelson.streaming.runner import Stream


def stream_feed_to_raw(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Append valid feed lines to their target raw tables and quarantine invalid lines.

    Returns per-destination counts of stored lines, distinct events, and lines with a join key.
    """
    stream = Stream(open_warehouse(spark, output), "feed_to_raw")
    tables = {name: stream.table(f"raw_{name}", LANDED_DAY) for name in DESTINATIONS}

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with Scratch(spark) as scratch:
            lines = scratch.stage(validate_lines(batch_df), "destination")
            run_concurrently(
                spark,
                lambda name: tables[name].append(
                    select_destination_rows(lines, name), batch_id
                ),
                tables,
            )

    stream.run(stream_table(spark, source, FEED), process_batch, every)
    loaded_counts = totals_by_table(
        {name: tables[name].read() for name in EVENT_TABLES},
        [col("event_id").cast("string"), "join_key"],
        count_distinct("event_id").alias("event_count"),
        count("join_key").alias("keyed_lines"),
    )
    quarantine_counts = totals_by_table({QUARANTINE: tables[QUARANTINE].read()})
    return union_by_name([loaded_counts, quarantine_counts]).withColumnsRenamed(
        {"table_name": "destination", "row_count": "line_count"}
    )
