"""Merge late-arriving and corrected purchases from the feed into the stored purchase table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keelson.operators.merge import insert_new, upsert
from keelson.plans.feed.corrections import (
    EVENT_DAY,
    get_latest_corrections,
    build_initial_rows,
)
from keelson.plans.feed.validation import (
    LANDED_DAY,
    QUARANTINE,
    validate_lines,
    select_destination_rows,
)
from keelson.sources.inputs import Source, read_validated
from keelson.sources.schemas import FEED, PURCHASES
from keelson.sources.scratch import materialize
from keelson.sources.tables import StoredTable
from keelson.sources.warehouse import INCREMENTAL, Output, open_warehouse

REJECTED_LINES = "rejected_purchase_line"


def merge_purchase_lines(
    table: StoredTable, rejected_table: StoredTable, feed: DataFrame
) -> DataFrame:
    """Upsert valid purchase lines into ``table`` and write invalid ones to ``rejected_table``.

    For each event, the line with the highest ID replaces the entire row. The table stores that ID,
    so replayed or out-of-order batches cannot overwrite newer data. Returns each changed
    ``event_id`` with its ``origin`` (inserted or replaced).
    """
    lines = materialize(validate_lines(feed.filter(col("table_name") == PURCHASES)))
    insert_new(rejected_table, select_destination_rows(lines, QUARANTINE), ["line_id"])

    changes = materialize(get_latest_corrections(table.read(), lines, PURCHASES))
    upsert(table, changes.drop("origin"), ["event_id"])
    return changes.select("event_id", "origin")


def purchase_upsert(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge the feed into the purchase table and return all purchases with their ``origin``.

    The first run initializes the table with deduplicated source purchases, partitioned by day.
    """
    warehouse = open_warehouse(spark, output)
    table = warehouse.table(INCREMENTAL, PURCHASES, partition_by=EVENT_DAY)
    if not table.exists():
        table.replace(build_initial_rows(read_validated(spark, source, PURCHASES)))
    rejected_table = warehouse.table(
        INCREMENTAL, REJECTED_LINES, partition_by=LANDED_DAY
    )
    changes = merge_purchase_lines(
        table, rejected_table, read_validated(spark, source, FEED)
    )
    return (
        table.read()
        .select("event_id", "user_id", "event_timestamp", "usd_cost", "validated")
        .join(changes, "event_id", "left")
        .fillna({"origin": "kept"})
    )
