"""Deduplicated warehouse tables, with reloaded rows and client retries removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, struct

from keelson.functions.columns import only_if
from keelson.operators.events import union_by_name
from keelson.plans.layers.slim import select_warehouse_columns
from keelson.session import run_concurrently
from keelson.sources.inputs import Source, read_all_validated
from keelson.sources.scratch import Scratch
from keelson.sources.warehouse import DEDUPLICATED, Output, open_warehouse


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the first received row of each event, with the number of ``copies`` received.

    A retry has the same ``event_uuid`` and a new ``event_id``; a reloaded row duplicates both.
    Without a UUID, only reloads can be detected. Uses an aggregate rather than a window so that
    partial aggregation reduces a retry storm to one row per task before the shuffle.
    """
    first_events = events.groupBy(
        "event_uuid", only_if("event_uuid IS NULL", "event_id")
    ).agg(min_by(struct("*"), "event_id").alias("first"), count("*").alias("copies"))
    return first_events.select("first.*", "copies")


def event_tables_dedup(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Overwrite the six deduplicated tables and return the retained events with their copy counts.

    The tables have the same schemas as those in the warehouse layer.
    """
    scratch = Scratch(spark)
    events = read_all_validated(spark, source)

    def stage_deduplicated(name: str) -> DataFrame:
        return scratch.stage(
            deduplicate_events(
                select_warehouse_columns(events[name], name, also=["event_uuid"])
            )
        )

    deduplicated = dict(
        zip(events, run_concurrently(spark, stage_deduplicated, events))
    )
    tables = {
        name: select_warehouse_columns(df, name) for name, df in deduplicated.items()
    }
    open_warehouse(spark, output).store_all(DEDUPLICATED, tables)
    return union_by_name(
        df.select(
            lit(name).alias("table_name"),
            col("event_id").cast("string"),
            "event_uuid",
            "user_id",
            "event_timestamp",
            "copies",
        )
        for name, df in deduplicated.items()
    )
