"""Load battles incrementally, adding late rows to their event date partitions without a rebuild."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from keelson.functions.dates import (
    before,
    between_days,
    on_or_after,
    get_reporting_day,
    utc_date,
)
from keelson.functions.keys import join_key
from keelson.operators.arrivals import day_checksums, on_days
from keelson.operators.events import deduplicate_events
from keelson.operators.merge import insert_new
from keelson.sources.inputs import Source, read_validated
from keelson.sources.schemas import BATTLES, COLLECTED_AT
from keelson.sources.tables import StoredTable
from keelson.sources.warehouse import INCREMENTAL, Output, open_warehouse


def load_battles(
    table: StoredTable, battles: DataFrame, min_run_number: int = 1
) -> None:
    """Insert new battles into their event date partitions, tagged with the next run number.

    Each run's checkpoint holds a checksum for every arrival date loaded so far. Unchanged dates are
    skipped, and no run is recorded if nothing changed. Only the IDs in the affected partitions of
    ``table`` are read, and no files are rewritten. Retrying a run that was interrupted just before
    its checkpoint inserts nothing.
    """
    checkpoints = table.folder / "_loads"
    last_checkpoint = checkpoints.last_record() or {"run": 0, "arrivals": []}
    new_checksums = day_checksums(battles, COLLECTED_AT) - set(
        map(tuple, last_checkpoint["arrivals"])
    )
    if table.exists() and not new_checksums:
        return
    run_number = max(last_checkpoint["run"] + 1, min_run_number)
    batch = battles.filter(on_days({day for day, _ in new_checksums}, COLLECTED_AT))
    deduplicated = deduplicate_events(batch).select(
        "*",
        join_key(),
        lit(run_number).alias("load_run"),
        utc_date().alias("event_date"),
    )
    insert_new(table, deduplicated, ["event_id"])
    checkpoints.add_last_record(
        {"run": run_number, "arrivals": [*last_checkpoint["arrivals"], *new_checksums]}
    )


def battle_incremental_load(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load in up to three runs by arrival date: the backlog, the day before ``as_of``, the rest.

    ``source`` may contain the full history or only the latest battles. Returns, per event date, the
    row count, the number of late-arriving rows, and the last run that inserted any rows.
    """
    as_of = get_reporting_day(as_of)
    battles = read_validated(spark, source, BATTLES)
    table = open_warehouse(spark, output).table(
        INCREMENTAL, BATTLES, partition_by="event_date"
    )
    previous_day = as_of - timedelta(1)
    arrival_filters = [
        before(previous_day, COLLECTED_AT) | isnull(COLLECTED_AT),
        between_days(previous_day, previous_day, COLLECTED_AT),
        on_or_after(as_of, COLLECTED_AT),
    ]
    for run_number, arrival_filter in enumerate(arrival_filters, start=1):
        load_battles(table, battles.filter(arrival_filter), run_number)
    return (
        table.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_if(utc_date(COLLECTED_AT) > col("event_date")).alias("late_rows"),
            F.max("load_run").alias("last_run"),
        )
    )
