"""Refresh the fact table incrementally by rebuilding only the sessions affected by new events."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from keelson.functions.dates import before, get_reporting_day, utc_date
from keelson.functions.keys import content_hash, key_or_surrogate
from keelson.functions.money import sum_amount
from keelson.operators.arrivals import (
    day_checksums,
    find_missing_rows,
    on_days,
    read_by_keys,
)
from keelson.operators.broadcasts import KeySet
from keelson.operators.events import union_by_name
from keelson.plans.layers.star import (
    DIMENSIONS,
    FACT,
    FACT_DAY,
    FACT_SOURCES,
    build_fact,
    read_as_warehouse_tables,
    join_wide_fact,
)
from keelson.session import run_concurrently
from keelson.sources.inputs import Source
from keelson.sources.schemas import SESSIONS
from keelson.sources.scratch import Scratch
from keelson.sources.tables import StoredTable
from keelson.sources.warehouse import (
    BI,
    FACT_EVENTS,
    INDEXES,
    Output,
    Warehouse,
    open_warehouse,
)


def refresh_fact(
    warehouse: Warehouse, layer: str, refresh_keys: DataFrame
) -> StoredTable:
    """Rebuild the fact rows for ``refresh_keys`` (see ``get_refresh_keys``) from ``layer``.

    All rows for a key are rebuilt together, so the refresh is idempotent. Only the event files and
    fact partitions containing those keys are read; unaffected fact rows are not shuffled.
    """
    fact = warehouse.table(BI, FACT, partition_by=FACT_DAY)
    with Scratch(warehouse.spark) as scratch:
        affected_keys = KeySet(scratch.stage(refresh_keys))

        def stage_affected_events(name: str) -> DataFrame:
            index = warehouse.table(INDEXES, f"{layer}_{name}")
            df = read_by_keys(
                warehouse.table(layer, name), index, _refresh_key(name), affected_keys
            )
            return scratch.stage(
                affected_keys.matching(df.select("*", _refresh_key(name))).drop("_unit")
            )

        events = dict(
            zip(
                FACT_SOURCES,
                run_concurrently(fact.spark, stage_affected_events, FACT_SOURCES),
            )
        )
        affected_days = fact.partitions_of(
            events[SESSIONS].withColumn(FACT_DAY, utc_date())
        )
        unchanged_rows = affected_keys.others(
            fact.read(affected_days).select("*", _fact_refresh_key())
        ).drop("_unit")
        return fact.replace(
            join_wide_fact(events), affected_days, unmoved=unchanged_rows
        )


def get_refresh_keys(new_events: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct refresh keys of new events from the four fact source tables."""
    return (
        union_by_name(df.select(_refresh_key(name)) for name, df in new_events.items())
        .dropna()
        .distinct()
    )


def fact_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Apply all missing events to the fact table and return totals by session day.

    ``source`` may contain the full history or only the latest events. Event times do not matter
    because the job stores the events it has applied. If the fact table does not exist, it is first
    built from events before ``as_of`` or with a null timestamp. If another job has written to it
    since the last run, it is reconciled in full once, and must not contain sessions whose events
    this job never received.
    """
    warehouse = open_warehouse(spark, output)
    incoming = read_as_warehouse_tables(spark, source, *FACT_SOURCES)
    if not warehouse.table(BI, FACT).exists():
        is_backlog = before(get_reporting_day(as_of)) | isnull("event_timestamp")
        _append_new_events(
            warehouse, {name: df.filter(is_backlog) for name, df in incoming.items()}
        )
        build_fact(warehouse, warehouse.layer(FACT_EVENTS, FACT_SOURCES))
        _mark_events_applied(warehouse)
    _append_new_events(warehouse, incoming)
    fact = refresh_fact(warehouse, FACT_EVENTS, _get_pending_refresh_keys(warehouse))
    _mark_events_applied(warehouse)
    return (
        fact.read()
        .groupBy(FACT_DAY)
        .agg(
            count("*").alias("fact_rows"),
            count("multiplayer_event_id").alias("battle_rows"),
            count("in_app_event_id").alias("purchase_rows"),
            count("ship_trans_event_id").alias("ship_rows"),
            sum_amount("in_app_usd_cost").alias("revenue"),
        )
    )


def _append_new_events(warehouse: Warehouse, incoming: Mapping[str, DataFrame]) -> None:
    """Append incoming events that are not yet stored, skipping days with a known checksum."""

    def ingest_table(name: str) -> None:
        table = warehouse.table(FACT_EVENTS, name)
        checkpoints = table.folder / "_offers"
        known_checksums = checkpoints.last_record() or []
        new_checksums = day_checksums(incoming[name], "event_timestamp") - set(
            map(tuple, known_checksums)
        )
        is_changed_day = on_days({day for day, _ in new_checksums}, "event_timestamp")
        if not table.exists():
            table.append(incoming[name])
        elif new_checksums:
            table.append(
                find_missing_rows(
                    incoming[name].filter(is_changed_day),
                    table.read().filter(is_changed_day),
                )
            )
        checkpoints.add_last_record([*known_checksums, *new_checksums])

    run_concurrently(warehouse.spark, ingest_table, FACT_SOURCES)


def _mark_events_applied(warehouse: Warehouse) -> None:
    """Record that the current version of the fact table includes all stored events."""
    write_ids = {
        name: warehouse.table(FACT_EVENTS, name).last_write() for name in FACT_SOURCES
    }
    write_ids[FACT] = warehouse.table(BI, FACT).current().write_id
    (warehouse.root / FACT_EVENTS / "_applied").add_last_record(write_ids)


def _get_pending_refresh_keys(warehouse: Warehouse) -> DataFrame:
    fact = warehouse.table(BI, FACT)
    checkpoint = (warehouse.root / FACT_EVENTS / "_applied").last_record() or {}
    if checkpoint.get(FACT) == fact.current().write_id:
        tables = {name: warehouse.table(FACT_EVENTS, name) for name in FACT_SOURCES}
        return get_refresh_keys(
            {name: table.read_after(checkpoint[name]) for name, table in tables.items()}
        )
    return _find_changed_refresh_keys(
        fact.read(), join_wide_fact(warehouse.layer(FACT_EVENTS, FACT_SOURCES))
    )


def _find_changed_refresh_keys(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the refresh keys whose event ID checksums differ between two fact tables."""
    row_hash = content_hash(
        DIMENSIONS[name].column("event_id") for name in FACT_SOURCES
    )
    sides = {"stored": stored, "expected": expected}
    checksums = (
        union_by_name(
            df.select(_fact_refresh_key(), row_hash.alias(side))
            for side, df in sides.items()
        )
        .groupBy("_unit")
        .agg(*(F.sum(col(side).cast("decimal(28,0)")).alias(side) for side in sides))
    )
    mismatches = Scratch(stored.sparkSession).stage(
        checksums.filter("stored IS DISTINCT FROM expected")
    )
    if not mismatches.filter("expected IS NULL").isEmpty():
        raise ValueError(
            "The fact has sessions that this job was never given; give it all events"
        )
    return mismatches.select("_unit")


def _refresh_key(table_name: str) -> Column:
    """Build the refresh key: the join key, or a surrogate for each session start without one."""
    key = key_or_surrogate(col("join_key"), "event_id")
    return (key if table_name == SESSIONS else when(isnotnull("join_key"), key)).alias(
        "_unit"
    )


def _fact_refresh_key() -> Column:
    return key_or_surrogate(col("session_android_join_key"), "session_event_id").alias(
        "_unit"
    )
