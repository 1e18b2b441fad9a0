"""Append a daily batch to all layers, as an alternative to the daily refresh's full rebuild."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from keelson.functions.dates import get_configured_day, on_or_after, get_reporting_day
from keelson.operators.arrivals import compute_batch_id
from keelson.operators.broadcasts import AffectedKeys
from keelson.operators.events import union_by_name
from keelson.operators.merge import merge_aggregates
from keelson.plans.incremental.fact import refresh_fact, get_refresh_keys
from keelson.plans.layers.raw import with_join_key
from keelson.plans.layers.refresh import publish_to_catalog, run_steps, count_table_rows
from keelson.plans.layers.slim import (
    USERS,
    latest_sessions,
    select_warehouse_columns,
    find_unregistered_users,
)
from keelson.plans.layers.star import (
    FACT,
    FACT_SOURCES,
    to_dimensions,
    build_dimensions,
    build_fact,
)
from keelson.session import run_concurrently
from keelson.sources.inputs import Source, read_all_validated
from keelson.sources.schemas import REGISTRATIONS, SESSIONS
from keelson.sources.warehouse import (
    BI,
    INDEXES,
    RAW,
    WAREHOUSE,
    Output,
    Warehouse,
    open_warehouse,
)


def daily_append(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Append the batch of new events in ``source`` to all layers and return row counts per table.

    The result matches running ``daily_refresh`` over all batches so far, but stored events are not
    rewritten and only the affected sessions and users are rebuilt. A batch is identified by its
    content, so resubmitting it is idempotent and resumes the load if it was interrupted.

    A warehouse's first batch is usually the full history. Its events before ``as_of`` are loaded
    first as a backlog, then the remaining events are appended.
    """
    warehouse = open_warehouse(spark, output)
    events = read_all_validated(spark, source)
    batch_id = compute_batch_id(events)
    batch_log = warehouse.root / "_deliveries"
    if not batch_log.has(f"{batch_id}.json"):
        backlog_end = None if warehouse.tables(RAW) else str(get_reporting_day(as_of))
        batch_log.add_record(f"{batch_id}.json", {"backlog_end": backlog_end})

    phase_filters = {"delivery": lit(True)}
    if backlog_end := batch_log.read_record(f"{batch_id}.json")["backlog_end"]:
        is_new = on_or_after(date.fromisoformat(backlog_end))
        phase_filters = {
            "backlog": ~is_new | isnull("event_timestamp"),
            "delivery": is_new,
        }
    for phase, predicate in phase_filters.items():
        tables = {table: df.filter(predicate) for table, df in events.items()}
        _append_delivery(warehouse.as_run(f"{phase}_{batch_id}"), tables)
    publish_to_catalog(warehouse, get_configured_day(as_of))
    return count_table_rows(warehouse)


def _append_delivery(warehouse: Warehouse, events: Mapping[str, DataFrame]) -> None:
    raw = {name: with_join_key(df) for name, df in events.items()}
    projected = {name: select_warehouse_columns(df, name) for name, df in raw.items()}
    steps = {
        "raw": lambda: _append_idempotent(warehouse, RAW, raw),
        "warehouse": lambda: _append_idempotent(warehouse, WAREHOUSE, projected),
        "dimensions": lambda: _append_idempotent(
            warehouse, BI, to_dimensions(projected)
        ),
        "users": lambda: _update_users(warehouse, projected),
        "fact": lambda: _update_fact(
            warehouse, {name: projected[name] for name in FACT_SOURCES}
        ),
    }
    run_steps(warehouse, steps)


def _append_idempotent(
    warehouse: Warehouse, layer: str, tables: Mapping[str, DataFrame]
) -> None:
    def append(name: str) -> None:
        table = warehouse.table(layer, name)
        if not table.has_rows_of_this_run():
            table.append(tables[name])

    run_concurrently(warehouse.spark, append, tables)


def _update_users(warehouse: Warehouse, new_events: Mapping[str, DataFrame]) -> None:
    """Recompute rows for users with a new session or registration, using their latest session."""
    users = warehouse.table(WAREHOUSE, USERS)
    latest = _get_latest_sessions(warehouse)
    registrations = warehouse.table(WAREHOUSE, REGISTRATIONS).read()
    unchanged_rows = None
    if users.exists():
        user_ids = union_by_name(
            new_events[name].select("user_id") for name in (SESSIONS, REGISTRATIONS)
        )
        affected_keys = AffectedKeys(user_ids, ["user_id"])
        latest = affected_keys.matching(latest)
        registrations = affected_keys.matching(registrations)
        unchanged_rows = affected_keys.others(users.read())
    users.replace(
        find_unregistered_users(latest, registrations), unmoved=unchanged_rows
    )
    build_dimensions(warehouse, {USERS: users.read()})


def _get_latest_sessions(warehouse: Warehouse) -> DataFrame:
    """Update and return the latest session per user, rescanning only after a table overwrite."""
    sessions = warehouse.table(WAREHOUSE, SESSIONS)
    index = warehouse.table(INDEXES, "latest_session")
    appended = sessions.read_after(index.current().batch)
    if appended is None:
        return index.replace(
            latest_sessions(sessions.read()), batch=sessions.last_write()
        ).read()
    updates = latest_sessions(appended)
    return merge_aggregates(
        index, updates, ["user_id"], latest_sessions, sessions.last_write()
    ).read()


def _update_fact(warehouse: Warehouse, new_events: Mapping[str, DataFrame]) -> None:
    if warehouse.table(BI, FACT).exists():
        refresh_fact(warehouse, WAREHOUSE, get_refresh_keys(new_events))
    else:
        build_fact(warehouse, warehouse.layer(WAREHOUSE, FACT_SOURCES))
