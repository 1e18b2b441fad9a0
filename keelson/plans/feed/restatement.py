"""Restate daily metrics for late-arriving and corrected events, and log the changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from keelson.functions.columns import flag_column, only_if
from keelson.functions.money import TOTAL_TYPE, sum_amount_or_zero
from keelson.operators.arrivals import compute_batch_id
from keelson.operators.broadcasts import KeySet
from keelson.operators.events import union_by_name
from keelson.operators.merge import insert_new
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
from keelson.session import run_concurrently
from keelson.sources.inputs import Source, read_validated
from keelson.sources.schemas import BATTLES, FEED, PURCHASES, REGISTRATIONS, SESSIONS
from keelson.sources.scratch import Scratch
from keelson.sources.tables import StoredTable
from keelson.sources.warehouse import RESTATED, Output, open_warehouse

DAILY_METRICS = "daily_figure"
RESTATEMENT_LOG = "restatement_log"
METRIC_SOURCES = (SESSIONS, REGISTRATIONS, BATTLES, PURCHASES)


def compute_daily_metrics(events: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``value`` of each ``measure`` per event day. Events must be deduplicated."""
    columns_by_table = {
        SESSIONS: ["user_id", flag_column("session"), "user_is_spender"],
        REGISTRATIONS: ["user_id", flag_column("registration")],
        BATTLES: [flag_column("battle")],
        PURCHASES: [flag_column("purchase"), "usd_cost"],
    }
    daily_user_activity = (
        union_by_name(
            events[name].select(EVENT_DAY, *columns)
            for name, columns in columns_by_table.items()
        )
        .dropna(subset=[EVENT_DAY])
        .groupBy(EVENT_DAY, "user_id")
        .agg(
            *(bool_or(flag).alias(flag) for flag in ("session", "registration")),
            bool_or("user_is_spender").alias("user_is_spender"),
            *(count(flag).alias(flag) for flag in ("battle", "purchase")),
            F.sum("usd_cost").alias("usd_cost"),
        )
    )
    measures = {
        "active_users": count(only_if("session", "user_id")),
        "spenders": count(only_if("user_is_spender", "user_id")),
        "registrations": count(only_if("registration", "user_id")),
        "battle_entries": F.sum("battle"),
        "purchases": F.sum("purchase"),
        "revenue": sum_amount_or_zero("usd_cost"),
    }
    return (
        daily_user_activity.groupBy(EVENT_DAY)
        .agg(*(value.cast(TOTAL_TYPE).alias(name) for name, value in measures.items()))
        .unpivot(EVENT_DAY, list(measures), "measure", "value")
    )


def kpi_restatement(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge the feed into the stored events, restate the affected days, and return the changes.

    The first run stores the source events and their metrics. The log is written first, then the
    metrics, then the events. This order lets a rerun complete an interrupted run, and makes replays
    idempotent: a replayed batch changes nothing and returns the changes it originally made.
    """
    warehouse = open_warehouse(spark, output)
    feed = read_validated(spark, source, FEED)
    metrics = warehouse.table(RESTATED, DAILY_METRICS, EVENT_DAY)
    log = warehouse.table(RESTATED, RESTATEMENT_LOG)

    def get_or_create_table(name: str) -> StoredTable:
        table = warehouse.table(RESTATED, name, EVENT_DAY)
        if not table.exists():
            table.replace(build_initial_rows(read_validated(spark, source, name)))
        return table

    tables = dict(
        zip(
            METRIC_SOURCES, run_concurrently(spark, get_or_create_table, METRIC_SOURCES)
        )
    )
    if not metrics.exists():
        metrics.replace(
            compute_daily_metrics(
                {name: table.read() for name, table in tables.items()}
            )
        )

    batch_id = compute_batch_id({FEED: feed})
    with Scratch(spark) as scratch:
        lines = scratch.stage(validate_lines(feed), "destination")
        quarantine = warehouse.table(RESTATED, QUARANTINE, LANDED_DAY)
        insert_new(quarantine, select_destination_rows(lines, QUARANTINE), ["line_id"])

        def prepare_merge(name: str) -> _PendingMerge:
            corrections = get_latest_corrections(tables[name].read(), lines, name).drop(
                "origin"
            )
            return _PendingMerge(tables[name], scratch.stage(corrections))

        merges = run_concurrently(spark, prepare_merge, METRIC_SOURCES)
        affected_days = set().union(*(merge.days for merge in merges))
        merged = {
            name: merge.result(affected_days)
            for name, merge in zip(METRIC_SOURCES, merges)
        }
        restated = scratch.stage(compute_daily_metrics(merged))
        changes = _diff_metrics(metrics.read(affected_days), restated)
        log.append(changes.withColumn("delivery", lit(batch_id)), batch_id)
        metrics.replace(restated, affected_days, batch_id)
        run_concurrently(spark, lambda merge: merge.apply(batch_id), merges)
    return log.read().filter(col("delivery") == batch_id).drop("delivery")


class _PendingMerge:
    """A staged upsert. ``days`` holds both the old and new partitions of the upserted rows."""

    def __init__(self, table: StoredTable, rows: DataFrame):
        self._table = table
        self._rows = rows
        self._ids = KeySet(rows.select("event_id"))
        self.days = table.partitions_of(
            rows.unionByName(self._ids.matching(table.read()))
        )

    def result(self, days: set[str]) -> DataFrame:
        """Return the post-merge rows for ``days``, which must include ``self.days``."""
        return self._rows.unionByName(self._ids.others(self._table.read(days)))

    def apply(self, batch_id: str) -> None:
        unchanged_rows = self._ids.others(self._table.read(self.days))
        self._table.replace(self._rows, self.days, batch_id, unmoved=unchanged_rows)


def _diff_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    snapshots = {"value_before": before, "value_after": after}
    return (
        union_by_name(
            df.withColumnRenamed("value", name) for name, df in snapshots.items()
        )
        .groupBy(EVENT_DAY, "measure")
        .agg(*(sum_amount_or_zero(name).alias(name) for name in snapshots))
        .withColumn(
            "difference", (col("value_after") - col("value_before")).cast(TOTAL_TYPE)
        )
        .filter("difference != 0")
    )
