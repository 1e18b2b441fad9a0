"""Resumable daily refresh of the raw, warehouse, reporting and KPI layers, in that order."""

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from keelson.functions.columns import constant_map
from keelson.functions.dates import get_configured_day
from keelson.operators.counts import totals_by_layer
from keelson.operators.events import constant_rows, union_by_name
from keelson.plans.layers.raw import build_raw_layer
from keelson.plans.layers.slim import USERS, build_warehouse_layer
from keelson.plans.layers.star import (
    DIMENSIONS,
    FACT,
    FACT_SOURCES,
    build_dimensions,
    build_fact,
)
from keelson.plans.layers.views import build_kpi_layer
from keelson.session import run_concurrently
from keelson.sources.inputs import Source
from keelson.sources.schemas import EVENT_TABLES
from keelson.sources.warehouse import (
    BI,
    RAW,
    WAREHOUSE,
    Output,
    Warehouse,
    open_warehouse,
)

log = logging.getLogger(__name__)

KPI = "kpi"
LAYER_TABLES = {
    RAW: EVENT_TABLES,
    WAREHOUSE: (*EVENT_TABLES, USERS),
    BI: (*(dimension.name for dimension in DIMENSIONS.values()), FACT),
}
# The final step of each stage. The star schema is built in two steps so that a failure in the fact
# step, by far the slowest, does not require rebuilding the dimensions.
LAST_STEP = {RAW: "raw", WAREHOUSE: "warehouse", BI: "fact", KPI: "views"}


class RefreshError(RuntimeError):
    """Raised when a refresh step fails. The output of earlier steps is preserved."""


def run_refresh(
    warehouse: Warehouse,
    source: Source,
    as_of: date | None,
    stop_before: str | None = None,
) -> None:
    """Run or resume a refresh: rebuild the three layers from ``source`` and publish the views."""
    as_of = get_configured_day(as_of)
    steps = {
        "raw": lambda: build_raw_layer(warehouse, source),
        "warehouse": lambda: build_warehouse_layer(
            warehouse, warehouse.layer(RAW, EVENT_TABLES)
        ),
        "dimensions": lambda: build_dimensions(
            warehouse, warehouse.layer(WAREHOUSE, DIMENSIONS)
        ),
        "fact": lambda: build_fact(warehouse, warehouse.layer(WAREHOUSE, FACT_SOURCES)),
        "views": lambda: publish_to_catalog(warehouse, as_of),
    }
    run_steps(warehouse, steps, as_of, stop_before)


def run_steps(
    warehouse: Warehouse,
    steps: Mapping[str, Callable[[], object]],
    as_of: date | None = None,
    stop_before: str | None = None,
) -> None:
    """Execute ``steps`` in order, skipping those already completed in the current run.

    Completed steps are checkpointed under the run ID. Calling this again with the same ID, from
    any process, starts a new attempt that resumes from the last checkpoint. ``stop_before`` ends
    the attempt early, for example to inspect the dimensions before the expensive fact table build.
    """
    if stop_before is not None and stop_before not in steps:
        raise ValueError(f"No step {stop_before!r}; the steps are {', '.join(steps)}")
    checkpoints = warehouse.run_records()
    attempt = _begin_attempt(warehouse, {"steps": list(steps), "as_of": str(as_of)})
    for step, step_fn in steps.items():
        if step == stop_before:
            return
        if checkpoints.has(f"{step}.json"):
            log.warning(
                "Run %s has already built %s; skipping it", warehouse.run_id, step
            )
            continue
        log.info("Run %s, attempt %d: building %s", warehouse.run_id, attempt, step)
        try:
            step_fn()
        except Exception as error:
            raise RefreshError(
                f"Step {step} failed; resume with run id {warehouse.run_id}. {error}"
            ) from error
        checkpoints.add_record(f"{step}.json", {"attempt": attempt})
    _remove_temporary_folders(warehouse)


def publish_to_catalog(warehouse: Warehouse, as_of: date | None) -> None:
    """Register the tables of the three layers in the session catalog, then create the KPI views.

    No data is read or written, so this can also attach to a warehouse built by another session.
    """
    tables = [(layer, name) for layer, names in LAYER_TABLES.items() for name in names]
    run_concurrently(warehouse.spark, lambda table: warehouse.register(*table), tables)
    build_kpi_layer(warehouse, as_of)


def get_completed_stages(warehouse: Warehouse) -> dict[str, int]:
    """Map each completed stage of the current run to the attempt that completed it."""
    checkpoints = warehouse.run_records()
    return {
        stage: checkpoints.read_record(f"{step}.json")["attempt"]
        for stage, step in LAST_STEP.items()
        if checkpoints.has(f"{step}.json")
    }


def daily_refresh(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild all layers from ``source``, publish the KPI views, and count each table's rows."""
    warehouse = open_warehouse(spark, output)
    run_refresh(warehouse, source, as_of)
    return count_table_rows(warehouse)


def daily_refresh_resume(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
    stop_before: str = "fact",
) -> DataFrame:
    """Simulate a restart: stop a refresh early, then resume it using only its persisted state.

    Returns each stage's row count and the attempt that completed it.
    """
    initial_warehouse = open_warehouse(spark, output)
    run_refresh(initial_warehouse, source, as_of, stop_before)
    resumed_warehouse = Warehouse(
        spark,
        initial_warehouse.root.path,
        initial_warehouse.name,
        initial_warehouse.run_id,
    )
    run_refresh(resumed_warehouse, source, as_of)

    attempts = explode(constant_map(get_completed_stages(resumed_warehouse))).alias(
        "layer", "finished_in"
    )
    return (
        union_by_name(
            [constant_rows(spark, attempts), count_table_rows(resumed_warehouse)]
        )
        .groupBy(col("layer").alias("stage"))
        .agg(
            F.max("finished_in").alias("finished_in"),
            F.sum("row_count").alias("row_count"),
        )
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` of each table in the three layers."""
    tables = {
        (layer, name): df
        for layer, names in LAYER_TABLES.items()
        for name, df in warehouse.layer(layer, names).items()
    }
    return totals_by_layer(tables)


def _begin_attempt(warehouse: Warehouse, run_config: dict) -> int:
    """Record a new attempt and return its number. ``run_config`` must match across attempts."""
    attempts_dir = warehouse.run_records() / "attempts"
    attempt = len(attempts_dir.names()) + 1
    if attempt > 1 and attempts_dir.read_record("1.json") != run_config:
        raise ValueError(
            f"Run {warehouse.run_id} is for another job or day; start a new run"
        )
    attempts_dir.add_record(f"{attempt}.json", run_config)
    return attempt


def _remove_temporary_folders(warehouse: Warehouse) -> None:
    """Delete this run's output that no table references, such as files from a failed attempt."""
    for layer, names in LAYER_TABLES.items():
        for name in names:
            warehouse.table(layer, name).remove_superseded()
