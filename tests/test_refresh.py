"""The daily refresh: its order, its failures and restarts, and the views that it publishes."""

from datetime import date

import pytest

from keelson.definitions import get_reference_sql
from keelson.plans import kpis, layers, quality
from keelson.plans.layers.from_stored import build_layer
from keelson.plans.layers.refresh import RefreshError, get_completed_stages
from keelson.plans.layers.star import FACT
from keelson.sources.inputs import SchemaError, read_table
from keelson.sources.schemas import BATTLES, EVENT_TABLES, WAREHOUSE_COLUMNS
from keelson.sources.warehouse import BI, RAW, WAREHOUSE, Warehouse
from tests.support import (
    assert_matches_reference_sql,
    run_with_write_failure,
    list_data_files,
    collect_sorted,
)

pytestmark = pytest.mark.concurrent

PERIODS = ("daily", "weekly", "monthly")
# For each family of views, the job with the same figures, and the names that dashboards read.
PERIOD_VIEWS = {
    "active_users_{0}": (kpis.active_users, "active_user_count"),
    "new_users_{0}": (kpis.new_users, "new_user_count"),
    "revenue_{0}": (kpis.fact_revenue, "revenue_{0}"),
    "spenders_{0}": (kpis.spenders, "spenders_{0}"),
    "arpu_{0}": (kpis.arpu, "active_users_{0}, revenue_{0}, arpu_{0}"),
    "arrpu_{0}": (kpis.arrpu, "spenders_{0}, revenue_{0}, arrpu_{0}"),
    "{0}_rev_per_user": (kpis.period_rev_per_user, "session_user_id, {0}_rev_per_user"),
}
NON_PERIOD_VIEWS = (
    kpis.seven_day_conversion_rate,
    kpis.user_ship_table,
    kpis.daily_ship_table,
    kpis.battle_amount_reg_to_purchase,
    kpis.login_amount_reg_to_purchase,
    kpis.day_amount_reg_to_purchase,
    kpis.average_rev_per_user,
    kpis.battle_participation_active,
)


def get_expected_view_sql():
    """The plain SQL for each view's rows: a job's definition, or one period of it."""

    def part(job, column, value, names):
        rows = f"SELECT * EXCLUDE ({column}) FROM ({get_reference_sql(job)}) WHERE {column} = {value!r}"
        return f"SELECT * FROM ({rows}) renamed({names})"

    views = {job.__name__: get_reference_sql(job) for job in NON_PERIOD_VIEWS}
    for name, (job, names) in PERIOD_VIEWS.items():
        for period in PERIODS:
            views[name.format(period)] = part(
                job, "period", period, names.format(period)
            )
    for word, days in {"one": 1, "three": 3, "seven": 7}.items():
        name = f"{word}_day_retention_rate"
        names = f"new_user_count, multiplayer_user_count, {name}"
        views[name] = part(kpis.retention_rates, "days", days, names)
    for days in (1, 3, 7, 14):
        name = f"new_user_battle_count_{days}_day"
        names = "session_user_id, battle_participation_count"
        views[name] = part(kpis.new_user_battle_count, "days", days, names)
    return views


@pytest.fixture(scope="module")
def refreshed(spark, sample_source, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("refreshed"))
    layers.daily_refresh(spark, sample_source, warehouse)
    return warehouse


def test_layer_is_not_built_from_an_incomplete_one(spark, odd_source, warehouse):
    with pytest.raises(FileNotFoundError, match="raw/session_started"):
        build_layer(warehouse, WAREHOUSE)
    layers.warehouse_layer_build(spark, odd_source, warehouse)
    battles = warehouse.table(WAREHOUSE, BATTLES)
    battles.replace(battles.read().drop("map_id"))

    with pytest.raises(SchemaError, match="map_id is missing"):
        build_layer(warehouse, BI)

    assert warehouse.root.names() == [WAREHOUSE]


@pytest.mark.parametrize("name", EVENT_TABLES)
def test_layers_hold_the_events_unchanged(spark, refreshed, sample_source, name):
    events = read_table(spark, sample_source, name)
    raw, slim = (
        spark.table(f"{refreshed.namespace(layer)}.{name}")
        for layer in (RAW, WAREHOUSE)
    )

    def in_order(rows):
        return rows.toArrow().sort_by("event_id")

    assert in_order(raw.drop("join_key")) == in_order(events)
    assert in_order(slim) == in_order(raw.select(*WAREHOUSE_COLUMNS[name], "join_key"))


def test_stored_layer_is_a_source_for_jobs(spark, refreshed, sample_source):
    result = kpis.general_kpis(spark, refreshed.layer(WAREHOUSE))

    assert_matches_reference_sql(result, kpis.general_kpis, sample_source)


def test_failed_step_stops_the_refresh_and_a_restart_carries_on(
    spark, sample_source, warehouse
):
    failure = run_with_write_failure(
        layers.daily_refresh, sample_source, warehouse, on_writing=FACT
    )

    assert isinstance(failure, RefreshError)
    assert f"Step fact failed; resume with run id {warehouse.run_id}" in str(failure)
    assert not warehouse.table(BI, FACT).exists()
    assert not spark.catalog.databaseExists(warehouse.namespace(BI))

    finished_files = list_data_files(warehouse.root.path)
    unfinished = warehouse.table(BI, FACT).data / f"write={warehouse.run_id}-unfinished"
    spark.range(1).write.parquet(unfinished.path)
    resumed = Warehouse(spark, warehouse.root.path, run_id=warehouse.run_id)
    sizes = layers.daily_refresh(spark, "no longer needed", resumed)

    assert_matches_reference_sql(sizes, layers.daily_refresh, sample_source)
    assert get_completed_stages(resumed) == {
        "raw": 1,
        "warehouse": 1,
        "bi": 2,
        "kpi": 2,
    }
    fact_files = list_data_files(resumed.table(BI, FACT).folder.path)
    assert list_data_files(warehouse.root.path) - fact_files == finished_files
    assert not list_data_files(unfinished.path)


def test_next_run_replaces_the_tables_and_views(
    spark, sample_source, empty_source, warehouse
):
    layers.daily_refresh(spark, sample_source, warehouse)

    sizes = layers.daily_refresh(spark, empty_source, warehouse.root.path)

    assert {row.row_count for row in sizes.collect()} == {0}
    assert collect_sorted(spark.table(f"{warehouse.namespace(BI)}.arpu_weekly")) == [
        (0, None, None)
    ]


def test_reconciliation_finds_altered_and_doubled_rows(spark, odd_source, warehouse):
    quality.layer_reconciliation(spark, odd_source, warehouse)
    battles = warehouse.table(RAW, BATTLES)
    logins = warehouse.table(BI, "d_login")
    battles.replace(battles.read().fillna({"map_name": ""}))
    logins.append(logins.read())
    fact = warehouse.table(BI, FACT)
    fact.replace(fact.read().fillna({"in_app_platform": ""}))

    report = quality.layer_reconciliation(spark, odd_source, warehouse).filter(
        "NOT matches"
    )

    found = collect_sorted(
        report.selectExpr("layer", "table_name", "stored_rows / source_rows")
    )
    assert found == [(BI, "d_login", 2), (BI, FACT, 1), (RAW, BATTLES, 1)]


def test_run_id_is_not_reused_for_another_day(spark, sample_source, refreshed):
    with pytest.raises(ValueError, match="for another job or day"):
        layers.daily_refresh(spark, sample_source, refreshed, as_of=date(2024, 1, 31))


def test_unknown_step_is_refused(spark, empty_source):
    with pytest.raises(ValueError, match="No step 'facts'"):
        layers.daily_refresh_resume(spark, empty_source, stop_before="facts")
