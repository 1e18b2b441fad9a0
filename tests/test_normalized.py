"""Normalizing the wide event tables is lossless."""

import pytest

from keelson.plans import normalized
from keelson.plans.normalized.normal_form import ENTITIES, denormalize_events
from keelson.sources.schemas import (
    BATTLES,
    EVENT_TABLES,
    SHIP_TRANSACTIONS,
    get_tables_with_column,
)
from keelson.sources.warehouse import NORMALIZED, Warehouse
from tests.support import (
    assert_matches_sql,
    parse_utc,
    query_duckdb,
    collect_sorted,
    write_source,
)

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def normal_form(spark, odd_source, tmp_path_factory):
    """Run the normalization job and return its summary rows and output tables."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("normal_form"))
    summary_rows = normalized.warehouse_normal_form(
        spark, odd_source, warehouse
    ).collect()
    return summary_rows, warehouse.layer(NORMALIZED)


@pytest.mark.parametrize("name", EVENT_TABLES)
def test_denormalization_restores_distinct_events(normal_form, odd_source, name):
    _, tables = normal_form

    assert_matches_sql(
        denormalize_events(tables, name), f"SELECT DISTINCT * FROM {name}", odd_source
    )


def test_every_table_has_unique_primary_key(normal_form):
    summary_rows, tables = normal_form

    assert {row.table_name for row in summary_rows} == tables.keys()
    for name, primary_key, column_count, row_count in summary_rows:
        keys = collect_sorted(tables[name].select(*primary_key.split(",")))
        assert len(set(keys)) == len(keys) == row_count
        assert len(tables[name].columns) == column_count


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_entity_table_has_all_ids_and_event_tables_omit_its_attributes(
    normal_form, odd_source, entity
):
    _, tables = normal_form
    ids_sql = " UNION ALL ".join(
        f"SELECT {entity.key} FROM {name}"
        for name in get_tables_with_column(entity.key)
    )

    assert collect_sorted(tables[entity.name].select(entity.key)) == query_duckdb(
        odd_source, f"SELECT DISTINCT * FROM ({ids_sql}) WHERE {entity.key} IS NOT NULL"
    )
    for name in get_tables_with_column(entity.key):
        assert not set(entity.attributes) & set(tables[name].columns)


def test_entity_uses_latest_non_null_value_per_attribute(spark, tmp_path, warehouse):
    older_event = {
        "ship_id": "s",
        "ship_name": "Tern",
        "ship_tier": 3,
        "event_timestamp": parse_utc("2024-01-01"),
    }
    newer_event = {
        "ship_id": "s",
        "ship_name": "Skua",
        "event_timestamp": parse_utc("2024-01-15"),
    }
    source = write_source(
        tmp_path,
        {BATTLES: [older_event, older_event], SHIP_TRANSACTIONS: [newer_event]},
    )

    normalized.warehouse_normal_form(spark, source, warehouse)

    ships_df = warehouse.table(NORMALIZED, "ship").read()
    assert collect_sorted(ships_df.select("ship_id", "ship_name", "ship_tier")) == [
        ("s", "Skua", 3)
    ]


def test_battle_events_are_split_into_player_and_unassigned_tables(
    spark, odd_source, warehouse
):
    normalized.battle_normalize(spark, odd_source, warehouse)

    tables = warehouse.layer(NORMALIZED)
    for name, predicate in {
        "battle_player": "IS NOT NULL",
        "battle_unassigned": "IS NULL",
    }.items():
        columns = ", ".join(tables[name].columns)
        expected_sql = f"SELECT DISTINCT {columns} FROM {BATTLES} WHERE multiplayer_battle_id {predicate}"
        assert_matches_sql(tables[name], expected_sql, odd_source)
