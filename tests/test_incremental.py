"""Incremental loads are idempotent and produce the same tables as a full rebuild."""

from datetime import date, timedelta
from decimal import Decimal
from zlib import crc32

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from keelson.functions.dates import before
from keelson.plans import incremental, layers, marts, quality
from keelson.plans.incremental.battles import load_battles
from keelson.plans.incremental.player_state import merge_player_state
from keelson.plans.layers.deduplicate import deduplicate_events
from keelson.plans.layers.star import FACT, FACT_SOURCES
from keelson.sources.inputs import read_table
from keelson.sources.schemas import (
    BATTLES,
    EVENT_TABLES,
    PURCHASES,
    SESSIONS,
    WAREHOUSE_COLUMNS,
)
from keelson.sources.warehouse import (
    BI,
    DEDUPLICATED,
    INCREMENTAL,
    MARTS,
    WAREHOUSE,
    Warehouse,
)
from tests.odd_events import make_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    parse_utc,
    run_with_write_failure,
    list_data_files,
    collect_sorted,
    write_source,
)

pytestmark = pytest.mark.concurrent


def test_late_battles_are_loaded_once_without_rewriting_other_partitions(
    spark, tmp_path, warehouse
):
    table = warehouse.table(INCREMENTAL, BATTLES, "event_date")

    def load_batch(run_id, event_dates):
        rows = [
            {"event_id": event_id, "event_timestamp": day and parse_utc(day)}
            for event_id, day in event_dates.items()
        ]
        source = write_source(tmp_path / str(run_id), {BATTLES: rows})
        load_battles(table, read_table(spark, source, BATTLES), run_id)

    load_batch(1, {1: "2024-01-01", 2: "2024-01-02", 3: None})
    initial_files = list_data_files(table.folder.path)
    for run_id in (2, 2, 3):
        load_batch(run_id, {2: "2024-01-02", 3: None, 4: "2024-01-01"})

    assert collect_sorted(table.read().select("event_id", "load_run")) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    new_files = list_data_files(table.folder.path) - initial_files
    assert [file.parent.name for file in new_files] == ["event_date=2024-01-01"]


@pytest.fixture(scope="module")
def three_days():
    """Return three daily edge-case batches, each with late, null-timestamp and duplicate rows."""
    tables = make_edge_case_tables(seed=3)
    return [
        {
            name: [
                row
                for row in tables[name]
                if crc32(str(row["event_id"]).encode()) % 3 == day
            ]
            for name in EVENT_TABLES
        }
        for day in range(3)
    ]


@pytest.mark.parametrize("cumulative", [True, False])
@pytest.mark.parametrize(
    "job", [incremental.battle_incremental_load, incremental.fact_incremental_refresh]
)
def test_daily_incremental_loads_match_full_load(
    spark, three_days, tmp_path, job, cumulative
):
    warehouse = Warehouse(spark, tmp_path / "out")
    for day, batch in enumerate(three_days):
        cumulative_source = write_source(tmp_path / "all", batch)
        source = (
            cumulative_source
            if cumulative
            else write_source(tmp_path / str(day), batch)
        )
        result_df = job(
            spark, source, warehouse.root.path, date(2024, 1, 30) + timedelta(day)
        )

    assert collect_sorted(
        job(spark, cumulative_source, warehouse.root.path)
    ) == collect_sorted(result_df)
    if job is incremental.fact_incremental_refresh:
        assert_matches_reference_sql(
            warehouse.table(BI, FACT).read(), layers.star_fact, cumulative_source
        )
    else:
        battles_df = read_table(spark, cumulative_source, BATTLES).distinct()
        stored_df = (
            warehouse.table(INCREMENTAL, BATTLES).read().select(battles_df.columns)
        )
        assert collect_sorted(stored_df) == collect_sorted(battles_df)


def test_fact_includes_late_duplicate_purchase_after_write_failure(
    spark, tmp_path, warehouse
):
    event = {
        "user_id": "ann",
        "session_id": "s",
        "event_timestamp": parse_utc("2024-01-28"),
    }
    purchase = {**event, "event_id": "p", "usd_cost": Decimal("9.99")}
    job = incremental.fact_incremental_refresh
    source = str(tmp_path)
    job(
        spark,
        write_source(tmp_path, {SESSIONS: [event], PURCHASES: [purchase]}),
        warehouse,
    )

    run_with_write_failure(
        job,
        write_source(tmp_path, {PURCHASES: [purchase] * 2}),
        warehouse,
        on_writing=FACT,
    )

    assert job(spark, source, warehouse.root.path).first().revenue == Decimal("29.97")


def test_incremental_refresh_does_not_overwrite_fact_built_by_another_job(
    spark, odd_source, tmp_path, warehouse
):
    layers.star_fact(spark, odd_source, warehouse)

    with pytest.raises(ValueError, match="never given"):
        incremental.fact_incremental_refresh(
            spark, write_source(tmp_path, {}), warehouse
        )

    assert_matches_reference_sql(
        warehouse.table(BI, FACT).read(), layers.star_fact, odd_source
    )


def test_daily_append_does_not_scan_unaffected_partitions(spark, tmp_path, warehouse):
    def append_batch(day, user_id):
        event = {
            "user_id": user_id,
            "session_id": user_id,
            "event_timestamp": parse_utc(f"2024-02-0{day}"),
        }
        rows = [{**event, "event_id": day}]
        tables = {SESSIONS: rows, BATTLES: rows}
        incremental.daily_append(
            spark, write_source(tmp_path / str(day), tables), warehouse
        )
        return write_source(tmp_path / "all", tables)

    append_batch(1, "ann")
    table_paths = (
        warehouse.table(WAREHOUSE, name).folder.path for name in (SESSIONS, BATTLES)
    )
    unaffected_files = [file for path in table_paths for file in list_data_files(path)]
    append_batch(2, "bo")
    # Corrupt the row data so any scan fails. Keep the Parquet footers so row counts still work.
    for file in unaffected_files:
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(content[-footer_size:].rjust(len(content), b"\xff"))
        file.with_name(f".{file.name}.crc").unlink()

    cumulative_source = append_batch(3, "bo")

    for name, job in {
        FACT: layers.star_fact,
        "d_user_id": layers.user_dimension,
    }.items():
        assert_matches_reference_sql(
            warehouse.table(BI, name).read(), job, cumulative_source
        )


def test_fact_refresh_matches_rebuild_and_preserves_unaffected_partitions(
    spark, sample_source, warehouse
):
    before_cutoff_or_null = ~before(date(2024, 1, 30)).eqNullSafe(False)
    initial_tables = {
        name: read_table(spark, sample_source, name).filter(before_cutoff_or_null)
        for name in FACT_SOURCES
    }
    initial_files = set(layers.star_fact(spark, initial_tables, warehouse).inputFiles())

    for _ in range(2):
        incremental.fact_incremental_refresh(spark, sample_source, warehouse)
        fact_df = warehouse.table(BI, FACT).read()

        assert_matches_reference_sql(fact_df, layers.star_fact, sample_source)
        assert len(initial_files & set(fact_df.inputFiles())) > len(initial_files) / 2


def test_daily_append_matches_full_refresh(spark, sample_source, warehouse):
    events = {name: read_table(spark, sample_source, name) for name in EVENT_TABLES}
    is_late = pmod(xxhash64("event_id"), lit(4)) == 0
    initial_batch = {name: df.filter(~is_late) for name, df in events.items()}
    late_batch = {name: df.filter(is_late) for name, df in events.items()}
    incremental.daily_append(spark, initial_batch, warehouse.root.path)

    run_with_write_failure(
        incremental.daily_append, late_batch, warehouse, on_writing="d_login"
    )
    for day in (30, 31):
        table_sizes_df = incremental.daily_append(
            spark, late_batch, warehouse.root.path, date(2024, 1, day)
        )

    assert_matches_reference_sql(table_sizes_df, layers.daily_refresh, sample_source)
    for name, job in {
        FACT: layers.star_fact,
        "d_user_id": layers.user_dimension,
    }.items():
        stored_df = spark.table(f"{warehouse.namespace(BI)}.{name}")
        assert_matches_reference_sql(stored_df, job, sample_source)
    reconciliation_rows = quality.layer_reconciliation(
        spark, sample_source, warehouse
    ).collect()
    assert all(row.matches for row in reconciliation_rows)


def test_player_state_is_independent_of_batch_order(spark, odd_source, warehouse):
    sessions_df = read_table(spark, odd_source, SESSIONS)
    table = warehouse.table(INCREMENTAL, "player_state", "last_day")

    for batch_id in (2, 0, 1, 0):
        merge_player_state(table, sessions_df.filter(f"pmod(event_id, 3) = {batch_id}"))

    state_df = table.read().drop("last_event_id", "last_day")
    assert_matches_reference_sql(state_df, incremental.player_state_upsert, odd_source)


def test_rollup_overwrites_only_requested_date_range(
    spark, odd_source, empty_source, warehouse
):
    date_range = {"first_day": date(2024, 1, 17), "last_day": date(2024, 1, 27)}
    full_df = marts.user_day_rollup(spark, odd_source, warehouse)

    cleared_df = marts.user_day_rollup(spark, empty_source, warehouse, **date_range)
    backfilled_df = marts.user_day_rollup(spark, odd_source, warehouse, **date_range)

    assert collect_sorted(cleared_df) == collect_sorted(
        full_df.filter(~full_df.event_date.between(*date_range.values()))
    )
    assert_matches_reference_sql(backfilled_df, marts.user_day_rollup, odd_source)


def test_overlapping_backfills_produce_full_history(spark, odd_source, warehouse):
    for first_day, last_day in ((10, 30), (1, 20)):
        date_range = date(2024, 1, first_day), date(2024, 1, last_day)
        marts.kpi_history_backfill(spark, odd_source, warehouse, *date_range)

    history_df = warehouse.table(MARTS, "kpi_history").read()
    assert_matches_reference_sql(history_df, marts.kpi_history_backfill, odd_source)


def test_deduplication_is_idempotent(spark, odd_source):
    deduplicated_df = deduplicate_events(read_table(spark, odd_source, PURCHASES)).drop(
        "copies"
    )

    assert collect_sorted(
        deduplicate_events(deduplicated_df).drop("copies")
    ) == collect_sorted(deduplicated_df)


def test_deduplicated_tables_have_only_warehouse_columns(spark, odd_source, warehouse):
    layers.event_tables_dedup(spark, odd_source, warehouse)

    actual = {name: df.columns for name, df in warehouse.layer(DEDUPLICATED).items()}
    assert actual == {
        name: [*columns, "join_key"] for name, columns in WAREHOUSE_COLUMNS.items()
    }
