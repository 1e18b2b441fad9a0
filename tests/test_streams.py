"""Tests that streaming results are independent of batch boundaries, row order and restarts."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta

import pytest

from keelson import streaming
from keelson.functions.dates import utc_date
from keelson.sources.inputs import stream_table
from keelson.sources.schemas import BATTLES, LOGINS, REGISTRATIONS
from keelson.streaming.runner import Stream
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

# Maps each stream to a table that a micro-batch writes after, or alongside, its other tables.
FINAL_OUTPUT_TABLES = {
    streaming.stream_battle_ingest: "multiplayer_battle",
    streaming.stream_daily_active_users: "daily_active_users",
    streaming.stream_feed_to_raw: "raw_quarantine",
    streaming.stream_hourly_revenue: "hourly_revenue",
    streaming.stream_login_failure_alerts: "login_failure_alert",
    streaming.stream_payer_totals: "payer_totals",
    streaming.stream_play_periods: "play_period",
    streaming.stream_session_purchases: "session_purchase",
}


@pytest.fixture(scope="module")
def deliveries():
    """Split edge-case events into three out-of-order batches with cross-batch duplicates."""
    tables = make_edge_case_tables(seed=2)
    registrations = {REGISTRATIONS: tables.pop(REGISTRATIONS)}
    first_batch, *later_batches = (
        {name: rows[offset::3] for name, rows in tables.items()} for offset in range(3)
    )
    return [first_batch | registrations, *later_batches]


@pytest.mark.parametrize("job", FINAL_OUTPUT_TABLES)
def test_stream_recovers_from_mid_batch_failure(
    spark, deliveries, tmp_path, warehouse, job
):
    job(spark, write_source(tmp_path, deliveries[0]), warehouse)
    run_with_write_failure(
        job,
        write_source(tmp_path, deliveries[1]),
        warehouse,
        on_writing=FINAL_OUTPUT_TABLES[job],
    )

    result_df = job(spark, write_source(tmp_path, deliveries[2]), warehouse.root.path)

    assert not result_df.isEmpty()
    assert_matches_reference_sql(result_df, job, tmp_path)


def test_late_battle_merges_into_period_ending_days_later(spark, tmp_path, warehouse):
    timestamps = [
        parse_utc("2024-01-10 23:00") + timedelta(minutes=30 * i) for i in range(200)
    ]

    def ingest_battles(timestamps):
        battles = [
            {"event_id": int(ts.timestamp()), "user_id": "bot", "event_timestamp": ts}
            for ts in timestamps
        ]
        source = write_source(tmp_path, {BATTLES: battles})
        return collect_sorted(streaming.stream_play_periods(spark, source, warehouse))

    assert ingest_battles([timestamps[0], *timestamps[2:]]) == [
        ("bot", timestamps[0], timestamps[0], 1),
        ("bot", timestamps[2], timestamps[-1], 198),
    ]
    assert ingest_battles(timestamps[:2]) == [
        ("bot", timestamps[0], timestamps[-1], 200)
    ]


def test_login_failure_burst_spanning_midnight_is_detected_across_batches(
    spark, tmp_path, warehouse
):
    def ingest_failed_logins(timestamp, count):
        failed_login = {
            "user_id": "ann",
            "login_successful": False,
            "event_timestamp": parse_utc(timestamp),
        }
        source = write_source(tmp_path, {LOGINS: [failed_login] * count})
        return collect_sorted(
            streaming.stream_login_failure_alerts(spark, source, warehouse)
        )

    assert ingest_failed_logins("2024-01-29 23:57", 4) == []
    assert ingest_failed_logins("2024-01-30 00:04", 1) == [
        ("ann", parse_utc("2024-01-29 23:55"), 5, parse_utc("2024-01-30 00:04"))
    ]


def test_stream_handles_extreme_timestamps(spark, tmp_path, warehouse):
    for offset in range(2):
        epoch_micros = [10**18 + offset, -(10**17) + offset]
        battles = [{"user_id": "ann", "event_timestamp": ts} for ts in epoch_micros]
        source = write_source(tmp_path, {BATTLES: battles})
        periods_df = streaming.stream_play_periods(spark, source, warehouse)

    actual = collect_sorted(
        periods_df.selectExpr("year(first_battle_at)", "battle_count")
    )
    assert actual == [(-1199, 2), (33658, 2)]


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    session = spark.newSession()
    source = write_source(tmp_path, {BATTLES: [{"user_id": "ann"}]})

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_battle_ingest, session, source, every="1 second"
        )
        while not (session.streams.active or future.done()):
            wait([future], timeout=0.1)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            write_source(tmp_path, {BATTLES: [{"user_id": "bo"}]})
            # Wait twice: the first call may return on a trigger that polled just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()

    assert collect_sorted(future.result().select("user_id")) == [("ann",), ("bo",)]


def test_long_running_stream_compacts_small_files(spark, tmp_path, warehouse):
    stream = Stream(warehouse, "copy", tidy_interval=1)
    table = stream.table("copy", "day")

    for _ in range(3):
        source = write_source(
            tmp_path, {BATTLES: [{"event_timestamp": parse_utc("2024-01-30")}]}
        )
        battles_df = stream_table(spark, source, BATTLES).select(
            "event_id", utc_date().alias("day")
        )
        stream.run(battles_df, table.append)

    assert table.read().count() == 3
    assert len(list_data_files(table.folder.path)) == 1
