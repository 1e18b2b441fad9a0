"""Tests that a batch restates its affected dates exactly once, despite failures and replays."""

import json
import re
from datetime import date
from decimal import Decimal

import pytest

from keelson.plans.feed import kpi_restatement
from keelson.plans.feed.corrections import build_initial_rows
from keelson.plans.feed.restatement import DAILY_METRICS, RESTATEMENT_LOG
from keelson.sources.inputs import read_table
from keelson.sources.schemas import FEED, PURCHASES
from keelson.sources.warehouse import RESTATED
from tests.support import (
    parse_utc,
    run_with_write_failure,
    get_physical_plan,
    collect_sorted,
    write_source,
)

pytestmark = pytest.mark.concurrent


def write_purchase_date_correction(source_dir, line_id, to_day):
    """Write purchases on January 1 and 9, plus a feed correction moving the first to `to_day`."""
    purchases = [
        {
            "event_id": day,
            "event_timestamp": parse_utc(f"2024-01-0{day}"),
            "usd_cost": Decimal(5),
        }
        for day in "19"
    ]
    correction = {
        "event_id": "1",
        "event_timestamp": f"2024-01-0{to_day}T00:00:00.000000Z",
    }
    feed_record = {
        "line_id": line_id,
        "landed_at": parse_utc("2024-01-31"),
        "table_name": PURCHASES,
    }
    feed_record["payload"] = json.dumps(correction)
    return write_source(source_dir, {PURCHASES: purchases, FEED: [feed_record]})


@pytest.mark.parametrize("stopped_at", [RESTATEMENT_LOG, DAILY_METRICS, PURCHASES])
def test_retried_and_replayed_batches_are_logged_once(
    spark, tmp_path, warehouse, stopped_at
):
    first_source, second_source = (
        write_purchase_date_correction(tmp_path / str(n), n, to_day=n) for n in (2, 3)
    )
    first_changes = collect_sorted(kpi_restatement(spark, first_source, warehouse))
    metrics_table = warehouse.table(RESTATED, DAILY_METRICS)
    unaffected_files = metrics_table.read(["2024-01-09"]).inputFiles()

    run_with_write_failure(
        kpi_restatement, second_source, warehouse, on_writing=stopped_at
    )
    second_changes = collect_sorted(
        kpi_restatement(spark, second_source, warehouse.root.path)
    )

    assert first_changes == [
        (date(2024, 1, 1), "purchases", 1, 0, -1),
        (date(2024, 1, 1), "revenue", 5, 0, -5),
        (date(2024, 1, 2), "purchases", 0, 1, 1),
    ]
    assert second_changes == [
        (date(2024, 1, 2), "purchases", 1, 0, -1),
        (date(2024, 1, 3), "purchases", 0, 1, 1),
    ]
    assert (
        collect_sorted(kpi_restatement(spark, first_source, warehouse.root.path))
        == first_changes
    )
    assert warehouse.table(RESTATED, RESTATEMENT_LOG).read().count() == 5
    purchase_dates_df = (
        metrics_table.read()
        .filter("measure = 'purchases' AND value > 0")
        .select("event_date")
    )
    assert collect_sorted(purchase_dates_df) == [
        (date(2024, 1, 3),),
        (date(2024, 1, 9),),
    ]
    assert metrics_table.read(["2024-01-09"]).inputFiles() == unaffected_files


def test_deduplication_sorts_only_duplicated_events(strained_spark, tmp_path):
    purchases = [{"event_id": str(event_id)} for event_id in [*range(50), 3, 3, 7]]
    source = write_source(tmp_path, {PURCHASES: purchases})

    deduplicated_df = build_initial_rows(read_table(strained_spark, source, PURCHASES))

    assert sorted(
        int(row.event_id) for row in deduplicated_df.select("event_id").collect()
    ) == [*range(50)]
    assert re.search(
        r"Sort \(\d+\)\n[ :+-]*BroadcastHashJoin LeftSemi",
        get_physical_plan(deduplicated_df),
    )
