"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from keelson.definitions import get_reference_sql
from keelson.operators.periods import HistoricalPeriods
from keelson.plans import analysis, marts, metrics, quality
from keelson.plans.analysis.estimates import estimate_active_users
from keelson.sources.schemas import BATTLES, EVENT_SCHEMAS, PURCHASES, SESSIONS
from keelson.sources.warehouse import MARTS
from tests.support import (
    parse_utc,
    connect_duckdb,
    query_duckdb,
    collect_sorted,
    write_source,
)

pytestmark = pytest.mark.concurrent

parametrize_inputs = pytest.mark.parametrize(
    "events", ["sample", "odd", "empty", "crowded"]
)


@pytest.fixture(scope="module")
def crowded_source(tmp_path_factory):
    """Write one day of events with more distinct users than any sketch can track exactly.

    Three users account for 33%, 1.1% and 0.4% of the rows.
    """
    users = ["third"] * 20_000 + ["above"] * 660 + ["below"] * 240
    users += [f"user {i}" for i in range(60_000 - len(users))]
    events = [
        {
            "user_id": users[i * 7919 % len(users)],
            "event_timestamp": parse_utc("2024-01-29 12:00"),
            "usd_cost": Decimal(i * i % 100_003) / 100,
        }
        for i in range(len(users))
    ]
    tables = dict.fromkeys([SESSIONS, BATTLES, PURCHASES], events)
    return write_source(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(scope="module")
def inputs(sources, crowded_source):
    return sources | {"crowded": crowded_source}


@parametrize_inputs
def test_active_user_estimates_are_within_five_percent(spark, inputs, events):
    source = inputs[events]
    expected = query_duckdb(source, get_reference_sql(marts.kpi_history_backfill))

    actual = collect_sorted(analysis.approx_active_users(spark, source))

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for (_, _, estimate), (_, _, user_count, *_) in zip(actual, expected):
        assert abs(estimate - user_count) <= (
            max(0.05 * user_count, 2) if user_count else 0
        )


def test_estimates_active_users_from_stored_sketches_only(spark, odd_source, warehouse):
    start_date = date(2024, 1, 1)
    end_date = date(2024, 1, 30)
    expected = collect_sorted(analysis.approx_active_users(spark, odd_source))
    for day in (start_date, end_date):
        analysis.approx_active_users(spark, odd_source, warehouse, day, day)

    sketches = warehouse.table(MARTS, "daily_user_sketch").read()

    assert sketches.count() == sketches.select("day").distinct().count()
    assert (
        collect_sorted(
            estimate_active_users(sketches, HistoricalPeriods(start_date, end_date))
        )
        == expected
    )


@parametrize_inputs
def test_spend_quantiles_are_observed_values_within_rank_error(spark, inputs, events):
    source = inputs[events]
    totals = query_duckdb(source, get_reference_sql(metrics.user_revenue_totals))

    actual = collect_sorted(analysis.approx_spend_quantiles(spark, source))

    assert [row[0] for row in actual] == ["daily", "monthly", "weekly"]
    for period, user_count, *quantiles in actual:
        spends = sorted(
            row[-1] for row in totals if row[0] == period and row[-1] is not None
        )
        assert user_count == len(spends)
        for probability, spend in zip((0.5, 0.9, 0.99), quantiles):
            assert spend in (spends or [None])
            assert bisect_left(spends, spend) <= (probability + 0.005) * user_count
            assert bisect_right(spends, spend) >= (probability - 0.005) * user_count


@parametrize_inputs
def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, inputs, events
):
    source = inputs[events]
    counts_sql = """
        SELECT day, user_id, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM (SELECT event_timestamp::DATE AS day, user_id FROM multiplayer_battle)
        WHERE day IS NOT NULL AND user_id IS NOT NULL GROUP BY day, user_id
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted(analysis.approx_heavy_players(spark, source))
    }

    for day, user_id, row_count, daily_total in query_duckdb(source, counts_sql):
        if (day, user_id) in heavy_hitters:
            reported_daily_total, estimate = heavy_hitters.pop((day, user_id))
            assert reported_daily_total == daily_total
            assert row_count >= 0.005 * daily_total >= abs(estimate - row_count)
        else:
            assert row_count <= 0.01 * daily_total
    assert not heavy_hitters


@parametrize_inputs
def test_column_profile_has_exact_counts_and_distinct_estimates_within_tolerance(
    spark, inputs, events
):
    source = inputs[events]
    actual = collect_sorted(quality.raw_column_profile(spark, source))

    schema_columns = [
        (table, name)
        for table, schema in EVENT_SCHEMAS.items()
        for name in schema.names
    ]
    assert [row[:2] for row in actual] == sorted(schema_columns)
    with connect_duckdb(source) as connection:
        for table, column, *counts, estimate in actual:
            ((*expected_counts, distinct_count),) = connection.sql(f"""
                SELECT count(*), count(*) - count(v), count(*) FILTER (v::VARCHAR SIMILAR TO ' *'),
                       count(DISTINCT v)
                FROM (SELECT "{column}" AS v FROM {table})
            """).fetchall()
            assert counts == expected_counts, column
            assert abs(estimate - distinct_count) <= (
                max(0.1 * distinct_count, 2) if distinct_count else 0
            ), column
