"""KPI tests on small datasets with hand-computed expected values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from keelson.plans import kpis, layers, metrics
from keelson.plans.layers.views import build_kpi_layer
from keelson.sources.schemas import (
    BATTLES,
    PURCHASES,
    REGISTRATIONS,
    SESSIONS,
    SHIP_TRANSACTIONS,
)
from keelson.sources.warehouse import BI
from tests.support import parse_utc, collect_sorted, write_source


def make_event(user_id, session_id, timestamp, **fields):
    return {
        "user_id": user_id,
        "session_id": session_id,
        "event_timestamp": parse_utc(timestamp),
        **fields,
    }


@pytest.fixture
def source(tmp_path):
    """Write a source where join fan-out repeats each purchase 4 times in the fact table.

    One session has 2 battles, 3 purchases and 2 ship transactions.
    """
    base_event = make_event("ann", "1", "2024-01-29 00:00:00")
    return write_source(
        tmp_path,
        {
            REGISTRATIONS: [make_event("ann", "0", "2024-01-28 23:59:00")],
            SESSIONS: [
                base_event | {"user_is_spender": True},
                make_event("bo", "2", "2024-01-28 23:59:59.999999"),
                make_event("cy", "3", "2024-02-10 08:00:00"),
            ],
            BATTLES: [
                base_event,
                base_event,
                make_event("cy", "3", "2024-02-10 08:05:00"),
            ],
            PURCHASES: [
                base_event | {"usd_cost": Decimal(cost)}
                for cost in ("4.99", "0.99", "-0.97")
            ],
            SHIP_TRANSACTIONS: [
                base_event | {"ship_name": "Tern", "sc_amount": amount}
                for amount in (-5, 5)
            ],
        },
    )


def test_periods_start_at_midnight_and_are_open_ended(spark, source):
    actual = collect_sorted(kpis.active_users(spark, source))

    assert actual == [("daily", 2), ("monthly", 3), ("weekly", 3)]


def test_reporting_date_is_configurable(spark, source):
    actual = collect_sorted(kpis.arpu(spark, source, as_of=date(2024, 2, 12)))

    assert actual == [
        ("daily", 0, None, None),
        ("monthly", 3, Decimal("20.04"), Decimal("6.68")),
        ("weekly", 1, None, None),
    ]


def test_join_fan_out_inflates_fact_revenue_but_not_booked_revenue(spark, source):
    assert collect_sorted(kpis.fact_revenue(spark, source))[0] == (
        "daily",
        Decimal("20.04"),
    )
    assert collect_sorted(metrics.booked_revenue(spark, source))[0] == (
        "daily",
        3,
        1,
        Decimal("5.01"),
    )
    assert collect_sorted(kpis.daily_ship_table(spark, source)) == [
        ("ann", "Tern", date(2024, 1, 29), 6)
    ]


def test_retention_view_counts_unregistered_users_and_the_metric_does_not(
    spark, source
):
    assert collect_sorted(kpis.retention_rates(spark, source, days=[1])) == [
        (1, 1, 2, Decimal(2))
    ]
    assert collect_sorted(metrics.new_user_retention(spark, source, days=[1])) == [
        (1, 1, 1, Decimal(1))
    ]


def test_large_session_is_aggregated_without_materializing_join_fan_out(
    spark, tmp_path
):
    events = [make_event("ann", "1", "2024-01-30", usd_cost=Decimal("0.01"))] * 3000
    tables = dict.fromkeys([SESSIONS, BATTLES, PURCHASES, SHIP_TRANSACTIONS], events)

    actual = collect_sorted(kpis.fact_revenue(spark, write_source(tmp_path, tables)))

    assert actual[0] == ("daily", 3000**4 * Decimal("0.01"))


def test_views_reflect_rebuilt_fact_and_can_use_current_date(
    spark, source, tmp_path, warehouse
):
    view = f"{warehouse.namespace(BI)}.active_users_daily"
    layers.kpi_layer_publish(spark, source, warehouse)
    assert collect_sorted(spark.table(view)) == [(2,)]

    write_source(
        tmp_path, {SESSIONS: [{"user_id": "di", "event_timestamp": datetime.now(UTC)}]}
    )
    layers.star_fact(spark, source, warehouse.root.path)
    assert collect_sorted(spark.table(view)) == [(3,)]

    build_kpi_layer(warehouse, as_of=None)
    assert collect_sorted(spark.table(view)) == [(1,)]
