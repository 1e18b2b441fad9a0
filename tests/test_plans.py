"""Tests that physical plans scale to large datasets."""

import inspect
import re

import pytest

from keelson import streaming
from keelson.jobs import JOBS
from keelson.operators.events import deduplicate_events
from keelson.plans import analysis, incremental, kpis, layers, metrics, quality
from keelson.plans.layers.star import (
    FACT_SOURCES,
    read_as_warehouse_tables,
    join_wide_fact,
)
from keelson.sources.inputs import read_table
from keelson.sources.schemas import BATTLES, EVENT_SCHEMAS, LOGINS, PURCHASES, SESSIONS
from keelson.sources.warehouse import BI, Warehouse
from tests.support import parse_utc, get_physical_plan, write_source

REPORT_JOBS = [
    job for job in JOBS.values() if "output" not in inspect.signature(job).parameters
]
SHUFFLE_LIMIT_OVERRIDES = {
    analysis.matchmaking_balance: 8,
    analysis.session_event_flow: 7,
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "CollectLimit",
)


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_report_prunes_columns_and_uses_only_scalable_operators(
    large_spark, empty_source, job
):
    plan = get_physical_plan(job(large_spark, empty_source))

    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    # Only bitmaps may be broadcast, since their size is fixed.
    assert all(
        "_bits" in broadcast
        for broadcast in re.findall(r"\) BroadcastExchange\n(.*)", plan)
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )
    column_counts = [
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    if job is quality.raw_column_profile:
        assert sum(column_counts) == sum(map(len, EVENT_SCHEMAS.values()))
    else:
        assert max(column_counts) <= SHUFFLE_LIMIT_OVERRIDES.get(job, 6)


@pytest.mark.parametrize(
    "job",
    [
        kpis.active_users,
        kpis.general_kpis,
        metrics.booked_revenue,
        analysis.product_sales,
    ],
)
def test_period_filter_is_pushed_down(spark, empty_source, job):
    plan = get_physical_plan(job(spark, empty_source))

    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_timestamp,", plan)


def test_preaggregated_fact_shuffles_only_aggregates(large_spark, empty_source):
    plan_tree = get_physical_plan(
        kpis.fact_revenue(large_spark, empty_source)
    ).partition("\n\n")[0]

    shuffle_inputs = re.findall(r"\bExchange \(\d+\)\n[ :+-]*(\w+)", plan_tree)
    # One shuffle for each of the four tables, one to group session days by key, one for periods,
    # and one for the paying-session bitmap on each of two tables.
    assert shuffle_inputs == ["HashAggregate"] * 8


@pytest.mark.parametrize(
    "job",
    [
        kpis.fact_revenue,
        kpis.arpu,
        kpis.arrpu,
        kpis.general_kpis,
        kpis.period_rev_per_user,
    ],
)
def test_battles_and_ships_are_prefiltered_before_shuffle(
    large_spark, empty_source, job
):
    plan_tree = get_physical_plan(job(large_spark, empty_source)).partition("\n\n")[0]

    operators = " ".join(re.findall(r"[A-Z]\w+", plan_tree))
    assert (
        len(
            re.findall(
                r"Exchange HashAggregate Project BroadcastHashJoin LeftSemi", operators
            )
        )
        == 2
    )


def test_null_session_keys_do_not_trigger_skew_handling(strained_spark, tmp_path):
    source = write_source(
        tmp_path, {SESSIONS: [{}] * 100 + [{"user_id": "a", "session_id": "s"}]}
    )

    plan = get_physical_plan(
        join_wide_fact(read_as_warehouse_tables(strained_spark, source, *FACT_SOURCES))
    )

    assert "Generate" not in plan and "BroadcastExchange" not in plan
    assert len(re.findall(r"\) Sort\n", plan)) == 4


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("job", "name"),
    [
        (incremental.player_state_upsert, SESSIONS),
        (streaming.stream_payer_totals, PURCHASES),
        (streaming.stream_play_periods, BATTLES),
        (streaming.stream_login_failure_alerts, LOGINS),
    ],
)
def test_single_user_batch_does_not_shuffle_other_users(spark, tmp_path, job, name):
    def write_events(source_dir, user_ids):
        event = {"event_timestamp": parse_utc("2024-01-30"), "login_successful": False}
        return write_source(
            source_dir,
            {name: [{"user_id": user_id, **event} for user_id in user_ids * 5]},
        )

    class SpyWarehouse(Warehouse):
        """Records the user IDs of rows that are recomputed rather than carried over unchanged."""

        def table(self, *args, **kwargs):
            table = super().table(*args, **kwargs)
            original_replace = table.replace

            def spy_replace(df, *replace_args, unmoved=None):
                recomputed_ids.update(
                    user_id for (user_id,) in df.select("user_id").collect()
                )
                if unmoved is not None:
                    assert (
                        "Exchange"
                        not in get_physical_plan(unmoved).partition(
                            "BroadcastExchange"
                        )[0]
                    )
                return original_replace(df, *replace_args, unmoved=unmoved)

            table.replace = spy_replace
            return table

    recomputed_ids = set()
    user_ids = [f"user {n}" for n in range(50)]
    job(spark, write_events(tmp_path / "in", user_ids), tmp_path / "out")
    source_dir = tmp_path / ("next" if name == SESSIONS else "in")

    result_df = job(
        spark,
        write_events(source_dir, user_ids[:1]),
        SpyWarehouse(spark, tmp_path / "out"),
    )

    assert recomputed_ids == {user_ids[0]}
    assert {row.user_id for row in result_df.collect()} == set(user_ids)


def test_rank_limits_apply_before_the_shuffle(large_spark, empty_source):
    deduplicated_df = deduplicate_events(read_table(large_spark, empty_source, BATTLES))

    for df in (
        deduplicated_df,
        analysis.top_spenders_by_country(large_spark, empty_source),
    ):
        assert re.search(
            r"Exchange \(\d+\)\n[ :+-]*WindowGroupLimit", get_physical_plan(df)
        )


def test_period_view_prunes_fact_partitions(spark, empty_source, warehouse):
    layers.kpi_layer_publish(spark, empty_source, warehouse)

    plan = get_physical_plan(spark.table(f"{warehouse.namespace(BI)}.revenue_weekly"))

    assert re.search(r"PartitionFilters: .*session_day#\d+ >= 2024-01-23", plan)
    assert "ReadSchema: struct<in_app_usd_cost:decimal(18,2)>" in plan
