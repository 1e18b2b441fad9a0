"""KPI layer: SQL views over the persisted star schema, used by dashboards.

The views are not materialized, so they reflect the new data whenever the fact table is rebuilt.
``keelson.plans.kpis`` computes the same metrics from the event tables, without a stored fact table.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keelson.functions.dates import get_configured_day, get_reporting_day, utc_date_sql
from keelson.functions.money import TOTAL_TYPE, ratio_sql
from keelson.operators.events import union_by_name
from keelson.operators.periods import LOOKBACK_DAYS
from keelson.plans.kpis.battles import ONBOARDING_DAYS
from keelson.plans.layers.star import (
    DIMENSIONS,
    FACT,
    FACT_SOURCES,
    build_dimensions,
    build_fact,
    read_as_warehouse_tables,
)
from keelson.session import run_concurrently
from keelson.sources.inputs import SchemaError, Source
from keelson.sources.schemas import REGISTRATIONS
from keelson.sources.warehouse import (
    BI,
    Output,
    Warehouse,
    open_warehouse,
    quote_sql_string,
)

NEW_USERS = DIMENSIONS[REGISTRATIONS].name

# Single-row view that provides the reporting day to the other views.
DAY_VIEW = "reporting_day"

# Rate view name -> (lookback days, user ID column to count distinct, alias for the count).
RATE_VIEWS = {
    "one_day_retention_rate": (1, "multiplayer_user_id", "multiplayer_user_count"),
    "three_day_retention_rate": (3, "multiplayer_user_id", "multiplayer_user_count"),
    "seven_day_retention_rate": (7, "multiplayer_user_id", "multiplayer_user_count"),
    "seven_day_conversion_rate": (7, "in_app_user_id", "item_purchased_user_count"),
}

# View name prefix -> select expressions for the headline metrics read from those views.
_HEADLINE_COLUMNS = {
    "arpu": [
        "active_users_{} AS active_users",
        "revenue_{} AS revenue",
        "arpu_{} AS arpu",
    ],
    "arrpu": [
        "spenders_{} AS spenders",
        "revenue_{} AS spender_revenue",
        "arrpu_{} AS arrpu",
    ],
    "new_users": ["new_user_count AS new_users"],
}

_REVENUE = f"CAST(sum(in_app_usd_cost) AS {TOTAL_TYPE})"
_BATTLE_DAY = utc_date_sql("multiplayer_event_timestamp")
_PURCHASE_BOUNDS_SQL = f"""
    min(session_day) FILTER (WHERE in_app_event_timestamp IS NOT NULL) AS buying_session_day,
    {utc_date_sql("min(in_app_event_timestamp)")} AS purchase_day
"""


def kpi_view_definitions(
    fact_table: str, new_user_table: str, day_view: str
) -> dict[str, str]:
    """Return each KPI view's SQL by name. ``day_view`` provides the reporting day at query time."""
    fact = f"IDENTIFIER({quote_sql_string(fact_table)})"
    registrations = f"IDENTIFIER({quote_sql_string(new_user_table)})"
    reporting_day = f"(SELECT day FROM IDENTIFIER({quote_sql_string(day_view)}))"

    def lookback_sql(days: int) -> str:
        return f"(SELECT * FROM {fact} WHERE session_day >= date_sub({reporting_day}, {days}))"

    views = {}
    for period, days in LOOKBACK_DAYS.items():
        views |= _general_view_definitions(period, lookback_sql(days), registrations)
        views[f"{period}_rev_per_user"] = _revenue_per_day_sql(
            lookback_sql(days), f"{period}_rev_per_user"
        )
    for name, (days, user_column, count_alias) in RATE_VIEWS.items():
        views[name] = _rate_sql(
            lookback_sql(days), registrations, user_column, count_alias, name
        )
    for days in ONBOARDING_DAYS:
        views[f"new_user_battle_count_{days}_day"] = _early_battles_sql(
            fact, registrations, days
        )
    battle_rows = f"(SELECT * FROM {fact} WHERE multiplayer_join_key IS NOT NULL)"
    return views | {
        "user_ship_table": _ship_counts_sql(fact, "true"),
        "daily_ship_table": _ship_counts_sql(fact, "ship_trans_sc_amount < 0"),
        "battle_amount_reg_to_purchase": _rows_until_purchase_sql(
            battle_rows, _BATTLE_DAY, "battle_amount"
        ),
        "login_amount_reg_to_purchase": _rows_until_purchase_sql(
            fact, "session_day", "login_amount"
        ),
        "day_amount_reg_to_purchase": _days_until_purchase_sql(fact),
        "average_rev_per_user": _revenue_per_day_sql(fact, "average_rev_per_user"),
        "battle_participation_active": _distinct_battles_sql(fact),
    }


def set_reporting_day(spark: SparkSession, namespace: str, day: date | None) -> None:
    """Set the reporting day for the views in ``namespace``. None uses the date at query time."""
    quoted_name = quote_sql_string(f"{namespace}.{DAY_VIEW}")
    spark.sql(f"CREATE OR REPLACE VIEW IDENTIFIER({quoted_name}) AS {_day_sql(day)}")


def publish_kpi_views(
    spark: SparkSession,
    namespace: str,
    fact_table: str,
    new_user_table: str,
    day: date | None,
) -> list[str]:
    """Create or replace all KPI views in the database ``namespace``, and return their names.

    The two input tables can be anywhere in the catalog. No data is read or written.
    """
    for table in (fact_table, new_user_table):
        if not spark.catalog.tableExists(table):
            raise SchemaError(f"Table {table} is missing, so no KPI view was published")
    set_reporting_day(spark, namespace, day)
    views = kpi_view_definitions(fact_table, new_user_table, f"{namespace}.{DAY_VIEW}")

    def publish_view(name: str) -> None:
        quoted_name = quote_sql_string(f"{namespace}.{name}")
        spark.sql(f"CREATE OR REPLACE VIEW IDENTIFIER({quoted_name}) AS {views[name]}")

    run_concurrently(spark, publish_view, views)
    return list(views)


def build_kpi_layer(
    warehouse: Warehouse,
    as_of: date | None,
    fact_table: str = FACT,
    new_user_table: str = NEW_USERS,
) -> list[str]:
    """Publish the KPI views in a warehouse for ``as_of``, or for the date at query time if None.

    Unqualified table names refer to the warehouse's star schema. Use ``database.table`` for others.
    """
    qualified_names = [
        name if "." in name else warehouse.register(BI, name)
        for name in (fact_table, new_user_table)
    ]
    return publish_kpi_views(
        warehouse.spark, warehouse.database(BI), *qualified_names, as_of
    )


def create_temporary_views(warehouse: Warehouse, as_of: date | None) -> None:
    """Register the star schema and KPIs as temp views, leaving the persistent catalog unchanged."""
    for name, df in warehouse.layer(BI).items():
        df.createOrReplaceTempView(name)
    views = {DAY_VIEW: _day_sql(as_of)} | kpi_view_definitions(
        FACT, NEW_USERS, DAY_VIEW
    )
    for name, sql in views.items():
        warehouse.spark.sql(sql).createOrReplaceTempView(name)


def read_headline_metrics(
    spark: SparkSession,
    namespace: str,
    view_prefixes: Sequence[str] = tuple(_HEADLINE_COLUMNS),
) -> DataFrame:
    """Read user and revenue metrics per period from the matching views in ``namespace``."""
    metrics = union_by_name(
        spark.table(f"{namespace}.{prefix}_{period}").selectExpr(
            f"'{period}' AS period",
            *(column.format(period) for column in _HEADLINE_COLUMNS[prefix]),
        )
        for period in LOOKBACK_DAYS
        for prefix in view_prefixes
    )
    column_order = [
        "active_users",
        "new_users",
        "spenders",
        "revenue",
        "spender_revenue",
        "arpu",
        "arrpu",
    ]
    metric_columns = (name for name in column_order if name in metrics.columns)
    return metrics.groupBy("period").agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def kpi_layer_publish(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
    fact_table: str = FACT,
    new_user_table: str = NEW_USERS,
) -> DataFrame:
    """Publish the KPI views over the persisted star schema and return the headline metrics.

    Existing tables are never modified. ``source`` is read only to build the fact or registrations
    table when it uses its default name and is missing from the warehouse. If no reporting day is
    set, the views use the date at query time.
    """
    warehouse = open_warehouse(spark, output)
    _build_missing_tables(warehouse, source, fact_table, new_user_table)
    build_kpi_layer(warehouse, get_configured_day(as_of), fact_table, new_user_table)
    return read_headline_metrics(spark, warehouse.namespace(BI))


def kpi_views_live(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish KPI views that use the current date and show how their periods roll forward.

    The views are published once and queried three times: for ``as_of``, for the next day, and with
    no fixed reporting day. They are left in that last state.
    """
    warehouse = open_warehouse(spark, output)
    as_of = get_reporting_day(as_of)
    _build_missing_tables(warehouse, source, FACT, NEW_USERS)
    build_kpi_layer(warehouse, as_of)

    def read_metrics_as_of(day: date | None) -> DataFrame:
        set_reporting_day(spark, warehouse.namespace(BI), day)
        metrics = read_headline_metrics(
            spark, warehouse.namespace(BI), ["arpu", "new_users"]
        )
        return metrics.withColumn("reading", lit(str(day or "clock")))

    metrics_by_day = union_by_name(
        map(read_metrics_as_of, (as_of, as_of + timedelta(1), None))
    )
    return metrics_by_day.select(
        "reading", "period", "active_users", "new_users", "revenue"
    )


def _build_missing_tables(
    warehouse: Warehouse, source: Source, *table_names: str
) -> None:
    missing = set(table_names) - warehouse.tables(BI).keys()
    if FACT in missing:
        build_fact(
            warehouse, read_as_warehouse_tables(warehouse.spark, source, *FACT_SOURCES)
        )
    if NEW_USERS in missing:
        build_dimensions(
            warehouse, read_as_warehouse_tables(warehouse.spark, source, REGISTRATIONS)
        )


def _day_sql(day: date | None) -> str:
    day_expr = f"DATE '{day}'" if day else utc_date_sql("current_timestamp()")
    return f"SELECT {day_expr} AS day"


def _general_view_definitions(
    period: str, fact: str, registrations: str
) -> dict[str, str]:
    user_count = "count(DISTINCT session_user_id)"
    spender_rows = f"{fact} WHERE session_user_is_spender"
    revenue_exprs = f"{_REVENUE} AS revenue_{period}, {ratio_sql(_REVENUE, user_count)}"
    return {
        f"active_users_{period}": f"SELECT {user_count} AS active_user_count FROM {fact}",
        f"new_users_{period}": _registered_count_sql(fact, registrations),
        f"revenue_{period}": f"SELECT {_REVENUE} AS revenue_{period} FROM {fact}",
        f"spenders_{period}": f"SELECT {user_count} AS spenders_{period} FROM {spender_rows}",
        f"arpu_{period}": (
            f"SELECT {user_count} AS active_users_{period}, {revenue_exprs} AS arpu_{period} FROM {fact}"
        ),
        f"arrpu_{period}": (
            f"SELECT {user_count} AS spenders_{period}, {revenue_exprs} AS arrpu_{period} FROM {spender_rows}"
        ),
    }


def _registered_count_sql(fact: str, registrations: str) -> str:
    return f"""
        SELECT count(*) AS new_user_count
        FROM (SELECT DISTINCT session_user_id AS user_id FROM {fact})
        JOIN (SELECT DISTINCT user_user_id AS user_id FROM {registrations}) USING (user_id)
    """


def _rate_sql(
    fact: str, registrations: str, user_column: str, count_alias: str, rate_alias: str
) -> str:
    return f"""
        SELECT *, {ratio_sql(count_alias, "new_user_count")} AS {rate_alias}
        FROM (
            SELECT ({_registered_count_sql(fact, registrations)}) AS new_user_count,
                   (SELECT count(DISTINCT {user_column}) FROM {fact}) AS {count_alias}
        )
    """


def _ship_counts_sql(fact: str, condition: str) -> str:
    return f"""
        SELECT session_user_id, ship_trans_ship_name, session_day AS session_event_timestamp,
               count(*) AS ship_quantity
        FROM {fact}
        WHERE ship_trans_ship_name IS NOT NULL AND {condition}
        GROUP BY session_user_id, ship_trans_ship_name, session_day
    """


def _rows_until_purchase_sql(fact: str, day_expr: str, alias: str) -> str:
    return f"""
        WITH days AS (
            SELECT session_user_id, {day_expr} AS day, count(*) AS fact_rows, {_PURCHASE_BOUNDS_SQL}
            FROM {fact} WHERE session_user_id IS NOT NULL GROUP BY 1, 2
        )
        SELECT session_user_id, sum(fact_rows) AS {alias}
        FROM (
            SELECT *, min(buying_session_day) OVER player AS first_day,
                   min(purchase_day) OVER player AS last_day
            FROM days WINDOW player AS (PARTITION BY session_user_id)
        )
        WHERE day BETWEEN first_day AND last_day
        GROUP BY session_user_id
    """


def _days_until_purchase_sql(fact: str) -> str:
    return f"""
        SELECT session_user_id, datediff(purchase_day, buying_session_day) AS period_length_day
        FROM (
            SELECT session_user_id, {_PURCHASE_BOUNDS_SQL}
            FROM {fact} WHERE in_app_event_timestamp IS NOT NULL GROUP BY session_user_id
        )
    """


def _revenue_per_day_sql(fact: str, alias: str) -> str:
    return f"""
        SELECT session_user_id, {ratio_sql(_REVENUE, "count(DISTINCT session_day)")} AS {alias}
        FROM {fact}
        GROUP BY session_user_id
        HAVING count(in_app_event_timestamp) > 0
    """


def _early_battles_sql(fact: str, registrations: str, days: int) -> str:
    return f"""
        WITH days AS (
            SELECT session_user_id, {_BATTLE_DAY} AS battle_day, count(*) AS fact_rows,
                   min(min(session_day)) OVER (PARTITION BY session_user_id) AS first_day
            FROM {fact} GROUP BY 1, 2
        ), registered AS (
            SELECT user_user_id AS session_user_id, count(*) AS registrations
            FROM {registrations} GROUP BY 1
        )
        SELECT session_user_id, sum(fact_rows * registrations) AS battle_participation_count
        FROM days JOIN registered USING (session_user_id)
        WHERE datediff(battle_day, first_day) < {days}
        GROUP BY session_user_id
    """


def _distinct_battles_sql(fact: str) -> str:
    return f"""
        SELECT session_user_id,
               count(DISTINCT multiplayer_event_id) AS active_user_battle_participation
        FROM {fact}
        WHERE session_user_id IS NOT NULL AND session_day IS NOT NULL
        GROUP BY session_user_id
    """
