"""The reporting layer: seven dimensions with unambiguous column names, and the wide fact table."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from keelson.functions.dates import utc_date
from keelson.operators.fan_out import JoinSide, fan_out_join
from keelson.plans.layers.slim import (
    USERS,
    select_warehouse_columns,
    find_unregistered_users,
)
from keelson.sources.inputs import Source, read_all_validated
from keelson.sources.schemas import (
    BATTLES,
    LOGINS,
    PURCHASES,
    REGISTRATIONS,
    SESSIONS,
    SHIP_TRANSACTIONS,
    WAREHOUSE_COLUMNS,
)
from keelson.sources.warehouse import BI, Output, Warehouse, open_warehouse

FACT = "f_multi_ships"
FACT_DAY = "session_day"
FACT_SOURCES = (SESSIONS, BATTLES, PURCHASES, SHIP_TRANSACTIONS)


class Dimension(NamedTuple):
    """A dimension's table name, column prefix and column name overrides."""

    name: str
    prefix: str
    irregular: Mapping[str, str]

    def column(self, source_column: str) -> str:
        """Return a column's reporting name, using its override or adding the prefix if missing."""
        prefixed_name = self.prefix + source_column.removeprefix(self.prefix)
        return self.irregular.get(source_column, prefixed_name)


# The dimension for each warehouse table. Dashboards depend on these table and column names.
DIMENSIONS = {
    SESSIONS: Dimension(
        "d_session_started",
        "session_",
        {"session_id": "session_session_id", "join_key": "session_android_join_key"},
    ),
    REGISTRATIONS: Dimension("d_new_user", "user_", {"user_id": "user_user_id"}),
    LOGINS: Dimension("d_login", "login_", {}),
    BATTLES: Dimension("d_multiplayer_battle", "multiplayer_", {}),
    PURCHASES: Dimension("d_in_app_purchase", "in_app_", {}),
    SHIP_TRANSACTIONS: Dimension("d_ship_transaction", "ship_trans_", {}),
    USERS: Dimension("d_user_id", "user_", {}),
}


def to_dimension(df: DataFrame, table: str) -> DataFrame:
    """Rename the columns of the warehouse table ``table`` to their reporting names."""
    return df.toDF(*map(DIMENSIONS[table].column, df.columns))


def to_dimensions(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Convert the given warehouse tables to dimensions, keyed by dimension name."""
    return {
        DIMENSIONS[table].name: to_dimension(df, table) for table, df in tables.items()
    }


def join_wide_fact(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each session row to every combination of its battles, purchases and ship transactions.

    ``tables`` are warehouse tables. The result has the 64 columns of their four dimensions, plus
    the session's UTC date, which is the fact table's partition column.
    """
    session_side, *child_sides = (
        JoinSide(
            to_dimension(tables[table], table),
            DIMENSIONS[table].column("join_key"),
            DIMENSIONS[table].column("event_id"),
        )
        for table in FACT_SOURCES
    )
    fact = fan_out_join(session_side, child_sides)
    return fact.withColumn(FACT_DAY, utc_date("session_event_timestamp"))


def build_dimensions(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the dimension table for each of the given warehouse tables."""
    return warehouse.store_all(BI, to_dimensions(tables))


def build_fact(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild the fact table from the given warehouse tables."""
    return warehouse.store(BI, FACT, join_wide_fact(tables), partition_by=FACT_DAY)


def read_as_warehouse_tables(
    spark: SparkSession, source: Source, *names: str
) -> dict[str, DataFrame]:
    """Read the named event tables from ``source`` and project them to their warehouse schemas."""
    events = read_all_validated(spark, source, names, WAREHOUSE_COLUMNS)
    return {name: select_warehouse_columns(df, name) for name, df in events.items()}


def star_fact(spark: SparkSession, source: Source, output: Output = None) -> DataFrame:
    """Write and return the wide fact table."""
    return build_fact(
        open_warehouse(spark, output),
        read_as_warehouse_tables(spark, source, *FACT_SOURCES),
    )


def session_dimension(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return the session start dimension."""
    return _build_dimension_from_source(spark, source, output, SESSIONS)


def new_user_dimension(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return the registration dimension, including reinstalls."""
    return _build_dimension_from_source(spark, source, output, REGISTRATIONS)


def login_dimension(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return the login dimension, including failed attempts."""
    return _build_dimension_from_source(spark, source, output, LOGINS)


def battle_dimension(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return the battle participation dimension."""
    return _build_dimension_from_source(spark, source, output, BATTLES)


def purchase_dimension(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return the real-money purchase dimension."""
    return _build_dimension_from_source(spark, source, output, PURCHASES)


def ship_transaction_dimension(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return the ship transaction dimension: purchases, sales, trades and grants."""
    return _build_dimension_from_source(spark, source, output, SHIP_TRANSACTIONS)


def user_dimension(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return the dimension of users who have sessions but never registered."""
    tables = read_as_warehouse_tables(spark, source, SESSIONS, REGISTRATIONS)
    users = find_unregistered_users(tables[SESSIONS], tables[REGISTRATIONS])
    return build_dimensions(open_warehouse(spark, output), {USERS: users})[
        DIMENSIONS[USERS].name
    ]


def _build_dimension_from_source(
    spark: SparkSession, source: Source, output: Output, table: str
) -> DataFrame:
    dimensions = build_dimensions(
        open_warehouse(spark, output), read_as_warehouse_tables(spark, source, table)
    )
    return dimensions[DIMENSIONS[table].name]
