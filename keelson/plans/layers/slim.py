"""The warehouse layer: event tables with unused columns pruned, plus the user table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from keelson.functions.keys import join_key
from keelson.operators.events import distinct_user_ids
from keelson.operators.skew import spread_join
from keelson.sources.inputs import Source, read_all_validated, read_validated
from keelson.sources.schemas import REGISTRATIONS, SCHEMAS, SESSIONS, WAREHOUSE_COLUMNS
from keelson.sources.tables import StoredTable
from keelson.sources.warehouse import WAREHOUSE, Output, Warehouse, open_warehouse

USERS = "user_id"
SESSION_USERS = "session_users"


def select_warehouse_columns(
    events: DataFrame, name: str, also: Sequence[str] = ()
) -> DataFrame:
    """Select the warehouse columns of table ``name``, the columns in ``also``, and the join key."""
    columns = dict.fromkeys([*WAREHOUSE_COLUMNS[name], *also])
    return events.selectExpr(*columns).select("*", join_key())


def warehouse_schema(name: str) -> StructType:
    """Return the schema of a table in the warehouse layer."""
    if name == USERS:
        fields = [
            SCHEMAS[SESSIONS][column] for column in ("user_id", "user_is_spender")
        ]
    else:
        fields = [SCHEMAS[name][column] for column in WAREHOUSE_COLUMNS[name]]
    return StructType(fields).add("join_key", "string")


def latest_sessions(sessions: DataFrame) -> DataFrame:
    """Return each user's latest session fields for the user table. Null IDs form one group."""
    session_struct = struct(
        "event_timestamp", "event_id", "user_is_spender", "join_key"
    )
    latest_per_user = sessions.groupBy("user_id").agg(
        F.max(session_struct).alias("latest")
    )
    return latest_per_user.select("user_id", "latest.*")


def find_unregistered_users(sessions: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return one row per user with sessions but no registration, as of their latest session.

    Sessions with a null user ID never match a registration and are grouped into a single row.
    """
    users = latest_sessions(sessions).join(
        distinct_user_ids(registrations), "user_id", "anti"
    )
    return users.select(*warehouse_schema(USERS).names)


def build_warehouse_layer(warehouse: Warehouse, source: Source) -> dict[str, DataFrame]:
    """Rebuild the six warehouse tables and the user table from the raw tables in ``source``."""
    events = read_all_validated(warehouse.spark, source, columns=WAREHOUSE_COLUMNS)
    tables = {name: select_warehouse_columns(df, name) for name, df in events.items()}
    users = find_unregistered_users(tables[SESSIONS], tables[REGISTRATIONS])
    return warehouse.store_all(WAREHOUSE, {USERS: users, **tables})


def warehouse_layer_build(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Build the warehouse layer from the raw tables in ``source``, and return its user table."""
    return build_warehouse_layer(open_warehouse(spark, output), source)[USERS]


def remove_registered_users(
    table: StoredTable, registrations: DataFrame
) -> StoredTable:
    """Overwrite a table in place, keeping only the rows of users who never registered.

    The existing data stays readable until the write completes, and is preserved if the write fails.
    """
    return table.replace(
        spread_join(table.read(), distinct_user_ids(registrations), ["user_id"], "anti")
    )


def user_table_replace_in_place(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write one user row per session row, then remove registered users from the table in place."""
    sessions = read_validated(spark, source, SESSIONS)
    table = open_warehouse(spark, output).table(WAREHOUSE, SESSION_USERS)
    table.replace(
        sessions.select("user_id", "user_geo_location", "user_is_spender", join_key())
    )
    return remove_registered_users(
        table, read_validated(spark, source, REGISTRATIONS)
    ).read()
