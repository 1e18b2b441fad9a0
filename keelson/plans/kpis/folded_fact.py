"""A pre-aggregated form of the wide fact table that replaces join fan-out with row counts.

The fact table repeats a session for every combination of its battles, purchases and ship
transactions, and the KPIs are defined on those repeated rows. Counting each input per join key and
multiplying the counts gives the same sums from one row per session. Cost then scales with the
number of events rather than their combinations, so very long sessions cause no row explosion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from keelson.functions.dates import utc_date
from keelson.functions.keys import join_key, key_or_surrogate
from keelson.operators.broadcasts import prefilter_by_keys
from keelson.operators.events import filter_session_events
from keelson.operators.periods import Periods
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import BATTLES, PURCHASES, SESSIONS, SHIP_TRANSACTIONS

_JOINED_TABLES = (SESSIONS, PURCHASES, BATTLES, SHIP_TRANSACTIONS)


def aggregate_by_match_key(
    events: DataFrame, *measures: Column, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate events per ``match_key``, the join key of the aggregated fact table."""
    return filter_session_events(events).groupBy(_match_key(), *by).agg(*measures)


def aggregate_session_starts(sessions: DataFrame) -> DataFrame:
    """Count ``session_rows`` per ``match_key``, user, day and spender flag."""
    return sessions.groupBy(
        _match_key(),
        col("user_id").alias("session_user_id"),
        utc_date().alias("session_day"),
        col("user_is_spender").alias("is_spender"),
    ).agg(count("*").alias("session_rows"))


def aggregate_session_purchases(purchases: DataFrame) -> DataFrame:
    """Compute the row count, total ``usd_cost`` and first ``purchase_day`` per ``match_key``."""
    return aggregate_by_match_key(
        purchases,
        count("*").alias("purchase_rows"),
        F.sum("usd_cost").alias("usd_cost"),
        utc_date(F.min("event_timestamp")).alias("purchase_day"),
    )


def build_aggregated_fact(
    spark: SparkSession,
    source: Source,
    battles_by: Sequence[Column | str] = (),
    ships_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Build the fact table aggregated by session, ``session_day`` and ``is_spender``.

    ``fact_rows`` is the number of wide fact rows each row represents, and ``revenue`` is their
    total cost. ``purchase_day`` is the session's earliest purchase date, and ``battle_rows`` is
    null for sessions without a battle. ``battles_by`` and ``ships_by`` add grouping columns.
    """
    return _join_event_aggregates(
        *(read_table(spark, source, name) for name in _JOINED_TABLES),
        battles_by,
        ships_by
    )


def compute_recent_revenue(
    spark: SparkSession, source: Source, periods: Periods
) -> DataFrame:
    """Compute ``revenue`` and ``purchase_day`` for the sessions in ``periods``.

    Values match ``build_aggregated_fact``. Battles and ship transactions of any date can fan out a
    purchase, but only if they belong to a recent session with a purchase. The rest, an increasing
    share as history grows, are filtered out before the shuffle.
    """
    sessions, purchases, *other_events = (
        read_table(spark, source, name) for name in _JOINED_TABLES
    )
    sessions = periods.recent(sessions)
    filter_keys = sessions.select(join_key()), purchases.select(join_key())
    battles, ships = (
        prefilter_by_keys(df, join_key(), *filter_keys) for df in other_events
    )
    return _join_event_aggregates(sessions, purchases, battles, ships).select(
        "session_user_id",
        "session_day",
        "is_spender",
        "purchase_day",
        "usd_cost",
        "revenue",
    )


def _join_event_aggregates(
    sessions: DataFrame,
    purchases: DataFrame,
    battles: DataFrame,
    ships: DataFrame,
    battles_by: Sequence[Column | str] = (),
    ships_by: Sequence[Column | str] = (),
) -> DataFrame:
    row_count = count("*")
    return (
        aggregate_session_starts(sessions)
        .join(aggregate_session_purchases(purchases), "match_key", "left")
        .join(
            aggregate_by_match_key(
                battles, row_count.alias("battle_rows"), by=battles_by
            ),
            "match_key",
            "left",
        )
        .join(
            aggregate_by_match_key(ships, row_count.alias("ship_rows"), by=ships_by),
            "match_key",
            "left",
        )
        .selectExpr(
            "*",
            "session_rows * coalesce(battle_rows, 1) * coalesce(ship_rows, 1) AS purchase_repeats",
            "purchase_repeats * coalesce(purchase_rows, 1) AS fact_rows",
            "purchase_repeats * usd_cost AS revenue",
        )
    )


def _match_key() -> Column:
    return key_or_surrogate(join_key(), "user_id").alias("match_key")
