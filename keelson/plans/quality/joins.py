"""Audits of the star schema join: orphan events, join key collisions and fan-out."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from keelson.functions.keys import join_key
from keelson.functions.money import sum_amount
from keelson.operators.events import (
    select_distinct_events,
    filter_session_events,
    union_by_name,
)
from keelson.operators.skew import spread_join
from keelson.plans.kpis.folded_fact import build_aggregated_fact, aggregate_by_match_key
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import (
    BATTLES,
    EVENT_TABLES,
    PURCHASES,
    SESSIONS,
    SHIP_TRANSACTIONS,
)


def orphan_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return battles, purchases and ship transactions that match no session.

    These events are missing from the fact table. ``reason`` is ``null_key`` if the join key is
    null, and ``no_session`` if the session start event is missing.
    """
    id_columns = [col("event_id").cast("string"), "user_id", "session_id"]
    extra_columns = {BATTLES: [], PURCHASES: ["usd_cost"], SHIP_TRANSACTIONS: []}
    events_df = union_by_name(
        read_table(spark, source, name).select(
            lit(name).alias("table_name"), *id_columns, *extra
        )
        for name, extra in extra_columns.items()
    )
    session_keys_df = (
        filter_session_events(read_table(spark, source, SESSIONS))
        .select(join_key())
        .distinct()
    )
    orphans_df = spread_join(
        events_df.select("*", join_key()), session_keys_df, ["join_key"], "anti"
    )
    reason = when(isnull("join_key"), "null_key").otherwise("no_session")
    return orphans_df.select(
        "table_name", *id_columns, reason.alias("reason"), "usd_cost"
    ).distinct()


def join_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the (session_id, user_id) pairs whose join key collides with another pair's.

    A key of n characters splits in at most n + 1 ways, which bounds the window partition size.
    """
    ids_df = union_by_name(
        filter_session_events(read_table(spark, source, name)).select(
            "session_id", "user_id"
        )
        for name in EVENT_TABLES
    )
    return (
        ids_df.groupBy("session_id", "user_id")
        .agg(join_key(), count("*").alias("row_count"))
        .withColumn("pair_count", count("*").over(Window.partitionBy("join_key")))
        .filter("pair_count > 1")
        .select("join_key", "session_id", "user_id", "pair_count", "row_count")
    )


def fact_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure join fan-out and revenue overcounting in the wide fact table per session day.

    ``single_revenue`` counts each of the day's purchases once. The wide fact is never materialized.
    """
    row_totals = [F.sum(name).alias(name) for name in ("session_rows", "fact_rows")]
    key_totals_df = (
        build_aggregated_fact(spark, source)
        .groupBy("match_key", "session_day")
        .agg(*row_totals, F.sum("revenue").alias("revenue"))
    )
    purchases_df = select_distinct_events(
        read_table(spark, source, PURCHASES), "session_id", "user_id", "usd_cost"
    )
    return (
        key_totals_df.join(
            aggregate_by_match_key(purchases_df, F.sum("usd_cost").alias("booked")),
            "match_key",
            "left",
        )
        .groupBy("session_day")
        .agg(
            *row_totals,
            F.max(expr("fact_rows DIV session_rows")).alias("max_fanout"),
            sum_amount("revenue").alias("fact_revenue"),
            sum_amount("booked").alias("single_revenue"),
        )
    )
