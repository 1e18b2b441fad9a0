"""Streaming purchase jobs: hourly revenue, payer totals and session attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, timestamp_seconds, when

from keelson.functions.dates import (
    DAY,
    HOUR,
    seconds_between,
    shifted_days,
    time_bucket,
    utc_date,
)
from keelson.functions.money import sum_amount
from keelson.operators.broadcasts import prefilter_for_join
from keelson.operators.events import (
    filter_attributable,
    filter_session_events,
    union_by_name,
)
from keelson.operators.fan_out import JoinSide, fan_out_join
from keelson.operators.merge import merge_aggregates, insert_new
from keelson.sources.inputs import Source, stream_table
from keelson.sources.schemas import PURCHASES, SESSIONS
from keelson.sources.warehouse import Output, open_warehouse
from keelson.streaming.runner import Stream


def stream_hourly_revenue(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Maintain deduplicated purchase, refund and revenue totals per UTC hour and platform."""
    stream = Stream(open_warehouse(spark, output), "hourly_revenue")
    purchases_table = stream.table("hourly_revenue_purchase", "event_date")
    revenue_table = stream.table("hourly_revenue")

    def process_batch(purchases: DataFrame, batch_id: str) -> None:
        new_purchases = insert_new(
            purchases_table, purchases.distinct(), ["event_id"], batch_id
        ).read_last_batch()
        increments = new_purchases.select(
            timestamp_seconds(time_bucket("event_timestamp", HOUR) * HOUR).alias(
                "hour_start"
            ),
            "platform",
            lit(1).alias("purchase_count"),
            when(col("usd_cost") < 0, 1).otherwise(0).alias("refund_count"),
            col("usd_cost").alias("revenue"),
        )
        merge_aggregates(
            revenue_table,
            increments,
            ["hour_start", "platform"],
            _aggregate_by_hour,
            batch_id,
        )

    valid_purchases = stream_table(spark, source, PURCHASES).filter(
        "event_timestamp IS NOT NULL"
    )
    stream.run(
        _select_with_event_date(valid_purchases, "platform", "usd_cost"),
        process_batch,
        every,
    )
    return revenue_table.read()


def stream_payer_totals(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Maintain each payer's first and last purchase and lifetime spend, ignoring duplicate events.

    The table is partitioned by last purchase date. Frequent payers therefore cluster in recent
    partitions, and a micro-batch rewrites only the partitions that its payers move out of.
    """
    stream = Stream(open_warehouse(spark, output), "payer_totals")
    purchases_table = stream.table("payer_purchase", "event_date")
    totals_table = stream.table("payer_totals", "last_day")

    def process_batch(purchases: DataFrame, batch_id: str) -> None:
        new_purchases = insert_new(
            purchases_table, purchases.distinct(), ["event_id"], batch_id
        ).read_last_batch()
        increments = new_purchases.selectExpr(
            "user_id",
            "event_timestamp AS first_purchase_at",
            "event_id AS first_event_id",
            "product_name AS first_product",
            "event_timestamp AS last_purchase_at",
            "1L AS purchase_count",
            "usd_cost AS revenue",
        )
        merge_aggregates(
            totals_table, increments, ["user_id"], _aggregate_by_payer, batch_id
        )

    purchases = filter_attributable(stream_table(spark, source, PURCHASES))
    stream.run(
        _select_with_event_date(purchases, "user_id", "product_name", "usd_cost"),
        process_batch,
        every,
    )
    return totals_table.read().drop("first_event_id", "last_day")


def stream_session_purchases(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Join each purchase to every start event of its session in the preceding 24 hours.

    A pair is appended by the first micro-batch in which both of its events are available.
    """
    stream = Stream(open_warehouse(spark, output), "session_purchases")
    events_table = stream.table("session_purchase_event", "event_date")
    pairs_table = stream.table("session_purchase", "purchase_day")

    def process_batch(events: DataFrame, batch_id: str) -> None:
        tagged_events = events.distinct().withColumn("batch", lit(batch_id))
        insert_new(events_table, tagged_events, ["is_start", "event_id"], batch_id)
        candidates = events_table.read(
            shifted_days(events_table.last_batch_partitions(), -1, 0, 1)
        )
        if pairs_table.exists():
            candidates = prefilter_for_join(
                candidates, events.select("session_id", "user_id")
            )
        pairs_table.append(
            _find_new_pairs(candidates.withColumn("is_new", col("batch") == batch_id)),
            batch_id,
        )

    def read_event_stream(table_name: str, *columns: str) -> DataFrame:
        session_events = filter_session_events(
            filter_attributable(stream_table(spark, source, table_name))
        )
        return _select_with_event_date(
            session_events, "user_id", "session_id", *columns
        ).withColumns(
            {
                "event_id": col("event_id").cast("string"),
                "is_start": lit(table_name == SESSIONS),
            }
        )

    stream.run(
        union_by_name(
            [read_event_stream(SESSIONS), read_event_stream(PURCHASES, "usd_cost")]
        ),
        process_batch,
        every,
    )
    return pairs_table.read().drop("purchase_day")


def _select_with_event_date(events: DataFrame, *columns: str) -> DataFrame:
    return events.select(
        "event_id", "event_timestamp", *columns, utc_date().alias("event_date")
    )


def _aggregate_by_hour(entries: DataFrame) -> DataFrame:
    return entries.groupBy("hour_start", "platform").agg(
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("refund_count").alias("refund_count"),
        sum_amount("revenue").alias("revenue"),
    )


def _aggregate_by_payer(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("user_id")
        .agg(
            F.min(struct("first_purchase_at", "first_event_id", "first_product")).alias(
                "first"
            ),
            F.max("last_purchase_at").alias("last_purchase_at"),
            F.sum("purchase_count").alias("purchase_count"),
            sum_amount("revenue").alias("revenue"),
        )
        .select("user_id", "first.*", "last_purchase_at", "purchase_count", "revenue")
        .withColumn("last_day", utc_date("last_purchase_at"))
    )


def _find_new_pairs(events: DataFrame) -> DataFrame:
    """Return the (session start, purchase) pairs in ``events`` where at least one side is new.

    The purchase join key includes the event date and the ``is_new`` flag. Each session start is
    exploded to match its own date and the next: always for new purchases, and for old ones only if
    the start itself is new. A single join therefore finds all pairs without comparing two old
    events or events that are days apart.
    """
    purchases = events.filter("NOT is_start").selectExpr(
        "struct(session_id, user_id, event_date, is_new) AS purchase_key",
        "event_id AS purchase_event_id",
        "user_id",
        "session_id",
        "event_timestamp AS purchased_at",
        "usd_cost",
    )
    session_starts = (
        events.filter("is_start")
        .withColumn("event_date", expr("explode(array(event_date, event_date + 1))"))
        .withColumn(
            "is_new", expr("explode(if(is_new, array(true, false), array(true)))")
        )
        .selectExpr(
            "struct(session_id, user_id, event_date, is_new) AS start_key",
            "bigint(event_id) AS session_event_id",
            "event_timestamp AS started_at",
        )
    )
    candidates = fan_out_join(
        JoinSide(purchases, "purchase_key", "purchase_event_id"),
        [JoinSide(session_starts, "start_key", "session_event_id")],
    )
    return candidates.filter(
        seconds_between("started_at", "purchased_at").between(0, DAY)
    ).select(
        "session_event_id",
        "purchase_event_id",
        "user_id",
        "session_id",
        "started_at",
        "purchased_at",
        "usd_cost",
        utc_date("purchased_at").alias("purchase_day"),
    )
