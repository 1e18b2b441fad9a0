"""Ship ownership, co-purchase and battle usage analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lead,
    lit,
    rank,
    sequence,
    when,
)

from keelson.functions.dates import resolve_date_range, until_end_of, utc_date
from keelson.operators.co_ownership import item_pairs, count_common_owners
from keelson.operators.events import filter_attributable, select_distinct_events
from keelson.operators.periods import Periods
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import BATTLES, SHIP_TRANSACTIONS
from keelson.sources.scratch import materialize


def ship_holdings_daily(
    spark: SparkSession,
    source: Source,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute each user's end-of-day ship holdings as cumulative purchases minus sales.

    Transactions before ``first_day`` are rolled into that day's net change, so the running balance
    processes at most one row per reported day. Balances are forward-filled until the next change.
    """
    first_day, last_day = resolve_date_range(first_day, last_day)
    transactions = (
        filter_attributable(read_table(spark, source, SHIP_TRANSACTIONS))
        .filter("ship_id IS NOT NULL AND sc_amount != 0")
        .filter(until_end_of(last_day))
    )
    changes = select_distinct_events(
        transactions,
        "user_id",
        "ship_id",
        greatest(utc_date(), lit(first_day)).alias("day"),
        when(col("sc_amount") < 0, 1).otherwise(-1).alias("change"),
    )
    holding_window = Window.partitionBy("user_id", "ship_id").orderBy("day")
    return (
        changes.groupBy("user_id", "ship_id", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("quantity", F.sum("change").over(holding_window))
        .withColumn(
            "until", coalesce(lead("day").over(holding_window) - 1, lit(last_day))
        )
        .filter("quantity > 0 AND day <= until")
        .withColumn("holding_day", explode(sequence("day", "until")))
        .select("user_id", "ship_id", "holding_day", "quantity")
    )


def ships_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return ship pairs with a common buyer and their ``lift`` (observed / expected co-buyers)."""
    ship_purchases = (
        read_table(spark, source, SHIP_TRANSACTIONS)
        .filter("user_id IS NOT NULL AND ship_id IS NOT NULL AND sc_amount < 0")
        .selectExpr("user_id AS owner", "ship_id AS item")
    )
    return (
        item_pairs(materialize(count_common_owners(ship_purchases)))
        .withColumn("buyers", ship_purchases.agg(count_distinct("owner")).scalar())
        .selectExpr(
            "item_a AS ship_a",
            "item_b AS ship_b",
            "owners AS both_buyers",
            "a_owners AS a_buyers",
            "b_owners AS b_buyers",
            "double(owners) * buyers / (double(a_owners) * b_owners) AS lift",
        )
    )


def ship_usage_by_mode(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Rank ships by battle entries in each period, mode and tier, with their share of entries.

    Window partitions hold one aggregated row per ship, so the catalogue size bounds them.
    """
    periods = Periods(as_of)
    group_cols = ["multiplayer_battle_mode", "ship_tier", "ship_id"]
    battles = periods.recent(read_table(spark, source, BATTLES)).filter(
        "ship_id IS NOT NULL"
    )
    entries = select_distinct_events(
        battles, *group_cols, "user_id", utc_date().alias("day")
    )
    tier_window = Window.partitionBy("period", "multiplayer_battle_mode", "ship_tier")
    return (
        periods.label(entries, "day")
        .groupBy("period", *group_cols)
        .agg(
            count("*").alias("entry_count"),
            count_distinct("user_id").alias("player_count"),
        )
        .withColumn(
            "pick_share", col("entry_count") / F.sum("entry_count").over(tier_window)
        )
        .withColumn("usage_rank", rank().over(tier_window.orderBy(desc("entry_count"))))
    )
