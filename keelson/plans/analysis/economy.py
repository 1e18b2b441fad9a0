"""In-game currency inflows and outflows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from keelson.functions.dates import utc_date
from keelson.operators.events import select_distinct_events, union_by_name
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import PURCHASES, SHIP_TRANSACTIONS

# Amount column per currency, for purchase grants and for ship transaction balance changes.
GRANT_AMOUNT_COLUMNS = {
    "silver": "silver_amount",
    "gold": "gold_amount",
    "free_xp": "free_xp_amount",
}
TRANSACTION_AMOUNT_COLUMNS = {
    "silver": "sc_amount",
    "gold": "hc_amount",
    "free_xp": "free_xp_amount",
    "ranked_coin": "ranked_coin_amount",
}


def currency_flow_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily totals per currency: bought with money, earned from ships and spent on ships.

    A persistently positive ``net_flow`` indicates inflation. Refunded purchases grant nothing.
    """
    purchases = read_table(spark, source, PURCHASES).filter(
        "usd_cost IS NULL OR usd_cost >= 0"
    )
    transactions = read_table(spark, source, SHIP_TRANSACTIONS)
    change = col("change")
    return (
        union_by_name(
            [
                _unpivot_currency_amounts(purchases, GRANT_AMOUNT_COLUMNS, "grant"),
                _unpivot_currency_amounts(
                    transactions, TRANSACTION_AMOUNT_COLUMNS, "change"
                ),
            ]
        )
        .groupBy("event_date", "currency")
        .agg(
            zeroifnull(F.sum("grant")).alias("bought"),
            F.sum(greatest(change, lit(0))).alias("earned"),
            F.sum(greatest(-change, lit(0))).alias("spent"),
        )
        .withColumn("net_flow", col("bought") + col("earned") - col("spent"))
    )


def _unpivot_currency_amounts(
    events: DataFrame, amount_cols: dict[str, str], value_col: str
) -> DataFrame:
    """Unpivot timestamped events to one row per event and ``currency`` with a non-zero amount.

    Amounts are cast to a wide decimal to prevent overflow.
    """
    amounts = select_distinct_events(
        events.filter("event_timestamp IS NOT NULL"),
        utc_date().alias("event_date"),
        *(col(column).alias(currency) for currency, column in amount_cols.items()),
    )
    return (
        amounts.unpivot("event_date", list(amount_cols), "currency", value_col)
        .filter(col(value_col) != 0)
        .withColumn(value_col, col(value_col).cast("decimal(28,0)"))
    )
