"""Purchase audits: reused receipts and spender flags that are inconsistent with purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, sha2, zeroifnull

from keelson.functions.columns import flag_column
from keelson.functions.money import TOTAL_TYPE, sum_amount_or_zero
from keelson.operators.events import select_distinct_events, union_by_name
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import PURCHASES, SESSIONS


def receipt_reuse_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the store receipts used for more than one purchase, a sign of replay fraud.

    A store pays once per receipt, so ``revenue_at_risk`` sums all but the most expensive purchase.
    Refunds are excluded. Receipts are long and sensitive, so only their SHA-256 hash is kept.
    """
    purchases_df = select_distinct_events(
        read_table(spark, source, PURCHASES).filter(
            "platform_purchase_key != '' AND (usd_cost IS NULL OR usd_cost >= 0)"
        ),
        sha2("platform_purchase_key", 256).alias("receipt_hash"),
        "user_id",
        "event_timestamp",
        zeroifnull("usd_cost").alias("cost"),
    )
    receipts_df = purchases_df.groupBy("receipt_hash").agg(
        count("*").alias("purchase_count"),
        count_distinct("user_id").alias("user_count"),
        F.min("event_timestamp").alias("first_used_at"),
        F.max("event_timestamp").alias("last_used_at"),
        (F.sum("cost") - F.max("cost")).cast(TOTAL_TYPE).alias("revenue_at_risk"),
    )
    return receipts_df.filter("purchase_count > 1")


def spender_flag_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return user counts and revenue by ``flagged`` (as a spender in any session) and ``paid``.

    The spender KPIs rely only on the flag, so they omit unflagged payers, while flagged users
    without a purchase lower the average.
    """
    sessions_df = read_table(spark, source, SESSIONS).select(
        "user_id", "user_is_spender"
    )
    purchases_df = select_distinct_events(
        read_table(spark, source, PURCHASES), "user_id", "usd_cost", flag_column("paid")
    )
    return (
        union_by_name([sessions_df, purchases_df])
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            (count_if("user_is_spender") > 0).alias("flagged"),
            (count("paid") > 0).alias("paid"),
            F.sum("usd_cost").alias("usd_cost"),
        )
        .groupBy("flagged", "paid")
        .agg(
            count("*").alias("user_count"),
            sum_amount_or_zero("usd_cost").alias("revenue"),
        )
    )
