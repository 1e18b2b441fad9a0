"""All general KPIs, computed in a single pass over the events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from keelson.functions.columns import flag_column, only_if
from keelson.functions.money import ratio, sum_amount
from keelson.operators.events import distinct_user_ids
from keelson.operators.periods import Periods
from keelson.plans.kpis.folded_fact import compute_recent_revenue
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import REGISTRATIONS


def general_kpis(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute active users, new users, spenders, revenue, ARPU and ARRPU for each period.

    Produces the metrics of eighteen views at the cost of one, without a materialized fact table.
    """
    periods = Periods(as_of)
    registered_users = distinct_user_ids(read_table(spark, source, REGISTRATIONS))
    return (
        periods.label(compute_recent_revenue(spark, source, periods), "session_day")
        .groupBy("period", col("session_user_id").alias("user_id"))
        .agg(
            bool_or("is_spender").alias("is_spender"),
            F.sum("revenue").alias("spent"),
            F.sum(only_if("is_spender", "revenue")).alias("spent_as_spender"),
        )
        .join(
            registered_users.select("user_id", flag_column("registered")),
            "user_id",
            "left",
        )
        .unionByName(periods.blanks(spark), allowMissingColumns=True)
        .groupBy("period")
        .agg(
            count("user_id").alias("active_users"),
            count("registered").alias("new_users"),
            count(only_if("is_spender", "user_id")).alias("spenders"),
            sum_amount("spent").alias("revenue"),
            sum_amount("spent_as_spender").alias("spender_revenue"),
        )
        .withColumn("arpu", ratio("revenue", "active_users"))
        .withColumn("arrpu", ratio("spender_revenue", "spenders"))
    )
