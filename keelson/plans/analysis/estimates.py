"""Approximate metrics computed from sketches whose size is independent of the player count."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_percentile,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
    zeroifnull,
)

from keelson.functions.dates import resolve_date_range, utc_date
from keelson.operators.events import filter_attributable, union_by_name
from keelson.operators.merge import replace_where
from keelson.operators.periods import HistoricalPeriods, Periods
from keelson.plans.metrics.revenue import user_revenue_totals
from keelson.sources.inputs import Source, read_available_columns, read_table
from keelson.sources.schemas import BATTLES, SESSIONS
from keelson.sources.warehouse import MARTS, Output, open_warehouse

# Sketches of 2^15 registers take 16 KB and have a standard error of about 0.6%.
USER_SKETCH_BITS = 15

# A quantile's rank error is at most the number of users divided by this value.
QUANTILE_ACCURACY = 10_000

# Minimum share of a day's rows for an account to be reported. The sketch's count error is at most
# 3.5 / MAX_TRACKED_PLAYERS of those rows, so no account above 1% is missed and none below 0.5% is
# reported.
HEAVY_HITTER_SHARE = 0.0075
MAX_TRACKED_PLAYERS = 4096


def build_daily_user_sketches(sessions: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active users per ``day``."""
    # Hash IDs first because the sketch ignores empty strings, which are valid user IDs.
    sketch = hll_sketch_agg(xxhash64("user_id"), USER_SKETCH_BITS)
    return (
        filter_attributable(sessions)
        .groupBy(utc_date().alias("day"))
        .agg(sketch.alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame, periods: HistoricalPeriods) -> DataFrame:
    """Estimate active users for each period by merging the daily sketches."""
    estimate = zeroifnull(hll_sketch_estimate(hll_union_agg("sketch")))
    return (
        union_by_name(
            [periods.label(sketches, "day"), periods.blanks(sketches.sparkSession)]
        )
        .groupBy("as_of", "period")
        .agg(estimate.alias("active_users_estimate"))
    )


def approx_active_users(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write daily sketches for the date range and its lookback, then estimate active users."""
    first_day, last_day = resolve_date_range(first_day, last_day)
    periods = HistoricalPeriods(first_day, last_day)
    sketches = build_daily_user_sketches(
        periods.covered(read_available_columns(spark, source, SESSIONS))
    )
    table = open_warehouse(spark, output).table(MARTS, "daily_user_sketch")
    replace_where(table, sketches, col("day").between(periods.earliest, last_day))
    return estimate_active_users(table.read(), periods)


def approx_spend_quantiles(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of spend per paying user in each period."""
    user_revenue = user_revenue_totals(spark, source, as_of).filter(
        "revenue IS NOT NULL"
    )
    quantiles = approx_percentile("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        union_by_name([user_revenue, Periods(as_of).blanks(spark)])
        .groupBy("period")
        .agg(count("revenue").alias("paying_users"), quantiles.alias("q"))
        .selectExpr(
            "period", "paying_users", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def approx_heavy_players(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy-hitter accounts in each day's battle rows, such as bots and shared logins.

    Each task shuffles one frequent-items sketch per day instead of a count for every player.
    """
    # At most 1 / HEAVY_HITTER_SHARE accounts can reach the threshold; double it to allow for error.
    k = lit(int(2 / HEAVY_HITTER_SHARE))
    top_players = call_function("approx_top_k", "user_id", k, lit(MAX_TRACKED_PLAYERS))
    return (
        filter_attributable(read_table(spark, source, BATTLES))
        .groupBy(utc_date().alias("event_date"))
        .agg(count("*").alias("day_rows"), top_players.alias("leaders"))
        .select(
            "event_date", "day_rows", inline("leaders").alias("user_id", "row_estimate")
        )
        .filter(col("row_estimate") >= col("day_rows") * HEAVY_HITTER_SHARE)
        .select("event_date", "user_id", "day_rows", "row_estimate")
    )
