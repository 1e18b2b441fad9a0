"""Two-week churn and revenue predictions for recently active users.

Models are trained on a snapshot taken two weeks before the cutoff, so all labels are observed
before the cutoff. No data from the cutoff onward leaks into training or predictions.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    datediff,
    expr,
    lit,
    log,
    sign,
    struct,
)

from keelson.functions.columns import only_if
from keelson.functions.dates import before, get_reporting_day
from keelson.functions.money import sum_amount_or_zero
from keelson.plans.marts.users import aggregate_user_days
from keelson.plans.models.linear import (
    LinearModel,
    fit_amount_model,
    fit_probability_model,
    log1p_sum,
)
from keelson.sources.inputs import Source, read_available_columns
from keelson.sources.schemas import BATTLES, PURCHASES, SESSIONS, SHIP_TRANSACTIONS
from keelson.sources.scratch import materialize
from keelson.sources.warehouse import Output, open_warehouse

HORIZON_DAYS = 14


def latest_cutoff() -> date:
    """Return the default cutoff: the latest with fully observed labels on the reporting day."""
    return get_reporting_day() - timedelta(HORIZON_DAYS - 1)


def churn_prediction(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cutoff: date | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict each user's probability of having no session in the two weeks from ``cutoff``.

    ``churned`` is the outcome observed so far. If ``train`` is false, the saved model is used.
    """
    warehouse = open_warehouse(spark, output)
    train_df, score_df = _build_train_and_score_snapshots(spark, source, cutoff, train)
    if train:
        fit_probability_model(train_df, col("churned")).save(warehouse, "churn")
    probability = LinearModel.load(warehouse, "churn").prediction()
    return score_df.select("user_id", probability.alias("churn_probability"), "churned")


def user_revenue_forecast(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cutoff: date | None = None,
    train: bool = True,
) -> DataFrame:
    """Forecast each user's expected revenue in the two weeks from ``cutoff``.

    Most users spend nothing, so one model predicts the probability of paying and another the amount
    a payer spends. ``actual_revenue`` is the revenue observed so far. If ``train`` is false, the
    saved models are used.
    """
    warehouse = open_warehouse(spark, output)
    train_df, score_df = _build_train_and_score_snapshots(spark, source, cutoff, train)
    revenue = col("actual_revenue")
    if train:
        fit_probability_model(train_df, revenue > 0).save(warehouse, "paying")
        fit_amount_model(train_df, revenue).save(warehouse, "spend")
    pay_probability, amount = (
        LinearModel.load(warehouse, name).prediction() for name in ("paying", "spend")
    )
    return score_df.select(
        "user_id", (pay_probability * amount).alias("predicted_revenue"), revenue
    )


def _build_train_and_score_snapshots(
    spark: SparkSession, source: Source, cutoff: date | None, train: bool
) -> tuple[DataFrame, DataFrame]:
    """Build the training snapshot (two weeks before ``cutoff``) and the scoring snapshot."""
    cutoff = cutoff or latest_cutoff()
    date_filter = before(cutoff + timedelta(HORIZON_DAYS))
    tables = (SESSIONS, BATTLES, PURCHASES, SHIP_TRANSACTIONS)
    user_days_df = aggregate_user_days(
        {
            name: read_available_columns(spark, source, name).filter(date_filter)
            for name in tables
        }
    )
    if train:
        user_days_df = materialize(user_days_df)
    features = _features()
    train_cutoff = cutoff - timedelta(HORIZON_DAYS)
    return _build_snapshot(user_days_df, train_cutoff, features), _build_snapshot(
        user_days_df, cutoff, features
    )


def _features() -> Column:
    """Aggregate a user's daily activity into features. ``age`` is in days before the cutoff."""
    lookback = {days: col("age").between(1, days) for days in (3, 7, 14, 28)}
    is_active = sign("session_starts")
    return struct(
        F.min(only_if("age >= 1 AND session_starts > 0", "age")).alias(
            "days_since_session"
        ),
        log(F.max("age")).alias("days_known"),
        *(
            log1p_sum(is_active, in_window).alias(f"active_days_{days}")
            for days, in_window in lookback.items()
        ),
        log1p_sum(col("session_starts"), lookback[14]).alias("sessions_14"),
        log1p_sum(col("battle_count"), lookback[14]).alias("battles_14"),
        log1p_sum(col("ships_bought") + col("ships_sold"), lookback[14]).alias(
            "ships_traded_14"
        ),
        log1p_sum(col("purchase_count"), lookback[14]).alias("purchases_14"),
        log1p_sum(col("purchase_count"), lookback[28]).alias("purchases_28"),
        log1p_sum(col("revenue"), lookback[28]).alias("revenue_28"),
        bool_or(only_if("age >= 1", "is_spender")).cast("int").alias("flagged_spender"),
    )


def _build_snapshot(
    user_days_df: DataFrame, cutoff: date, features: Column
) -> DataFrame:
    """Return one row per user with a session in the two weeks before ``cutoff``.

    ``user_days_df`` is the output of ``aggregate_user_days``. Each row has ``features`` from before
    the cutoff and labels from the two weeks starting at the cutoff.
    """
    return (
        user_days_df.filter(col("event_date") < cutoff + timedelta(HORIZON_DAYS))
        .withColumn("age", datediff(lit(cutoff), "event_date"))
        .groupBy("user_id")
        .agg(
            features.alias("features"),
            bool_and(expr("age >= 1 OR session_starts = 0")).alias("churned"),
            sum_amount_or_zero(only_if("age < 1", "revenue")).alias("actual_revenue"),
        )
        .filter(col("features.days_since_session") <= HORIZON_DAYS)
    )
