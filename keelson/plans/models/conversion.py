"""Predict from first-day activity whether a new user will purchase in the following week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, zeroifnull

from keelson.functions.columns import only_if
from keelson.functions.dates import get_reporting_day, until_end_of
from keelson.operators.events import first_day_per_user
from keelson.plans.marts.users import aggregate_user_days
from keelson.plans.models.linear import LinearModel, fit_probability_model, log1p_sum
from keelson.sources.inputs import Source, read_available_columns
from keelson.sources.schemas import (
    BATTLES,
    PURCHASES,
    REGISTRATIONS,
    SESSIONS,
    SHIP_TRANSACTIONS,
)
from keelson.sources.scratch import materialize
from keelson.sources.warehouse import Output, open_warehouse

MODEL_NAME = "conversion"
CONVERSION_DAYS = 7

# Feature name -> SQL expression for a daily value, summed through the end of registration day.
FEATURES = {
    "first_sessions": "session_starts",
    "first_battles": "battle_count",
    "first_purchases": "purchase_count",
    "first_revenue": "revenue",
    "first_ships_bought": "ships_bought",
    "flagged_spender": "int(is_spender)",
}


def new_user_conversion_prediction(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_day: date | None = None,
    last_day: date | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict each new user's probability of purchasing 1 to 7 days after registration.

    Scores users who registered from ``first_day`` to ``last_day``. The model is trained on users
    whose seven-day conversion window ended before ``first_day``. ``converted`` is the outcome
    observed so far. If ``train`` is False, the saved model is used. The date range defaults to the
    latest two weeks with complete labels as of the reporting day.
    """
    last_day = last_day or get_reporting_day() - timedelta(CONVERSION_DAYS)
    first_day = first_day or last_day - timedelta(13)
    warehouse = open_warehouse(spark, output)
    users = _build_labeled_features(
        spark, source, last_day + timedelta(CONVERSION_DAYS)
    )
    if train:
        users = materialize(users)
        training_set = users.filter(
            col("registration_day") < first_day - timedelta(CONVERSION_DAYS)
        )
        fit_probability_model(training_set, col("converted")).save(
            warehouse, MODEL_NAME
        )
    probability = LinearModel.load(warehouse, MODEL_NAME).prediction()
    return users.filter(col("registration_day").between(first_day, last_day)).select(
        "user_id",
        "registration_day",
        probability.alias("conversion_probability"),
        "converted",
    )


def _build_labeled_features(
    spark: SparkSession, source: Source, cutoff_day: date
) -> DataFrame:
    """Build the features and conversion label for each registered user."""

    def read_events(table_name: str) -> DataFrame:
        return read_available_columns(spark, source, table_name).filter(
            until_end_of(cutoff_day)
        )

    table_names = (SESSIONS, BATTLES, PURCHASES, SHIP_TRANSACTIONS)
    days_since_registration = datediff("event_date", "registration_day")
    features = (
        log1p_sum(F.expr(expr), days_since_registration <= 0).alias(name)
        for name, expr in FEATURES.items()
    )
    purchases_in_window = F.sum(
        only_if(days_since_registration.between(1, CONVERSION_DAYS), "purchase_count")
    )
    return (
        first_day_per_user(read_events(REGISTRATIONS), "registration_day")
        .join(
            aggregate_user_days({name: read_events(name) for name in table_names}),
            "user_id",
            "left",
        )
        .groupBy("user_id", "registration_day")
        .agg(
            struct(*features).alias("features"),
            (zeroifnull(purchases_in_window) > 0).alias("converted"),
        )
    )
