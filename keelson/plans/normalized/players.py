"""User dimensions: registration demographics and SCD Type 2 state history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    nullif,
    regexp_extract,
    struct,
    year,
)

from keelson.functions.columns import constant_map
from keelson.functions.dates import utc_date
from keelson.functions.text import lower_code, upper_code
from keelson.operators.events import select_distinct_events, latest_values
from keelson.operators.timelines import build_scd2_history
from keelson.sources.inputs import Source, read_available_columns
from keelson.sources.schemas import REGISTRATIONS, SESSIONS
from keelson.sources.warehouse import NORMALIZED, Output, open_warehouse

TRACKED_STATE_COLUMNS = ("user_is_spender", "user_is_premium", "user_clan_id")

# Gender abbreviations to expand, and the placeholder for a missing value. Other values are kept.
GENDER_ALIASES = {"f": "female", "m": "male"}
UNKNOWN_GENDER = "unknown"
# Clients default to this year, so it is far more often a placeholder than a real birth year.
DEFAULT_BIRTH_YEAR = 1970


def player_history_dimension(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return SCD Type 2 user history, one row per run of sessions in the same state."""
    sessions_df = read_available_columns(spark, source, SESSIONS)
    history_df = build_scd2_history(
        sessions_df, "user_id", "event_timestamp", "event_id", TRACKED_STATE_COLUMNS
    )
    return open_warehouse(spark, output).store(NORMALIZED, "player_history", history_df)


def player_demographics(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return one cleaned row per registered user, excluding name and email address.

    Each attribute comes from the user's latest registration that has a valid value for it.
    """
    gender = nullif(lower_code("gender"), lit(UNKNOWN_GENDER))
    attributes = {
        "country": upper_code("user_country"),
        "gender": coalesce(constant_map(GENDER_ALIASES)[gender], gender),
        "birth_year": nullif(year(utc_date("birth_year")), lit(DEFAULT_BIRTH_YEAR)),
        "email_domain": lower_code(regexp_extract("email", "@([^@]*)$", 1)),
    }
    cleaned_df = (
        read_available_columns(spark, source, REGISTRATIONS)
        .filter("user_id IS NOT NULL")
        .withColumns(attributes)
    )
    users_df = (
        select_distinct_events(
            cleaned_df, "user_id", "event_timestamp", "event_id", *attributes
        )
        .groupBy("user_id")
        .agg(
            F.min("event_timestamp").alias("registered_at"),
            count("*").alias("registrations"),
            *latest_values(attributes, struct("event_timestamp", "event_id")),
        )
    )
    return open_warehouse(spark, output).store(
        NORMALIZED, "player_demographics", users_df
    )
