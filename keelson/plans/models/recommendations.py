"""Per-user ship recommendations based on co-ownership."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelson.functions.dates import before
from keelson.operators.co_ownership import recommend_items
from keelson.operators.events import union_by_name
from keelson.plans.models.outlook import latest_cutoff
from keelson.sources.inputs import Source, read_available_columns
from keelson.sources.schemas import BATTLES, SHIP_TRANSACTIONS
from keelson.sources.scratch import materialize
from keelson.sources.warehouse import MARTS, Output, open_warehouse

NUM_RECOMMENDATIONS = 10


def ship_recommendations(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cutoff: date | None = None,
    top: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Write and return each user's ``top`` recommendations among ships that only other users own.

    A user counts as owning a ship if they bought it or used it in a battle before ``cutoff``.
    """
    cutoff = cutoff or latest_cutoff()
    event_dfs = [
        read_available_columns(spark, source, BATTLES),
        read_available_columns(spark, source, SHIP_TRANSACTIONS).filter(
            "sc_amount < 0"
        ),
    ]
    ownership_df = union_by_name(
        df.filter(before(cutoff)).selectExpr("user_id AS owner", "ship_id AS item")
        for df in event_dfs
    )
    recommendations_df = recommend_items(
        materialize(ownership_df.dropna().distinct()), top
    ).selectExpr("owner AS user_id", "rank AS recommendation_rank", "item AS ship_id")
    return open_warehouse(spark, output).store(
        MARTS, "ship_recommendation", recommendations_df
    )
