"""Graph analyses of accounts linked by shared devices or battle teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from keelson.operators.components import connected_components
from keelson.operators.events import union_by_name, distinct_user_ids
from keelson.operators.skew import spread_join
from keelson.operators.team_graph import team_page_rank
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import BATTLES, LOGINS, SESSIONS
from keelson.sources.scratch import materialize

INFLUENCE_ITERATIONS = 20


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that are linked by shared devices, directly or transitively.

    Sessions and successful logins count as device usage. A group's ID is its lowest user ID. Each
    user of a device is linked only to that device's lowest user ID, so a heavily shared device
    produces a star graph rather than a clique.
    """
    device_events = [
        read_table(spark, source, SESSIONS),
        read_table(spark, source, LOGINS).filter("login_successful"),
    ]
    user_devices = materialize(
        union_by_name(df.select("user_id", "device_id") for df in device_events)
        .filter("user_id IS NOT NULL")
        .distinct()
    )
    valid_user_devices = user_devices.filter("device_id != ''")
    shared_devices = (
        valid_user_devices.groupBy("device_id")
        .agg(F.min("user_id").alias("other"), count("*").alias("users"))
        .filter("users > 1")
    )
    edges = spread_join(valid_user_devices, shared_devices, ["device_id"])
    components = connected_components(edges.selectExpr("user_id AS node", "other"))
    component_sizes = components.groupBy("root").agg(count("*").alias("size"))
    linked_users = spread_join(components, component_sizes, ["root"]).withColumnRenamed(
        "node", "user_id"
    )
    return (
        distinct_user_ids(user_devices)
        .join(linked_users, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(root, user_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def teammate_influence(
    spark: SparkSession, source: Source, iterations: int = INFLUENCE_ITERATIONS
) -> DataFrame:
    """Compute each player's teammate count and PageRank, weighted by battles played together."""
    participants = read_table(spark, source, BATTLES).selectExpr(
        "multiplayer_battle_id AS match",
        "multiplayer_battle_team AS side",
        "user_id AS member",
    )
    return team_page_rank(participants.dropna(), iterations).selectExpr(
        "member AS user_id", "mates AS teammate_count", "score AS influence"
    )
