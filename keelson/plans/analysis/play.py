"""Gameplay analyses: session event flow and matchmaking balance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    element_at,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    transform,
    unix_micros,
)

from keelson.functions.columns import only_if
from keelson.functions.dates import utc_date
from keelson.operators.events import (
    filter_attributable,
    select_distinct_events,
    filter_session_events,
    union_by_name,
)
from keelson.operators.medians import exact_medians
from keelson.operators.timelines import with_adjacent_rows
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import (
    BATTLES,
    LOGINS,
    PURCHASES,
    REGISTRATIONS,
    SESSIONS,
    SHIP_TRANSACTIONS,
)
from keelson.sources.scratch import materialize

# Tie-break order for session events with the same timestamp.
STEP_TABLES = (REGISTRATIONS, LOGINS, SESSIONS, BATTLES, PURCHASES, SHIP_TRANSACTIONS)

TEAMS = ("red", "blue")
MICROSECONDS_PER_SECOND = 1_000_000


def session_event_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily counts and median time gaps for transitions between event types in a session.

    A session is assigned to the date of its first event, and has synthetic ``entry`` and ``exit``
    steps. ``share`` is the fraction of that day's transitions with the same ``from_step``.
    """
    group_cols = ["session_day", "from_step", "to_step"]
    transitions = materialize(_count_session_transitions(spark, source))
    counts = transitions.groupBy(*group_cols).agg(
        F.sum("times").alias("transition_count"),
        count_distinct("session").alias("session_count"),
    )
    outgoing_total = F.sum("transition_count").over(
        Window.partitionBy("session_day", "from_step")
    )
    medians = exact_medians(
        transitions, group_cols, "gap", "times", MICROSECONDS_PER_SECOND
    )
    return counts.join(medians, group_cols, "left").select(
        *counts.columns,
        (col("transition_count") / outgoing_total).alias("share"),
        (col("median") / MICROSECONDS_PER_SECOND).alias("median_gap_seconds"),
    )


def matchmaking_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Measure team balance in size, ship tier and player level for each day and battle mode.

    Only each player's first row in a battle is used, and the earliest of these sets the battle's
    day and mode. A gap is the absolute difference between the team means, or null if either is null.
    """
    sort_cols = ["event_timestamp", "event_id", "multiplayer_battle_mode"]
    team = col("multiplayer_battle_team")
    participants = (
        filter_attributable(read_table(spark, source, BATTLES))
        .filter(isnotnull("multiplayer_battle_id") & team.isin(*TEAMS))
        .groupBy("multiplayer_battle_id", "user_id")
        .agg(F.min(struct(*sort_cols, team, "ship_tier", "user_level")).alias("seat"))
        .select("multiplayer_battle_id", "seat.*")
    )

    def compute_team_gap(column: str) -> Column:
        red_mean, blue_mean = (avg(only_if(team == name, column)) for name in TEAMS)
        return F.abs(red_mean - blue_mean)

    battles = participants.groupBy("multiplayer_battle_id").agg(
        F.min(struct(*sort_cols)).alias("first"),
        *(count_if(team == name).alias(name) for name in TEAMS),
        compute_team_gap("ship_tier").alias("tier_gap"),
        compute_team_gap("user_level").alias("level_gap"),
    )
    has_both_teams = least(*TEAMS) > 0
    day = utc_date("first.event_timestamp").alias("battle_day")
    return battles.groupBy(day, "first.multiplayer_battle_mode").agg(
        F.count("*").alias("battle_count"),
        count_if(has_both_teams).alias("two_sided"),
        count_if(has_both_teams & (col("red") != col("blue"))).alias("uneven"),
        avg("tier_gap").alias("mean_tier_gap"),
        avg("level_gap").alias("mean_level_gap"),
    )


def _count_session_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session's transitions with their count (``times``) and ``gap`` in microseconds.

    Events are pre-aggregated by timestamp and step to bound the sort for very long sessions.
    Transitions between events with the same timestamp are derived from those counts.
    """
    session_key = struct("session_id", "user_id").alias("session")
    events = union_by_name(
        select_distinct_events(
            filter_session_events(filter_attributable(read_table(spark, source, step))),
            session_key,
            "event_timestamp",
        ).withColumn("step", lit(step))
        for step in STEP_TABLES
    )
    step_counts = (
        struct(lit(step).alias("step"), count_if(col("step") == step).alias("events"))
        for step in STEP_TABLES
    )
    per_timestamp = (
        events.groupBy("session", "event_timestamp")
        .agg(F.filter(array(*step_counts), lambda x: x.events > 0).alias("steps"))
        .withColumn("last_step", element_at("steps", -1).step)
    )
    steps = col("steps")
    previous = col("previous")
    zero = lit(0)

    def build_transition(
        from_step: Column, to_step: Column, count: Column, gap: Column
    ) -> Column:
        measures = count.cast("long").alias("times"), gap.cast("long").alias("gap")
        return struct(from_step.alias("from_step"), to_step.alias("to_step"), *measures)

    gap_micros = unix_micros("event_timestamp") - unix_micros(previous.event_timestamp)
    transitions = concat(
        array(
            build_transition(
                coalesce(previous.last_step, lit("entry")),
                steps[0].step,
                lit(1),
                gap_micros,
            ),
            build_transition(
                col("last_step"), lit("exit"), isnull("next_time"), lit(None)
            ),
        ),
        transform(
            steps,
            lambda x, i: build_transition(get(steps, i - 1).step, x.step, i > 0, zero),
        ),
        transform(
            steps, lambda x: build_transition(x.step, x.step, x.events - 1, zero)
        ),
    )
    return (
        with_adjacent_rows(
            materialize(per_timestamp), "session", "event_timestamp", "last_step"
        )
        .select(
            utc_date("first_time").alias("session_day"), "session", inline(transitions)
        )
        .filter("times > 0")
    )
