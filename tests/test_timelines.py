"""Tests that timeline operators match a sequential reference for both hot and regular keys."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count

from keelson.operators.timelines import as_of_join, merge_intervals, build_scd2_history
from tests.support import parse_utc, make_df, sort_rows, collect_sorted

START = parse_utc("1969-12-31 23:57:00")
COLUMNS = "key string, time timestamp, id int, state string"


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def generate_history(seed, size):
    """Generate rows with tied timestamps, nulls and duplicates in the minutes around the Unix epoch."""
    rng = random.Random(seed)
    keys = ["hot"] * 12 + ["a", "b", "c", "d", None]
    timestamps = [START + timedelta(seconds=10 * i) for i in range(40)] + [None]
    rows = [
        (
            rng.choice(keys),
            rng.choice(timestamps),
            row_id,
            rng.choice(["x", "x", "y", None]),
        )
        for row_id in range(size)
    ]
    return rows + rows[:10]


def test_as_of_join_finds_latest_event_at_or_before_each_probe(session):
    probes = generate_history(seed=1, size=80)
    events = generate_history(seed=2, size=50)

    def get_latest_event_id(key, ts):
        candidates = [
            (t, event_id) for k, t, event_id, _ in events if k == key and t and t <= ts
        ]
        return max(candidates)[1] if candidates else None

    input_dfs = make_df(session, probes, COLUMNS), make_df(session, events, COLUMNS)
    joined_df = as_of_join(*input_dfs, key="key", time="time", tie="id", name="last")

    assert collect_sorted(
        joined_df.select("id", col("last.id").alias("last_id"))
    ) == sort_rows(
        (probe_id, get_latest_event_id(key, ts) if key and ts else None)
        for key, ts, probe_id, _ in probes
    )


def test_scd2_history_starts_new_version_on_state_change(session):
    rows = generate_history(seed=3, size=120)
    states = {(key, ts): state for key, ts, _, state in rows[:120] if key and ts}
    expected = []
    for key, key_times in groupby(sorted(states), lambda key_time: key_time[0]):
        start_times = [next(group)[1] for _, group in groupby(key_times, states.get)]
        for version, (start, end) in enumerate(
            zip(start_times, [*start_times[1:], None]), start=1
        ):
            expected.append((key, version, start, end, states[key, start]))

    history_df = build_scd2_history(
        make_df(session, rows, COLUMNS), "key", "time", "id", ["state"]
    )

    assert collect_sorted(history_df) == expected


def test_merge_intervals_respects_max_gap_and_handles_nested_intervals(spark):
    def to_timestamp(offset_seconds):
        return START + timedelta(seconds=offset_seconds)

    intervals = [
        ("a", 0, 100),
        ("a", 10, 20),
        ("a", 160, 170),
        ("a", 230.000001, 240),
        ("b", 5, 5),
    ]
    intervals_df = make_df(
        spark,
        [
            (key, to_timestamp(start), to_timestamp(end))
            for key, start, end in intervals
        ],
        "key string, opened timestamp, closed timestamp",
    )

    merged_df = merge_intervals(intervals_df, "key", "opened", "closed", 60, count("*"))

    assert collect_sorted(merged_df) == [
        ("a", to_timestamp(0), to_timestamp(170), 3),
        ("a", to_timestamp(230.000001), to_timestamp(240), 1),
        ("b", to_timestamp(5), to_timestamp(5), 1),
    ]
