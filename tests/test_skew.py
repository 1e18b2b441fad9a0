"""Tests that skew-aware joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from keelson.operators.broadcasts import KeySet, prefilter_by_keys, prefilter_for_join
from keelson.operators.fan_out import JoinSide, fan_out_join
from keelson.operators.skew import HotKeys, salt_rows, spread_join
from tests.support import make_df, get_physical_plan, collect_sorted

KEYS = ["hot"] * 200 + [None] * 40 + ["unmatched"] * 30 + ["a", "a", "b", "c"]


@pytest.fixture
def unmerged_spark(strained_spark):
    """Yield a session with AQE disabled so partition coalescing does not hide key distribution."""
    strained_spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield strained_spark
    strained_spark.conf.unset("spark.sql.adaptive.enabled")


def get_largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def side(spark, prefix, keys):
    df = make_df(spark, enumerate(keys), f"{prefix}_id int, {prefix}_key string")
    return JoinSide(df, f"{prefix}_key", f"{prefix}_id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_spread_join_matches_plain_join(strained_spark, how):
    df = make_df(
        strained_spark,
        [(key, n % 50) for n, key in enumerate(KEYS)],
        "key string, n int",
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)]
    lookup_df = make_df(strained_spark, lookup_rows, "key string, value int")

    joined_df = spread_join(df, lookup_df, ["key"], how)

    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_salting_is_deterministic_when_retry_reorders_rows(spark):
    rows = [(key, n % 5) for n, key in enumerate(KEYS)]

    def collect_salted(rows):
        df = make_df(spark, rows, "key string, n int").coalesce(1)
        return collect_sorted(salt_rows(df, lit(7), df.columns))

    assert collect_salted(rows) == collect_salted(reversed(rows))


def test_spread_join_distributes_exact_duplicates_across_tasks(unmerged_spark):
    df = make_df(unmerged_spark, zip(KEYS), "key string").coalesce(1)
    lookup_df = make_df(unmerged_spark, [["hot"]], "key string")

    assert get_largest_partition_share(df.join(lookup_df, "key")) == 1
    assert get_largest_partition_share(spread_join(df, lookup_df, ["key"])) < 0.4


def test_split_separates_hot_keys_from_regular_keys(strained_spark):
    df = make_df(strained_spark, zip(KEYS), "key string")

    regular_df, hot_df = HotKeys(df, ["key"]).split(df)

    assert collect_sorted(regular_df) == [("a",), ("a",), ("b",), ("c",)]
    assert collect_sorted(hot_df.distinct()) == [(None,), ("hot",), ("unmatched",)]


@pytest.mark.parametrize(
    ("name", "broadcast"), [("spark", True), ("strained_spark", False)]
)
def test_key_set_is_broadcast_only_within_the_limit(request, name, broadcast):
    session = request.getfixturevalue(name)
    df = make_df(session, enumerate(KEYS), "n int, key string")
    key_set = KeySet(make_df(session, [["hot"], ["a"], ["z"]], "key string"))

    matched_df = key_set.matching(df)
    unmatched_df = key_set.others(df)

    assert ("SortMergeJoin" not in get_physical_plan(unmatched_df)) == broadcast
    assert collect_sorted(matched_df) == [
        row for row in enumerate(KEYS) if row[1] in ("hot", "a")
    ]
    assert collect_sorted(unmatched_df) == [
        row for row in enumerate(KEYS) if row[1] not in ("hot", "a")
    ]


def test_prefilter_applies_only_within_the_key_limit(spark, strained_spark):
    def count_prefiltered(session):
        return prefilter_for_join(session.range(100), session.range(98, 103)).count()

    assert (count_prefiltered(spark), count_prefiltered(strained_spark)) == (2, 100)


def test_bitmap_keeps_key_intersection_with_few_false_positives(strained_spark):
    spark = strained_spark
    key_dfs = spark.range(0, 30_000, 2), spark.range(0, 30_000, 3)

    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(100_000), col("id"), *key_dfs
        ).collect()
    }

    assert set(range(0, 30_000, 6)) <= retained_ids and len(retained_ids) < 5050


def test_fan_out_join_matches_chained_left_joins(strained_spark):
    parent = side(
        strained_spark, "p", ["all"] * 3 + ["some"] * 2 + ["none", "cold"] + [None] * 20
    )
    children = [
        side(
            strained_spark, "a", ["all"] * 30 + ["some"] * 25 + ["cold", "orphan", None]
        ),
        side(strained_spark, "b", ["all"] * 2 + ["orphan"] * 40),
        side(strained_spark, "c", ["all"] * 9 + ["some"] * 3 + [None] * 30),
    ]
    expected_df = parent.rows
    for child in children:
        expected_df = expected_df.join(
            child.rows, col(parent.key) == col(child.key), "left"
        )

    assert collect_sorted(fan_out_join(parent, children)) == collect_sorted(expected_df)


def test_fan_out_join_distributes_single_key_output_across_tasks(unmerged_spark):
    parent = side(unmerged_spark, "p", ["key"])
    children = [side(unmerged_spark, prefix, ["key"] * 10) for prefix in "abc"]

    assert get_largest_partition_share(fan_out_join(parent, children)) < 0.4
