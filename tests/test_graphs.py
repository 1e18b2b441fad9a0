"""Connected components, PageRank and co-ownership match brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, permutations

import pytest

from keelson.operators.co_ownership import count_common_owners, recommend_items
from keelson.operators.components import connected_components
from keelson.operators.team_graph import team_page_rank
from keelson.plans.analysis import teammate_influence
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    query_duckdb,
    collect_sorted,
)

pytestmark = pytest.mark.concurrent

BATTLE_PARTICIPANTS_SQL = """
    SELECT multiplayer_battle_id, multiplayer_battle_team, user_id FROM multiplayer_battle
    WHERE multiplayer_battle_id || multiplayer_battle_team || user_id IS NOT NULL
"""


def group_pairs(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def brute_force_page_rank(participants, iterations):
    rosters = group_pairs(
        ((match, side), member) for match, side, member in participants
    )
    matches_by_pair = group_pairs(
        (pair, match)
        for (match, _), roster in rosters.items()
        for pair in permutations(roster, 2)
    )
    weighted_degree, degree = Counter(), Counter()
    for (member, _), shared_matches in matches_by_pair.items():
        weighted_degree[member] += len(shared_matches)
        degree[member] += 1
    scores = dict.fromkeys(degree, 1.0)
    for _ in range(iterations):
        contributions = Counter()
        for (member, teammate), shared_matches in matches_by_pair.items():
            contributions[teammate] += (
                scores[member] * len(shared_matches) / weighted_degree[member]
            )
        scores = {member: 0.15 + 0.85 * contributions[member] for member in degree}
    return sort_rows((member, degree[member], scores[member]) for member in degree)


@pytest.fixture(scope="module")
def holdings():
    """Return random (owner, item) pairs, plus an owner of nearly all items and an isolated pair."""
    rng = random.Random(5)
    pairs = {
        (f"o{rng.randrange(40)}", f"i{int(rng.random() ** 2 * 14)}") for _ in range(110)
    }
    return sorted(pairs | {("all", f"i{item}") for item in range(13)} | {("", "")})


def test_connected_components_of_long_chain_star_and_cycle(strained_spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(120)]
    star = [("hub", f"s{n}") for n in range(40)]
    cycle = [("", "x"), ("x", "y"), ("y", ""), ("x", ""), ("y", "y")]
    edges = [*chain, *star, *cycle, ("loner", "loner")]

    components_df = connected_components(
        make_df(strained_spark, edges, "node string, other string")
    )

    nodes_by_root = group_pairs(
        (root, node) for node, root in collect_sorted(components_df)
    )
    expected = [
        {node for edge in subgraph for node in edge}
        for subgraph in (cycle, star, chain)
    ]
    assert sorted(nodes_by_root.values(), key=len) == expected
    assert all(root == min(nodes) for root, nodes in nodes_by_root.items())
    assert components_df.count() == sum(map(len, expected))


@pytest.mark.parametrize("events", ["sample", "empty"])
def test_teammate_influence_matches_reference_page_rank(spark, sources, events):
    source = sources[events]

    actual = collect_sorted(teammate_influence(spark, source))

    assert_same_rows(
        actual, brute_force_page_rank(query_duckdb(source, BATTLE_PARTICIPANTS_SQL), 20)
    )
    assert sum(score for _, _, score in actual) == pytest.approx(len(actual))


@pytest.mark.parametrize("max_roster", [5, 1000])
def test_page_rank_is_independent_of_roster_size_threshold(
    strained_spark, odd_source, max_roster
):
    participants = query_duckdb(odd_source, BATTLE_PARTICIPANTS_SQL) + [
        ("apart", side, f"alone {side}") for side in "abcdef"
    ]
    participants_df = make_df(
        strained_spark, participants, "match string, side string, member string"
    )

    actual = collect_sorted(team_page_rank(participants_df, 3, max_roster))

    assert_same_rows(actual, brute_force_page_rank(participants, 3))


@pytest.mark.parametrize("tile_items", [4, 1000])
def test_count_common_owners_counts_each_pair_once(
    strained_spark, holdings, tile_items
):
    pair_counts = Counter(
        pair
        for basket in group_pairs(holdings).values()
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    holdings_df = make_df(
        strained_spark, holdings + holdings[:9], "owner string, item string"
    )

    actual = collect_sorted(count_common_owners(holdings_df, tile_items))

    assert actual == sort_rows(
        (*pair, owner_count) for pair, owner_count in pair_counts.items()
    )


@pytest.mark.parametrize("tile_items", [4, 1000])
def test_recommendations_rank_by_similarity_then_popularity(
    strained_spark, holdings, tile_items
):
    owners = group_pairs((item, owner) for owner, item in holdings)

    def sort_key(item, basket):
        similarities = (
            1e6
            * len(owners[item] & owners[owned_item])
            / math.sqrt(len(owners[item]) * len(owners[owned_item]))
            for owned_item in basket
        )
        return -sum(map(math.ceil, similarities)), -len(owners[item]), item

    expected = []
    for owner, basket in group_pairs(holdings).items():
        top_items = sorted(sort_key(item, basket) for item in owners.keys() - basket)[
            :3
        ]
        expected += [
            (owner, rank, item) for rank, (*_, item) in enumerate(top_items, start=1)
        ]

    holdings_df = make_df(strained_spark, holdings, "owner string, item string")

    assert collect_sorted(recommend_items(holdings_df, 3, tile_items)) == sort_rows(
        expected
    )
