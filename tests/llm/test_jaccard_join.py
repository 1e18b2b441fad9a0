"""Test the Jaccard join's edges and connected components against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from keelson.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    jaccard_join,
    choose_prefix_matches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    replace_random_words,
    find_connected_components,
    assign_doc_ids,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted

pytestmark = pytest.mark.concurrent


def brute_force_jaccard_join(rows, similarity):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - similarity.words + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + similarity.words]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    ]
    component_ids = find_connected_components(shingles, edges)
    return [
        (
            node,
            len(shingles[node]),
            component_ids[node],
            sum(node in edge for edge in edges),
        )
        for node in sorted(shingles)
    ]


def corpus():
    """Build exact duplicates, a large cluster with outliers, a chain and threshold edge cases."""
    rng = random.Random(21)
    base_text = " ".join(words(rng, 110))
    long_text = make_prose(rng, 400)
    chain_words = words(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 20),
        *[make_prose(rng, 2)] * 30,
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(90)
    ] + [base_text.upper()]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        " ".join(chain_words[::-1][:count]) for count in (4, 5, 8, 9, 11, 20, 24, 30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 90))) for _ in range(60)]
    return assign_doc_ids(texts)


@pytest.mark.parametrize(
    "hot_keys, similarity",
    [
        (False, Similarity()),
        (True, Similarity()),
        (True, Similarity(2, 55)),
        (False, Similarity(3, 100)),
    ],
)
def test_matches_brute_force_join(spark, strained_spark, hot_keys, similarity):
    rows = corpus()

    result = jaccard_join(
        documents(strained_spark if hot_keys else spark, rows), similarity
    )

    assert collect_sorted(result) == brute_force_jaccard_join(rows, similarity)


def test_prefix_extends_while_next_shingles_are_rare():
    rare, common = [2] * 30, [100_000] * 70

    assert choose_prefix_matches(np.array(rare + common), prefix=30, size=100) == 1
    assert choose_prefix_matches(np.array(rare + common), prefix=21, size=100) == 10


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [(None, "a b"), (3, "a b"), (3, "a b"), (4, "A  b"), (5, None), (6, None)]

    result = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()

    assert sorted(row.doc_id for row in result) == [3, 5, 6]
    assert_passed_through(result)
    assert jaccard_join(documents(spark, [])).collect() == []
