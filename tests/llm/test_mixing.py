"""Test that source mixing meets its targets exactly and shards data like a global shuffle."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from keelson.llm import mixing
from keelson.llm.mixing import MixConfig, hypergeometric, mix_sources, split_quotas
from keelson.llm.queries import rotating_weights, source_mix
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, get_physical_plan, collect_sorted

pytestmark = pytest.mark.concurrent

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(block_words=40, blocks_per_shard=16)


def corpus():
    rng = random.Random(6)
    sources = (
        ["hot"] * 90 + ["", "Zed", "éa", "\U0001f642", "￮", None] * 12 + ["tiny"] * 2
    )
    rows = [(" ".join(words(rng, rng.randint(1, 40))), source) for source in sources]
    rows += [
        (None, "void"),
        ("", "void"),
        (" \n", "hot"),
        ("a\tb\x0bc\xa0d " * 700, "Zed"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes, weights):
    """Compute targets iteratively: cap each source at 3x its size and redistribute the excess."""
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        scale = Fraction(
            remaining, sum(weights[source] for source in sizes.keys() - capped)
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(scale * weights[source], 3 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


def test_meets_word_targets_without_exceeding_epoch_limit(spark):
    rows = corpus()
    sizes = Counter()
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    for _, text, source in rows:
        sizes[source] += count_words(text)
    source_names = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(source_names)}
    )

    mix = mix_sources(documents(spark, rows, SCHEMA), rotating_weights(), RECIPE)

    assert collect_sorted(mix.sizes) == [
        (
            doc_id,
            source,
            count_words(text),
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        for doc_id, text, source in rows
    ]
    sampled_words = Counter()
    epochs_by_doc_id = defaultdict(list)
    positions_by_shard = defaultdict(list)
    for draw in (draws := mix.draws.collect()):
        sampled_words[source_by_doc_id[draw.doc_id]] += draw.words
        epochs_by_doc_id[draw.doc_id].append(draw.epoch)
        positions_by_shard[draw.shard].append(draw.position)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert all(
        sorted(epochs) == [0, 1, 2][: len(epochs)]
        for epochs in epochs_by_doc_id.values()
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert sum(draw.words != draw.size for draw in draws) <= len(sizes)


def test_mix_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    def collect_draws(rows, num_partitions, seed):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        config = MixConfig(block_words=40, blocks_per_shard=16, seed=seed)
        return collect_sorted(
            mix_sources(documents(session, rows, SCHEMA), lit(1), config).draws
        )

    assert (
        collect_draws(corpus(), 8, 0)
        == collect_draws(corpus()[::-1], 3, 0)
        != collect_draws(corpus(), 8, 1)
    )


def test_split_quotas_assigns_each_block_once_to_balanced_shards(spark):
    quotas = [5000, 0, 1, 2500, 333]
    sources = make_df(spark, enumerate(quotas), "source_number int, quota long")

    shards, block_counts, start_offsets = map(
        np.array, zip(*collect_sorted(split_quotas(sources, 77, seed=0)))
    )

    assert shards.tolist() == list(range(77))
    assert block_counts.sum(axis=0).tolist() == quotas
    assert np.ptp(block_counts.sum(axis=1)) == 1
    assert (start_offsets == block_counts.cumsum(axis=0) - block_counts).all()
    proportion = quotas[0] / sum(quotas)
    assert block_counts[:, 0].var() == pytest.approx(
        sum(quotas) / 77 * proportion * (1 - proportion), rel=0.4
    )


def test_draws_follow_the_hypergeometric_distribution(spark):
    population, successes, sample_size = (lit(n).cast("long") for n in (30, 22, 12))
    outcomes = spark.range(20_000).groupBy(
        hypergeometric(population, successes, sample_size, col("id"))
    )

    counts = Counter(dict(outcomes.count().collect()))

    for k in range(13):
        expected = 20_000 * math.comb(22, k) * math.comb(8, 12 - k) / math.comb(30, 12)
        assert abs(counts[k] - expected) <= 4 * math.sqrt(expected)


def test_handles_weight_mapping_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [(1, "a b", "x")] * 2 + [
        (None, "c d", "x"),
        (2, "e f", None),
        (3, "g " * 4, "y"),
    ]
    docs = with_conflicting_columns(documents(spark, rows, SCHEMA))

    result = mix_sources(docs, {"x": 3, None: 1}).documents().collect()

    assert Counter((row.doc_id, row.text) for row in result) == {
        (1, "a b"): 3,
        (2, "e f"): 1,
    }
    assert [row.position for row in result] == [0, 1, 2, 3]
    assert_passed_through(result, "shard", "position")


@pytest.mark.parametrize(
    "rows, weights",
    [([], {"x": 1}), ([(1, None, "x")], {"x": 1}), ([(1, "word", "x")], {})],
)
def test_mix_is_empty_without_words_or_weights(spark, rows, weights):
    mix = mix_sources(documents(spark, rows, SCHEMA), weights)

    assert mix.documents().collect() == []
    assert [row.target for row in mix.sizes.collect()] == [0] * len(rows)


def test_rejects_too_many_sources(spark):
    docs = spark.range(mixing.MAX_SOURCES + 1).selectExpr(
        "id doc_id", "'a' text", "id source"
    )

    with pytest.raises(ValueError, match="at most 10000 sources"):
        mix_sources(docs, lit(1))


def test_no_python_runs_on_the_executors(spark, sample_source):
    plan = get_physical_plan(source_mix(spark, sample_source))

    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
        if operator in plan
    ]
