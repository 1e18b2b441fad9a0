"""Mix sources to target weights using only built-in Spark functions.

1. Compute a target word count for each source from its weight, subject to an epoch limit.
2. Concatenate each source's documents in seeded random order and split them into blocks. The
   target becomes an exact block quota: some full epochs plus one partial epoch.
3. Distribute the quotas down a binary tree over the output shards, splitting each node with a
   multivariate hypergeometric sample. Shards are equally sized and have the same mix as a global
   shuffle of all blocks would give, without any coordination between nodes.
4. Assign each shard its own range of every source's permuted blocks, then shuffle within the shard.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    create_map,
    equal_null,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    pmod,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from keelson.llm.corpus import (
    WORD_PATTERN,
    deduplicate_documents,
    join_document_attributes,
)
from keelson.llm.tasks import kept
from keelson.session import get_shuffle_partitions

# Capped because the sources table is broadcast and each tree node holds a quota per source.
MAX_SOURCES = 10_000

LEVELS_PER_STAGE = 6

# Multiplying by a prime modulo n permutes range(n) for any n smaller than that prime.
_LARGE_PRIMES = [2**61 - 1, 2**62 - 57, 2**60 - 93, 2**59 - 55, 10**18 + 9, 10**17 + 3]


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample ``share`` times the corpus's words, in at most ``max_epochs`` epochs."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    blocks_per_shard: int = 512
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The samples drawn from a corpus by ``mix_sources``.

    ``sizes`` has each document's ``size`` in words, with its source's ``source_size`` and
    ``target``. ``draws`` has a row for each time a document is sampled: its ``epoch``, ``shard``,
    ``position`` within the shard, and the number of ``words`` sampled. That is the whole document,
    except in each source's final draw, which is truncated at the target.
    """

    corpus: DataFrame
    sizes: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return the sampled corpus rows, partitioned by ``shard`` and sorted by ``position``.

        Texts are never truncated: a source's final draw is included if it covers at least half of
        its document.
        """
        sampled_docs = join_document_attributes(
            self.corpus,
            self.draws.filter("2 * words >= size").select(
                "doc_id", "shard", "position"
            ),
            lambda draw: {"shard": draw.shard, "position": draw.position},
            "inner",
        )
        return sampled_docs.repartition("shard").sortWithinPartitions(
            "shard", "position"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    config: MixConfig = MixConfig(),
) -> MixResult:
    """Sample an exact word count from each ``source`` in proportion to its weight.

    ``weights`` is either a mapping, where missing sources have weight zero, or an expression over
    one row per ``source`` with its ``source_size``. If a source reaches the epoch limit, its
    shortfall is redistributed among the others by weight. The result is deterministic for a given
    config, regardless of row order or partitioning.

    A null source is treated as a separate source. Null and empty texts are never sampled. Null and
    duplicate ids are handled as in ``deduplicate_documents``, and other columns pass through. Empty
    input gives an empty mix. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    docs = deduplicate_documents(docs)
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    sizes = kept(
        docs.select("doc_id", col("source").cast("string"), word_count.alias("size"))
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = kept(
        _with_quotas(
            _with_targets(totals.limit(MAX_SOURCES + 1), weights, config), config
        )
    )
    n_sources, n_blocks = sources.agg(count("*"), zeroifnull(F.sum("quota"))).first()
    if n_sources > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources; group them first.")

    lookup = broadcast(sources.withColumnRenamed("source", "name"))
    sizes = sizes.join(lookup, equal_null("source", "name"))
    n_shards = max(math.ceil(n_blocks / config.blocks_per_shard), 1)
    slots = _slots(split_quotas(sources, n_shards, config.seed))
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(config.seed), "epoch", "doc_id"), "doc_id", "epoch"
    )
    draws = (
        _draw_documents(
            _with_word_offsets(sizes.filter("size > 0"), config.seed), config
        )
        .join(slots, ["source_number", "slot"])
        .withColumn("position", row_number().over(shuffle_window) - 1)
    )
    return MixResult(
        docs,
        sizes.select("doc_id", "source", "size", "source_size", "target"),
        draws.select("doc_id", "epoch", "shard", "position", "words", "size"),
    )


def split_quotas(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute each ``source_number``'s block ``quota`` across shards.

    Shard sizes differ by at most one block. Each ``shard`` row has its per-source ``quotas`` and,
    in ``firsts``, the number of each source's blocks assigned to lower-numbered shards.
    """
    quotas = sort_array(collect_list(struct("source_number", "quota"))).quota
    nodes = sources.agg(quotas.alias("quotas")).select(
        lit(0).cast("long").alias("shard"),
        lit(n_shards).cast("long").alias("shards"),
        "quotas",
        transform("quotas", lambda quota: quota * 0).alias("firsts"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(sources.sparkSession), "shard"
            )
    return nodes.drop("shards")


def hypergeometric(
    population: Column, n_good: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of ``n_good`` items appear in ``n_draws`` draws from ``population``.

    Draws are without replacement. Log probabilities are accumulated from the ratio of consecutive
    terms, and an outcome is selected with the Gumbel-max trick. Outcomes with probability below
    e^-50 by Hoeffding's bound are skipped.
    """
    mean = n_draws.cast("double") * n_good / greatest(population, lit(1))
    max_deviation = 5 * sqrt(least(n_draws, n_good))
    lower_bound = greatest(
        lit(0), n_draws + n_good - population, floor(mean - max_deviation)
    )
    upper_bound = least(n_draws, n_good, ceil(mean + max_deviation))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        gumbel_noise = -log(-log(_uniform(seed, k)))
        ratio = (
            (n_good - k)
            / (k + 1)
            * (n_draws - k)
            / (population - n_good - n_draws + k + 1)
        )
        best = greatest(acc.best, make_candidate(acc.log_weight + gumbel_noise, k))
        return make_state(acc.log_weight + log(ratio), best)

    initial = make_state(lit(0.0), make_candidate(lit(-math.inf), lit(0).cast("long")))
    return aggregate(
        sequence(lower_bound, upper_bound), initial, update_state
    ).best.outcome


def _uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / 2**52


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return transform(array(value), func)[0]


def _with_targets(
    sources: DataFrame, weights: Mapping[str | None, float] | Column, config: MixConfig
) -> DataFrame:
    """Add each source's ``target``: its weight times a common level, capped at its supply.

    Uses water-filling. Assuming the sources that are exhausted first are capped, the remaining
    words give a candidate level for the others. The final level is the highest candidate.
    """
    if isinstance(weights, Mapping):
        map_args = [
            lit(x) for k, v in weights.items() if k is not None for x in (k, float(v))
        ]
        by_name = create_map(*map_args).cast("map<string, double>")[col("source")]
        weights = when(isnull("source"), float(weights.get(None, 0))).otherwise(by_name)
    window = Window.orderBy(try_divide("supply", "weight"), "source")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_rows = window.rowsBetween(0, Window.unboundedFollowing)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    supply = when(col("weight") > 0, col("source_size") * config.max_epochs).otherwise(
        0
    )
    word_budget = F.sum("source_size").over(all_rows) * float(config.share)
    remaining_words = word_budget - zeroifnull(F.sum("supply").over(preceding_rows))
    return (
        sources.withColumn("weight", greatest(weights.cast("double"), lit(0.0)))
        .withColumn("supply", supply)
        .withColumn(
            "level", try_divide(remaining_words, F.sum("weight").over(remaining_rows))
        )
        .select(
            "source",
            "source_size",
            (row_number().over(window) - 1).alias("source_number"),
            least("supply", F.max("level").over(all_rows) * col("weight")).alias(
                "target"
            ),
        )
    )


def _block_count(word_count: Column, config: MixConfig) -> Column:
    return ceil(word_count / config.block_words)


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``goal``, the target rounded to whole words, and the block ``quota`` that covers it."""
    goal = col("goal")
    size = greatest("source_size", lit(1))
    quota = floor(goal / size) * _block_count(size, config) + _block_count(
        goal % size, config
    )
    return sources.withColumn("goal", F.round("target").cast("long")).withColumn(
        "quota", quota
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node, covering ``shards`` shards starting at ``shard``, into two children."""

    def make_state(population: Column, n_draws: Column, left: Column) -> Column:
        return struct(
            population.alias("population"), n_draws.alias("wanted"), left.alias("left")
        )

    def sample_next_source(acc: Column, quota: Column) -> Column:
        sample_seed = xxhash64(lit(seed), "shard", "shards", F.size(acc.left))
        return _evaluate_once(
            hypergeometric(acc.population, quota, acc.wanted, sample_seed),
            lambda k: make_state(
                acc.population - quota, acc.wanted - k, array_append(acc.left, k)
            ),
        )

    initial = make_state(
        col("total"), expr("total * half div shards"), array().cast("array<long>")
    )
    return (
        nodes.withColumn(
            "total", expr("aggregate(quotas, 0L, (sum, quota) -> sum + quota)")
        )
        .withColumn("half", expr("shards div 2"))
        .withColumn("left", aggregate("quotas", initial, sample_next_source).left)
        .withColumn(
            "right", zip_with("quotas", "left", lambda quota, left: quota - left)
        )
        .withColumn(
            "later", zip_with("firsts", "left", lambda offset, left: offset + left)
        )
        .selectExpr(
            "stack(2, shard, half, left, firsts, shard + half, shards - half, right, later)"
            " AS (shard, shards, quotas, firsts)"
        )
        .filter("shards > 0")
    )


def _slots(shard_quotas: DataFrame) -> DataFrame:
    """Map each ``slot``, an index into a source's permuted blocks, to its ``shard``."""
    allocation = col("share")
    slot = explode(
        sequence(allocation.firsts, allocation.firsts + allocation.quotas - 1)
    )
    allocations = posexplode(arrays_zip("quotas", "firsts")).alias(
        "source_number", "share"
    )
    return (
        shard_quotas.select("shard", allocations)
        .filter(allocation.quotas > 0)
        .select("shard", "source_number", slot.alias("slot"))
    )


def _with_word_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, each document's word offset in a random ordering of its source.

    The cumulative sum is computed per range bucket, so no task processes an entire source.
    """
    bucket_keys = ["source_number", "stretch"]
    sizes = sizes.withColumn("luck", _uniform(lit(seed), "doc_id")).withColumn(
        "stretch", floor(col("luck") * get_shuffle_partitions(sizes.sparkSession))
    )

    def sum_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    source_window = Window.partitionBy("source_number").orderBy("stretch")
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("luck", "doc_id")
    bucket_offsets = (
        sizes.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(*bucket_keys, sum_preceding_words(source_window).alias("before"))
    )
    joined = sizes.join(bucket_offsets, bucket_keys)
    return joined.withColumn(
        "before", col("before") + sum_preceding_words(bucket_window)
    )


def _draw_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled document and epoch, with the ``slot`` of its starting block."""
    epoch = col("epoch")
    word_offset = col("before")
    source_size = col("source_size")
    budget = least(source_size, col("goal") - epoch * source_size)
    block = floor(word_offset / config.block_words).cast("decimal(18, 0)")
    shift = xxhash64(lit(config.seed), "source_number", epoch)
    primes = lit(_LARGE_PRIMES)
    stride = primes[pmod(shift, len(_LARGE_PRIMES)).cast("int")].cast("decimal(19, 0)")
    permuted = pmod(block * stride + shift, _block_count(budget, config)).cast("long")
    return (
        docs.withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .filter(word_offset < budget)
        .select(
            "doc_id",
            "size",
            "source_number",
            "epoch",
            least("size", budget - word_offset).alias("words"),
            when(
                budget > 0, epoch * _block_count(source_size, config) + permuted
            ).alias("slot"),
        )
    )
