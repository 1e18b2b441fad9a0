"""Item co-occurrence counts and item-based recommendations.

Both are matrix products over the owner-item matrix. Block multiplication inside tasks shuffles one
row per owner, whereas a self-join of each owner's items would produce one row per item pair.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from keelson.functions.keys import hash_bucket
from keelson.operators.events import union_by_name
from keelson.operators.kernels import make_top_items_kernel, shared_owners
from keelson.operators.skew import explode_slices, rows_per_slice
from keelson.sources.scratch import materialize

# Items are hashed into tiles of roughly this size to bound the size of each basket and block.
TILE_ITEMS = 1024
SHARD_ITEMS = 4096


def count_common_owners(
    owner_items: DataFrame, items_per_tile: int = TILE_ITEMS
) -> DataFrame:
    """Count the common ``owners`` of each ``item_a``, ``item_b`` pair that has at least one.

    ``owner_items`` must have a non-null ``owner`` and a non-null string ``item``, and is read
    twice. Each pair appears once, with ``item_a <= item_b``. A self-pair holds the item's total
    owner count.
    """
    num_rows, num_items = owner_items.agg(
        count("*"), approx_count_distinct("item")
    ).first()
    num_tiles = max(math.ceil(num_items / items_per_tile), 1)
    num_shards = max(math.ceil(num_rows / rows_per_slice(owner_items.sparkSession)), 1)
    baskets = owner_items.groupBy(
        "owner", hash_bucket("item", num_tiles).alias("tile_a")
    ).agg(collect_set("item").alias("items_a"))
    as_b = ["tile_a AS tile_b", "items_a AS items_b"]
    if num_tiles == 1:
        blocks = baskets.selectExpr("*", *as_b)
    else:
        blocks = baskets.join(baskets.selectExpr("owner", *as_b), "owner").filter(
            "tile_a <= tile_b"
        )
    pair_cols = ["item_a", "item_b"]
    return (
        blocks.withColumn("shard", hash_bucket("owner", num_shards))
        .drop("owner")
        .groupBy("tile_a", "tile_b", "shard")
        .applyInArrow(shared_owners, "item_a string, item_b string, owners bigint")
        .groupBy(
            least(*pair_cols).alias("item_a"), greatest(*pair_cols).alias("item_b")
        )
        .agg(F.sum("owners").alias("owners"))
    )


def item_pairs(counts: DataFrame) -> DataFrame:
    """Drop self-pairs and add each item's total owner count as ``a_owners`` and ``b_owners``."""
    item_totals = counts.filter("item_a = item_b")
    return (
        counts.filter("item_a < item_b")
        .join(item_totals.selectExpr("item_a", "owners AS a_owners"), "item_a")
        .join(item_totals.selectExpr("item_b", "owners AS b_owners"), "item_b")
    )


def recommend_items(
    owner_items: DataFrame, k: int, items_per_tile: int = TILE_ITEMS
) -> DataFrame:
    """Return the top ``k`` items that each ``owner`` does not already own, with their ``rank``.

    ``owner_items`` must be unique by owner and item. A candidate's score is the sum of its cosine
    similarities to all of the owner's items. Ties, including zero scores, are broken by popularity
    and then by name. Similarities are scaled by 1e6 to integers, so sums are exact in any order.

    Candidates are scored one tile at a time. Each task receives a shard of owners and only the
    similarities between their items and one tile, and emits each owner's top ``k`` for that tile.
    """
    counts = materialize(count_common_owners(owner_items, items_per_tile))
    catalog = counts.filter("item_a = item_b").selectExpr("item_a AS item", "owners")
    num_items, num_rows = catalog.agg(count("*"), zeroifnull(F.sum("owners"))).first()
    num_tiles = max(math.ceil(num_items / items_per_tile), 1)
    # The weight matrix has one row per item in the shard, so a large catalog needs more shards.
    shard_size = (
        rows_per_slice(owner_items.sparkSession)
        if num_items <= SHARD_ITEMS
        else SHARD_ITEMS
    )
    num_shards = max(math.ceil(num_rows / shard_size), 1)
    owner_items = owner_items.withColumn("shard", hash_bucket("owner", num_shards))

    baskets = owner_items.groupBy("shard", "owner").agg(
        collect_list("item").alias("items")
    )
    similarities = (
        item_pairs(counts)
        .selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (item, other)",
            "ceil(1e6 * owners / sqrt(double(a_owners) * b_owners)) AS weight",
        )
        .groupBy("item", hash_bucket("other", num_tiles).alias("tile"))
        .agg(collect_list(struct("other", "weight")).alias("similar"))
    )
    candidates = catalog.groupBy(hash_bucket("item", num_tiles).alias("tile")).agg(
        collect_list(struct("item", "owners")).alias("offers")
    )
    blocks = [
        baskets.withColumn("tile", explode_slices(lit(num_tiles))),
        owner_items.select("shard", "item").distinct().join(similarities, "item"),
        candidates.withColumn("shard", explode_slices(lit(num_shards))),
    ]
    rank_window = Window.partitionBy("owner").orderBy(
        desc("score"), desc("owners"), "item"
    )
    return (
        union_by_name(blocks)
        .groupBy("shard", "tile")
        .applyInArrow(
            make_top_items_kernel(k),
            "owner string, item string, owners bigint, score bigint",
        )
        .select("owner", row_number().over(rank_window).alias("rank"), "item")
        .filter(col("rank") <= k)
    )
