"""Connected components by graph contraction.

Each iteration relabels every node with its leader, the minimum of itself and its neighbors, until
no edges remain. Early iterations compare node IDs, which contracts a star centered on its minimum
node in one step. Later iterations compare hashes, reseeded each time. This removes a constant
fraction of the nodes regardless of topology, so even a long chain converges in a logarithmic number
of iterations. See Bögeholz, Brand and Todor, "In-database connected component analysis".
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from keelson.operators.broadcasts import broadcast_limit, measure_hash_table_bytes
from keelson.operators.skew import spread_join
from keelson.sources.scratch import Scratch, materialize

ORDERED_PASSES = 4

# Extra path compression steps per iteration, which save full passes over the edges.
FURTHER_STEPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node of its component as ``root``.

    ``edges`` must have two columns of the same type, ``node`` and ``other``. Nodes with no edge to
    another node are omitted.
    """
    with Scratch(edges.sparkSession) as scratch:
        return materialize(
            _find_roots(scratch.stage(_simplify_edges(edges)), 0, scratch)
        )


def _find_roots(edges: DataFrame, iteration: int, scratch: Scratch) -> DataFrame:
    """Contract the graph recursively and assign each node the root of its leader."""
    edge_bytes = measure_hash_table_bytes(edges)
    if not edge_bytes:
        return edges.filter("false").withColumnRenamed("other", "root")
    # A table with one row per node is at most twice the size of the edge table.
    join = (
        _broadcast_join
        if 2 * edge_bytes <= broadcast_limit(edges.sparkSession)
        else spread_join
    )

    def relabel_and_reverse(edges: DataFrame) -> DataFrame:
        return join(edges, leaders, ["node"]).selectExpr(
            "other AS node", "leader AS other"
        )

    leaders = direct_leaders = scratch.stage(_select_leaders(edges, iteration))
    for _ in range(FURTHER_STEPS):
        next_hop = join(leaders, direct_leaders.toDF("leader", "next"), ["leader"])
        leaders = next_hop.selectExpr("node", "next AS leader")
    leaders = scratch.stage(leaders)
    contracted = scratch.stage(
        _simplify_edges(relabel_and_reverse(relabel_and_reverse(edges)))
    )
    next_roots = _find_roots(contracted, iteration + 1, scratch).withColumnRenamed(
        "node", "leader"
    )
    roots = join(leaders, next_roots, ["leader"], "left")
    roots = roots.select("node", coalesce("root", "leader").alias("root"))
    return (
        _relabel_by_min_node(scratch.stage(roots))
        if iteration == ORDERED_PASSES
        else roots
    )


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    return rows.join(broadcast(lookup), on, how)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ["node", "other"]
    ordered = edges.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("other")
    )
    return ordered.filter("node != other").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select the minimum of each node and its neighbors under this iteration's ordering."""
    if iteration < ORDERED_PASSES:
        min_candidate = F.min("candidate")
    else:
        min_candidate = min_by("candidate", xxhash64(lit(iteration), "candidate"))
    return (
        _symmetrize_edges(edges)
        .select("node", explode(array("node", "other")).alias("candidate"))
        .groupBy("node")
        .agg(min_candidate.alias("leader"))
    )


def _relabel_by_min_node(roots: DataFrame) -> DataFrame:
    """Replace the arbitrary roots left by hash ordering with each component's minimum node."""
    min_nodes = roots.groupBy("root").agg(F.min("node").alias("lowest"))
    return spread_join(roots, min_nodes, ["root"]).selectExpr("node", "lowest AS root")
