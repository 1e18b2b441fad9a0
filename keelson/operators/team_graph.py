"""PageRank on the teammate graph, which connects members who were on the same side of a match.

Matches up to a size threshold are expanded into pairwise edges. Oversized matches are not, because
their edge count grows quadratically. Instead, their scores are propagated as aggregates and their
members are counted with bitmaps. Both methods are exact, so the threshold affects only performance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)

from keelson.operators.broadcasts import KeySet
from keelson.operators.events import union_by_name
from keelson.operators.page_rank import TransitionMatrix, TransitionChain, page_rank
from keelson.operators.skew import spread_join
from keelson.sources.scratch import Scratch, materialize

MAX_ROSTER = 64


def team_page_rank(
    participants: DataFrame, iterations: int, max_roster: int = MAX_ROSTER
) -> DataFrame:
    """Compute each ``member``'s distinct teammate count (``mates``) and PageRank ``score``.

    ``participants`` must have a non-null ``match``, ``side`` and ``member``. Members without
    teammates are omitted. Edges are weighted by the number of matches in which two members shared
    a side. Scores start at 1 and their sum is preserved.
    """
    with Scratch(participants.sparkSession) as scratch:
        participants, oversized = _split_oversized_matches(
            scratch.stage(participants.distinct()), max_roster, scratch
        )
        edges = scratch.stage(_build_edges(participants))
        degree_terms = [edges.selectExpr("member", "1L AS mates", "weight")]
        if oversized:
            degree_terms += [oversized.further_mates(edges), oversized.weights()]
            edges = edges.unionByName(oversized.links_to_self())
        members = scratch.stage(
            union_by_name(degree_terms)
            .groupBy("member")
            .agg(F.sum("mates").alias("mates"), F.sum("weight").alias("strength"))
            .filter("mates > 0")
        )

        chains = [[TransitionMatrix(_normalize_edge_weights(edges, members), scratch)]]
        if oversized:
            chains.append(oversized.route(members))
        scores = page_rank(
            members.selectExpr("member AS node"), chains, iterations, scratch
        )
        ranked = members.join(scores.withColumnRenamed("node", "member"), "member")
        return materialize(ranked.drop("strength"))


def _split_oversized_matches(
    participants: DataFrame, max_roster: int, scratch: Scratch
) -> tuple[DataFrame, "_Crowds | None"]:
    """Split participants into matches of at most ``max_roster`` rows and any oversized matches."""
    oversized = (
        participants.groupBy("match")
        .count()
        .filter(col("count") > max_roster)
        .select("match")
    )
    if oversized.isEmpty():
        return participants, None
    match_keys = KeySet(scratch.stage(oversized))
    return match_keys.others(participants), _Crowds(
        match_keys.matching(participants), scratch
    )


class _Crowds:
    """Matches that are too large to expand into pairwise edges.

    Within a match, members with the same set of sides are grouped into a cell, so a two-sided match
    has at most three cells. Members are teammates if their cells are adjacent, i.e. share a side.
    """

    def __init__(self, participants: DataFrame, scratch: Scratch):
        self._scratch = scratch
        self._seats = scratch.stage(participants)
        self._cells = scratch.stage(self._fingerprints(["match", "member"], "cell"))
        sides = (
            self._seats.join(self._cells, ["match", "member"]).drop("member").distinct()
        )
        adjacent_cells = sides.join(
            sides.withColumnRenamed("cell", "other"), ["match", "side"]
        )
        self._touching = scratch.stage(
            adjacent_cells.select("cell", "other").distinct()
        )

    def weights(self) -> DataFrame:
        """Return each ``member``'s teammate count per oversized match as ``weight``."""
        sizes = self._cells.groupBy(col("cell").alias("other")).count()
        totals = (
            self._touching.join(sizes, "other")
            .groupBy("cell")
            .agg(F.sum("count").alias("n"))
        )
        return spread_join(self._cells, totals, ["cell"]).selectExpr(
            "member", "n - 1 AS weight"
        )

    def links_to_self(self) -> DataFrame:
        """Return negative self-loops that cancel the score members send themselves via cells."""
        return self._cells.selectExpr("member", "member AS mate", "-1L AS weight")

    def route(self, members: DataFrame) -> TransitionChain:
        """Build the transition chain: members -> cells -> adjacent cells -> members."""
        cell_edges = self._cells.selectExpr("member", "cell AS mate", "1L AS weight")
        to_cells = TransitionMatrix(
            _normalize_edge_weights(cell_edges, members), self._scratch
        )
        to_adjacent = self._touching.selectExpr(
            "cell AS node", "other AS target", "1D AS share"
        )
        to_members = to_cells.entries.selectExpr(
            "target AS node", "node AS target", "1D AS share"
        )
        return [
            to_cells,
            TransitionMatrix(to_adjacent, self._scratch),
            TransitionMatrix(to_members, self._scratch),
        ]

    def further_mates(self, edges: DataFrame) -> DataFrame:
        """Return ``mates`` terms that sum to each ``member``'s count of teammates not in ``edges``.

        Members with the same set of sides across all oversized matches (a ``circle``) have the
        same teammates, so the count is computed once per circle by ORing those sides' bitmaps.
        """
        circles = self._scratch.stage(
            self._fingerprints(["member"], "circle").withColumn(
                "number", monotonically_increasing_id() + 1
            )
        )
        indexed = self._scratch.stage(spread_join(self._seats, circles, ["member"]))
        buckets = indexed.groupBy(
            "match", "side", bitmap_bucket_number("number").alias("chunk")
        )
        bitmaps = buckets.agg(
            bitmap_construct_agg(bitmap_bit_position("number")).alias("bits")
        )
        sides = indexed.select("circle", "match", "side").distinct()
        circle_counts = (
            spread_join(sides, bitmaps, ["match", "side"])
            .groupBy("circle", "chunk")
            .agg(bitmap_count(bitmap_or_agg("bits")).alias("members"))
            .groupBy("circle")
            .agg((F.sum("members") - 1).alias("mates"))
        )
        teammates = self._seats.withColumnRenamed("member", "mate")
        double_counted = (
            spread_join(edges, self._seats, ["member"])
            .join(teammates, ["match", "side", "mate"], "semi")
            .select("member", "mate")
            .distinct()
        )
        teammate_counts = spread_join(circles, circle_counts, ["circle"]).select(
            "member", "mates"
        )
        return teammate_counts.unionByName(
            double_counted.selectExpr("member", "-1L AS mates")
        )

    def _fingerprints(self, group_cols: list[str], output_col: str) -> DataFrame:
        """Compute a 128-bit fingerprint of each group's set of sides without collecting the set."""
        hashes = (
            F.hex(bit_xor(xxhash64(lit(seed), "match", "side"))) for seed in (1, 2)
        )
        return self._seats.groupBy(*group_cols).agg(
            concat_ws("-", *hashes).alias(output_col)
        )


def _build_edges(participants: DataFrame) -> DataFrame:
    """Build weighted ``member``-to-``mate`` edges. Oversized matches must already be excluded."""

    def build_member_edges(src: Column) -> Column:
        teammates = F.filter(
            "roster", lambda p: (p.side == src.side) & (p.member != src.member)
        )
        return transform(
            teammates, lambda dst: struct(src.member, dst.member.alias("mate"))
        )

    edges = array_distinct(flatten(transform("roster", build_member_edges)))
    return (
        participants.groupBy("match")
        .agg(collect_list(struct("member", "side")).alias("roster"))
        .filter("size(roster) > 1")
        .select(inline(edges).alias("member", "mate"))
        .groupBy("member", "mate")
        .agg(count("*").alias("weight"))
    )


def _normalize_edge_weights(edges: DataFrame, members: DataFrame) -> DataFrame:
    return spread_join(edges, members, ["member"]).selectExpr(
        "member AS node", "mate AS target", "weight / strength AS share"
    )
