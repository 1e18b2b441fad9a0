"""Similarity verification within candidate groups, without materializing a row per pair.

Members are compared inside tasks, in *tiles* of bounded size. A small group fits in one tile. A
large group is split into slices, and its most central member, the pivot, is replicated to each. For
a group of near-duplicates, this connects almost all members in linear time. Only members not yet
connected to the pivot are then compared with every slice, so no connection is missed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, groupby, repeat
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from keelson.llm.arrays import change_mask, find_runs
from keelson.llm.tasks import Workspace, map_partitions
from keelson.operators.skew import explode_slices, rows_per_slice, spread_join
from keelson.session import get_shuffle_partitions

SLICE_MEMBERS = 1024
SLICE_BYTES = 4 * 2**20
ROWS_PER_BATCH = 10_000

TILE_KEYS = ["group", "slice", "probe_slice"]
COMPONENT_COLUMNS = ["group", "member", "root", "lowest"]

# Maps the members of one tile to rows of integers.
TileStep = Callable[[pa.RecordBatch], Iterator[tuple]]

# Task-level equivalent of TileStep. The rows of each tile arrive contiguously.
TaskStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Matcher(Protocol):
    """Compares the members of one tile, identified by row index."""

    def candidates(self, probe: int, targets: int) -> np.ndarray:
        """Return the indices among the first ``targets`` rows that may match row ``probe``."""

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` confirmed to match row ``probe``."""


class CandidateGroups:
    """Candidate groups over materialized ``members``, where any similar pair shares a group.

    Each row has a unique ``member`` id, its ``groups``, its size in ``bytes``, a ``rank`` that is
    lowest for the most central members, and any columns the matcher needs.
    """

    def __init__(
        self,
        members: DataFrame,
        workspace: Workspace,
        max_slice_members: int = SLICE_MEMBERS,
    ):
        self._members = members
        self._workspace = workspace
        slice_members = min(max_slice_members, rows_per_slice(members.sparkSession))
        self._slice_load = SLICE_BYTES // slice_members * slice_members
        load = greatest("bytes", lit(SLICE_BYTES // slice_members))
        memberships = members.select(
            explode("groups").alias("group"), "member", "rank", load.alias("load")
        )
        groups = (
            memberships.groupBy("group")
            .agg(
                self._slices_needed().alias("slices"),
                F.min(struct("rank", "member")).member.alias("pivot"),
                count("*").alias("seats"),
            )
            .filter("seats > 1")
        )
        self._seats = workspace.stage(
            spread_join(memberships, groups, ["group"]).drop("rank", "seats")
        )

    def spanning_edges(self, matcher: Callable[[pa.RecordBatch], Matcher]) -> DataFrame:
        """Return (``node``, ``other``) edges with the same components as all matching pairs."""
        return self.spanning_edges_by(
            partial(
                _map_tiles, partial(_find_tile_components, matcher), COMPONENT_COLUMNS
            )
        )

    def spanning_edges_by(self, step: TaskStep) -> DataFrame:
        """Like ``spanning_edges``; ``step`` labels members with their component's first and lowest ids."""
        slices = col("slices")
        slice_ids = when(col("member") == col("pivot"), sequence(lit(0), slices - 1))
        slice_ids = slice_ids.otherwise(array(_member_slice(slices)))
        memberships = self._seats.withColumn("root", col("member"))
        assignments = _assign_to_tiles(
            memberships, explode(slice_ids), lit(0), probes=True, targets=True
        )
        edges = self._workspace.stage(
            self._on_tiles(assignments, step, COMPONENT_COLUMNS)
        )

        sliced_memberships = self._seats.filter("slices > 1 AND member != pivot")
        if not sliced_memberships.isEmpty():
            sliced_memberships = self._workspace.stage(
                sliced_memberships.join(edges, ["group", "member"], "left").withColumn(
                    "root", coalesce("root", "member")
                )
            )
            assignments = self._crossed(sliced_memberships, col("root") != col("pivot"))
            edges = edges.union(self._on_tiles(assignments, step, COMPONENT_COLUMNS))
        return edges.selectExpr("member AS node", "lowest AS other")

    def compare_all(self, step: TileStep, columns: list[str]) -> DataFrame:
        """Run ``step`` on tiles that cover each probe-target pair in a group exactly once.

        The cost is quadratic in group size. Targets are sorted first within each tile.
        """
        memberships = self._seats.withColumn("root", col("member"))
        assignments = self._crossed(memberships, lit(True))
        return self._on_tiles(assignments, partial(_map_tiles, step, columns), columns)

    def _slices_needed(self) -> Column:
        return least(ceil(F.sum("load") / self._slice_load), count("*"))

    def _crossed(self, memberships: DataFrame, is_probe: Column) -> DataFrame:
        """Return tile assignments for the cross product of each group's probe and target slices."""
        probe_slice_count = self._slices_needed().alias("probe_slices")
        memberships = spread_join(
            memberships,
            memberships.filter(is_probe).groupBy("group").agg(probe_slice_count),
            ["group"],
        )
        slices = col("slices")
        probe_slices = col("probe_slices")
        targets = _assign_to_tiles(
            memberships,
            _member_slice(slices),
            explode_slices(probe_slices),
            targets=True,
        )
        probes = memberships.filter(is_probe)
        probes = _assign_to_tiles(
            probes, explode_slices(slices), _member_slice(probe_slices), probes=True
        )
        return targets.union(probes)

    def _on_tiles(
        self, assignments: DataFrame, step: TaskStep, columns: list[str]
    ) -> DataFrame:
        tiles = (
            assignments.join(self._members.drop("groups", "bytes"), "member")
            .repartition(get_shuffle_partitions(assignments.sparkSession), *TILE_KEYS)
            .sortWithinPartitions(*TILE_KEYS, desc("is_target"), "rank", "member")
        )
        schema = ", ".join(f"{name} long" for name in columns)
        return map_partitions(tiles, step, schema)


def _member_slice(num_slices: Column) -> Column:
    return pmod(xxhash64("member"), num_slices)


def _assign_to_tiles(
    memberships: DataFrame,
    slice_id: Column,
    probe_slice_id: Column,
    probes: bool = False,
    targets: bool = False,
) -> DataFrame:
    return memberships.select(
        "group",
        slice_id.alias("slice"),
        probe_slice_id.alias("probe_slice"),
        "member",
        "root",
        (col("root") == col("pivot")).alias("with_pivot"),
        lit(probes).alias("is_probe"),
        lit(targets).alias("is_target"),
    )


def _map_tiles(
    step: TileStep, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks_by_tile = (
        [rows for _, rows in chunks]
        for _, chunks in groupby(
            _split_batches_by_tile(batches), lambda keyed_chunk: keyed_chunk[0]
        )
    )
    tiles = (
        chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
        for chunks in chunks_by_tile
    )
    for rows in batched(chain.from_iterable(map(step, tiles)), ROWS_PER_BATCH):
        yield pa.record_batch(dict(zip(names, np.array(rows, np.int64).T)))


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[name].to_numpy() for name in TILE_KEYS]
        for start, length in zip(*find_runs(change_mask(*keys))):
            yield [key[start] for key in keys], batch.slice(start, length)


def _find_tile_components(
    matcher: Callable[[pa.RecordBatch], Matcher], tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Label matched members with their component's first and lowest ids, skipping already connected pairs."""
    tile_matcher = matcher(tile)
    labels = tile["root"].to_numpy().copy()
    num_targets = tile["is_target"].true_count
    for probe in range(max(len(tile) - tile["is_probe"].true_count, 1), len(tile)):
        candidates = tile_matcher.candidates(probe, min(probe, num_targets))
        batch_size = 1
        while len(candidates := candidates[labels[candidates] != labels[probe]]):
            for label in set(
                labels[tile_matcher.verified(probe, candidates[:batch_size])]
            ):
                labels[labels == label] = labels[probe]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
    components = defaultdict(list)
    for member, label in zip(tile["member"].to_numpy().tolist(), labels.tolist()):
        components[label].append(member)
    group = tile["group"][0].as_py()
    for members in components.values():
        if len(members) > 1:
            yield from zip(
                repeat(group), members, repeat(members[0]), repeat(min(members))
            )
