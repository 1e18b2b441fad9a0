"""NumPy kernels that run inside Spark tasks on blocks of bounded size."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 4096
SCORED_ROWS = 1024


def incidence_matrix(baskets: pa.ListArray, items: pa.Array, dtype: type) -> np.ndarray:
    """Build a binary basket-by-item matrix, with 1 where the basket contains the item."""
    matrix = np.zeros((len(baskets), len(items)), dtype)
    row_idx = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
    matrix[row_idx, pc.index_in(baskets.flatten(), items).to_numpy()] = 1
    return matrix


def shared_owners(block: pa.Table) -> pa.Table:
    """Count the rows in which each pair of items from ``items_a`` and ``items_b`` co-occurs.

    When ``tile_a`` equals ``tile_b``, the lists are identical and only pairs with
    ``item_a <= item_b`` are returned.
    """
    left, right = (block[column].combine_chunks() for column in ("items_a", "items_b"))
    items_a = left.flatten().unique()
    items_b = right.flatten().unique()
    counts = np.zeros((len(items_a), len(items_b)), np.int64)
    for start in range(0, len(block), BLOCK_ROWS):
        a = incidence_matrix(left.slice(start, BLOCK_ROWS), items_a, np.float32)
        b = incidence_matrix(right.slice(start, BLOCK_ROWS), items_b, np.float32)
        counts += (a.T @ b).astype(np.int64)
    i, j = counts.nonzero()
    pairs = pa.table(
        {"item_a": items_a.take(i), "item_b": items_b.take(j), "owners": counts[i, j]}
    )
    if block["tile_a"][0] == block["tile_b"][0]:
        return pairs.filter(pc.less_equal(pairs["item_a"], pairs["item_b"]))
    return pairs


def make_top_items_kernel(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build a kernel that returns each owner's top ``k`` unowned items in a tile by similarity.

    An input block has one ``items`` row per ``owner``, one ``similar`` row per owned ``item``, and
    one ``offers`` row listing the tile's candidate items. Ties are broken by popularity, then by
    name.
    """

    def score_block(block: pa.Table) -> pa.Table:
        baskets, similarities, tile = (
            block.filter(block[column].is_valid())
            for column in ("items", "similar", "offers")
        )
        candidates = pa.Table.from_struct_array(
            tile["offers"].combine_chunks().flatten()
        )
        candidates = candidates.sort_by(
            [("owners", "descending"), ("item", "ascending")]
        )
        owned_items = baskets["items"].combine_chunks()
        items = pa.concat_arrays(
            [*candidates["item"].chunks, owned_items.flatten()]
        ).unique()

        similar = similarities["similar"].combine_chunks()
        neighbors, values = similar.flatten().flatten()
        row_idx = pc.index_in(similarities["item"], items).take(
            similar.value_parent_indices()
        )
        weights = np.zeros((len(items), len(candidates)))
        weights[row_idx.to_numpy(), pc.index_in(neighbors, items).to_numpy()] = (
            values.to_numpy()
        )

        results = []
        for start in range(0, len(owned_items) + 1, SCORED_ROWS):
            owned = incidence_matrix(
                owned_items.slice(start, SCORED_ROWS), items, np.float64
            )
            scores = np.where(owned[:, : len(candidates)], -1, owned @ weights).astype(
                np.int64
            )
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            basket_idx, rank_idx = np.nonzero(
                np.take_along_axis(scores, top_idx, axis=1) >= 0
            )
            candidate_idx = top_idx[basket_idx, rank_idx]
            results.append(
                candidates.take(candidate_idx)
                .append_column("owner", baskets["owner"].take(start + basket_idx))
                .append_column("score", pa.array(scores[basket_idx, candidate_idx]))
            )
        return pa.concat_tables(results)

    return score_block
