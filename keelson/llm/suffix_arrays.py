"""Suffix array and longest common prefix (LCP) array construction for one shard of text."""

import numpy as np

from keelson.llm.arrays import change_mask, uint64_windows

# This byte never occurs in UTF-8, so appending it to a text terminates every comparison.
SENTINEL = 0xFF

LANE_LENGTH = 16


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by at least their first ``depth`` bytes, and their ranks.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting"). A suffix's rank is the
    sorted position of its group of ties. Each pass sorts only the groups that are still tied, by
    the rank of the suffix that starts just after the already sorted prefix.
    """
    keys = uint64_windows(data).byteswap()
    order = np.argsort(keys)
    keys = keys.take(order)
    suffixes = order.copy()
    order_idx = np.arange(len(data))
    rank = np.zeros(len(data) + depth, np.int32)
    sorted_bytes = 8
    while True:
        is_group_start = change_mask(keys)
        group_ranks = np.maximum.accumulate(order_idx * is_group_start) + 1
        rank[suffixes] = group_ranks.astype(np.int32)
        if sorted_bytes >= depth or is_group_start.all():
            return order, rank[: len(data)]
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        order_idx = order_idx.take(tied)
        suffixes = suffixes.take(tied)
        keys = group_ranks.take(tied)
        keys <<= 32
        keys |= rank[sorted_bytes:].take(suffixes)
        key_order = np.argsort(keys, kind="stable")
        moved = np.flatnonzero(key_order != np.arange(len(key_order)))
        keys[moved], suffixes[moved] = (
            keys[key_order[moved]],
            suffixes[key_order[moved]],
        )
        order[order_idx[moved]] = suffixes[moved]
        sorted_bytes *= 2


def lcp_array(
    data: np.ndarray, order: np.ndarray, rank: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, capped at ``depth``.

    ``data`` must end with ``SENTINEL``. Uses the algorithm of Kasai et al.: in text order, the LCP
    drops by at most one byte from one suffix to the next, so comparison resumes from that bound.
    The text is split into lanes that are processed in lockstep. Suffixes of equal rank need no
    comparison.
    """
    words = uint64_windows(data)
    predecessor = np.empty_like(order)
    predecessor[order] = np.roll(order, 1)
    lcp = np.full(len(data), depth, np.int32)
    untied = np.flatnonzero(rank != rank[predecessor])
    can_resume = np.diff(untied, prepend=-2) == 1
    can_resume[::LANE_LENGTH] = False
    for step in range(LANE_LENGTH):
        positions = untied[step::LANE_LENGTH]
        prefix_len = (
            np.maximum(lcp[positions - 1] - 1, 0) * can_resume[step::LANE_LENGTH]
        )
        while len(positions):
            diff_bits = (
                words[positions + prefix_len]
                ^ words[predecessor[positions] + prefix_len]
            )
            prefix_len += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lcp[positions] = np.minimum(prefix_len, depth)
            is_active = (diff_bits == 0) & (prefix_len < depth)
            positions = positions[is_active]
            prefix_len = prefix_len[is_active]
    lcp[order[0]] = 0
    return lcp[order]
