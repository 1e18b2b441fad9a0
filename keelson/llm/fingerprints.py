"""Fuzzy text fingerprints using context-triggered piecewise hashing (CTPH).

A rolling hash over a seven-byte window ends a piece wherever it falls below a threshold, on average
once every *block size* bytes. Each piece contributes one character to the signature. An edit only
changes the characters of the pieces it touches, so the edit distance between two signatures
estimates how much the texts differ. See Kornblum, "Identifying almost identical files using context
triggered piecewise hashing".

The format is ``block size:signature:signature at twice the block size``. The block size scales with
text length, so texts whose lengths differ by up to a factor of two can be compared. If a text is so
repetitive that its signature would exceed ``MAX_PIECES``, the block size is doubled until the
signature fits.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, levenshtein, lit, split, when

from keelson.llm.arrays import (
    from_buffers,
    uint64_windows,
    to_buffers,
    lengths_to_offsets,
    ranges,
    hash_integers,
)
from keelson.llm.tasks import make_text_udf

WINDOW_BYTES = 7
MIN_BLOCK_BYTES = 3

# The expected signature length is between PIECES / 2 and PIECES.
PIECES = 64
MAX_PIECES = 2 * PIECES

# The Base64 alphabet.
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def with_fingerprints(
    df: DataFrame, compare_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text`` and compare it with other text columns in the row.

    For each name and text column in ``compare_columns``, also adds ``<name>_fingerprint`` and its
    ``fingerprint_similarity`` score as ``near_<name>``.

    Rows are processed independently, so equal texts have equal fingerprints. Null text is treated
    as empty and has the fingerprint ``3::``. Existing columns with the output names are overwritten,
    other columns pass through, and empty input gives empty output.
    """
    fingerprint_udf = make_text_udf(df.sparkSession, fingerprints, "string")
    compare_columns = compare_columns or {}
    other_fingerprints = {
        f"{name}_fingerprint": fingerprint_udf(column)
        for name, column in compare_columns.items()
    }
    return df.withColumns(
        {"fingerprint": fingerprint_udf("text"), **other_fingerprints}
    ).withColumns(
        {
            f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
            for name in compare_columns
        }
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the normalized Levenshtein similarity of two fingerprints' signatures, from 0 to 1.

    Signatures are compared at their smallest common block size. The result is 0 if they have none
    in common, and null if either fingerprint is null.
    """
    left = split(left, ":")
    right = split(right, ":")
    left_block_size = left[0].cast("long")
    right_block_size = right[0].cast("long")

    def edit_similarity(a: Column, b: Column) -> Column:
        return 1 - levenshtein(a, b) / greatest(length(a), length(b), lit(1))

    return (
        when(left_block_size == right_block_size, edit_similarity(left[1], right[1]))
        .when(
            2 * left_block_size == right_block_size, edit_similarity(left[2], right[1])
        )
        .when(
            left_block_size == 2 * right_block_size, edit_similarity(left[1], right[2])
        )
        .when(left_block_size != right_block_size, 0.0)
    )


def fingerprints(texts: pa.Array) -> pa.Array:
    """Compute the fingerprint of each text in a batch."""
    data, offsets = to_buffers(texts)
    hashes = _rolling_hashes(data, offsets)
    candidate_sizes = MIN_BLOCK_BYTES << np.arange(32)
    block_sizes = _fit_block_sizes(
        hashes,
        offsets,
        candidate_sizes[(candidate_sizes * PIECES).searchsorted(np.diff(offsets))],
    )
    signatures = (
        _signatures(hashes, offsets, sizes) for sizes in (block_sizes, 2 * block_sizes)
    )
    return pc.binary_join_element_wise(
        pa.array(block_sizes).cast(pa.string()), *signatures, ":"
    )


def _rolling_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash of the window ending at each byte, without crossing text boundaries."""
    windows = uint64_windows(np.concatenate([np.zeros(7, np.uint8), data]))[: len(data)]
    windows = windows >> 8 * (8 - WINDOW_BYTES)
    prefix_lengths = np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
    overlap_bytes = (WINDOW_BYTES - ranges(1, prefix_lengths)).astype(np.uint64)
    windows[ranges(offsets[:-1], prefix_lengths)] >>= 8 * overlap_bytes
    return hash_integers(windows).astype(np.uint32)


def _fit_block_sizes(
    hashes: np.ndarray, offsets: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Double each text's block size until the text has at most ``MAX_PIECES`` pieces."""
    over_limit = (
        np.diff(
            _find_trigger_points(hashes, offsets, block_sizes).searchsorted(offsets)
        )
        >= MAX_PIECES
    )
    if over_limit.any():
        lengths = np.diff(offsets)
        block_sizes = block_sizes.copy()
        over_limit_hashes = hashes[np.repeat(over_limit, lengths)]
        block_sizes[over_limit] = _fit_block_sizes(
            over_limit_hashes,
            lengths_to_offsets(lengths[over_limit]),
            2 * block_sizes[over_limit],
        )
    return block_sizes


def _find_trigger_points(
    hashes: np.ndarray, offsets: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Return piece end positions. Skips zero bytes' hash of 0, which would trigger at any block size."""
    thresholds = (2**32 // block_sizes).astype(np.uint32)
    candidates = np.flatnonzero(hashes < np.repeat(thresholds, np.diff(offsets)))
    return candidates[hashes[candidates] > 0]


def _signatures(
    hashes: np.ndarray, offsets: np.ndarray, block_sizes: np.ndarray
) -> pa.Array:
    """Build each text's signature, with one Base64 character per piece."""
    bounds = np.union1d(offsets, _find_trigger_points(hashes, offsets, block_sizes) + 1)
    digits = hash_integers(np.add.reduceat(hashes, bounds[:-1], dtype=np.uint32)) % len(
        ALPHABET
    )
    return from_buffers(
        np.frombuffer(ALPHABET.encode(), np.uint8)[digits], bounds.searchsorted(offsets)
    )
