"""NumPy utilities for vectorized processing of text batches.

A batch is stored as flat buffers: one array of concatenated bytes, and an offsets array holding the
start of each text followed by the end of the last.
"""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def to_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from ``data`` and its byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any column differs from the previous."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs that begin where ``start_mask`` is true."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def chunk_by_size(
    items: np.ndarray, sizes: np.ndarray, target_size: int
) -> list[np.ndarray]:
    """Split ``items`` into consecutive chunks whose ``sizes`` sum to roughly ``target_size``."""
    return np.split(
        items,
        np.flatnonzero(change_mask(lengths_to_offsets(sizes)[:-1] // target_size)),
    )[1:]


def records(kind: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    result = np.zeros(len(next(iter(fields.values()))), kind)
    for name, values in fields.items():
        result[name] = values
    return result


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= _HASH_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive character range ``low`` to ``high``."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in a batch, splitting on ASCII whitespace."""
    in_word = ~((data == ord(" ")) | between(data, "\t", "\r"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each word, computed over all its bytes."""
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    positions = np.repeat(
        starts - 8 * chunk_offsets[:-1], chunk_counts
    ) + 8 * np.arange(chunk_offsets[-1])
    remaining_bytes = (np.repeat(ends, chunk_counts) - positions).view(np.uint64)
    chunks = uint64_windows(data)[positions] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        hash_integers(chunks ^ remaining_bytes * GOLDEN_RATIO_64), chunk_offsets[:-1]
    )
