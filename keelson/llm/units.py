"""Split texts into lines, paragraphs or sentences, and hash their normalized content."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from keelson.llm.arrays import between, from_buffers, to_buffers

# Maps text bytes to a mask marking, for every byte after the first, whether it starts a unit.
Splitter = Callable[[np.ndarray], np.ndarray]


def lines(data: np.ndarray) -> np.ndarray:
    """Mark line starts. Each line includes its trailing newline."""
    return data[:-1] == ord("\n")


def paragraphs(data: np.ndarray) -> np.ndarray:
    """Mark paragraph starts. Each paragraph includes its trailing empty lines."""
    content_indices = np.flatnonzero((data != ord("\n")) & (data != ord("\r")))
    line_numbers = np.cumsum(data == ord("\n"), dtype=np.int32)[content_indices]
    is_start = np.zeros(len(data), bool)
    is_start[content_indices[1:][np.diff(line_numbers) > 1]] = True
    return is_start[1:]


def sentences(data: np.ndarray) -> np.ndarray:
    """Mark sentence starts: after end punctuation and a space, or at a capital after a space.

    Splitting at capitals detects passages pasted into the middle of another sentence. A newline is
    its own unit, so sentences on different lines are never adjacent.
    """
    is_newline = data == ord("\n")
    is_space = data == ord(" ")
    can_start = between(data, "A", "Z")
    # In UTF-8, the capitals U+00C0 to U+00DE are byte C3 followed by a byte from 80 to 9E.
    can_start[:-1] |= (data[:-1] == 0xC3) & between(data[1:], "\x80", "\x9e")
    can_start[2:] |= ((data == ord(".")) | (data == ord("!")) | (data == ord("?")))[:-2]
    return is_newline[:-1] | is_newline[1:] | (is_space[:-1] & can_start[1:])


def normalize_texts(texts: pa.Array, fold_digits: bool = False) -> pa.Array:
    """Lowercase each text and separate its words with single spaces.

    Any non-alphanumeric ASCII character is a word separator. If ``fold_digits`` is set, every digit
    is replaced with 0.
    """
    data, offsets = to_buffers(pc.utf8_lower(texts))
    is_digit = between(data, "0", "9")
    is_word_byte = between(data, "a", "z") | is_digit | (data >= 0x80)
    data = np.maximum(data * is_word_byte, ord(" "))
    if fold_digits:
        data[is_digit] = ord("0")
    is_extra_space = ~is_word_byte
    is_extra_space[1:] &= ~is_word_byte[:-1]
    offsets = offsets - np.flatnonzero(is_extra_space).searchsorted(offsets)
    return pc.ascii_trim(from_buffers(data[~is_extra_space], offsets), " ")


def split_units(
    batch: pa.RecordBatch, splitter: Splitter, fold_digits: bool = False
) -> pa.RecordBatch:
    """Explode ``text`` into one row per unit that contains a word, keeping the other columns.

    ``start`` and ``end`` are byte offsets into the original text, ``text`` is the unit after
    ``normalize_texts``, and ``digest`` is a 64-bit hash of the normalized text.
    """
    data, offsets = to_buffers(batch["text"])
    # Insert a zero byte before each text so that the previous text cannot affect how it is split.
    starts = np.flatnonzero(splitter(np.insert(data, offsets, 0))) + 1
    bounds = np.union1d(
        offsets, starts - (offsets + np.arange(len(offsets))).searchsorted(starts)
    )
    texts = normalize_texts(from_buffers(data, bounds), fold_digits)
    content, unit_offsets = to_buffers(texts)
    content = content.tobytes()
    digests = [
        xxh3_64_intdigest(content[start:end])
        for start, end in pairwise(unit_offsets.tolist())
    ]
    row_indices = offsets.searchsorted(bounds[:-1], "right") - 1
    passthrough = batch.drop_columns("text").take(row_indices)
    units = {
        **dict(zip(passthrough.column_names, passthrough.columns)),
        "start": (bounds[:-1] - offsets[row_indices]).astype(np.int32),
        "end": (bounds[1:] - offsets[row_indices]).astype(np.int32),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "text": texts,
    }
    return pa.record_batch(units).filter(np.diff(unit_offsets) > 0)
