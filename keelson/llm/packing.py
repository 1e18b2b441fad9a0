"""Pack examples into training sequences under multiple capacity limits.

Each sequence has limits on tokens, segments and loss tokens, which makes this a vector bin packing
problem. Sequences are filled one at a time using the dot-product heuristic of Panigrahy, Talwar,
Uyeda and Wieder, "Heuristics for Vector Bin Packing": among the chunks that fit, select the one
whose demand vector has the largest dot product with the remaining capacity.

Each task packs its own partition, one bounded pool of examples at a time. There is no shuffle, so
the order of an upstream source mix is preserved across pools.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct

from keelson.llm.arrays import (
    from_buffers,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
    records,
)
from keelson.llm.tasks import map_partitions
from keelson.llm.tokens import load_encoder

POOL_EXAMPLES = 4096
POOL_TOKENS = 2 * 2**20
TOKENS_PER_BATCH = 2**19

SEQUENCE_COLUMNS = (
    "sequence_id long, ids binary, loss_mask binary, segments array<struct<"
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, offset long>>"
)
_PIECE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("example", "start", "length", "loss", "at")]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class _Examples(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray
    bears_loss: np.ndarray


def part(text: str | Column, include_in_loss: bool | Column = True) -> Column:
    """Build one part of an example, such as a prompt or a reply, for the ``parts`` of ``pack``."""
    text = col(text) if isinstance(text, str) else text
    return struct(
        text.cast("string").alias("text"), lit(include_in_loss).alias("bears_loss")
    )


def pack(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    parts: Column | None = None,
) -> DataFrame:
    """Tokenize each row as one example, append ``end_id``, and pack the examples into sequences.

    ``parts`` is an array of ``part``, such as ``array(part("prompt", False), part("reply"))``, and
    defaults to the ``text`` column. The end token is included in the loss. Examples are split into
    chunks only if they exceed the limits, and every token appears in exactly one sequence.

    Each output row has a unique ``sequence_id``; ``ids``, as little-endian unsigned 32-bit
    integers, padded with ``end_id`` to the token limit unless their count is a power of two;
    ``loss_mask``, one byte per token; and ``segments``, giving each chunk's origin and ``offset``.

    All rows are packed, including duplicates and rows with a null ``doc_id``. Null texts and parts
    are treated as empty, and a null ``bears_loss`` as false. Ties go to the shorter chunk, then the
    earlier row. Other columns are ignored, and empty input gives no sequences.
    """
    parts = array(part("text")) if parts is None else parts
    inputs = examples.select(col("doc_id").cast("long"), parts.alias("parts"))
    pack_func = partial(_pack_partition, tokenizer, end_id, limits)
    return map_partitions(inputs, pack_func, SEQUENCE_COLUMNS)


def pack_by_dot_product(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> list[list[int]]:
    """Bin-pack chunks by token and loss token counts, returning each sequence's chunk indices."""
    is_full_length = lengths == limits.tokens
    sequences = np.flatnonzero(is_full_length)[:, None].tolist()
    by_length = np.argsort(lengths, kind="stable")[: len(lengths) - len(sequences)]
    lengths = lengths[by_length]
    loss_tokens = loss_tokens[by_length]
    capacity = np.array(astuple(limits))[:, None]
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens]) / capacity
    # Weight each dimension by the pool's total demand so the tightest limit dominates the score.
    demands *= demands.sum(axis=1, keepdims=True) / capacity

    n_unpacked = len(lengths)
    while n_unpacked:
        free, sequence = astuple(limits), []
        while free[1] and (n_candidates := lengths.searchsorted(free[0], "right")):
            scores = np.dot(free, demands[:, :n_candidates])
            scores *= loss_tokens[:n_candidates] <= free[2]
            best = scores.argmax()
            if not scores[best]:
                break
            free = free[0] - lengths[best], free[1] - 1, free[2] - loss_tokens[best]
            loss_tokens[best] = (
                limits.loss_tokens + 1
            )  # Exceed the limit to prevent reselection.
            sequence.append(int(by_length[best]))
        sequences.append(sequence)
        n_unpacked -= len(sequence)
    return sorted(sequences)


def _pack_partition(
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 32
    for pool in _pool_batches(
        _encode_batch(batch, tokenizer, end_id) for batch in batches
    ):
        chunks = _split_examples(pool, limits)
        packed = pack_by_dot_product(chunks["length"], chunks["loss"], limits)
        for sequences in batched(packed, max(TOKENS_PER_BATCH // limits.tokens, 1)):
            counts = np.array([len(sequence) for sequence in sequences])
            cols = _build_sequences(
                pool, chunks[np.concatenate(sequences)], counts, limits, end_id
            )
            yield pa.record_batch(
                {"sequence_id": next_id + np.arange(len(counts)), **cols}
            )
            next_id += len(counts)


def _encode_batch(batch: pa.RecordBatch, tokenizer: str, end_id: int) -> _Examples:
    texts, loss_flags = batch["parts"].flatten().flatten()
    ids, offsets = load_encoder(tokenizer).encode(texts)
    mask = np.repeat(
        loss_flags.fill_null(False).to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    offsets = offsets[
        lengths_to_offsets(batch["parts"].value_lengths().fill_null(0).to_numpy())
    ]
    ids = np.insert(ids, offsets[1:], end_id)
    mask = np.insert(mask, offsets[1:], True)
    # The doc ids share memory with the batch's texts, so copy them to let the texts be freed.
    return _Examples(
        pa.concat_arrays([batch["doc_id"]]), np.diff(offsets) + 1, ids, mask
    )


def _pool_batches(batches: Iterator[_Examples]) -> Iterator[_Examples]:
    """Concatenate ``batches`` until each pool reaches ``POOL_EXAMPLES`` or ``POOL_TOKENS``."""
    for first_batch in batches:
        pool = [first_batch]
        while (
            sum(len(batch.lengths) for batch in pool) < POOL_EXAMPLES
            and sum(len(batch.ids) for batch in pool) < POOL_TOKENS
            and (next_batch := next(batches, None))
        ):
            pool.append(next_batch)
        doc_ids, *columns = zip(*pool)
        yield _Examples(pa.concat_arrays(doc_ids), *map(np.concatenate, columns))


def _split_examples(pool: _Examples, limits: SequenceLimits) -> np.ndarray:
    """Split examples into chunks within the limits. ``at`` is a chunk's offset in ``pool.ids``."""
    example_offsets = lengths_to_offsets(pool.lengths)[:-1]
    over_loss_limit = (
        np.add.reduceat(pool.bears_loss, example_offsets, dtype=np.int32)
        > limits.loss_tokens
    )
    chunk_size = np.where(
        over_loss_limit, min(limits.tokens, limits.loss_tokens), limits.tokens
    )
    counts = -(-pool.lengths // chunk_size)
    example = parent_indices(counts)
    start = ranges(0, counts) * chunk_size[example]
    offset = example_offsets[example] + start
    length = np.diff(offset, append=len(pool.ids))
    loss_tokens = np.add.reduceat(pool.bears_loss, offset, dtype=np.int32)
    return records(
        _PIECE_DTYPE,
        example=example,
        start=start,
        length=length,
        loss=loss_tokens,
        at=offset,
    )


def _build_sequences(
    pool: _Examples,
    chunks: np.ndarray,
    counts: np.ndarray,
    limits: SequenceLimits,
    pad_id: int,
) -> dict[str, pa.Array]:
    """Build the output columns, assigning the next ``counts[i]`` chunks to sequence ``i``."""
    token_offsets = lengths_to_offsets(chunks["length"])
    chunk_offsets = lengths_to_offsets(counts)
    seq_lens = np.diff(token_offsets[chunk_offsets])
    seq_offsets = lengths_to_offsets(
        np.where(seq_lens & (seq_lens - 1), limits.tokens, seq_lens)
    )
    offset = token_offsets[:-1] - np.repeat(token_offsets[chunk_offsets[:-1]], counts)

    source_idx = ranges(chunks["at"], chunks["length"])
    target_idx = ranges(seq_offsets[:-1], seq_lens)
    ids = np.full(seq_offsets[-1], pad_id, "<u4")
    mask = np.zeros(seq_offsets[-1], np.uint8)
    ids[target_idx], mask[target_idx] = (
        pool.ids[source_idx],
        pool.bears_loss[source_idx],
    )
    segments = {
        "doc_id": pool.doc_ids.take(chunks["example"]),
        "start": chunks["start"],
        "length": chunks["length"],
        "loss_tokens": chunks["loss"],
        "doc_tokens": pool.lengths[chunks["example"]],
        "offset": offset,
    }
    return {
        "ids": from_buffers(ids, 4 * seq_offsets, pa.binary()),
        "loss_mask": from_buffers(mask, seq_offsets, pa.binary()),
        "segments": to_list_array(pa.record_batch(segments).to_struct_array(), counts),
    }
