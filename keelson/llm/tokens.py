"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from keelson.llm.arrays import (
    GOLDEN_RATIO_64,
    between,
    from_buffers,
    uint64_windows,
    to_buffers,
    lengths_to_offsets,
    ranges,
    records,
    hash_integers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

WORDS_PER_CALL = 100

# Each process caches words in 24 MB of slots, and clears the cache once its ids exceed 24 MB.
SLOT_BITS = 20
IDS_PER_SLOT = 6

# Words up to this size are uniquely identified by their length and first and last eight bytes.
MAX_WORD_BYTES = 16
_SLOT_DTYPE = np.dtype(
    [("head", "u8"), ("tail", "u8"), ("size", "u2"), ("start", "u4"), ("length", "u2")]
)


def tokenizer_file(folder: str | None = None, name: str = DEFAULT_TOKENIZER) -> str:
    """Return the tokenizer's path on the executors. ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes full texts. Adds no special tokens, and treats any in the input as plain text."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for ``texts``, and each text's offsets into it."""
        strings = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])


class CachingEncoder(Encoder):
    """Produces the same ids as ``Encoder`` for a byte-level tokenizer, several times faster.

    Such a tokenizer never merges across word boundaries, so a word's ids do not depend on its
    context. Short words are stored in a direct-mapped cache, where a collision evicts the previous
    entry. Only cache misses go through the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = SLOT_BITS):
        super().__init__(tokenizer)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._slot_bits = slot_bits
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > IDS_PER_SLOT * len(self._slots):
            self._forget()
        data, offsets = to_buffers(texts)
        bounds = _boundaries_before_words(data) | _boundaries_after_words(data)
        bounds[offsets] = True
        bounds = np.flatnonzero(bounds)
        starts, lengths = self._places_of_ids(data, bounds)
        ids = self._ids.take(ranges(starts, lengths))
        return ids, lengths_to_offsets(lengths)[bounds.searchsorted(offsets)]

    def _forget(self) -> None:
        self._slots, self._ids = np.zeros(2**self._slot_bits, _SLOT_DTYPE), np.zeros(
            0, np.uint32
        )

    def _places_of_ids(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset and length in the cached ids, encoding any cache misses."""
        size = np.diff(bounds)
        windows = uint64_windows(data)
        head = windows[bounds[:-1]] << (64 - 8 * np.minimum(size, 8)).view(np.uint64)
        tail = windows[np.maximum(bounds[1:] - 8, 0)] * (size > 8)
        slot = (
            hash_integers(head + tail * GOLDEN_RATIO_64) >> 64 - self._slot_bits
        ).view(np.int64)
        cached = self._slots.take(slot)
        starts = cached["start"].astype(np.int64)
        lengths = cached["length"].astype(np.int64)

        is_hit = (
            (cached["head"] == head)
            & (cached["tail"] == tail)
            & (cached["size"] == size)
        )
        misses = np.flatnonzero(~is_hit)
        words = from_buffers(data, bounds).take(misses).dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary)
        starts[misses] = len(self._ids) + offsets[words.indices.to_numpy()]
        lengths[misses] = np.diff(offsets)[words.indices.to_numpy()]
        self._ids = np.concatenate([self._ids, ids])

        misses = misses[size[misses] <= MAX_WORD_BYTES]
        fields = zip(_SLOT_DTYPE.names, (head, tail, size, starts, lengths))
        self._slots[slot[misses]] = records(
            _SLOT_DTYPE, **{name: field[misses] for name, field in fields}
        )
        return starts, lengths

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``Encoder.encode``, concatenating space-prefixed words for speed."""
        data, offsets = to_buffers(words)
        split_mask = ~_boundaries_before_words(data)[offsets]
        split_mask[:-1] |= np.diff(offsets) < 2
        split_mask[::WORDS_PER_CALL] = True
        ids, _ = super().encode(from_buffers(data, offsets[split_mask]))
        return ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a tokenizer file, cached across tasks in the same Python process."""
    # Spark already runs a task on each core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    return (
        CachingEncoder(tokenizer) if _splits_at_words(tokenizer) else Encoder(tokenizer)
    )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether this is plain byte-level BPE with the default pre-tokenization regex."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and config["model"]["type"] == "BPE"
        and not config["model"]["continuing_subword_prefix"]
        and not config["model"]["end_of_word_suffix"]
        and all(token["special"] for token in config["added_tokens"])
    )


def _boundaries_before_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a byte that cannot start a whitespace character."""
    # In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    non_space = (data > ord(" ")) & (data != 0xC2) & ~between(data, "\xe1", "\xe3")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(non_space[1:])] = (data[:-1] == ord(" ")) & non_space[1:]
    return is_boundary


def _boundaries_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where an ASCII non-letter follows an ASCII letter."""
    is_letter = between(data | 0x20, "a", "z")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_boundary
