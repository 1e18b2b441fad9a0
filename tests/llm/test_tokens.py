"""Tests that word-level caching does not change token IDs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keelson.llm.tokens import CachingEncoder, load_encoder, tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, make_prose

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r'.,ab1s",
    "'ll",
    "é",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "日",
    "🙂",
]


def reference_token_ids(texts, tokenizer_name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(name=tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_to_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


def test_ids_match_tokenizer_despite_cache_eviction():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(6000)
    ]
    texts += [*EDGE_CASE_TEXTS, make_prose(rng, 300), " " * 500, "a" * 5000]
    encoder = CachingEncoder(Tokenizer.from_file(tokenizer_file()), slot_bits=9)

    actual = [
        ids
        for start in range(0, len(texts), 97)
        for ids in encode_to_ids(encoder, texts[start : start + 97])
    ]

    assert actual == reference_token_ids(texts)


@pytest.mark.parametrize("texts", [[], [None], ["", ""], ["same"], ["same"]])
def test_encodes_batches_without_cache_misses(texts):
    assert encode_to_ids(load_encoder(tokenizer_file()), texts) == reference_token_ids(
        texts
    )


def test_other_tokenizer_types_bypass_word_cache():
    encoder = load_encoder(tokenizer_file(name="word_bpe_49k.json"))

    assert not isinstance(encoder, CachingEncoder)
    assert encode_to_ids(encoder, EDGE_CASE_TEXTS) == reference_token_ids(
        EDGE_CASE_TEXTS, "word_bpe_49k.json"
    )
