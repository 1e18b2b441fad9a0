"""Test that fingerprints match a byte-by-byte reference and reflect text similarity."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm.arrays import hash_integers
from keelson.llm.fingerprints import (
    ALPHABET,
    MAX_PIECES,
    fingerprints,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    make_prose,
    make_sentence,
    with_conflicting_columns,
    words,
)
from tests.support import make_df

pytestmark = pytest.mark.concurrent


def hash_value(value):
    return int(hash_integers(np.array([value], np.uint64))[0])


def reference_fingerprint(text):
    window, hashes, block_size = 0, [], 3
    for byte in text.encode():
        window = window >> 8 | byte << 48
        hashes.append(hash_value(window // 256 ** max(6 - len(hashes), 0)) % 2**32)

    def find_chunk_ends(size):
        return [
            offset + 1
            for offset, value in enumerate(hashes)
            if 0 < value < 2**32 // size
        ]

    while (
        64 * block_size < len(hashes) or len(find_chunk_ends(block_size)) >= MAX_PIECES
    ):
        block_size *= 2

    def compute_signature(size):
        bounds = sorted({0, *find_chunk_ends(size), len(hashes)})
        return "".join(
            ALPHABET[hash_value(sum(hashes[start:end]) % 2**32) % 64]
            for start, end in pairwise(bounds)
        )

    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def test_batched_fingerprints_match_per_text_reference():
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 3000,
        "\x00" * 5000,
        *(make_prose(rng, n) for n in (1, 2, 9, 80)),
    ]

    result = fingerprints(pa.array(texts)).to_pylist()

    assert result == [reference_fingerprint(text or "") for text in texts]
    assert (
        max(len(part) for fingerprint in result for part in fingerprint.split(":"))
        <= MAX_PIECES
    )


def test_prefix_edit_preserves_signature_suffix_for_repetitive_text():
    rng = random.Random(31)
    for _ in range(200):
        repeated_phrase = make_sentence(rng, 3)
        text = "".join(f"{repeated_phrase} {word} " for word in words(rng, 150))
        pair = fingerprints(
            pa.array([text, make_prose(rng, 5)[:150] + text[150:]])
        ).to_pylist()

        original, edited = (
            {int(block_size): fine, 2 * int(block_size): coarse}
            for block_size, fine, coarse in (
                fingerprint.split(":") for fingerprint in pair
            )
        )

        block_size = min(original.keys() & edited.keys())
        assert edited[block_size].endswith(
            original[block_size][len(original[block_size]) // 2 + 2 :]
        )


def test_similarity_decreases_as_more_text_changes(spark):
    rng = random.Random(13)
    rows = []
    for num_lines in (3, 10, 40, 5000):
        text = make_prose(rng, num_lines)
        unrelated_text = make_prose(rng, num_lines)
        cutoff = len(text) * 3 // 4
        rows.append(
            (
                text,
                "A new start. " + text,
                text[:cutoff] + unrelated_text[: len(text) - cutoff],
                unrelated_text,
            )
        )
    docs = documents(spark, rows, "text string, a string, b string, c string")

    result = with_fingerprints(
        docs, {"same": "text", "shifted": "a", "cut": "b", "other": "c"}
    )

    for row in result.collect():
        assert row.near_same == 1 > row.near_shifted > 0.85 > row.near_cut > 0.5
        assert row.near_other < 0.2


def test_similarity_only_compares_signatures_with_same_block_size(spark):
    cases = [
        ("6:abcd:xy", "6:abed:zz", 0.75),
        ("6:abcd:xy", "12:xz:q", 0.5),
        ("12:xz:q", "6:abcd:xy", 0.5),
        ("6:abcd:xy", "24:abcd:xy", 0.0),
        ("3::", "3::", 1.0),
        ("3::", "3:a:a", 0.0),
        (None, "3::", None),
    ]
    df = make_df(spark, cases, "a string, b string, expected double")

    assert df.select("a", "b", fingerprint_similarity("a", "b")).collect() == cases


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, [(None, None), (1, ""), (1, "")]))

    result = with_fingerprints(docs).collect()

    assert [row.fingerprint for row in result] == ["3::"] * 3
    assert_passed_through(result, "fingerprint")
    assert with_fingerprints(documents(spark, [])).collect() == []
