"""Tests that suffix arrays and substring deduplication match brute-force implementations."""

import os.path
import random

import numpy as np
import pytest

from keelson.llm.suffix_arrays import SENTINEL, lcp_array, suffix_array
from keelson.llm.suffix_dedup import SHARD_BYTES, remove_repeated_strings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    replace_random_words,
    assign_doc_ids,
    remove_covered_bytes,
    make_prose,
    find_consecutive_ranges,
    make_sentence,
    with_conflicting_columns,
)

pytestmark = pytest.mark.concurrent


def reference_dedup(rows, min_length):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        substrings = [
            data[offset : offset + min_length]
            for offset in range(len(data) - min_length + 1)
        ]
        start_ranges = find_consecutive_ranges(
            {offset for offset, substring in enumerate(substrings) if substring in seen}
        )
        covered = {
            offset
            for start, end in start_ranges
            for offset in range(start, end + min_length - 1)
        }
        seen.update(substrings)
        yield doc_id, find_consecutive_ranges(covered), remove_covered_bytes(
            text, covered
        )


def corpus():
    rng = random.Random(18)
    base_text = make_prose(rng, 3)
    hot_sentence = make_sentence(rng, 14)
    long_text = make_prose(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 40),
        long_text[9000:] + long_text[:9000] * 2,
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(150)
    ]
    texts += [
        f"{make_sentence(rng, 5)} {hot_sentence[: rng.randint(20, 90)]} {n}"
        for n in range(120)
    ]
    texts += [
        "".join(rng.choices("ab", [30, 1], k=rng.randrange(400))) for _ in range(25)
    ]
    texts += [
        "\x00" * 49,
        "\x00" * 50,
        "\x00" * 51,
        "é" * 5000,
        "xé" * 30,
        "é" * 25,
        base_text[:49],
    ]
    return assign_doc_ids(texts)


@pytest.mark.parametrize(
    "alphabet", [b"a", b"\x00a", b"aaaaaaaaaaaaaaaaaab", b"abc \xc3\xa9"]
)
@pytest.mark.parametrize("depth", [14, 50, 64, 3000])
def test_suffix_array_is_sorted_and_lcp_array_is_exact(alphabet, depth):
    text = bytes(random.Random(19).choices(alphabet, k=400)) * 3 + bytes([SENTINEL])
    data = np.frombuffer(text, np.uint8)

    order, rank = suffix_array(data, depth)

    prefixes = [text[offset : offset + depth] for offset in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(data, order, rank, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "hot_keys, length, shard_bytes",
    [(False, 50, SHARD_BYTES), (True, 50, 600), (False, 50, 5000), (False, 14, 900)],
)
def test_matches_brute_force_for_any_shard_size(
    spark, strained_spark, hot_keys, length, shard_bytes
):
    rows = corpus()
    docs = documents(strained_spark if hot_keys else spark, rows)

    result_df = remove_repeated_strings(docs, length, shard_bytes).drop("text")

    assert sorted(result_df.collect()) == list(reference_dedup(rows, length))


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    text = make_sentence(random.Random(20))
    docs = with_conflicting_columns(
        documents(spark, [(None, text), (1, text), (1, text), (2, text + "!")])
    )

    actual = sorted(remove_repeated_strings(docs).collect())

    assert [(row.doc_id, row.kept) for row in actual] == [(1, text.encode()), (2, b"!")]
    assert_passed_through(actual, "removed", "kept")
    assert remove_repeated_strings(documents(spark, [])).collect() == []
