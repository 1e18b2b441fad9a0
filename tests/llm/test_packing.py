"""Test that sequence packing includes every token exactly once and respects all limits."""

import random
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from keelson.llm.packing import SequenceLimits, pack, part, pack_by_dot_product
from keelson.llm.queries import packed_pieces
from keelson.llm.tokens import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    make_prose,
    make_sentence,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_token_ids

pytestmark = pytest.mark.concurrent

EOS_ID = 0


def unpack_segments(sequences, limits):
    """Yield each segment with its token IDs and loss mask, validating sequences along the way."""
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        mask = list(row.loss_mask)
        end_offset = 0
        for segment in row.segments:
            assert segment.offset == end_offset
            end_offset += segment.length
            assert segment.loss_tokens == sum(mask[segment.offset : end_offset])
            yield segment, ids[segment.offset : end_offset], mask[
                segment.offset : end_offset
            ]
        assert end_offset <= limits.tokens and len(row.segments) <= limits.segments
        assert sum(mask) <= limits.loss_tokens and not any(mask[end_offset:])
        assert (
            len(ids)
            == len(mask)
            == (end_offset if end_offset.bit_count() == 1 else limits.tokens)
        )


def test_packs_every_token_exactly_once(spark):
    rng = random.Random(4)
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            make_prose(rng, 1500),
            *(make_prose(rng, 1) for _ in range(60)),
        ]
    )
    rows += [rows[0], rows[0], (None, "no id")]
    limits = SequenceLimits(96, 4, 96)

    sequences = pack(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file(),
        EOS_ID,
        limits,
    ).collect()

    packed_tokens = Counter(
        (segment.doc_id, segment.doc_tokens, segment.start + position, token)
        for segment, ids, _ in unpack_segments(sequences, limits)
        for position, token in enumerate(ids)
    )
    assert packed_tokens == Counter(
        (doc_id, len(ids) + 1, position, token)
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
        for position, token in enumerate([*ids, EOS_ID])
    )


def test_splits_only_oversized_examples_and_masks_prompts_from_loss(spark):
    # The prompts and replies are synthetic test data.
    rng = random.Random(5)
    rows = [
        (
            doc_id,
            make_sentence(rng, doc_id % 19 + 2),
            make_sentence(rng, doc_id % 9 + 2),
        )
        for doc_id in range(80)
    ]
    rows += [
        (80, None, "reply"),
        (81, "prompt", None),
        (82, "short", make_sentence(rng, 30)),
    ]
    examples = documents(spark, rows, "doc_id long, prompt string, reply string")
    limits = SequenceLimits(256, 5, 64)
    parts = array(part("prompt", False), part("reply"))

    sequences = pack(examples, tokenizer_file(), EOS_ID, limits, parts).collect()

    segments_by_doc_id = defaultdict(list)
    for segment, ids, mask in sorted(
        unpack_segments(sequences, limits), key=lambda item: item[0].start
    ):
        segments_by_doc_id[segment.doc_id].append(list(zip(ids, mask)))
    _, prompts, replies = zip(*rows)
    for doc_id, (prompt, reply) in enumerate(
        zip(reference_token_ids(prompts), reference_token_ids(replies))
    ):
        assert sum(segments_by_doc_id[doc_id], []) == [
            (token, 0) for token in prompt
        ] + [(token, 1) for token in [*reply, EOS_ID]]
        assert (len(segments_by_doc_id[doc_id]) > 1) == (doc_id == 82)


def test_sample_conversations_pack_near_optimally(spark, sample_source):
    turn = struct("turn", part("text", col("role") == "assistant").alias("part"))
    conversations = (
        spark.read.parquet(f"{sample_source}/conversations.parquet")
        .groupBy(col("conv_id").alias("doc_id"))
        .agg(sort_array(collect_list(turn)).part.alias("parts"))
    )
    limits = SequenceLimits(4096, 8, 2048)

    sequences = pack(
        conversations, tokenizer_file(), EOS_ID, limits, col("parts")
    ).collect()

    total_usage = np.sum(
        [
            (len(ids), 1, sum(mask))
            for _, ids, mask in unpack_segments(sequences, limits)
        ],
        0,
    )
    assert 0 < total_usage[2] < total_usage[0]
    assert len(sequences) <= 1.1 * max(total_usage / astuple(limits))


def test_prefers_segment_that_best_matches_remaining_capacity():
    token_counts = np.array([50, 50, 50, 50])
    loss_token_counts = np.array([45, 45, 5, 5])

    bins = pack_by_dot_product(
        token_counts, loss_token_counts, SequenceLimits(100, 8, 50)
    )

    assert bins == [[0, 2], [1, 3]]


def test_null_parts_yield_only_eos_and_empty_input_yields_no_sequences(spark):
    parts = when(lit(False), array(part("text")))

    (sequence,) = pack(
        documents(spark, [(1, "unused")]), tokenizer_file(), 7, parts=parts
    ).collect()

    assert sequence.ids == b"\x07\x00\x00\x00"
    assert pack(documents(spark, []), tokenizer_file(), EOS_ID).collect() == []


def test_sample_corpus_needs_little_padding(spark, sample_source):
    segments = packed_pieces(spark, sample_source)

    num_tokens, num_sequences = segments.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()

    assert num_tokens / (1024 * num_sequences) > 0.99
