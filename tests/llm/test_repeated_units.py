"""Tests that repeated-unit removal matches a sequential pass over the ranked documents."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from keelson.llm import units
from keelson.llm.repeated_units import remove_repeated_units
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    assign_doc_ids,
    remove_covered_bytes,
    make_prose,
    find_consecutive_ranges,
    make_sentence,
    with_conflicting_columns,
    words,
)

pytestmark = pytest.mark.concurrent

LINE_BOUNDARY = rb"(?<=\n)"
PARAGRAPH_BOUNDARY = rb"(?<=\n\n)(?=[^\n])"
SENTENCE_BOUNDARY = rb"(?<=\n)|(?=\n)|(?<=[.!?] )|(?<= )(?=[A-Z]|\xc3[\x80-\x9e])"


def extract_text_units(text, pattern):
    """Yield the byte span and normalized text of each unit that contains a word."""
    start = 0
    for unit in re.split(pattern, (text or "").encode()):
        if normalized := " ".join(
            re.findall(r"[a-z0-9\x80-\U0010ffff]+", unit.decode().lower())
        ):
            yield range(start, start + len(unit)), normalized
        start += len(unit)


def check_and_mark_seen(key, seen):
    """Add ``key`` to ``seen`` and return whether it was already present."""
    already_seen = key in seen
    seen.add(key)
    return already_seen


def flag_duplicate_sentences(text, seen):
    """Yield ``(span, is_duplicate, is_long_match)`` for each sentence.

    A long match is a duplicate of at least 50 bytes that begins at the start of the sentence.
    """
    sentences = list(extract_text_units(text, SENTENCE_BOUNDARY))
    for index, (span, normalized) in enumerate(sentences):
        is_duplicate = check_and_mark_seen(normalized, seen)
        window = ()
        is_long_match = is_duplicate and len(span) >= 50
        for _, sentence in sentences[index : index + 50]:
            window += (sentence,)
            if len(" ".join(window).encode()) >= 50:
                is_long_match |= check_and_mark_seen(window, seen)
                break
        yield span, is_duplicate, is_long_match


def reference_dedup(rows, pattern, inside_units):
    seen_units, seen_sentences = set(), set()
    for doc_id, text in rows:
        duplicate_spans = [
            span
            for span, key in extract_text_units(text, pattern)
            if check_and_mark_seen(key, seen_units)
        ]
        covered = {offset for span in duplicate_spans for offset in span}
        flagged_sentences = (
            flag_duplicate_sentences(text, seen_sentences) if inside_units else []
        )
        for _, run in groupby(flagged_sentences, lambda sentence: sentence[1]):
            spans, _, long_match_flags = zip(*run)
            if any(long_match_flags):
                covered.update(range(spans[0].start, spans[-1].stop))
        yield doc_id, text and remove_covered_bytes(
            text, covered
        ).decode(), find_consecutive_ranges(covered)


def corpus():
    rng = random.Random(14)
    hot_sentence = make_sentence(rng)
    block = make_prose(rng, 3)
    pool = [
        hot_sentence,
        hot_sentence.upper(),
        hot_sentence.replace(" ", " ,  "),
        block,
        "Short line.",
        "",
        "",
        "- - -",
    ]
    texts = [
        "\n".join(
            rng.choice([*pool, make_prose(rng, 1)]) for _ in range(rng.randint(1, 9))
        )
        for _ in range(70)
    ]
    return assign_doc_ids([*EDGE_CASE_TEXTS, *texts, *[make_prose(rng, 1500)] * 2])


@pytest.mark.parametrize(
    "unit, pattern, inside",
    [
        (units.lines, LINE_BOUNDARY, True),
        (units.lines, LINE_BOUNDARY, False),
        (units.paragraphs, PARAGRAPH_BOUNDARY, False),
    ],
)
def test_matches_sequential_dedup_in_doc_id_order(
    strained_spark, unit, pattern, inside
):
    rows = corpus()

    result_df = remove_repeated_units(
        documents(strained_spark, rows), unit, inside_units=inside
    )

    assert sorted(result_df.collect()) == list(
        reference_dedup(sorted(rows), pattern, inside)
    )


def test_removes_duplicate_passage_embedded_in_sentence(spark):
    rng = random.Random(15)
    passage = " ".join(make_sentence(rng, count) for count in (20, 2, 30, 3))
    a, b, c, d = (" ".join(words(rng, 9)) for _ in range(4))
    docs = documents(spark, [(1, f"{a} {passage} {b}."), (2, f"{c} {passage} {d}.")])

    first, second = sorted(remove_repeated_units(docs).collect())

    assert (first.text, second.text) == (f"{a} {passage} {b}.", f"{c} {d}.")


def test_removes_duplicates_made_of_short_lines_and_sentences(spark):
    rng = random.Random(18)
    short_lines = "\n".join(make_sentence(rng, 3) for _ in range(20))
    title_words = [word.title() for word in words(rng, 60)]
    reversed_title = " ".join(title_words[::-1])
    cases = [
        (f"Home\n\n{short_lines}", f"Home\n\n{short_lines}"),
        (f"Home\n\n{short_lines}", ""),
        (f"Before. {short_lines} After.", "Before. After."),
        ("New\nHome\nNewer", "New\nNewer"),
        (" ".join(title_words), " ".join(title_words)),
        (f"see {' '.join(title_words)}", "see "),
        (reversed_title, reversed_title),
    ]
    docs = documents(spark, list(enumerate(text for text, _ in cases)))

    actual = sorted(remove_repeated_units(docs).collect())

    assert [row.text for row in actual] == [expected for _, expected in cases]


def test_keeps_line_with_lowest_rank_nulls_last(spark):
    line = make_sentence(random.Random(16))
    rows = [(1, line, None), (2, line, 7), (3, line, -1), (4, line, -1)]
    docs = documents(spark, rows, "doc_id long, text string, priority int")

    actual = remove_repeated_units(docs, rank=col("priority")).collect()

    assert [row.doc_id for row in actual if row.text] == [3]


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    line = make_sentence(random.Random(17))
    docs = with_conflicting_columns(
        documents(spark, [(None, line), (1, line), (1, line), (1, ""), (2, line)])
    )

    actual = sorted(remove_repeated_units(docs).collect())

    assert [(row.doc_id, row.text) for row in actual] == [(1, line), (2, "")]
    assert_passed_through(actual, "removed")
    assert remove_repeated_units(documents(spark, [])).collect() == []
