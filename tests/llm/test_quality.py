"""Test the quality cascade's metrics, rule ordering and short-circuiting on the first rejection."""

import random
import re
import time

import pytest

from keelson.llm.corpus import WORD_PATTERN, read_labels
from keelson.llm.quality import RULES, Document, Step, apply_quality_rules, plan_cascade
from keelson.llm.queries import REPORTED_MEASURES, quality_cascade
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    assign_doc_ids,
    make_prose,
    with_conflicting_columns,
    words,
)

pytestmark = pytest.mark.concurrent

RNG = random.Random(7)

# Synthetic low-quality texts, keyed by the rule that must reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": "just a few words",
    "repeated_phrases": " ".join(words(RNG, 12) * 4),
    "repeated_lines": "\n".join([*words(RNG, 20), *["Read more"] * 12]),
    "odd_word_length": " ".join(word * 9 for word in words(RNG, 30)),
    "many_symbols": "### ".join(words(RNG, 30)),
    "few_real_words": " ".join(f"{n}.{n}5" for n in range(30)),
    "shouting": make_prose(RNG, 3).upper(),
    "one_word_dominates": " cheap ".join(words(RNG, 30)),
}


def reference_metrics(text):
    tokens = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    starts_by_ngram = {}
    for start in range(len(tokens) - 7):
        starts_by_ngram.setdefault(" ".join(tokens[start : start + 8]), []).append(
            start
        )
    duplicate_starts = (
        start
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len({start + offset for start in duplicate_starts for offset in range(8)}),
    )


def test_metrics_and_rejections_match_exhaustive_evaluation(spark):
    rng = random.Random(8)
    noise = ["".join(rng.choices(["a ", "b ", "\n", "#é\t"], k=200)) for _ in range(30)]
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *LOW_QUALITY_TEXTS.values(),
            *noise,
            make_prose(rng, 4),
            make_prose(rng, 3000),
        ]
    )
    rows += [rows[0], (None, make_prose(rng, 4))]

    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows)), measures=REPORTED_MEASURES
    )

    result = result.collect()
    assert len(result) == len(rows)
    for row in result:
        failed_rules = [
            name for name, rule in RULES.items() if rule(Document(row.text or ""))
        ]
        assert row.quality.rejected_by in (failed_rules or [None])
        assert row.quality[1:] == reference_metrics(row.text or "")
    assert sum(row.quality.rejected_by is None for row in result) == 3
    assert_passed_through(result, "quality")


@pytest.mark.parametrize("name", RULES)
def test_rule_rejects_low_quality_text_and_accepts_prose(name):
    assert RULES[name](Document(LOW_QUALITY_TEXTS[name]))
    assert not RULES[name](Document(make_prose(random.Random(9), 6)))


def test_orders_rules_by_marginal_rejections_per_unit_cost(spark):
    def make_rule(cost_micros, rejected_digits):
        def rule(doc):
            deadline = time.thread_time() + cost_micros / 1e6
            while time.thread_time() < deadline:
                pass
            return int(doc.text) % 10 in rejected_digits

        return rule

    rules = {
        "useless": make_rule(100, ()),
        "overlapping": make_rule(600, range(5)),
        "dear": make_rule(3000, range(5, 9)),
        "cheap": make_rule(200, range(5)),
    }

    steps = plan_cascade(documents(spark, [(n, str(n)) for n in range(100)]), rules)

    assert [step.rule for step in steps] == ["cheap", "dear", "useless", "overlapping"]
    assert [step.rejected_share for step in steps] == [0.5, 0.8, 0, 0]


def test_short_circuits_after_first_rejection(spark):
    rules = {
        "divides": lambda doc: 1 / doc.n_words < 1,
        "empty": lambda doc: not doc.n_words,
    }
    docs = documents(spark, [(1, ""), (2, "one"), (3, "one two")])

    result = apply_quality_rules(
        docs, rules, cascade=[Step("empty", 0, 0), Step("divides", 0, 0)]
    )

    rejection_reasons = {
        row.doc_id: row.quality.rejected_by for row in result.collect()
    }
    assert rejection_reasons == {1: "empty", 2: None, 3: "divides"}


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_filter_results_agree_with_sample_labels(spark, sample_source):
    labeled_results = quality_cascade(spark, sample_source).join(
        read_labels(spark, sample_source), "doc_id"
    )

    rows = labeled_results.collect()

    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        sum(row.kept != row.quality for row in rows if not row.base_failed)
        <= len(rows) / 100
    )
