"""Document quality rules, applied as a cascade that short-circuits on the first rejection.

Rule order affects the cost but not which documents pass. Each rule is therefore profiled on a
sample first, and the rules are ordered by rejection rate per unit cost.
"""

import re
import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keelson.llm.tasks import make_text_udf

SAMPLE_DOCUMENTS = 2000

# Profiling collects one row per combination of rule results, so this bounds the row count.
MAX_RULES = 16

PHRASE_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

SYMBOLS = b"#*$%&|<>"
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_WORD = re.compile(rb"\S")


class Document:
    """Quality metrics for one text, computed lazily when a rule first needs them."""

    def __init__(self, text: str):
        self.text = text
        self.data = text.encode()
        self.words = self.data.split()
        self.n_words = len(self.words)

    def count(self, characters: bytes) -> int:
        """Count occurrences of the given ASCII characters in the text."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.text) - self.count(string.whitespace.encode())

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return list(filter(_WORD.search, self.data.split(b"\n")))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated n-grams of length ``PHRASE_WORDS``."""
        ngrams = list(zip(*(self.words[shift:] for shift in range(PHRASE_WORDS))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        repeat_starts = [
            start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
        ]
        return (
            int(np.minimum(np.diff(repeat_starts), PHRASE_WORDS).sum()) + PHRASE_WORDS
        )


Rule = Callable[[Document], bool]


def too_short(doc: Document) -> bool:
    return doc.n_words < MIN_WORDS


def repeated_phrases(doc: Document) -> bool:
    return 100 * doc.n_repeat_words > MAX_REPEATED_PERCENT * doc.n_words


def repeated_lines(doc: Document) -> bool:
    """Return whether more than one line, and over 30% of all lines, are duplicates."""
    return doc.n_dup_lines > max(1, 0.3 * len(doc.lines))


def odd_word_length(doc: Document) -> bool:
    return not 3 * doc.n_words <= doc.word_chars <= 10 * doc.n_words


def many_symbols(doc: Document) -> bool:
    return doc.n_symbols > 0.1 * doc.n_words


def few_real_words(doc: Document) -> bool:
    """Return whether over 40% of the words contain only digits and punctuation."""
    return len(doc.data.translate(None, _NOT_LETTERS).split()) < 0.6 * doc.n_words


def shouting(doc: Document) -> bool:
    """Return whether uppercase letters outnumber both lowercase letters and words."""
    n_uppercase = doc.count(string.ascii_uppercase.encode())
    return n_uppercase > doc.n_words and n_uppercase > doc.count(
        string.ascii_lowercase.encode()
    )


def one_word_dominates(doc: Document) -> bool:
    return max(Counter(doc.words).values(), default=0) > 0.3 * doc.n_words


RULES: dict[str, Rule] = {
    rule.__name__: rule
    for rule in (
        too_short,
        repeated_phrases,
        repeated_lines,
        odd_word_length,
        many_symbols,
        few_real_words,
        shouting,
        one_word_dominates,
    )
}


class Step(NamedTuple):
    """A rule in a cascade, with its cost and selectivity on the documents that reach it."""

    rule: str
    microseconds: float
    rejected_share: float


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> list[Step]:
    """Order ``rules`` by rejection rate per unit cost, measured on about ``sample_size`` documents.

    Each rule is scored on the documents that pass the preceding rules, so if two rules reject the
    same documents, only the cheaper one is prioritized. Rules with no additional rejections are
    ordered by cost, then by input order.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"A cascade has at most {MAX_RULES} rules.")
    profile_udf = make_text_udf(
        docs.sparkSession,
        partial(_trials, list(rules.values())),
        "verdicts int, costs array<long>",
    )
    stats = (
        docs.sample(min(sample_size / max(docs.count(), 1), 1.0), seed=0)
        .select(profile_udf("text").alias("trial"))
        .groupBy("trial.verdicts")
        .agg(F.count("*"), *(F.sum(col("trial.costs")[i]) for i in range(len(rules))))
        .collect()
    )
    stats = np.array(stats, np.int64).reshape(-1, 2 + len(rules))
    remaining_rules = dict(enumerate(rules))
    steps = []
    while remaining_rules:
        candidates = {
            i: _build_step(name, i, stats) for i, name in remaining_rules.items()
        }
        best = max(candidates, key=lambda i: _step_priority(candidates[i]))
        steps.append(candidates[best])
        stats = stats[stats[:, 0] >> best & 1 == 0]
        del remaining_rules[best]
    return steps


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: Sequence[str] = (),
    cascade: Sequence[Step] | None = None,
) -> DataFrame:
    """Add a ``quality`` struct whose ``rejected_by`` is the first rejecting rule, or null if none.

    The struct also includes the ``Document`` metrics named in ``measures`` for every text. If no
    ``cascade`` is given, one is planned on ``docs``. Timings vary between runs, so pass a cascade
    to make ``rejected_by`` deterministic when several rules would reject a text.

    Each row is evaluated independently on its full text, ignoring other columns. A null text is
    treated as empty and is therefore too short. An existing ``quality`` column is replaced, and
    empty input gives empty output.
    """
    ordered_rules = {
        step.rule: rules[step.rule] for step in cascade or plan_cascade(docs, rules)
    }
    schema = ", ".join(["rejected_by string", *(f"{name} long" for name in measures)])
    quality_udf = make_text_udf(
        docs.sparkSession, partial(_verdicts, ordered_rules, measures), schema
    )
    return docs.withColumn("quality", quality_udf("text"))


def _build_step(name: str, rule_idx: int, stats: np.ndarray) -> Step:
    reject_masks = stats[:, 0]
    counts = stats[:, 1]
    costs = stats[:, 2 + rule_idx]
    n_evaluated = max(int(counts.sum()), 1)
    n_rejected = int(counts[reject_masks >> rule_idx & 1 == 1].sum())
    return Step(name, int(costs.sum()) / 1000 / n_evaluated, n_rejected / n_evaluated)


def _step_priority(step: Step) -> tuple[float, float]:
    return step.rejected_share / max(step.microseconds, 1e-3), -step.microseconds


def _trials(rules: Sequence[Rule], texts: pa.Array) -> pa.Array:
    """Return each text's rejection bitmask and per-rule CPU time in nanoseconds."""
    profiles = []
    for text in texts.to_pylist():
        reject_mask, costs = 0, []
        for rule_idx, rule in enumerate(rules):
            doc = Document(text)
            start_ns = time.thread_time_ns()
            reject_mask |= bool(rule(doc)) << rule_idx
            costs.append(time.thread_time_ns() - start_ns)
        profiles.append((reject_mask, costs))
    return pa.array(
        profiles, pa.struct({"verdicts": pa.int32(), "costs": pa.list_(pa.int64())})
    )


def _verdicts(
    rules: Mapping[str, Rule], measures: Sequence[str], texts: pa.Array
) -> pa.Array:
    results = []
    for doc in map(Document, texts.to_pylist()):
        rejected_by = next((name for name, rule in rules.items() if rule(doc)), None)
        results.append((rejected_by, *(getattr(doc, name) for name in measures)))
    fields = {"rejected_by": pa.string()} | dict.fromkeys(measures, pa.int64())
    return pa.array(results, pa.struct(fields))
