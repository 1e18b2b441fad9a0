"""Small test corpora and related helpers. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ne ru sa ti vo ze pha qui dor wen yil bé ñu größ".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "One two",
    "one  TWO\n",
    "a\x00b\x0bc\x0cd\x1ce\x85f\xa0g h",
    "İstanbul ǅ ẞ K 日本語の文 🙂🙂 é",
    "it's  'quoted'   <|endoftext|> 12,5%\r\n\r\n  end ",
]

# Column names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = """
    start end digest rank size count row facts features prediction probability label others
    member group slice source_size target epoch n_shingles component_id parts quality removed kept
    toxicity fingerprint shard position document odd.name
""".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_sentence(rng: random.Random, num_words: int = 12) -> str:
    return "Ta " + " ".join(words(rng, num_words - 1)) + "."


def make_prose(rng: random.Random, num_lines: int) -> str:
    def make_line() -> str:
        num_sentences = rng.randint(1, 4)
        return " ".join(
            make_sentence(rng, rng.randint(4, 16)) for _ in range(num_sentences)
        )

    return "\n".join(make_line() for _ in range(num_lines))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def assign_doc_ids(texts: list, seed: int = 0) -> list[tuple]:
    """Return shuffled ``(doc_id, text)`` rows with non-contiguous IDs that may be negative."""
    rng = random.Random(seed)
    ids = [*rng.sample(range(-50, 50 + 10 * len(texts)), len(texts) - 1), 2**62]
    return rng.sample(list(zip(ids, texts)), len(texts))


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA
) -> DataFrame:
    return make_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_passed_through(rows: list, *overwritten: str) -> None:
    """Assert that ``with_conflicting_columns`` columns are unchanged, except ``overwritten``."""
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    } == {"theirs"}


def find_consecutive_ranges(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive integers as half-open ``(start, end)`` ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def remove_covered_bytes(text: str | None, covered_offsets: set[int]) -> bytes:
    return bytes(
        byte
        for offset, byte in enumerate((text or "").encode())
        if offset not in covered_offsets
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
