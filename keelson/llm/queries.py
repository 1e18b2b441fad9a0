"""Audit queries that run each operator over a full corpus with its production settings.

Each query takes a Spark session and the corpus directory. For operators that produce text, token
ids or files, the report contains their sizes and checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    crc32,
    expr,
    inline,
    isnull,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from keelson.llm.corpus import read_documents, read_labels
from keelson.llm.jaccard_join import jaccard_join
from keelson.llm.mixing import mix_sources
from keelson.llm.packing import pack
from keelson.llm.quality import MAX_REPEATED_PERCENT, MIN_WORDS, apply_quality_rules
from keelson.llm.repeated_units import remove_repeated_units
from keelson.llm.spans import removed_size
from keelson.llm.suffix_dedup import remove_repeated_strings
from keelson.llm.token_files import read_token_files, write_token_files
from keelson.llm.tokens import tokenizer_file
from keelson.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from keelson.sources.scratch import Scratch

STORED_END_ID = 2
PACKED_END_ID = 0

REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def token_planes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all token ids as compressed planes, then read them back and summarise each document."""
    output_path = (Scratch(spark).folder / "tokens").path
    write_token_files(
        read_documents(spark, corpus_dir), output_path, tokenizer_file(), STORED_END_ID
    )
    tokens = read_token_files(spark, output_path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_cascade(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's basic metrics and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    evaluated = apply_quality_rules(
        read_documents(spark, corpus_dir), measures=REPORTED_MEASURES
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return evaluated.select("doc_id", "quality.*").select(
        "doc_id",
        *REPORTED_MEASURES,
        base_failed.alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether it was held out from training."""
    scored = toxicity_model(spark, corpus_dir).score(_read_texts(spark, corpus_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_unit_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate lines and passages, and report the remaining text and the removed spans."""
    return _with_removal_counts(remove_repeated_units(_read_texts(spark, corpus_dir)))


def suffix_array_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and report per-document statistics."""
    return _with_removal_counts(
        remove_repeated_strings(_read_texts(spark, corpus_dir))
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and report the position of each segment."""
    sequences = pack(read_documents(spark, corpus_dir), tokenizer_file(), PACKED_END_ID)
    return explode_segments(sequences).drop("ids")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mix the sources by ``rotating_weights`` and report the words sampled from each document."""
    mix = mix_sources(read_documents(spark, corpus_dir), rotating_weights())
    draws_by_doc = mix.draws.groupBy("doc_id").agg(
        F.sum("words").alias("taken"),
        sort_array(collect_list(struct("shard", "position"))).alias("places"),
    )
    return mix.sizes.join(draws_by_doc, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        coalesce("places", array()).alias("places"),
    )


def jaccard_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return jaccard_join(_read_texts(spark, corpus_dir), count_links=False)


def held_out() -> Column:
    """Return whether a document is in the third of the corpus held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding those matching ``held_out``."""
    train_labels = read_labels(spark, corpus_dir).filter(~held_out())
    return fit_toxicity(read_documents(spark, corpus_dir), train_labels)


def rotating_weights() -> Column:
    """Assign the cyclic weights 1, 2, 3, 1, 2, ... to sources ordered by name, nulls last."""
    return (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % 3 + 1


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its ``ids`` and their checksum."""
    return (
        sequences.select("sequence_id", "ids", inline("segments"))
        .withColumn("ids", expr("substring(ids, 4 * offset + 1, 4 * length)"))
        .withColumn("ids_crc32", crc32("ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_documents(spark, corpus_dir).select("doc_id", "text")


def _with_removal_counts(docs: DataFrame) -> DataFrame:
    n_spans = size("removed").cast("long")
    return docs.withColumns({"n_removed": removed_size(), "n_spans": n_spans})
