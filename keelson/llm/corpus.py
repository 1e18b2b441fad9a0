"""Corpus table readers and helpers for deduplicating and joining documents by id."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text``, ``source`` and any other columns."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``toxic`` (0 or 1)."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id cannot be referenced and are dropped. Among duplicates, the row with the
    greatest text is kept, with the other columns as tiebreakers. The duplicate check reads only the
    ids, so a table without duplicates is not shuffled.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    row = struct("*")
    max_row = max_by(row, struct(col("text"), to_json(row)))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def join_document_attributes(
    docs: DataFrame,
    attributes: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``attributes`` on ``doc_id`` as a struct and add the columns derived from it.

    The struct prevents column name collisions between ``attributes`` and ``docs``.
    """
    struct_name = f"facts_{uuid.uuid4().hex}"
    joined = docs.join(
        attributes.select("doc_id", struct("*").alias(struct_name)), "doc_id", how
    )
    return joined.withColumns(dict(derive_columns(col(struct_name)))).drop(struct_name)
