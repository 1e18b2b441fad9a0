"""Pipeline that turns a document corpus into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Its result
is checkpointed to Parquet, so losing an executor never recomputes an earlier stage.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from keelson.llm.corpus import read_documents
from keelson.llm.fuzzy_lines import remove_fuzzy_lines
from keelson.llm.jaccard_join import drop_near_duplicates
from keelson.llm.mixing import mix_sources
from keelson.llm.packing import pack
from keelson.llm.queries import (
    PACKED_END_ID,
    explode_segments,
    rotating_weights,
    toxicity_model,
)
from keelson.llm.tasks import Workspace, kept
from keelson.llm.tokens import tokenizer_file
from keelson.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Rows are scored on text only, with null treated as empty. Retained rows are unchanged.
    """
    return toxicity_model(spark, sf_dir).without_toxic(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars`` for modified documents.

    Documents left blank by the removal are dropped; those already null or empty are kept. Rows with
    a null id are dropped, and the rest are deduplicated by id.
    """
    cleaned = remove_fuzzy_lines(docs.select("doc_id", "text", _metadata_struct()))
    is_modified = size("removed") > 0
    overrides = {"text": col("text")}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = when(is_modified, length("text")).otherwise(
            col("others.n_chars")
        )
    return _restore_document_columns(
        cleaned.filter(~is_modified | col("text").rlike(r"\S")), docs, overrides
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicate documents (80% shingle overlap).

    Null and empty texts are never clustered and are kept. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to the target source weights, one row per sample, in shuffled shards.

    Null is treated as a separate source. Blank texts and rows with a null id are never sampled,
    and rows that share an id count as one document.
    """
    input_df = docs.select("doc_id", "text", "source", _metadata_struct())
    sampled_df = mix_sources(input_df, rotating_weights()).documents()
    return _restore_document_columns(sampled_df, docs, {"text": col("text")})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into 1024-token sequences, returning one row per segment with its ids and position.

    A document sampled several times is packed once per sample. Null text is treated as empty.
    """
    return explode_segments(pack(docs, tokenizer_file(), PACKED_END_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return kept(final_stage(spark, docs, sf_dir))


def _metadata_struct() -> Column:
    """Wrap all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    return struct("*").dropFields("text").alias("others")


def _restore_document_columns(
    df: DataFrame, docs: DataFrame, overrides: dict[str, Column]
) -> DataFrame:
    """Project ``df`` to the columns of ``docs``, from ``overrides`` or the metadata struct."""
    metadata = col("others")
    return df.select(
        *(overrides.get(name, metadata[name]).alias(name) for name in docs.columns)
    )


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(build_session(), corpus).write.parquet(output)
