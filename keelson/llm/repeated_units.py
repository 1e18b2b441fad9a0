"""Corpus-wide deduplication of lines or paragraphs.

Each unit is normalised and hashed. Only digests and offsets are shuffled to find the first
occurrence of each digest. The texts are joined once, at the end, to remove the duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from keelson.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    to_buffers,
    lengths_to_offsets,
    ranges,
    hash_integers,
)
from keelson.llm.corpus import deduplicate_documents
from keelson.llm.spans import merge_spans, remove_spans
from keelson.llm.tasks import Workspace, kept, map_batches
from keelson.llm.units import Splitter, lines, sentences, split_units
from keelson.operators.skew import spread_join

MIN_BYTES = 50

_UNITS_SCHEMA = "doc_id long, rank double, start int, end int, digest long, reach int, is_sentence boolean"


def remove_repeated_units(
    docs: DataFrame,
    unit: Splitter = lines,
    rank: Column | None = None,
    min_bytes: int = MIN_BYTES,
    inside_units: bool = True,
) -> DataFrame:
    """Remove duplicate units from each ``text`` and list their spans in ``removed``.

    ``unit`` is ``units.lines`` or ``units.paragraphs``. Matching ignores case, punctuation and
    whitespace. ``rank`` is a number per document, and the occurrence with the lowest rank is kept.
    Nulls sort last, and ties are broken by ``doc_id`` and then by position. All other occurrences
    that contain a word are removed, regardless of length. ``removed`` holds the ``start`` and
    ``end`` of each removed span as UTF-8 byte offsets into the original text.

    Line-level matching misses a passage pasted into an otherwise unique line, so ``inside_units``
    also hashes sentences. A run of duplicate sentences, which may cross line breaks, is removed if
    ``min_bytes`` of it occurred earlier in the same order. Shorter matches occur by chance.

    Null and empty texts are unchanged, and a fully duplicated document is kept with an empty text.
    Null and duplicate ids are handled as in ``deduplicate_documents``. An existing ``removed``
    column is replaced, other columns pass through, and empty input produces empty output.
    """
    docs = deduplicate_documents(docs)
    rank = (
        lit(0.0) if rank is None else coalesce(rank.cast("double"), lit(float("inf")))
    )
    texts = docs.select(col("doc_id").cast("long"), rank.alias("rank"), "text")
    hash_batch = partial(_hash_units, unit, inside_units, min_bytes)
    with Workspace(docs.sparkSession) as workspace:
        units = workspace.stage(map_batches(texts, hash_batch, _UNITS_SCHEMA))
        duplicates = workspace.stage(_find_duplicate_units(units))
        unit_spans = duplicates.filter(~col("is_sentence")).select(
            "doc_id", "start", "end"
        )
        meets_min_bytes = col("end") - col("start") >= min_bytes
        passage_spans = _filter_runs(duplicates.filter("is_sentence"), meets_min_bytes)
        return remove_spans(docs, kept(merge_spans(unit_spans.union(passage_spans))))


def _hash_units(
    unit: Splitter, inside_units: bool, min_bytes: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    levels = [_with_reach(split_units(batch, unit))]
    if inside_units:
        sentence_units = _with_reach(split_units(batch, sentences))
        levels += [sentence_units, _extend_short_units(sentence_units, min_bytes)]
    is_sentence = np.repeat(
        np.arange(len(levels)) > 0, [len(units) for units in levels]
    )
    all_units = pa.concat_batches([units.drop_columns("text") for units in levels])
    return all_units.append_column("is_sentence", pa.array(is_sentence))


def _with_reach(units: pa.RecordBatch) -> pa.RecordBatch:
    """Add ``reach``, the start of the document's next unit, skipping any text without words.

    The last unit of a document uses its own end offset.
    """
    is_last = np.roll(change_mask(units["doc_id"].to_numpy()), -1)
    reach = np.where(
        is_last, units["end"].to_numpy(), np.roll(units["start"].to_numpy(), -1)
    )
    return units.append_column("reach", pa.array(reach))


def _extend_short_units(units: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Extend each short unit with those after it until the normalised text has ``min_bytes``."""
    offsets = lengths_to_offsets(np.diff(to_buffers(units["text"])[1]) + 1)
    last_idx = offsets.searchsorted(offsets[:-1] + min_bytes, "right") - 1
    first_idx = np.flatnonzero(
        (last_idx > np.arange(len(units))) & (last_idx < len(units))
    )
    doc_ids = units["doc_id"].to_numpy()
    first_idx = first_idx[doc_ids[first_idx] == doc_ids[last_idx[first_idx]]]
    counts = last_idx[first_idx] - first_idx + 1
    unit_hashes = units["digest"].to_numpy().view(np.uint64)[ranges(first_idx, counts)]
    unit_hashes = hash_integers(
        unit_hashes + ranges(0, counts).view(np.uint64) * GOLDEN_RATIO_64
    )
    digests = np.add.reduceat(unit_hashes, lengths_to_offsets(counts)[:-1]).view(
        np.int64
    )
    columns = dict(zip(units.column_names, units.take(last_idx[first_idx]).columns))
    return pa.record_batch(
        {**columns, "start": units["start"].take(first_idx), "digest": digests}
    )


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return all units except the first occurrence of each digest."""
    join_keys = ["digest", "is_sentence"]
    sort_key = struct("rank", "doc_id", "start")
    earliest = (
        units.groupBy(*join_keys)
        .agg(F.min(sort_key).alias("earliest"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicates = spread_join(units, earliest, join_keys).filter(
        sort_key != col("earliest")
    )
    return duplicates.select("doc_id", "start", "end", "reach", "is_sentence")


def _filter_runs(units: DataFrame, condition: Column) -> DataFrame:
    """Merge consecutive units into runs and keep those where any unit satisfies ``condition``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_reach = F.max("reach").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        units.withColumn("apart", col("start") > prev_reach)
        .withColumn("run", count_if("apart").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("first"),
            F.max("end").alias("last"),
            F.max(condition).alias("met"),
        )
        .filter("met")
        .selectExpr("doc_id", "first AS start", "last AS end")
    )
