"""Merge and remove text spans, given as zero-based ``start`` and ``end`` UTF-8 byte offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from keelson.llm.corpus import join_document_attributes


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``removed`` array per ``doc_id``.

    Starts and ends are sorted independently. A merged span ends wherever the next start is greater
    than the current end.
    """
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
    )
    return (
        spans.groupBy("doc_id")
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list("end")).alias("ends"),
        )
        .select(
            "doc_id",
            arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
                "removed"
            ),
        )
    )


def with_removed_spans(docs: DataFrame, merged: DataFrame) -> DataFrame:
    """Join ``removed`` from ``merge_spans`` onto ``docs``, defaulting to an empty array."""
    return join_document_attributes(
        docs, merged, lambda attrs: {"removed": coalesce(attrs.removed, array())}
    )


def remaining_bytes() -> Column:
    """Return the bytes of ``text`` outside the ``removed`` spans, or null if ``text`` is null."""
    removed = col("removed")

    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], length(data))
        segments = zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return array_join(segments, "").cast("binary")

    data = col("text").cast("binary")
    # Wrap the bytes in a single-element array so the text is cast once, not once per segment.
    return when(
        size(removed) > 0, transform(array(data), concat_remaining)[0]
    ).otherwise(data)


def removed_size() -> Column:
    """Return the total number of bytes covered by the ``removed`` spans."""
    return aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(docs: DataFrame, merged: DataFrame) -> DataFrame:
    """Remove the spans produced by ``merge_spans`` from ``text`` and list them in ``removed``."""
    return with_removed_spans(docs, merged).withColumn(
        "text", remaining_bytes().cast("string")
    )
