"""Exact substring deduplication: remove fixed-length substrings found in an earlier document.

Suffix arrays find the duplicates within a shard. Comparing every pair of shards would be quadratic
in the corpus size, so the text is sharded by content instead:

1. Each string has an *anchor*, or minimizer: its lowest-hashing substring of about half its length.
   Equal strings have equal anchors, so text whose anchors occur in no other document is skipped.
2. The text around each shared anchor is labelled with the passage where that anchor first occurs.
   All occurrences of a string therefore get the same label, and a copied passage stays contiguous.
3. Labels are hash-partitioned into shards of bounded size. Each shard's suffix and LCP arrays
   identify the strings that also occur in an earlier document.
4. A label too large for one shard is split into slices across shards. Each slice emits a sorted run
   of its remaining strings, and the runs are combined in a tree merge using binary search.
"""

from collections import deque
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from keelson.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    uint64_windows,
    to_buffers,
    parent_indices,
    records,
    find_runs,
    hash_integers,
)
from keelson.llm.corpus import deduplicate_documents, select_id_and_text
from keelson.llm.shared_keys import KeyMatching, KeyRuns
from keelson.llm.spans import merge_spans, remaining_bytes, with_removed_spans
from keelson.llm.suffix_arrays import SENTINEL, lcp_array, suffix_array
from keelson.llm.tasks import Workspace, bucket_count, kept, map_groups
from keelson.operators.skew import spread_join

MATCH_BYTES = 50
MIN_MATCH_BYTES = 14
SHARD_BYTES = 2**18
PASSAGE_BYTES = 2**12

# Maximum number of slices whose runs are merged in one step.
FAN_IN = 64
STRINGS_PER_ROW = 512

# Each row is either a span to remove from a document or a chunk of a sorted run awaiting a merge.
_RESULT_SCHEMA = (
    "doc_id long, start int, end int, label long, slice long, slices long, run binary"
)
_SPAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()})
_RUN_SCHEMA = pa.schema(
    {"label": pa.int64(), "slice": pa.int64(), "slices": pa.int64(), "run": pa.binary()}
)


def remove_repeated_strings(
    docs: DataFrame, length: int = MATCH_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find all bytes covered by a ``length``-byte substring that occurs in a lower ``doc_id``.

    Matching uses the UTF-8 bytes of the original input, and substrings never span documents.
    ``removed`` holds the ``start`` and ``end`` of each maximal span of duplicate bytes, and
    ``kept`` holds the remaining bytes. ``kept`` is binary because a span may end mid-character.

    Null text is treated as empty. Duplicates within a single document are kept. Null and duplicate
    ids are handled as in ``deduplicate_documents``. Existing ``removed`` or ``kept`` columns are
    replaced, other columns pass through, and empty input produces empty output.
    """
    if length < MIN_MATCH_BYTES:
        raise ValueError(f"A repeated string has at least {MIN_MATCH_BYTES} bytes.")
    docs = deduplicate_documents(docs)
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession) as workspace:
        segments = workspace.stage(_SharedAnchors(length).run(texts))
        shards = _with_text(_assign_shards(segments, shard_bytes), texts)
        search = partial(_search_shard, length)
        results = latest = workspace.stage(
            map_groups(shards, ["shard"], search, _RESULT_SCHEMA)
        )
        while not (unmerged := latest.filter("label IS NOT NULL")).isEmpty():
            merge = partial(_merge_runs, length)
            latest = workspace.stage(
                map_groups(unmerged, ["label", "slice"], merge, _RESULT_SCHEMA)
            )
            results = results.union(latest)
        removed = kept(merge_spans(results.filter("doc_id IS NOT NULL")))
    return with_removed_spans(docs, removed).withColumn(
        "kept", coalesce(remaining_bytes(), lit(b""))
    )


class _SharedAnchors(KeyMatching):
    """Find and label the text segments that cover every string with a shared anchor."""

    record = np.dtype([("key", "u8"), ("item", "i8"), ("detail", "u4")])
    match = np.dtype([("item", "i8"), ("at", "u4"), ("owner", "i8"), ("passage", "u4")])
    columns = "doc_id long, start int, end int, label long"

    def __init__(self, length: int):
        self.length = length
        self.anchor_bytes = length // 2 + 1
        self.choices = length - self.anchor_bytes + 1

    def expected_records(self) -> Column:
        return octet_length("text") / (self.choices + 1) * 2

    def records(self, batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = to_buffers(batch["text"])
        if len(data) < self.length:
            return np.zeros(0, self.record)
        words = uint64_windows(data).copy()
        hashes = np.zeros(len(data) - self.anchor_bytes + 1, np.uint64)
        for word_offset in [*range(0, self.anchor_bytes - 8, 8), self.anchor_bytes - 8]:
            hashes ^= hashes >> 32
            hashes += words[word_offset : word_offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64

        # A hash is the minimum of some window if and only if it equals the largest minimum among
        # the windows containing it. Windows that span two documents only add extra anchors.
        ranks = (hashes >> 32).astype(np.uint32)
        minima = np.pad(
            _sliding_extreme(np.minimum, ranks, self.choices), self.choices - 1
        )
        positions = np.flatnonzero(
            ranks == _sliding_extreme(np.maximum, minima, self.choices)
        )
        doc_idx = parent_indices(np.diff(positions.searchsorted(offsets)))
        in_bounds = positions + self.anchor_bytes <= offsets[doc_idx + 1]
        positions = positions[in_bounds]
        doc_idx = doc_idx[in_bounds]
        doc_ids = batch["doc_id"].to_numpy()[doc_idx]
        keys = hash_integers(hashes[positions])
        return records(
            self.record, key=keys, item=doc_ids, detail=positions - offsets[doc_idx]
        )

    def matches(self, key_runs: KeyRuns) -> np.ndarray:
        last_item = key_runs.each(
            np.maximum.reduceat(key_runs.records["item"], key_runs.starts)
        )
        shared_idx = np.flatnonzero(key_runs.hot | (last_item != key_runs.first_item))
        return records(
            self.match,
            item=key_runs.records["item"][shared_idx],
            at=key_runs.records["detail"][shared_idx],
            owner=key_runs.first_item[shared_idx],
            passage=key_runs.first_detail[shared_idx] // PASSAGE_BYTES,
        )

    def rows(self, matches: np.ndarray) -> pa.Table:
        positions = matches["at"].astype(np.int32)
        labels = (hash_integers(matches["owner"]) + matches["passage"]).view(np.int64)
        starts = np.maximum(positions - self.choices + 1, 0)
        keys = [matches["item"], positions // PASSAGE_BYTES, labels]
        first_idx, ends = _merge_adjacent_spans(keys, starts, positions + self.length)
        segments = (
            matches["item"][first_idx],
            starts[first_idx],
            ends,
            labels[first_idx],
        )
        return pa.table(list(segments), names=["doc_id", "start", "end", "label"])


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_adjacent_spans(
    keys: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans with equal keys. No span may strictly contain another.

    Returns the index of each merged span's first input span, and its end offset, in key order.
    """
    order = np.lexsort((ends, *reversed(keys)))
    is_group_start = change_mask(*(key[order] for key in keys))
    is_group_start[1:] |= starts[order[1:]] > ends[order[:-1]]
    first_idx, counts = find_runs(is_group_start)
    return order[first_idx], ends[order[first_idx + counts - 1]]


def _assign_shards(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Split large labels into ``slices`` and assign each segment a ``shard`` by label and slice."""
    size = F.sum(col("end") - col("start"))
    (total_bytes,) = segments.agg(zeroifnull(size)).first()
    n_shards = bucket_count(segments.sparkSession, total_bytes / shard_bytes)
    slice_counts = segments.groupBy("label").agg(
        ceil(2 * size / shard_bytes).alias("slices")
    )
    return (
        spread_join(segments, slice_counts.filter("slices > 1"), ["label"], "left")
        .fillna(1, ["slices"])
        .withColumn("slice", pmod(xxhash64("doc_id", "start"), "slices"))
        .withColumn("shard", pmod(xxhash64("label", "slice"), n_shards))
    )


def _with_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``."""
    by_document = segments.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("pieces")
    )
    return (
        texts.join(by_document, "doc_id")
        .select(col("text").cast("binary").alias("data"), "pieces")
        .select("data", inline("pieces"))
        .withColumn("data", expr("substring(data, start + 1, end - start)"))
        .drop("end")
    )


def _occurrence_dtype(length: int) -> np.dtype:
    """Return the dtype for a string and a document span covered by its occurrences."""
    return np.dtype(
        [("string", f"S{length}"), ("doc_id", "i8"), ("start", "i4"), ("end", "i4")]
    )


def _search_shard(length: int, shard: pa.Table) -> pa.Table:
    """Return the duplicate spans found within a shard, and sorted runs for its sliced labels."""
    data, offsets = to_buffers(shard["data"])
    data = np.append(data, np.uint8(SENTINEL))
    order, rank = suffix_array(data, length)
    string_ids = np.cumsum(
        lcp_array(data, order, rank, length) < length, dtype=np.int32
    )

    byte_to_segment = parent_indices(np.diff(offsets, append=len(data)))
    in_bounds = order + length <= np.append(offsets[1:], 0)[byte_to_segment[order]]
    positions = order[in_bounds]
    string_ids = string_ids[in_bounds]
    segment_idx = byte_to_segment[positions]
    doc_ids = shard["doc_id"].to_numpy()
    shift = shard["start"].to_numpy() - offsets[:-1]
    first_idx, counts = find_runs(change_mask(string_ids))
    is_duplicate = doc_ids[segment_idx] > np.repeat(
        np.minimum.reduceat(doc_ids[segment_idx], first_idx), counts
    )

    is_duplicate_start = np.zeros(len(data), bool)
    is_duplicate_start[positions[is_duplicate]] = True
    begin, end = (
        np.flatnonzero(np.diff(is_duplicate_start, prepend=False)).reshape(-1, 2).T
    )
    span_segments = byte_to_segment[begin]
    spans = {
        "doc_id": doc_ids[span_segments],
        "start": begin + shift[span_segments],
        "end": end + shift[span_segments] + length - 1,
    }

    slice_info = np.stack(
        [shard[name].to_numpy() for name in ("label", "slice", "slices")], axis=1
    )
    needs_merge = ~is_duplicate & (slice_info[:, 2] > 1)[segment_idx]
    positions = positions[needs_merge]
    string_ids = string_ids[needs_merge]
    segment_idx = segment_idx[needs_merge]
    starts = positions + shift[segment_idx]
    first_idx, ends = _merge_adjacent_spans(
        [*slice_info[segment_idx, :2].T, string_ids], starts, starts + length
    )
    segment_idx = segment_idx[first_idx]
    strings = np.ndarray(max(len(data) - length, 0), f"S{length}", data, strides=(1,))[
        positions[first_idx]
    ]
    candidates = records(
        _occurrence_dtype(length),
        string=strings,
        doc_id=doc_ids[segment_idx],
        start=starts[first_idx],
        end=ends,
    )
    rows = []
    for first, count in zip(*find_runs(change_mask(*slice_info[segment_idx, :2].T))):
        rows += _partition_run(
            candidates[first : first + count], *slice_info[segment_idx[first]].tolist()
        )
    return _build_result_table(spans, rows)


def _partition_run(
    run: np.ndarray, label: int, slice_id: int, n_slices: int
) -> list[dict]:
    """Partition one slice's sorted run for merging with the label's neighbouring slices.

    Strings are hash-partitioned into as many new labels as there are runs to merge, so each merge
    receives about one run's worth of strings regardless of the number of slices.
    """
    strings = np.ascontiguousarray(run["string"]).view(np.uint8).reshape(len(run), -1)
    hashes = np.full(len(run), label).view(np.uint64)
    for word_offset in [*range(0, strings.shape[1] - 8, 8), strings.shape[1] - 8]:
        hashes = hash_integers(
            hashes + strings[:, word_offset : word_offset + 8].view("<u8")[:, 0]
        )
    partition_ids = hashes % min(n_slices, FAN_IN)
    labels = (hash_integers(np.full(len(run), label) ^ n_slices) + partition_ids).view(
        np.int64
    )
    order = np.argsort(partition_ids, kind="stable")
    rows = []
    for first, count in zip(*find_runs(change_mask(partition_ids[order]))):
        slice_info = (
            int(labels[order[first]]),
            slice_id // FAN_IN,
            -(-n_slices // FAN_IN),
        )
        for chunk_idx in np.array_split(
            order[first : first + count], -(-count // STRINGS_PER_ROW)
        ):
            rows.append(
                dict(zip(_RUN_SCHEMA.names, (*slice_info, run[chunk_idx].tobytes())))
            )
    return rows


def _merge_runs(length: int, rows: pa.Table) -> pa.Table:
    """Merge sorted runs pairwise, marking equal strings from later documents as duplicates."""
    queue = deque(
        np.frombuffer(run, _occurrence_dtype(length)) for run in rows["run"].to_pylist()
    )
    duplicates = [queue[0][:0]]
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        left_is_dup = _duplicate_mask(left, right)
        right_is_dup = _duplicate_mask(right, left)
        duplicates += [left[left_is_dup], right[right_is_dup]]
        left = left[~left_is_dup]
        right = right[~right_is_dup]
        queue.append(
            np.insert(left, left["string"].searchsorted(right["string"]), right)
        )
    label, slice_id, n_slices = (
        rows[name][0].as_py() for name in ("label", "slice", "slices")
    )
    run_rows = (
        _partition_run(queue[0], label, slice_id, n_slices) if n_slices > 1 else []
    )
    return _build_result_table(np.concatenate(duplicates), run_rows)


def _duplicate_mask(run: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Flag the strings in ``run`` that binary search finds in ``other`` with a lower ``doc_id``."""
    candidates = other.take(other["string"].searchsorted(run["string"]), mode="clip")
    return (candidates["string"] == run["string"]) & (
        candidates["doc_id"] < run["doc_id"]
    )


def _build_result_table(spans: dict | np.ndarray, run_rows: list[dict]) -> pa.Table:
    spans = pa.table({name: spans[name].copy() for name in _SPAN_SCHEMA.names}).cast(
        _SPAN_SCHEMA
    )
    tables = [spans, pa.Table.from_pylist(run_rows, _RUN_SCHEMA)]
    return pa.concat_tables(tables, promote_options="default")
