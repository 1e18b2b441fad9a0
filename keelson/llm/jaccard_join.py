"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Uses adaptive prefix filtering. Shingles are globally ordered by ascending document frequency. Two
sets with an overlap of at least ``o`` share a shingle among the first ``size - o + 1`` of each,
their *prefixes*. Extending the prefixes by one shingle requires one more match. Longer prefixes
cost more to look up but leave fewer candidates to verify, so each document uses the length with
the lowest estimated cost. See Wang, Li and Feng, "Can we beat the prefix filtering?".

1. Count shingles across the corpus. Those unique to one document count towards its set size but
   are not stored, and documents with too many of them to reach the threshold are pruned.
2. Collapse documents that link to each other and have the same size and shared shingles into an
   equivalence class, represented by one member.
3. Assign each member to a candidate group per prefix shingle, keyed by the first document with
   that shingle. A copied passage therefore produces one group rather than one per shingle.
4. Within each group, count prefix matches and verify the candidates' overlaps.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, octet_length

from keelson.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    to_buffers,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
    records,
    find_runs,
    hash_integers,
    word_bounds,
    word_hashes,
)
from keelson.llm.candidate_groups import CandidateGroups
from keelson.llm.corpus import deduplicate_documents, select_id_and_text
from keelson.llm.shared_keys import KeyMatching, KeyRuns
from keelson.llm.tasks import Workspace, kept
from keelson.operators.components import connected_components
from keelson.operators.skew import spread_join

BYTES_PER_WORD = 6
MAX_PREFIX_MATCHES = 16

# Cost of verifying one candidate shingle, relative to reading one index entry.
VERIFY_COST = 0.5


@dataclass(frozen=True)
class Similarity:
    """Shingle length (``words``) and minimum Jaccard similarity (``percent``) to link documents."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has a word at least, and the percentage is from 1 to 100."
            )

    def links(self, overlap, size, other_size):
        """Return whether two sets meet the threshold. Accepts numbers, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        return -(-self.percent * size // 100)


def jaccard_join(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = True
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the
    shingle length yields one shingle. ``component_id`` is the lowest id in the connected component.

    Counting links verifies every pair of distinct near duplicates, which is quadratic in their
    number. Disabling ``count_links`` omits ``n_links`` and gives the same components, but skips
    pairs that are already connected.

    Null texts and texts without words have no shingles or links. Null and duplicate ids are handled
    as in ``deduplicate_documents``. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_id_and_text(deduplicate_documents(docs))
    with Workspace(docs.sparkSession) as workspace:
        profiles = workspace.stage(_SharedShingles(similarity).run(texts))
        linkable = profiles.filter("content IS NOT NULL")
        classes = workspace.stage(
            linkable.groupBy("content").agg(
                F.min("doc_id").alias("member"), F.count("*").alias("copies")
            )
        )
        doc_classes = spread_join(
            linkable.select("doc_id", "content"), classes, ["content"]
        )
        groups = CandidateGroups(
            workspace.stage(_members(linkable, classes)), workspace
        )
        edges = groups.spanning_edges(partial(_PrefixIndex, similarity))
        roots = connected_components(
            edges.union(doc_classes.select("doc_id", "member"))
        )
        result = (
            texts.select("doc_id")
            .join(profiles.select("doc_id", "size"), "doc_id", "left")
            .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .selectExpr(
                "doc_id",
                "zeroifnull(size) AS n_shingles",
                "coalesce(root, doc_id) AS component_id",
            )
        )
        if count_links:
            link_counts = _link_counts(groups, doc_classes, similarity)
            result = result.join(link_counts, "doc_id", "left").fillna(0, ["n_links"])
        return kept(result)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep only the document with the lowest id in each ``jaccard_join`` component."""
    docs = deduplicate_documents(docs)
    components = jaccard_join(docs, similarity, count_links=False)
    return docs.join(
        components.filter("doc_id != component_id").select("doc_id"), "doc_id", "anti"
    )


def choose_prefix_matches(frequencies: np.ndarray, prefix: int, size: int) -> int:
    """Return the number of required prefix matches that minimizes a set's estimated cost.

    ``frequencies`` holds the document frequencies of its shared shingles in ascending order, and
    ``prefix`` is its minimum prefix length. Requiring ``n`` matches yields at most one candidate
    per ``n`` index entries read.
    """
    n_entries = np.cumsum(frequencies[: prefix - 1 + MAX_PREFIX_MATCHES] - 1.0)[
        prefix - 1 :
    ]
    n_candidates = n_entries / np.arange(1, len(n_entries) + 1)
    return int(np.argmin(n_entries + VERIFY_COST * size * n_candidates)) + 1


class _SharedShingles(KeyMatching):
    """Computes each document's ``size`` and, if it can link, its shared ``shingles``, rarest first.

    ``owners`` holds the group key of each shingle in the minimum prefix. ``content`` is a
    fingerprint shared by documents that link to each other and are equally similar to all others.
    """

    record = np.dtype([("key", "u8"), ("item", "i8"), ("detail", "u4")])
    match = np.dtype(
        [
            ("item", "i8"),
            ("size", "u4"),
            ("count", "u4"),
            ("shingle", "i8"),
            ("owner", "i8"),
        ]
    )
    columns = (
        "doc_id long, size long, content long, matches long, "
        "shingles array<long>, owners array<long>"
    )

    def __init__(self, similarity: Similarity):
        self.similarity = similarity

    def expected_records(self) -> Column:
        return octet_length("text") / BYTES_PER_WORD

    def records(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each text's distinct shingles, with their count in the first one's ``detail``."""
        keys, counts = _shingles(batch["text"], self.similarity.words)
        offsets = lengths_to_offsets(counts).tolist()
        row_idx = parent_indices(counts)
        for start, end in zip(offsets, offsets[1:]):
            keys[start:end].sort()
        distinct = change_mask(keys, row_idx)
        row_idx = row_idx[distinct]
        result = records(
            self.record, key=keys[distinct], item=batch["doc_id"].to_numpy()[row_idx]
        )
        run_starts, sizes = find_runs(change_mask(row_idx))
        result["detail"][run_starts] = sizes
        return result

    def matches(self, keys: KeyRuns) -> np.ndarray:
        selected = np.flatnonzero((keys.count > 1) | (keys.records["detail"] > 0))
        return records(
            self.match,
            item=keys.records["item"][selected],
            size=keys.records["detail"][selected],
            count=np.minimum(keys.count[selected], 2**32 - 1),
            shingle=keys.key_number[selected],
            owner=keys.first_item[selected],
        )

    def rows(self, matches: np.ndarray) -> pa.Table:
        size_records = np.sort(matches[matches["size"] > 0], order="item")
        doc_ids = size_records["item"]
        sizes = size_records["size"].astype(np.int64)
        shared = matches[matches["count"] > 1]
        shared = shared.take(
            np.lexsort((shared["shingle"], shared["count"], shared["item"]))
        )
        starts = shared["item"].searchsorted(doc_ids)
        lengths = np.diff(starts, append=len(shared))

        prefix_lens = np.maximum(lengths - self.similarity.least_overlap(sizes) + 1, 0)
        lengths[prefix_lens == 0] = 0
        required_matches = np.zeros(len(sizes), np.int64)
        for i in np.flatnonzero(prefix_lens):
            frequencies = shared["count"][starts[i] : starts[i] + lengths[i]]
            required_matches[i] = choose_prefix_matches(
                frequencies, prefix_lens[i], sizes[i]
            )

        sums = np.cumsum(hash_integers(np.concatenate([[0], shared["shingle"] + 1])))
        hashes = (
            sums[starts + lengths]
            - sums[starts]
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        singleton = ~self.similarity.links(lengths, sizes, sizes)
        hashes[singleton] = hash_integers(
            hashes[singleton] + doc_ids[singleton].view(np.uint64)
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "size": sizes,
                "content": pa.array(hashes.view(np.int64), mask=prefix_lens == 0),
                "matches": required_matches,
                "shingles": to_list_array(
                    shared["shingle"][ranges(starts, lengths)], lengths
                ),
                "owners": to_list_array(
                    shared["owner"][ranges(starts, prefix_lens)], prefix_lens
                ),
            }
        )


def _shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes of ``texts`` in order, and the shingle count per text."""
    data, offsets = to_buffers(pc.ascii_lower(texts))
    starts, ends = word_bounds(data, offsets)
    word_counts = np.diff(starts.searchsorted(offsets))
    # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    hashes[ranges(padded_offsets[:-1], word_counts)] = word_hashes(data, starts, ends)
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return hash_integers(rolling_hashes[ranges(padded_offsets[:-1], counts)]), counts


def _members(linkable: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one member per equivalence class. Fewer unique shingles rank it as more central."""
    return (
        linkable.withColumnRenamed("doc_id", "member")
        .join(classes.drop("content"), "member")
        .drop("content")
        .withColumn("groups", array_distinct("owners"))
        .withColumn("bytes", 8 * F.size("shingles").cast("long"))
        .withColumn("rank", col("size") - F.size("shingles") + F.size("groups"))
    )


class _PrefixIndex:
    """Inverted index over the extended prefixes of one tile's members."""

    def __init__(self, similarity: Similarity, tile: pa.RecordBatch):
        self._similarity = similarity
        self._sizes = tile["size"].to_numpy()
        self._matches = tile["matches"].to_numpy()
        self._lengths = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._prefixes = tile["owners"].value_lengths().to_numpy() + self._matches - 1
        shingles = tile["shingles"].flatten().dictionary_encode()
        self._shingles = shingles.indices.to_numpy()
        self._held = np.zeros(len(shingles.dictionary), bool)

        prefix_shingles = self._shingles[ranges(self._starts, self._prefixes)]
        self._entries = parent_indices(self._prefixes)[np.argsort(prefix_shingles)]
        self._list_lengths = np.bincount(prefix_shingles)
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def candidates(self, probe: int, n_targets: int) -> np.ndarray:
        prefix = self._first(probe, self._prefixes[probe])
        postings = self._entries[
            ranges(self._list_starts[prefix], self._list_lengths[prefix])
        ]
        match_counts = np.bincount(postings, minlength=n_targets)[:n_targets]
        prefix_mask = match_counts >= np.minimum(
            self._matches[:n_targets], self._matches[probe]
        )
        max_overlap = np.minimum(self._lengths[:n_targets], self._lengths[probe])
        size_mask = self._similarity.links(
            max_overlap, self._sizes[:n_targets], self._sizes[probe]
        )
        return np.flatnonzero(prefix_mask & size_mask)

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        is_shared, starts = self._common(probe, candidates)
        overlaps = np.add.reduceat(is_shared, starts, dtype=np.int64)
        sizes = self._sizes
        return candidates[
            self._similarity.links(overlaps, sizes[candidates], sizes[probe])
        ]

    def first_common(self, probe: int, linked: np.ndarray) -> np.ndarray:
        """Return the index in each linked member of its first shingle shared with ``probe``."""
        is_shared, starts = self._common(probe, linked)
        positions = np.flatnonzero(is_shared)
        return positions[positions.searchsorted(starts)] - starts

    def _first(self, member: int, count: int) -> np.ndarray:
        return self._shingles[self._starts[member] : self._starts[member] + count]

    def _common(self, probe: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat mask of the shingles ``others`` share with ``probe``, and start offsets."""
        probe_shingles = self._first(probe, self._lengths[probe])
        self._held[probe_shingles] = True
        is_shared = self._held[
            self._shingles[ranges(self._starts[others], self._lengths[others])]
        ]
        self._held[probe_shingles] = False
        return is_shared, lengths_to_offsets(self._lengths[others])[:-1]


def _link_counts(
    groups: CandidateGroups, doc_classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute ``n_links`` for each linkable document, within and across equivalence classes."""
    counts = groups.compare_all(
        partial(_count_links_in_tile, similarity), ["member", "links"]
    )
    totals = counts.groupBy("member").agg(F.sum("links").alias("links"))
    return spread_join(doc_classes, totals, ["member"], "left").selectExpr(
        "doc_id", "zeroifnull(links) + copies - 1 AS n_links"
    )


def _count_links_in_tile(
    similarity: Similarity, tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield link counts per probe. A pair counts only in the group of its first shared shingle."""
    index = _PrefixIndex(similarity, tile)
    n_targets = tile["is_target"].true_count
    members = tile["member"].to_numpy()
    class_sizes = tile["copies"].to_numpy()
    in_group = tile["owners"].flatten().to_numpy() == tile["group"][0].as_py()
    starts = lengths_to_offsets(tile["owners"].value_lengths().to_numpy())
    for probe in range(n_targets, len(tile)):
        candidates = index.candidates(probe, n_targets)
        linked = index.verified(
            probe, candidates[members[candidates] != members[probe]]
        )
        should_count = in_group[starts[linked] + index.first_common(probe, linked)]
        yield members[probe], class_sizes[linked[should_count]].sum()
