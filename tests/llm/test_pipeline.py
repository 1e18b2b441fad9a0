"""Test that each pipeline stage is applied and only documents passing all stages are packed."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from keelson.llm.corpus import read_documents
from keelson.llm.tasks import kept
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    make_prose,
    make_sentence,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import make_df

pytestmark = pytest.mark.concurrent

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = make_sentence(random.Random(25))
CLEAN = range(60)
TOXIC = range(60, 80)
COPY = 80
REWRAPPED = 81


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a labeled test corpus and return its directory. The toxic texts are synthetic."""
    rng = random.Random(26)
    texts = [
        f"{make_prose(rng, 600 if doc_id == 9 else 6)}\n{FOOTER}" for doc_id in CLEAN
    ]
    texts += [make_prose(rng, 6).replace("Ta ", "You idiot ") for _ in TOXIC]
    texts += [texts[1], texts[2].replace("\n", " "), *EDGE_CASE_TEXTS]
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 3], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[3], (None, "no id", None, None, None)]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(80)]
    path = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(documents(spark, rows, SCHEMA)).write.parquet(
        f"{path}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_produces_expected_output(spark, folder):
    docs, results = read_documents(spark, folder), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = kept(stage(spark, docs, folder))
        assert docs.dtypes == read_documents(spark, folder).dtypes
        results.append(docs.collect())
        assert_passed_through(results[-1])
    non_toxic_ids, deduped_ids, near_deduped_ids, mixed_ids = (
        {row.doc_id for row in rows} for rows in results
    )

    assert non_toxic_ids >= {*CLEAN, COPY, REWRAPPED, None} and not non_toxic_ids & {
        *TOXIC
    }
    assert deduped_ids >= {*CLEAN, REWRAPPED} and COPY not in deduped_ids
    assert near_deduped_ids == deduped_ids - {REWRAPPED}
    assert [row.doc_id for row in results[2] if FOOTER in (row.text or "")] == [0]
    assert all(row.n_chars == len(row.text or "") for row in results[2])
    assert mixed_ids < near_deduped_ids and max(Counter(results[3]).values()) == 3
    assert set(results[3]) <= set(results[2])

    segments = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    lengths = [
        len(ids) + 1 for ids in reference_token_ids(row.text for row in results[3])
    ]
    assert sum(segment.length for segment in segments) == sum(lengths)


def test_end_to_end_packs_only_documents_passing_all_stages(spark, folder):
    segments = corpus_pipeline.run(spark, folder).collect()

    packed_ids = {segment.doc_id for segment in segments}
    assert len(packed_ids) > 40 and not packed_ids & {*TOXIC, COPY, REWRAPPED}
    assert all(zlib.crc32(segment.ids) == segment.ids_crc32 for segment in segments)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert stage(spark, documents(spark, [], SCHEMA), folder).collect() == []
