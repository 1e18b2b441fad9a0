"""Tests that token IDs round-trip losslessly through bit-plane and byte-plane encoding."""

import io
import random

import numpy as np
import pytest
import zstandard

from keelson.llm.token_files import (
    PlaneFormat,
    read_chunk_index,
    read_token_files,
    write_token_files,
)
from keelson.llm.tokens import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    make_prose,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import sort_rows

pytestmark = pytest.mark.concurrent

EOS_ID = 2


def round_trip_token_files(
    spark, rows, output_dir, plane_format=PlaneFormat(block_ids=100)
):
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        output_dir,
        tokenizer_file(),
        EOS_ID,
        plane_format,
    )
    return sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_round_trip_is_ordered_by_doc_id_across_shards(spark, tmp_path, plane_bits):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            make_prose(rng, 2000),
            *(make_prose(rng, 2) for _ in range(40)),
        ]
    )
    rows += [rows[0], rows[0], (rows[1][0], "another text"), (None, "no id")]
    output_dir = tmp_path / "token store"

    actual = round_trip_token_files(
        spark, rows, output_dir, PlaneFormat(plane_bits, block_ids=100)
    )

    doc_tokens = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ]
    doc_ids, texts = zip(*rows)
    assert sort_rows(doc_tokens) == sort_rows(
        zip(doc_ids, ([*token_ids, EOS_ID] for token_ids in reference_token_ids(texts)))
    )
    assert [(row.doc_id,) for row in actual] == sort_rows(zip(doc_ids))
    assert [row.n_tokens for row in actual] == [
        len(token_ids) for _, token_ids in doc_tokens
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    assert len(list((output_dir / "shards").iterdir())) > 1


def test_indexed_chunk_is_readable_without_spark_and_orphan_files_are_ignored(
    spark, tmp_path
):
    (document,) = round_trip_token_files(
        spark, [(1, make_prose(random.Random(3), 20))], tmp_path
    )
    (tmp_path / "shards" / "000000-of-a-lost-task.planes").write_bytes(b"unfinished")
    chunk = read_chunk_index(spark, tmp_path).filter("first_id = 300").first()

    with open(tmp_path / "shards" / chunk.file, "rb") as file:
        file.seek(chunk.byte_offset)
        assert PlaneFormat().read_chunk(file).tobytes() == document.ids[1200:1600]
        assert file.tell() == chunk.byte_offset + chunk.n_bytes
    assert read_token_files(spark, tmp_path).collect() == [document]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    assert round_trip_token_files(spark, [], tmp_path) == []

    with pytest.raises(FileExistsError):
        round_trip_token_files(spark, [(1, "text")], tmp_path)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("highest", [0, 255, 256, 70_000, 2**32 - 1])
def test_chunk_round_trips_ids_of_any_bit_width(plane_bits, highest):
    token_ids = np.append(
        np.random.default_rng(0).integers(0, highest + 1, 1002), highest
    )
    plane_format = PlaneFormat(plane_bits)

    assert (
        plane_format.read_chunk(io.BytesIO(plane_format.chunk(token_ids))).tolist()
        == token_ids.tolist()
    )


def test_plane_encoding_compresses_better_than_plain_zstd():
    token_ids = (np.random.default_rng(0).zipf(1.1, 2**16) % 50_000).astype("<u4")

    assert len(PlaneFormat().chunk(token_ids)) < 0.9 * len(
        zstandard.compress(token_ids.tobytes())
    )


def test_corrupt_chunk_raises_checksum_error():
    # Deliberately flip one bit of the checksum.
    chunk = bytearray(PlaneFormat().chunk(np.arange(500)))
    chunk[4] ^= 1

    with pytest.raises(OSError, match="checksum"):
        PlaneFormat().read_chunk(io.BytesIO(chunk))
