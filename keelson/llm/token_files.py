"""Store token ids as compressed bit or byte planes, with an index for random access to chunks.

A token store is a directory with this layout::

    format.json       the ``PlaneFormat`` and each shard's starting token offset; written last
    shards/*.planes   concatenated chunks
    index/            Parquet: each chunk's location and the documents that start in it

A chunk holds ``block_ids`` ids; only the last chunk of a shard may hold fewer. The ids are
transposed into bit or byte planes, and each plane is compressed separately with Zstandard. The
high-order planes of token ids have much lower entropy than the low-order ones, which the
compressor cannot exploit while they are interleaved. Each chunk has a header of little-endian
32-bit integers: the id count, the CRC-32 of the ids, the plane count, and the size of each plane.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, size, spark_partition_id, xxhash64

from keelson.llm.arrays import from_buffers, lengths_to_offsets
from keelson.llm.corpus import select_id_and_text
from keelson.llm.tasks import map_partitions
from keelson.llm.tokens import load_encoder
from keelson.session import get_shuffle_partitions
from keelson.sources.files import Folder

FORMAT_FILE = "format.json"
INDEX_COLUMNS = (
    "shard int, file string, first_id long, n_ids int, byte_offset long, n_bytes int, "
    "documents array<struct<doc_id long, first_id long, n_tokens long>>"
)
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "first_id": pa.int64(), "n_tokens": pa.int64()}
)
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "first_id": pa.int64(),
        "n_ids": pa.int32(),
        "byte_offset": pa.int64(),
        "n_bytes": pa.int32(),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_HEADER = struct.Struct("<III")

# Shards are split into ranges of this many ids, which are distributed across read tasks.
IDS_PER_READ = 2**21


@dataclass(frozen=True)
class PlaneFormat:
    """Storage settings: bits per plane (1 or 8), ids per block, and Zstandard ``level``."""

    plane_bits: int = 8
    block_ids: int = 2**16
    level: int = 3

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("Planes have 1 or 8 bits, and a block at least one id.")

    def chunk(self, ids: np.ndarray) -> bytes:
        """Serialize a block of ids, omitting high-order bytes that are zero in every id."""
        ids = ids.astype("<u4")
        byte_width = max((int(ids.max()).bit_length() + 7) // 8, 1)
        planes = ids.view(np.uint8).reshape(-1, 4).T[:byte_width]
        if self.plane_bits == 1:
            planes = np.packbits(np.unpackbits(planes, axis=0), axis=1)
        frames = [zstandard.compress(plane.tobytes(), self.level) for plane in planes]
        sizes = np.array([len(frame) for frame in frames], "<u4").tobytes()
        return b"".join(
            [_HEADER.pack(len(ids), zlib.crc32(ids), len(frames)), sizes, *frames]
        )

    def read_chunk(self, file: BinaryIO) -> np.ndarray:
        """Decode the chunk at the current position of ``file`` and advance to the next chunk."""
        count, checksum, n_planes = _HEADER.unpack(file.read(_HEADER.size))
        sizes = np.frombuffer(file.read(4 * n_planes), "<u4").tolist()
        planes = np.stack(
            [np.frombuffer(zstandard.decompress(file.read(n)), "u1") for n in sizes]
        )
        if self.plane_bits == 1:
            planes = np.packbits(np.unpackbits(planes, axis=1, count=count), axis=0)
        ids = np.zeros(count, "<u4")
        for byte_index, plane in enumerate(planes):
            ids.view(np.uint8)[byte_index::4] = plane
        if zlib.crc32(ids) != checksum:
            raise OSError("A chunk of token ids does not match its checksum.")
        return ids


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    layout: PlaneFormat = PlaneFormat(),
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write all ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty, and accessible to both Spark and PyArrow. Each task writes one
    uniquely named shard, and only shards listed in the index are read, so failed or duplicate task
    attempts are harmless.

    Every row is stored, including duplicates. A null text is treated as empty and produces only
    ``end_id``. Null ``doc_id`` values sort first, and ties are broken by a hash of the text. Other
    columns are ignored. Empty input produces an empty store.
    """
    store = Folder(docs.sparkSession, folder)
    if store.names():
        raise FileExistsError(f"{folder} is not empty")
    # The input partition id is the last sort key, so even identical rows spread across shards.
    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("origin", spark_partition_id())
        .orderBy("doc_id", xxhash64("text"), "origin")
        .drop("origin")
    )
    write = partial(_write_shard, _shard_folder(store), tokenizer, end_id, layout)
    map_partitions(sorted_docs, write, INDEX_COLUMNS).write.parquet(
        (store / "index").path
    )

    totals = dict(
        read_chunk_index(store.spark, folder).groupBy("shard").sum("n_ids").collect()
    )
    sizes = (totals.get(shard, 0) for shard in range(max(totals, default=-1) + 1))
    shard_starts = list(accumulate(sizes, initial=0))
    store.add_record(
        FORMAT_FILE, {"layout": asdict(layout), "shard_starts": shard_starts}
    )


def read_chunk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per chunk. ``first_id`` is the token offset within the shard."""
    return spark.read.schema(INDEX_COLUMNS).parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers. A corrupt chunk raises an error.
    """
    store = Folder(spark, folder)
    metadata = store.read_record(FORMAT_FILE)
    layout = PlaneFormat(**metadata["layout"])
    chunks = (
        read_chunk_index(spark, folder)
        .filter(size("documents") > 0)
        .repartition(
            get_shuffle_partitions(spark),
            "shard",
            floor(col("first_id") / IDS_PER_READ),
        )
        .sortWithinPartitions("shard", "first_id")
    )
    read = partial(
        _read_documents, _shard_folder(store), layout, metadata["shard_starts"]
    )
    return map_partitions(
        chunks, read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _shard_folder(store: Folder) -> str:
    """Return the shard directory as a PyArrow-compatible URI."""
    return quote((store / "shards").qualified_path(), "/:@").replace(
        "s3a://", "s3://", 1
    )


def _write_shard(
    address: str,
    tokenizer: str,
    end_id: int,
    layout: PlaneFormat,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = _encode_blocks(batches, tokenizer, end_id, layout.block_ids)
    if (first_block := next(blocks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    filename = f"{shard:06d}-{uuid.uuid4().hex}.planes"
    filesystem, folder = FileSystem.from_uri(address)
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(f"{folder}/{filename}") as file:
        for first_id, ids, documents in chain([first_block], blocks):
            byte_offset, n_bytes = file.tell(), file.write(layout.chunk(ids))
            row = shard, filename, first_id, len(ids), byte_offset, n_bytes, documents
            yield pa.record_batch([[value] for value in row], schema=_INDEX_SCHEMA)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, block_size: int
) -> Iterator[tuple[int, np.ndarray, list[tuple]]]:
    """Tokenize batches and yield each block's offset, ids, and the documents that start in it."""
    position, buffer, documents = 0, np.zeros(0, np.uint32), []
    for batch in batches:
        ids, offsets = load_encoder(tokenizer).encode(batch["text"])
        lengths = np.diff(offsets) + 1
        starts = position + len(buffer) + lengths_to_offsets(lengths)
        documents += zip(batch["doc_id"].to_pylist(), starts.tolist(), lengths.tolist())
        buffer = np.concatenate([buffer, np.insert(ids, offsets[1:], end_id)])
        while len(buffer) >= block_size:
            block_docs = [doc for doc in documents if doc[1] < position + block_size]
            yield position, buffer[:block_size], block_docs
            position += block_size
            buffer, documents = buffer[block_size:], documents[len(block_docs) :]
    if len(buffer):
        yield position, buffer, documents


def _read_documents(
    address: str,
    layout: PlaneFormat,
    shard_starts: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that start in each chunk. The last one may span later chunks."""
    filesystem, folder = FileSystem.from_uri(address)
    index = (chunk for batch in batches for chunk in batch.to_pylist())
    for filename, chunks in groupby(index, lambda chunk: chunk["file"]):
        with filesystem.open_input_file(f"{folder}/{filename}") as file:
            for chunk in chunks:
                doc_ids, starts, lengths = pa.array(
                    chunk["documents"], _DOCUMENT_TYPE
                ).flatten()
                offsets = (
                    starts[0].as_py()
                    - chunk["first_id"]
                    + lengths_to_offsets(lengths.to_numpy())
                )
                file.seek(chunk["byte_offset"])
                blocks = [
                    layout.read_chunk(file)
                    for _ in range(0, offsets[-1], layout.block_ids)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": shard_starts[chunk["shard"]] + starts.to_numpy(),
                        "n_tokens": lengths,
                        "ids": from_buffers(
                            np.concatenate(blocks), 4 * offsets, pa.binary()
                        ),
                    }
                )
