"""Token files: the ids of a corpus in document order, stored as compressed byte planes.

Ids are cut into blocks of fixed size.  A block is transposed, so that all lowest bytes
come first, then all second bytes and so on; each of these planes is compressed by
itself with zstandard, which finds far more repetition there than in whole ids.

A file set is a Parquet folder.  Each row is a frame: whole documents, the compressed
planes of their blocks, and the index that says where each plane ends.  Frames can be
read in any order, and a frame can be decoded without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexigraph.llm.arrow import map_arrow, rows_to_batch
from lexigraph.llm.encoding import text_encoder

#: Ids per block, and the number of ids after which a frame is closed.
BLOCK_IDS = 65_536
FRAME_IDS = 1_000_000
ID_BYTES = 4
LEVEL = 1

FRAME_SCHEMA = (
    "shard int, first_id bigint, n_ids bigint, doc_ids array<bigint>, doc_sizes array<bigint>, "
    "plane_ends array<bigint>, planes binary"
)
DOCUMENT_SCHEMA = "shard int, doc_id bigint, start bigint, n_tokens bigint, ids binary"


def encode_planes(ids: bytes) -> tuple[bytes, list[int]]:
    """Compress little-endian 32-bit ids block by block and plane by plane; also the plane ends."""
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    values = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES)
    planes, ends, end = [], [], 0
    for at in range(0, len(values), BLOCK_IDS):
        for plane in values[at : at + BLOCK_IDS].T:
            planes.append(compressor.compress(plane.tobytes()))
            end += len(planes[-1])
            ends.append(end)
    return b"".join(planes), ends


def decode_planes(planes: bytes, ends: list[int]) -> bytes:
    """The ids that ``encode_planes`` was given."""
    decompressor = zstandard.ZstdDecompressor()
    starts = [0, *ends[:-1]]
    parts = [np.frombuffer(decompressor.decompress(planes[a:b]), np.uint8) for a, b in zip(starts, ends)]
    blocks = [np.stack(parts[i : i + ID_BYTES], axis=1).tobytes() for i in range(0, len(parts), ID_BYTES)]
    return b"".join(blocks)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Encode every whole text, end it with ``end_id``, and write a new file set in doc_id order.

    A null or empty text is just ``end_id``.  Rows with equal doc_id are kept side by
    side.  Columns besides doc_id and text are ignored.  An empty table gives no frames.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, keeps_space=False)
        end = np.array([end_id], "<u4").tobytes()
        shard, first, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts = [], []

        def frame() -> pa.RecordBatch:
            planes, ends = encode_planes(b"".join(parts))
            sizes = [len(p) // ID_BYTES for p in parts]
            return rows_to_batch([(shard, first, size, doc_ids, sizes, ends, planes)], FRAME_SCHEMA)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(parts[-1]) // ID_BYTES
                if size >= FRAME_IDS:
                    yield frame()
                    first, size, doc_ids, parts = first + size, 0, [], []
        if parts:
            yield frame()

    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    map_arrow(ordered, frames, FRAME_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start, n_tokens and ids (little-endian 32-bit).

    ``start`` counts the ids of all documents before it in the file set.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, first, _, doc_ids, sizes, ends, planes = (c[row].as_py() for c in batch.columns)
                ids = decode_planes(planes, ends)
                stops = np.cumsum(sizes)
                starts = stops - sizes
                texts = [ids[ID_BYTES * a : ID_BYTES * b] for a, b in zip(starts, stops)]
                yield rows_to_batch(
                    zip([shard] * len(texts), doc_ids, (first + starts).tolist(), sizes, texts), DOCUMENT_SCHEMA
                )

    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    # One row per shard: as many as the writing job had tasks.
    shards = frames.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_offset"))
    read = map_arrow(frames, documents, DOCUMENT_SCHEMA)
    return read.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("start") + F.col("_offset")).alias("start"), "n_tokens", "ids"
    )
