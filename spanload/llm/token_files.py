"""Token files: the ids of a corpus as byte or bit planes, compressed plane by plane.

The ids of consecutive documents fill chunks, and a chunk's ids are cut into blocks of
a fixed size. Within a block all lowest bytes (or bits) come first, then all second
ones and so on; such a plane varies little and compresses well. A chunk is one row of a
Parquet table that holds its planes and an index: its place in the corpus, its
documents, their lengths and the size of each plane. Spark writes and commits these
files, so they lie in any store it reaches and a repeated task leaves no half file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from spanload.llm.tokens import encoder

#: Ids after which a chunk is closed; a longer document has a chunk of its own.
CHUNK_IDS = 1 << 20
BLOCK_IDS = 1 << 16


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The four byte planes, or 32 bit planes, of a block of unsigned 32-bit ids."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        planes = np.unpackbits(planes, axis=1, bitorder="little")
        return [np.packbits(p).tobytes() for p in planes.T]
    return [p.tobytes() for p in planes.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block; the inverse of ``to_planes``."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


def pack_chunk(ids: bytes, block_ids: int, bits: bool, level: int) -> tuple[list[int], bytes]:
    """The compressed size of each plane of each block, and the planes in a row."""
    pack, flat = zstandard.ZstdCompressor(level=level), np.frombuffer(ids, "<u4")
    parts = [pack.compress(p) for i in range(0, len(flat), block_ids) for p in to_planes(flat[i : i + block_ids], bits)]
    return [len(p) for p in parts], b"".join(parts)


def unpack_chunk(n_ids: int, block_ids: int, sizes: list[int], planes: bytes) -> bytes:
    """The ids of a chunk; the inverse of ``pack_chunk``."""
    unpack, ends = zstandard.ZstdDecompressor(), np.cumsum([0, *sizes])
    parts = [unpack.decompress(planes[a:b]) for a, b in zip(ends, ends[1:])]
    blocks = -(-n_ids // block_ids)
    per = len(parts) // blocks if blocks else 0
    return b"".join(
        from_planes(parts[i * per : (i + 1) * per], min(block_ids, n_ids - i * block_ids)).tobytes() for i in range(blocks)
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    block_ids: int = BLOCK_IDS,
    bits: bool = False,
    level: int = 3,
) -> None:
    """Encodes every whole text and writes the ids in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a vocabulary file that every executor has. ``end_id``
    follows each document. A null text counts as empty, a null id sorts first, documents
    with the same id stand in any order, and other columns are ignored. An empty table
    gives files without chunks. ``path`` must not exist yet.
    """
    id_type = docs.schema[doc_id].dataType
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("block_ids", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("doc_tokens", T.ArrayType(T.LongType())),
        T.StructField("plane_sizes", T.ArrayType(T.IntegerType())),
        T.StructField("planes", T.BinaryType()),
    ])
    arrow = to_arrow_schema(schema)
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        names: list = []
        parts: list[bytes] = []

        def closed() -> pa.RecordBatch:
            ids = b"".join(parts)
            sizes, planes = pack_chunk(ids, block_ids, bits, level)
            row = [shard, start, len(ids) // 4, block_ids, names, [len(p) // 4 for p in parts], sizes, planes]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)

        held = 0
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(body) + end
                if parts and held + len(ids) // 4 > CHUNK_IDS:
                    yield closed()
                    start, held, names, parts = start + held, 0, [], []
                names.append(name)
                parts.append(ids)
                held += len(ids) // 4
        if parts:
            yield closed()

    ordered = docs.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(chunks, schema).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens and
    ids (little-endian unsigned 32-bit integers), each chunk decoded on its own.

    Only the totals of the shards, one small row per written file, meet in one place to
    turn places within a shard into places in the corpus.
    """
    chunks = spark.read.parquet(path)
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()),
        T.StructField("in_shard", T.LongType()),
        T.StructField("doc_id", chunks.schema["doc_ids"].dataType.elementType),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])
    arrow = to_arrow_schema(schema)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                c = batch.slice(i, 1).to_pylist()[0]
                ids = unpack_chunk(c["n_ids"], c["block_ids"], c["plane_sizes"], c["planes"])
                ends = np.cumsum([0, *c["doc_tokens"]])
                columns = [
                    [c["shard"]] * len(c["doc_ids"]),
                    c["start"] + ends[:-1],
                    c["doc_ids"],
                    c["doc_tokens"],
                    [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:])],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, arrow)], schema=arrow)

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    return (
        chunks.mapInArrow(documents, schema)
        .join(F.broadcast(shards), "shard")
        .select("doc_id", (F.col("shard_start") + F.col("in_shard")).alias("start"), "n_tokens", "ids")
    )
