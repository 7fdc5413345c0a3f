"""Token ids of a corpus in directly addressable files.

An id is cut into chunks of eight bits, lowest first.  Level 0 holds the first
chunk of every id, level 1 the second chunk of those ids that need one, and so
on.  A bitmap beside each level marks the ids that continue, and a directory of
running counts turns a place in one level into its place in the next.  Any
token can thus be read from a few bytes at known places; no block is decoded.

Files are written by Spark as Parquet, so they reach any storage and a lost
executor leaves no half-written data.  A row is a shard of whole documents:
``part`` and ``first_token`` order the shards, ``doc_ids`` and ``ends`` list its
documents and where their tokens end, ``codes`` holds the addressable ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.token_ids import encoder, with_end
from tallyspark.llm.words import text_slices

MAGIC = b"DAC1"
BLOCK = 512
SHARD_SCHEMA = "part int, first_token long, n_tokens long, doc_ids binary, ends binary, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of ``ids`` (unsigned, up to 32 bits)."""
    ids, levels = np.asarray(ids, np.uint32), []
    while len(ids) or not levels:
        more = ids > 255
        padded = np.zeros(-(-len(ids) // BLOCK) * BLOCK, bool)
        padded[: len(ids)] = more
        before = np.append(0, np.cumsum(padded.reshape(-1, BLOCK).sum(1)))[:-1]
        levels.append((len(ids), (ids & 255).astype(np.uint8), np.packbits(padded), before.astype("<u4")))
        ids = ids[more] >> 8
    sizes = struct.pack(f"<I{len(levels)}I", len(levels), *(x[0] for x in levels))
    return MAGIC + sizes + b"".join(a.tobytes() for x in levels for a in x[1:])


class TokenCodes:
    """Random access to ids written by ``encode_ids``, over the bytes as they are."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a directly addressable code")
        (depth,) = struct.unpack_from("<I", data, 4)
        sizes = struct.unpack_from(f"<{depth}I", data, 8)
        at, self.levels = 8 + 4 * depth, []
        for n in sizes:
            blocks = -(-n // BLOCK)
            chunks = np.frombuffer(data, np.uint8, n, at)
            bitmap = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + n)
            before = np.frombuffer(data, "<u4", blocks, at + n + len(bitmap))
            at += n + len(bitmap) + 4 * blocks
            self.levels.append((chunks, bitmap, before))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """Token ``i``, read from one place per level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, (chunks, bitmap, before) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * depth)
            if not bitmap[i >> 3] >> (7 - (i & 7)) & 1:
                break
            block = i // BLOCK
            bits = np.unpackbits(bitmap[block * BLOCK // 8 : (i >> 3) + 1])
            i = int(before[block]) + int(bits[: i - block * BLOCK].sum())
        return value

    def all(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            more = np.unpackbits(bitmap)[: len(chunks)].astype(bool)
            joined = chunks.astype(np.uint32)
            joined[more] |= values << np.uint32(8)
            values = joined
        return values


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize whole texts in ascending ``doc_id`` order and write them to ``path``.

    Each document is followed by ``end_id``; a null or empty text has that id
    only.  Columns other than ``doc_id`` and ``text`` are ignored.  An empty
    table writes an empty file set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, bounds = with_end(*encoder(tokenizer).encode(texts), end_id)
                doc_ids = batch.column(0).slice(texts.first, len(texts)).to_numpy()
                row = (part, first, len(ids), doc_ids.astype("<i8").tobytes(), bounds[1:].astype("<i8").tobytes(), encode_ids(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 3), strict=True)],
                    ["part", "first_token", "n_tokens", "doc_ids", "ends", "codes"],
                )
                first += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(run, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Shards under ``path`` with ``start``, the number of tokens in all earlier ones."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each part written: bounded by the number of tasks, not of documents.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    placed = shards.join(F.broadcast(parts), "part")
    return placed.withColumn("start", F.col("_before") + F.col("first_token")).drop("_before")


def token_index(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document, from its stored ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = TokenCodes(row["codes"]).all().astype("<u4")
                bounds = np.append(0, np.frombuffer(row["ends"], "<i8"))
                cuts = zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(row["doc_ids"], "<i8")),
                        pa.array(row["start"] + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.array([zlib.crc32(ids[a:b].data) for a, b in cuts], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return shards.select("start", "doc_ids", "ends", "codes").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
