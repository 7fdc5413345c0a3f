"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Minimum bin slack: each sequence takes the longest piece left and the fullest
combination of further ones, found by subset-sum dynamic programming over a
bitset of reachable lengths.  Pieces of one length are alike, so the search
runs on the number of pieces per length, a table of at most ``capacity`` rows
whatever the corpus, and a combination is used as often as its lengths last.
The pieces themselves stay in Spark: each learns its number among those of its
length, which names its sequence and place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.token_ids import encoder, with_end
from tallyspark.llm.words import text_slices
from tallyspark.sources.staging import stage

PIECES = "part int, doc_id long, piece int, start long, length long, ids_crc32 long, number long"


class Slots(NamedTuple):
    """Pieces ``first`` and up of ``length`` go to sequences from ``sequence`` on,
    ``copies`` to each, the first of them at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    copies: np.ndarray
    offset: np.ndarray


def fullest_combination(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """``(length, copies)`` of available lengths that leave the least of ``room``."""
    reachable, steps, mask = 1, [], (2 << room) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, step = min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            steps.append((length, step, reachable))
            reachable |= reachable << (length * step) & mask
            left, step = left - step, step * 2
        if reachable >> room & 1:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, step, before in reversed(steps):
        if not before >> total & 1:
            total -= length * step
            chosen[length] = chosen.get(length, 0) + step
    return list(chosen.items())


def plan_sequences(counts: dict[int, int], capacity: int) -> Slots:
    """Places for all pieces, given the number of pieces of each length."""
    counts = {k: n for k, n in counts.items() if n}
    used, rows, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        items = dict(fullest_combination({k: n for k, n in counts.items() if n}, capacity - longest))
        counts[longest] += 1
        items[longest] = items.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in items.items())
        offset = 0
        for length, copies in items.items():
            rows.append((length, used[length], sequence, copies, offset))
            used[length] += times * copies
            counts[length] -= times * copies
            offset += length * copies
            if not counts[length]:
                del counts[length]
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Slots(*table.T)


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as token pieces of at most ``capacity``; only longer ones are cut.

    The first piece of a cut document may be shorter, all others are full.
    ``number`` counts the pieces of equal length within ``part``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, bounds = with_end(*encoder(tokenizer).encode(texts), end_id)
                ids = ids.astype("<u4")
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = bounds[doc + 1] - (pieces[doc] - 1 - piece) * capacity
                start = np.maximum(bounds[doc], end - capacity)
                length = end - start
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                number = np.empty(len(doc), np.int64)
                number[order] = seen[ranked] + np.arange(len(doc)) - np.searchsorted(ranked, ranked)
                seen += np.bincount(length, minlength=capacity + 1)
                cuts = zip(start.tolist(), end.tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(doc), TaskContext.get().partitionId(), np.int32)),
                        batch.column(0).slice(texts.first, len(texts)).take(pa.array(doc)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start - bounds[doc]),
                        pa.array(length),
                        pa.array([zlib.crc32(ids[a:b].data) for a, b in cuts], pa.int64()),
                        pa.array(number),
                    ],
                    ["part", "doc_id", "piece", "start", "length", "ids_crc32", "number"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset``.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``;
    ``start`` counts the document's ids before the piece.  Every document ends
    with ``end_id``, so null and empty texts are pieces of one token.  An empty
    table gives an empty result.
    """
    pieces = stage(tokenized_pieces(docs, tokenizer, end_id, capacity), "pieces")
    per_part = stage(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "lengths")
    counts = per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()  # capacity rows at most
    slots = plan_sequences({r.length: r.n for r in counts}, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = np.int64(1) << 50
        keys = slots.length * limit + slots.first
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            at = np.searchsorted(keys, length * limit + number, "right") - 1
            ahead, copies = number - slots.first[at], slots.copies[at]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [
                    *columns,
                    pa.array(slots.sequence[at] + ahead // copies),
                    pa.array(slots.offset[at] + ahead % copies * length),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.col("number") + F.col("_before"))
    return numbered.drop("_before", "part").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
