"""Passages that an earlier document already has, removed byte by byte.

Every string of 50 bytes that also starts in a document with a smaller id goes.
To find them by sorting suffixes, equal strings must meet, wherever they stand:

1. Each 50-byte string has an anchor, the 24 bytes in it with the least hash.
   Equal strings have equal anchors at equal places.  Anchors found in one
   document only end there; about one position in fourteen is an anchor.
2. The strings around a shared anchor travel together, as one context, to the
   bucket of that anchor.  A shard of documents sends equal contexts once.
3. A bucket ranks its strings with a difference cover: two of every three
   offsets are sorted by triples of eight-byte words, pairs of the names they
   get are sorted in turn, and the third offsets follow from the next name.
   Equal neighbours are equal strings; all but the least document's are marked.
4. Marks go back to the shards, which take the marked bytes out.

The texts are dealt out once; all steps read that one exchange.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.words import _BASE, mix, span_hashes, text_slices

LENGTH = 50
GRAM = 24
STARTS = LENGTH - GRAM + 1  # strings that can hold one anchor
WIDTH = STARTS - 1 + LENGTH  # bytes around an anchor that those strings cover
GROUP_BYTES = 2 << 20
PIECE_BYTES = 1 << 18  # of a text at a time: finding anchors takes about 80 times its room
LINK = "shard long, bucket long, docs binary, data binary"
NO_ID = (1 << 63) - 1  # stands for a null id
_PLACE = np.uint64((1 << 24) - 1)


class Contexts:
    """The runs of strings with one anchor in a shard's texts, and their anchors."""

    def __init__(self, column: pa.Array, buckets: int, piece: int = PIECE_BYTES):
        self.texts = next(text_slices(column, 1 << 60))
        # Pieces overlap, so that each string lies whole in one.
        found = [self._piece(at, piece) for at in range(0, len(self.texts.data) - LENGTH + 1, piece)]
        found.append((*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64)))
        self.first, self.last, self.anchor, gram = (np.concatenate(x) for x in zip(*found, strict=True))
        self.doc = np.searchsorted(self.texts.bounds, self.first, "right") - 1
        self.key = gram % np.uint64(buckets) << np.uint64(32) | gram >> np.uint64(32)

    def _piece(self, begin: int, size: int) -> tuple[np.ndarray, ...]:
        """First and last string, anchor and its hash, of the runs among ``size`` strings."""
        data, bounds = self.texts.data[begin : begin + size + LENGTH - 1], self.texts.bounds[1:-1]
        at = np.arange(len(data) - GRAM + 1)
        grams = span_hashes(data, at, at + GRAM)
        least = grams & ~_PLACE | at.astype(np.uint64)
        span = 1
        while 2 * span <= STARTS:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < STARTS:
            least = np.minimum(least[: span - STARTS], least[STARTS - span :])
        anchor = (least & _PLACE).astype(np.int64)
        change = np.zeros(len(least) + 1, np.int64)  # strings that reach into the next text
        near = bounds[np.searchsorted(bounds, begin) : np.searchsorted(bounds, begin + len(data))] - begin
        np.add.at(change, np.clip(near - LENGTH + 1, 0, len(least)), 1)
        np.subtract.at(change, np.clip(near, 0, len(least)), 1)
        whole = np.cumsum(change[:-1]) == 0
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(least)) - 1
        first, last = first[whole[first]], last[whole[first]]
        anchor = anchor[first]
        return begin + first, begin + last, begin + anchor, grams[anchor]

    def select(self, rows: np.ndarray) -> None:
        for name in ("doc", "first", "last", "anchor", "key"):
            setattr(self, name, getattr(self, name)[rows])

    def matrix(self) -> np.ndarray:
        """One row of bytes per context; what its strings don't cover is zero."""
        base = self.anchor - STARTS + 1
        around = np.pad(self.texts.data, (STARTS - 1, WIDTH))
        rows = np.lib.stride_tricks.sliding_window_view(around, WIDTH)[self.anchor]
        edges = np.stack([self.first - base, self.last - base], 1).astype(np.uint8)
        place = np.arange(WIDTH, dtype=np.uint8)
        rows[(place < edges[:, :1]) | (place >= edges[:, 1:] + np.uint8(LENGTH))] = 0
        return np.concatenate([rows, edges], 1)


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    total = np.zeros(len(rows), np.uint64)
    for word in padded.view(np.uint64).T:
        total = mix(total * _BASE + word)
    return total


def _names(*keys: np.ndarray) -> np.ndarray:
    """Ranks of rows by their keys, the first key first; equal rows share one."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        ranked = key[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new)
    return names


def string_ranks(rows: np.ndarray) -> list[np.ndarray]:
    """For each offset, the ranks of the 50-byte strings there among all rows.

    Strings at different offsets have different anchors, so only strings at the
    same offset need a common order.
    """
    padded = np.concatenate([rows[:, :WIDTH], np.zeros((len(rows), 8), np.uint8)], 1)
    word = lambda at: np.ascontiguousarray(padded[:, at : at + 8]).view(">u8").ravel().astype(np.uint64)
    pair = lambda at: padded[:, at].astype(np.int64) << 8 | padded[:, at + 1]
    cover = [k for k in range(STARTS + 2) if k % 3]
    triples = {k: _names(word(k), word(k + 8), word(k + 16)) for k in sorted({*cover, *(k + 24 for k in cover)})}
    names = {k: _names(triples[k] * len(rows) + triples[k + 24]) for k in cover}
    ranks = []
    for k in range(STARTS):
        if k % 3:
            ranks.append(_names(names[k] << 16 | pair(k + LENGTH - 2)))
        else:
            ranks.append(_names(pair(k) * len(rows) + names[k + 2]))
    return ranks


def _links(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["shard", "bucket", "docs", "data"])


def _by_bucket(bucket: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    values, first = np.unique(bucket[order], return_index=True)
    return list(zip(values.tolist(), np.split(order, first[1:]), strict=True)) if len(order) else []


def _joined(table: pa.Table, column: str, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """A column of arrays end to end, and the row each value comes from."""
    parts = [np.frombuffer(x, dtype) for x in table.column(column).to_pylist()]
    rows = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    return np.concatenate([*parts, np.zeros(0, dtype)]), rows


def _cut_texts(docs: DataFrame, carried: Column, whole_characters: bool = False) -> DataFrame:
    """What ``earlier_passages`` returns, with ``carried`` of each row.

    Rows travel with their texts, so that nothing is joined afterwards.
    """
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"), carried.alias("carried"),
    )
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), docs.schema["carried"],
        *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType()),
    ])
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = max(parts, int(total // GROUP_BYTES) + 1)
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards))).repartition(parts, "shard")

    def anchors(key: tuple, group: pa.Table) -> pa.Table:
        found = Contexts(group.column("text"), shards)
        ids = group.column("doc_id").to_numpy()
        keys, first, count = np.unique(found.key, return_index=True, return_counts=True)
        order = np.argsort(found.key, kind="stable")
        owner, start = ids[found.doc][order], np.cumsum(count) - count
        several = np.zeros(0, bool)
        if len(keys):
            several = np.minimum.reduceat(owner, start) != np.maximum.reduceat(owner, start)
        low = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return _links([
            (key[0].as_py(), b, np.packbits(several[rows]).tobytes(), low[rows].tobytes())
            for b, rows in _by_bucket((keys >> np.uint64(32)).astype(np.int64))
        ])

    def shared(group: pa.Table) -> pa.Table:
        keys, row = _joined(group, "data", np.uint32)
        several = np.concatenate([
            np.unpackbits(np.frombuffer(s, np.uint8))[: len(d) // 4]
            for s, d in zip(group.column("docs").to_pylist(), group.column("data").to_pylist(), strict=True)
        ])
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = (count > 1) | (np.bincount(which, several) > 0)
        bucket = group.column("bucket")[0].as_py()
        ids = group.column("shard").to_pylist()
        return _links([(ids[r], bucket, b"", keys[rows].tobytes()) for r, rows in _by_bucket(np.where(again[which], row, -1)) if r >= 0])

    def flagged(group: pa.Table, links: pa.Table) -> Contexts:
        found = Contexts(group.column("text"), shards)
        low, row = _joined(links, "data", np.uint32)
        bucket = links.column("bucket").to_numpy().astype(np.uint64)
        found.select(np.isin(found.key, bucket[row] << np.uint64(32) | low))
        return found

    def distinct(found: Contexts, ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least document's context among equal ones, and which of them each is."""
        order = np.lexsort((ids[found.doc], hashes))
        _, first, which = np.unique(hashes[order], return_index=True, return_inverse=True)
        back = np.empty(len(order), np.int64)
        back[order] = which
        return order[first], back

    def contexts(key: tuple, group: pa.Table, links: pa.Table) -> pa.Table:
        if not len(group) or not len(links):
            return _links([])
        found, ids = flagged(group, links), group.column("doc_id").to_numpy()
        rows = found.matrix()
        kept, _ = distinct(found, ids, row_hashes(rows))
        bucket = (found.key[kept] >> np.uint64(32)).astype(np.int64)
        return _links([
            (key[0].as_py(), b, ids[found.doc[kept[r]]].tobytes(), rows[kept[r]].tobytes())
            for b, r in _by_bucket(bucket)
        ])

    def marks(group: pa.Table) -> pa.Table:
        ids, shard = _joined(group, "docs", np.int64)
        rows = _joined(group, "data", np.uint8)[0].reshape(-1, WIDTH + 2)
        marked = np.zeros(len(rows), np.uint64)
        for offset, ranks in enumerate(string_ranks(rows)):
            held = np.flatnonzero((rows[:, WIDTH] <= offset) & (offset <= rows[:, WIDTH + 1]))
            least = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(least, ranks[held], ids[held])
            later = held[ids[held] > least[ranks[held]]]
            marked[later] |= np.uint64(1 << offset)
        hashes = row_hashes(rows)
        names = group.column("shard").to_pylist()
        return _links([
            (names[s], -1, hashes[r].tobytes(), marked[r].tobytes())
            for s, r in _by_bucket(np.where(marked > 0, shard, -1)) if s >= 0
        ])

    def cut(group: pa.Table, links: pa.Table) -> pa.Table:
        texts = next(text_slices(group.column("text"), 1 << 60))
        ids = group.column("doc_id").to_numpy()
        gone = np.zeros(len(texts.data) + 1, np.int32)
        is_mark = links.column("bucket").to_numpy() < 0
        if len(links) and not is_mark.all():
            found = flagged(group, links.filter(pa.array(~is_mark)))
            hashes = row_hashes(found.matrix())
            kept, which = distinct(found, ids, hashes)
            told = links.filter(pa.array(is_mark))
            known, bits = _joined(told, "docs", np.uint64)[0], _joined(told, "data", np.uint64)[0]
            order = np.argsort(known)
            known, bits = np.append(known[order], 0), np.append(bits[order], 0).astype(np.uint64)
            place = np.searchsorted(known[:-1], hashes)
            marked = np.where(known[place] == hashes, bits[place], np.uint64(0))
            # Of equal contexts in this shard, only the least document's went out.
            marked[ids[found.doc] > ids[found.doc[kept]][which]] = np.uint64((1 << STARTS) - 1)
            for offset in range(STARTS):
                start = found.anchor - STARTS + 1 + offset
                hit = (marked >> np.uint64(offset) & np.uint64(1)).astype(bool)
                start = start[hit & (found.first <= start) & (start <= found.last)]
                np.add.at(gone, start, 1)
                np.subtract.at(gone, start + LENGTH, 1)
        gone = np.cumsum(gone[:-1], dtype=np.int32) > 0
        edge = np.zeros(len(gone) + 1, bool)
        edge[texts.bounds] = True
        spans = gone & (np.append(True, ~gone[:-1]) | edge[:-1]) if len(gone) else gone
        per_text = lambda x: np.array([np.count_nonzero(x[a:b]) for a, b in itertools.pairwise(texts.bounds)], np.int64)
        if whole_characters and gone.any():
            inner = (texts.data[1:] & 0xC0) == 0x80  # bytes that continue a character, of four at most
            for _ in range(3):
                gone[:-1] |= gone[1:] & inner
            for _ in range(3):
                gone[1:] |= gone[:-1] & inner
        ends = np.append(0, np.cumsum(per_text(~gone))).astype(np.int32)
        kept_bytes = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(texts.data[~gone])])
        return pa.table(
            [group.column("doc_id"), group.column("carried"), pa.array(np.diff(texts.bounds)), pa.array(per_text(gone)), pa.array(per_text(spans)), kept_bytes],
            ["doc_id", "carried", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    by_shard = lambda table: table.groupBy("shard")
    sent = by_shard(dealt).applyInArrow(anchors, LINK)
    known = sent.groupBy("bucket").applyInArrow(shared, LINK)
    around = by_shard(dealt).cogroup(by_shard(known)).applyInArrow(contexts, LINK)
    found = around.groupBy("bucket").applyInArrow(marks, LINK)
    done = by_shard(dealt).cogroup(by_shard(known.unionByName(found))).applyInArrow(cut, schema)
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def earlier_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` of each document.

    ``docs`` has an integer ``doc_id`` and a string ``text``.  Removed is each
    byte inside a string of 50 bytes that also starts in a document with a
    smaller id, judged on the input; ``kept`` are the other bytes.  Null texts
    are empty.  Rows that share an id never match each other; rows without one
    come after all others.  An empty table gives no rows.  Long texts are
    searched in pieces, but each is held whole by one task.
    """
    return _cut_texts(docs, F.isnull("text")).drop("carried")


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with those passages taken out of ``text``; other columns and repeated rows stay.

    A character of which only a part would stay goes as a whole.  Texts that
    lose nothing, null ones too, stay as they are.
    """
    others = [c for c in docs.columns if c != "text"]
    row = F.struct(F.isnull("text").alias("no_text"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)))
    done = _cut_texts(docs, row, whole_characters=True)
    text = F.when(~F.col("carried.no_text"), F.col("kept").cast("string"))
    return done.select(*(text.alias(c) if c == "text" else F.col(f"carried.c{others.index(c)}").alias(c) for c in docs.columns))
