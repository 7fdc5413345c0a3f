"""Benchmark passages in training documents, found through full-text indexes.

Test items are cut into phrases of ten consecutive words.  Each shard of
training texts gets an index of its word sequence; phrases are searched in it
from their last word to their first, all at once, and the occurrences are
located and merged into spans to remove.

A word that no item holds cannot be part of an occurrence, so the index of a
shard takes only stretches of item words long enough for a phrase.  Items are
searched in blocks of bounded size; each block passes over all documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.fm_index import FMIndex
from tallyspark.llm.words import PUNCTUATION, Words, split_words, text_slices

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20
FOUND = "doc_id long, text_hash long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


class Phrases:
    """The distinct phrases of a block of items, as symbols of its vocabulary."""

    def __init__(self, item_ids: list[str], texts: pa.Array, size: int):
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in text_slices(texts):
            words = split_words(part, PUNCTUATION)
            hashes.append(words.hashes)
            counts.append(np.diff(words.bounds))
        self.vocabulary, symbols = np.unique(np.concatenate(hashes), return_inverse=True)
        n_words = np.concatenate(counts)
        n_phrases = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        item = np.repeat(np.arange(len(n_words)), n_phrases)
        skipped = np.arange(len(item)) - (np.cumsum(n_phrases) - n_phrases)[item]
        first = (np.cumsum(n_words) - n_words)[item] + skipped
        table = np.full((len(item), size), -1, np.int32)
        for k in range(size):
            inside = skipped + k < n_words[item]
            table[inside, k] = symbols[first[inside] + k] + 1
        self.table, which = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.table >= 0).sum(1)
        # Items by phrase: those of phrase p start at first_owner[p].
        self.names, name = np.unique(np.array(item_ids, object), return_inverse=True)
        pairs = np.unique(which.reshape(-1) * len(self.names) + name[item])
        phrase, self.owners = np.divmod(pairs, max(len(self.names), 1))
        self.first_owner = np.searchsorted(phrase, np.arange(len(self.table) + 1))

    def items(self, text: np.ndarray, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (text, item) of occurrences, in order; items by their place in ``names``."""
        text, phrase = np.divmod(np.unique(text * len(self.table) + phrase), max(len(self.table), 1))
        start, count = self.first_owner[phrase], np.diff(self.first_owner)[phrase]
        owner = self.owners[np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)]
        pairs = np.unique(np.repeat(text, count) * len(self.names) + owner)
        return np.divmod(pairs, max(len(self.names), 1))

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every (first word, phrase) at which a phrase occurs inside a text."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.table) or not len(words.hashes):
            return none
        place = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words.hashes
        text_start = np.zeros(len(known) + 1, bool)
        text_start[words.bounds] = True
        first = np.flatnonzero(known & (np.append(True, ~known[:-1]) | text_start[:-1]))
        end = np.flatnonzero(known & (np.append(~known[1:], True) | text_start[1:])) + 1
        long = end - first >= self.lengths.min()
        first, end = first[long], end[long]
        if not len(first):
            return none
        # Stretches in a row, each ended by a symbol that no phrase has.
        sizes = end - first + 1
        starts = np.cumsum(sizes) - sizes
        source = np.arange(sizes.sum()) + np.repeat(first - starts, sizes)
        symbols = place[np.minimum(source, len(place) - 1)] + 1
        symbols[starts + sizes - 1] = len(self.vocabulary) + 1
        index = FMIndex(symbols)
        low, high = index.search(self.table)
        phrase = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(phrase)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)
        return source[index.locate(rows)], phrase


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2), SHARD_BYTES):
                words = split_words(texts, PUNCTUATION)
                at, phrase = phrases.occurrences(words)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, at, 1)
                np.subtract.at(change, at + phrases.lengths[phrase], 1)
                hit = np.cumsum(change) > 0
                text = np.searchsorted(words.bounds, at, "right") - 1
                spans: list[list] = [[] for _ in range(len(texts))]
                owner, item = phrases.items(text, phrase)
                first_item = np.searchsorted(owner, np.arange(len(texts) + 1))
                for i in np.unique(text).tolist():
                    a, b = words.bounds[i], words.bounds[i + 1]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]])))
                    spans[i] = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        batch.column(1).slice(texts.first, len(texts)),
                        pa.array(np.diff(words.bounds)),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.ListArray.from_arrays(
                            pa.array(first_item, pa.int32()), pa.array(phrases.names[item], pa.string())
                        ),
                    ],
                    ["doc_id", "text_hash", "n_words", "spans", "items"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(run, FOUND)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, text_hash, n_words, spans, items)``: benchmark passages in each document.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII
    characters.  ``spans`` are the merged ranges of words inside occurrences of
    ``size`` consecutive words of an item (or of a whole shorter item), and
    ``items`` the ids of such items.  Null texts have no words, on either side;
    items with a null id are searched under an empty one.  Each row of ``docs``
    gives one row; ``text_hash`` tells rows that share an id apart.  Empty
    tables give no rows, or rows without spans.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found.append(_search(docs, Phrases(part.column("item_id").to_pylist(), part.column("text"), size)))
    if blocks == 1:
        return found[0]
    # Every block lists each row of docs once, and equal rows alike.
    merge = F.udf(_merged_spans, "array<struct<start:long,end:long>>")
    merged = reduce(DataFrame.union, found).groupBy("doc_id", "text_hash").agg(
        F.first("n_words").alias("n_words"),
        merge(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        (F.count("*") / blocks).cast("int").alias("rows"),
    )
    return merged.select("*", F.explode(F.array_repeat(F.lit(0), F.col("rows")))).select(found[0].columns)


def _merged_spans(spans: list) -> list:
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def overlap_report(found: DataFrame) -> DataFrame:
    """Per document the number of words, of words hit and of items, and the items' digest."""

    @F.pandas_udf("string")
    def digest(items: pd.Series) -> pd.Series:
        return items.map(lambda x: hashlib.sha256(",".join(x).encode()).hexdigest())

    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        digest("items").alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the spans of benchmark words; other text, columns and repeated rows stay."""
    found = find_benchmark_passages(docs, benchmark, size).filter(F.size("spans") > 0)
    found = found.dropDuplicates(["doc_id", "text_hash"])

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = []
        for text, found in zip(texts, spans, strict=True):
            if found is None or not len(found):
                kept.append(text)
                continue
            part = next(text_slices(pa.array([text], pa.string())))
            words, data, at, pieces = split_words(part, PUNCTUATION), part.data.tobytes(), 0, []
            for span in found:
                pieces.append(data[at : words.starts[span["start"]]])
                at = words.ends[span["end"] - 1]
            kept.append(b"".join([*pieces, data[at:]]).decode())
        return pd.Series(kept, dtype=object)

    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_hash"))
    joined = docs.alias("d").join(found.select("doc_id", "text_hash", "spans").alias("f"), same, "left")
    text = F.when(F.col("f.spans").isNull(), F.col("d.text")).otherwise(cut("d.text", "f.spans"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
