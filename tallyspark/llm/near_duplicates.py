"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders the shingles of every document.  A document's sketch
holds its k smallest hashes, so the sketch of a union can be read off two
sketches, and the shared part of it estimates their similarity.

Two documents alike enough to be linked share a known part of their sketches.
With the values in one order for all documents, from rare to common, they
therefore share one of the rarest few, and only those enter the inverted lists.
Passages that many documents have in common stay out of the lists, unless a
document consists of little else.

Lists whose documents overlap are brought together under the document that is
in most of them.  Within such a cluster, longer sketches are compared a block
at a time: overlaps are counted for a whole block, and only pairs that may be
linked leave the task.  The first pass keeps one likely partner for each
document, which joins most groups.  The second keeps every possible pair that
is still apart, so no link between groups is lost.  Sketches that hold whole
sets decide at once; other pairs are confirmed on their full shingle sets.

The work on a cluster grows with the square of its different texts, divided
over tasks of a fixed size; the rows that leave them don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.words import WHITE_SPACE, mix, shingle_sets, split_words, text_slices
from tallyspark.operators.components import connected_components
from tallyspark.sources.staging import stage

SKETCH = 64
LONG_SKETCH = 512
BLOCK = 512
COLUMNS = 1 << 13
# Sketches whose values are spread over rows at a time.
SPREAD = 1 << 10
# Sketches of documents at the threshold share fewer values than this in about
# one case of a million: five standard deviations below the mean.
DEVIATIONS = 5.0


def shingle_sketches(docs: DataFrame, size: int = 5, length: int = SKETCH) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, sketch)`` of each document's text.

    ``set_a`` and ``set_b`` together identify the shingle set; ``sketch`` holds
    its ``length`` smallest hashes in order, eight bytes each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                sets = list(shingle_sets(split_words(texts, WHITE_SPACE), size))
                sums = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(sums[:, 0]),
                        pa.array(sums[:, 1]),
                        pa.array([s[:length].tobytes() for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"
    )


def _least_shared(similarity: float, length: int) -> float:
    """The part of a union's sketch that documents of this similarity share, at the least."""
    return similarity - DEVIATIONS * (similarity * (1 - similarity) / length) ** 0.5


def _values(sketches: DataFrame) -> DataFrame:
    """``(value, doc_id, size)`` for each value of each sketch of ``size`` values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch grows much as it is spread out, and Spark holds several outside its heap.
        for batch in (b.slice(at, SPREAD) for b in batches for at in range(0, len(b), SPREAD)):
            sizes = pc.binary_length(batch.column(1)).to_numpy() // 8
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)),
                    pa.array(np.repeat(batch.column(0).to_numpy(), sizes)),
                    pa.array(np.repeat(sizes, sizes).astype(np.int32)),
                ],
                ["value", "doc_id", "size"],
            )

    return sketches.select("doc_id", "sketch").mapInArrow(run, "value long, doc_id long, size int")


def _lists(sketches: DataFrame, similarity: float) -> DataFrame:
    """Inverted lists ``(value, doc_id)`` of the rarest values of each sketch.

    Of m values, documents of this similarity share at least s; so one of the
    m - s + 1 that come first in any common order is shared, too.
    """
    values = _values(sketches)
    shared = values.groupBy("value").count().filter("count > 1")
    own = Window.partitionBy("doc_id")
    placed = values.join(shared, "value").select(
        "value", "doc_id", "size",
        # Values of this document alone come before all others.
        (F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("count", "value"))).alias("_place"),
    )
    least = F.ceil(F.col("size") * F.lit(_least_shared(similarity, SKETCH)))
    return placed.filter(F.col("_place") <= F.col("size") - least + 1).select("value", "doc_id")


def _clusters(lists: DataFrame) -> DataFrame:
    """``(hub, doc_id)``: documents of the lists in which ``hub`` is the one with most lists."""
    known = lists.groupBy("doc_id").count()
    hubs = lists.join(known, "doc_id").groupBy("value").agg(
        F.max_by("doc_id", F.struct("count", -F.col("doc_id"))).alias("hub")
    )
    return lists.join(hubs, "value").select("hub", "doc_id").distinct()


def _held(sets: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """One row for each set, one column for each of the sorted ``values``: 1 where it is held."""
    found = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = np.minimum(np.searchsorted(values, found), len(values) - 1)
    hit = values[place] == found
    held = np.zeros((len(sets), len(values)), np.float32)
    held[rows[hit], place[hit]] = 1
    return held


def sketch_overlaps(
    left: list[np.ndarray], right: list[np.ndarray], left_whole: np.ndarray, right_whole: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shared values and size of the union sketch, for each pair of two lists of sketches.

    A union is known up to the end of the shorter-reaching sketch; a sketch
    that is a whole set reaches to the end.
    """
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    shared = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), COLUMNS):
        some = common[at : at + COLUMNS]
        shared += _held(left, some) @ _held(right, some).T
    end = np.uint64(2**64 - 1)
    ends = [
        np.array([end if w else s[-1] for s, w in zip(sets, whole, strict=True)], np.uint64)
        for sets, whole in ((left, left_whole), (right, right_whole))
    ]
    union = np.array([np.searchsorted(s, ends[1], "right") for s in left])
    union = union + np.array([np.searchsorted(s, ends[0], "right") for s in right]).T
    return shared, union - shared


def _possible_links(clusters: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int, all_pairs: bool) -> DataFrame:
    """Pairs ``(a, b, sure)`` within clusters whose documents are in different groups.

    With ``all_pairs``, every pair that its sketches don't rule out; otherwise
    one likely partner for each document in each block.  ``sure`` marks pairs
    that were decided on whole sets.
    """
    least = 100 * _least_shared(percent / 100, LONG_SKETCH)

    def run(table: pa.Table) -> pa.Table:
        sides = []
        for name in ("first", "second"):
            rows = table.filter(pc.equal(table["block"], table[name]))
            sides.append((
                *(rows[c].to_numpy() for c in ("doc_id", "component", "n_shingles")),
                [np.frombuffer(x, np.uint64) for x in rows["sketch"].to_pylist()],
            ))
        (a, a_group, m, left), (b, b_group, n, right) = sides
        if not len(a) or not len(b):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "sure": pa.array([], pa.bool_())})
        whole = (m <= LONG_SKETCH)[:, None] & (n <= LONG_SKETCH)
        shared, union = sketch_overlaps(left, right, m <= LONG_SKETCH, n <= LONG_SKETCH)
        found = 100 * shared >= np.where(whole | (not all_pairs), percent, least) * union
        found &= a_group[:, None] != b_group
        found &= 100 * np.minimum(m[:, None], n) >= percent * np.maximum(m[:, None], n)
        if all_pairs:
            i, j = np.nonzero(found)
        else:
            # The partner with most likely links, so that few documents join many.
            i = np.concatenate([(found * found.sum(1)[:, None]).argmax(0), np.arange(len(a))])
            j = np.concatenate([np.arange(len(b)), (found * found.sum(0)).argmax(1)])
            i, j = i[found[i, j]], j[found[i, j]]
        return pa.table({"a": np.maximum(a[i], b[j]), "b": np.minimum(a[i], b[j]), "sure": whole[i, j]})

    placed = clusters.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "hub", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("hub").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("component").alias("_least"), F.max("component").alias("_most")
    ).filter("_least < _most").select("hub", "blocks")
    dealt = placed.join(mixed, "hub").join(sketches.select("doc_id", "n_shingles", "sketch"), "doc_id").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")
    ).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select(
        "hub", F.least("block", "_other").alias("first"), F.greatest("block", "_other").alias("second"),
        "block", "doc_id", "component", "n_shingles", "sketch",
    )
    return dealt.groupBy("hub", "first", "second").applyInArrow(run, "a long, b long, sure boolean").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Pairs whose full shingle sets share ``percent`` of their union."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found: list[bool] = []
        columns = [
            (s for t in text_slices(pa.array(x, pa.string())) for s in shingle_sets(split_words(t, WHITE_SPACE), size))
            for x in (left, right)
        ]
        for x, y in zip(*columns, strict=True):
            shared = len(x) + len(y) - len(np.union1d(x, y))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(found, dtype=bool)

    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("_left"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("_right"))
    texts = pairs.join(left, "a").join(right, "b")
    return texts.filter(similar("_left", "_right")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The near-duplicate group of each document.

    ``docs`` has an integer ``doc_id`` without repeats and a string ``text``;
    other columns are ignored.  Two documents are linked if their sets of
    ``size``-word shingles (words lower-cased in A-Z, split at ASCII white
    space) share at least ``percent`` per cent of their union.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest document
    reachable over links) and ``kept`` (true for that document itself).
    Documents without words, null texts among them, are linked with nothing.
    An empty table gives an empty result.
    """
    sketches = stage(shingle_sketches(docs, size), "sketches")
    worded = sketches.filter("n_shingles > 0")
    same_set = ["n_shingles", "set_a", "set_b"]
    firsts = stage(worded.groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), "sets")

    # A set that is linked to another than itself shares all but one in 1 / (1 - similarity).
    distinct = sketches.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id").filter(
        F.col("n_shingles") * (100 - percent) >= percent
    )
    distinct = stage(distinct.select("doc_id", "n_shingles", "sketch"), "distinct")
    clusters = _clusters(stage(_lists(distinct, percent / 100), "lists"))
    clusters = stage(clusters, "clusters")

    # Only documents of some cluster are ever compared, so their texts are set aside once.
    listed = clusters.filter("hub <> doc_id")
    # Written first, so that Spark knows how few they are before it moves any text.
    listed = stage(listed.select("doc_id").union(listed.select("hub")).distinct(), "listed")
    docs = stage(docs.select("doc_id", "text").join(listed, "doc_id", "left_semi"), "texts")
    longer = stage(shingle_sketches(docs, size, LONG_SKETCH), "longer")
    # An empty range needs no Python workers; a table made from a Python list starts its own.
    links = docs.sparkSession.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links)
    for all_pairs in (False, True):
        found = stage(_possible_links(clusters, groups, longer, percent, all_pairs), "found")
        links = links.union(found.filter("sure").select("a", "b"))
        links = stage(links.union(_confirmed(found.filter("not sure"), docs, percent, size)), "links")
        groups = connected_components(links)

    named = sketches.select("doc_id", *same_set).join(firsts, same_set, "left")
    named = named.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return named.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )
