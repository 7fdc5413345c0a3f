"""Shards of near equal size, with all copies of a text in one shard.

Groups of equal texts can't be divided.  Sorted by size, each enters the shard
with the least room that still takes it (best-fit decreasing), for the smallest
capacity with which the wanted number of shards is enough.  Only sizes matter
for that, so the plan is made from a histogram of group sizes, and groups of one
size follow it by their place in a distributed sort.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ids import assign_ids
from tallyspark.operators.joins import frequent_keys, join_lookup
from tallyspark.sources.staging import stage

# Sizes are planned with so many leading bits, rounded up: at most 512 sizes
# for each power of two, however many groups there are.
SIZE_BITS = 10
# Bytes that a document takes in a shard besides its text.
ROW_BYTES = 8


class _Shard:
    """A shard in a tree that is ordered by room and balanced by random weights."""

    __slots__ = ("key", "left", "right", "weight")

    def __init__(self, room: int, shard: int, weight: float):
        self.key, self.weight, self.left, self.right = (room, shard), weight, None, None


def _split(node: _Shard | None, key: tuple[int, int]) -> tuple[_Shard | None, _Shard | None]:
    """The shards before ``key``, and the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    before, node.left = _split(node.left, key)
    return before, node


def _merge(a: _Shard | None, b: _Shard | None) -> _Shard | None:
    """One tree of both, where all of ``a`` comes before ``b``."""
    if a is None or b is None:
        return a or b
    if a.weight > b.weight:
        a.right = _merge(a.right, b)
        return a
    b.left = _merge(a, b.left)
    return b


def best_fit(sizes: list[tuple[int, int]], capacity: int, limit: int | None = None) -> list[tuple[int, int]] | None:
    """Runs ``(groups, shard)`` that put groups of falling size into as few shards as it can.

    ``sizes`` lists ``(size, groups)`` from large to small, none above ``capacity``.
    The tightest shard stays the tightest until a size no longer fits, so
    groups of one size enter it together.  None if ``limit`` shards aren't enough.
    """
    weights, tree, shards, runs = random.Random(0), None, 0, []
    for size, groups in sizes:
        while groups:
            small, fits = _split(tree, (size, -1))
            if fits is None:
                if shards == limit:
                    return None
                room, shard, rest = capacity, shards, None
                shards += 1
            else:
                tightest = fits
                while tightest.left is not None:
                    tightest = tightest.left
                room, shard = tightest.key
                _, rest = _split(fits, (room, shard + 1))
            n = min(groups, room // size)
            groups -= n
            runs.append((n, shard))
            # The room left may be smaller than that of others, so it is sorted in anew.
            tree, key = _merge(small, rest), (room - n * size, shard)
            low, high = _split(tree, key)
            tree = _merge(_merge(low, _Shard(*key, weights.random())), high)
    return runs


def even_shards(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """Runs ``(groups, shard)`` over ``shards`` shards whose largest is as small as best fit finds.

    A group larger than the mean of what is left gets a shard for itself.
    """
    sizes, alone = list(sizes), []
    total = sum(size * n for size, n in sizes)
    while len(alone) < shards - 1 and sizes and sizes[0][0] * (shards - len(alone)) > total:
        size, n = sizes[0]
        sizes[:1] = [(size, n - 1)] if n > 1 else []
        total -= size
        alone.append((1, len(alone)))
    if not sizes:
        return alone
    left = shards - len(alone)
    least = max(-(-total // left), sizes[0][0])
    step = max(1, least // 10_000)
    low, high = 0, step
    while (runs := best_fit(sizes, least + high, left)) is None:
        low, high = high, 2 * high
    while high - low > step:
        middle = (low + high) // 2
        tighter = best_fit(sizes, least + middle, left)
        low, high, runs = (middle, high, runs) if tighter is None else (low, middle, tighter)
    return alone + [(n, shard + len(alone)) for n, shard in runs]


def _planned_size(size: str) -> Column:
    """``size`` rounded up to its leading bits."""
    return F.expr(f"""
        CASE WHEN length(bin({size})) <= {SIZE_BITS} THEN {size}
        ELSE shiftleft(shiftright({size} - 1, length(bin({size})) - {SIZE_BITS}) + 1, length(bin({size})) - {SIZE_BITS}) END
    """)


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` of all documents, in shards of near equal size.

    ``size`` is the text's UTF-8 bytes and 8 more.  Documents with one text share
    a shard; null and empty texts count as one text.  ``slot`` numbers a shard's
    documents from 0 by ``doc_id``.  Rows that repeat, ids that repeat and null
    ids are documents like others; an empty table gives an empty result.  A text
    may be as long as Spark takes it.  Shards are uneven only where a single
    group is larger than an even share.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stage(docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        # Texts that share a hash by chance only share a shard.
        F.xxhash64(text).alias("group"),
    ), "shard-sizes")
    groups = sized.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("documents"))
    groups = groups.withColumn("planned", _planned_size("bytes"))
    ordered = assign_ids(groups, [F.desc("planned"), "group"], "place")
    sizes = ordered.groupBy("planned").agg(F.count("*")).collect()
    runs = even_shards(sorted(map(tuple, sizes), reverse=True), shards)
    last, chosen = np.cumsum([n for n, _ in runs]), np.array([shard for _, shard in runs], np.int32)

    @F.pandas_udf("int")
    def shard_at(place: pd.Series) -> pd.Series:
        return pd.Series(chosen[np.searchsorted(last, place)])

    shard_of = ordered.select("group", shard_at("place").alias("shard"))
    sharded = join_lookup(sized, shard_of, "group", frequent=frequent_keys(ordered, "group", "documents"))
    numbered = assign_ids(sharded.drop("group"), ["shard", "doc_id", "text_crc32", "size"], "place")
    # One row per shard.
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
