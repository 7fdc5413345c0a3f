"""Shards: copies stay together, sizes are near equal and every document has its place."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from tallyspark.llm.sharding import best_fit, even_shards, shard_documents


def plain_best_fit(sizes, capacity):
    """Best-fit decreasing, one group at a time over a list of all shards."""
    room = []
    for size in sorted(sizes, reverse=True):
        fits = [(r, k) for k, r in enumerate(room) if r >= size]
        if fits:
            room[min(fits)[1]] -= size
        else:
            room.append(capacity - size)
    return sorted(room)


def test_runs_equal_one_group_at_a_time():
    pick = random.Random(3)
    for _ in range(40):
        sizes = [pick.choice([1, 2, 3, 7, 30, pick.randint(1, 100)]) for _ in range(pick.randint(1, 200))]
        classes = sorted(Counter(sizes).items(), reverse=True)
        room = defaultdict(lambda: 100)
        remaining = [size for size, n in classes for _ in range(n)]
        for n, shard in best_fit(classes, 100):
            room[shard] -= sum(remaining[:n])
            del remaining[:n]
        assert not remaining
        assert sorted(room.values()) == plain_best_fit(sizes, 100)


def test_large_groups_get_a_shard_of_their_own():
    runs = even_shards([(900, 1), (500, 1), (10, 60)], 5)
    loads = Counter()
    sizes = [900, 500] + [10] * 60
    for n, shard in runs:
        loads[shard] += sum(sizes[:n])
        del sizes[:n]
    assert sorted(loads.values()) == [200, 200, 200, 500, 900]


def test_documents(spark):
    # Made-up texts with a frequent one, null and empty ones, repeated rows and ids, and a very long text.
    pick = random.Random(5)
    texts = [None, "", "ß", "x" * 200_000] + ["copy " * 300] * 200
    texts += ["".join(pick.choices("abc é", k=pick.randint(1, 3000))) for _ in range(900)]
    rows = [(str(k), k if k % 50 else None, t) for k, t in enumerate(texts)] + [("a", 7, "same")] * 3
    docs = spark.createDataFrame(rows, "shard string, doc_id long, text string")
    found = shard_documents(docs, shards=6).collect()
    size = lambda t: len((t or "").encode()) + 8
    crc = lambda t: zlib.crc32((t or "").encode())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, size(t), crc(t)) for _, i, t in rows)
    shards, loads, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in found:
        shards[r.size, r.text_crc32].add(r.shard)
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert set(loads) == set(range(6)) and max(loads.values()) - min(loads.values()) < 0.02 * max(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs.limit(0)).count() == 0
