"""Gap-free numbering across range partitions, against a plain sort."""

from __future__ import annotations

import random

from tallyspark.operators import ids


def test_numbers_in_order(spark):
    rnd = random.Random(3)
    # Made-up keys with a dominant value and identical copies.
    keys = [("hot" if rnd.random() < 0.3 else f"k{rnd.randint(0, 3000):05d}", rnd.randint(0, 50)) for _ in range(20000)]
    df = spark.createDataFrame(keys, "name string, n long")
    got = ids.assign_ids(df, ["name", "n"], "id").collect()
    assert sorted(r.id for r in got) == list(range(1, len(keys) + 1))
    by_id = [(r.name, r.n) for r in sorted(got, key=lambda r: r.id)]
    assert by_id == sorted(keys)
