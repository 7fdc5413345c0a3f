"""Products bought together, misspelt names and the stream of order gaps, against brute force."""

from __future__ import annotations

import datetime
import os
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tallyspark.model import SCHEMAS, SalesTables
from tallyspark.operators import companions, misspellings, reports
from tallyspark.sources.store import read_store
from tallyspark.streaming.order_gaps import run_order_gaps
from tests.oracle import assert_same_rows


def plain_companions(lines, products, k):
    buyers = defaultdict(set)
    for customer, product in lines:
        if product in products:
            buyers[product].add(customer)
    for p in buyers:
        found = [(-len(buyers[p] & buyers[q]) / len(buyers[p] | buyers[q]), q) for q in buyers if q != p and buyers[p] & buyers[q]]
        for rank, (similarity, q) in enumerate(sorted(found)[:k], 1):
            yield p, rank, q, len(buyers[p] & buyers[q]), -similarity


@pytest.mark.parametrize("basket", [1000, 12])
def test_companions_equal_brute_force(spark, sf0001, basket):
    # Made-up lines: small customers with a taste, two who buy nearly everything, and products that only these buy.
    pick, day = random.Random(9), datetime.date(2024, 1, 1)
    lines = [(c, pick.choice([pick.randint(1, 60), 5 * (c % 12) + pick.randint(1, 5)])) for c in range(100) for _ in range(8)]
    lines += [(c, p) for c in (900, 901) for p in range(1, 90) if p % 7 != c % 7] + [(902, 500), (902, 3)]
    t = read_store(spark, sf0001)
    t = SalesTables.from_frames(t.frames() | {
        "order_detail": spark.createDataFrame([(k, c, p, day, 1) for k, (c, p) in enumerate(lines)], SCHEMAS["order_detail"]),
        "product": spark.createDataFrame([(p, "x", None, 1) for p in range(1, 95)], SCHEMAS["product"]),
    })
    found = companions.product_companions(t, k=3, basket=basket).collect()
    assert_same_rows([tuple(r) for r in found], list(plain_companions(lines, set(range(1, 95)), 3)))


def one_error_apart(a, b):
    """Whether one edit at most turns ``a`` into ``b``, by trying all."""
    a, b = sorted((a, b), key=len)
    removed = {b[:i] + b[i + 1:] for i in range(len(b))}
    swapped = {b[:i] + b[i + 1] + b[i] + b[i + 2:] for i in range(len(b) - 1)}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) < 2
    return a == b or a in removed or a in swapped or replaced


def plain_misspellings(people):
    places = defaultdict(Counter)
    for first, last, city, country in people:
        places[country, city][f"{first} {last}"] += 1
    fold = lambda name: unicodedata.normalize("NFC", name).lower()
    for (country, city), names in places.items():
        group = {name: {name} for name in names}
        for a, b in combinations(names, 2):
            if group[a] is not group[b] and one_error_apart(fold(a), fold(b)):
                group[a] |= group[b]
                for name in group[b]:
                    group[name] = group[a]
        for name, n in names.items():
            if len(group[name]) > 1:
                yield country, city, name, n, len(group[name]), min(group[name], key=lambda x: (-names[x], x))


def test_misspellings_equal_brute_force(spark, sf0001):
    # Made-up names over few letters, so that many are one or two errors apart.
    pick = random.Random(2)
    some = ["".join(pick.choices("abé", k=pick.randint(1, 4))) for _ in range(60)]
    people = [(pick.choice(["A", "Ab", "a", "bA"]), pick.choice(some), pick.choice(["Rome", "Bari", "rome"]), pick.randint(1, 2)) for _ in range(400)]
    people += [("Zoë", "Fin", "Oslo", 1), ("Zoë", "Fin", "Oslo", 1), ("Al", "One", "Oslo", 1), ("", "", "Oslo", 1)]
    people += [("".join(p), "Swap", "Faro", 3) for p in permutations("wxyz")]
    rows = [(k, first, last, "", city, country) for k, (first, last, city, country) in enumerate(people)]
    t = read_store(spark, sf0001)
    t.customer = spark.createDataFrame(rows, SCHEMAS["sales_customer"])
    found = [tuple(r) for r in misspellings.customer_misspellings(t).collect()]
    assert_same_rows(found, list(plain_misspellings(people)))


def test_order_gaps_follow_late_lines(spark, sf0001, scratch_dir):
    """Files come in any order and in several runs; the result equals the report over all lines."""
    t, files = read_store(spark, sf0001), os.path.join(scratch_dir, "lines")
    parts = t.order_detail.orderBy("productid").randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in parts:
        part.repartition(2).write.mode("append").parquet(files)
        found = run_order_gaps(spark, files, t, f"{scratch_dir}/out", f"{scratch_dir}/stream", files_per_batch=1)
    expected = [tuple(r) for r in reports.max_days_without_order(t).collect()]
    assert_same_rows([tuple(r) for r in found.collect()], expected)
    assert_same_rows([tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out/order_gaps.parquet").collect()], expected)
