"""Merging an export, repairing a store and pricing order lines, against plain Python over the same rows."""

from __future__ import annotations

import datetime
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.model import CATEGORY, COUNTRY, CUSTOMER, ORDER_DETAIL, PRODUCT, REGION, SCHEMAS, TABLE_NAMES, SalesTables
from tallyspark.operators import item_prices
from tallyspark.operators.integrity import IntegrityError
from tallyspark.operators.normalize import normalize_export
from tallyspark.plans import merge, repair
from tallyspark.sources.export import EXPORT_SCHEMA, HEADER
from tallyspark.sources.store import read_store, table_path
from tests.brute_force import Model, read_lines
from tests.conftest import data_root

STORED = {"Region": REGION, "Country": COUNTRY, "Customer": CUSTOMER, "ProductCategory": CATEGORY, "Product": PRODUCT, "OrderDetail": ORDER_DETAIL}


def rows_of(t: SalesTables) -> dict[str, list[tuple]]:
    return {name: sorted(map(tuple, df.collect())) for name, df in t.frames().items()}


def store_of(spark, tables: dict[str, list[tuple]]) -> SalesTables:
    return SalesTables.from_frames({name: spark.createDataFrame(tables.get(name, []), SCHEMAS[name]) for name in TABLE_NAMES})


def by_name(tables):
    """All tables with their links followed, so that ids don't matter."""
    region = dict(tables[REGION])
    country = {i: (c, region.get(r)) for i, c, r in tables[COUNTRY]}
    customer = {i: (*values, country.get(c)) for i, *values, c in tables[CUSTOMER]}
    category = {i: values for i, *values in tables[CATEGORY]}
    product = {i: (name, price, tuple(category.get(c, ()))) for i, name, price, c in tables[PRODUCT]}
    orders = [(customer.get(c), product.get(p), day, n) for _, c, p, day, n in tables[ORDER_DETAIL]]
    return [Counter(map(repr, t)) for t in (region.values(), country.values(), customer.values(), category.values(), product.values(), orders)]


def plain_merge(stored, model):
    """The merged tables, row by row; new rows get ids far above all others."""
    new, ids = 10**9, {}
    full = lambda row: f"{row[1]} {row[2]}"
    name = lambda row: row[1]
    built = {
        REGION: [(i, r) for r, i in model.region.items()], COUNTRY: model.country, CUSTOMER: model.customer,
        CATEGORY: model.category, PRODUCT: model.product,
    }
    link = {COUNTRY: (2, REGION), CUSTOMER: (5, COUNTRY), PRODUCT: (3, CATEGORY)}
    merged, changed = {}, Counter()
    for table, rows in built.items():
        key = full if table == CUSTOMER else name
        standing = {key(row): row[0] for row in sorted(stored[table])}
        merged[table] = {row[0]: row for row in stored[table]}
        for row in {key(row): row for row in sorted(rows)}.values():
            ids[table, row[0]] = target = standing.get(key(row), new + row[0])
            row = list(row)
            if table in link:
                at, parent = link[table]
                row[at] = ids[parent, row[at]]
            if target >= new:
                merged[table][target] = (target, *row[1:])
            elif table in (CATEGORY, PRODUCT):
                changed[table] += merged[table][target] != (target, *row[1:])
                merged[table][target] = (target, *row[1:])
    merged = {table: list(rows.values()) for table, rows in merged.items()}
    merged[ORDER_DETAIL] = stored[ORDER_DETAIL] + [
        (new + i, ids[CUSTOMER, c], ids[PRODUCT, p], day, n) for i, c, p, day, n in model.order_detail
    ]
    return merged, changed


def test_merge_equals_plain_python(spark, sf0001, scratch_dir):
    path = os.path.join(data_root(), "sf0.001", "export_lines.parquet")
    model, store = Model(read_lines(path)), read_store(spark, sf0001)
    stored = rows_of(store)
    expected, changed = plain_merge(stored, model)
    counts = {r.TableName: r for r in merge.merge_export(spark, spark.read.parquet(path), store, scratch_dir).collect()}
    found = rows_of(read_store(spark, scratch_dir))
    assert by_name(found) == by_name(expected)
    for name, table in STORED.items():
        ids = [row[0] for row in found[table]]
        assert len(ids) == len(set(ids)) == counts[name].RowCount == len(expected[table])
        assert counts[name].Added == len(expected[table]) - len(stored[table])
        assert counts[name].Changed == changed[table]
    # Lines that lacked their customer or product still lack it.
    orphans = lambda t: [t.order_detail.join(df, key, "left_anti").count() for df, key in ((t.customer, "customerid"), (t.product, "productid"))]
    assert orphans(read_store(spark, scratch_dir)) == orphans(store) != [0, 0]

    # The same export again only adds its order lines, and a merge that fails leaves all as it was.
    again = merge.merge_export(spark, spark.read.parquet(path), read_store(spark, scratch_dir), scratch_dir).collect()
    assert {r.TableName: (r.Added, r.Changed) for r in again} == {
        name: (len(model.order_detail) if name == "OrderDetail" else 0, 0) for name in STORED
    }


def export(spark, *lines):
    return spark.createDataFrame([("made_up.tsv", k, line) for k, line in enumerate([HEADER, *lines])], EXPORT_SCHEMA)


def test_failed_merge_changes_nothing(spark, scratch_dir, monkeypatch):
    empty, lines = store_of(spark, {}), export(spark, "Ana Lor\tA 1\tRome\tItaly\tSouth\tTea\tDrinks\tHot\t.5\t2\t20240101")
    assert {r.Added for r in merge.merge_export(spark, lines, empty, scratch_dir).collect()} == {1}
    before = rows_of(read_store(spark, scratch_dir))
    assert before[PRODUCT][0][2] == Decimal("0.5")
    merged = merge.merge_tables

    def without_customers(*args):
        tables, changed = merged(*args)
        return {**tables, CUSTOMER: tables[CUSTOMER].limit(0)}, changed

    monkeypatch.setattr(merge, "merge_tables", without_customers)
    with pytest.raises(IntegrityError, match="customerid"):
        merge.merge_export(spark, lines, read_store(spark, scratch_dir), scratch_dir)
    assert rows_of(read_store(spark, scratch_dir)) == before


def test_export_without_lines_adds_nothing(spark, sf0001, scratch_dir):
    counts = merge.merge_export(spark, export(spark), read_store(spark, sf0001), scratch_dir).collect()
    assert all((r.Added, r.Changed) == (0, 0) for r in counts)
    assert rows_of(read_store(spark, scratch_dir)) == rows_of(read_store(spark, sf0001))


def test_repair_merges_level_by_level(spark, scratch_dir):
    # Made-up tables: the countries, and then the customers, are copies only once their parents have merged.
    day = datetime.date(2024, 1, 1)
    store = store_of(spark, {
        REGION: [(1, "South"), (2, "North"), (5, "South")],
        COUNTRY: [(1, "Italy", 1), (2, "Italy", 5), (3, "Italy", 2), (4, "Malta", 77)],
        CUSTOMER: [(1, "Ana", "Lor", "A 1", "Rome", 1), (2, "Ana", "Lor", "A 1", "Rome", 2), (3, "Ana", "Lor", "A 1", "Rome", 3)],
        CATEGORY: [(1, "Drinks", "old"), (2, "Drinks", "new")],
        PRODUCT: [(1, "Tea", Decimal(1), 1), (2, "Tea", Decimal(2), 1), (3, "tea", Decimal(3), 2)],
        ORDER_DETAIL: [(1, 1, 1, day, 1), (2, 2, 2, day, 1), (3, 3, 3, day, 1), (4, 9, 1, day, 1), (5, 1, 9, day, 1), (6, 2, 2, day, 1)],
    })
    counts = {r[0]: tuple(r)[1:] for r in repair.repair_store(spark, store, scratch_dir).collect()}
    assert counts == {
        "Region": (3, 1, 0, 0, 2), "Country": (4, 1, 0, 0, 3), "Customer": (3, 1, 0, 0, 2),
        "ProductCategory": (2, 1, 0, 0, 1), "Product": (3, 1, 0, 1, 2), "OrderDetail": (6, 0, 2, 1, 4),
    }
    found = rows_of(read_store(spark, scratch_dir))
    assert found[COUNTRY] == [(2, "Italy", 5), (3, "Italy", 2), (4, "Malta", 77)]
    assert found[CUSTOMER] == [(2, "Ana", "Lor", "A 1", "Rome", 2), (3, "Ana", "Lor", "A 1", "Rome", 3)]
    assert found[PRODUCT] == [(2, "Tea", Decimal(2), 2), (3, "tea", Decimal(3), 2)]
    assert [row[:3] for row in found[ORDER_DETAIL]] == [(1, 2, 2), (2, 2, 2), (3, 3, 3), (6, 2, 2)]
    aside = spark.read.parquet(table_path(scratch_dir, repair.SET_ASIDE)).collect()
    assert sorted(map(tuple, aside)) == [(4, 9, 2, day, 1), (5, 2, 9, day, 1)]

    again = repair.repair_store(spark, read_store(spark, scratch_dir), scratch_dir).collect()
    assert all((r.Merged, r.SetAside, r.Repointed) == (0, 0, 0) for r in again)
    assert rows_of(read_store(spark, scratch_dir)) == found


def plain_prices(model):
    """Every order line with its price, looked up among all lines of its product."""
    lines = list(zip(model.order_detail, model.own_prices, strict=True))
    listed = {i: price for i, _, price, _ in model.product}
    for (order, customer, product, day, n), own in lines:
        earlier = [(d, i, p) for (i, _, q, d, _), p in lines if own is None and q == product and p is not None and d <= day]
        price = own if own is not None else max(earlier)[2] if earlier else listed[product]
        yield order, customer, product, day, n, price, "item" if own is not None else "history" if earlier else "product", price * n


@pytest.mark.parametrize("max_rows", [10**6, 0])
def test_item_prices_equal_plain_python(spark, max_rows, monkeypatch):
    # The given export, and made-up lines with prices that are missing before, between and after valid ones.
    rows = read_lines(os.path.join(data_root(), "sf0.001", "export_lines.parquet"))
    items = [("n/a", "20230105"), ("2", "20230103"), ("3.", "20230103"), ("", "20230103"), ("x", "20230101"), ("4", "20230105"), ("n/a", "20240101")]
    for k, (prices, days) in enumerate([zip(*items, strict=True), zip(*items[::-1], strict=True)], 1):
        lists = ["Tea"] * 7, ["Drinks"] * 7, ["Hot"] * 7, prices, ["-2"] * 7, days
        rows.append(("zz.tsv", k, "\t".join(["Ana Lor", "A 1", "Rome", "Italy", "South", *map(";".join, lists)])))
    # Without a broadcast, the lines of frequent products are told from the others.
    join = item_prices.join_reference
    monkeypatch.setattr(item_prices, "join_reference", lambda *args: join(*args, max_rows=max_rows))
    found = item_prices.sales_at_item_price(normalize_export(spark.createDataFrame(rows, EXPORT_SCHEMA)))
    expected = sorted(plain_prices(Model(rows)))
    assert {x[6] for x in expected} == {"item", "history", "product"}
    assert sorted(map(tuple, found.collect())) == expected


def test_dominant_name_does_not_fill_a_task(spark, sf0001):
    """Above the broadcast limit, lines of a frequent name and those without one stay in their tasks."""
    from tallyspark.operators.joins import join_lookup

    names = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 3 == 1, F.col("id").cast("string")).alias("name"), "id")
    lookup = names.filter("name IS NOT NULL").groupBy("name").agg(F.max("id").alias("last"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_lookup(names.repartition(8), lookup, "name", "left")
        sizes = [n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 20_000 and max(sizes) < 3000
    assert joined.filter("name = 'big' AND last = 19998").count() == 6667
    assert joined.filter("name IS NULL AND last IS NULL").count() == 6666
