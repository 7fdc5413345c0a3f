"""The export jobs against the plain-Python model, on generated and odd tables."""

from __future__ import annotations

import os

import pytest

from tests.brute_force import Model, file_summary, read_lines
from tests.oracle import assert_same_rows
from tallyspark.operators import export as export_ops
from tallyspark.operators import export_audit, normalize, quarantine
from tallyspark.sources.export import read_export_lines
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    path = os.path.join(data_root(), request.param, "export_lines.parquet")
    lines = read_export_lines(spark, path)
    rec = normalize.stage_records(lines)
    built = normalize.normalize_export(lines, rec)
    return lines, rec, built, Model(read_lines(path)), read_lines(path)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_region_and_country(case):
    _, _, built, model, _ = case
    assert_same_rows(rows(built.region), [(i, r) for r, i in model.region.items()])
    assert_same_rows(rows(built.country), model.country)


def test_customer(case):
    _, _, built, model, _ = case
    assert_same_rows(rows(built.customer), model.customer)


def test_category_and_product(case):
    _, _, built, model, _ = case
    assert_same_rows(rows(built.category), model.category)
    assert_same_rows(rows(built.product), model.product)


def test_order_detail(case):
    _, _, built, model, _ = case
    got = rows(built.order_detail)
    assert_same_rows(got, model.order_detail)
    assert sorted(r[0] for r in got) == list(range(1, len(got) + 1))


def test_key_map(case):
    _, _, built, model, _ = case
    assert_same_rows(rows(normalize.key_map(built)), model.key_map())


def test_quarantine(case):
    _, rec, built, model, _ = case
    assert_same_rows(rows(quarantine.quarantine_lines(built.items)), model.qlines)
    assert_same_rows(rows(quarantine.quarantine_items(built.items)), model.qitems)
    from collections import Counter

    summary = Counter()
    for fn, _, reason in model.qlines:
        summary[(fn, reason, "l")] += 1
    for fn, _, _, reason in model.qitems:
        summary[(fn, reason, "i")] += 1
    keys = {(fn, reason) for fn, reason, _ in summary}
    assert_same_rows(
        rows(quarantine.quarantine_summary(built.items)),
        [(fn, r, summary[(fn, r, "l")], summary[(fn, r, "i")]) for fn, r in keys],
    )
    unstaged = normalize.checked_items(rec, built.customer, built.product)
    assert_same_rows(rows(quarantine.quarantine_items(unstaged)), model.qitems)


def test_export_profiles(case):
    lines, rec, built, model, raw = case
    assert_same_rows(rows(export_audit.export_field_profile(lines)), model.field_profile())
    assert_same_rows(rows(export_audit.export_top_names(lines)), model.top_names(), ordered=True)
    assert_same_rows(rows(export_audit.duplicate_export_lines(lines)), model.duplicates())
    assert_same_rows(rows(export_audit.export_file_summary(lines)), file_summary(raw))


def test_conflicts(case):
    _, rec, built, model, _ = case
    assert_same_rows(
        rows(export_audit.country_region_conflicts(built.country, built.region)),
        model.country_conflicts(),
    )
    assert_same_rows(
        rows(export_audit.product_price_conflicts(rec, built.category)), model.price_conflicts()
    )
    assert_same_rows(
        rows(export_audit.category_description_conflicts(rec)), model.description_conflicts()
    )


def test_parse_and_explode(case):
    lines, _, _, model, _ = case
    parsed = rows(export_ops.parse_export(lines))
    assert [(r[0], r[1], r[2], tuple(r[3])) for r in parsed] == [
        (fn, ln, len(f), tuple(f)) for fn, ln, f in model.parsed
    ]
    exploded = rows(export_ops.explode_items(lines))
    expected = []
    for fn, ln, f in model.parsed:
        lists = [
            [e.strip() for e in f[i].split(";")] if i < len(f) else [] for i in range(5, 11)
        ]
        for pos in range(max(len(x) for x in lists)):
            expected.append((fn, ln, pos + 1, *[x[pos] if pos < len(x) else None for x in lists]))
    assert_same_rows(exploded, expected)


def test_tables_do_not_depend_on_partitioning(spark):
    path = os.path.join(data_root(), "sf0.001", "export_lines.parquet")
    results = []
    for partitions, split in (("3", "1048576"), ("17", "65536")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            built = normalize.normalize_export(read_export_lines(spark, path).repartition(int(partitions)))
            results.append({n: sorted(rows(df)) for n, df in built.named().items()})
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]


def test_last_description_wins_whatever_the_line_number(spark):
    # Made-up lines; the later one has a number beyond 32 bits.
    text = "A B\tx\tx\tx\tx\tMug\tToys\t{}"
    rows = [("f.tsv", 7, text.format("early")), ("f.tsv", (1 << 32) + 1, text.format("first;late").replace("Toys", "Toys;Toys"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert rows_of_conflicts(lines) == [("Toys", 3, "late")]


def rows_of_conflicts(lines):
    return rows(export_audit.category_description_conflicts(export_ops.records(lines)))
