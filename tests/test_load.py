"""The whole load: written tables, quarantine, integrity gate and reruns."""

from __future__ import annotations

import os

import pytest

from tallyspark.operators import integrity, reports
from tallyspark.operators.normalize import normalize_export
from tallyspark.plans.load import (
    QUARANTINE_ITEMS, QUARANTINE_LINES, conform_built, load_export, refresh_reports,
)
from tallyspark.sources.export import read_export_lines
from tallyspark.sources.store import read_store, table_path
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def loaded(spark):
    import tempfile

    out = tempfile.mkdtemp(prefix="tallyspark-load-")
    lines = read_export_lines(spark, os.path.join(data_root(), "sf0.001", "export_lines.parquet"))
    counts = {r[0]: r[1] for r in load_export(spark, lines, out).collect()}
    return lines, out, counts


def test_counts_match_builders(spark, loaded):
    lines, out, counts = loaded
    built = normalize_export(lines)
    expected = {name: df.count() for name, df in built.named().items()}
    assert counts == expected


def test_integrity_is_clean_and_quarantine_written(spark, loaded):
    _, out, _ = loaded
    violations = integrity.check_integrity(read_store(spark, out)).collect()
    assert len(violations) == 17 and all(r.Violations == 0 for r in violations)
    assert spark.read.parquet(table_path(out, QUARANTINE_LINES)).count() > 0
    assert spark.read.parquet(table_path(out, QUARANTINE_ITEMS)).count() > 0


def test_rerun_writes_identical_tables(spark, loaded):
    lines, out, counts = loaded
    before = {n: sorted(tuple(r) for r in df.collect()) for n, df in read_store(spark, out).frames().items()}
    assert {r[0]: r[1] for r in load_export(spark, lines, out).collect()} == counts
    after = {n: sorted(tuple(r) for r in df.collect()) for n, df in read_store(spark, out).frames().items()}
    assert before == after


def test_reports_agree_on_stored_and_built_tables(spark, loaded):
    lines, out, _ = loaded
    stored = read_store(spark, out)
    built = conform_built(normalize_export(lines))
    for report in (reports.region_totals, reports.customer_totals, reports.monthly_sales_rank):
        assert_same_rows([tuple(r) for r in report(stored).collect()],
                         [tuple(r) for r in report(built).collect()])


def test_refresh_writes_every_report(spark, loaded, scratch_dir):
    _, out, _ = loaded
    counts = {r[0]: r[1] for r in refresh_reports(spark, out, scratch_dir).collect()}
    assert len(counts) == 9
    assert counts["region_totals"] == reports.region_totals(read_store(spark, out)).count()
    again = {r[0]: r[1] for r in refresh_reports(spark, out, scratch_dir).collect()}
    assert again == counts


def test_gate_rejects_broken_tables(spark, loaded):
    _, out, _ = loaded
    t = read_store(spark, out)
    t.order_detail = t.order_detail.unionByName(t.order_detail.limit(1))
    with pytest.raises(integrity.IntegrityError):
        integrity.assert_integrity(t)


def test_integrity_counts_planted_violations(spark, loaded):
    from pyspark.sql import functions as F

    _, out, _ = loaded
    t = read_store(spark, out)
    first = t.customer.limit(1)
    t.customer = t.customer.unionByName(first).unionByName(
        first.withColumn("customerid", F.lit(None).cast("bigint"))
    )
    t.order_detail = t.order_detail.unionByName(
        t.order_detail.limit(1).withColumn("orderid", F.lit(-5).cast("bigint"))
        .withColumn("productid", F.lit(-7).cast("bigint"))
    )
    counts = {(r.TableName, r.Rule): r.Violations for r in integrity.check_integrity(t).collect()}
    assert counts[("sales_customer", "primary_key")] == 3
    assert counts[("sales_customer", "not_null")] == 1
    assert counts[("order_detail", "fk_productid")] == 1
    assert counts[("order_detail", "primary_key")] == 0
    assert sum(counts.values()) == 5


def test_load_leaves_no_staging_behind(spark, scratch_dir):
    from tallyspark.session import checkpoint_root

    root = checkpoint_root(spark).removeprefix("file:")
    staging = os.path.join(root, "tallyspark")
    before = set(os.listdir(staging)) if os.path.isdir(staging) else set()
    lines = read_export_lines(spark, os.path.join(data_root(), "sf0.001", "export_lines.parquet"))
    load_export(spark, lines, scratch_dir).collect()
    after = set(os.listdir(staging)) if os.path.isdir(staging) else set()
    assert after == before
