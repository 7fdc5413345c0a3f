"""The store by month and customer: same reports, fewer shuffles, fewer files read."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest

import tallyspark
from tallyspark.model import ORDER_DETAIL, SalesTables
from tallyspark.operators import reports
from tallyspark.plans import export_jobs
from tallyspark.sources.clustered import cluster_store, read_clustered
from tallyspark.sources.store import read_store
from tests.oracle import assert_same_rows, duck_rows
from tests.test_plans import formatted, plan

SQL = Path(tallyspark.__file__).parent / "operators" / "sql"


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_customers_join_without_a_shuffle(spark, sf0001, scratch_dir, no_broadcast):
    plain = read_store(spark, sf0001)
    assert cluster_store(spark, plain, scratch_dir, buckets=4) == 4
    clustered = read_clustered(spark, scratch_dir)
    per_customer = reports.with_name(clustered, reports.sales_by_customer(clustered))
    assert "SortMergeJoin" in plan(per_customer) and "Exchange hashpartitioning" not in plan(per_customer)
    assert "Exchange hashpartitioning" in plan(reports.with_name(plain, reports.sales_by_customer(plain)))
    for tables in (clustered, read_store(spark, scratch_dir)):
        for report in (reports.customer_totals, reports.max_days_without_order):
            assert_same_rows([tuple(r) for r in report(tables).collect()], [tuple(r) for r in report(plain).collect()])


def test_only_the_months_asked_for_are_read(spark, sf0001, scratch_dir):
    plain = read_store(spark, sf0001)
    day = plain.order_detail.selectExpr("date_add(min(orderdate), 45)").first()[0]
    last = day + datetime.timedelta(days=20)
    expected = plain.order_detail.filter(plain.order_detail.orderdate.between(day, last)).count()
    cluster_store(spark, plain, scratch_dir, buckets=2)
    lines = read_clustered(spark, scratch_dir, day, last).order_detail
    assert lines.count() == expected > 0
    assert "PartitionFilters: [isnotnull(ordermonth" in formatted(lines)
    assert read_clustered(spark, sf0001, day, last).order_detail.count() == expected


def test_a_dominant_customer_gets_no_bucket(spark, sf0001, scratch_dir):
    plain = read_store(spark, sf0001)
    # Made-up lines: one customer with most of them, some without a date or customer.
    hot = spark.range(9000).selectExpr(
        "id AS orderid", "IF(id % 50 = 0, NULL, 7L) AS customerid", "1L AS productid",
        "IF(id % 70 = 0, NULL, DATE'2020-01-31') AS orderdate", "1L AS quantityordered",
    )
    tables = SalesTables.from_frames({**plain.frames(), ORDER_DETAIL: hot})
    assert cluster_store(spark, tables, scratch_dir, buckets=16) == 0
    again = read_clustered(spark, scratch_dir).order_detail
    assert again.exceptAll(hot).count() == 0 and again.count() == 9000
    # An empty table, written over the same store.
    empty = SalesTables.from_frames({**plain.frames(), ORDER_DETAIL: hot.limit(0)})
    cluster_store(spark, empty, scratch_dir)
    assert read_clustered(spark, scratch_dir).order_detail.count() == 0


def test_lines_per_month(spark, sf0001):
    expected = duck_rows(sf0001, (SQL / "order_detail_by_month.sql").read_text())
    assert_same_rows([tuple(r) for r in export_jobs.order_detail_by_month(spark, sf0001).collect()], expected)
