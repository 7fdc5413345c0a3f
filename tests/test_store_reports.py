"""Every store query with result SQL against DuckDB on the same Parquet tables."""

from __future__ import annotations

import pytest

from tallyspark.plans import store_jobs
from tests.oracle import SQL_DIR, assert_same_rows, duck_rows, result_sql

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(store_jobs, p.stem))

# Queries whose rows come sorted, with the full sort key given by the query.
ORDERED = {
    "customer_totals", "region_totals", "country_totals", "country_rank_in_region",
    "top_country_per_region", "customer_quarterly_totals", "top_customers_per_quarter",
    "customer_names", "preview_table", "top_customers", "top_priced_products",
    "table_inventory", "category_totals",
}


@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql(spark, sf001, name):
    got = [tuple(r) for r in getattr(store_jobs, name)(spark, sf001).collect()]
    want = duck_rows(sf001, result_sql(name))
    assert_same_rows(got, want, ordered=name in ORDERED)


def test_max_days_order(spark, sf001):
    got = [(r[6], r[0]) for r in store_jobs.max_days_without_order(spark, sf001).collect()]
    assert got == sorted(got, key=lambda r: (-r[0], -r[1]))


SHARED = [
    "customer_totals", "region_totals", "country_totals", "country_rank_in_region",
    "top_country_per_region", "customer_quarterly_totals", "top_customers_per_quarter",
    "monthly_sales_rank", "max_days_without_order", "yearly_region_totals",
    "country_month_totals", "region_quarter_change", "customer_running_spend",
    "customer_rank_in_country", "customer_totals_by_id",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_daily_aggregate_gives_same_rows(spark, folder):
    import os

    from tallyspark.operators import reports
    from tallyspark.sources.store import read_store
    from tests.conftest import data_root

    path = os.path.join(data_root(), folder)
    plain = read_store(spark, path)
    shared = read_store(spark, path)
    shared.daily = reports.daily_cube(shared).cache()
    for name in SHARED:
        report = getattr(reports, name)
        assert_same_rows(
            [tuple(r) for r in report(shared).collect()],
            [tuple(r) for r in report(plain).collect()],
        )


def test_late_lines_with_sparse_ids(spark, sf0001):
    from pyspark.sql import functions as F

    from tallyspark.operators import reports
    from tallyspark.sources.store import read_store

    tables = read_store(spark, sf0001)
    plain = sorted((r.orderid, r.DaysLate) for r in reports.out_of_order_lines(tables).collect())
    tables.order_detail = tables.order_detail.withColumn("orderid", F.col("orderid") * 1009)
    sparse = sorted((r.orderid // 1009, r.DaysLate) for r in reports.out_of_order_lines(tables, block=50).collect())
    assert plain and sparse == plain


def test_size_checks_follow_rewritten_files(spark, sf0001, scratch_dir):
    from tallyspark.model import PRODUCT
    from tallyspark.sources.store import read_store, write_store

    write_store(read_store(spark, sf0001), scratch_dir)
    first = read_store(spark, scratch_dir, broadcast_max_rows=10)
    assert first.is_small("sales_region") and not first.is_small(PRODUCT)
    tables = read_store(spark, scratch_dir)
    tables.product = tables.product.limit(3)
    write_store(tables, scratch_dir + "/x")
    small = read_store(spark, scratch_dir + "/x", broadcast_max_rows=10)
    assert small.is_small(PRODUCT)
