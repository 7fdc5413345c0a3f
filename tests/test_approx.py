"""Approximate queries checked against exact answers computed by DuckDB."""

from __future__ import annotations

from tallyspark.operators import approx
from tallyspark.plans import store_jobs
from tallyspark.sources.store import read_store
from tests.oracle import duck_rows


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in store_jobs.approx_distinct_customers_per_country(spark, sf001).collect()}
    exact = dict(duck_rows(sf001, """
        SELECT n.country, COUNT(DISTINCT o.customerid) FROM order_detail o
        JOIN sales_customer c ON c.customerid = o.customerid
        JOIN sales_country n ON n.countryid = c.countryid GROUP BY 1"""))
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_are_real_values_near_their_rank(spark, sf001):
    amounts = sorted(r[0] for r in duck_rows(sf001, """
        SELECT CAST(p.productunitprice * o.quantityordered AS DOUBLE) FROM order_detail o
        JOIN product p ON p.productid = o.productid"""))
    n = len(amounts)
    got = store_jobs.approx_line_total_quantiles(spark, sf001).collect()
    assert sorted(r[0] for r in got) == [0.5, 0.9, 0.99]
    for q, v in got:
        lo = next(i for i, a in enumerate(amounts) if a == v)
        hi = max(i for i, a in enumerate(amounts) if a == v) + 1
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_products_cover_heavy_hitters(spark, sf001):
    exact = dict(duck_rows(sf001, "SELECT productid, COUNT(*) FROM order_detail GROUP BY 1"))
    n = sum(exact.values())
    got = {r[0]: r[1] for r in store_jobs.approx_top_products(spark, sf001).collect()}
    heavy = {p for p, c in exact.items() if c > 0.01 * n}
    assert heavy <= set(got)
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n and exact[p] >= 0.009 * n


def test_every_frequent_product_is_listed(spark, sf0001):
    t = read_store(spark, sf0001)
    # 40 products with one line in 40 each.
    t.order_detail = t.order_detail.sparkSession.range(4000).selectExpr("id orderid", "id % 40 productid")
    assert sorted(map(tuple, approx.approx_top_products(t).collect())) == [(k, 100.0) for k in range(40)]
