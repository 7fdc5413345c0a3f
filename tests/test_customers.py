"""Customer retention, value scores, name variants, the wide table and delivery counts."""

from __future__ import annotations

from pathlib import Path

import tallyspark
from tallyspark.operators import customers
from tallyspark.plans import export_jobs, store_jobs
from tests.oracle import assert_same_rows, duck_rows

SQL = Path(tallyspark.__file__).parent / "operators" / "sql"


def test_retention_and_scores(spark, sf001):
    for job in (store_jobs.customer_cohort_retention, store_jobs.customer_rfm_scores):
        expected = duck_rows(sf001, (SQL / f"{job.__name__}.sql").read_text())
        assert_same_rows([tuple(r) for r in job(spark, sf001).collect()], expected)


def test_scores_with_a_dominant_value(spark):
    # Made-up values: most rows share one, some have none.
    values = [7] * 600 + list(range(100)) + [None] * 20
    rows = spark.createDataFrame([(v,) for v in values], "v int")
    ranked = [-1 if v is None else v for v in values]
    expected = {(v, 1 + 5 * sum(w < (-1 if v is None else v) for w in ranked) // len(values)) for v in set(values)}
    assert {tuple(r) for r in rows.select("v", customers.fifth(rows, "v")).collect()} == expected
    none = rows.filter("false")
    assert none.select(customers.fifth(none, "v")).count() == 0


def test_name_variants(spark):
    # Made-up names: one in three spellings, one with its accent decomposed.
    names = ["Ana Lor"] * 2 + ["ANA Lor"] * 2 + ["ana lor", "Zo\u00eb Fin", "Zoe\u0308 Fin", "Zoe Fin"]
    people = spark.createDataFrame([tuple(n.split()) for n in names], "FirstName string, LastName string")
    assert {tuple(r) for r in customers.customer_name_variants(people).collect()} == {
        ("Ana Lor", 2, 3, "ANA Lor"), ("ANA Lor", 2, 3, "ANA Lor"), ("ana lor", 1, 3, "ANA Lor"),
        ("Zo\u00eb Fin", 1, 2, "Zoe\u0308 Fin"), ("Zoe\u0308 Fin", 1, 2, "Zoe\u0308 Fin"),
    }


def test_wide_table_has_every_line_once(spark, sf0001):
    wide = store_jobs.sales_wide_table(spark, sf0001)
    assert wide.select("OrderID").distinct().count() == wide.count() == duck_rows(sf0001, "SELECT COUNT(*) FROM order_detail")[0][0]
    sums = "SELECT region, SUM(productunitprice * quantityordered) FROM order_detail LEFT JOIN product USING (productid) LEFT JOIN sales_customer USING (customerid) LEFT JOIN sales_country USING (countryid) LEFT JOIN sales_region USING (regionid) GROUP BY 1"
    assert_same_rows([tuple(r) for r in wide.groupBy("Region").agg({"Amount": "sum"}).collect()], duck_rows(sf0001, sums))


def test_delivery_counts_add_up(spark, sf0001):
    files = export_jobs.export_delivery_reconciliation(spark, sf0001).toPandas()
    assert files["CustomerLines"].sum() == export_jobs.build_customer(spark, sf0001).count()
    assert files["ItemsKept"].sum() == export_jobs.build_order_detail(spark, sf0001).count()
    assert files["LinesRead"].sum() == duck_rows(sf0001, "SELECT COUNT(*) FROM export_lines WHERE line_no <> 0")[0][0]
    assert (files["ItemsDropped"] >= 0).all()
