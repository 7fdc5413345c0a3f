"""Plan shapes: no Python, no cartesian products, top-k cut before the shuffle."""

from __future__ import annotations

import datetime
import re

import pytest

from tallyspark.operators import approx, integrity, misspellings, normalize, quality, reports
from tallyspark.plans import export_jobs
from tallyspark.sources.store import read_store
from tallyspark.streaming import order_gaps


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    reports.customer_totals, reports.region_totals, reports.country_totals,
    reports.country_rank_in_region, reports.top_country_per_region,
    reports.customer_quarterly_totals, reports.top_customers_per_quarter,
    reports.monthly_sales_rank, reports.max_days_without_order, reports.customer_running_spend,
    reports.out_of_order_lines, reports.customer_rank_in_country, quality.orphan_order_lines,
    approx.approx_top_products,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, sf0001, report):
    text = plan(report(read_store(spark, sf0001)))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in text


def test_top_k_is_cut_per_partition(spark, sf0001):
    df = reports.top_customers_per_quarter(read_store(spark, sf0001))
    assert "WindowGroupLimit" in plan(df)


def test_scan_prunes_columns(spark, sf0001):
    df = reports.customer_quarterly_totals(read_store(spark, sf0001))
    text = formatted(df)
    assert "ReadSchema: struct<customerid:bigint,productid:bigint,orderdate:date,quantityordered:bigint>" in text


def test_rank_in_country_is_cut_per_partition(spark, sf0001):
    df = reports.customer_rank_in_country(read_store(spark, sf0001))
    assert "WindowGroupLimit" in plan(df)


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_name_lookup_reaches_the_scan(spark, sf0001):
    df = reports.customer_total(read_store(spark, sf0001), "Velmira Oskaru-Dent")
    text = formatted(df)
    assert "EqualTo(firstname,Velmira)" in text and "EqualTo(lastname,Oskaru-Dent)" in text


def test_order_gaps_need_no_python(spark, sf0001, scratch_dir):
    days = reports._order_days(read_store(spark, sf0001))
    for batch in (0, 1):
        days.write.parquet(f"{scratch_dir}/days/batch={batch}")
        assert "Python" not in plan(order_gaps.changed_gaps(spark, scratch_dir, batch))


def test_spend_by_category_is_added_up_once(spark, sf0001):
    text = plan(reports.customer_spend_by_category(read_store(spark, sf0001)))
    assert text.count("hashpartitioning(customerid") == 1


@pytest.mark.parametrize("step", [
    lambda rec, category: normalize.category_pairs(rec),
    normalize.priced_items,
], ids=["category_pairs", "priced_items"])
def test_last_items_are_found_without_sorting_all(spark, sf0001, step):
    rec = export_jobs._rec(spark, sf0001)
    category = spark.createDataFrame([(1, "Toys")], "ProductCategoryID long, ProductCategory string")
    text = plan(step(rec, category))
    assert "HashAggregate" in text and "Sort" not in text


def test_only_names_near_another_are_compared(spark):
    # Made-up names: two of one city are a letter apart.
    rows = [(1, 7, "Bari", "anna roe"), (2, 7, "Bari", "ana roe"), (3, 7, "Bari", "otto lund"), (4, 7, "Rome", "otto lund")]
    spellings = spark.createDataFrame(rows, "id long, countryid long, city string, spelling string")
    near = misspellings.near_others(spellings, ["countryid", "city"])
    assert sorted(row.id for row in near.collect()) == [1, 2]


def test_keys_are_dealt_to_tasks_before_they_are_grouped(spark, sf0001):
    lines = read_store(spark, sf0001).order_detail
    text = plan(integrity._key_and_null_violations(lines, "order_detail", "orderid"))
    assert text.rindex("Exchange") > text.rindex("HashAggregate")


def test_longest_gaps_sort_days_once(spark):
    day = datetime.date
    # Made-up days: a tie, a single day with three lines, a missing day.
    rows = [(1, day(2024, 1, 9), 1), (1, day(2024, 1, 1), 2), (1, day(2024, 1, 17), 1), (2, day(2024, 3, 1), 3), (3, None, 1), (3, day(2024, 5, 1), 1), (4, day(2024, 6, 1), 1)]
    found = reports.longest_gaps(spark.createDataFrame(rows, "customerid long, orderdate date, n long"))
    assert sorted(map(tuple, found.collect())) == [
        (1, day(2024, 1, 9), day(2024, 1, 1), 8, 1), (2, day(2024, 3, 1), day(2024, 3, 1), 0, 2), (3, None, None, None, 1),
    ]
    text = plan(found).split("== Initial Plan ==")[0]
    assert len(re.findall(r"(?m)^[^a-zA-Z]*(?:\(\d+\) )?Sort \[", text)) == 1, text
