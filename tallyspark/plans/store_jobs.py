"""Report, check and ad-hoc jobs over a folder holding the six stored tables.

Each job takes ``(spark, data_dir)`` (plus the operator's own optional
parameters), opens the stored tables under ``data_dir`` and returns the lazy
result of the operator of the same name; its docstring is the operator's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyspark.model import SalesTables
from tallyspark.operators import adhoc, approx, companions, customers, forecast, integrity, misspellings, quality, reports
from tallyspark.plans.export_jobs import output_dir
from tallyspark.sources.store import read_store, table_path


def over_store(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Turn an operator over the stored tables into a job of ``(spark, data_dir)``."""

    def job(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        tables: SalesTables = read_store(spark, data_dir)
        return operator(tables, *args, **kwargs)

    job.__name__ = job.__qualname__ = operator.__name__
    job.__doc__ = f"{operator.__doc__}\n\nReads the six stored tables under ``data_dir``."
    return job


customer_order_history = over_store(reports.customer_order_history)
customer_total = over_store(reports.customer_total)
customer_totals = over_store(reports.customer_totals)
region_totals = over_store(reports.region_totals)
country_totals = over_store(reports.country_totals)
country_rank_in_region = over_store(reports.country_rank_in_region)
top_country_per_region = over_store(reports.top_country_per_region)
customer_quarterly_totals = over_store(reports.customer_quarterly_totals)
top_customers_per_quarter = over_store(reports.top_customers_per_quarter)
monthly_sales_rank = over_store(reports.monthly_sales_rank)
max_days_without_order = over_store(reports.max_days_without_order)
product_totals = over_store(reports.product_totals)
category_totals = over_store(reports.category_totals)
yearly_region_totals = over_store(reports.yearly_region_totals)
country_month_totals = over_store(reports.country_month_totals)
top_products_per_category = over_store(reports.top_products_per_category)
customer_first_last_order = over_store(reports.customer_first_last_order)
customer_order_gaps = over_store(reports.customer_order_gaps)
customer_running_spend = over_store(reports.customer_running_spend)
region_quarter_change = over_store(reports.region_quarter_change)
daily_sales = over_store(reports.daily_sales)
monthly_sales_by_year = over_store(reports.monthly_sales_by_year)
customers_per_country = over_store(reports.customers_per_country)
customer_rank_in_country = over_store(reports.customer_rank_in_country)
customer_totals_by_id = over_store(reports.customer_totals_by_id)
customer_spend_by_category = over_store(reports.customer_spend_by_category)
product_first_last_sale = over_store(reports.product_first_last_sale)
out_of_order_lines = over_store(reports.out_of_order_lines)
region_category_totals = over_store(reports.region_category_totals)
new_customers_per_month = over_store(reports.new_customers_per_month)
customer_reorder_interval = over_store(reports.customer_reorder_interval)
orphan_order_lines = over_store(quality.orphan_order_lines)
customers_without_orders = over_store(quality.customers_without_orders)
namesake_customers = over_store(quality.namesake_customers)
dimension_name_duplicates = over_store(quality.dimension_name_duplicates)
duplicate_order_lines = over_store(quality.duplicate_order_lines)
nonpositive_quantities = over_store(quality.nonpositive_quantities)
check_integrity = over_store(integrity.check_integrity)
table_inventory = over_store(integrity.table_inventory)
customer_names = over_store(adhoc.customer_names)
preview_table = over_store(adhoc.preview_table)
top_customers = over_store(adhoc.top_customers)
top_priced_products = over_store(adhoc.top_priced_products)
approx_distinct_customers_per_country = over_store(approx.approx_distinct_customers_per_country)
approx_line_total_quantiles = over_store(approx.approx_line_total_quantiles)
approx_top_products = over_store(approx.approx_top_products)


# A sample read-only question: lines and units per region name.
SAMPLE_SQL = """
SELECT r.region AS Region, COUNT(*) AS Lines, SUM(o.quantityordered) AS Units
FROM order_detail o
JOIN sales_customer c ON c.customerid = o.customerid
JOIN sales_country n ON n.countryid = c.countryid
JOIN sales_region r ON r.regionid = n.regionid
GROUP BY r.region
"""


def run_sql(spark: SparkSession, data_dir: str, sql: str = SAMPLE_SQL, args: dict | None = None) -> DataFrame:
    """Run one read-only Spark SQL query over the stored tables under ``data_dir``."""
    return adhoc.run_sql(spark, read_store(spark, data_dir), sql, args)

customer_cohort_retention = over_store(customers.customer_cohort_retention)
customer_rfm_scores = over_store(customers.customer_rfm_scores)
customer_misspellings = over_store(misspellings.customer_misspellings)
product_companions = over_store(companions.product_companions)
product_demand_forecast = over_store(forecast.product_demand_forecast)


def sales_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table of all order lines, replacing the old one, and read it."""
    path = table_path(output_dir(spark, "sales_wide_table", data_dir), "sales_wide_table")
    customers.sales_wide_table(read_store(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
