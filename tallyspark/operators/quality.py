"""Data-quality checks on the stored sales tables.

Each lists what the reports silently drop or count: orphan lines, customers
without lines, namesakes, repeated natural keys, double loads and zero or
negative quantities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import full_name
from tallyspark.model import broadcast_if_small, SalesTables


def _missing_ids(ids: DataFrame, parent_ids: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct child ids with no parent row, flagged; usually a handful."""
    missing = ids.select(key).distinct().join(parent_ids.select(key), key, "left_anti")
    return broadcast_if_small(missing.withColumn(flag, F.lit(True)))


def orphan_order_lines(t: SalesTables) -> DataFrame:
    """Order lines whose customer or product id points at no stored row.

    The missing ids are found first on distinct ids, so the order lines are
    joined only to that short list instead of to the whole customer table.
    """
    od = t.order_detail.select("orderid", "customerid", "productid")
    no_customer = _missing_ids(od, t.customer, "customerid", "MissingCustomer")
    no_product = _missing_ids(od, t.product, "productid", "MissingProduct")
    out = od.join(no_customer, "customerid", "left").join(no_product, "productid", "left")
    return out.filter(F.col("MissingCustomer") | F.col("MissingProduct")).select(
        "orderid",
        F.coalesce("MissingCustomer", F.lit(False)).alias("MissingCustomer"),
        F.coalesce("MissingProduct", F.lit(False)).alias("MissingProduct"),
    )


def customers_without_orders(t: SalesTables) -> DataFrame:
    """Customer rows whose id appears on no order line."""
    buyers = t.order_detail.select("customerid").distinct()
    return t.customer.join(buyers, "customerid", "left_anti").select(
        "customerid", full_name("firstname", "lastname").alias("Name")
    )


def namesake_customers(t: SalesTables) -> DataFrame:
    """Full names held by two or more customer rows."""
    named = t.customer.select("customerid", full_name("firstname", "lastname").alias("Name"))
    return named.groupBy("Name").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.min("customerid").alias("MinCustomerID"),
        F.max("customerid").alias("MaxCustomerID"),
    ).filter(F.col("Customers") >= 2)


def dimension_name_duplicates(t: SalesTables) -> DataFrame:
    """Natural keys on several rows of the region, country, category or product table.

    These four tables are fixed-size dimensions, so the id list per repeated
    key is small.
    """
    keyed = (
        t.region.select(F.lit("region").alias("Dimension"), F.col("region").alias("NaturalKey"), F.col("regionid").alias("id"))
        .unionByName(t.country.select(F.lit("country").alias("Dimension"), F.col("country").alias("NaturalKey"), F.col("countryid").alias("id")))
        .unionByName(t.category.select(F.lit("category").alias("Dimension"), F.col("productcategory").alias("NaturalKey"), F.col("productcategoryid").alias("id")))
        .unionByName(t.product.select(F.lit("product").alias("Dimension"), F.col("productname").alias("NaturalKey"), F.col("productid").alias("id")))
    )
    return keyed.groupBy("Dimension", "NaturalKey").agg(
        F.count(F.lit(1)).alias("Rows"), F.sort_array(F.collect_list("id")).alias("IDs")
    ).filter(F.col("Rows") >= 2)


def duplicate_order_lines(t: SalesTables) -> DataFrame:
    """Groups of order lines identical in everything but their order id."""
    keys = ["customerid", "productid", "orderdate", "quantityordered"]
    return t.order_detail.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Copies"), F.min("orderid").alias("FirstOrderID")
    ).filter(F.col("Copies") >= 2)


def nonpositive_quantities(t: SalesTables) -> DataFrame:
    """Order lines with zero or negative quantity."""
    return t.order_detail.filter(F.col("quantityordered") <= 0).select(
        "orderid", "customerid", "quantityordered"
    )
