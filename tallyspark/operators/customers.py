"""Who the customers are over time: retention, value scores and doubled names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyspark.functions.text import full_name
from tallyspark.functions.values import amount, money
from tallyspark.model import PRODUCT, SalesTables
from tallyspark.operators.ids import count_before
from tallyspark.sources.staging import stage


def customer_cohort_retention(t: SalesTables) -> DataFrame:
    """Per month of first order and later month, the share of those customers who order again."""
    months = t.order_detail.select("customerid", F.trunc("orderdate", "month").alias("OrderMonth")).distinct()
    # A customer has at most one row per calendar month here.
    months = months.withColumn("CohortMonth", F.min("OrderMonth").over(Window.partitionBy("customerid")))
    active = months.groupBy("CohortMonth", "OrderMonth").agg(F.count("*").alias("Customers"))
    last = t.order_detail.agg(F.trunc(F.max("orderdate"), "month")).first()[0]
    cohorts = active.filter("CohortMonth = OrderMonth").select("CohortMonth", F.col("Customers").alias("CohortSize"))
    later = cohorts.filter(F.col("CohortMonth") < F.lit(last)).withColumn(
        "OrderMonth", F.explode(F.sequence(F.add_months("CohortMonth", 1), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    )
    customers = F.coalesce("Customers", F.lit(0))
    return later.join(active, ["CohortMonth", "OrderMonth"], "left").select(
        "CohortMonth", "OrderMonth", F.months_between("OrderMonth", "CohortMonth").cast("bigint").alias("MonthsLater"),
        "CohortSize", customers.alias("Customers"), (customers / F.col("CohortSize")).alias("Share"),
    )


def fifth(rows: DataFrame, column: str) -> Column:
    """A score from 1 to 5 for the share of ``rows`` with a smaller value; equal values score alike.

    Values are counted first, and only the least value of each score is
    fetched, so rows don't move and a dominant value costs no more than others.
    Rows without a value count as the smallest.
    """
    counts = count_before(rows.groupBy(column).agg(F.count("*").alias("_n")), column, "_n", "_lower")
    total = counts.agg(F.sum("_n")).first()[0] or 1
    scored = counts.filter(F.col(column).isNotNull()).groupBy(F.floor(5 * F.col("_lower") / F.lit(total)).alias("above"))
    score = F.lit(1)
    for above, least in sorted(tuple(r) for r in scored.agg(F.min(column)).collect()):
        score = F.when(F.col(column) >= F.lit(least), 1 + above).otherwise(score)
    return score.cast("int")


def customer_rfm_scores(t: SalesTables) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer ordered."""
    lines = t.order_detail.join(t.side(PRODUCT, "productid", "productunitprice"), "productid")
    totals = stage(lines.groupBy(F.col("customerid").alias("CustomerID")).agg(
        F.max("orderdate").alias("LastOrderDate"), F.countDistinct("orderdate").alias("OrderDays"),
        F.sum(amount("productunitprice", "quantityordered")).alias("_spend"),
    ), "customer_values")
    return totals.select(
        "CustomerID", "LastOrderDate", "OrderDays", money("_spend", 2).alias("Spend"),
        fifth(totals, "LastOrderDate").alias("Recency"), fifth(totals, "OrderDays").alias("Frequency"),
        fifth(totals, "_spend").alias("Monetary"),
    )


@F.pandas_udf(StringType())
def same_spelling(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form and lower case, which Spark has no function for."""
    return names.map(lambda name: unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()))


def customer_name_variants(customer: DataFrame) -> DataFrame:
    """Customer names that differ from another one only in case or Unicode form."""
    names = customer.groupBy(full_name("FirstName", "LastName").alias("Name")).agg(F.count("*").alias("CustomerRows"))
    names = names.withColumn("_key", same_spelling("Name"))
    groups = names.groupBy("_key").agg(
        F.count("*").alias("Variants"), F.min(F.struct(-F.col("CustomerRows"), "Name")).alias("_main")
    ).filter("Variants > 1")
    return names.join(groups, "_key").select("Name", "CustomerRows", "Variants", F.col("_main.Name").alias("MainName"))


def sales_wide_table(t: SalesTables) -> DataFrame:
    """Every order line once, with what is known of its customer, place, product and category."""
    people = t.customer.select("customerid", full_name("firstname", "lastname").alias("Name"), F.col("city").alias("City"), "countryid")
    people = people.join(t.country.select("countryid", F.col("country").alias("Country"), "regionid"), "countryid", "left")
    people = people.join(t.region.select("regionid", F.col("region").alias("Region")), "regionid", "left")
    goods = t.product.join(t.category.select("productcategoryid", F.col("productcategory").alias("ProductCategory")), "productcategoryid", "left")
    lines = t.order_detail.join(people, "customerid", "left").join(goods, "productid", "left")
    return lines.select(
        F.col("orderid").alias("OrderID"), F.col("orderdate").alias("OrderDate"), F.col("customerid").alias("CustomerID"),
        "Name", "City", "Country", "Region", F.col("productid").alias("ProductID"), F.col("productname").alias("ProductName"),
        "ProductCategory", F.col("productunitprice").alias("ProductUnitPrice"), F.col("quantityordered").alias("QuantityOrdered"),
        amount("productunitprice", "quantityordered").cast("decimal(38,4)").alias("Amount"),
    )
