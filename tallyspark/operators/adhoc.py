"""Ad-hoc access: read-only SQL, customer names, previews and top-k lists."""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import full_name
from tallyspark.model import PRIMARY_KEYS, SalesTables
from tallyspark.operators.reports import customer_totals


class NotAQueryError(ValueError):
    """Raised for SQL text that is not a single read-only query."""


def _check_query(spark: SparkSession, sql: str) -> str:
    """``sql`` if Spark's parser takes it for a query; commands and changes are none."""
    text = sql.strip().rstrip("; \t\r\n")
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(text)
    except ParseException as error:
        raise NotAQueryError(f"not a single query: {error}") from error
    return text


def run_sql(spark: SparkSession, t: SalesTables, sql: str, args: dict | None = None) -> DataFrame:
    """Run one read-only Spark SQL query over the six tables, registered as views
    under their stored names and short ones (``Customer``, ``Region``, ...).

    Named parameters (``:name``) are bound as values through ``args``.  The text
    is checked to be a single query before Spark sees it, because Spark runs
    commands eagerly.  This guards against accidents; it is not a sandbox.
    """
    text = _check_query(spark, sql)
    t.register()
    return spark.sql(text, args=args) if args else spark.sql(text)


def customer_names(t: SalesTables) -> DataFrame:
    """Distinct full names, ascending by code points, orders or not."""
    return t.customer.select(full_name("firstname", "lastname").alias("Name")).distinct().orderBy("Name")


def preview_table(t: SalesTables, table: str = "order_detail", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest primary key, in key order."""
    df = t.frames()[table]
    return df.orderBy(PRIMARY_KEYS[table]).limit(n)


def top_customers(t: SalesTables, k: int = 5) -> DataFrame:
    """The ``k`` names with the highest total spend, ties at the cut by name."""
    return customer_totals(t).orderBy(F.desc("Total"), "Name").limit(k)


def top_priced_products(t: SalesTables, k: int = 5) -> DataFrame:
    """The ``k`` dearest product rows, ties at the cut by product id."""
    return t.product.orderBy(F.desc("productunitprice"), "productid").limit(k).select(
        F.col("productid").alias("ProductID"),
        F.col("productname").alias("ProductName"),
        F.col("productunitprice").cast("double").alias("ProductUnitPrice"),
    )
