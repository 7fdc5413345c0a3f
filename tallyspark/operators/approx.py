"""Approximate aggregates: distinct counts, quantiles and frequent products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.model import COUNTRY, SalesTables
from tallyspark.operators.reports import priced_lines

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_per_country(t: SalesTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per country name.

    Lines are first reduced to one row per buying customer (map-side combined,
    so a dominant customer costs one row per task), joined to customer and
    country, and counted per country with a HyperLogLog++ sketch whose state
    stays fixed-size however many customers a country has.
    """
    buyers = t.order_detail.select("customerid").distinct()
    located = buyers.join(t.customer.select("customerid", "countryid"), "customerid").join(
        t.side(COUNTRY, "countryid", "country"), "countryid"
    )
    return located.groupBy("country").agg(
        F.approx_count_distinct("customerid", rsd).cast("double").alias("Customers")
    ).select(F.col("country").alias("Country"), "Customers")


def approx_line_total_quantiles(
    t: SalesTables, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts, from one sketch pass.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / ``accuracy``.
    """
    values = priced_lines(t).select(F.col("amount").cast("double").alias("amount"))
    sketch = values.agg(
        F.percentile_approx("amount", list(quantiles), accuracy).alias("v")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return sketch.select(F.explode(F.arrays_zip(qs.alias("Quantile"), F.col("v").alias("Value"))).alias("z")).select(
        F.col("z.Quantile").alias("Quantile"), F.col("z.Value").alias("Value")
    )


def approx_top_products(t: SalesTables, support: float = 0.01) -> DataFrame:
    """All products with more than ``support`` of all lines, with their line count.

    One scan: counts per product are combined map-side (one row per product
    per task), and a rollup adds the grand total in the same aggregation.  The
    total row always sorts first, and fewer than ``1 / support`` products can
    pass, so that many rows carry both the candidates and n; the final window
    runs over those few rows only.
    """
    counts = t.order_detail.rollup("productid").agg(
        F.count(F.lit(1)).alias("Lines"), F.grouping_id().alias("g")
    )
    top = counts.orderBy(F.desc("Lines"), F.desc("g"), "productid").limit(int(1 / support) + 1)
    n = F.max(F.when(F.col("g") == 1, F.col("Lines"))).over(Window.partitionBy())
    return top.withColumn("n", n).filter(
        (F.col("g") == 0) & (F.col("Lines") > F.col("n") * support)
    ).select("productid", F.col("Lines").cast("double").alias("Lines"))
