"""Units that each product will sell in the coming months, for purchasing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.model import SalesTables

# Months that a forecast looks back on, and that are forecast or tested.
HISTORY, AHEAD = 12, 3


def _month(last: date, offset: int) -> date:
    months = last.year * 12 + last.month - 1 + offset
    return date(months // 12, months % 12 + 1, 1)


def product_demand_forecast(t: SalesTables) -> DataFrame:
    """Units per product for the last three months, to test the forecast, and for the next three.

    The forecast is the median of the twelve months before: most products sell
    rarely, and single large orders don't return.  The test months are forecast
    from what was known before the first of them.  Products without lines are
    forecast as 0; an empty order table gives no rows.
    """
    last = t.order_detail.agg(F.max("orderdate")).first()[0]
    if last is None:
        return t.product.limit(0).selectExpr(
            "productid AS ProductID", "DATE'1970-01-01' AS Month", "0.0D AS Forecast", "0L AS Actual"
        )
    tested = _month(last, 1 - AHEAD)
    sold = t.order_detail.filter(F.col("orderdate") >= _month(tested, -HISTORY)).groupBy(
        "productid", F.trunc("orderdate", "month").alias("month")
    ).agg(F.sum("quantityordered").alias("units"))

    def months(first: date, n: int) -> DataFrame:
        """The units of every product in ``n`` months, 0 where it didn't sell."""
        listed = F.explode(F.array(*[F.lit(_month(first, k)) for k in range(n)]))
        every = t.product.select("productid", listed.alias("month"))
        return every.join(sold, ["productid", "month"], "left").fillna(0, ["units"])

    def forecast(first: date) -> DataFrame:
        known = months(_month(first, -HISTORY), HISTORY).groupBy("productid").agg(F.median("units").alias("forecast"))
        return known.select("productid", "forecast")

    test = months(tested, AHEAD).join(forecast(tested), "productid")
    coming = months(_month(last, 1), AHEAD).join(forecast(_month(last, 1)), "productid").withColumn("units", F.lit(None).cast("long"))
    return test.unionByName(coming).select(
        F.col("productid").alias("ProductID"), F.col("month").alias("Month"),
        F.col("forecast").cast("double").alias("Forecast"), F.col("units").alias("Actual"),
    )
