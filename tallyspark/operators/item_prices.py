"""Order lines valued at the price each was sold at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.values import amount
from tallyspark.operators.ids import assign_ids
from tallyspark.operators.joins import join_reference
from tallyspark.operators.normalize import ITEM_ORDER, NormalizedExport, checked_items
from tallyspark.sources.staging import stage


def price_history(priced: DataFrame) -> DataFrame:
    """``(ProductID, history)``: each product's prices by day, the last line of a day deciding.

    Lines are reduced to one price for each product and day before they are
    brought together, so a history is at most as long as the calendar.
    """
    days = priced.filter("UnitPrice IS NOT NULL").groupBy("ProductID", "OrderDate").agg(
        F.max_by("UnitPrice", "OrderID").alias("price")
    )
    day = F.struct(F.col("OrderDate").alias("day"), "price")
    return days.groupBy("ProductID").agg(F.sort_array(F.collect_list(day)).alias("history"))


def with_known_prices(lines: DataFrame, product: DataFrame) -> DataFrame:
    """``lines`` with a price for each: its own, else the product's last one until then, else the stored one.

    ``lines`` are order lines with a UnitPrice that may be null; they are read
    several times, so pass stored rows.  Adds PriceFrom ('item', 'history' or
    'product') and the exact Amount.
    """
    own = lines.filter("UnitPrice IS NOT NULL").withColumn("PriceFrom", F.lit("item"))
    missing = lines.filter("UnitPrice IS NULL").drop("UnitPrice")
    known = product.select("ProductID", "ProductUnitPrice").join(price_history(lines), "ProductID", "left")
    found = join_reference(missing, known, "ProductID")
    before = F.filter("history", lambda h: h["day"] <= F.col("OrderDate"))
    found = found.withColumn("before", F.try_element_at(before, F.lit(-1))["price"]).select(
        *missing.columns, F.coalesce("before", "ProductUnitPrice").alias("UnitPrice"),
        F.when(F.col("before").isNotNull(), "history").otherwise("product").alias("PriceFrom"),
    )
    return own.unionByName(found).select(
        "OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered", "UnitPrice", "PriceFrom",
        amount("UnitPrice", "QuantityOrdered").cast("decimal(38,4)").alias("Amount"),
    )


def sales_at_item_price(built: NormalizedExport) -> DataFrame:
    """The export's order lines, numbered as in OrderDetail, with the price each was sold at."""
    items = stage(checked_items(built.rec, built.customer, built.product, with_price=True), "priced-items")
    lines = assign_ids(items.filter("Reason IS NULL"), ITEM_ORDER, "OrderID")
    return with_known_prices(lines.drop("Position", "Reason", *ITEM_ORDER), built.product)
