"""Merge the copies that reloads left in the stored tables, and set orphan order lines aside.

Levels go from the top down: regions first, then countries with their merged
regions, then customers with their merged countries.  Links are changed before
rows of the next level are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.model import (
    CATEGORY, COUNTRY, CUSTOMER, ORDER_DETAIL, PRIMARY_KEYS, PRODUCT, REGION, SalesTables,
)
from tallyspark.operators.joins import join_reference
from tallyspark.plans.load import STORED_AS, write_tables
from tallyspark.sources.staging import stage, staging_scope
from tallyspark.sources.store import new_set, read_store, table_path

SET_ASIDE = "orphan_order_lines"

# Rows of a table with these values in common are copies.
SAME = {
    REGION: ["region"],
    COUNTRY: ["country", "regionid"],
    CUSTOMER: ["firstname", "lastname", "address", "city", "countryid"],
    CATEGORY: ["productcategory"],
    PRODUCT: ["productname"],
}
# Each table's link to a merged one; parents come first.
LINK = {REGION: None, COUNTRY: ("regionid", REGION), CUSTOMER: ("countryid", COUNTRY), CATEGORY: None, PRODUCT: ("productcategoryid", CATEGORY)}


def _copies(rows: DataFrame, name: str) -> DataFrame:
    """``(id, kept)`` of rows that have a copy with a higher id; ``kept`` is the highest."""
    key = PRIMARY_KEYS[name]
    groups = rows.groupBy(*SAME[name]).agg(F.max(key).alias("kept"), F.count("*").alias("n")).filter("n > 1")
    return rows.join(groups, SAME[name]).filter(F.col(key) < F.col("kept")).select(F.col(key).alias("id"), "kept")


def _relinked(rows: DataFrame, column: str, copies: DataFrame) -> DataFrame:
    """``rows`` linked to kept rows, and in ``moved`` whether that changed a link."""
    found = join_reference(rows, copies.withColumnRenamed("id", column), column, "left")
    return found.withColumn("moved", F.col("kept").isNotNull()).withColumn(column, F.coalesce("kept", column)).drop("kept")


def _orders(t: SalesTables, copies: dict[str, DataFrame]) -> DataFrame:
    """All order lines with kept customers and products, ``moved``, and ``orphan`` where either is missing."""
    rows, moved, orphan = t.order_detail, F.lit(False), F.lit(False)
    for name in (CUSTOMER, PRODUCT):
        key = PRIMARY_KEYS[name]
        known = t.frames()[name].select(key).join(copies[name].withColumnRenamed("id", key), key, "left")
        # Present for every stored row, so a line without it is an orphan.
        known = known.select(key, F.coalesce("kept", key).alias(f"to_{key}"))
        rows = join_reference(rows, known, key, "left")
        moved = moved | (F.col(f"to_{key}") != F.col(key))
        orphan = orphan | F.col(f"to_{key}").isNull()
    linked = [F.coalesce(f"to_{c}", c).alias(c) if f"to_{c}" in rows.columns else F.col(c) for c in t.order_detail.columns]
    return rows.select(*linked, F.coalesce(moved, F.lit(False)).alias("moved"), orphan.alias("orphan"))


def repair_store(spark: SparkSession, store: SalesTables, out_dir: str) -> DataFrame:
    """Write ``store`` without copies and orphan order lines under ``out_dir``, all six tables or none.

    Of copies, the row with the highest id stays, with its own values.  Order
    lines whose customer or product is unknown go to the table
    ``orphan_order_lines``; repeated lines stay.  Rows with a null where copies
    are compared have no copies.  Returns TableName, RowsBefore, Merged,
    SetAside, Repointed and RowsAfter.
    """
    counts, copies, repaired = {}, {}, {}
    with staging_scope(spark, "repair"):
        for name, link in LINK.items():
            rows, key = store.frames()[name], PRIMARY_KEYS[name]
            rows = _relinked(rows, link[0], copies[link[1]]) if link else rows.withColumn("moved", F.lit(False))
            copies[name] = stage(_copies(rows, name), "copies")
            repaired[name] = join_reference(rows, copies[name].select(F.col("id").alias(key)), key, "left_anti")
            counts[name] = repaired[name].agg(F.count_if("moved"), F.lit(0)).first()
        orders = stage(_orders(store, copies), "orders")
        counts[ORDER_DETAIL] = orders.agg(F.count_if(F.col("moved") & ~F.col("orphan")), F.count_if("orphan")).first()
        repaired[ORDER_DETAIL] = orders.filter("NOT orphan")
        before = {name: df.count() for name, df in store.frames().items()}
        with new_set(spark, out_dir) as folder:
            write_tables(spark, repaired, folder)
            orders.filter("orphan").drop("moved", "orphan").write.mode("overwrite").parquet(table_path(out_dir, SET_ASIDE))
    frames = read_store(spark, out_dir).frames()
    long = lambda value: F.lit(value).cast("long")
    return reduce(DataFrame.unionByName, [
        frames[stored].agg(F.count("*").alias("RowsAfter")).select(
            F.lit(name).alias("TableName"), long(before[stored]).alias("RowsBefore"),
            (long(before[stored] - counts[stored][1]) - F.col("RowsAfter")).alias("Merged"),
            long(counts[stored][1]).alias("SetAside"), long(counts[stored][0]).alias("Repointed"), "RowsAfter",
        )
        for name, stored in STORED_AS.items()
    ])
