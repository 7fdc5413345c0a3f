"""Merge a new export into the stored sales tables.

Rows of the five dimensions match by their natural key: the name of a region,
country, category or product, and a customer's full name.  What the store
lacks is added, with its links leading to stored or added rows; categories and
products take over the export's values; all order lines are appended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import full_name
from tallyspark.model import (
    CATEGORY, COUNTRY, CUSTOMER, FOREIGN_KEYS, ORDER_DETAIL, PRIMARY_KEYS, PRODUCT, REGION, SalesTables,
)
from tallyspark.operators.integrity import IntegrityError
from tallyspark.operators.joins import join_reference
from tallyspark.operators.normalize import normalize_export, stage_records
from tallyspark.plans.load import STORED_AS, conform_built, write_quarantine, write_tables
from tallyspark.sources.staging import stage, staging_scope
from tallyspark.sources.store import new_set, read_store, read_table

# Children come after their parents.
DIMENSIONS = (REGION, COUNTRY, CUSTOMER, CATEGORY, PRODUCT)
PARENTS = {(child, column): parent for child, column, parent in FOREIGN_KEYS}
# What a stored row takes over from the export's row with its key.
UPDATED = {CATEGORY: ["productcategorydescription"], PRODUCT: ["productunitprice", "productcategoryid"]}


def natural_key(name: str) -> Column:
    """What tells a dimension's rows apart, whatever their ids."""
    return full_name("firstname", "lastname") if name == CUSTOMER else F.col({
        REGION: "region", COUNTRY: "country", CATEGORY: "productcategory", PRODUCT: "productname",
    }[name])


def last_used_ids(t: SalesTables) -> dict[str, int]:
    """For each table the highest id that any row holds, as its key or as a link to it."""
    columns = [(name, key, name) for name, key in PRIMARY_KEYS.items()] + list(FOREIGN_KEYS)
    highest = [t.frames()[name].agg(F.max(column).alias("id")).select(F.lit(of).alias("of"), "id") for name, column, of in columns]
    rows = reduce(DataFrame.unionByName, highest).groupBy("of").agg(F.max("id")).collect()
    return {name: last or 0 for name, last in rows}


def _matches(stored: DataFrame, built: DataFrame, name: str, last: int) -> DataFrame:
    """``(built_id, stored_id, target)`` for each key of the export; the highest id stands for a key.

    ``stored_id`` is null for a new key, whose row gets an id after ``last``.
    """
    by_key = lambda df, id_name: df.groupBy(natural_key(name).alias("key")).agg(F.max(PRIMARY_KEYS[name]).alias(id_name))
    found = by_key(built, "built_id").join(by_key(stored, "stored_id"), "key", "left")
    return found.select("built_id", "stored_id", F.coalesce("stored_id", F.col("built_id") + last).alias("target"))


def merge_tables(store: SalesTables, built: SalesTables, last: dict[str, int]) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """The six merged tables by stored name, and how many stored rows of each get new values."""
    merged, changed, matches = {}, dict.fromkeys(PRIMARY_KEYS, 0), {}

    def linked(rows: DataFrame, name: str) -> DataFrame:
        """Rows of the export with links that lead to merged rows."""
        for (child, column), parent in PARENTS.items():
            if child == name:
                lookup = matches[parent].select(F.col("built_id").alias(column), F.col("target").alias("linked"))
                rows = join_reference(rows, lookup, column).withColumn(column, F.col("linked")).drop("linked")
        return rows

    for name in DIMENSIONS:
        key, stored, rows = PRIMARY_KEYS[name], store.frames()[name], built.frames()[name]
        matches[name] = stage(_matches(stored, rows, name, last[name]), "matches")
        ids = matches[name].withColumnRenamed("built_id", key)
        rows = linked(rows.join(ids, key), name)
        added = rows.filter("stored_id IS NULL").withColumn(key, F.col("target"))
        if name in UPDATED:
            new = [F.col(c).alias(f"new_{c}") for c in UPDATED[name]]
            updates = rows.filter("stored_id IS NOT NULL").select(F.col("stored_id").alias(key), F.lit(True).alias("found"), *new)
            stored = stage(stored.join(updates, key, "left"), "updated")
            differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in UPDATED[name]])
            changed[name] = stored.filter(F.col("found") & differs).count()
            for c in UPDATED[name]:
                stored = stored.withColumn(c, F.when(F.col("found"), F.col(f"new_{c}")).otherwise(F.col(c)))
        columns = store.frames()[name].columns
        merged[name] = stored.select(columns).unionByName(added.select(columns))
    orders = built.order_detail.withColumn("orderid", F.col("orderid") + last[ORDER_DETAIL])
    merged[ORDER_DETAIL] = store.order_detail.unionByName(linked(orders, ORDER_DETAIL))
    return merged, changed


def check_added_links(t: SalesTables, last: dict[str, int]) -> None:
    """Raise if a row added after the ``last`` ids links to a row that isn't there."""
    missing = []
    for child, column, parent in FOREIGN_KEYS:
        added = t.frames()[child].filter(F.col(PRIMARY_KEYS[child]) > last[child])
        parents = t.frames()[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column))
        lost = added.select(column).distinct().join(parents, column, "left_anti")
        missing.append(lost.agg(F.count("*").alias("n")).select(F.lit(f"{child}.{column}").alias("link"), "n"))
    bad = reduce(DataFrame.unionByName, missing).filter("n > 0").collect()
    if bad:
        raise IntegrityError("added rows link to missing ones: " + ", ".join(f"{link} {n}" for link, n in bad))


def merge_export(spark: SparkSession, lines: DataFrame, store: SalesTables, out_dir: str) -> DataFrame:
    """Merge the export ``lines`` into ``store`` and publish the result under ``out_dir``.

    ``store`` may be what ``out_dir`` holds now: readers see the old tables until
    all six new ones are written and checked, and keep them if the merge fails.
    Rejected lines and items go to the quarantine tables there.  Returns
    TableName, Added, Changed and RowCount.
    """
    with staging_scope(spark, "merge"):
        export = normalize_export(lines, stage_records(lines))
        last = last_used_ids(store)
        merged, changed = merge_tables(store, conform_built(export), last)
        with new_set(spark, out_dir) as folder:
            write_tables(spark, merged, folder)
            write_quarantine(spark, export, out_dir)
            written = {name: read_table(spark, folder, name) for name in merged}
            check_added_links(SalesTables.from_frames(written), last)
        export.release()
    frames = read_store(spark, out_dir).frames()
    return reduce(DataFrame.unionByName, [
        frames[stored].agg(
            F.count_if(F.col(PRIMARY_KEYS[stored]) > last[stored]).alias("Added"), F.count("*").alias("RowCount")
        ).select(F.lit(name).alias("TableName"), "Added", F.lit(changed[stored]).cast("long").alias("Changed"), "RowCount")
        for name, stored in STORED_AS.items()
    ])
