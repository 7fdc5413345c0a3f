"""Rejected export lines and items, each with the first reason that applies.

Together with the six tables they account for every data line and item: a
line either resolves to a customer or is listed here, and every item of an
accepted line is either an OrderDetail row or listed here.  Both lists are
read from the checked items that the order table is numbered from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.normalize import NormalizedExport, customer_lines


def quarantine_lines(items: DataFrame) -> DataFrame:
    """Data lines that cannot yield an order line: blank, short, one_token_name, unknown_customer."""
    return items.filter(F.col("Position").isNull() & F.col("Reason").isNotNull()).select(
        "file_name", "line_no", "Reason"
    )


def quarantine_items(items: DataFrame) -> DataFrame:
    """Items of accepted lines that the order table drops, with the first failing reason."""
    return items.filter(F.col("Position").isNotNull() & F.col("Reason").isNotNull()).select(
        "file_name", "line_no", "Position", "Reason"
    )


def quarantine_summary(items: DataFrame) -> DataFrame:
    """Per export file and reason: rejected lines and dropped items, for load monitoring."""
    rejected = items.filter(F.col("Reason").isNotNull())
    return rejected.groupBy("file_name", "Reason").agg(
        F.count(F.when(F.col("Position").isNull(), F.lit(1))).alias("Lines"),
        F.count(F.when(F.col("Position").isNotNull(), F.lit(1))).alias("Items"),
    )


def delivery_reconciliation(lines: DataFrame, built: NormalizedExport) -> DataFrame:
    """Per export file: lines read, lines that became customers, items kept and items dropped."""
    longest = F.greatest(*(F.coalesce(F.size(c), F.lit(0)) for c in ("products", "quantities", "dates")), F.lit(0))
    per_file = lambda rows, *sums: rows.groupBy("file_name").agg(*sums)
    read = per_file(lines, F.count_if(F.col("line_no") != 0).alias("LinesRead"))
    people = per_file(customer_lines(built.rec, built.country), F.count("*").alias("CustomerLines"))
    items = per_file(built.rec, F.sum(longest).alias("_items"))
    kept = per_file(built.items, F.count_if(F.col("Reason").isNull()).alias("ItemsKept"))
    joined = read.join(people, "file_name", "left").join(items, "file_name", "left").join(kept, "file_name", "left").fillna(0)
    return joined.select(
        "file_name", "LinesRead", "CustomerLines", "ItemsKept", (F.col("_items") - F.col("ItemsKept")).alias("ItemsDropped")
    )
