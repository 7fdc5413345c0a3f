"""Parsing of the tab-separated sales export.

A data line is every export row except the header (line_no 0).  The line is
stripped of outer whitespace and split on tabs; stripping first means a
leading tab vanishes and the later fields shift left, and a trailing empty
field disappears.  Fields 0-4 are Name, Address, City, Country and Region;
fields 5-10 are parallel ``;``-separated lists (ProductName, ProductCategory,
ProductCategoryDescription, ProductUnitPrice, QuantityOrdered, OrderDate)
with one element per ordered item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import (
    field, first_name, full_name, last_name, name_tokens, split_fields, split_list,
)

LIST_FIELDS = {
    "ProductName": 5,
    "ProductCategory": 6,
    "ProductCategoryDescription": 7,
    "ProductUnitPrice": 8,
    "QuantityOrdered": 9,
    "OrderDate": 10,
}

# Columns of a parsed record, the shape the table builders read.
RECORD_COLUMNS = (
    "file_name", "line_no", "line_tag", "nf", "blank", "ntokens", "firstname", "lastname", "fullname",
    "address", "city", "country", "region",
    "products", "categories", "descriptions", "prices", "quantities", "dates",
)


def data_lines(lines: DataFrame) -> DataFrame:
    """Every export row but the header lines; copies stay separate rows."""
    return lines.filter(F.col("line_no") > 0)


def parse_export(lines: DataFrame) -> DataFrame:
    """One row per data line: file_name, line_no, FieldCount and Fields, in file order."""
    fields = split_fields(F.col("line"))
    return data_lines(lines).select(
        "file_name", "line_no",
        F.size(fields).cast("int").alias("FieldCount"),
        fields.alias("Fields"),
    ).orderBy("file_name", "line_no")


def records(lines: DataFrame) -> DataFrame:
    """Parse each data line into the named fields and stripped item lists."""
    parsed = data_lines(lines).select(
        "file_name", "line_no", split_fields(F.col("line")).alias("f")
    )
    f = F.col("f")
    tokens = name_tokens(F.get(f, 0))
    lists = {
        "products": 5, "categories": 6, "descriptions": 7,
        "prices": 8, "quantities": 9, "dates": 10,
    }
    return parsed.select(
        "file_name", "line_no",
        # Tells copies of one line apart; fixed once the records are staged.
        F.monotonically_increasing_id().alias("line_tag"),
        F.size(f).alias("nf"),
        ((F.size(f) == 1) & (F.get(f, 0) == "")).alias("blank"),
        F.size(tokens).alias("ntokens"),
        first_name(tokens).alias("firstname"),
        last_name(tokens).alias("lastname"),
        full_name(first_name(tokens), last_name(tokens)).alias("fullname"),
        field(f, 1).alias("address"),
        field(f, 2).alias("city"),
        field(f, 3).alias("country"),
        field(f, 4).alias("region"),
        *[split_list(F.get(f, i)).alias(name) for name, i in lists.items()],
    )


def zip_items(*arrays: Column | str, names: list[str]) -> Column:
    """Pair lists by position, stopping at the shortest, as structs named ``names``."""
    cols = [F.col(a) if isinstance(a, str) else a for a in arrays]
    zipped = F.arrays_zip(*[c.alias(n) for c, n in zip(cols, names)])
    return F.slice(zipped, 1, F.least(*[F.size(c) for c in cols]))


def explode_items(lines: DataFrame) -> DataFrame:
    """One row per data line and list position, up to the longest of its six lists.

    A missing list field is an empty list; a value is null where its list is
    shorter than the position.
    """
    parsed = data_lines(lines).select(
        "file_name", "line_no", split_fields(F.col("line")).alias("f")
    )
    lists = [
        F.coalesce(split_list(F.get(F.col("f"), i)), F.array().cast("array<string>")).alias(name)
        for name, i in LIST_FIELDS.items()
    ]
    items = parsed.select("file_name", "line_no", F.arrays_zip(*lists).alias("items"))
    exploded = items.select("file_name", "line_no", F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        "file_name", "line_no", (F.col("pos") + 1).cast("int").alias("Position"),
        *[F.col(f"item.{name}").alias(name) for name in LIST_FIELDS],
    )
