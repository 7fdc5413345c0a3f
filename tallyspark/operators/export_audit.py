"""Checks on the raw export: layout, headers, redelivery, skew and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import name_tokens, split_fields, strip
from tallyspark.model import broadcast_if_small
from tallyspark.operators.export import data_lines
from tallyspark.operators.normalize import category_pairs, priced_items
from tallyspark.sources.export import HEADER


def export_field_profile(lines: DataFrame) -> DataFrame:
    """Data lines counted by their number of tab-separated fields."""
    return data_lines(lines).groupBy(
        F.size(split_fields(F.col("line"))).cast("int").alias("FieldCount")
    ).agg(F.count(F.lit(1)).alias("Lines"))


def export_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: whether line 0 is the expected header, data lines and distinct line numbers.

    Counted in two steps, per (file, line number) and then per file, so a
    very large file is spread over many tasks before its final sum.
    """
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("line_no") == 0) & (strip(F.col("line")) == F.lit(HEADER))).alias("ok"),
    )
    return per_line.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 0, F.col("ok"))), F.lit(False)).alias("HeaderOk"),
        F.coalesce(F.sum(F.when(F.col("line_no") > 0, F.col("n"))), F.lit(0)).cast("bigint").alias("DataLines"),
        F.count(F.when(F.col("line_no") > 0, F.lit(1))).alias("DistinctLines"),
    )


def duplicate_export_lines(lines: DataFrame) -> DataFrame:
    """Stripped, non-empty record texts that occur on two or more data lines.

    A first pass counts 64-bit hashes of the texts, moving a few bytes per
    line, and only lines with a repeated hash are grouped by their full text,
    so hash collisions cannot produce a wrong row.
    """
    texts = data_lines(lines).select(strip(F.col("line")).alias("Line")).filter(F.col("Line") != "")
    hashed = texts.withColumn("h", F.xxhash64("Line"))
    repeated = hashed.groupBy("h").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("h")
    texts = hashed.join(repeated, "h", "left_semi").drop("h")
    return texts.groupBy("Line").agg(F.count(F.lit(1)).alias("Copies")).filter(F.col("Copies") >= 2)


def export_top_names(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names on the most data lines, ties at the cut by name."""
    tokens = name_tokens(F.get(split_fields(F.col("line")), 0))
    names = data_lines(lines).select(tokens.alias("t")).filter(F.size("t") >= 2).select(
        F.array_join("t", " ").alias("Name")
    )
    return names.groupBy("Name").agg(F.count(F.lit(1)).alias("Lines")).orderBy(
        F.desc("Lines"), "Name"
    ).limit(k)


def country_region_conflicts(country: DataFrame, region: DataFrame) -> DataFrame:
    """Country names held by two or more Country rows, with their region names."""
    named = country.join(broadcast_if_small(region.select("RegionID", "Region")), "RegionID")
    return named.groupBy("Country").agg(
        F.count(F.lit(1)).alias("Regions"),
        F.sort_array(F.collect_list("Region")).alias("RegionNames"),
        F.max("CountryID").alias("KeptCountryID"),
    ).filter(F.col("Regions") >= 2)


def product_price_conflicts(rec: DataFrame, category: DataFrame) -> DataFrame:
    """Product names whose counting items carry two or more prices, with the kept one."""
    items = priced_items(rec, category)
    per_price = items.groupBy("ProductName", "ProductUnitPrice").agg(F.max("last").alias("last"))
    return per_price.groupBy("ProductName").agg(
        F.count(F.lit(1)).alias("Prices"),
        F.min("ProductUnitPrice").cast("double").alias("MinPrice"),
        F.max("ProductUnitPrice").cast("double").alias("MaxPrice"),
        F.max_by("ProductUnitPrice", "last").cast("double").alias("KeptPrice"),
    ).filter(F.col("Prices") >= 2)


def category_description_conflicts(rec: DataFrame) -> DataFrame:
    """Categories described in two or more ways, with the description the load keeps."""
    per_text = category_pairs(rec).groupBy("ProductCategory", "ProductCategoryDescription").agg(
        F.max("last").alias("last")
    )
    return per_text.groupBy("ProductCategory").agg(
        F.count(F.lit(1)).alias("Descriptions"),
        F.max_by("ProductCategoryDescription", "last").alias("KeptDescription"),
    ).filter(F.col("Descriptions") >= 2)
