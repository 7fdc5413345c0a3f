"""The raw sales export: one row per text line.

An export line table has ``file_name`` (files sort in delivery order),
``line_no`` (0 for the header line) and ``line`` (the text without its newline).
File order is (file_name, line_no).  Rows equal in file_name and line_no are
copies of one line delivered more than once; each copy counts as a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.model import broadcast_if_small
from tallyspark.sources.staging import stage

EXPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The header every export file starts with, in field order.
HEADER_FIELDS = (
    "Name", "Address", "City", "Country", "Region", "ProductName",
    "ProductCategory", "ProductCategoryDescription", "ProductUnitPrice",
    "QuantityOrdered", "OrderDate",
)
HEADER = "\t".join(HEADER_FIELDS)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export lines stored as Parquet with the export schema."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated export files as export lines with their line numbers.

    Each file's lines are numbered from 0 (the header).  Spark splits large
    files into byte ranges; a split's rows are numbered by their position in
    the scan, and each split is offset by the lines of the earlier splits of
    its file, taken from a table with one row per split.  Another scan may be
    split differently, so the files are scanned once, into the shared
    checkpoint folder, and both the rows and the offsets come from there.  Only a line feed ends a line; a carriage return before it
    stays part of the line, as the export's own text.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    raw = stage(raw, "export_text")
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "_path", "_block", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    numbered = raw.join(broadcast_if_small(offsets), ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint").alias("line_no"),
        "line",
    )
