"""A store whose order lines lie by month and customer.

Order lines have a folder per month.  In each, as in the customer table, rows are
dealt into buckets by customer id and sorted by it.  A report on some months then
reads only those, and one that joins or groups by customer needs no shuffle.  A
Bloom filter of product ids in each file lets a search for a product skip files.

All rows of a bucket meet in one task when they are joined.  If a customer has so
many lines that one bucket would outweigh the others, the tables therefore get no
buckets, and reports shuffle as they do over any other store.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.model import CUSTOMER, ORDER_DETAIL, PRODUCT, SCHEMAS, TABLE_NAMES, SalesTables
from tallyspark.sources.store import new_set, read_table, store_folder, table_path, write_table

LINES_PER_BUCKET = 1_000_000
MAX_BUCKETS = 10_000
# A bucket outweighs the others from so many times their mean on.
UNEVEN = 4


def _bucket_count(lines: DataFrame, buckets: int | None) -> int:
    """How many buckets to write; 0 if one of them would outweigh the others."""
    if buckets is None:
        buckets = min(lines.count() // LINES_PER_BUCKET + 1, MAX_BUCKETS)
    sizes = lines.groupBy(F.pmod(F.hash("customerid"), F.lit(buckets)).alias("bucket")).agg(F.count("*").alias("n"))
    largest, total = sizes.agg(F.max("n"), F.sum("n")).first()
    return 0 if (largest or 0) * buckets > UNEVEN * (total or 0) else buckets


def _catalog_name(folder: str, name: str) -> str:
    return f"{name}_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def _write(df: DataFrame, folder: str, name: str, buckets: int, months: bool, **options: str) -> None:
    writer = df.write.format("parquet").mode("overwrite").options(**options)
    if months:
        writer = writer.partitionBy("ordermonth")
    if not buckets:
        writer.save(table_path(folder, name))
        return
    # Spark writes buckets only through its catalog; dropping the entry leaves the files.
    entry, spark = _catalog_name(folder, name), df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {entry}")
    writer.bucketBy(buckets, "customerid").sortBy("customerid").option("path", table_path(folder, name)).saveAsTable(entry)
    spark.sql(f"DROP TABLE {entry}")


def cluster_store(spark: SparkSession, store: SalesTables, root: str, buckets: int | None = None) -> int:
    """Write ``store`` under ``root`` by month and customer; returns the number of buckets.

    The tables become a new published set, which ``read_store`` reads too.
    Lines without a date or customer are kept, in a month or bucket of their own.
    """
    lines = store.order_detail.withColumn("ordermonth", F.trunc("orderdate", "month"))
    buckets = _bucket_count(lines, buckets)
    # One task, and so one file, per bucket and month.
    dealt = lines.repartition(F.pmod(F.hash("customerid"), F.lit(max(buckets, 1))), "ordermonth")
    if not buckets:
        dealt = dealt.sortWithinPartitions("ordermonth", "customerid")
    bloom = {
        "parquet.bloom.filter.enabled#productid": "true",
        "parquet.bloom.filter.expected.ndv#productid": str(max(store.product.count(), 1)),
    }
    with new_set(spark, root) as folder:
        for name, df in store.frames().items():
            if name not in (CUSTOMER, ORDER_DETAIL):
                write_table(df, folder, name)
        _write(store.customer, folder, CUSTOMER, buckets, months=False)
        _write(dealt, folder, ORDER_DETAIL, buckets, months=True, **bloom)
        spark.range(buckets, buckets + 1, numPartitions=1).toDF("buckets").write.mode("overwrite").parquet(f"{folder}/layout")
    return buckets


def _buckets_of(spark: SparkSession, folder: str) -> int:
    try:
        return spark.read.schema("buckets long").parquet(f"{folder}/layout").first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def _read_buckets(spark: SparkSession, folder: str, name: str, buckets: int) -> DataFrame:
    entry, path = _catalog_name(folder, name), table_path(folder, name).replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
    months = name == ORDER_DETAIL
    spark.sql(f"DROP TABLE IF EXISTS {entry}")
    spark.sql(
        f"CREATE TABLE {entry} ({columns}{', ordermonth date' if months else ''}) USING parquet "
        f"{'PARTITIONED BY (ordermonth)' if months else ''} "
        f"CLUSTERED BY (customerid) SORTED BY (customerid) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    if months:
        spark.sql(f"ALTER TABLE {entry} RECOVER PARTITIONS")
    return spark.table(entry)


def read_clustered(
    spark: SparkSession, root: str, first: datetime.date | None = None, last: datetime.date | None = None, **kwargs
) -> SalesTables:
    """Open a store with its buckets, if it has any; with order lines from ``first`` to ``last`` only, if given.

    Any store will do; one that ``cluster_store`` wrote reads only the months asked for.
    """
    folder = store_folder(spark, root)
    buckets = _buckets_of(spark, folder)
    frames = {
        name: _read_buckets(spark, folder, name, buckets)
        if buckets and name in (CUSTOMER, ORDER_DETAIL) else read_table(spark, folder, name)
        for name in TABLE_NAMES
    }
    stored = {name: df for name, df in frames.items() if name != ORDER_DETAIL}
    lines = frames[ORDER_DETAIL]
    for day, after in ((first, True), (last, False)):
        if day is None:
            continue
        lines = lines.filter(F.col("orderdate") >= F.lit(day) if after else F.col("orderdate") <= F.lit(day))
        if "ordermonth" in lines.columns:
            month = F.lit(day.replace(day=1))
            lines = lines.filter(F.col("ordermonth") >= month if after else F.col("ordermonth") <= month)
    return SalesTables.from_frames({**frames, ORDER_DETAIL: lines}, stored=stored, **kwargs)


def lines_per_month(t: SalesTables) -> DataFrame:
    """Order lines, customers and products per month of the order date."""
    return t.order_detail.groupBy(F.trunc("orderdate", "month").alias("OrderMonth")).agg(
        F.count("*").alias("Lines"), F.countDistinct("customerid").alias("Customers"),
        F.countDistinct("productid").alias("Products"),
    )
