"""Each customer's longest time without an order, kept current while order lines arrive.

A late line may split any gap, so no day with an order is forgotten.  Each
micro-batch adds a table of its lines per customer and day, and then the new
gaps of the customers it has lines of; the newest one of a customer counts.
The stream's checkpoint records which files each batch read, and a batch that
is repeated after a stop replaces its own tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.model import COUNTRY, ORDER_DETAIL, SCHEMAS, SalesTables
from tallyspark.operators.reports import longest_gaps

DAYS = "customerid long, orderdate date, n long, batch long"
GAPS = "customerid long, orderdate date, prev date, gap long, copies long, batch long"


def changed_gaps(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The longest gaps, over all days so far, of the customers in a batch."""
    # A stopped batch may have left later days, which are read again.
    days = spark.read.schema(DAYS).parquet(f"{root}/days").filter(F.col("batch") <= batch_id)
    if batch_id > 0:
        changed = days.filter(F.col("batch") == batch_id).select("customerid").distinct()
        days = days.join(changed, "customerid", "left_semi")
        days = days.groupBy("customerid", "orderdate").agg(F.sum("n").alias("n"))
    return longest_gaps(days.select("customerid", "orderdate", "n"))


def run_order_gaps(
    spark: SparkSession, order_lines_path: str, tables: SalesTables, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every order line available now, then return the current gaps.

    Called again, it goes on with the files that have come since.  The table for
    readers is ``order_gaps.parquet`` under ``out_dir``.
    """
    root = out_dir.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[ORDER_DETAIL])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(lines: DataFrame, batch_id: int) -> None:
        days = lines.groupBy("customerid", "orderdate").agg(F.count("*").alias("n"))
        days.write.mode("overwrite").parquet(f"{root}/days/batch={batch_id}")
        changed_gaps(spark, root, batch_id).write.mode("overwrite").parquet(f"{root}/gaps/batch={batch_id}")
        current_order_gaps(spark, tables, out_dir).write.mode("overwrite").parquet(f"{root}/order_gaps.parquet")

    writer = reader.parquet(order_lines_path).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()
    return current_order_gaps(spark, tables, out_dir)


def current_order_gaps(spark: SparkSession, tables: SalesTables, out_dir: str) -> DataFrame:
    """The longest gap of every known customer, from the last change of each."""
    try:
        changes = spark.read.schema(GAPS).parquet(f"{out_dir.rstrip('/')}/gaps")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        changes = spark.createDataFrame([], GAPS)
    columns = ["orderdate", "prev", "gap", "copies"]
    # Each value by the newest batch keeps the aggregation free of nested rows.
    last = changes.groupBy("customerid").agg(*[F.max_by(c, "batch").alias(c) for c in columns])
    people = tables.customer.join(tables.side(COUNTRY, "countryid", "country"), "countryid")
    rows = last.join(people, "customerid").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    names = {
        "customerid": "CustomerID", "firstname": "FirstName", "lastname": "LastName", "country": "Country",
        "orderdate": "OrderDate", "prev": "PreviousOrderDate", "gap": "MaxDaysWithoutOrder",
    }
    return rows.select(*(F.col(c).alias(name) for c, name in names.items()))
