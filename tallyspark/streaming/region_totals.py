"""Sales per region kept current while order lines arrive as a stream.

Order lines are read with the file stream source; customer, country, region
and product are static tables.  Each micro-batch is reduced to exact decimal
sums per region (per customer first, so the batch joins customers with one
row per buying customer), added to the previous exact totals and written as a
new version of the totals table.  The stream's checkpoint records which files
each batch read, and a replayed batch rewrites its own version, so a restart
neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.values import money
from tallyspark.model import ORDER_DETAIL, SCHEMAS, SalesTables
from tallyspark.operators.reports import sales_by_customer, with_geography
from tallyspark.streaming.versioned import latest, latest_before, write_version


def _batch_region_sums(tables: SalesTables, batch: DataFrame) -> DataFrame:
    lines = SalesTables(
        region=tables.region, country=tables.country, customer=tables.customer,
        category=tables.category, product=tables.product, order_detail=batch,
        broadcast_max_rows=tables.broadcast_max_rows, _small=tables._small,
    )
    per_customer = sales_by_customer(lines)
    return with_geography(lines, per_customer).groupBy("region").agg(F.sum("amount").alias("amount"))


def presented(totals: DataFrame) -> DataFrame:
    """Exact totals as the report shows them: Region and Total rounded to cents."""
    return totals.select(F.col("region").alias("Region"), money("amount", 2).alias("Total")).orderBy(
        F.desc("Total"), "Region"
    )


def start_region_totals_stream(
    spark: SparkSession,
    order_lines_path: str,
    tables: SalesTables,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``.

    ``out_dir`` receives ``state/v=<batch>`` with exact totals per batch and
    ``region_totals.parquet`` with the current report.
    """
    state = f"{out_dir.rstrip('/')}/state"
    reader = spark.readStream.schema(SCHEMAS[ORDER_DETAIL])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(order_lines_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        sums = _batch_region_sums(tables, batch)
        before = latest_before(spark, state, batch_id)
        if before is not None:
            sums = sums.unionByName(before).groupBy("region").agg(F.sum("amount").alias("amount"))
        write_version(sums.select("region", F.col("amount").cast("decimal(38,4)").alias("amount")), state, batch_id)
        # The table that readers use: Region and Total, replaced by every batch.
        current_region_totals(spark, out_dir).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/region_totals.parquet")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_region_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest totals written by the stream, as Region and Total."""
    totals = latest(spark, f"{out_dir.rstrip('/')}/state")
    if totals is None:
        return spark.createDataFrame([], "Region string, Total double")
    return presented(totals)


def run_region_totals(
    spark: SparkSession, order_lines_path: str, tables: SalesTables, out_dir: str,
    checkpoint_dir: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Process every order line available now, then return the current totals."""
    query = start_region_totals_stream(
        spark, order_lines_path, tables, out_dir, checkpoint_dir, files_per_batch
    )
    query.awaitTermination()
    return current_region_totals(spark, out_dir)
