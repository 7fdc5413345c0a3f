"""Load export files as they arrive, keeping the six tables equal to a full load.

Export lines arrive as files of the export-line schema (file_name, line_no,
line).  Each micro-batch first appends its lines to a ``seen`` table, one
folder per batch id, so a replayed batch overwrites its own folder and a
restart neither loses nor repeats a file.  When a run has read all files there
are, the six tables are rebuilt once from every line seen.  A full rebuild is what keeps the
stored ids equal to a full load: ids follow name order, so one new customer
can renumber many others.  The file source tracks files by path, so a file
delivered again under the same name is not read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans.load import load_export, written_counts
from tallyspark.sources.export import EXPORT_SCHEMA
from tallyspark.sources.store import read_store


def start_export_stream(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream over ``landing``; the lines go to ``<out_dir>/seen``."""
    root = out_dir.rstrip("/")
    seen = f"{root}/seen"
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)

    def absorb(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(absorb).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rebuild_tables(spark: SparkSession, out_dir: str) -> None:
    """Write the six tables from all lines seen to ``<out_dir>/tables``."""
    root = out_dir.rstrip("/")
    load_export(spark, spark.read.schema(EXPORT_SCHEMA).parquet(f"{root}/seen/batch=*"), f"{root}/tables")


def run_export_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Absorb every file available now; returns TableName and RowCount of the tables."""
    query = start_export_stream(spark, landing, out_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    rebuild_tables(spark, out_dir)
    return written_counts(read_store(spark, f"{out_dir.rstrip('/')}/tables"))
