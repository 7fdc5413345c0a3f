"""Streaming jobs over a data folder, run until every available file is processed.

Outputs and stream checkpoints stay in one folder per job and input, so a job
called again goes on from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans.export_jobs import output_dir
from tallyspark.sources.store import read_store
from tallyspark.streaming.export_files import run_export_stream
from tallyspark.streaming.order_gaps import run_order_gaps
from tallyspark.streaming.region_totals import run_region_totals


def _files(data_dir: str, table: str) -> str:
    # A glob reads the table whether it is one Parquet file or a folder of them.
    return f"{data_dir.rstrip('/')}/{table}.parquet*"


def stream_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines of ``data_dir`` into region totals; the current totals."""
    out = output_dir(spark, "stream_region_totals", data_dir)
    return run_region_totals(
        spark, _files(data_dir, "order_detail"), read_store(spark, data_dir), out, f"{out}/_stream"
    )


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export files of ``data_dir`` into the six tables; their row counts."""
    out = output_dir(spark, "stream_export_files", data_dir)
    return run_export_stream(spark, _files(data_dir, "export_lines"), out, f"{out}/_stream")


def stream_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines of ``data_dir`` into each customer's longest time without an order."""
    out = output_dir(spark, "stream_order_gaps", data_dir)
    return run_order_gaps(spark, _files(data_dir, "order_detail"), read_store(spark, data_dir), out, f"{out}/_day_stream")
