"""Streams stopped after one batch and restarted give the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyspark.operators import reports
from tallyspark.plans.load import load_export
from tallyspark.sources.export import read_export_lines
from tallyspark.sources.store import read_store
from tallyspark.streaming.export_files import run_export_stream, start_export_stream
from tallyspark.streaming.region_totals import (
    run_region_totals, start_region_totals_stream,
)
from tests.conftest import data_root
from tests.oracle import assert_same_rows


def _split_into_files(df, key, parts, path):
    df.withColumn("_f", F.pmod(F.hash(key), F.lit(parts))).repartition("_f").drop("_f").write.parquet(path)


def test_region_totals_stream_restarts(spark, sf0001, scratch_dir):
    tables = read_store(spark, sf0001)
    landing = f"{scratch_dir}/landing"
    # The order lines cut into several files, so the stream sees several batches.
    _split_into_files(tables.order_detail, "orderid", 4, landing)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    first = start_region_totals_stream(spark, landing, tables, out, ck, files_per_batch=1)
    first.processAllAvailable() if first.isActive else None
    first.stop()
    result = run_region_totals(spark, landing, tables, out, ck, files_per_batch=1)
    expected = reports.region_totals(tables)
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])
    again = run_region_totals(spark, landing, tables, out, ck, files_per_batch=1)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in expected.collect()])


def test_export_stream_matches_full_load(spark, scratch_dir):
    lines = read_export_lines(spark, os.path.join(data_root(), "sf0.001", "export_lines.parquet"))
    landing = f"{scratch_dir}/landing"
    # Made-up delivery: the export lines cut into three files by line number.
    lines.withColumn("_f", F.col("line_no") % 3).repartition("_f").drop("_f").write.parquet(landing)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    first = start_export_stream(spark, landing, out, ck, files_per_batch=1)
    first.stop()
    counts = {r[0]: r[1] for r in run_export_stream(spark, landing, out, ck, files_per_batch=1).collect()}
    full = f"{scratch_dir}/full"
    assert counts == {r[0]: r[1] for r in load_export(spark, lines, full).collect()}
    streamed, loaded = read_store(spark, f"{out}/tables"), read_store(spark, full)
    for name, df in streamed.frames().items():
        assert_same_rows([tuple(r) for r in df.collect()], [tuple(r) for r in loaded.frames()[name].collect()])


def test_export_stream_ignores_a_file_delivered_again(spark, scratch_dir):
    import shutil

    lines = read_export_lines(spark, os.path.join(data_root(), "sf0.001", "export_lines.parquet"))
    landing = f"{scratch_dir}/landing"
    lines.coalesce(1).write.parquet(landing)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    first = {r[0]: r[1] for r in run_export_stream(spark, landing, out, ck).collect()}
    delivered = [f for f in os.listdir(landing) if f.endswith(".parquet")][0]
    # The same file arrives again under the same name.
    shutil.copy(os.path.join(landing, delivered), os.path.join(scratch_dir, "again.parquet"))
    shutil.copy(os.path.join(scratch_dir, "again.parquet"), os.path.join(landing, delivered))
    second = {r[0]: r[1] for r in run_export_stream(spark, landing, out, ck).collect()}
    assert second == first
