"""Whole jobs: load the export into the store, and refresh the stored reports.

``load_export`` reads the export lines, parses them once, builds the six
tables, writes them as Parquet beside those of the load before, checks their
integrity and only then publishes them.  Rejected lines and items go to
quarantine tables.  It returns one row count per table; a rerun on the same
input writes identical tables.

``refresh_reports`` computes each standard report over the stored tables and
writes it as its own Parquet table, replacing the previous one.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.model import (
    CATEGORY, COUNTRY, CUSTOMER, ORDER_DETAIL, PRODUCT, REGION, SalesTables, conform,
)
from tallyspark.operators import reports
from tallyspark.operators.integrity import assert_integrity
from tallyspark.operators.normalize import NormalizedExport, normalize_export, stage_records
from tallyspark.operators.quarantine import quarantine_items, quarantine_lines
from tallyspark.sources.staging import stage, staging_scope
from tallyspark.sources.store import new_set, read_store, read_table, table_path, write_table

# Builder name of each table and the name it is stored under.
STORED_AS = {
    "Region": REGION,
    "Country": COUNTRY,
    "Customer": CUSTOMER,
    "ProductCategory": CATEGORY,
    "Product": PRODUCT,
    "OrderDetail": ORDER_DETAIL,
}

# Tables written at the same time by one load or refresh.
REPORT_WRITERS = 4

QUARANTINE_LINES = "quarantine_lines"
QUARANTINE_ITEMS = "quarantine_items"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _run_together(spark: SparkSession, writes: list[tuple[Callable, ...]]) -> None:
    """Run writes that don't depend on each other at the same time, each given as a function and its arguments."""
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(write), *args) for write, *args in writes]:
            done.result()


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Write tables by their stored name into ``folder``."""
    _run_together(spark, [(write_table, df, folder, name) for name, df in tables.items()])


def write_quarantine(spark: SparkSession, built: NormalizedExport, out_dir: str) -> None:
    """Write the export's rejected lines and items under ``out_dir``."""
    _run_together(spark, [
        (_write, quarantine_lines(built.items), table_path(out_dir, QUARANTINE_LINES)),
        (_write, quarantine_items(built.items), table_path(out_dir, QUARANTINE_ITEMS)),
    ])


def load_export(
    spark: SparkSession, lines: DataFrame, out_dir: str, gate: bool = True
) -> DataFrame:
    """Normalize ``lines`` into the six tables under ``out_dir``; returns TableName, RowCount.

    A load that stops midway leaves the tables of the load before in use, as does
    one that breaks an integrity rule, unless ``gate`` is off.  The quarantine
    tables are always those of the last attempt.
    Intermediate tables live only while the load runs.
    """
    with staging_scope(spark, "load"):
        return _load(spark, lines, out_dir, gate)


def _load(spark: SparkSession, lines: DataFrame, out_dir: str, gate: bool) -> DataFrame:
    rec = stage_records(lines)
    built: NormalizedExport = normalize_export(lines, rec)
    with new_set(spark, out_dir) as folder:
        write_tables(spark, {STORED_AS[name]: df for name, df in built.named().items()}, folder)
        write_quarantine(spark, built, out_dir)
        built.release()
        if gate:
            written = {name: read_table(spark, folder, name) for name in STORED_AS.values()}
            assert_integrity(SalesTables.from_frames(written, stored=written)).unpersist()
    return written_counts(read_store(spark, out_dir))


def written_counts(t: SalesTables) -> DataFrame:
    """Row count of each written table, under its builder name."""
    frames = t.frames()
    parts = [
        frames[stored].agg(F.count(F.lit(1)).alias("RowCount")).select(
            F.lit(name).alias("TableName"), "RowCount"
        )
        for name, stored in STORED_AS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# The standard reports a refresh writes, by name.
STANDARD_REPORTS: dict[str, Callable[[SalesTables], DataFrame]] = {
    "customer_totals": reports.customer_totals,
    "region_totals": reports.region_totals,
    "country_totals": reports.country_totals,
    "country_rank_in_region": reports.country_rank_in_region,
    "top_country_per_region": reports.top_country_per_region,
    "customer_quarterly_totals": reports.customer_quarterly_totals,
    "top_customers_per_quarter": reports.top_customers_per_quarter,
    "monthly_sales_rank": reports.monthly_sales_rank,
    "max_days_without_order": reports.max_days_without_order,
}


def write_reports(spark: SparkSession, tables: SalesTables, folder: str) -> None:
    """Write every standard report as its own table into ``folder``."""
    _run_together(spark, [(_write, report(tables), table_path(folder, name)) for name, report in STANDARD_REPORTS.items()])


def refresh_reports(spark: SparkSession, store_dir: str, out_dir: str) -> DataFrame:
    """Write every standard report under ``out_dir``; returns ReportName, RowCount.

    The order lines are read once: their per (customer, day) aggregate is
    staged and all nine reports are computed from it.
    """
    with staging_scope(spark, "refresh"):
        tables = read_store(spark, store_dir)
        tables.daily = stage(reports.daily_cube(tables), "daily")
        tables.is_small(REGION)
        # The reports are independent: submit their jobs together so the
        # cluster stays busy while each waits on its small final stages.
        write_reports(spark, tables, out_dir)
    parts = []
    for name in STANDARD_REPORTS:
        path = table_path(out_dir, name)
        written = spark.read.parquet(path)
        parts.append(
            written.agg(F.count(F.lit(1)).alias("RowCount")).select(
                F.lit(name).alias("ReportName"), "RowCount"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def load_and_report(
    spark: SparkSession, lines: DataFrame, out_dir: str,
    report: Callable[[SalesTables], DataFrame],
) -> DataFrame:
    """Load the export into ``out_dir``, then run ``report`` on the written tables."""
    load_export(spark, lines, out_dir)
    return report(read_store(spark, out_dir))


def conform_built(built: NormalizedExport) -> SalesTables:
    """View freshly built tables as the store, without writing them."""
    return SalesTables.from_frames(
        {STORED_AS[name]: conform(df, STORED_AS[name]) for name, df in built.named().items()}
    )
