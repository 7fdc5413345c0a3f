"""Jobs over a folder holding the raw export as ``export_lines.parquet``.

Jobs that write tables put them in ``output_dir(spark, purpose, data_dir)``: one
folder per job and input, so that a rerun replaces the tables of the last run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import export as export_ops
from tallyspark.operators import customers, export_audit, item_prices, normalize, quarantine, reports
from tallyspark.plans import load, merge, repair, share, update
from tallyspark.session import checkpoint_root
from tallyspark.sources import clustered
from tallyspark.sources.export import read_export_lines
from tallyspark.sources.staging import staging_scope
from tallyspark.sources.store import read_store, table_path

EXPORT_TABLE = "export_lines.parquet"


def export_path(data_dir: str) -> str:
    """The export-lines table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{EXPORT_TABLE}"


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines stored in a data folder."""
    return read_export_lines(spark, export_path(data_dir))


def output_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """Where a job keeps its tables for ``data_dir``: under ``tallyspark.output.dir`` when set, else under the shared checkpoint folder."""
    root = spark.conf.get("tallyspark.output.dir", None) or f"{checkpoint_root(spark)}/tallyspark/output"
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/{purpose}/{source}"


def parse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line split into its fields after stripping, in file order."""
    return export_ops.parse_export(lines_of(spark, data_dir))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data line and list position, up to its longest list."""
    return export_ops.explode_items(lines_of(spark, data_dir))


def _rec(spark: SparkSession, data_dir: str) -> DataFrame:
    # Not staged: each builder parses only the fields that it reads.
    return export_ops.records(lines_of(spark, data_dir))


def build_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Region table built from the export."""
    return normalize.build_region(_rec(spark, data_dir))


def build_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Country table built from the export."""
    rec = _rec(spark, data_dir)
    return normalize.build_country(rec, normalize.build_region(rec))


def build_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Customer table built from the export."""
    rec = _rec(spark, data_dir)
    country = normalize.build_country(rec, normalize.build_region(rec))
    return normalize.build_customer(rec, country)


def build_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ProductCategory table built from the export."""
    return normalize.build_product_category(_rec(spark, data_dir))


def build_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Product table built from the export."""
    rec = _rec(spark, data_dir)
    return normalize.build_product(rec, normalize.build_product_category(rec))


def build_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The OrderDetail table built from the export."""
    lines = lines_of(spark, data_dir)
    return normalize.normalize_export(lines).order_detail


def key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural key to highest id for the five dimensions built from the export."""
    lines = lines_of(spark, data_dir)
    return normalize.key_map(normalize.normalize_export(lines))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot yield an order line, with the first reason; written as a table, then read."""
    path = table_path(output_dir(spark, "quarantine", data_dir), "quarantine_lines")
    with staging_scope(spark, "quarantine"):
        built = normalize.normalize_export(lines_of(spark, data_dir))
        quarantine.quarantine_lines(built.items).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of accepted lines that the order table drops, with the first reason; written as a table, then read."""
    path = table_path(output_dir(spark, "quarantine", data_dir), "quarantine_items")
    with staging_scope(spark, "quarantine"):
        built = normalize.normalize_export(lines_of(spark, data_dir))
        quarantine.quarantine_items(built.items).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines and dropped items per export file and reason."""
    return quarantine.quarantine_summary(normalize.normalize_export(lines_of(spark, data_dir)).items)


def export_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines counted by their number of fields."""
    return export_audit.export_field_profile(lines_of(spark, data_dir))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: header check, data lines and distinct line numbers."""
    return export_audit.export_file_summary(lines_of(spark, data_dir))


def duplicate_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record texts that occur on two or more data lines."""
    return export_audit.duplicate_export_lines(lines_of(spark, data_dir))


def export_top_names(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The names on the most export lines."""
    return export_audit.export_top_names(lines_of(spark, data_dir), k)


def country_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries the export lists under more than one region."""
    rec = _rec(spark, data_dir)
    region = normalize.build_region(rec)
    return export_audit.country_region_conflicts(normalize.build_country(rec, region), region)


def product_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose counting items carry more than one price."""
    rec = _rec(spark, data_dir)
    return export_audit.product_price_conflicts(rec, normalize.build_product_category(rec))


def category_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories the export describes in more than one way."""
    return export_audit.category_description_conflicts(_rec(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names of the export that differ only in case or Unicode form."""
    return customers.customer_name_variants(build_customer(spark, data_dir))


def export_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines read, customer lines, items kept and items dropped."""
    lines = lines_of(spark, data_dir)
    return quarantine.delivery_reconciliation(lines, normalize.normalize_export(lines))


def load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load, replacing the tables of the last one; one row count per written table."""
    return load.load_export(spark, lines_of(spark, data_dir), output_dir(spark, "load_export", data_dir))


def export_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, then sales per region from the written tables."""
    return load.load_and_report(
        spark, lines_of(spark, data_dir), output_dir(spark, "export_region_totals", data_dir),
        reports.region_totals,
    )


def export_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, then spend per customer name from the written tables."""
    return load.load_and_report(
        spark, lines_of(spark, data_dir), output_dir(spark, "export_customer_totals", data_dir),
        reports.customer_totals,
    )


def export_monthly_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, then months ranked by sales from the written tables."""
    return load.load_and_report(
        spark, lines_of(spark, data_dir), output_dir(spark, "export_monthly_sales_rank", data_dir),
        reports.monthly_sales_rank,
    )


def merge_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into the stored tables of the same folder; one row of counts per written table."""
    return merge.merge_export(
        spark, lines_of(spark, data_dir), read_store(spark, data_dir), output_dir(spark, "merge_export", data_dir)
    )


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored tables without copies and orphan order lines; one row of counts per written table."""
    return repair.repair_store(spark, read_store(spark, data_dir), output_dir(spark, "repair_store", data_dir))


def sales_at_item_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export's order lines with the price each was sold at, replacing the old table, and read it."""
    path = table_path(output_dir(spark, "sales_at_item_price", data_dir), "sales_at_item_price")
    with staging_scope(spark, "item-prices"):
        built = normalize.normalize_export(lines_of(spark, data_dir))
        item_prices.sales_at_item_price(built).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def update_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into the stored tables of the same folder and update the nine standard reports."""
    return update.update_reports(spark, lines_of(spark, data_dir), data_dir, output_dir(spark, "update_reports", data_dir))


def share_store(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Copy the stored tables without customers' names and addresses; the copied customers."""
    return share.share_store(spark, read_store(spark, data_dir), output_dir(spark, "share_store", data_dir), secret)


def order_detail_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tables of the folder by month and customer; lines, customers and products per month from there."""
    root = output_dir(spark, "order_detail_by_month", data_dir)
    clustered.cluster_store(spark, read_store(spark, data_dir), root)
    return clustered.lines_per_month(clustered.read_clustered(spark, root))


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine standard reports of the stored tables in ``data_dir``; one row count per report."""
    return load.refresh_reports(spark, data_dir, output_dir(spark, "refresh_reports", data_dir))
