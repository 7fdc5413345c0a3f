"""Command line: run the load, the refresh, one report or a SQL query.

    python -m tallyspark load    EXPORT STORE_DIR [--text]
    python -m tallyspark merge   EXPORT STORE_DIR [--text]
    python -m tallyspark update  EXPORT STORE_DIR [--text]
    python -m tallyspark repair  STORE_DIR
    python -m tallyspark share   STORE_DIR OUT_DIR
    python -m tallyspark cluster STORE_DIR OUT_DIR
    python -m tallyspark tables  STORE_DIR
    python -m tallyspark refresh STORE_DIR OUT_DIR
    python -m tallyspark report  NAME STORE_DIR [--name CUSTOMER] [--out PATH] [--show N]
    python -m tallyspark sql     STORE_DIR "SELECT ..."

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever spark-submit or the cluster
configuration sets.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyspark.model import TABLE_NAMES, SalesTables
from tallyspark.operators import adhoc, approx, companions, customers, forecast, integrity, misspellings, quality, reports
from tallyspark.plans.load import load_export, refresh_reports
from tallyspark.plans.merge import merge_export
from tallyspark.plans.repair import repair_store
from tallyspark.plans.share import share_store
from tallyspark.plans.update import update_reports
from tallyspark.session import configure
from tallyspark.sources.clustered import cluster_store, read_clustered
from tallyspark.sources.export import read_export_lines, read_export_text
from tallyspark.sources.staging import staging_scope
from tallyspark.sources.store import read_store, store_folder, table_path

# Operators over the stored tables that take only the tables.
STORE_OPERATORS = {
    name: getattr(module, name)
    for module, names in (
        (reports, (
            "customer_totals", "region_totals", "country_totals", "country_rank_in_region",
            "top_country_per_region", "customer_quarterly_totals", "top_customers_per_quarter",
            "monthly_sales_rank", "max_days_without_order", "product_totals", "category_totals",
            "yearly_region_totals", "country_month_totals", "top_products_per_category",
            "customer_first_last_order", "customer_order_gaps", "customer_running_spend",
            "region_quarter_change", "daily_sales", "monthly_sales_by_year",
            "customers_per_country", "customer_rank_in_country", "customer_totals_by_id",
            "customer_spend_by_category", "product_first_last_sale", "out_of_order_lines",
            "region_category_totals", "new_customers_per_month", "customer_reorder_interval",
        )),
        (quality, (
            "orphan_order_lines", "customers_without_orders", "namesake_customers",
            "dimension_name_duplicates", "duplicate_order_lines", "nonpositive_quantities",
        )),
        (customers, ("customer_cohort_retention", "customer_rfm_scores", "sales_wide_table")),
        (companions, ("product_companions",)),
        (forecast, ("product_demand_forecast",)),
        (misspellings, ("customer_misspellings",)),
        (integrity, ("check_integrity", "table_inventory")),
        (adhoc, ("customer_names", "preview_table", "top_customers", "top_priced_products")),
        (approx, (
            "approx_distinct_customers_per_country", "approx_line_total_quantiles",
            "approx_top_products",
        )),
    )
    for name in names
}


# Reports on one customer, looked up by full name.
CUSTOMER_REPORTS = {name: getattr(reports, name) for name in ("customer_order_history", "customer_total")}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="tallyspark")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load", help="normalize an export into the six stored tables")
    p.add_argument("export")
    p.add_argument("store_dir")
    p.add_argument("--text", action="store_true", help="the export is tab-separated text files")
    for name, purpose in (
        ("merge", "merge a new export into the six stored tables"),
        ("update", "merge a new export and bring the standard reports up to date"),
    ):
        p = sub.add_parser(name, help=purpose)
        p.add_argument("export")
        p.add_argument("store_dir")
        p.add_argument("--text", action="store_true", help="the export is tab-separated text files")
    p = sub.add_parser("share", help="copy the stored tables without customers' names and addresses")
    p.add_argument("store_dir")
    p.add_argument("out_dir")
    p = sub.add_parser("cluster", help="copy the stored tables by month and customer, for faster reports")
    p.add_argument("store_dir")
    p.add_argument("out_dir")
    p = sub.add_parser("repair", help="merge copies in the stored tables and set orphan order lines aside")
    p.add_argument("store_dir")
    p = sub.add_parser("tables", help="print where the tables in use are, for other tools")
    p.add_argument("store_dir")
    p = sub.add_parser("refresh", help="write the standard reports as tables")
    p.add_argument("store_dir")
    p.add_argument("out_dir")
    p = sub.add_parser("report", help="run one report over the stored tables")
    p.add_argument("name", choices=sorted({*STORE_OPERATORS, *CUSTOMER_REPORTS}))
    p.add_argument("store_dir")
    p.add_argument("--name", dest="customer", help="the customer's full name, for reports on one customer")
    p.add_argument("--out", help="write the result as Parquet here")
    p.add_argument("--show", type=int, default=20)
    p = sub.add_parser("sql", help="run one read-only query over the stored tables")
    p.add_argument("store_dir")
    p.add_argument("query")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"tallyspark-{args.command}").getOrCreate())
    reader = read_export_text if getattr(args, "text", False) else read_export_lines
    if args.command == "merge":
        merge_export(spark, reader(spark, args.export), read_store(spark, args.store_dir), args.store_dir).show()
    elif args.command == "update":
        update_reports(spark, reader(spark, args.export), args.store_dir, args.store_dir).show()
    elif args.command == "share":
        share_store(spark, read_store(spark, args.store_dir), args.out_dir).show()
    elif args.command == "cluster":
        print("buckets", cluster_store(spark, read_store(spark, args.store_dir), args.out_dir), sep="\t")
    elif args.command == "repair":
        repair_store(spark, read_store(spark, args.store_dir), args.store_dir).show()
    elif args.command == "tables":
        folder = store_folder(spark, args.store_dir)
        for name in TABLE_NAMES:
            print(name, table_path(folder, name), sep="\t")
    elif args.command == "load":
        with staging_scope(spark, "load-command"):
            load_export(spark, reader(spark, args.export), args.store_dir).show()
    elif args.command == "refresh":
        refresh_reports(spark, args.store_dir, args.out_dir).show()
    elif args.command == "report":
        tables: SalesTables = read_clustered(spark, args.store_dir)
        if args.name in CUSTOMER_REPORTS:
            if not args.customer:
                parser.error(f"{args.name} needs --name")
            result = CUSTOMER_REPORTS[args.name](tables, args.customer)
        else:
            result = STORE_OPERATORS[args.name](tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    else:
        adhoc.run_sql(spark, read_store(spark, args.store_dir), args.query).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
