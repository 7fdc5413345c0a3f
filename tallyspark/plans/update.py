"""Take in a new export and bring the standard reports up to date.

All nine reports follow from sums per customer and order day.  These are kept
with the tables, and an update only adds to them: the new order lines, and the
difference that new prices make to lines of the products concerned.  The sums of
before the update lie beside the new ones, so that both states of the reports
come from the same passes over them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.values import amount
from tallyspark.model import ORDER_DETAIL, REGION, SalesTables
from tallyspark.operators.joins import join_reference
from tallyspark.operators.normalize import normalize_export, stage_records
from tallyspark.operators.reports import customer_quarterly_totals, longest_gaps, valued_lines
from tallyspark.plans.load import STANDARD_REPORTS, conform_built, write_quarantine, write_reports, write_tables
from tallyspark.plans.merge import check_added_links, last_used_ids, merge_tables
from tallyspark.sources.staging import stage, staging_scope
from tallyspark.sources.store import last_published, new_set, read_store, read_table, store_folder, table_path

DAILY = "daily_sums"
SUMS = {"amount": "decimal(38,4)", "rounded": "decimal(38,0)", "priced": "long", "lines": "long"}


def kept_sums(spark: SparkSession, root: str) -> DataFrame | None:
    """The sums per customer and day that belong to the tables in use under ``root``, if there are any."""
    try:
        sums = spark.read.parquet(table_path(store_folder(spark, root), DAILY))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    # A later load replaces the tables but not the sums, which then are of an older set.
    sums = sums.filter(F.col("number") == last_published(spark, root))
    return None if sums.isEmpty() else sums.select("customerid", "orderdate", *SUMS)


def _line_sums(t: SalesTables) -> DataFrame:
    """What each order line adds to the sums of its customer and day."""
    return valued_lines(t).select(
        "customerid", "orderdate", "amount", F.round("amount", 0).alias("rounded"),
        F.col("amount").isNotNull().cast("long").alias("priced"), F.lit(1).cast("long").alias("lines"),
    )


def _changes(before: SalesTables, after: SalesTables, last: int) -> DataFrame:
    """What to add to the sums of ``before``: order lines after ``last``, and new prices of earlier ones."""
    added = _line_sums(replace(after, order_detail=after.order_detail.filter(F.col("orderid") > last)))
    old, new = amount("old", "quantityordered"), amount("new", "quantityordered")
    prices = before.product.select("productid", F.col("productunitprice").alias("old")).join(
        after.product.select("productid", F.col("productunitprice").alias("new")), "productid"
    ).filter("old <> new")
    revalued = join_reference(before.order_detail, prices, "productid").select(
        "customerid", "orderdate", (new - old).alias("amount"), (F.round(new, 0) - F.round(old, 0)).alias("rounded"),
        F.lit(0).cast("long").alias("priced"), F.lit(0).cast("long").alias("lines"),
    )
    return added.unionByName(revalued)


def _added_up(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Sums of ``rows`` by ``keys``, now and, in columns with the prefix ``was_``, before the update."""
    return rows.groupBy(*keys).agg(*[
        F.sum(column).cast(kind).alias(column)
        for name, kind in SUMS.items() for column in (name, f"was_{name}") if column in rows.columns
    ])


def _state(sums: DataFrame, was: bool, *keys: str, having: str = "priced") -> DataFrame:
    """The rows of ``sums`` that there are now, or ``was`` there before the update."""
    prefix = "was_" if was else ""
    names = [name for name in SUMS if name in sums.columns]
    return sums.filter(F.col(prefix + having) > 0).select(*keys, *[F.col(prefix + name).alias(name) for name in names])


def _share_sums(before: SalesTables, after: SalesTables, daily: DataFrame) -> DataFrame:
    """Give both states what their reports share, from one pass over ``daily``; returns the sums per quarter."""
    year, quarter = F.year("orderdate").cast("bigint").alias("Year"), F.quarter("orderdate").alias("q")
    exact = daily.drop("rounded", "was_rounded", "lines", "was_lines")
    quarterly = stage(_added_up(exact, "customerid", year, quarter), "quarters")
    totals = stage(_added_up(quarterly, "customerid"), "totals")
    for t, was in ((before, True), (after, False)):
        t.daily = _state(daily, was, "customerid", "orderdate", having="lines")
        t.quarterly = _state(quarterly, was, "customerid", "Year", "q")
        t.totals = _state(totals, was, "customerid")
        t.gaps = stage(longest_gaps(t.daily.select("customerid", "orderdate", F.col("lines").alias("n"))), "gaps")
    return quarterly


def _quarterly_difference(quarterly: DataFrame, name: str) -> DataFrame:
    """``_difference`` of customer_quarterly_totals, whose rows of both states lie side by side."""
    shown = lambda column: F.round(column, 0).cast("double")
    now, then = F.col("priced") > 0, F.coalesce(F.col("was_priced") > 0, F.lit(False))
    same = now & then & shown("amount").eqNullSafe(shown("was_amount"))
    return quarterly.select(
        F.lit(name).alias("ReportName"), F.count_if(now).alias("RowCount"),
        F.count_if(now & ~same).alias("NewRows"), F.count_if(then & ~same).alias("GoneRows"),
    )


def _difference(now: DataFrame, then: DataFrame, name: str) -> DataFrame:
    """How many rows of a report are there now, are new and have gone; repeated rows count one by one."""
    signed = now.withColumn("_n", F.lit(1)).unionByName(then.withColumn("_n", F.lit(-1)))
    rows = signed.groupBy(*now.columns).agg(F.count_if(F.col("_n") > 0).alias("_now"), F.sum("_n").alias("_more"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return rows.agg(
        total("_now").alias("RowCount"), total(F.greatest("_more", F.lit(0))).alias("NewRows"),
        total(F.greatest(-F.col("_more"), F.lit(0))).alias("GoneRows"),
    ).select(F.lit(name).alias("ReportName"), "RowCount", "NewRows", "GoneRows")


def update_reports(spark: SparkSession, lines: DataFrame, store_dir: str, out_dir: str) -> DataFrame:
    """Merge the export ``lines`` into the tables of ``store_dir`` and update all standard reports.

    Tables, reports and sums are published together under ``out_dir``, which may
    be ``store_dir``; if the update fails, all earlier ones stay in use.  The
    reports lie beside the tables.  Returns ReportName, RowCount, NewRows and
    GoneRows, compared with the reports over the tables before.
    """
    with staging_scope(spark, "update"):
        before = read_store(spark, store_dir)
        kept = kept_sums(spark, store_dir)
        export, last = normalize_export(lines, stage_records(lines)), last_used_ids(before)
        merged, _ = merge_tables(before, conform_built(export), last)
        number = last_published(spark, out_dir)
        with new_set(spark, out_dir) as folder:
            write_tables(spark, merged, folder)
            write_quarantine(spark, export, out_dir)
            written = {name: read_table(spark, folder, name) for name in merged}
            after = SalesTables.from_frames(written, stored=written)
            check_added_links(after, last)
            earlier = _line_sums(before) if kept is None else kept
            earlier = earlier.select("*", *[F.col(name).alias(f"was_{name}") for name in SUMS])
            changes = _changes(before, after, last[ORDER_DETAIL])
            # Few lines share customer and day: adding them up before the shuffle would only fill memory.
            rows = earlier.unionByName(changes, allowMissingColumns=True).repartition("customerid", "orderdate")
            sums = _added_up(rows, "customerid", "orderdate")
            sums = sums.withColumn("number", F.lit(0 if number is None else number + 1).cast("long"))
            sums.write.mode("overwrite").parquet(table_path(folder, DAILY))
            quarterly = _share_sums(before, after, spark.read.parquet(table_path(folder, DAILY)))
            after.is_small(REGION)
            write_reports(spark, after, folder)
            now = {name: spark.read.parquet(table_path(folder, name)) for name in STANDARD_REPORTS}
            found = reduce(DataFrame.unionByName, [
                _quarterly_difference(quarterly, name) if report is customer_quarterly_totals
                else _difference(now[name], report(before), name) for name, report in STANDARD_REPORTS.items()
            ]).collect()
        export.release()
    return spark.createDataFrame(found, "ReportName string, RowCount long, NewRows long, GoneRows long")
