"""The command line runs reports, SQL and the load in the current session."""

from __future__ import annotations

import os

import pytest

from tallyspark.__main__ import main
from tallyspark.model import TABLE_NAMES
from tallyspark.sources.store import read_store
from tests.conftest import data_root


def test_report_to_parquet(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "rt")
    assert main(["report", "region_totals", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_clustered_copy(spark, sf0001, scratch_dir, capsys):
    assert main(["cluster", sf0001, scratch_dir]) == 0
    assert capsys.readouterr().out == "buckets\t1\n"
    shown = []
    for store in (sf0001, scratch_dir):
        assert main(["report", "region_totals", store]) == 0
        shown.append(capsys.readouterr().out)
    assert shown[0] == shown[1]


def test_sql_and_load(spark, sf0001, scratch_dir, capsys):
    assert main(["sql", sf0001, "SELECT COUNT(*) AS n FROM product"]) == 0
    export = os.path.join(data_root(), "sf0.001", "export_lines.parquet")
    assert main(["load", export, scratch_dir]) == 0
    capsys.readouterr()
    assert main(["tables", scratch_dir]) == 0
    paths = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert list(paths) == list(TABLE_NAMES)
    assert spark.read.parquet(paths["order_detail"]).count() == read_store(spark, scratch_dir).order_detail.count() > 0


@pytest.mark.parametrize("name", ["customer_cohort_retention", "customer_rfm_scores", "sales_wide_table"])
def test_customer_reports(spark, sf0001, name, capsys):
    assert main(["report", name, sf0001, "--show", "3"]) == 0
    assert "only showing top 3 rows" in capsys.readouterr().out
