"""Jobs that write tables: reruns replace them, streams go on, bad loads change nothing."""

from __future__ import annotations

import os

import pytest

from tallyspark.operators import adhoc, reports
from tallyspark.plans import export_jobs, load, stream_jobs
from tallyspark.sources.store import read_store, write_store
from tallyspark.streaming.versioned import latest_before


@pytest.fixture()
def output(spark, scratch_dir):
    spark.conf.set("tallyspark.output.dir", scratch_dir)
    yield scratch_dir
    spark.conf.unset("tallyspark.output.dir")


def folders(root):
    return sorted(os.path.relpath(os.path.join(d, x), root) for d, names, _ in os.walk(root) for x in names if x.endswith(".parquet"))


def test_reruns_replace_their_tables(spark, sf0001, output):
    jobs = (export_jobs.load_export, export_jobs.refresh_reports, export_jobs.quarantine_lines, export_jobs.quarantine_items)
    first = [sorted(map(tuple, job(spark, sf0001).collect())) for job in jobs]
    written = folders(output)
    assert len(written) == 8 + 9 + 2
    assert [sorted(map(tuple, job(spark, sf0001).collect())) for job in jobs] == first
    # A load keeps the six tables of the load before, and no more than those.
    both = folders(output)
    assert len(both) == len(written) + 6
    assert [sorted(map(tuple, job(spark, sf0001).collect())) for job in jobs] == first
    assert folders(output) == both


def test_streams_go_on_where_they_stopped(spark, sf0001, output):
    expected = sorted(map(tuple, reports.region_totals(read_store(spark, sf0001)).collect()))
    for _ in range(2):
        assert sorted(map(tuple, stream_jobs.stream_region_totals(spark, sf0001).collect())) == expected
    counts = sorted(map(tuple, stream_jobs.stream_export_files(spark, sf0001).collect()))
    assert sorted(map(tuple, stream_jobs.stream_export_files(spark, sf0001).collect())) == counts


def test_missing_earlier_totals_are_an_error(spark, scratch_dir):
    assert latest_before(spark, scratch_dir, 0) is None
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        latest_before(spark, scratch_dir, 3)


def test_failed_check_leaves_the_tables_as_they_were(spark, sf0001, output, monkeypatch):
    lines = export_jobs.lines_of(spark, sf0001)
    load.load_export(spark, lines, output)
    before = read_store(spark, output).order_detail.count()

    def broken(tables):
        raise ValueError("rule broken")

    monkeypatch.setattr(load, "assert_integrity", broken)
    with pytest.raises(ValueError, match="rule broken"):
        load.load_export(spark, lines.limit(50), output)
    assert read_store(spark, output).order_detail.count() == before


def test_load_that_dies_while_writing_leaves_the_tables_as_they_were(spark, sf0001, output, monkeypatch):
    lines = export_jobs.lines_of(spark, sf0001)
    rows = lambda: {n: sorted(map(tuple, df.collect())) for n, df in read_store(spark, output).frames().items()}
    load.load_export(spark, lines, output)
    before, write = rows(), load.write_table

    def dying(df, root, name):
        if name == "order_detail":
            raise OSError("storage gone")
        return write(df, root, name)

    monkeypatch.setattr(load, "write_table", dying)
    for _ in range(2):
        with pytest.raises(OSError, match="storage gone"):
            load.load_export(spark, lines.limit(50), output)
        assert rows() == before
    monkeypatch.setattr(load, "write_table", write)
    load.load_export(spark, lines.limit(50), output)
    assert 0 < len(rows()["order_detail"]) < len(before["order_detail"])
    with pytest.raises(ValueError, match="published"):
        write_store(read_store(spark, sf0001), output)


@pytest.mark.parametrize("query", [
    "SELECT*FROM product", "SELECT 'a;b' AS x", "-- a comment\nSELECT 1", "( SELECT 1)",
    "WITH t AS (SELECT 'update' AS x) SELECT * FROM t", "SELECT * FROM Customer LIMIT 5",
])
def test_any_query_runs(spark, sf0001, query):
    assert adhoc.run_sql(spark, read_store(spark, sf0001), query).count() > 0
