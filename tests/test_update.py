"""Updated reports, shared copies of the store and forecasts."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest

from tallyspark.model import ORDER_DETAIL, PRODUCT, SCHEMAS
from tallyspark.operators import forecast, reports
from tallyspark.plans import load, merge, share, update
from tallyspark.sources.store import read_store, store_folder, table_path
from tests.conftest import data_root


def report_rows(t):
    return {name: Counter(map(tuple, report(t).collect())) for name, report in load.STANDARD_REPORTS.items()}


def test_updated_reports_equal_full_ones(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.001", "export_lines.parquet"))
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    # The second update starts from the sums that the first one kept.
    parts = [(lines.filter(lines.file_name == files[0]), sf0001), (lines.filter(lines.file_name != files[0]), scratch_dir)]
    for part, source in parts:
        earlier = report_rows(read_store(spark, source))
        assert (update.kept_sums(spark, source) is None) == (source == sf0001)
        found = {r.ReportName: tuple(r)[1:] for r in update.update_reports(spark, part, source, scratch_dir).collect()}
        current = report_rows(read_store(spark, scratch_dir))
        folder = store_folder(spark, scratch_dir)
        for name, now in current.items():
            assert Counter(map(tuple, spark.read.parquet(table_path(folder, name)).collect())) == now, name
            assert found[name] == (now.total(), (now - earlier[name]).total(), (earlier[name] - now).total()), name
    # Another load makes the kept sums void.
    merge.merge_export(spark, lines.limit(0), read_store(spark, scratch_dir), scratch_dir)
    assert update.kept_sums(spark, scratch_dir) is None


def test_failed_update_changes_nothing(spark, sf0001, scratch_dir, monkeypatch):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.001", "export_lines.parquet"))
    update.update_reports(spark, lines.limit(0), sf0001, scratch_dir)
    folder, before = store_folder(spark, scratch_dir), report_rows(read_store(spark, scratch_dir))

    def dying(*args):
        raise OSError("storage gone")

    monkeypatch.setattr(update, "write_reports", dying)
    with pytest.raises(OSError, match="storage gone"):
        update.update_reports(spark, lines, scratch_dir, scratch_dir)
    assert store_folder(spark, scratch_dir) == folder
    assert report_rows(read_store(spark, scratch_dir)) == before


def test_shared_copy(spark, sf0001, scratch_dir):
    store = read_store(spark, sf0001)
    share.share_store(spark, store, scratch_dir, secret="made up for this test")
    copy = read_store(spark, scratch_dir)
    real, shown = (sorted(map(tuple, t.customer.collect())) for t in (store, copy))
    assert [(r[0], *r[4:]) for r in real] == [(r[0], *r[4:]) for r in shown]
    for text in (lambda r: f"{r[1]} {r[2]}", lambda r: r[3]):
        pairs = {(text(a), text(b)) for a, b in zip(real, shown, strict=True)}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert not {a for a, _ in pairs} & {b for _, b in pairs}
    assert all(all(r[1:4]) for r in shown)
    for report in (reports.region_totals, reports.customer_totals_by_id):
        keep = [c for c in report(store).columns if "Name" not in c]
        assert Counter(map(tuple, report(store).select(keep).collect())) == Counter(map(tuple, report(copy).select(keep).collect()))
    again = share.share_store(spark, store, scratch_dir, secret="made up for this test").collect()
    assert sorted(map(tuple, again)) == shown
    assert sorted(map(tuple, share.share_store(spark, store, scratch_dir).collect())) != shown


def test_forecast(spark, sf001):
    t = read_store(spark, sf001)
    found = forecast.product_demand_forecast(t).toPandas()
    lines = t.order_detail.toPandas()
    lines["month"] = lines["orderdate"].map(lambda d: d.replace(day=1))
    last = lines["month"].max()
    months = sorted(set(found["Month"]))
    assert len(months) == 6 and months[2] == last and len(found) == 6 * t.product.count()
    units = lines.groupby(["productid", "month"])["quantityordered"].sum()
    tested = found[found["Month"] <= last]
    assert tested["Actual"].tolist() == [units.get((p, m), 0) for p, m in zip(tested["ProductID"], tested["Month"], strict=True)]
    assert found[found["Month"] > last]["Actual"].isna().all() and found["Forecast"].notna().all()
    year_before = [units.get((p, m.replace(year=m.year - 1)), 0) for p, m in zip(tested["ProductID"], tested["Month"], strict=True)]
    error = (tested["Forecast"] - tested["Actual"]).abs().sum()
    assert error < abs(tested["Actual"] - year_before).sum() and error < tested["Actual"].abs().sum()

    # Later lines don't change the tested forecasts.
    late = t.order_detail.filter(t.order_detail.orderdate >= months[0])
    t.order_detail = t.order_detail.unionByName(late.withColumn("quantityordered", late.quantityordered * 50))
    again = forecast.product_demand_forecast(t).toPandas()
    keys = ["ProductID", "Month"]
    both = tested.merge(again, on=keys)
    assert (both["Forecast_x"] == both["Forecast_y"]).all() and (both["Actual_x"] != both["Actual_y"]).any()


def test_clear_values_of_a_forecast(spark, sf0001):
    # One made-up product that sells 10 units each month, and one that never sells.
    t = read_store(spark, sf0001)
    months = [datetime.date(2023 + m // 12, m % 12 + 1, 5) for m in range(15)]
    t.order_detail = spark.createDataFrame([(k, 1, 1, d, 10) for k, d in enumerate(months)], SCHEMAS[ORDER_DETAIL])
    t.product = spark.createDataFrame([(1, "Tea", None, 1), (2, "Jam", None, 1)], SCHEMAS[PRODUCT])
    found = forecast.product_demand_forecast(t).collect()
    assert {(r.ProductID, r.Forecast) for r in found} == {(1, 10.0), (2, 0.0)}
    t.order_detail = t.order_detail.limit(0)
    assert forecast.product_demand_forecast(t).count() == 0
