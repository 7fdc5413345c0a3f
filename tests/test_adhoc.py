"""Read-only SQL over the stored tables."""

from __future__ import annotations

import pytest

from tallyspark.operators.adhoc import NotAQueryError, run_sql
from tallyspark.sources.store import read_store


def test_query_runs_with_bound_value(spark, sf0001):
    t = read_store(spark, sf0001)
    df = run_sql(spark, t, "SELECT COUNT(*) AS n FROM sales_customer WHERE firstname = :f;", {"f": "Velmira"})
    assert df.collect()[0].n >= 1


@pytest.mark.parametrize("sql", [
    "DROP TABLE order_detail",
    "SELECT 1; DROP TABLE product",
    "INSERT INTO product SELECT * FROM product",
    "CREATE TABLE x AS SELECT 1",
    "FROM product INSERT INTO product SELECT *",
    "FROM product\nINSERT\tINTO product SELECT *",
    "WITH p AS (SELECT 1) INSERT INTO product SELECT * FROM p",
    "",
])
def test_commands_are_rejected(spark, sf0001, sql):
    with pytest.raises(NotAQueryError):
        run_sql(spark, read_store(spark, sf0001), sql)
