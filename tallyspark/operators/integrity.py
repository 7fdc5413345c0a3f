"""Integrity checks and row counts for the six sales tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.model import FOREIGN_KEYS, PRIMARY_KEYS, SalesTables


# Primary keys that one task checks: as they rarely repeat, it holds nearly all of them.
KEYS_PER_TASK = 200_000


class IntegrityError(RuntimeError):
    """Raised when a gate finds constraint violations."""


def _key_and_null_violations(df: DataFrame, name: str, key: str) -> DataFrame:
    """Primary-key and not-null counts of one table from a single aggregation.

    Rows are grouped by key once; a group of a null key or of several rows
    counts all its rows against the key, and rows with any null column count
    against not-null.  Keys are dealt to tasks before they are grouped, since
    a task that groups what it reads would hold every key of a large file.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
    dealt = df.select(key, any_null.alias("any_null")).repartition(df.count() // KEYS_PER_TASK + 1, key)
    per_key = dealt.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("any_null").alias("nulls")
    )
    totals = per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("primary_key"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("not_null"),
    )
    return totals.select(
        F.lit(name).alias("TableName"),
        F.explode(F.array(
            F.struct(F.lit("primary_key").alias("Rule"), F.col("primary_key").alias("Violations")),
            F.struct(F.lit("not_null").alias("Rule"), F.col("not_null").alias("Violations")),
        )).alias("r"),
    ).select("TableName", "r.Rule", "r.Violations")


def check_integrity(t: SalesTables) -> DataFrame:
    """Violations per table and rule: primary key, not null and five foreign keys.

    Always 17 rows, zero counts included.  Foreign keys are checked on the
    distinct child values first, so each child table moves one row per key.
    """
    frames = t.frames()
    parts: list[DataFrame] = [
        _key_and_null_violations(df, name, PRIMARY_KEYS[name]) for name, df in frames.items()
    ]
    for child, column, parent in FOREIGN_KEYS:
        values = frames[child].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        parents = frames[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column))
        orphans = values.join(parents, column, "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("Violations")).select(
                F.lit(child).alias("TableName"), F.lit(f"fk_{column}").alias("Rule"), "Violations"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def assert_integrity(t: SalesTables) -> DataFrame:
    """Gate: return the counts, or raise if any rule is violated."""
    counts = check_integrity(t).cache()
    bad = counts.filter(F.col("Violations") > 0).collect()
    if bad:
        found = ", ".join(f"{r.TableName}.{r.Rule}={r.Violations}" for r in bad)
        raise IntegrityError(f"integrity violations: {found}")
    return counts


def table_inventory(t: SalesTables) -> DataFrame:
    """Each stored table's name and row count, by name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("RowCount")).select(F.lit(name).alias("TableName"), "RowCount")
        for name, df in t.frames().items()
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("TableName")
