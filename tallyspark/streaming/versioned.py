"""Versioned Parquet tables written from ``foreachBatch``.

Each micro-batch writes a complete new version ``<root>/v=<batch id>``.  A
replayed batch (after a stop before its commit) has the same id and input, so
it overwrites its own version with the same rows: no loss and no double
counting.  Readers take the highest version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The version of the batch before ``batch_id``; None for the first batch.

    Batch ids run consecutively.  A missing version is an error: going on
    without it would lose all that earlier batches had counted.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/v={batch_id - 1}") if batch_id > 0 else None


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version, or None before the first one."""
    try:
        versions = spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = versions.agg(F.max("v")).first()[0]
    return versions.filter(F.col("v") == newest).drop("v")


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the version of ``batch_id``, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={batch_id}")
