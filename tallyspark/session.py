"""Session settings and the shared staging folder.

``configure`` applies the settings the jobs are designed for: adaptive query
execution with partition coalescing and skew-join splitting, UTC dates, and
small batches for Python workers.
``staging_dir`` gives a fresh folder under the cluster's shared
``spark.checkpoint.dir`` for tables written to cut lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Texts can be long: by default 64 MB of them wait in each of several buffers per task.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings to ``spark``; returns it."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, or an error if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def staging_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder, unique to this run."""
    return f"{checkpoint_root(spark)}/tallyspark/{purpose}-{uuid.uuid4().hex}"
