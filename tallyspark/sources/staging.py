"""Intermediate tables written to the cluster's shared checkpoint folder.

Writing an intermediate result as Parquet cuts its lineage (a lost executor
never forces a recomputation from the raw input, and values fixed at write
time stay fixed) and lets every later read prune columns.

Jobs that finish with their own written output run inside ``staging_scope``:
their intermediate tables go to one new folder for the run, which is removed
when the job ends.  Nothing else is ever removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import staging_dir

_scope: ContextVar[str | None] = ContextVar("tallyspark_staging_scope", default=None)
_kept: ContextVar[list[DataFrame] | None] = ContextVar("tallyspark_kept", default=None)


def keep(df: DataFrame) -> DataFrame:
    """Cache ``df``; inside ``staging_scope`` it is unpersisted when the scope ends.

    Only for small, deterministic results: a lost cached block is recomputed.
    """
    cached = df.cache()
    kept = _kept.get()
    if kept is not None:
        kept.append(cached)
    return cached


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    scope = _scope.get()
    if scope:
        path = f"{scope}/{purpose}-{uuid.uuid4().hex}"
    else:
        path = staging_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staging_scope(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Stage into one new folder for this run and remove that folder afterwards.

    Results cached with ``keep`` during the scope are unpersisted first.
    """
    root = staging_dir(spark, purpose)
    token = _scope.set(root)
    kept_token = _kept.set([])
    try:
        yield root
    finally:
        for df in _kept.get() or []:
            df.unpersist()
        _kept.reset(kept_token)
        _scope.reset(token)
        _remove_own_folder(spark, root)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    # PySpark has no file-system call, so use Hadoop's, which knows every
    # storage the cluster can write to.  Only the run's own folder gets here.
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)
