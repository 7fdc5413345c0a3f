"""Parquet storage of the six sales tables.

Each table is a Parquet folder ``<root>/<table>.parquet``.  Reads use the
declared schemas, so a drifted file fails loudly instead of changing types.

Tables that a load replaces together form a set, ``<root>/set=0`` or
``<root>/set=1``.  A new set is written beside the one in use, and one row
appended to ``<root>/published`` makes readers change over, so they see all of a
load or nothing of it.  The set before stays until the next load overwrites it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.model import SCHEMAS, TABLE_NAMES, SalesTables, conform


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def last_published(spark: SparkSession, root: str) -> int | None:
    """The number of the last published set under ``root``, None if there is none."""
    try:
        published = spark.read.schema("number long").parquet(f"{root.rstrip('/')}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return published.agg(F.max("number")).first()[0]


def _set_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/set={number % 2}"


@contextmanager
def new_set(spark: SparkSession, root: str) -> Iterator[str]:
    """A folder for a new set of tables, published when the block ends without an error."""
    last = last_published(spark, root)
    number = 0 if last is None else last + 1
    yield _set_path(root, number)
    spark.range(number, number + 1, numPartitions=1).toDF("number").write.mode("append").parquet(
        f"{root.rstrip('/')}/published"
    )


def store_folder(spark: SparkSession, root: str) -> str:
    """The folder of the tables in use under ``root``: the last published set, or ``root`` itself."""
    last = last_published(spark, root)
    return root if last is None else _set_path(root, last)


def read_store(spark: SparkSession, root: str, **kwargs) -> SalesTables:
    """Open the six stored tables under ``root``: the last published set, or else the tables right there."""
    folder = store_folder(spark, root)
    frames = {name: read_table(spark, folder, name) for name in TABLE_NAMES}
    return SalesTables.from_frames(frames, stored=frames, **kwargs)


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Replace one stored table with ``df``; a rerun writes the same files."""
    path = table_path(root, name)
    conform(df, name).write.mode("overwrite").parquet(path)
    return path


def write_store(tables: SalesTables, root: str) -> dict[str, str]:
    """Replace the six tables right under ``root``; returns the written paths by table name.

    A ``root`` with published sets is refused, as readers would not see these tables.
    """
    frames = tables.frames()
    if last_published(next(iter(frames.values())).sparkSession, root) is not None:
        raise ValueError(f"{root} holds published sets of tables; write to another folder")
    return {name: write_table(df, root, name) for name, df in frames.items()}
