"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` labelled documents that aren't held out.

    The choice follows a hash of the id, so it is the same on every run.  Rows
    without an id or a label are left out.
    """
    usable = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = chosen.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
    # ``rows`` bounds what is broadcast: 12 bytes each.
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
