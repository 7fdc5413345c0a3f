"""Joins to a lookup table when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.model import BROADCAST_MAX_ROWS

# A key counts as frequent from one in so many rows on; so there are fewer such keys.
FREQUENT = 1000


def frequent_keys(counts: DataFrame, key: str, n: str, one_in: int = FREQUENT) -> list:
    """The keys on more than one in ``one_in`` rows, from ``counts`` with one row and its count ``n`` per key."""
    total = counts.agg(F.sum(n)).first()[0] or 0
    common = counts.filter((F.col(n) > total / one_in) & F.col(key).isNotNull())
    return [row[0] for row in common.select(key).collect()]


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", frequent: list | None = None) -> DataFrame:
    """``rows`` with the columns of ``lookup``, which has at most one row per ``key``.

    Rows with a frequent key, and those without a key, stay where they are and
    get their lookup row by broadcast; only the others are shuffled by key.  So
    no task gets all rows of a dominant key.  ``rows`` is read up to four times:
    pass stored rows.
    """
    if frequent is None:
        frequent = frequent_keys(rows.groupBy(key).agg(F.count("*").alias("_n")), key, "_n")
    stays = F.col(key).isNull() | F.col(key).isin(frequent)
    # Fewer than FREQUENT rows are broadcast.
    common = rows.filter(stays).join(F.broadcast(lookup.filter(F.col(key).isin(frequent))), key, how)
    return common.unionByName(rows.filter(~stays).join(lookup, key, how))


def join_reference(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """``rows`` with their row of ``lookup``: by broadcast if a count shows it small, else by ``join_lookup``."""
    if lookup.count() <= max_rows:
        return rows.join(F.broadcast(lookup), key, how)
    return join_lookup(rows, lookup, key, how)
