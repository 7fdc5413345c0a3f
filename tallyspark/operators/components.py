"""Connected components of a link table by repeated contraction.

Each pass points every node at its smallest neighbour, follows the pointers
twice and replaces the links by those between the nodes pointed at.  A node
with very many links is no burden: its links are reduced to a minimum before
the shuffle.  Every pass is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``).

    The component is its smallest node.  Links to oneself, repeated links and
    nulls are ignored; without links the result is empty.
    """
    links = _different(links)
    links = stage(links, "links")
    nodes = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("b"))
        steps = nearest.select(
            F.col("a").alias("node"), F.least("a", "b").alias("next")
        )
        steps = stage(steps, "steps")
        jumps = steps.join(
            steps.select(F.col("node").alias("next"), F.col("next").alias("after")), "next", "left"
        ).select("node", F.coalesce("after", "next").alias("next"))
        jumps = stage(jumps, "jumps")
        if nodes is None:
            nodes = jumps.withColumnRenamed("next", "component")
        else:
            nodes = _moved(nodes, jumps, "component")
        nodes = stage(nodes, "components")
        links = stage(_different(_moved(_moved(links, jumps, "a"), jumps, "b")), "links")
    if nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes


def _different(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _moved(table: DataFrame, jumps: DataFrame, column: str) -> DataFrame:
    """``table`` with the nodes in ``column`` replaced by those they point at."""
    to = jumps.select(F.col("node").alias(column), F.col("next").alias("_next"))
    moved = table.join(to, column, "left")
    return moved.withColumn(column, F.coalesce("_next", column)).select(table.columns)
