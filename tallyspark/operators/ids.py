"""Gap-free ids in a given order, and natural-key lookups.

``assign_ids`` numbers rows 1..n in a total order without sending all rows to
one task: rows are range-partitioned and sorted on the order keys, each row
takes its position inside its partition, the placed rows are written to the
shared checkpoint folder (range bounds are sampled, so a recomputation could
otherwise move rows between partitions), and a small table of per-partition
row counts, one row per partition, gives each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.staging import keep, stage

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33
_RECORD_MASK = (1 << _RECORD_BITS) - 1


def assign_ids(df: DataFrame, order: list[Column | str], id_col: str) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n in ``order``.

    ``order`` must be total except between identical rows, which are numbered
    in an arbitrary order.  The rows are cut into ``spark.sql.shuffle.partitions``
    ranges, of which adaptive execution joins small ones, and placed in the
    shared checkpoint folder (``spark.checkpoint.dir``).
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = stage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rowpos", F.monotonically_increasing_id()),
        "ids",
    )
    placed = placed.withColumn("_part", F.shiftright("_rowpos", _RECORD_BITS)).withColumn(
        "_idx", F.col("_rowpos").bitwiseAND(F.lit(_RECORD_MASK))
    )
    # One row per partition: a bound set by the partition count, not by the
    # data, so one window and a broadcast are safe.  Kept in memory because
    # every use of the numbered table joins it.
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    table = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    table = keep(table)
    numbered = placed.join(F.broadcast(table), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_idx") + 1).cast("bigint")
    )
    return numbered.drop("_rowpos", "_part", "_idx", "_offset")


def count_before(counts: DataFrame, column: str, n: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``n`` over the rows with a smaller ``column``; nulls come first.

    ``counts`` has one row per value of ``column``, so that no range of values
    is heavier than others however often one of them occurs.
    """
    placed = stage(counts.repartitionByRange(column).withColumn("_part", F.spark_partition_id()), "counts")
    # One row per partition, as above.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.sum(n).alias("_n")).select("_part", F.sum("_n").over(earlier).alias("_offset"))
    inside = F.sum(n).over(Window.partitionBy("_part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1))
    total = F.coalesce("_offset", F.lit(0)) + F.coalesce(inside, F.lit(0))
    return placed.join(F.broadcast(offsets), "_part").select(*counts.columns, total.alias(name))


def key_lookup(df: DataFrame, key: Column | str, id_col: str, key_name: str = "key") -> DataFrame:
    """Natural key to id; a key on several rows maps to its highest id."""
    key = F.col(key) if isinstance(key, str) else key
    return df.groupBy(key.alias(key_name)).agg(F.max(id_col).alias(id_col))
