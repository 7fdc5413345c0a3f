"""Products bought by the same customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.model import PRODUCT, SalesTables
from tallyspark.sources.staging import stage

# Products of one customer that meet all others in one task.
BASKET = 1000


def _similarity() -> Column:
    """Shared buyers by buyers of either product."""
    return F.col("shared") / (F.col("n") + F.col("other_n") - F.col("shared"))


def _best(pairs: DataFrame, buyers: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar partners of each product in ``pairs`` (a, b, shared)."""
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("q")), F.struct(F.col("b").alias("p"), F.col("a").alias("q"))))
    sided = pairs.select(both_ways.alias("s"), "shared").select("s.p", "s.q", "shared")
    sized = sided.join(buyers.withColumnRenamed("productid", "p"), "p").join(
        buyers.select(F.col("productid").alias("q"), F.col("n").alias("other_n")), "q"
    )
    ranked = sized.withColumn("similarity", _similarity())
    order = Window.partitionBy("p").orderBy(F.desc("similarity"), "q")
    return ranked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)


def product_companions(t: SalesTables, k: int = 5, basket: int = BASKET) -> DataFrame:
    """For each product, the ``k`` others whose buyers overlap most with its own.

    Customers with up to ``basket`` products are joined with themselves.  Those
    pairs alone give each product ``k`` partners with at least some similarity.
    It rules out most pairs of the few customers with more products, as two
    products can't be more alike than their numbers of buyers.  What such a
    customer bought is split, so that each part meets the rest in another task.
    """
    known = t.order_detail.join(t.side(PRODUCT, "productid"), "productid", "left_semi")
    bought = stage(known.select("customerid", "productid").distinct(), "bought")
    buyers = stage(bought.groupBy("productid").agg(F.count("*").alias("n")), "buyers")
    sizes = bought.groupBy("customerid").agg(F.count("*").alias("size"))
    large = stage(sizes.filter(F.col("size") > basket), "large-baskets")

    small = bought.join(large, "customerid", "left_anti")
    other = small.select("customerid", F.col("productid").alias("b"))
    met = small.withColumnRenamed("productid", "a").join(other, "customerid").filter("a < b")
    pairs = stage(met.groupBy("a", "b").agg(F.count("*").alias("shared")), "pairs")

    # The least similarity that can still count, 0 where a product has fewer partners so far.
    least = _best(pairs, buyers, k).groupBy("p").agg(F.min("similarity").alias("least"), F.count("*").alias("partners"))
    least = least.select(F.col("p").alias("productid"), F.when(F.col("partners") == k, F.col("least")).otherwise(0.0).alias("least"))
    bounded = stage(buyers.join(least, "productid", "left").fillna(0.0, ["least"]), "bounds")
    rows = bought.join(large, "customerid").join(bounded, "productid")
    parts = F.ceil(F.col("size") / basket).cast("int")
    side = lambda name: F.struct(F.col("productid").alias("id"), "n", "least").alias(name)
    left = rows.select("customerid", F.pmod(F.xxhash64("productid"), parts).cast("int").alias("part"), side("x"))
    right = rows.select("customerid", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), side("y"))
    possible = F.least("x.n", "y.n") / F.greatest("x.n", "y.n") >= F.least("x.least", "y.least")
    more = left.join(right, ["customerid", "part"]).filter((F.col("x.id") < F.col("y.id")) & possible)
    more = more.groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b")).agg(F.count("*").alias("shared"))

    shared = pairs.unionByName(more).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    return _best(shared, buyers, k).select(
        F.col("p").alias("ProductID"), F.col("place").cast("bigint").alias("CompanionRank"), F.col("q").alias("CompanionID"),
        F.col("shared").alias("SharedBuyers"), F.col("similarity").alias("Similarity"),
    )
