"""Customers of one city whose names differ by one typing error."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyspark.functions.text import full_name
from tallyspark.model import SalesTables
from tallyspark.operators.components import connected_components
from tallyspark.sources.staging import stage


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form, then lower case; Spark has no function for the former."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).lower())


def _typing_keys(name: Column) -> Column:
    """Keys that two names share exactly if one typing error at most lies between them.

    * ``replaced``: the name without its character at ``at``.  Names that share
      it differ in that character only.
    * ``swapped``: the name with its characters at ``at`` and after in order.
    * ``whole``: the name itself, and the name without any one character.  Names
      that share it are alike only if one of them is ``whole`` itself.
    """
    at = F.sequence(F.lit(1), F.length(name))
    without = lambda i: F.concat(F.left(name, i - 1), F.substring(name, i + 1, F.length(name)))
    key = lambda kind, i, text, alike: F.struct(F.lit(kind).alias("kind"), i.alias("at"), text.alias("text"), F.lit(alike).alias("alike"))

    def in_order(i: Column) -> Column:
        pair = F.substring(name, i, F.lit(1)), F.substring(name, i + 1, F.lit(1))
        return F.concat(F.left(name, i - 1), F.least(*pair), F.greatest(*pair), F.substring(name, i + 2, F.length(name)))

    return F.concat(
        F.array(key("whole", F.lit(0), name, True)),
        F.transform(at, lambda i: key("whole", F.lit(0), without(i), False)),
        F.transform(at, lambda i: key("replaced", i, without(i), True)),
        F.transform(at, lambda i: key("swapped", i, in_order(i), True)),
    )


def near_others(spellings: DataFrame, place: list[str]) -> DataFrame:
    """The spellings that share themselves, or themselves less one character, with another one of their place.

    Alike names always do, most others don't.  Only hashes are compared here; one
    that two texts have in common merely keeps a spelling that isn't alike.
    """
    name = F.col("spelling")
    less = F.transform(
        F.sequence(F.lit(0), F.length(name)),
        lambda i: F.xxhash64(*place, F.when(i == 0, name).otherwise(F.concat(F.left(name, i - 1), F.substring(name, i + 1, F.length(name))))),
    )
    hashes = spellings.select("id", F.explode(F.array_distinct(less)).alias("hash"))
    same = Window.partitionBy("hash")
    near = hashes.withColumn("n", F.count("*").over(same)).filter("n > 1").select("id").distinct()
    return spellings.join(near, "id", "left_semi")


def customer_misspellings(t: SalesTables) -> DataFrame:
    """Names within one city that are linked by single typing errors, with the group's most frequent name.

    Names count as alike if they are equal but for case and Unicode form, or one
    becomes the other by adding, removing or replacing one character or
    swapping two neighbours; chains of alike names make one group.  Names that
    share a key are few, as each is the key with one character put in, so no two
    names are compared without need.
    """
    names = t.customer.groupBy("countryid", "city", full_name("firstname", "lastname").alias("name")).agg(F.count("*").alias("customers"))
    # Ids are fixed once written.
    names = stage(names.withColumn("spelling", _folded("name")), "names")
    place = ["countryid", "city"]
    spellings = stage(
        names.groupBy(*place, "spelling").agg(F.count("*").alias("names")).withColumn("id", F.monotonically_increasing_id()), "spellings"
    )
    near = stage(near_others(spellings, place), "near")
    keys = near.select(*place, "id", F.explode(_typing_keys(F.col("spelling"))).alias("key"))
    alike = keys.groupBy(*place, "key.kind", "key.at", "key.text").agg(
        F.collect_set("id").alias("ids"), F.max("key.alike").alias("alike")
    ).filter((F.size("ids") > 1) & F.col("alike"))
    links = alike.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "id")
    # Most spellings have one name and no links; they need no grouping.
    linked = spellings.join(groups, "id", "left").filter("component IS NOT NULL OR names > 1")
    linked = linked.select(*place, "spelling", F.coalesce("component", "id").alias("group"))
    grouped = stage(names.join(linked, [*place, "spelling"]), "grouped")
    totals = grouped.groupBy("group").agg(
        F.count("*").alias("names"), F.min(F.struct(-F.col("customers"), "name")).alias("main")
    ).filter("names > 1")
    return grouped.join(totals, "group").select(
        F.col("countryid").alias("CountryID"), F.col("city").alias("City"), F.col("name").alias("Name"),
        F.col("customers").alias("Customers"), F.col("names").alias("Names"), F.col("main.name").alias("MainName"),
    )
