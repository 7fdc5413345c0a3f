"""Normalization of the export into the six sales tables.

Each builder tests its own fields, so one line can feed some tables and not
others.  Ids are gap-free and follow the orders below:

* Region: distinct non-empty regions of lines with 5+ fields, by name.
* Country: distinct (country, region) pairs of such lines whose region is
  known, by country then region; a country under two regions gets two rows.
* Customer: one row per line with 4+ fields, a name of 2+ tokens and a known
  country, by full name then file order; no de-duplication.
* ProductCategory: non-empty categories of lines with 8+ fields, by name,
  with the description of the last (line, position) in file order.
* Product: product names of lines with 9+ fields whose item has a known
  category and a valid price, by name; the last such item's price and
  category win together.
* OrderDetail: items of lines with 11+ fields and a known customer name, with
  a known product, a whole quantity and a real date, in file order and
  position.

Lookups by name take the highest id, so namesake customers and a country
under two regions resolve to their last-numbered row.

String order is code-point order, as Spark compares UTF-8 bytes.
"""

from __future__ import annotations

import contextvars
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.values import parse_date, parse_price, parse_quantity
from tallyspark.model import BROADCAST_MAX_ROWS, broadcast_if_small
from tallyspark.operators.export import records, zip_items
from tallyspark.operators.ids import assign_ids, key_lookup
from tallyspark.operators.joins import join_reference
from tallyspark.sources.staging import stage

FILE_ORDER = ("file_name", "line_no")


def build_region(rec: DataFrame) -> DataFrame:
    """Distinct non-empty regions of lines with 5+ fields, numbered by name."""
    regions = rec.filter((F.col("nf") >= 5) & (F.col("region") != "")).select(
        F.col("region").alias("Region")
    ).distinct()
    return assign_ids(regions, ["Region"], "RegionID").select("RegionID", "Region")


def build_country(rec: DataFrame, region: DataFrame) -> DataFrame:
    """Distinct (country, known region) pairs, numbered by country then region."""
    pairs = rec.filter((F.col("nf") >= 5) & (F.col("region") != "")).select(
        F.col("country").alias("Country"), F.col("region").alias("Region")
    ).distinct()
    known = pairs.join(broadcast_if_small(region.select("Region", "RegionID")), "Region")
    return assign_ids(known, ["Country", "Region"], "CountryID").select(
        "CountryID", "Country", "RegionID"
    )


def customer_lines(rec: DataFrame, country: DataFrame) -> DataFrame:
    """Lines with 4+ fields, a two-token name and a known country, with its id."""
    country_ids = broadcast_if_small(key_lookup(country, "Country", "CountryID", "country"))
    return rec.filter((F.col("nf") >= 4) & F.col("firstname").isNotNull()).join(country_ids, "country")


def build_customer(rec: DataFrame, country: DataFrame) -> DataFrame:
    """One row per line with 4+ fields, a two-token name and a known country, numbered by full name then file order."""
    rows = customer_lines(rec, country)
    rows = rows.select(
        "fullname", *FILE_ORDER,
        F.col("firstname").alias("FirstName"), F.col("lastname").alias("LastName"),
        F.col("address").alias("Address"), F.col("city").alias("City"), "CountryID",
    )
    return assign_ids(rows, ["fullname", *FILE_ORDER], "CustomerID").select(
        "CustomerID", "FirstName", "LastName", "Address", "City", "CountryID"
    )


def _last_places(items: DataFrame, *columns: str) -> DataFrame:
    """The different values of ``columns`` in each file, with ``last``, their last place in file order.

    Within a file a place is a whole number, which Spark keeps up to date in one
    row per value; places made of several columns would have it sort all items.
    """
    # The line's upper bits are apart, so that line and position always fit.
    line = F.col("line_no")
    found = items.groupBy(*columns, "file_name", F.shiftright(line, 32).alias("_high")).agg(
        F.max(F.shiftleft(line.bitwiseAND(F.lit((1 << 32) - 1)), 31).bitwiseOR(F.col("pos").cast("bigint"))).alias("_low")
    )
    return found.select(*columns, F.struct("file_name", "_high", "_low").alias("last"))


def category_pairs(rec: DataFrame) -> DataFrame:
    """The different (category, description) pairs of lines with 8+ fields and a non-empty category, each with its last place per file."""
    pairs = rec.filter(F.col("nf") >= 8).select(
        *FILE_ORDER,
        F.posexplode(zip_items("categories", "descriptions", names=["c", "d"])).alias("pos", "it"),
    )
    pairs = pairs.select(
        *FILE_ORDER, "pos",
        F.col("it.c").alias("ProductCategory"),
        F.col("it.d").alias("ProductCategoryDescription"),
    ).filter(F.col("ProductCategory") != "")
    return _last_places(pairs, "ProductCategory", "ProductCategoryDescription")


def build_product_category(rec: DataFrame) -> DataFrame:
    """Non-empty categories with the description of their last pair in file order, numbered by name."""
    latest = category_pairs(rec).groupBy("ProductCategory").agg(
        F.max_by("ProductCategoryDescription", "last").alias("ProductCategoryDescription")
    )
    return assign_ids(latest, ["ProductCategory"], "ProductCategoryID").select(
        "ProductCategoryID", "ProductCategory", "ProductCategoryDescription"
    )


def priced_items(rec: DataFrame, category: DataFrame) -> DataFrame:
    """The different items of lines with 9+ fields that have a known category and a valid price, each with its last place per file."""
    items = rec.filter(F.col("nf") >= 9).select(
        *FILE_ORDER,
        F.posexplode(zip_items("products", "categories", "prices", names=["n", "c", "p"])).alias("pos", "it"),
    )
    items = _last_places(
        items.select(*FILE_ORDER, "pos", F.col("it.n").alias("ProductName"), F.col("it.c").alias("c"), F.col("it.p").alias("p")),
        "ProductName", "c", "p",
    )
    categories = broadcast_if_small(
        category.select(F.col("ProductCategory").alias("c"), "ProductCategoryID")
    )
    return items.withColumn("ProductUnitPrice", parse_price(F.col("p"))).drop("p").filter(
        F.col("ProductUnitPrice").isNotNull()
    ).join(categories, "c")


def build_product(rec: DataFrame, category: DataFrame) -> DataFrame:
    """Product names with a known category and a valid price; the last such item wins; numbered by name."""
    latest = priced_items(rec, category).groupBy("ProductName").agg(
        F.max_by(F.struct("ProductUnitPrice", "ProductCategoryID"), "last").alias("v")
    )
    latest = latest.select("ProductName", "v.ProductUnitPrice", "v.ProductCategoryID")
    return assign_ids(latest, ["ProductName"], "ProductID").select(
        "ProductID", "ProductName", "ProductUnitPrice", "ProductCategoryID"
    )


def customer_ids(customer: DataFrame) -> DataFrame:
    """Full name to the highest CustomerID with that name."""
    return key_lookup(
        customer.select(F.concat("FirstName", F.lit(" "), "LastName").alias("n"), "CustomerID"),
        "n", "CustomerID", "fullname",
    )


# Order of items in the export: file order, then copy of the line, then position.
ITEM_ORDER = [*FILE_ORDER, "line_tag", "pos"]

def _no_item() -> F.Column:
    """One empty item, so a rejected line still yields one row."""
    return F.array(F.struct(
        F.lit(None).cast("string").alias("n"),
        F.lit(None).cast("string").alias("q"),
        F.lit(None).cast("string").alias("d"),
    ))


def checked_items(
    rec: DataFrame, customer: DataFrame, product: DataFrame,
    with_price: bool = False, broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Every data line's items with their ids and values, or the first reason to drop them.

    A rejected line gives one row with a null Position and its line Reason
    ('blank', 'short', 'one_token_name', 'unknown_customer').  An accepted
    line gives one row per position up to its longest of lists 5, 9 and 10;
    Reason is null for a kept item, else 'misaligned', 'unknown_product',
    'bad_quantity' or 'bad_date'.

    The name lookup has one row per distinct name.  It is broadcast when a
    count proves it small; otherwise lines are shuffled by name, but for those
    without a name and those of a dominant one, which stay where they are.
    ``with_price`` adds the item's own UnitPrice, null if it isn't valid.
    """
    own_price = ["prices"] if with_price else []
    lines = join_reference(
        rec.select(
            *FILE_ORDER, "line_tag", "blank", "nf", "ntokens", "fullname",
            "products", "quantities", "dates", *own_price,
        ),
        customer_ids(customer), "fullname", "left", broadcast_max_rows,
    )
    line_reason = (
        F.when(F.col("blank"), "blank")
        .when(F.col("nf") < 11, "short")
        .when(F.col("ntokens") < 2, "one_token_name")
        .when(F.col("CustomerID").isNull(), "unknown_customer")
    )
    lists = F.arrays_zip(
        F.col("products").alias("n"), F.col("quantities").alias("q"), F.col("dates").alias("d")
    )
    exploded = lines.select(
        *FILE_ORDER, "line_tag", "CustomerID", *own_price,
        line_reason.alias("line_reason"),
        F.least(F.size("products"), F.size("quantities"), F.size("dates")).alias("shortest"),
        F.posexplode(F.when(line_reason.isNull(), lists).otherwise(_no_item())).alias("pos", "it"),
    )
    products = broadcast_if_small(product.select(F.col("ProductName").alias("n"), "ProductID"))
    joined = exploded.select("*", F.col("it.n").alias("n")).join(products, "n", "left")
    quantity = parse_quantity(F.col("it.q"))
    day = parse_date(F.col("it.d"))
    item_reason = (
        F.when(F.col("pos") + 1 > F.col("shortest"), "misaligned")
        .when(F.col("ProductID").isNull(), "unknown_product")
        .when(quantity.isNull(), "bad_quantity")
        .when(day.isNull(), "bad_date")
    )
    return joined.select(
        *FILE_ORDER, "line_tag", "pos",
        F.when(F.col("line_reason").isNull(), (F.col("pos") + 1).cast("int")).alias("Position"),
        "CustomerID", "ProductID", day.alias("OrderDate"), quantity.alias("QuantityOrdered"),
        F.coalesce("line_reason", item_reason).alias("Reason"),
        *[parse_price(F.get(prices, F.col("pos"))).alias("UnitPrice") for prices in own_price],
    )


def number_orders(items: DataFrame) -> DataFrame:
    """The OrderDetail table: kept items numbered in file order, then position.

    Copies of a line are separate lines: all items of one copy come before
    the next copy's.
    """
    kept = items.filter(F.col("Reason").isNull())
    return assign_ids(kept, ITEM_ORDER, "OrderID").select(
        "OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered"
    )


def build_order_detail(rec: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Kept items of lines with a known customer, numbered in file order and position."""
    return number_orders(checked_items(rec, customer, product))


@dataclass
class NormalizedExport:
    """The six tables built from one export, with their builder names.

    The items are checked, and the orders numbered, when first asked for.
    """

    rec: DataFrame
    region: DataFrame
    country: DataFrame
    customer: DataFrame
    category: DataFrame
    product: DataFrame

    @cached_property
    def items(self) -> DataFrame:
        """Checked items, staged once for the order table and both quarantine lists."""
        return stage(checked_items(self.rec, self.customer, self.product), "items")

    @cached_property
    def order_detail(self) -> DataFrame:
        return number_orders(self.items)

    def release(self) -> None:
        """Drop the in-memory copies of the small numbered dimensions."""
        for df in (self.region, self.country, self.category, self.product):
            df.unpersist()

    def named(self) -> dict[str, DataFrame]:
        return {
            "Region": self.region,
            "Country": self.country,
            "Customer": self.customer,
            "ProductCategory": self.category,
            "Product": self.product,
            "OrderDetail": self.order_detail,
        }


def stage_records(lines: DataFrame) -> DataFrame:
    """Parse the export once into staged Parquet; the builders read only their columns."""
    return stage(records(lines), "records")


def _people(rec: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    region = build_region(rec)
    country = build_country(rec, region)
    return region, country, build_customer(rec, country)


def _goods(rec: DataFrame) -> tuple[DataFrame, DataFrame]:
    category = build_product_category(rec)
    return category, build_product(rec, category)


def normalize_export(lines: DataFrame, rec: DataFrame | None = None) -> NormalizedExport:
    """Build all six tables in dependency order from one parse of the export.

    Region, country and customer do not depend on category and product, so
    the two chains run their jobs at the same time.
    """
    rec = rec if rec is not None else stage_records(lines)
    with ThreadPoolExecutor(max_workers=2) as pool:
        people = pool.submit(inheritable_thread_target(rec.sparkSession)(contextvars.copy_context().run), _people, rec)
        goods = pool.submit(inheritable_thread_target(rec.sparkSession)(contextvars.copy_context().run), _goods, rec)
        region, country, customer = people.result()
        category, product = goods.result()
    return NormalizedExport(rec, region, country, customer, category, product)


def key_map(tables: NormalizedExport) -> DataFrame:
    """Natural key to id for the five dimensions; a repeated key maps to its highest id."""
    parts = [
        ("region", F.col("Region"), tables.region, "RegionID"),
        ("country", F.col("Country"), tables.country, "CountryID"),
        ("customer", F.concat("FirstName", F.lit(" "), "LastName"), tables.customer, "CustomerID"),
        ("category", F.col("ProductCategory"), tables.category, "ProductCategoryID"),
        ("product", F.col("ProductName"), tables.product, "ProductID"),
    ]
    out = None
    for dim, key, df, id_col in parts:
        one = df.groupBy(key.alias("NaturalKey")).agg(F.max(id_col).alias("ID")).select(
            F.lit(dim).alias("Dimension"), "NaturalKey", "ID"
        )
        out = one if out is None else out.unionByName(one)
    return out
