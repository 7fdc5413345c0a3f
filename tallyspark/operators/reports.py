"""Sales reports over the six stored tables.

``amount`` is productunitprice times quantityordered, computed exactly in
decimal; totals are summed in decimal, rounded half away from zero and only
then shown as doubles.  Joins are inner joins on ids, so order lines whose
customer, product, country or region is missing are left out.

Scale notes.  Order lines are aggregated to the grain a report needs (per
customer, per product, per day) before they meet the customer dimension, so a
customer that owns a large share of all lines is combined map-side instead of
landing in one shuffle partition, and the join to customers moves one row per
customer instead of one per line.  Product, country, region and category are
broadcast only after a count proves them small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyspark.functions.text import full_name
from tallyspark.functions.values import amount, money
from tallyspark.model import CATEGORY, COUNTRY, CUSTOMER, PRODUCT, REGION, SalesTables

DEFAULT_CUSTOMER = "Velmira Oskaru-Dent"


def priced_lines(t: SalesTables, *product_columns: str) -> DataFrame:
    """Order lines joined to their product, with the exact ``amount``."""
    product = t.side(PRODUCT, "productid", "productunitprice", *product_columns)
    return t.order_detail.join(product, "productid").withColumn(
        "amount", amount("productunitprice", "quantityordered")
    )


def valued_lines(t: SalesTables) -> DataFrame:
    """All order lines with their exact ``amount``, null for those without a product."""
    product = t.side(PRODUCT, "productid", "productunitprice")
    return t.order_detail.join(product, "productid", "left").withColumn(
        "amount", amount("productunitprice", "quantityordered")
    )


def daily_cube(t: SalesTables) -> DataFrame:
    """Per customer and order day: the aggregate several reports can share.

    ``amount`` is the exact sum over lines with a product, ``rounded`` the sum
    of those line amounts each rounded to whole units, ``priced`` their count
    and ``lines`` the count of all lines, orphan products included.  Sums and
    counts are additive, so every coarser grain (customer, quarter, month)
    follows exactly; a refresh computes it once and reads it many times.
    """
    return valued_lines(t).groupBy("customerid", "orderdate").agg(
        F.sum("amount").alias("amount"),
        F.sum(F.round("amount", 0)).alias("rounded"),
        F.count("amount").alias("priced"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_by_customer(t: SalesTables, *keys: Column | str, lines: bool = False) -> DataFrame:
    """Exact sales per customer id and extra keys: ``customerid, *keys, amount``.

    Keys are columns or expressions of the order line (``orderdate`` and the
    like).  Reads the shared aggregates when the tables carry them.
    """
    if t.totals is not None and not keys and not lines:
        return t.totals
    if t.daily is not None:
        aggs = [F.sum("amount").alias("amount")]
        if lines:
            aggs.append(F.sum("priced").alias("lines"))
        return t.daily.filter(F.col("priced") > 0).groupBy("customerid", *keys).agg(*aggs)
    aggs = [F.sum("amount").alias("amount")]
    if lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return priced_lines(t).groupBy("customerid", *keys).agg(*aggs)


def with_geography(t: SalesTables, per_customer: DataFrame, region: bool = True) -> DataFrame:
    """Attach each customer's country name (and region name) to per-customer rows."""
    out = per_customer.join(t.customer.select("customerid", "countryid"), "customerid").join(
        t.side(COUNTRY, "countryid", "country", "regionid"), "countryid"
    )
    if region:
        out = out.join(t.side(REGION, "regionid", "region"), "regionid")
    return out


def with_name(t: SalesTables, per_customer: DataFrame) -> DataFrame:
    """Attach ``Name`` (first name, a space, last name) to per-customer rows."""
    names = t.customer.select("customerid", full_name("firstname", "lastname").alias("Name"))
    return per_customer.join(names, "customerid")


def name_equals(name: str) -> Column:
    """``firstname + ' ' + lastname == name`` as equalities the Parquet reader can use.

    The full name equals ``name`` exactly when, at some space of ``name``, the
    first name is the text before it and the last name the text after it.
    """
    splits = [
        (F.col("firstname") == F.lit(name[:i])) & (F.col("lastname") == F.lit(name[i + 1:]))
        for i, ch in enumerate(name) if ch == " "
    ]
    if not splits:
        return F.lit(False)
    cond = splits[0]
    for more in splits[1:]:
        cond = cond | more
    return cond


def _customers_named(t: SalesTables, name: str) -> DataFrame:
    """Customer ids whose full name equals ``name`` exactly, bound as a literal."""
    matches = t.customer.filter(name_equals(name)).select(
        "customerid", full_name("firstname", "lastname").alias("Name")
    )
    if t.is_small(CUSTOMER):
        return F.broadcast(matches)
    # The name filter usually leaves a handful of rows; prove it before broadcasting.
    return matches if matches.count() > t.broadcast_max_rows else F.broadcast(matches)


def customer_order_history(t: SalesTables, name: str = DEFAULT_CUSTOMER) -> DataFrame:
    """Every order line of the customers named ``name``, with its line total."""
    lines = t.order_detail.join(_customers_named(t, name), "customerid").join(
        t.side(PRODUCT, "productid", "productname", "productunitprice"), "productid"
    )
    return lines.select(
        "Name",
        F.col("productname").alias("ProductName"),
        F.col("orderdate").alias("OrderDate"),
        F.col("productunitprice").cast("double").alias("ProductUnitPrice"),
        F.col("quantityordered").alias("QuantityOrdered"),
        money(amount("productunitprice", "quantityordered"), 2).alias("Total"),
    )


def customer_total(t: SalesTables, name: str = DEFAULT_CUSTOMER) -> DataFrame:
    """Total spend of the customers named ``name``; no row when they have no lines."""
    lines = t.order_detail.join(_customers_named(t, name), "customerid").join(
        t.side(PRODUCT, "productid", "productunitprice"), "productid"
    )
    return lines.groupBy("Name").agg(
        money(F.sum(amount("productunitprice", "quantityordered")), 2).alias("Total")
    )


def customer_totals(t: SalesTables) -> DataFrame:
    """Spend per full name (namesakes merge), largest first."""
    per_name = with_name(t, sales_by_customer(t)).groupBy("Name").agg(
        money(F.sum("amount"), 2).alias("Total")
    )
    return per_name.orderBy(F.desc("Total"), "Name")


def region_totals(t: SalesTables) -> DataFrame:
    """Sales per region name through customer, country and region, largest first."""
    out = with_geography(t, sales_by_customer(t)).groupBy("region").agg(
        money(F.sum("amount"), 2).alias("Total")
    )
    return out.select(F.col("region").alias("Region"), "Total").orderBy(F.desc("Total"), "Region")


def country_totals(t: SalesTables) -> DataFrame:
    """Sales per country name rounded to whole units, largest first."""
    out = with_geography(t, sales_by_customer(t), region=False).groupBy("country").agg(
        money(F.sum("amount"), 0).alias("Total")
    )
    return out.select(F.col("country").alias("Country"), "Total").orderBy(
        F.desc("Total"), "Country"
    )


def _country_ranks(t: SalesTables) -> DataFrame:
    sums = with_geography(t, sales_by_customer(t)).groupBy("region", "country").agg(
        F.sum("amount").alias("amount")
    )
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.desc("amount")))
    return sums.select(
        F.col("region").alias("Region"),
        F.col("country").alias("Country"),
        money("amount", 0).alias("CountryTotal"),
        rank.cast("bigint").alias("TotalRank"),
    )


def country_rank_in_region(t: SalesTables) -> DataFrame:
    """Countries ranked within their region on the unrounded sum."""
    return _country_ranks(t).orderBy("Region", "TotalRank", "Country")


def top_country_per_region(t: SalesTables) -> DataFrame:
    """The rank-1 countries of each region, keeping ties."""
    return (
        _country_ranks(t)
        .filter(F.col("TotalRank") == 1)
        .withColumnRenamed("TotalRank", "CountryRegionalRank")
        .orderBy("Region", "Country")
    )


def _quarterly(t: SalesTables) -> DataFrame:
    # Grouped by the quarter number; the 'Q1'..'Q4' label is made per group.
    year = F.year("orderdate").cast("bigint").alias("Year")
    quarter = F.quarter("orderdate").alias("q")
    sums = sales_by_customer(t, year, quarter) if t.quarterly is None else t.quarterly
    return sums.select(
        F.concat(F.lit("Q"), F.col("q").cast("string")).alias("Quarter"), "Year",
        F.col("customerid").alias("CustomerID"), F.round("amount", 0).alias("rounded"),
    )


def customer_quarterly_totals(t: SalesTables) -> DataFrame:
    """Sales per calendar quarter, year and customer id, rounded to whole units."""
    return _quarterly(t).select(
        "Quarter", "Year", "CustomerID", F.col("rounded").cast("double").alias("Total")
    ).orderBy("Year", "Quarter", "CustomerID")


def top_customers_per_quarter(t: SalesTables, k: int = 5) -> DataFrame:
    """The ``k`` best customers of each year and quarter on rounded totals, ties kept.

    The rank filter lets Spark cut each group to its top rows before the
    shuffle, so a quarter with many customers never gathers in one task.
    """
    rank = F.rank().over(Window.partitionBy("Year", "Quarter").orderBy(F.desc("rounded")))
    ranked = _quarterly(t).withColumn("CustomerRank", rank).filter(F.col("CustomerRank") <= k)
    return ranked.select(
        "Quarter", "Year", "CustomerID", F.col("rounded").cast("double").alias("Total"),
        F.col("CustomerRank").cast("bigint").alias("CustomerRank"),
    ).orderBy("Year", "Quarter", "CustomerRank", "CustomerID")


def _month_name(month: Column) -> Column:
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def monthly_sales_rank(t: SalesTables) -> DataFrame:
    """Sales per month name with all years pooled, each line rounded before summing."""
    if t.daily is not None:
        sums = t.daily.filter(F.col("priced") > 0).groupBy(F.month("orderdate").alias("m")).agg(
            F.sum("rounded").alias("total")
        )
    else:
        sums = priced_lines(t).groupBy(F.month("orderdate").alias("m")).agg(
            F.sum(F.round("amount", 0)).alias("total")
        )
    # At most twelve rows, so the unpartitioned rank runs on a bounded input.
    rank = F.rank().over(Window.orderBy(F.desc("total")))
    return sums.select(
        _month_name(F.col("m")).alias("Month"),
        F.col("total").cast("double").alias("Total"),
        rank.cast("bigint").alias("TotalRank"),
    )


def _order_days(t: SalesTables) -> DataFrame:
    """One row per (customerid, orderdate) with the number of lines that day."""
    if t.daily is not None:
        return t.daily.select("customerid", "orderdate", F.col("lines").alias("n"))
    return t.order_detail.groupBy("customerid", "orderdate").agg(F.count(F.lit(1)).alias("n"))


def longest_gaps(days: DataFrame) -> DataFrame:
    """``(customerid, orderdate, prev, gap, copies)``: each customer's longest gap and how often it occurs.

    ``days`` has one row per customer and order day with its ``n`` lines.
    Customers with a single line have no gap and no row.
    """
    by_day = Window.partitionBy("customerid").orderBy("orderdate")
    gaps = days.withColumn("prev", F.lag("orderdate").over(by_day)).withColumn(
        "gap", F.datediff("orderdate", "prev").cast("bigint")
    )
    # The longest gap at its earliest day; a customer's first day has no gap and
    # comes last, a missing day before all others.  Rows are in order already, so
    # taking the greatest needs no second sort.
    earliest = -F.coalesce(F.unix_date("orderdate").cast("bigint"), F.lit(-(1 << 40)))
    best = gaps.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("days"),
        F.max_by(F.struct("orderdate", "prev", "gap", "n"), F.struct("gap", earliest)).alias("best"),
    ).select("customerid", "days", "best.*")
    several_days = F.col("days") >= 2
    copies = F.when(several_days, F.lit(1)).otherwise(F.col("n") - 1)
    return best.filter(copies >= 1).select(
        "customerid", "orderdate",
        F.when(several_days, F.col("prev")).otherwise(F.col("orderdate")).alias("prev"),
        F.when(several_days, F.col("gap")).otherwise(F.lit(0)).cast("bigint").alias("gap"),
        copies.cast("bigint").alias("copies"),
    )


def max_days_without_order(t: SalesTables) -> DataFrame:
    """Each customer's longest gap between consecutive order lines.

    Lines are first collapsed to distinct order days per customer, which bounds
    every window partition by the calendar span rather than by the customer's
    line count.  With two or more distinct days the longest gap is positive and
    falls on the first line of one day: one row, the earliest such day.  With a
    single day and n lines, the n-1 later lines each have gap 0.
    """
    result = (longest_gaps(_order_days(t)) if t.gaps is None else t.gaps).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    ).drop("_copy", "copies")
    people = t.customer.select("customerid", "firstname", "lastname", "countryid").join(
        t.side(COUNTRY, "countryid", "country"), "countryid"
    )
    return result.join(people, "customerid").select(
        F.col("customerid").alias("CustomerID"),
        F.col("firstname").alias("FirstName"),
        F.col("lastname").alias("LastName"),
        F.col("country").alias("Country"),
        F.col("orderdate").alias("OrderDate"),
        F.col("prev").alias("PreviousOrderDate"),
        F.col("gap").alias("MaxDaysWithoutOrder"),
    ).orderBy(F.desc("MaxDaysWithoutOrder"), F.desc("CustomerID"))


# ---------------------------------------------------------------------------
# Further sales reports over the same tables.


def _units_by_product(t: SalesTables) -> DataFrame:
    """Units and lines per product id; price times units is the exact product total."""
    return t.order_detail.groupBy("productid").agg(
        F.sum("quantityordered").alias("units"), F.count(F.lit(1)).alias("lines")
    )


def product_totals(t: SalesTables) -> DataFrame:
    """Units, lines and sales per product row with order lines."""
    product = t.side(PRODUCT, "productid", "productname", "productunitprice")
    out = _units_by_product(t).join(product, "productid")
    return out.select(
        F.col("productid").alias("ProductID"),
        F.col("productname").alias("ProductName"),
        F.col("units").cast("bigint").alias("Units"),
        F.col("lines").alias("Lines"),
        money(amount("productunitprice", "units"), 2).alias("Total"),
    )


def category_totals(t: SalesTables) -> DataFrame:
    """Sales per category name, largest first."""
    product = t.side(PRODUCT, "productid", "productunitprice", "productcategoryid")
    per_product = _units_by_product(t).join(product, "productid").withColumn(
        "amount", amount("productunitprice", "units")
    )
    out = per_product.join(
        t.side(CATEGORY, "productcategoryid", "productcategory"), "productcategoryid"
    ).groupBy("productcategory").agg(money(F.sum("amount"), 2).alias("Total"))
    return out.select(F.col("productcategory").alias("ProductCategory"), "Total").orderBy(
        F.desc("Total"), "ProductCategory"
    )


def yearly_region_totals(t: SalesTables) -> DataFrame:
    """Sales per region name and calendar year."""
    year = F.year("orderdate").cast("bigint").alias("Year")
    out = with_geography(t, sales_by_customer(t, year)).groupBy("region", "Year").agg(
        money(F.sum("amount"), 2).alias("Total")
    )
    return out.select(F.col("region").alias("Region"), "Year", "Total")


def country_month_totals(t: SalesTables) -> DataFrame:
    """Sales and lines per country name, year and month."""
    year = F.year("orderdate").cast("bigint").alias("Year")
    month = F.month("orderdate").cast("bigint").alias("Month")
    per = sales_by_customer(t, year, month, lines=True)
    out = with_geography(t, per, region=False).groupBy("country", "Year", "Month").agg(
        F.sum("lines").alias("Lines"), money(F.sum("amount"), 2).alias("Total")
    )
    return out.select(F.col("country").alias("Country"), "Year", "Month", "Lines", "Total")


def top_products_per_category(t: SalesTables, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each category row, ties kept."""
    product = t.side(PRODUCT, "productid", "productname", "productunitprice", "productcategoryid")
    per_product = _units_by_product(t).join(product, "productid").withColumn(
        "amount", amount("productunitprice", "units")
    )
    rank = F.rank().over(Window.partitionBy("productcategoryid").orderBy(F.desc("amount")))
    ranked = per_product.withColumn("ProductRank", rank).filter(F.col("ProductRank") <= k)
    out = ranked.join(
        t.side(CATEGORY, "productcategoryid", "productcategory"), "productcategoryid"
    )
    return out.select(
        F.col("productcategory").alias("ProductCategory"),
        F.col("productid").alias("ProductID"),
        F.col("productname").alias("ProductName"),
        money("amount", 2).alias("Total"),
        F.col("ProductRank").cast("bigint").alias("ProductRank"),
    )


def customer_first_last_order(t: SalesTables) -> DataFrame:
    """First and last order date, lines and distinct order days per customer id."""
    return _order_days(t).groupBy("customerid").agg(
        F.min("orderdate").alias("FirstOrderDate"),
        F.max("orderdate").alias("LastOrderDate"),
        F.sum("n").cast("bigint").alias("Lines"),
        F.count(F.lit(1)).alias("OrderDays"),
    )


def customer_order_gaps(t: SalesTables) -> DataFrame:
    """Every gap between a customer's consecutive distinct order dates."""
    w = Window.partitionBy("customerid").orderBy("orderdate")
    days = t.order_detail.select("customerid", "orderdate").distinct()
    return (
        days.withColumn("PreviousOrderDate", F.lag("orderdate").over(w))
        .filter(F.col("PreviousOrderDate").isNotNull())
        .select(
            "customerid",
            F.col("orderdate").alias("OrderDate"),
            "PreviousOrderDate",
            F.datediff("orderdate", "PreviousOrderDate").cast("bigint").alias("Days"),
        )
    )


def customer_running_spend(t: SalesTables) -> DataFrame:
    """Each customer's spend per order day and cumulative spend to date."""
    per_day = sales_by_customer(t, "orderdate")
    w = Window.partitionBy("customerid").orderBy("orderdate").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.select(
        "customerid", "orderdate",
        money("amount", 2).alias("DaySpend"),
        money(F.sum("amount").over(w), 2).alias("RunningSpend"),
    )


def region_quarter_change(t: SalesTables) -> DataFrame:
    """Sales per region and quarter beside the previous calendar quarter's sales."""
    year = F.year("orderdate").cast("bigint").alias("Year")
    quarter = F.quarter("orderdate").cast("bigint").alias("Quarter")
    per = with_geography(t, sales_by_customer(t, year, quarter)).groupBy(
        "region", "Year", "Quarter"
    ).agg(F.sum("amount").alias("amount"))
    per = per.withColumn("q", F.col("Year") * 4 + F.col("Quarter") - 1)
    previous = per.select(
        "region", (F.col("q") + 1).alias("q"), F.col("amount").alias("previous")
    )
    out = per.join(previous, ["region", "q"], "left")
    return out.select(
        F.col("region").alias("Region"), "Year", "Quarter",
        money("amount", 2).alias("Total"),
        money("previous", 2).alias("PreviousTotal"),
        money(F.col("amount") - F.col("previous"), 2).alias("Change"),
    )


def daily_sales(t: SalesTables) -> DataFrame:
    """Lines, units and sales per order day."""
    return priced_lines(t).groupBy("orderdate").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("quantityordered").cast("bigint").alias("Units"),
        money(F.sum("amount"), 2).alias("Total"),
    )


def monthly_sales_by_year(t: SalesTables) -> DataFrame:
    """Sales per year and month, ranked within each year on the unrounded sum."""
    year = F.year("orderdate").cast("bigint").alias("Year")
    month = F.month("orderdate").cast("bigint").alias("Month")
    sums = priced_lines(t).groupBy(year, month).agg(F.sum("amount").alias("amount"))
    rank = F.rank().over(Window.partitionBy("Year").orderBy(F.desc("amount")))
    return sums.select(
        "Year", "Month", money("amount", 2).alias("Total"), rank.cast("bigint").alias("MonthRank")
    )


def customers_per_country(t: SalesTables) -> DataFrame:
    """Customer rows and customers with orders per country name."""
    buyers = t.order_detail.select("customerid").distinct().withColumn("bought", F.lit(1))
    customers = t.customer.select("customerid", "countryid").join(buyers, "customerid", "left")
    out = customers.join(t.side(COUNTRY, "countryid", "country"), "countryid").groupBy(
        "country"
    ).agg(F.count(F.lit(1)).alias("Customers"), F.count("bought").alias("Buyers"))
    return out.select(F.col("country").alias("Country"), "Customers", "Buyers")


def customer_rank_in_country(t: SalesTables, k: int = 10) -> DataFrame:
    """Customers ranked by spend within their country name; top ``k``, ties kept."""
    per = with_geography(t, sales_by_customer(t), region=False)
    rank = F.rank().over(Window.partitionBy("country").orderBy(F.desc("amount")))
    ranked = per.withColumn("CustomerRank", rank).filter(F.col("CustomerRank") <= k)
    return ranked.select(
        F.col("country").alias("Country"),
        F.col("customerid").alias("CustomerID"),
        money("amount", 2).alias("Total"),
        F.col("CustomerRank").cast("bigint").alias("CustomerRank"),
    )


def customer_totals_by_id(t: SalesTables) -> DataFrame:
    """Spend and lines per customer id, with name and country; namesakes apart."""
    per = with_geography(t, sales_by_customer(t, lines=True), region=False)
    per = per.join(
        t.customer.select("customerid", full_name("firstname", "lastname").alias("Name")),
        "customerid",
    )
    return per.select(
        F.col("customerid").alias("CustomerID"), "Name",
        F.col("country").alias("Country"),
        F.col("lines").alias("Lines"), money("amount", 2).alias("Total"),
    )


def customer_spend_by_category(t: SalesTables) -> DataFrame:
    """Units and spend per customer id and category name."""
    # One id stands for all categories of a name, so that sales are added up only once.
    same_name = Window.partitionBy("productcategory")
    kinds = t.category.select("productcategoryid", "productcategory", F.min("productcategoryid").over(same_name).alias("kind"))
    side = F.broadcast if t.is_small(CATEGORY) else lambda df: df
    lines = priced_lines(t, "productcategoryid").join(side(kinds.select("productcategoryid", "kind")), "productcategoryid")
    per = lines.groupBy("customerid", "kind").agg(
        F.sum("quantityordered").cast("bigint").alias("Units"), money(F.sum("amount"), 2).alias("Total")
    )
    return per.join(side(kinds.select("kind", "productcategory").distinct()), "kind").select(
        "customerid", F.col("productcategory").alias("ProductCategory"), "Units", "Total"
    )


def product_first_last_sale(t: SalesTables) -> DataFrame:
    """First and last sale and line count per product row, products without lines included."""
    per = t.order_detail.groupBy("productid").agg(
        F.min("orderdate").alias("FirstSale"),
        F.max("orderdate").alias("LastSale"),
        F.count(F.lit(1)).alias("Lines"),
    )
    out = t.product.select("productid", "productname").join(per, "productid", "left")
    return out.select(
        F.col("productid").alias("ProductID"),
        F.col("productname").alias("ProductName"),
        "FirstSale", "LastSale",
        F.coalesce("Lines", F.lit(0)).cast("bigint").alias("Lines"),
    )


# Order ids are cut into blocks of this many consecutive ids for the running maximum.
OUT_OF_ORDER_BLOCK = 1 << 20


def out_of_order_lines(t: SalesTables, block: int = OUT_OF_ORDER_BLOCK) -> DataFrame:
    """Lines whose order date is earlier than that of some line with a smaller order id.

    A running maximum over all lines in order-id order, computed without a
    single global window: ids are cut into fixed blocks, each block's maximum
    is carried forward over the blocks, and a window inside each block (at most
    ``block`` rows, as order ids are unique) finishes the job.  Sparse ids can
    make nearly as many blocks as lines, so blocks are carried forward in runs
    of ``block`` too; however sparse, 64-bit ids leave few runs.
    """
    lines = t.order_detail.select(
        "orderid", "orderdate", F.expr(f"orderid div {int(block)}").alias("blk")
    )
    block_max = lines.groupBy("blk").agg(F.max("orderdate").alias("bmax"))
    block_max = block_max.withColumn("run", F.expr(f"blk div {int(block)}"))
    runs = block_max.groupBy("run").agg(F.max("bmax").alias("rmax"))

    def earlier(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    before_run = runs.select("run", F.max("rmax").over(earlier(Window.orderBy("run"))).alias("before_run"))
    in_run = F.max("bmax").over(earlier(Window.partitionBy("run").orderBy("blk")))
    carried = block_max.withColumn("in_run", in_run).join(before_run, "run").select(
        "blk", F.greatest("in_run", "before_run").alias("before")
    )
    inside = earlier(Window.partitionBy("blk").orderBy("orderid"))
    running = lines.withColumn("within", F.max("orderdate").over(inside)).join(carried, "blk")
    latest = F.greatest("within", "before")
    return running.select(
        "orderid", "orderdate", latest.alias("LatestEarlierDate")
    ).filter(F.col("orderdate") < F.col("LatestEarlierDate")).select(
        "orderid", "orderdate", "LatestEarlierDate",
        F.datediff("LatestEarlierDate", "orderdate").cast("bigint").alias("DaysLate"),
    )


def region_category_totals(t: SalesTables) -> DataFrame:
    """Lines and sales per region name and category name.

    Lines are summed per customer and category first, so the join to the
    customer table moves one row per customer and category.
    """
    per = priced_lines(t, "productcategoryid").groupBy("customerid", "productcategoryid").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    located = with_geography(t, per).join(
        t.side(CATEGORY, "productcategoryid", "productcategory"), "productcategoryid"
    )
    out = located.groupBy("region", "productcategory").agg(
        F.sum("lines").alias("Lines"), money(F.sum("amount"), 2).alias("Total")
    )
    return out.select(
        F.col("region").alias("Region"), F.col("productcategory").alias("ProductCategory"),
        "Lines", "Total",
    )


def new_customers_per_month(t: SalesTables) -> DataFrame:
    """Customers counted in the calendar month of their first order line, with the running total."""
    first = t.order_detail.groupBy("customerid").agg(F.min("orderdate").alias("first"))
    per_month = first.groupBy(
        F.year("first").cast("bigint").alias("Year"), F.month("first").cast("bigint").alias("Month")
    ).agg(F.count(F.lit(1)).alias("NewCustomers"))
    # One row per calendar month that has new customers: a small, bounded table.
    running = F.sum("NewCustomers").over(
        Window.orderBy("Year", "Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_month.select("Year", "Month", "NewCustomers", running.cast("bigint").alias("CustomersToDate"))


def customer_reorder_interval(t: SalesTables) -> DataFrame:
    """How often each customer reorders: days between consecutive distinct order days.

    One row per customer id with two or more order days: OrderDays, and the
    mean, median and longest gap.  Each customer's gaps number at most the
    days in the calendar span, so the exact median's per-group state is bounded.
    """
    return customer_order_gaps(t).groupBy("customerid").agg(
        (F.count(F.lit(1)) + 1).alias("OrderDays"),
        F.avg("Days").alias("MeanDays"),
        F.percentile("Days", 0.5).alias("MedianDays"),
        F.max("Days").alias("MaxDays"),
    )
