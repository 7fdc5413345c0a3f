"""The six normalized sales tables.

Table and column names follow the stored sales data: ``sales_region``,
``sales_country``, ``sales_customer``, ``product_category``, ``product`` and
``order_detail``.  Column names are lower case; the load writes the same names.
Every table's first column is its primary key, and foreign keys are not
guaranteed to resolve, so reports use inner joins and drop orphans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGION = "sales_region"
COUNTRY = "sales_country"
CUSTOMER = "sales_customer"
CATEGORY = "product_category"
PRODUCT = "product"
ORDER_DETAIL = "order_detail"

TABLE_NAMES = (REGION, COUNTRY, CUSTOMER, CATEGORY, PRODUCT, ORDER_DETAIL)

SCHEMAS: dict[str, T.StructType] = {
    REGION: T.StructType([
        T.StructField("regionid", T.LongType()),
        T.StructField("region", T.StringType()),
    ]),
    COUNTRY: T.StructType([
        T.StructField("countryid", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("regionid", T.LongType()),
    ]),
    CUSTOMER: T.StructType([
        T.StructField("customerid", T.LongType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("countryid", T.LongType()),
    ]),
    CATEGORY: T.StructType([
        T.StructField("productcategoryid", T.LongType()),
        T.StructField("productcategory", T.StringType()),
        T.StructField("productcategorydescription", T.StringType()),
    ]),
    PRODUCT: T.StructType([
        T.StructField("productid", T.LongType()),
        T.StructField("productname", T.StringType()),
        T.StructField("productunitprice", T.DecimalType(18, 4)),
        T.StructField("productcategoryid", T.LongType()),
    ]),
    ORDER_DETAIL: T.StructType([
        T.StructField("orderid", T.LongType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("productid", T.LongType()),
        T.StructField("orderdate", T.DateType()),
        T.StructField("quantityordered", T.LongType()),
    ]),
}

PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

# (child table, column, parent table) for the five foreign keys.
FOREIGN_KEYS = (
    (COUNTRY, "regionid", REGION),
    (CUSTOMER, "countryid", COUNTRY),
    (PRODUCT, "productcategoryid", CATEGORY),
    (ORDER_DETAIL, "customerid", CUSTOMER),
    (ORDER_DETAIL, "productid", PRODUCT),
)

# A side of a join is broadcast only when a count proves it this small;
# larger sides take a shuffle join, where adaptive execution splits skew.
BROADCAST_MAX_ROWS = 1_000_000

# Row counts of stored tables, keyed by the exact files they were read from.
# Rewriting a table writes new files, so a stale count is never found.
_FILE_COUNTS: dict[tuple[str, ...], int] = {}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's columns in schema order, lower-cased and cast."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select([
        F.col(by_lower[f.name]).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[name].fields
    ])


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only if counting shows at most ``max_rows`` rows.

    The count is a cheap job on a projected, usually filtered side.  Above the
    bound the join stays a shuffle join, which scales with the data.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


@dataclass
class SalesTables:
    """The six sales tables as DataFrames, keyed by their stored names."""

    region: DataFrame
    country: DataFrame
    customer: DataFrame
    category: DataFrame
    product: DataFrame
    order_detail: DataFrame
    broadcast_max_rows: int = BROADCAST_MAX_ROWS
    # Optional per (customer, order day) aggregate that reports read instead
    # of the order lines; see reports.daily_cube.
    daily: DataFrame | None = None
    # Optional results of the same kind that several reports share: sales per
    # customer, Year and quarter q, sales per customer, and each longest gap.
    quarterly: DataFrame | None = None
    totals: DataFrame | None = None
    gaps: DataFrame | None = None
    # The tables as read from stored files, whose names identify their row counts.
    stored: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _small: dict[str, bool] = field(default_factory=dict, repr=False)

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame], **kwargs) -> "SalesTables":
        """Build from a mapping of stored table name to DataFrame."""
        return cls(
            region=conform(frames[REGION], REGION),
            country=conform(frames[COUNTRY], COUNTRY),
            customer=conform(frames[CUSTOMER], CUSTOMER),
            category=conform(frames[CATEGORY], CATEGORY),
            product=conform(frames[PRODUCT], PRODUCT),
            order_detail=conform(frames[ORDER_DETAIL], ORDER_DETAIL),
            **kwargs,
        )

    def frames(self) -> dict[str, DataFrame]:
        return {
            REGION: self.region,
            COUNTRY: self.country,
            CUSTOMER: self.customer,
            CATEGORY: self.category,
            PRODUCT: self.product,
            ORDER_DETAIL: self.order_detail,
        }

    def is_small(self, name: str) -> bool:
        """Whether a table is small enough to broadcast; only that table is listed and counted."""
        if name not in self._small:
            read = self.stored.get(name)
            files = tuple(sorted(read.inputFiles())) if read is not None else ()
            rows = _FILE_COUNTS.get(files) if files else None
            if rows is None:
                rows = self.frames()[name].count()
                if files:
                    _FILE_COUNTS[files] = rows
            self._small[name] = rows <= self.broadcast_max_rows
        return self._small[name]

    def side(self, name: str, *columns: str) -> DataFrame:
        """A projection of a table for the build side of a join.

        Broadcast when the table was counted small, else left to a shuffle join.
        """
        df = self.frames()[name]
        if columns:
            df = df.select(*columns)
        return F.broadcast(df) if self.is_small(name) else df

    def register(self, spark=None) -> None:
        """Expose the six tables as temporary views under their stored and short names."""
        short = {REGION: "Region", COUNTRY: "Country", CUSTOMER: "Customer", CATEGORY: "ProductCategory", ORDER_DETAIL: "OrderDetail"}
        for name, df in self.frames().items():
            df.createOrReplaceTempView(name)
            if name in short:
                df.createOrReplaceTempView(short[name])
