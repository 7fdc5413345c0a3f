"""Parsing of item values and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"
# A decimal numeral: optional sign, then digits with at most one point, which may lead or end.
PRICE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An integer: optional sign and digits.
QUANTITY_PATTERN = r"^[+-]?[0-9]+$"
# A date written as exactly eight digits, year, month and day.
DATE_PATTERN = r"^[0-9]{8}$"
DATE_FORMAT = "yyyyMMdd"


def parse_price(text: Column) -> Column:
    """A price rounded half up to four places, or null when not a decimal numeral."""
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE_TYPE))


def parse_quantity(text: Column) -> Column:
    """A whole quantity, or null when not an optionally signed digit string."""
    return F.when(text.rlike(QUANTITY_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """A real calendar date written as ``yyyyMMdd``, or null; there is no year 0."""
    real = text.rlike(DATE_PATTERN) & (F.substring(text, 1, 4) != "0000")
    return F.when(real, F.try_to_date(text, DATE_FORMAT))


def amount(price: Column | str, quantity: Column | str) -> Column:
    """Exact line amount: a decimal price times a whole quantity."""
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price.cast(PRICE_TYPE) * quantity.cast("decimal(20,0)")


def money(value: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half away from zero, then present it as a double."""
    value = F.col(value) if isinstance(value, str) else value
    return F.round(value, places).cast("double")
