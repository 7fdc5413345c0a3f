"""A copy of the stored tables without customers' names and addresses."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import full_name
from tallyspark.model import CUSTOMER, SalesTables
from tallyspark.plans.load import write_tables
from tallyspark.sources.store import new_set, read_store


def stand_in(text: Column, kind: str, secret: str) -> Column:
    """A keyed hash of ``text``; a null text counts as an empty one.

    Python's hmac keeps the secret out of the query plan, which event logs show.
    """

    @F.pandas_udf("string")
    def keyed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hmac.new(secret.encode(), f"{kind}:{t or ''}".encode(), "sha256").hexdigest())

    return keyed(text)


def share_store(spark: SparkSession, store: SalesTables, out_dir: str, secret: str | None = None) -> DataFrame:
    """Write ``store`` under ``out_dir`` with stand-ins for customers' names and addresses; returns its customers.

    Equal names, and equal addresses, have equal stand-ins, so that every report
    gives the same figures.  Who lacks the ``secret`` can't tell the stand-in of a
    text; it is random unless given, and never written.
    """
    secret = secret or secrets.token_hex(32)
    name = stand_in(full_name("firstname", "lastname"), "name", secret)
    customer = store.customer.withColumn("name", name).select(
        "customerid", F.concat(F.lit("c"), F.left("name", F.lit(32))).alias("firstname"),
        F.right("name", F.lit(32)).alias("lastname"), stand_in(F.col("address"), "address", secret).alias("address"),
        "city", "countryid",
    )
    with new_set(spark, out_dir) as folder:
        write_tables(spark, {**store.frames(), CUSTOMER: customer}, folder)
    names = {
        "customerid": "CustomerID", "firstname": "FirstName", "lastname": "LastName", "address": "Address",
        "city": "City", "countryid": "CountryID",
    }
    return read_store(spark, out_dir).customer.select(*(F.col(c).alias(shown) for c, shown in names.items()))
