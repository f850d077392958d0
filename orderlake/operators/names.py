"""Product names that split one product into several gold groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import normalized_name
from orderlake.session import ship_package


def with_normalized_name(spellings: DataFrame, column: str = "product_name") -> DataFrame:
    """``spellings`` with ``normalized_name``: case, spacing and Unicode form of ``column`` evened out.

    Meant for one row per spelling, since the normaliser runs in Python."""
    ship_package(spellings.sparkSession)
    return spellings.withColumn("normalized_name", normalized_name(F.col(column)))


def name_variants(orders: DataFrame, column: str = "product_name") -> DataFrame:
    """Raw spellings whose normalised form has two or more spellings.

    Rows are first counted per raw spelling (partially aggregated, so a hot
    product never gathers in one task); the Python normaliser then runs once
    per distinct spelling, not per order.
    """
    spellings = (orders.filter(F.col(column).isNotNull())
                 .groupBy(column).agg(F.count(F.lit(1)).alias("orders")))
    named = with_normalized_name(spellings, column).select("normalized_name", F.col(column).alias("product_name"), "orders")
    per_form = Window.partitionBy("normalized_name")
    return (named.withColumn("_spellings", F.count(F.lit(1)).over(per_form))
            .filter(F.col("_spellings") >= 2)
            .select("normalized_name", "product_name", "orders"))
