"""Sales of all channels in one table per product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.names import with_normalized_name


def channel_sales(channels: dict[str, DataFrame]) -> DataFrame:
    """Orders and units per product and channel, and revenue over all channels.

    ``channels`` maps a channel's name to its orders (product_name, quantity, price).  Products
    are told apart by normalized name; ``product_name`` is the spelling with the most orders, the
    first in byte order of several.  A channel without the product gives 0.  Orders without a
    product name form a product of their own.  Orders are summed per spelling first, so a hot
    product costs one row a task and a channel.
    """
    parts = [orders.groupBy("product_name").agg(
        F.count("*").alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("price").cast("double")).alias("revenue")).withColumn("channel", F.lit(name))
        for name, orders in channels.items()]

    def of(name: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("channel") == name, F.col(column))), F.lit(0)).cast("bigint").alias(f"{name}_{column}")

    columns = [(name, column) for column in ("orders", "units") for name in channels]
    spelled = reduce(DataFrame.unionByName, parts).groupBy("product_name").agg(
        *[of(*c) for c in columns], F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return with_normalized_name(spelled).groupBy("normalized_name").agg(
        F.min(F.struct(-F.col("orders"), "product_name")).getField("product_name").alias("product_name"),
        *[F.sum(f"{name}_{column}").alias(f"{name}_{column}") for name, column in columns], F.sum("revenue").alias("revenue"))
