"""Orders priced far from what their product normally costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Prices are looked up in bands of so many cents.  A decimal(10,2) has at most 200,000 bands
# of at most 100,000 prices, so no step gathers more rows than that, whatever a product sells.
BAND = 100_000
QUARTILES = {1: "q1", 2: "median", 3: "q3"}


def quartiles(counts: DataFrame, key: str) -> DataFrame:
    """Exact quartiles of each key's prices, in quarters of a cent: key, q1, median, q3.

    ``counts`` has key, cents and n, the number of orders at that price; rows may repeat.  A
    quartile is the value at position ``i * (n - 1) / 4`` of the sorted prices, interpolated
    between neighbours.  The band that holds a position is found from counts of bands, then the
    price from counts within that band.
    """
    counts = counts.groupBy(key, "cents").agg(F.sum("n").alias("n")).withColumn("band", F.floor(F.col("cents") / BAND))
    of_key, before = Window.partitionBy(key), Window.partitionBy(key).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy(key, "band").agg(F.sum("n").alias("n")).select(
        key, "band", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), (F.sum("n").over(of_key) - 1).alias("last"))
    # The two neighbours of each quartile's position, with the quarters each of them weighs.
    sides = [F.struct(F.lit(i).alias("quartile"), (F.floor(F.col("last") * i / 4) + side).alias("position"),
                      (F.col("last") * i % 4 if side else 4 - F.col("last") * i % 4).alias("weight"))
             for i in QUARTILES for side in (0, 1)]
    wanted = bands.select(key, "band", "n", "before", F.inline(F.array(*sides))).where(
        "weight > 0 AND position >= before AND position < before + n").select(
        key, "band", "quartile", "weight", (F.col("position") - F.col("before")).alias("place"))
    priced = counts.withColumn("through", F.sum("n").over(Window.partitionBy(key, "band").orderBy("cents")))
    found = priced.join(wanted, [key, "band"]).where("place < through AND place >= through - n")
    return found.groupBy(key).agg(*[
        F.sum(F.when(F.col("quartile") == i, F.col("weight") * F.col("cents"))).alias(name) for i, name in QUARTILES.items()])


def unusual_prices(orders: DataFrame, names: DataFrame, reach: int = 3) -> DataFrame:
    """Orders priced more than ``reach`` interquartile ranges below the first or above the third quartile.

    ``names`` gives each product_name its product (normalized_name); all orders of a product
    count, also the unusual ones.  Limits are exact: a price equal to one isn't listed.
    Orders without a price or product are neither compared nor listed.  Columns: order_id,
    product_name, price, median_price.
    """
    cents = (F.col("price") * 100).cast("bigint")
    counts = orders.where("price IS NOT NULL").groupBy("product_name", cents.alias("cents")).agg(F.count("*").alias("n"))
    limits = quartiles(counts.join(names, "product_name").select("normalized_name", "cents", "n"), "normalized_name")
    width = reach * (F.col("q3") - F.col("q1"))
    limits = names.join(limits, "normalized_name").select(
        "product_name", (F.col("q1") - width).alias("low"), (F.col("q3") + width).alias("high"), (F.col("median") / 400).alias("median_price"))
    return (orders.join(limits, "product_name").where((4 * cents < F.col("low")) | (4 * cents > F.col("high")))
            .select("order_id", "product_name", "price", "median_price"))
