"""What the same customers buy, and when they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.casts import week_start
from orderlake.operators.names import with_normalized_name

# Products of one customer that a task pairs with all others of that customer.
PRODUCTS_PER_BLOCK = 256


def weekly_retention(orders: DataFrame) -> DataFrame:
    """Per week of first order (cohort) and later week: the cohort's customers and those who ordered then.

    Customers are told apart by normalized name.  Orders without a date are left out, and so
    are weeks in which nobody of the cohort ordered.  A customer is reduced to the set of
    their weeks before anything is gathered, so a name shared by many orders stays small.
    """
    week = week_start(F.col("order_date").cast("date"))
    spelled = orders.where("order_date IS NOT NULL").groupBy("customer_name").agg(F.collect_set(week).alias("weeks"))
    customers = (with_normalized_name(spelled, "customer_name").select("normalized_name", F.explode("weeks").alias("week"))
                 .groupBy("normalized_name").agg(F.collect_set("week").alias("weeks")))
    active = (customers.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count("*").alias("active_customers")))
    # Everyone of a cohort ordered in its first week.
    everyone = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_customers", everyone).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


def purchases(orders: DataFrame) -> DataFrame:
    """Each customer and product once, by normalized names: customer, product.  Orders without either name are left out."""
    bought = orders.where("customer_name IS NOT NULL AND product_name IS NOT NULL").select("customer_name", "product_name").distinct()
    customers = with_normalized_name(bought.select("customer_name").distinct(), "customer_name").withColumnRenamed("normalized_name", "customer")
    products = with_normalized_name(bought.select("product_name").distinct()).withColumnRenamed("normalized_name", "product")
    return bought.join(products, "product_name").join(customers, "customer_name").select("customer", "product").distinct()


def product_buyers(bought: DataFrame) -> DataFrame:
    """Products with their number of buyers, numbered in byte order of the name.  Store it before joining on the number."""
    return bought.groupBy("product").agg(F.count("*").alias("buyers")).orderBy("product").withColumn(
        "number", F.monotonically_increasing_id())


def bought_together(bought: DataFrame, products: DataFrame, customers: int) -> DataFrame:
    """Pairs of products with a common buyer, and their lift: common buyers against those expected by chance.

    ``products`` is the stored ``product_buyers`` of ``bought``, and ``customers`` their number.
    Customers of one product make no pair and drop out first.  The products of a customer with
    many are dealt into blocks, each paired in a task of its own.  Pairs are numbers until
    they have been counted.
    """
    sizes = bought.groupBy("customer").agg(F.count("*").alias("n")).where("n > 1")
    own = bought.join(sizes, "customer").join(products.select("product", "number"), "product").select(
        "customer", "number", F.ceil(F.col("n") / PRODUCTS_PER_BLOCK).alias("blocks"))
    left = own.select("customer", F.col("number").alias("a"), F.pmod(F.xxhash64("number"), "blocks").alias("block"))
    right = own.select("customer", F.col("number").alias("b"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    pairs = left.join(right, ["customer", "block"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("common_buyers"))

    def named(side: str) -> DataFrame:
        return products.select(F.col("number").alias(side), F.col("product").alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}"))

    chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return pairs.join(named("a"), "a").join(named("b"), "b").select(
        "product_a", "product_b", "buyers_a", "buyers_b", "common_buyers",
        (F.col("common_buyers").cast("double") * F.lit(customers) / chance).alias("lift"))
