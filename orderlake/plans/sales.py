"""Jobs over the prices and sales of single products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.customers import bought_together, product_buyers, purchases, weekly_retention
from orderlake.operators.names import with_normalized_name
from orderlake.operators.prices import unusual_prices
from orderlake.operators.sales import channel_sales
from orderlake.plans.quality import merge_uploads_into_orders
from orderlake.session import run_dir
from orderlake.sources.storage import replace_table
from orderlake.sources.tables import scan_order_source


def unusual_order_prices(spark: SparkSession, root: str) -> DataFrame:
    """Source orders priced far from their product's quartiles, with its median price."""
    orders = scan_order_source(spark, root).select("order_id", "product_name", "price")
    names = with_normalized_name(orders.select("product_name").where("product_name IS NOT NULL").distinct())
    names = replace_table(names, f"{run_dir(spark, 'unusual_order_prices')}/names")
    return unusual_prices(orders, names)


def all_channel_product_sales(spark: SparkSession, root: str, gold: str | None = None) -> DataFrame:
    """Online and store sales per product, however its name is typed; overwrites the combined gold table."""
    gold = gold or run_dir(spark, "gold_all_channels")
    channels = {"online": scan_order_source(spark, root), "store": merge_uploads_into_orders(spark, root)}
    return replace_table(channel_sales(channels), gold)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per week of first order: how many of its customers ordered again in each later week."""
    return weekly_retention(scan_order_source(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that the same customers buy, and how much more often than by chance."""
    work = run_dir(spark, "products_bought_together")
    bought = replace_table(purchases(scan_order_source(spark, root)), f"{work}/purchases")
    products = replace_table(product_buyers(bought), f"{work}/products")
    return bought_together(bought, products, bought.select("customer").distinct().count())
