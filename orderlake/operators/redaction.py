"""Removing personal data of orders that no longer exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDACTED_NAME = "[deleted]"


def deleted_orders(bronze: DataFrame, source: DataFrame) -> DataFrame:
    """Ids of orders that some snapshot holds and the source no longer does.

    An empty source is taken for a failed extract, not for a shop without orders: none is deleted then."""
    found = bronze.where("order_id IS NOT NULL").select("order_id").distinct()
    return found.where(F.lit(False)) if source.isEmpty() else found.join(source.select("order_id"), "order_id", "left_anti")


def named_copies(bronze: DataFrame, deleted: DataFrame) -> DataFrame:
    """Copies of ``deleted`` orders that still hold a customer's name."""
    return bronze.where(~F.col("customer_name").eqNullSafe(REDACTED_NAME)).join(deleted, "order_id", "left_semi")


def without_names(bronze: DataFrame, deleted: DataFrame) -> DataFrame:
    """``bronze`` with the customer name of ``deleted`` orders replaced, all else as it is.

    ``deleted`` should be a stored table: Spark then knows its size, and sends it to the tasks
    only if it is small."""
    marked = bronze.join(deleted.select(F.col("order_id").alias("_deleted")), F.col("order_id") == F.col("_deleted"), "left")
    name = F.when(F.col("_deleted").isNotNull(), F.lit(REDACTED_NAME)).otherwise(F.col("customer_name"))
    return marked.withColumn("customer_name", name).select(*bronze.columns)
