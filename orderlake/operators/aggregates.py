"""Aggregations over order rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_stats(df: DataFrame, key: str | list[str] = "product_name") -> DataFrame:
    """Per product: summed quantity, plain mean price, count of order ids.

    The sum ignores NULLs (NULL when every quantity is NULL); the mean is
    over non-NULL prices and not weighted by quantity; the count is of
    non-NULL order ids, not distinct.  A NULL name is its own group and
    grouping is case-sensitive.  The partial aggregate before the shuffle
    collapses a hot product to one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.avg("price").alias("avg_price"),
        F.count("order_id").alias("total_orders"),
    )


def distinct_groups(df: DataFrame, key: str) -> DataFrame:
    """Number of distinct values of ``key``, a NULL group counting once."""
    return df.agg((F.count_distinct(key) + F.max(F.col(key).isNull().cast("int"))).alias("n"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, n_rows) row per named table."""
    frames = [df.agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows")
              for name, df in tables.items()]
    return reduce(DataFrame.unionAll, frames)
