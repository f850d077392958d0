"""Conforming raw order rows to the typed silver columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.casts import (text_to_double, text_to_int, text_to_utc_timestamp,
                                       wall_clock_as_utc)


def _as_utc_timestamp(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return wall_clock_as_utc(c)
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.StringType):
        return text_to_utc_timestamp(c)
    return c.try_cast("timestamp")


def conform_orders(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Six silver columns in fixed order; four of them cast.

    order_id and quantity become 32-bit integers (NULL when out of range),
    price the nearest double, order_date a UTC timestamp holding the same
    wall-clock value.  No row is dropped, trimmed or corrected.  ``keep``
    names extra columns carried in front (e.g. ``snapshot_id``).
    """
    extra = [F.col(c) for c in (keep or [])]
    return df.select(
        *extra,
        F.col("order_id").try_cast("int").alias("order_id"),
        F.col("customer_name"),
        F.col("product_name"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("price").try_cast("double").alias("price"),
        _as_utc_timestamp(df, "order_date").alias("order_date"),
    )


def conform_uploads(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed silver columns from text uploads, keyed by file and line.

    Numbers must be plain signed digits (a fraction and exponent allowed for
    price); dates must be ``yyyy-MM-dd`` with an optional time.  Anything
    else becomes NULL and the row stays.  Names pass through untouched.
    ``keep`` names extra columns carried at the end.
    """
    return df.select(
        "file_name", "line_no",
        text_to_int(F.col("order_id")).alias("order_id"),
        F.col("customer_name"),
        F.col("product_name"),
        text_to_int(F.col("quantity")).alias("quantity"),
        text_to_double(F.col("price")).alias("price"),
        text_to_utc_timestamp(F.col("order_date")).alias("order_date"),
        *[F.col(c) for c in (keep or [])],
    )

